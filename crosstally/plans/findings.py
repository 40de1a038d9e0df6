"""Data quality reports for input records that a job could not parse."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from crosstally.sources.publish import PublicationSeries
from crosstally.sources.scratch import resolve_output_folder

_log = logging.getLogger(__name__)


def report(df: DataFrame, name: str, output: str | None) -> None:
    """Publish ``df`` to the next ``<name>-<number>`` folder and log a warning if it has rows."""
    report_series = PublicationSeries(
        resolve_output_folder(df.sparkSession, output), name
    )
    observation = Observation()
    publication = report_series.next_part().ensure(
        rows=df.observe(observation, count("*").alias("rows"))
    )
    if row_count := observation.get["rows"]:
        _log.warning(
            "%s: %d rows, listed in %s", name, row_count, publication.folder.path
        )
