"""Jobs that incrementally maintain a table of failing items across reconciliation runs.

Each run publishes a merged snapshot to ``<output>/issues/run-<number>``. The snapshot with the
highest run number is the current one.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from crosstally.functions.dates import timestamp_literal
from crosstally.operators.items import ITEM_KEY, ItemReconciliation
from crosstally.plans.inputs import ITEM_TABLES, build_item_reconciliation
from crosstally.sources.extract import Extract
from crosstally.sources.publish import PublicationSeries
from crosstally.sources.scratch import resolve_output_folder

MONTH_ENDS = (date(2023, 9, 1), date(2023, 10, 1))

_HISTORY_SCHEMA = (
    "doc_key STRING, item_no INT, first_run INT, last_run INT, runs_failing INT"
)


def open_issues_run(
    spark: SparkSession,
    data_dir: str,
    run: int,
    output: str,
    cutoff: date | None = None,
) -> DataFrame:
    """Upsert one run's failing items into the issue table and mark each issue open or resolved."""
    extract = Extract(spark, data_dir)
    extract.verify(*ITEM_TABLES)
    return _merge_run(extract, _open_issue_table(spark, output), run, cutoff)


def open_issues_merge(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[date, ...] = MONTH_ENDS,
    output: str | None = None,
) -> DataFrame:
    """Build the issue table from one run per cutoff date, plus a final run with no cutoff."""
    extract = Extract(spark, data_dir)
    extract.verify(*ITEM_TABLES)
    issues = _open_issue_table(spark, output)
    for run, cutoff in enumerate(cutoffs, start=1):
        _merge_run(extract, issues, run, cutoff)
    return _merge_run(extract, issues, len(cutoffs) + 1, None)


def _open_issue_table(spark: SparkSession, output: str | None) -> PublicationSeries:
    return PublicationSeries(resolve_output_folder(spark, output) / "issues", "run")


def _merge_run(
    extract: Extract, issues: PublicationSeries, run: int, cutoff: date | None
) -> DataFrame:
    publication = issues.part(run, cutoff)
    if not publication.is_published():
        latest_runs = issues.numbers()[-1:]
        if latest_runs and run < latest_runs[0]:
            raise ValueError(f"run {run} can't follow run {latest_runs[0]}")
        failing_df = _filter_as_of(build_item_reconciliation(extract), cutoff).failing()
        publication.ensure(
            issues=_merged(
                issues.read("issues", _HISTORY_SCHEMA, latest_runs), failing_df, run
            )
        )
    return publication.read("issues")


def _filter_as_of(
    reconciliation: ItemReconciliation, cutoff: date | None
) -> ItemReconciliation:
    if cutoff is None:
        return reconciliation
    cutoff_ts = timestamp_literal(cutoff)
    inserted_at = col("inserted_at")
    return replace(
        reconciliation,
        headers=reconciliation.headers.filter(col("stock_date") < cutoff_ts),
        ledger=reconciliation.ledger.filter(
            inserted_at.isNull() | (inserted_at < cutoff_ts)
        ),
    )


def _merged(history_df: DataFrame, failing_df: DataFrame, run: int) -> DataFrame:
    updates_df = failing_df.select(*ITEM_KEY).withColumns(
        {"first_run": lit(run), "last_run": lit(run), "runs_failing": lit(1)}
    )
    return (
        history_df.unionByName(updates_df)
        .groupBy(*ITEM_KEY)
        .agg(
            F.min("first_run").alias("first_run"),
            F.max("last_run").alias("last_run"),
            F.sum("runs_failing").cast("int").alias("runs_failing"),
        )
        .withColumn("state", when(col("last_run") == run, "open").otherwise("resolved"))
    )
