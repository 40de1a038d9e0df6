"""Nightly batch job that runs the queue check, both pre-checks and both reconciliations."""

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosstally.codes import EXTRACT_TIME, INBOUND, OUTBOUND
from crosstally.operators.items import FINE, ITEM_KEY
from crosstally.operators.pairs import get_documents_to_resend
from crosstally.plans.inputs import (
    ITEM_TABLES,
    PAIR_TABLES,
    build_item_reconciliation,
    build_pair_reconciliation,
)
from crosstally.plans.prechecks import check_movements_any_note, check_orders_any_date
from crosstally.plans.queue import queue_backlog
from crosstally.sources.extract import Extract
from crosstally.sources.parallel import run_in_parallel
from crosstally.sources.publish import Publication, validate_folder_name
from crosstally.sources.scratch import materialize, resolve_output_folder

_TABLES_READ = sorted(
    {*ITEM_TABLES, *PAIR_TABLES, "integration_queue", "production_orders"}
)


def nightly_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str = EXTRACT_TIME.date().isoformat(),
) -> DataFrame:
    """Write each stage's output to ``<output>/<run_id>/<stage>`` and return the manifest.

    Rerunning with the same ``run_id`` skips completed stages. The rerun fails if the input has
    changed in the meantime, since the stages would no longer describe the same data.
    """
    run = _NightlyRun(Extract(spark, data_dir), output, run_id)
    run_in_parallel(
        spark,
        lambda run_stages: run_stages(run),
        (_run_check_stages, _run_pair_stages, _run_item_stages),
    )
    return run.stage("manifest", run.count_rows)


class _NightlyRun:
    def __init__(self, extract: Extract, output: str | None, run_id: str):
        self.extract = extract
        self._stamps = extract.verify(*_TABLES_READ)
        self._folder = resolve_output_folder(
            extract.spark, output
        ) / validate_folder_name(run_id)
        self._results: dict[str, DataFrame] = {}

    def stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's output, computing and publishing it unless already published."""
        publication = Publication(self._folder, name, self._stamps)
        if not publication.is_published():
            publication.ensure(rows=compute())
        self._results[name] = publication.read("rows")
        return self._results[name]

    def count_rows(self) -> DataFrame:
        count_dfs = (
            df.selectExpr(f"'{name}' AS stage", "count(*) AS row_count")
            for name, df in self._results.items()
        )
        return reduce(DataFrame.union, count_dfs)


def _run_check_stages(run: _NightlyRun) -> None:
    job_args = (run.extract.spark, run.extract.folder)
    run.stage("queue_backlog", lambda: queue_backlog(*job_args))
    run.stage("check_movements_any_note", lambda: check_movements_any_note(*job_args))
    run.stage("check_orders_any_date", lambda: check_orders_any_date(*job_args))


def _run_pair_stages(run: _NightlyRun) -> None:
    reconciled_df = run.stage(
        "reconcile_pairs", build_pair_reconciliation(run.extract).rows
    )
    run.stage("divergent_documents", lambda: get_documents_to_resend(reconciled_df))


def _run_item_stages(run: _NightlyRun) -> None:
    @cache
    def get_reconciled_items() -> DataFrame:
        return materialize(build_item_reconciliation(run.extract).rows())

    def filter_by_direction(direction: str) -> DataFrame:
        return (
            get_reconciled_items()
            .filter(col("direction") == direction)
            .drop("direction")
        )

    outbound_df = run.stage(
        "reconcile_items_out", lambda: filter_by_direction(OUTBOUND)
    )
    inbound_df = run.stage("reconcile_items_in", lambda: filter_by_direction(INBOUND))
    failing_df = (
        outbound_df.union(inbound_df).filter(col("verdict") != FINE).select(*ITEM_KEY)
    )
    run.stage("failing_items", failing_df.distinct)
