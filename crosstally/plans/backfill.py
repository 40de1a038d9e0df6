"""Backfill the daily slaughter resend across multiple branches and days.

All days in a batch share one ledger scan. Each batch publishes its events and its completed days
together, so the two stay consistent if the job is interrupted.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, rtrim, unix_date

from crosstally.codes import EXTRACT_TIME
from crosstally.functions.branches import BRANCHES, is_plant_branch, plant_branch
from crosstally.functions.dates import timestamp_between
from crosstally.operators.events import (
    EVENT_COLUMNS,
    INTEGRATE,
    EventRun,
    build_outbox_rows,
)
from crosstally.operators.joins import join_lookup
from crosstally.operators.pairs import OK, filter_slaughter_headers
from crosstally.plans.inputs import RESEND_TABLES, build_pair_reconciliation
from crosstally.plans.resend import events_of
from crosstally.sources.extract import Extract
from crosstally.sources.files import Location
from crosstally.sources.publish import PublicationSeries
from crosstally.sources.scratch import materialize, resolve_output_folder

_RUN = ("run_branch", "run_day")
_FINISHED_SCHEMA = "run_branch STRING, run_day DATE, batch INT"
_EVENT_TEXTS = ", ".join(
    f"{name} STRING" for name in ("run_id", "operation", *EVENT_COLUMNS)
)
_EVENT_SCHEMA = f"{_FINISHED_SCHEMA}, event_ts TIMESTAMP_NTZ, {_EVENT_TEXTS}"


@dataclass(frozen=True)
class BackfillScope:
    """The branches and days to backfill (all by default). ``redo`` reprocesses completed ones.

    Everything runs in one batch unless ``days_per_batch`` is set. Smaller batches need more ledger
    scans but lose less work if the job is interrupted.
    """

    branch: str | None = None
    date_from: date | None = None
    date_to: date | None = None
    redo: bool = False
    days_per_batch: int | None = None
    at: datetime = field(default_factory=datetime.now)


EVERY_DAY = BackfillScope(at=EXTRACT_TIME)


def pair_resend_backfill(
    spark: SparkSession,
    data_dir: str,
    scope: BackfillScope = EVERY_DAY,
    output: str | None = None,
) -> DataFrame:
    """Run the daily slaughter resend for every pending branch and day.

    Returns the outbox: the events from the latest run of each completed branch and day.
    """
    outbox = open_backfill(resolve_output_folder(spark, output))
    run_pending_batches(Extract(spark, data_dir), scope, outbox)
    return get_backfilled_events(outbox).select(*_RUN, "operation", *EVENT_COLUMNS)


def open_backfill(output: Location) -> PublicationSeries:
    return PublicationSeries(output / "backfill", "batch")


def run_pending_batches(
    extract: Extract, scope: BackfillScope, outbox: PublicationSeries
) -> None:
    """Write the events for all pending branches and days to the outbox."""
    extract.verify(*RESEND_TABLES)
    headers = _tag_headers_with_run(extract.table("inbound_headers"), scope)
    pending_df = headers.select(*_RUN).distinct()
    if not scope.redo:
        pending_df = pending_df.join(
            get_completed_days(outbox), list(_RUN), "left_anti"
        )
    for days in _split_into_batches(materialize(pending_df), scope.days_per_batch):
        batch_id = outbox.next_number()
        events_df = _build_daily_events(
            extract, headers.join(days, list(_RUN), "left_semi"), scope
        )
        outbox_df = build_outbox_rows(
            events_df, EventRun(f"backfill-{batch_id}", INTEGRATE, scope.at)
        )
        outbox.part(batch_id, scope).ensure(
            events=outbox_df.withColumn("batch", lit(batch_id)),
            finished=days.withColumn("batch", lit(batch_id)),
        )


def get_backfilled_events(outbox: PublicationSeries) -> DataFrame:
    """Return the events from the latest ``batch`` of each completed branch and day."""
    events_df = outbox.read("events", _EVENT_SCHEMA).withColumn(
        "user_code", rtrim("user_code")
    )
    return join_lookup(
        events_df, get_completed_days(outbox), [*_RUN, "batch"], "left_semi"
    )


def get_completed_days(outbox: PublicationSeries) -> DataFrame:
    """Return each completed branch and day with the latest batch that processed it."""
    completed_df = outbox.read("finished", _FINISHED_SCHEMA)
    return completed_df.groupBy(*_RUN).agg(F.max("batch").alias("batch"))


def _tag_headers_with_run(headers: DataFrame, scope: BackfillScope) -> DataFrame:
    """Tag headers with their run's branch and day. Runs only select headers dated exactly midnight."""
    moved_on = col("moved_on")
    tagged_df = (
        filter_slaughter_headers(headers)
        .withColumns({"run_branch": rtrim("branch"), "run_day": moved_on.cast("date")})
        .filter(col("run_branch").isin([branch.plant for branch in BRANCHES]))
        .filter(moved_on == col("run_day").cast("timestamp_ntz"))
        .filter(timestamp_between("moved_on", scope.date_from, scope.date_to))
    )
    return (
        tagged_df
        if scope.branch is None
        else tagged_df.filter(is_plant_branch("branch", scope.branch))
    )


def _split_into_batches(days: DataFrame, length: int | None) -> Iterator[DataFrame]:
    """Yield the pending days in calendar windows of ``length`` days, skipping empty windows."""
    bucket = floor(unix_date("run_day") / length) if length else lit(0)
    for bucket_id in sorted(days.agg(collect_set(bucket)).first()[0]):
        yield days.filter(bucket == bucket_id)


def _build_daily_events(
    extract: Extract, headers: DataFrame, scope: BackfillScope
) -> DataFrame:
    is_selective = any(
        [scope.branch, scope.date_from, scope.date_to, scope.days_per_batch]
    )
    reconciliation = replace(
        build_pair_reconciliation(extract), headers=headers, selective=is_selective
    )
    run_keys = ["branch", "moved_day"]
    mismatched_df = (
        reconciliation.tallies([*run_keys, "doc_key"], count_within=run_keys)
        .filter(col("verdict") != OK)
        .withColumns(
            {"run_branch": plant_branch("branch"), "run_day": col("moved_day")}
        )
    )
    return events_of(extract, mismatched_df.select(*_RUN, "doc_key").distinct())
