"""Streaming alerts for messages that are marked as integrated but have no subsequent posting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from crosstally.codes import INTEGRATED
from crosstally.functions.dates import (
    SECONDS_PER_HOUR,
    time_bucket_index,
    seconds_between,
)
from crosstally.functions.logic import holds
from crosstally.functions.text import text_equals, normalize_columns, is_filled
from crosstally.operators.joins import join_lookup
from crosstally.sources.extract import Extract
from crosstally.sources.scratch import materialize, resolve_output_folder
from crosstally.streaming.live import (
    IncrementalTable,
    compute_lookback_cutoff,
    live_table,
    create_result_table,
    run_stream,
)
from crosstally.streaming.queue import read_message_stream, extract_document_timestamps

POSTING_DEADLINE = 2 * SECONDS_PER_HOUR

_ALERT_SCHEMA = (
    "record_id BIGINT, doc_key STRING, imported_ts TIMESTAMP_NTZ, _posted BOOLEAN"
)
_SPAN_SCHEMA = (
    "doc_key STRING, period BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ"
)
_MESSAGE = ("record_id", "doc_key", "imported_ts")
_UNPOSTED = "NOT _posted"


def stream_posting_timeouts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag integrated messages whose document has no ledger posting within two hours.

    A message is flagged as soon as it arrives without a matching posting, and the alert is retracted
    if one arrives later.
    """
    folder = resolve_output_folder(spark, output) / "posting_timeouts"
    alerts_table = create_result_table(
        folder, StructType.fromDDL(_ALERT_SCHEMA), ["record_id"], _UNPOSTED
    )
    spans_table = IncrementalTable(
        folder / "postings", StructType.fromDDL(_SPAN_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = materialize(batch_df, spark)
        spans_table.write(
            batch_id,
            _aggregate_posting_spans(events_df.filter("inserted_at IS NOT NULL")),
        )
        cutoff = compute_lookback_cutoff(
            events_df, "coalesce(imported_ts, inserted_at)", POSTING_DEADLINE
        )
        new_messages_df = events_df.filter("record_id IS NOT NULL").select(*_MESSAGE)
        open_alerts_df = (
            alerts_table.read(col("imported_ts") >= cutoff)
            .filter(_UNPOSTED)
            .select(*_MESSAGE)
        )
        raised_df = _with_posted_flag(
            new_messages_df, spans_table.read(col("last_at") >= cutoff)
        ).filter(_UNPOSTED)
        retracted_df = _with_posted_flag(
            open_alerts_df, spans_table.changes(batch_id)
        ).filter("_posted")
        alerts_table.write(batch_id, raised_df.union(retracted_df))

    extract = Extract(spark, data_dir)
    messages = extract_document_timestamps(
        read_message_stream(extract).filter(text_equals("status", INTEGRATED))
    )
    ledger = extract.stream("stock_ledger")
    postings = ledger.filter(is_filled("doc_key")).select(
        *normalize_columns("doc_key"), "inserted_at"
    )
    run_stream(
        messages.unionByName(postings, allowMissingColumns=True),
        folder,
        process_batch,
        every,
    )
    return live_table(spark, folder.path)


def _aggregate_posting_spans(postings: DataFrame) -> DataFrame:
    """Return each document's first and last posting time per ``POSTING_DEADLINE``-sized time bucket."""
    period = time_bucket_index(col("inserted_at"), POSTING_DEADLINE).alias("period")
    return postings.groupBy("doc_key", period).agg(
        F.min("inserted_at").alias("first_at"), F.max("inserted_at").alias("last_at")
    )


def _with_posted_flag(messages: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``_posted`` column indicating whether a posting occurred within the deadline.

    The deadline window covers the end of the message's time bucket and the start of the next, so only
    the last posting of the former and the first of the latter need checking. This avoids joining each
    message to every posting of its document.
    """
    join_keys = ("doc_key", "period")
    boundary_postings_df = (
        spans.selectExpr(*join_keys, "last_at", "NULL AS next_at")
        .union(spans.selectExpr("doc_key", "period - 1", "NULL", "first_at"))
        .groupBy(*join_keys)
        .agg(F.max("last_at").alias("last_at"), F.min("next_at").alias("next_at"))
    )
    imported_ts = col("imported_ts")
    last_at = col("last_at")
    next_at = col("next_at")
    within_deadline = (last_at >= imported_ts) | (
        seconds_between(imported_ts, next_at) <= POSTING_DEADLINE
    )
    bucketed_df = messages.withColumn(
        "period", time_bucket_index(imported_ts, POSTING_DEADLINE)
    )
    return join_lookup(bucketed_df, boundary_postings_df, join_keys).withColumn(
        "_posted", holds(within_deadline)
    )
