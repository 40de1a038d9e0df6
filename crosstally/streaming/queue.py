"""Streaming views of the integration queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, session_window
from pyspark.sql.types import StructType

from crosstally.codes import FAILED, WAITING
from crosstally.functions.dates import SECONDS_PER_MINUTE
from crosstally.functions.text import text_equals, normalize_columns, is_filled
from crosstally.operators.joins import semi_join
from crosstally.operators.messages import (
    parse_import_time,
    filter_plant_messages,
    with_document_key,
)
from crosstally.operators.queue import aggregate_message_history
from crosstally.sources.extract import Extract
from crosstally.sources.scratch import materialize, resolve_output_folder
from crosstally.streaming.live import (
    compute_lookback_cutoff,
    upsert_stream,
    live_table,
    create_result_table,
    run_stream,
)

_BURST_SCHEMA = (
    "doc_key STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, messages BIGINT"
)
_BURST_KEY = ("doc_key", "first_at")


def stream_document_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of each document's latest message, replacing manual polling of the queue."""
    messages = with_document_key(
        read_message_stream(Extract(spark, data_dir)).filter(is_filled("status"))
    )
    status_df = aggregate_message_history(messages.filter("doc_key <> ''")).drop(
        "waiting"
    )
    folder = resolve_output_folder(spark, output) / "document_status"
    return upsert_stream(status_df, folder, ["doc_key"], every)


def stream_queue_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count incoming messages per branch in 30-minute sliding windows to detect backlogs early."""
    window = F.window("imported_ts", "30 minutes", "10 minutes")
    load_df = (
        read_message_stream(Extract(spark, data_dir))
        .select(
            parse_import_time().alias("imported_ts"),
            *normalize_columns("branch"),
            "status",
        )
        .groupBy(window, "branch")
        .agg(
            count("*").alias("messages"),
            count_if(text_equals("status", WAITING)).alias("waiting"),
            count_if(text_equals("status", FAILED)).alias("failed"),
        )
        .selectExpr(
            "window.start AS window_start", "branch", "messages", "waiting", "failed"
        )
    )
    folder = resolve_output_folder(spark, output) / "queue_load"
    return upsert_stream(load_df, folder, ["window_start", "branch"], every)


def stream_resend_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Detect documents that are resent repeatedly, with at most ``gap_minutes`` between messages.

    The bursts table is the job's only state. It includes single-message bursts, which late data may
    still extend, and tombstones (a message count of zero) for bursts that were merged into another.
    """
    folder = resolve_output_folder(spark, output) / "resend_bursts"
    schema = StructType.fromDDL(_BURST_SCHEMA)
    bursts_table = create_result_table(
        folder, schema, _BURST_KEY, "messages >= 2", gap_minutes=gap_minutes
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        per_minute_df = batch_df.groupBy(
            "doc_key", col("imported_ts").alias("first_at")
        ).agg(F.max("imported_ts").alias("last_at"), count("*").alias("messages"))
        new_df = materialize(per_minute_df, spark)
        in_lookback = col("last_at") >= compute_lookback_cutoff(
            new_df, "first_at", gap_minutes * SECONDS_PER_MINUTE
        )
        existing_df = semi_join(
            bursts_table.read(in_lookback), new_df, ["doc_key"]
        ).filter("messages > 0")
        bursts_table.write(batch_id, _merge_bursts(existing_df, new_df, gap_minutes))

    stream_df = extract_document_timestamps(
        read_message_stream(Extract(spark, data_dir))
    ).drop("record_id")
    run_stream(stream_df, folder, process_batch, every)
    return live_table(spark, folder.path)


def read_message_stream(extract: Extract) -> DataFrame:
    """Read the plant's messages from the integration queue as a stream."""
    return filter_plant_messages(extract.stream("integration_queue"))


def extract_document_timestamps(messages: DataFrame) -> DataFrame:
    """Return each message's ID, document key and import time, dropping rows with no key or time."""
    timestamped_df = messages.withColumn("imported_ts", parse_import_time()).filter(
        "imported_ts IS NOT NULL"
    )
    return (
        with_document_key(timestamped_df)
        .filter("doc_key <> ''")
        .select("record_id", "doc_key", "imported_ts")
    )


def _merge_bursts(
    existing_df: DataFrame, new_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Merge bursts at most ``gap_minutes`` apart. Even a hot key has at most one new row per minute."""
    gap_duration = expr(
        f"make_interval(0, 0, 0, 0, 0, {gap_minutes}, bigint(last_at - first_at))"
    )
    agg_exprs = (F.max("last_at").alias("last_at"), F.sum("messages").alias("messages"))
    merged_df = (
        existing_df.unionByName(new_df)
        .groupBy("doc_key", session_window("first_at", gap_duration))
        .agg(F.min("first_at").alias("first_at"), *agg_exprs)
        .drop("session_window")
    )
    tombstones_df = existing_df.withColumn("messages", lit(0))
    return tombstones_df.unionByName(merged_df).groupBy(*_BURST_KEY).agg(*agg_exprs)
