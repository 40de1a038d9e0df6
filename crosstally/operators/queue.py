"""Monitor the integration queue and cancel messages to clear a backlog."""

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    lower,
    max_by,
    nullifzero,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    trim,
    when,
    zeroifnull,
)

from crosstally.codes import CANCELLED, FAILED, INBOUND, INTERFACES, PLANT, WAITING
from crosstally.functions.dates import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    day_text,
    timestamp_literal,
    time_bucket_index,
    time_bucket_start,
    seconds_between,
)
from crosstally.functions.logic import first_match
from crosstally.functions.text import (
    contains,
    text_equals,
    normalize_text,
    normalize_literal,
    normalize_columns,
    is_filled,
)
from crosstally.operators.corrections import Correction
from crosstally.operators.joins import join_lookup
from crosstally.operators.messages import parse_import_time, decode_reply
from crosstally.operators.ordering import with_running_total_by_step


@dataclass(frozen=True)
class QueueMonitor:
    """Match messages for one interface and branch imported on ``day`` at or after ``since``.

    The payload must contain ``search``, which defaults to the month of ``day`` as yyyyMM.
    """

    day: date = field(default_factory=date.today)
    since: str = "00:00"
    search: str | None = None
    origin: str = PLANT
    interface: str = INTERFACES[INBOUND]
    branch: str = "0102"

    def condition(self) -> Column:
        search_text = f"{self.day:%Y%m}" if self.search is None else self.search
        return (
            _is_imported_since(self.day, self.since)
            & text_equals("origin", self.origin)
            & text_equals("interface", self.interface)
            & text_equals("branch", self.branch)
            & is_filled("status")
            & contains("payload", search_text)
        )


@dataclass(frozen=True)
class QueueCancel:
    """Cancel waiting messages imported on ``day`` at or after ``since``.

    Messages are skipped if their payload contains ``protected``, which defaults to the date string
    for ``day``.
    """

    day: date = field(default_factory=date.today)
    since: str = "00:00"
    protected: str | None = None
    origin: str = PLANT
    waiting: str = WAITING
    cancelled: str = CANCELLED

    def correction(self) -> Correction:
        protected_text = (
            day_text(self.day) if self.protected is None else self.protected
        )
        condition = (
            _is_imported_since(self.day, self.since)
            & is_waiting(self.origin, self.waiting)
            & ~contains("payload", protected_text)
        )
        return Correction(
            "integration_queue", condition, {"status": lit(self.cancelled)}
        )


def is_waiting(origin: str = PLANT, waiting_status: str = WAITING) -> Column:
    return text_equals("status", waiting_status) & text_equals("origin", origin)


def with_decoded_reply(queue_df: DataFrame) -> DataFrame:
    return queue_df.withColumn("return_text", decode_reply())


def count_backlog_by_age(queue_df: DataFrame, as_of: datetime) -> DataFrame:
    """Count waiting messages by age bucket for each origin, branch and interface."""
    group_keys = ("origin", "branch", "interface")
    age_minutes = (
        seconds_between(parse_import_time(), timestamp_literal(as_of))
        / SECONDS_PER_MINUTE
    ).cast("bigint")
    age = col("age")
    return (
        queue_df.filter(text_equals("status", WAITING))
        .select(*normalize_columns(*group_keys), age_minutes.alias("age"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("waiting"),
            count_if(age < 60).alias("under_hour"),
            count_if((age >= 60) & (age < 24 * 60)).alias("under_day"),
            count_if(age >= 24 * 60).alias("older"),
            count_if(age.isNull()).alias("unknown_age"),
            F.max(age).alias("oldest_minutes"),
        )
    )


def compute_wait_times(queue_df: DataFrame) -> DataFrame:
    """Add ``imported_ts`` and ``wait_seconds``, dropping messages with invalid timestamps.

    ``wait_seconds`` is null for messages that are still waiting.
    """
    imported_ts = col("imported_ts")
    processed_at = col("processed_at")
    is_still_waiting = (
        imported_ts.isNotNull() & processed_at.isNull() & text_equals("status", WAITING)
    )
    return (
        queue_df.withColumn("imported_ts", parse_import_time())
        .filter((processed_at >= imported_ts) | is_still_waiting)
        .withColumn("wait_seconds", seconds_between(imported_ts, processed_at))
    )


def aggregate_queue_traffic(wait_times_df: DataFrame, bucket_seconds: int) -> DataFrame:
    """Compute arrivals, their mean wait, departures and closing queue depth per time bucket.

    ``period`` is the bucket index. Buckets with no traffic are omitted.
    """

    def build_event(timestamp_col: str, is_arrival_event: bool) -> Column:
        period = time_bucket_index(col(timestamp_col), bucket_seconds)
        return struct(period.alias("period"), lit(is_arrival_event).alias("arrives"))

    is_arrival = col("arrives")
    arrival_wait = when(is_arrival, col("wait_seconds"))
    events = array(build_event("imported_ts", True), build_event("processed_at", False))
    traffic_df = (
        wait_times_df.select("wait_seconds", inline(events))
        .filter("period IS NOT NULL")
        .groupBy("period")
        .agg(
            count_if(is_arrival).alias("arrivals"),
            count_if(~is_arrival).alias("departures"),
            (
                F.sum(arrival_wait).cast("double") / nullifzero(count(arrival_wait))
            ).alias("mean_wait_seconds"),
        )
    )
    return with_running_total_by_step(
        traffic_df, "depth", expr("arrivals - departures"), "period"
    )


def compute_hourly_depth(queue_df: DataFrame) -> DataFrame:
    return aggregate_queue_traffic(
        compute_wait_times(queue_df), SECONDS_PER_HOUR
    ).select(
        time_bucket_start("period", SECONDS_PER_HOUR).alias("hour_start"),
        "arrivals",
        "departures",
        "depth",
        "mean_wait_seconds",
    )


def summarize_error_patterns(queue_df: DataFrame) -> DataFrame:
    """Group failed messages by interface and the first line of the reply, with numbers masked."""
    first_line = lower(substring_index(decode_reply(), "\n", 1))
    pattern = coalesce(trim(regexp_replace(first_line, "[0-9]+", "#")), lit(""))
    return (
        queue_df.filter(text_equals("status", FAILED))
        .groupBy(*normalize_columns("interface"), pattern.alias("pattern"))
        .agg(
            count("*").alias("messages"),
            count_distinct(normalize_text("branch")).alias("branches"),
            F.min("record_id").alias("example_id"),
        )
    )


def find_duplicate_waiting_messages(queue_df: DataFrame) -> DataFrame:
    """Return duplicate waiting plant messages, with the ID of the earliest copy in ``kept_id``.

    Payloads are compared by a SHA-256 digest of their full text to avoid shuffling them.
    """
    dedup_keys = ("interface", "branch", "digest")
    waiting_df = queue_df.filter(is_waiting() & is_filled("payload")).select(
        "record_id",
        *normalize_columns("interface", "branch"),
        sha2(normalize_text("payload"), 256).alias("digest"),
    )
    originals_df = (
        waiting_df.groupBy(*dedup_keys)
        .agg(F.min("record_id").alias("kept_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates_df = join_lookup(waiting_df, originals_df, dedup_keys, "inner")
    return duplicates_df.filter("record_id <> kept_id").select("record_id", "kept_id")


def aggregate_message_history(messages_df: DataFrame) -> DataFrame:
    """Return message counts and the latest message per ``doc_key``. Supports streaming input."""
    message_struct = struct(
        "record_id", *normalize_columns("status", "branch"), "return_text"
    )
    return (
        messages_df.groupBy("doc_key")
        .agg(
            count("*").alias("messages"),
            count_if(text_equals("status", WAITING)).alias("waiting"),
            count_if(text_equals("status", FAILED)).alias("failures"),
            max_by(message_struct, "record_id").alias("latest"),
        )
        .select(
            "doc_key",
            "messages",
            "waiting",
            "failures",
            col("latest.record_id").alias("last_id"),
            col("latest.status").alias("last_status"),
            "latest.branch",
            decode_reply("latest.return_text").alias("last_reply"),
        )
    )


def determine_next_queue_action(
    documents_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Determine whether to send, resend or wait on a queued message for each document."""
    action = first_match(
        {"send": col("messages").isNull(), "wait": col("waiting") > 0}, default="resend"
    )
    return documents_df.join(history_df, "doc_key", "left").select(
        "doc_key",
        zeroifnull("messages").alias("messages"),
        "last_id",
        "last_status",
        "last_reply",
        action.alias("action"),
    )


def _is_imported_since(day: date, start_time: str) -> Column:
    return text_equals("imported_on", day_text(day)) & (
        normalize_text("imported_at") >= normalize_literal(start_time)
    )
