"""Monitoring jobs for the integration queue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crosstally.codes import EXTRACT_TIME, PLANT, WAITING
from crosstally.operators import queue
from crosstally.operators.messages import filter_plant_messages, with_document_key
from crosstally.operators.queue import QueueMonitor
from crosstally.plans.inputs import build_item_reconciliation, build_pair_reconciliation
from crosstally.sources.extract import Extract

EXTRACT_DAY_WATCH = QueueMonitor(day=EXTRACT_TIME.date(), since="11:50")


def queue_monitor(
    spark: SparkSession, data_dir: str, watch: QueueMonitor = EXTRACT_DAY_WATCH
) -> DataFrame:
    """Return one day's messages for an interface and branch, with decoded replies."""
    return queue.with_decoded_reply(
        _read_queue(spark, data_dir).filter(watch.condition())
    )


def queue_backlog(
    spark: SparkSession, data_dir: str, origin: str = PLANT, waiting: str = WAITING
) -> DataFrame:
    """Return an origin's waiting messages, to check whether a backlog is delaying integration."""
    backlog_df = _read_queue(spark, data_dir).filter(queue.is_waiting(origin, waiting))
    return queue.with_decoded_reply(backlog_df)


def queue_backlog_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count waiting messages by age bucket for each origin, branch and interface."""
    return queue.count_backlog_by_age(_read_queue(spark, data_dir), as_of)


def queue_depth_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly queue depth and the mean wait time of each hour's arrivals."""
    return queue.compute_hourly_depth(_read_queue(spark, data_dir))


def queue_error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed messages by error pattern to show the causes of integration failures."""
    return queue.summarize_error_patterns(_read_queue(spark, data_dir))


def failing_documents_last_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join failing documents to their message history to avoid resending those still queued."""
    extract = Extract(spark, data_dir)
    pair_failures_df = build_pair_reconciliation(extract).divergent_documents()
    item_failures_df = build_item_reconciliation(extract).failing().select("doc_key")
    history_df = queue.aggregate_message_history(
        with_document_key(filter_plant_messages(_read_queue(spark, data_dir)))
    )
    return queue.determine_next_queue_action(
        pair_failures_df.union(item_failures_df).distinct(), history_df
    )


def _read_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extract(spark, data_dir).table("integration_queue")
