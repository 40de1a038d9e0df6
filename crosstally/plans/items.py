"""Jobs that reconcile production documents against the ledger at item level."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.codes import INBOUND, OUTBOUND
from crosstally.operators.items import ITEM_KEY, summarize_items
from crosstally.operators.ledger import (
    get_item_postings,
    aggregate_item_postings,
    unreadable_item_postings,
)
from crosstally.plans.findings import report
from crosstally.plans.inputs import build_item_reconciliation
from crosstally.sources.extract import Extract


def ledger_by_item(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    """Aggregate active (not deleted or reversed) ledger movements by document item.

    Movements with an unparseable item number or date are reported in the ``reports`` folder.
    """
    ledger_df = Extract(spark, data_dir).table("stock_ledger")
    report(unreadable_item_postings(ledger_df), "unreadable_item_postings", reports)
    return aggregate_item_postings(get_item_postings(ledger_df))


def reconcile_items_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile outbound production lines against the ledger and assign each a verdict."""
    return (
        build_item_reconciliation(Extract(spark, data_dir), [OUTBOUND])
        .rows()
        .drop("direction")
    )


def reconcile_items_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile inbound production lines against the ledger and assign each a verdict."""
    return (
        build_item_reconciliation(Extract(spark, data_dir), [INBOUND])
        .rows()
        .drop("direction")
    )


def reconcile_items_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the item reconciliation as each verdict's share by direction, branch and month."""
    return summarize_items(
        build_item_reconciliation(Extract(spark, data_dir)).tallies()
    )


def failing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of items that need repair, across both directions, all branches and dates."""
    return (
        build_item_reconciliation(Extract(spark, data_dir)).failing().select(*ITEM_KEY)
    )
