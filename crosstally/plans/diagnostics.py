"""Jobs that diagnose discrepancies between the plant and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import diagnostics
from crosstally.operators.ledger import (
    get_item_postings,
    get_pair_postings,
    aggregate_pair_postings,
)
from crosstally.plans.inputs import build_item_reconciliation
from crosstally.sources.extract import Extract


def ledger_without_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned ledger postings that have no source document line."""
    extract = Extract(spark, data_dir)
    return diagnostics.find_orphan_postings(
        extract.table("stock_ledger"), extract.items()
    )


def unmapped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List plant products with no ERP code, their impact, and a code inferred from the ledger."""
    pairings_df = build_item_reconciliation(Extract(spark, data_dir)).product_pairings()
    return diagnostics.suggest_mappings(pairings_df)


def wrong_product_pairs(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Rank the products most often posted instead of each ERP product, keeping the top ``places``."""
    pairings_df = build_item_reconciliation(Extract(spark, data_dir)).product_pairings()
    return diagnostics.rank_substitutes(pairings_df, places)


def unpaired_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders without exactly one raw and one finished movement, using only the ledger."""
    ledger_df = Extract(spark, data_dir).table("stock_ledger")
    return diagnostics.find_inconsistent_orders(
        aggregate_pair_postings(get_pair_postings(ledger_df))
    )


def stock_gap_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative stock difference between plant and ledger per branch and product."""
    reconciliation = build_item_reconciliation(Extract(spark, data_dir))
    return diagnostics.compute_running_stock_gap(
        reconciliation.lines, reconciliation.postings
    )


def month_cutoff_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize postings whose ledger month differs from the plant month, for month-end close."""
    extract = Extract(spark, data_dir)
    postings_df = get_item_postings(extract.table("stock_ledger"))
    return diagnostics.summarize_cross_month_postings(extract.headers(), postings_df)


def lines_changed_since_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose quantity changed since last sent. These need a resend, not an ERP fix."""
    extract = Extract(spark, data_dir)
    return diagnostics.find_lines_changed_since_sent(
        extract.table("integration_queue"), extract.items()
    )


def postings_on_closed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prematurely closed production orders: those with movements after their closing date."""
    extract = Extract(spark, data_dir)
    ledger_df = extract.table("stock_ledger")
    orders_df = extract.table("production_orders")
    return diagnostics.find_movements_after_closing(ledger_df, orders_df)
