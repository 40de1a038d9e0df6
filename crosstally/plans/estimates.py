"""Jobs that compute approximate results, with a small bounded error, in a single ledger scan."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import estimates
from crosstally.sources.extract import Extract


def approx_ledger_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct document and order counts in the ledger by branch, month and overall."""
    return estimates.estimate_distinct_counts(
        Extract(spark, data_dir).table("stock_ledger")
    )


def approx_posting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting lag quantiles, to help decide when a day is safe to reconcile."""
    return estimates.estimate_lag_quantiles(
        Extract(spark, data_dir).table("stock_ledger")
    )


def approx_unposted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for documents that were never posted to the ledger, with no false positives."""
    extract = Extract(spark, data_dir)
    return estimates.find_unposted_by_hash(
        extract.headers(), extract.table("stock_ledger")
    )
