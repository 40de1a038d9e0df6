"""Jobs that analyze the graph of documents linked by shared production orders."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators.clusters import cluster_documents, find_nearest_blockers
from crosstally.sources.extract import Extract


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by shared orders, since reversing one affects the others."""
    return cluster_documents(Extract(spark, data_dir).table("stock_ledger"))


def blocked_document_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest blocked document for each document affected by a blocking movement."""
    return find_nearest_blockers(Extract(spark, data_dir).table("stock_ledger"))
