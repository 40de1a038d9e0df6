"""Clustering of documents whose movements share production orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat, count_if, expr, lit

from crosstally.functions.logic import holds
from crosstally.functions.text import normalize_text, is_filled
from crosstally.operators.graph import connected_components, find_nearest_sources
from crosstally.operators.joins import join_lookup
from crosstally.operators.ledger import is_active_movement
from crosstally.operators.prechecks import MovementCheck

# The graph is bipartite (documents and orders) to avoid pairwise edges between an order's documents.
# These prefixes distinguish the two node types and make documents sort first.
_DOCUMENT_PREFIX = "D"
_ORDER_PREFIX = "O"


def cluster_documents(ledger: DataFrame) -> DataFrame:
    """Return each document with its cluster's smallest key, document count and order count."""
    nodes = connected_components(_build_edges(ledger))
    cluster_sizes = nodes.groupBy("root").agg(
        count_if(_is_document_node()).alias("cluster_documents"),
        count_if(~_is_document_node()).alias("cluster_orders"),
    )
    return join_lookup(
        nodes.filter(_is_document_node()), cluster_sizes, ["root"], "inner"
    ).select(
        _strip_node_prefix("node").alias("doc_key"),
        _strip_node_prefix("root").alias("cluster_key"),
        "cluster_documents",
        "cluster_orders",
    )


def find_nearest_blockers(ledger: DataFrame) -> DataFrame:
    """Return the nearest blocked document and its hop count for each document connected to one."""
    reachable_documents = find_nearest_sources(_build_edges(ledger)).filter(
        _is_document_node()
    )
    return reachable_documents.select(
        _strip_node_prefix("node").alias("doc_key"),
        expr("int(steps DIV 2) AS hops"),
        _strip_node_prefix("source").alias("nearest_blocked"),
    )


def _build_edges(ledger: DataFrame) -> DataFrame:
    return (
        ledger.filter(
            is_active_movement() & is_filled("doc_key") & is_filled("order_id")
        )
        .groupBy(
            concat(lit(_DOCUMENT_PREFIX), normalize_text("doc_key")).alias("a"),
            concat(lit(_ORDER_PREFIX), normalize_text("order_id")).alias("b"),
        )
        .agg(bool_or(holds(MovementCheck().condition())).alias("from_source"))
    )


def _is_document_node() -> Column:
    return col("node").startswith(_DOCUMENT_PREFIX)


def _strip_node_prefix(col_name: str) -> Column:
    return expr(f"substr({col_name}, 2)")
