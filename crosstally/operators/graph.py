"""Connected components and shortest paths over distinct, undirected edges between ``a`` and ``b``.

Edges are range-partitioned by ``b`` into blocks of bounded size. Each block is solved in memory,
and only results that cross block boundaries are exchanged. When connected ``b`` nodes have adjacent
keys, as orders do, a long chain takes one iteration per block it crosses instead of one per edge.
The edges of a high-degree node are spread across many blocks.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct, when

from crosstally.operators.blocks import block_rows, lowest_connected, nearest_seed
from crosstally.operators.joins import semi_join, join_lookup
from crosstally.operators.ordering import BLOCK_COLUMN, assign_range_blocks
from crosstally.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    materialize_with_count,
    release_materialized,
)

# Number of per-iteration label updates to accumulate before compacting them into one table.
_CHECKPOINT_INTERVAL = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node of its component as ``root``.

    If blocks assign different roots to a node, those roots are connected in a smaller graph that
    is solved recursively.
    """
    edges, edge_count = materialize_with_count(edges.select("a", "b"))
    num_blocks = _block_count(edges.sparkSession, edge_count)
    node_type = edges.schema["a"].dataType.simpleString()
    partitioned = (
        edges.repartitionByRange(num_blocks, "b", "a")
        if num_blocks > 1
        else edges.coalesce(1)
    )
    roots = materialize(
        partitioned.mapInArrow(lowest_connected, f"node {node_type}, root {node_type}")
    )
    release_materialized(edges)
    if num_blocks == 1:
        return roots
    min_roots = roots.groupBy("node").agg(
        F.min("root").alias("b"), F.max("root").alias("highest")
    )
    root_edges = join_lookup(
        roots, min_roots.filter("b <> highest"), ["node"], "inner"
    ).filter("root <> b")
    root_components = connected_components(
        root_edges.selectExpr("root AS a", "b").distinct()
    )
    merged = join_lookup(
        min_roots, root_components.withColumnRenamed("node", "b"), ["b"]
    )
    result = materialize(merged.selectExpr("node", "coalesce(root, b) AS root"))
    release_materialized(roots, root_components)
    return result


def find_nearest_sources(edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``steps``.

    Ties go to the smallest source. The ``from_source`` column flags edges whose node ``a`` is a
    source. Components without a source are dropped, and those that fit in one block are solved in
    a single pass. The blocks of a larger component iteratively exchange the labels of their
    boundary nodes, sending only labels that improved in the previous iteration.
    """
    edges = materialize_with_cleanup(
        edges.sparkSession, lambda: _partition_by_component(materialize(edges))
    )
    source_edges = edges.filter("from_source")
    seeds = source_edges.selectExpr("block", "a AS node", "0L AS steps", "a AS source")
    labels = materialize(_propagate_labels(edges, seeds))
    shared_nodes = labels.groupBy("node").count().filter("count > 1")
    boundary, boundary_count = materialize_with_count(
        semi_join(labels, shared_nodes, ["node"])
    )
    if boundary_count:
        block_edges = materialize(semi_join(edges, boundary, ["block"]))
        labels = labels.union(
            _propagate_labels(
                block_edges,
                _labels_to_seeds(
                    _resolve_boundary_labels(block_edges, boundary), boundary
                ),
            )
        )
    return _select_best_labels(labels).select("node", "best.*")


def _partition_by_component(edges: DataFrame) -> DataFrame:
    """Assign the edges reachable from a source to blocks, splitting only oversized components."""
    spark = edges.sparkSession
    roots = connected_components(edges).withColumnRenamed("node", "a")
    edges_with_root, edge_count = materialize_with_count(
        join_lookup(edges, roots, ["a"])
    )
    component_sizes = edges_with_root.groupBy("root").agg(
        count("*").alias("size"), bool_or("from_source").alias("has_source")
    )
    reachable = join_lookup(
        edges_with_root, component_sizes.filter("has_source"), ["root"], "inner"
    )
    sort_keys = ["root", when(col("size") > block_rows(spark), struct("b", "a"))]
    num_blocks = max(
        _block_count(spark, edge_count), spark.sparkContext.defaultParallelism
    )
    return assign_range_blocks(reachable, sort_keys, num_blocks).select(
        col(BLOCK_COLUMN).alias("block"), *edges.columns
    )


def _resolve_boundary_labels(edges: DataFrame, boundary: DataFrame) -> DataFrame:
    """Propagate labels until convergence and return those of the nodes shared between blocks."""
    frontier, frontier_size = materialize_with_count(_select_best_labels(boundary))
    updates = [frontier]
    while frontier_size:
        seeds = _labels_to_seeds(frontier, boundary)
        reached = _propagate_labels(semi_join(edges, seeds, ["block"]), seeds).filter(
            "steps IS NOT NULL"
        )
        candidates = materialize(
            _select_best_labels(semi_join(reached, boundary, ["node"]))
        )
        current = _min_label_per_node(
            semi_join(reduce(DataFrame.union, updates), candidates, ["node"])
        )
        compared = join_lookup(
            candidates, current.withColumnRenamed("best", "known"), ["node"]
        )
        improved = compared.filter("known IS NULL OR best < known").drop("known")
        frontier, frontier_size = materialize_with_count(improved)
        release_materialized(candidates)
        if len(updates) == _CHECKPOINT_INTERVAL:
            compacted = materialize(
                _min_label_per_node(reduce(DataFrame.union, updates))
            )
            release_materialized(*updates)
            updates = [compacted]
        updates.append(frontier)
    return _min_label_per_node(reduce(DataFrame.union, updates))


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    return labels.groupBy("node").agg(F.min("best").alias("best"))


def _labels_to_seeds(labels: DataFrame, boundary: DataFrame) -> DataFrame:
    """Replicate each label to every block that contains its node."""
    block_labels = join_lookup(
        boundary.select("block", "node"), labels, ["node"], "inner"
    )
    return block_labels.select("block", "node", "best.*")


def _propagate_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    # Both sides may share lineage, so re-alias the columns to avoid ambiguous references.
    by_block = edges.select("block", "a", "b").toDF("block", "a", "b").groupBy("block")
    return by_block.cogroup(seeds.groupBy("block")).applyInArrow(
        nearest_seed, "block INT, node STRING, steps BIGINT, source STRING"
    )


def _select_best_labels(labels: DataFrame) -> DataFrame:
    reached = labels.filter("steps IS NOT NULL")
    return _min_label_per_node(
        reached.select("node", struct("steps", "source").alias("best"))
    )


def _block_count(spark: SparkSession, edge_count: int) -> int:
    return max(math.ceil(edge_count / block_rows(spark)), 1)
