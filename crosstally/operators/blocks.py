"""In-memory algorithms that run in a single task, on a block of rows sized by the caller.

This module is pickled by value and shipped to the executors, so it must not import from the rest
of the package.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark config key for the approximate maximum number of rows per block.
BLOCK_ROWS_CONF = "spark.crosstally.blockRows"
_DEFAULT_BLOCK_ROWS = 500_000

_UNREACHED = np.iinfo(np.int64).max


def block_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_ROWS_CONF, str(_DEFAULT_BLOCK_ROWS)))


def lowest_connected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its connected component within the block."""
    batches = list(batches)
    if not batches:
        return
    nodes, src, dst = _index_edges(pa.Table.from_batches(batches))
    yield pa.record_batch(
        {"node": nodes, "root": nodes.take(find_component_roots(len(nodes), src, dst))}
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component.

    Nodes are indexed from 0, and ``src`` and ``dst`` hold the endpoints of the undirected edges.
    """
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def nearest_seed(key: tuple[pa.Scalar], links: pa.Table, seeds: pa.Table) -> pa.Table:
    """Return the minimum (steps, source) for each node in a block, by multi-source BFS from seeds."""
    nodes, src, dst = _index_edges(links)
    tails = np.concatenate([src, dst])
    heads = np.concatenate([dst, src])
    neighbours = heads[np.argsort(tails)]
    degree = np.bincount(tails)
    end_offsets = np.cumsum(degree)

    # Pack (steps, source) into a single integer label that preserves the sort order.
    sources = _sorted_distinct(seeds["source"])
    stride = max(len(sources), 1)
    labels = np.full(len(nodes), _UNREACHED)
    seed_labels = seeds["steps"].to_numpy() * stride + _index_in(
        seeds["source"], sources
    )
    np.minimum.at(labels, _index_in(seeds["node"], nodes), seed_labels)

    frontier = np.flatnonzero(labels != _UNREACHED)
    while frontier.size:
        fanout = degree[frontier]
        reached = neighbours[
            np.repeat(end_offsets[frontier] - np.cumsum(fanout), fanout)
            + np.arange(fanout.sum())
        ]
        candidate_labels = np.repeat(labels[frontier] + stride, fanout)
        frontier = np.unique(reached[candidate_labels < labels[reached]])
        np.minimum.at(labels, reached, candidate_labels)

    unreached = labels == _UNREACHED
    return pa.table(
        {
            "block": pa.repeat(key[0], len(nodes)),
            "node": nodes,
            "steps": pa.array(labels // stride, mask=unreached),
            "source": sources.take(pa.array(labels % stride, mask=unreached)),
        }
    )


def deal_in_turn(claims: pa.Table, postings: pa.Table) -> pa.Table:
    """Greedily match postings to items one-to-one, in ascending order of ``days_apart``.

    At each distance, unmatched postings are processed in ``record_id`` order and assigned the
    smallest unmatched item with the same ``stack`` value.
    """
    candidates = defaultdict(list)
    for claim in claims.to_pylist():
        candidates[claim["days_apart"], claim["stack"]].append(
            tuple(claim["item"].values())
        )
    for items in candidates.values():
        items.sort(reverse=True)

    unmatched = {
        row["record_id"]: row["stack"]
        for row in postings.sort_by("record_id").to_pylist()
    }
    matches = {}
    for days_apart in sorted({days for days, _ in candidates}):
        for record_id, group_key in list(unmatched.items()):
            items = candidates.get((days_apart, group_key), [])
            while items and items[-1] in matches:
                items.pop()
            if items:
                item = items.pop()
                matches[item] = {
                    "item": item,
                    "record_id": record_id,
                    "days_apart": days_apart,
                }
                del unmatched[record_id]
    fields = [
        claims.field("item"),
        postings.field("record_id"),
        claims.field("days_apart"),
    ]
    return pa.Table.from_pylist(list(matches.values()), pa.schema(fields))


def distinct_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``record_id``."""
    for batch in batches:
        yield batch.take(np.unique(batch["record_id"], return_index=True)[1])


def _index_edges(links: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes, and both endpoints of each edge as indices into them."""
    nodes = _sorted_distinct(pa.chunked_array(links["a"].chunks + links["b"].chunks))
    return nodes, _index_in(links["a"], nodes), _index_in(links["b"], nodes)


def _sorted_distinct(values: pa.ChunkedArray) -> pa.Array:
    return pc.unique(values).sort()


def _index_in(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).to_numpy()
