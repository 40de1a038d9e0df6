import random
from collections import defaultdict

import pytest

from crosstally.functions.text_sql import STANDING, normalize_columns
from crosstally.operators.blocks import BLOCK_ROWS_CONF
from crosstally.plans.clusters import blocked_document_reach, document_clusters
from crosstally.plans.prechecks_sql import BLOCKING_MOVEMENT
from tests.support import count_rows_by_value, movement, run_duckdb_query

LINKS_SQL = f"""
FROM (SELECT {normalize_columns("doc_key", "order_id")}, ({BLOCKING_MOVEMENT}) IS TRUE AS blocks
      FROM stock_ledger WHERE {STANDING})
WHERE doc_key <> '' AND order_id <> ''"""


def brute_force_clusters(folder: str) -> tuple[dict, dict]:
    """Compute expected clusters and blocked-document reachability with a BFS from each document."""
    orders_by_doc, docs_by_order, blocked_docs = (
        defaultdict(set),
        defaultdict(set),
        set(),
    )
    for document, order, is_blocking in count_rows_by_value(
        run_duckdb_query(LINKS_SQL, folder)
    ):
        orders_by_doc[document].add(order)
        docs_by_order[order].add(document)
        blocked_docs |= {document} if is_blocking else set()
    clusters, nearest_blocked = [], []
    for start in orders_by_doc:
        hops, queue = {start: 0}, [start]
        for current in queue:
            for neighbor in set().union(
                *(docs_by_order[order] for order in orders_by_doc[current])
            ) - set(hops):
                hops[neighbor] = hops[current] + 1
                queue.append(neighbor)
        clusters.append(
            (
                start,
                min(hops),
                len(hops),
                len(set().union(*map(orders_by_doc.get, hops))),
            )
        )
        if candidates := [
            (hops[document], document) for document in blocked_docs & set(hops)
        ]:
            nearest_blocked.append((start, *min(candidates)))
    return dict.fromkeys(clusters, 1), dict.fromkeys(nearest_blocked, 1)


def assert_matches_brute_force(spark, folder: str) -> None:
    expected_clusters, expected_reach = brute_force_clusters(folder)
    assert count_rows_by_value(document_clusters(spark, folder)) == expected_clusters
    assert count_rows_by_value(blocked_document_reach(spark, folder)) == expected_reach


def make_ledger(edges: list[tuple[str, str]], blocked_docs: set[str]) -> list[dict]:
    return [
        movement(
            n,
            key,
            order_id=order,
            observation="ORIGEM.PLEA001" if key in blocked_docs else "",
        )
        for n, (key, order) in enumerate(edges)
    ]


@pytest.mark.parametrize("data", ["messy_data", "sample_data"])
def test_matches_brute_force_on_datasets(spark, request, data):
    assert_matches_brute_force(spark, request.getfixturevalue(data))


def test_graph_without_edges(spark, extract):
    assert_matches_brute_force(spark, extract(stock_ledger=[movement(1, "D1")]))


@pytest.mark.parametrize(
    "stride", [1, 389], ids=["orders in sequence", "orders scattered"]
)
def test_long_chain_with_distance_tie_at_midpoint(spark, extract, stride):
    # The first key sorts before the last by code point, but after it in UTF-16 order.
    keys = ["～", *(f"D{n}" for n in range(399)), "\U0001f404"]
    edges = [
        (key, f"O{(n + offset) * stride % 1000:04}")
        for n, key in enumerate(keys)
        for offset in (0, 1)
    ]
    assert_matches_brute_force(
        spark, extract(stock_ledger=make_ledger(edges, {keys[0], keys[-1]}))
    )


def test_shuffled_chain_and_high_degree_order_with_small_block_size(
    spark, extract, configure, scratch_tables
):
    configure({BLOCK_ROWS_CONF: "12"})
    node_ids = random.Random(3).sample(range(1000), 41)
    edges = [
        (f"D{node_ids[n]}", f"O{node_ids[n + offset] * 37 % 1000}")
        for n in range(40)
        for offset in (0, 1)
    ]
    edges += [(f"S{n}", "STANDING") for n in range(40)] + [
        (f"D{node_ids[0]}", "STANDING")
    ]
    blocked_docs = {f"D{node_id}" for node_id in node_ids[1:40:6]}
    assert_matches_brute_force(
        spark, extract(stock_ledger=make_ledger(edges, blocked_docs))
    )
    assert scratch_tables() <= 13
