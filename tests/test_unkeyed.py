import random
from datetime import date, timedelta

import pytest

from crosstally.operators import unkeyed
from crosstally.operators.blocks import BLOCK_ROWS_CONF
from crosstally.plans.unkeyed import unkeyed_posting_assignment
from crosstally.plans.unkeyed_sql import UNKEYED_POSTING_CANDIDATES
from tests.support import count_rows_by_value, run_duckdb_query

MATCH_GROUP_SCHEMA = "mv_code STRING, product STRING, branch STRING, qty INT, day DATE"


def match_sequentially(candidates) -> dict:
    """Return the reference greedy one-to-one matching, ordered by days apart, then record ID."""
    matched, assignments = set(), {}
    for *item, record_id, days_apart in sorted(
        count_rows_by_value(candidates), key=lambda row: (row[4], row[3], row)
    ):
        if not {tuple(item), record_id} & matched:
            matched |= {tuple(item), record_id}
            assignments[(*item, record_id, days_apart)] = 1
    return assignments


def stack(product: str, day_offset: int) -> tuple:
    return ("010", product, "0102", 1, date(2023, 3, 1) + timedelta(day_offset))


def create_match_inputs(spark, items: list[tuple], postings: list[tuple]):
    item_rows = [
        ("IN", doc_key, 1, *stack(product, day + offset), abs(offset))
        for doc_key, product, day in items
        for offset in range(-2, 3)
    ]
    item_schema = f"direction STRING, doc_key STRING, item_no INT, {MATCH_GROUP_SCHEMA}, days_apart INT"
    posting_rows = [
        (*stack(*posting), record_id) for record_id, posting in enumerate(postings)
    ]
    posting_schema = f"{MATCH_GROUP_SCHEMA}, record_id LONG"
    return spark.createDataFrame(item_rows, item_schema), spark.createDataFrame(
        posting_rows, posting_schema
    )


@pytest.mark.parametrize("data", ["messy_data", "sample_data"])
def test_assignment_matches_sequential_reference(spark, request, data):
    input_dir = request.getfixturevalue(data)
    expected = match_sequentially(
        run_duckdb_query(UNKEYED_POSTING_CANDIDATES, input_dir)
    )
    assert count_rows_by_value(unkeyed_posting_assignment(spark, input_dir)) == expected


@pytest.mark.parametrize(
    "block_rows", ["20", "1000"], ids=["contests too large", "contests fit"]
)
@pytest.mark.parametrize("seed", [1, 2])
def test_conflicting_candidates_match_sequential_reference(
    spark, configure, seed, block_rows
):
    configure({BLOCK_ROWS_CONF: block_rows})
    rng = random.Random(seed)
    items = [
        (f"D{rng.randrange(50)}", rng.choice("ABC"), rng.randrange(8))
        for _ in range(60)
    ]
    postings = [(rng.choice("ABC"), rng.randrange(8)) for _ in range(40)]
    items_df, postings_df = create_match_inputs(spark, items, postings)
    assert count_rows_by_value(
        unkeyed.assign_postings(items_df, postings_df)
    ) == match_sequentially(unkeyed.find_candidate_postings(items_df, postings_df))


def test_large_match_group_is_assigned_in_order(spark, configure):
    configure({BLOCK_ROWS_CONF: "1000"})
    group_size = 3000
    items_df, postings_df = create_match_inputs(
        spark,
        [(f"D{n:04}", "A", 1) for n in range(group_size)],
        [("A", 0)] * group_size,
    )
    expected = {("IN", f"D{n:04}", 1, n, 1): 1 for n in range(group_size)}
    assert (
        count_rows_by_value(unkeyed.assign_postings(items_df, postings_df)) == expected
    )


def test_long_dependency_chains_resolve_in_one_pass(spark, configure, monkeypatch):
    configure({BLOCK_ROWS_CONF: "2000"})
    monkeypatch.setattr(
        unkeyed, "_certain_matches", lambda *_: pytest.fail("took a second pass")
    )
    chain_positions = [
        (f"P{chain_id}", n) for chain_id in range(20) for n in range(300)
    ]
    items = [(f"{product}-{n:03}", product, 2 * n) for product, n in chain_positions]
    items_df, postings_df = create_match_inputs(
        spark, items, [(product, 2 * n + 1) for product, n in chain_positions]
    )
    assert count_rows_by_value(
        unkeyed.assign_postings(items_df, postings_df)
    ) == match_sequentially(unkeyed.find_candidate_postings(items_df, postings_df))


def test_assignment_is_empty_without_candidates(spark):
    assert unkeyed.assign_postings(
        *create_match_inputs(spark, [("D1", "A", 0)], [("A", 3)])
    ).isEmpty()
