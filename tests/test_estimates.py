from bisect import bisect_left, bisect_right

import pytest

from crosstally.functions.text_sql import (
    STANDING,
    day,
    normalize_text,
    normalize_columns,
)
from crosstally.plans import estimates
from crosstally.plans.pairs_sql import HEADERS
from tests.support import count_rows_by_value, run_duckdb_query, records

DISTINCT_COUNTS_SQL = f"""
SELECT ['month', 'branch', NULL, 'all'][grouping(branch, month) + 1] AS grain, branch, month,
       count(*) AS movements, count(DISTINCT nullif(doc_key, '')) AS documents,
       count(DISTINCT nullif(order_id, '')) AS order_count
FROM (SELECT {normalize_columns("branch", "doc_key", "order_id")}, {normalize_text("left(issued_on, 6)")} AS month
      FROM stock_ledger WHERE {STANDING})
GROUP BY ROLLUP (branch, month)"""

LAGS_SQL = f"""
SELECT branch, mv_code, list(lag ORDER BY lag) AS lags
FROM (SELECT {normalize_columns("branch", "mv_code")},
             date_sub('second', ({day("issued_on")})::TIMESTAMP, inserted_at) AS lag
      FROM stock_ledger WHERE {STANDING})
WHERE lag IS NOT NULL GROUP BY ALL"""

UNPOSTED_DOCUMENTS_SQL = f"""
SELECT DISTINCT direction, {normalize_columns("doc_key")} FROM ({HEADERS}) h
ANTI JOIN (FROM stock_ledger WHERE {STANDING}) m ON {normalize_text("m.doc_key")} = {normalize_text("h.doc_key")}"""


@pytest.fixture(params=["messy_data", "sample_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    approx = {
        row[:4]: row[4:]
        for row in count_rows_by_value(estimates.approx_ledger_distincts(spark, folder))
    }
    exact = {
        row[:4]: row[4:]
        for row in count_rows_by_value(run_duckdb_query(DISTINCT_COUNTS_SQL, folder))
    }
    assert approx.keys() == exact.keys()
    for key, counts in exact.items():
        assert approx[key] == pytest.approx(counts, rel=0.05, abs=3)


def test_empty_ledger_returns_grand_total_row(spark, extract):
    assert count_rows_by_value(estimates.approx_ledger_distincts(spark, extract())) == {
        ("all", None, None, 0, 0, 0): 1,
    }


def test_lag_quantiles_are_within_rank_tolerance(spark, folder):
    exact = {
        (row["branch"], row["mv_code"]): row["lags"]
        for row in records(run_duckdb_query(LAGS_SQL, folder))
    }
    approx = {
        row[:2]: row[2:]
        for row in count_rows_by_value(estimates.approx_posting_lag(spark, folder))
    }
    assert approx.keys() == exact.keys()
    for key, (count, *quantiles) in approx.items():
        lags, tolerance = exact[key], 0.005 * count + 1
        assert count == len(lags)
        assert quantiles == sorted(quantiles)
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            assert lag in lags
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_approx_unposted_documents_match_exact_anti_join(spark, folder):
    assert count_rows_by_value(
        estimates.approx_unposted_documents(spark, folder)
    ) == count_rows_by_value(run_duckdb_query(UNPOSTED_DOCUMENTS_SQL, folder))
