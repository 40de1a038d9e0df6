import math
from datetime import datetime, timedelta
from statistics import fmean, median

import pytest

from crosstally.functions.text_sql import IMPORT_TIME, normalize_text, normalize_columns
from crosstally.learning.failure_risk import learn_item_failure_risk
from crosstally.learning.pair_yield import learn_pair_yield
from crosstally.learning.queue_wait import learn_queue_wait
from crosstally.plans.items_sql import ITEM_ROWS
from tests.messy import generate_messy_tables
from tests.support import (
    MASTER_DATA,
    count_rows_by_value,
    get_file_mtimes,
    make_header,
    line,
    message,
    run_duckdb_query,
    records,
    stored,
)

ITEM_FAILURES_SQL = f"""
SELECT direction, doc_key, item_no, bool_or(verdict <> 8) AS failed,
       min(stock_date) < '2023-08-01' AS past
FROM ({ITEM_ROWS}) WHERE item_no IS NOT NULL GROUP BY ALL"""

WAIT_TIMES_SQL = f"""
SELECT record_id, date_sub('second', came, processed_at) AS wait_seconds,
       came < '2023-08-01' AS past
FROM (SELECT *, {IMPORT_TIME} AS came FROM integration_queue) WHERE processed_at >= came"""

LOTS_SQL = f"""
SELECT doc_key, item_no, sum(qty_pri) FILTER (sub_item = 0) AS raw_qty,
       sum(qty_pri) FILTER (sub_item > 0) AS finished_qty, dated < '2023-08-01' AS past
FROM (SELECT DISTINCT * REPLACE ({normalize_columns("doc_key", "product")}) FROM inbound_items)
JOIN (SELECT {normalize_columns("doc_key")}, min(moved_on) AS dated FROM inbound_headers
      WHERE {normalize_text("mv_type")} = 'T817' GROUP BY ALL) USING (doc_key)
WHERE item_no IS NOT NULL GROUP BY ALL HAVING raw_qty > 0 AND finished_qty > 0"""

OCTOBER_TIMESTAMP = datetime(2023, 10, 27, 12)


def load_dataset_split(sql: str, folder: str, past: bool):
    return run_duckdb_query(
        f"SELECT * EXCLUDE (past) FROM ({sql}) WHERE past = {past}", folder
    )


def scored(spark, job, sql: str, folder: str, output: str | None = None) -> list[dict]:
    """Run the job, assert that it scores exactly the holdout set, and return the scored rows."""
    result = job(spark, folder, output=output).toArrow()
    holdout = load_dataset_split(sql, folder, past=False)
    assert count_rows_by_value(result, *holdout.column_names) == count_rows_by_value(
        holdout
    )
    return records(result)


def test_failure_risk_beats_constant_baseline(spark, sample_data, output):
    rows = scored(
        spark, learn_item_failure_risk, ITEM_FAILURES_SQL, sample_data, output
    )
    failure_rate = fmean(
        load_dataset_split(ITEM_FAILURES_SQL, sample_data, past=True)[
            "failed"
        ].to_pylist()
    )
    brier_score = fmean((row["risk"] - row["failed"]) ** 2 for row in rows)
    baseline_brier_score = fmean((failure_rate - row["failed"]) ** 2 for row in rows)
    assert all(0 <= row["risk"] <= 1 for row in rows)
    assert brier_score < 0.9 * baseline_brier_score
    (reported_metrics,) = count_rows_by_value(
        stored(f"{output}/failure_risk/scoring-1", "evaluation")
    )
    assert reported_metrics == pytest.approx(
        (len(rows), brier_score, baseline_brier_score)
    )


def test_queue_wait_beats_median_baseline(spark, sample_data):
    rows = scored(spark, learn_queue_wait, WAIT_TIMES_SQL, sample_data)
    median_wait = median(
        load_dataset_split(WAIT_TIMES_SQL, sample_data, past=True)[
            "wait_seconds"
        ].to_pylist()
    )

    def mean_abs_log_error(predict) -> float:
        return fmean(
            abs(math.log1p(predict(row)) - math.log1p(row["wait_seconds"]))
            for row in rows
        )

    assert mean_abs_log_error(
        lambda row: row["predicted_seconds"]
    ) < 0.8 * mean_abs_log_error(lambda row: median_wait)


def test_pair_yield_is_mostly_within_tolerance_and_flags_outliers(spark, sample_data):
    rows = scored(spark, learn_pair_yield, LOTS_SQL, sample_data)
    ratios = [row["predicted_qty"] / float(row["finished_qty"]) for row in rows]
    assert fmean(abs(ratio - 1) <= 0.08 for ratio in ratios) > 0.8
    assert [row["suspect"] for row in rows] == [
        not 0.5 <= ratio <= 2 for ratio in ratios
    ]
    assert any(row["suspect"] for row in rows)


def longer_wait(row: dict) -> dict:
    is_processed_last_day_import = (
        row["imported_on"] == "20231027" and row["processed_at"] is not None
    )
    is_late = is_processed_last_day_import and row[
        "processed_at"
    ] > OCTOBER_TIMESTAMP + timedelta(hours=12)
    return (
        row | {"processed_at": row["processed_at"] + timedelta(seconds=1)}
        if is_late
        else row
    )


@pytest.mark.parametrize(
    ("job", "sql", "prediction", "table", "alter"),
    [
        (
            learn_item_failure_risk,
            ITEM_FAILURES_SQL,
            "risk",
            "stock_ledger",
            lambda row: row | {"qty": 77},
        ),
        (
            learn_queue_wait,
            WAIT_TIMES_SQL,
            "predicted_seconds",
            "integration_queue",
            longer_wait,
        ),
        (
            learn_pair_yield,
            LOTS_SQL,
            "predicted_qty",
            "inbound_items",
            lambda row: (
                row | {"qty_pri": 11}
                if row["sub_item"] and row["qty_pri"] == 10
                else row
            ),
        ),
    ],
    ids=["risk", "wait", "yield"],
)
def test_saved_model_scores_without_label_leakage(
    spark, extract, output, job, sql, prediction, table, alter
):
    tables = generate_messy_tables(seed=5)
    original_rows = scored(spark, job, sql, extract(**tables), output)
    saved_mtimes = get_file_mtimes(output)
    altered_folder = extract(**tables | {table: [alter(row) for row in tables[table]]})
    altered_rows = scored(spark, job, sql, altered_folder, output)

    assert saved_mtimes.items() <= get_file_mtimes(output).items()
    assert sorted(map(str, original_rows)) != sorted(map(str, altered_rows))
    assert sorted(row[prediction] for row in original_rows) == sorted(
        row[prediction] for row in altered_rows
    )


def test_message_wait_does_not_leak_into_its_own_prediction(spark, extract, output):
    def predict_wait(hours: int) -> float:
        # No message arrives later, so this one's processed_at affects no other message's queue load.
        last_message = message(
            -1, imported_on="20231130", processed_at=datetime(2023, 11, 30, 12 + hours)
        )
        folder = extract(
            integration_queue=[
                *generate_messy_tables(seed=5)["integration_queue"],
                last_message,
            ]
        )
        scores_df = learn_queue_wait(spark, folder, output=output).filter(
            "record_id = -1"
        )
        return scores_df.first().predicted_seconds

    assert predict_wait(hours=0) == predict_wait(hours=9)


@pytest.mark.parametrize(
    "job", [learn_item_failure_risk, learn_queue_wait, learn_pair_yield]
)
def test_scores_are_finite_without_training_data(spark, extract, job):
    holdout_dates = {"stock_date": OCTOBER_TIMESTAMP, "moved_on": OCTOBER_TIMESTAMP}
    folder = extract(
        **MASTER_DATA,
        inbound_headers=[
            make_header("D1", **holdout_dates),
            make_header("LOT", mv_type="T817", **holdout_dates),
        ],
        inbound_items=[line("D1"), line("LOT"), line("LOT", sub_item=1)],
        integration_queue=[message(1, processed_at=OCTOBER_TIMESTAMP)],
    )
    (row,) = count_rows_by_value(job(spark, folder))
    assert None not in row
    assert all(math.isfinite(value) for value in row if isinstance(value, float))
