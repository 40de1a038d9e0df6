"""Tests for multi-stage batch jobs that can resume after an interruption."""

from datetime import date
from pathlib import Path

import pytest

from crosstally.plans import nightly_sql
from crosstally.plans.issues import open_issues_run
from crosstally.plans.nightly import nightly_reconciliation
from crosstally.sources.publish import OutputConflict
from tests.support import (
    MASTER_DATA,
    assert_same_rows,
    count_rows_by_value,
    append_stream_file,
    get_file_mtimes,
    make_header,
    line,
    movement,
    run_duckdb_query,
    stored,
)


def test_nightly_run_skips_completed_stages_on_resume(
    spark, small_data, output, stopped
):
    with stopped("failing_items"):
        nightly_reconciliation(spark, small_data, output, "night")
    mtimes_before = get_file_mtimes(output)
    assert Path(output, "night", "reconcile_items_in").exists()
    assert not Path(output, "night", "manifest").exists()

    manifest_df = nightly_reconciliation(spark, small_data, output, "night")
    assert mtimes_before.items() <= get_file_mtimes(output).items()
    assert_same_rows(
        manifest_df, run_duckdb_query(nightly_sql.NIGHTLY_RECONCILIATION, small_data)
    )
    for stage, sql in nightly_sql.STAGES.items():
        assert_same_rows(
            stored(Path(output, "night", stage), "rows"),
            run_duckdb_query(sql, small_data),
        )


def test_nightly_rerun_rejects_changed_inputs(spark, extract, output):
    folder = extract()
    assert count_rows_by_value(
        nightly_reconciliation(spark, folder, output, "night"), "row_count"
    ) == {(0,): 8}
    append_stream_file(folder, "stock_ledger", [movement(1, "D1")])
    with pytest.raises(OutputConflict):
        nightly_reconciliation(spark, folder, output, "night")


def test_rejects_path_traversal_in_run_id(spark, extract, output):
    with pytest.raises(ValueError, match="may only hold"):
        nightly_reconciliation(spark, extract(), output, "../elsewhere")


def test_issue_is_opened_resolved_and_reopened(spark, extract, output, stopped):
    folder = extract(
        **MASTER_DATA, inbound_headers=[make_header("D1")], inbound_items=[line("D1")]
    )

    def run_job(run_number: int, cutoff: date | None = None):
        issues_df = open_issues_run(spark, folder, run_number, output, cutoff)
        return list(
            count_rows_by_value(
                issues_df, "first_run", "last_run", "runs_failing", "state"
            ).elements()
        )

    assert run_job(1, cutoff=date(2023, 3, 1)) == []
    assert run_job(2) == [(2, 2, 1, "open")]
    append_stream_file(folder, "stock_ledger", [movement(1, "D1")])
    assert run_job(2) == [(2, 2, 1, "open")]
    assert run_job(3) == [(2, 2, 1, "resolved")]
    append_stream_file(folder, "stock_ledger", [movement(2, "D1")])
    with stopped("run-5"):
        run_job(5)
    assert run_job(5) == [(2, 5, 2, "open")]
    with pytest.raises(ValueError, match="can't follow"):
        run_job(4)
