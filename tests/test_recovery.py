from collections import Counter
from datetime import timedelta

import pytest

from crosstally.operators.booking import apply_ledger_changes
from crosstally.operators.items import ItemReconciliation
from crosstally.operators.joins import HOT_KEY_ROWS_CONF
from crosstally.operators.pairs import PairReconciliation
from crosstally.operators.skew import TASK_ROWS_CONF
from crosstally.operators.unkeyed import (
    possibly_covered,
    get_unkeyed_postings,
    find_candidate_groups,
)
from crosstally.plans.inputs import build_item_reconciliation
from crosstally.plans.items_sql import FAILING_ITEMS
from crosstally.plans.pairs_sql import DIVERGENT_DOCUMENTS
from crosstally.plans.recovery import integration_recovery
from crosstally.sources.extract import Extract
from tests.support import (
    DEFAULT_DATE,
    MASTER_DATA,
    count_rows_by_value,
    make_header,
    line,
    movement,
    run_duckdb_query,
    records,
)


def test_recovery_flags_failures_per_stage_without_redundant_passes(
    spark, messy_data, output, monkeypatch
):
    passes = []
    for reconciliation_cls in (ItemReconciliation, PairReconciliation):

        def spy_run(self, *args, original_run=reconciliation_cls._run):
            passes.append((type(self), self.selective))
            return original_run(self, *args)

        monkeypatch.setattr(reconciliation_cls, "_run", spy_run)

    report = records(integration_recovery(spark, messy_data, output=output))
    stage_folders = [
        messy_data,
        *(f"{output}/{name}" for name in ("corrections", "delivery", "repair")),
    ]
    for flow, sql in {"pair": DIVERGENT_DOCUMENTS, "item": FAILING_ITEMS}.items():
        for flag, stage_count in {
            "failed_before": 1,
            "failed_after_cleanup": 2,
            "fails_now": 4,
        }.items():
            flagged_keys = {
                (row["doc_key"],) for row in report if row["flow"] == flow and row[flag]
            }
            assert flagged_keys == set(
                count_rows_by_value(
                    run_duckdb_query(sql, *stage_folders[:stage_count]), "doc_key"
                )
            )
    assert Counter(passes) == {
        (ItemReconciliation, False): 2,
        (ItemReconciliation, True): 1,
        (PairReconciliation, False): 3,
        (PairReconciliation, True): 1,
    }


def test_item_broken_only_by_delivery_is_not_flagged_as_failed_after_cleanup(
    spark, extract
):
    folder = extract(
        **MASTER_DATA,
        inbound_headers=[make_header("LOT", mv_type="T817"), make_header("SAME_ID")],
        inbound_items=[line("LOT"), line("LOT", sub_item=1), line("SAME_ID")],
        stock_ledger=[
            movement(1, "SAME_ID"),
            movement(1, "LOT", pair_key="LOT-1", qty=3),
        ],
    )
    assert count_rows_by_value(integration_recovery(spark, folder)) == {
        ("pair", "LOT", True, True, False, 1, 2): 1
    }


@pytest.mark.parametrize(("task_rows", "shuffled"), [("100", False), ("2", True)])
def test_reversal_shuffles_ledger_only_above_task_row_threshold(
    spark, extract, configure, capsys, task_rows, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", TASK_ROWS_CONF: task_rows})
    ids = [-(2**63), 2**63 - 1, 0, *range(-600, 600)]
    ids_to_reverse = {*ids[:3], *ids[::7]}
    folder = extract(stock_ledger=[movement(n, "D1") for n in (*ids, None)])
    ledger_df = Extract(spark, folder).table("stock_ledger")
    updated_df = apply_ledger_changes(
        ledger_df,
        ledger_df.filter(ledger_df.record_id.isin(ids_to_reverse)),
        ledger_df.limit(0),
        DEFAULT_DATE,
    )
    updated_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffled
    expected_flags = Counter(
        (n, "S" if n in ids_to_reverse else " ") for n in (*ids, None)
    )
    assert count_rows_by_value(updated_df, "record_id", "reversed") == expected_flags


@pytest.mark.parametrize("hot_rows", ["2", "10000"])
def test_counted_tallies_include_line_count_per_item(
    spark, messy_data, configure, hot_rows
):
    configure({HOT_KEY_ROWS_CONF: hot_rows})
    reconciliation = build_item_reconciliation(Extract(spark, messy_data))
    expected_counts = {
        (*item, count)
        for item, count in count_rows_by_value(
            reconciliation.lines, "doc_key", "item_no"
        ).items()
    }
    assert (
        set(
            count_rows_by_value(
                reconciliation.counted_tallies(), "doc_key", "item_no", "item_lines"
            )
        )
        == expected_counts
    )


def test_unkeyed_postings_match_items_within_five_days_across_full_year(spark, extract):
    document_days = range(365)
    posting_days = range(0, 365, 13)
    folder = extract(
        **MASTER_DATA,
        inbound_headers=[
            make_header(f"D{n}", stock_date=DEFAULT_DATE + timedelta(n))
            for n in document_days
        ],
        inbound_items=[line(f"D{n}") for n in document_days],
        stock_ledger=[
            movement(n, None, issued_on=f"{DEFAULT_DATE + timedelta(n):%Y%m%d}")
            for n in posting_days
        ],
    )
    reconciliation = build_item_reconciliation(Extract(spark, folder))
    covered_df = possibly_covered(
        find_candidate_groups(reconciliation.tallies()),
        get_unkeyed_postings(reconciliation.postings),
    )
    assert count_rows_by_value(covered_df) == {
        (f"D{n}", 1): 1
        for n in document_days
        if any(abs(n - posting_day) <= 5 for posting_day in posting_days)
    }
