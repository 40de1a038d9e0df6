from dataclasses import replace
from datetime import date

import pytest

from crosstally.operators.events import EventRun, ResendSelection
from crosstally.operators.repairs import RepairRequest
from crosstally.plans.audits_sql import REFERENCE_AUDIT
from crosstally.plans.backfill import pair_resend_backfill
from crosstally.plans.execution import (
    INTEGRATE_EVERYTHING,
    event_delivery,
    event_payloads,
    item_repair_execute,
    item_repair_round_trip,
)
from crosstally.plans.items_sql import FAILING_ITEMS
from crosstally.plans.loads_sql import QUEUE_PAYLOAD_LOAD
from crosstally.plans.pairs_sql import DIVERGENT_DOCUMENTS
from crosstally.plans.prechecks_sql import BLOCKED_REPAIRS
from crosstally.plans.queue_sql import FAILING_DOCUMENTS_LAST_MESSAGE
from crosstally.plans.recovery import integration_recovery
from crosstally.plans.repairs import (
    item_repair_commands,
    item_repair_report,
    repair_follow_up,
)
from crosstally.plans.resend import pair_resend_send
from crosstally.plans.unkeyed_sql import UNKEYED_POSTING_CANDIDATES
from tests.support import (
    MASTER_DATA,
    count_rows_by_value,
    get_file_mtimes,
    make_header,
    line,
    message,
    movement,
    make_order,
    run_duckdb_query,
    records,
    stored,
)

ESCALATED_REPAIRS_SQL = f"FROM ({BLOCKED_REPAIRS}) WHERE action = 'escalate'"
WAITING_DOCUMENTS_SQL = (
    f"SELECT doc_key FROM ({FAILING_DOCUMENTS_LAST_MESSAGE}) WHERE action = 'wait'"
)
MARCH_REPAIR_REQUEST = RepairRequest("220", date(2023, 3, 1), date(2023, 3, 31))


def assert_only_reversed_and_added(
    before_folder: str, after_folder: str, reversal_count: int, added_count: int
) -> None:
    old_rows, new_rows = (
        records(stored(folder, "stock_ledger"))
        for folder in (before_folder, after_folder)
    )
    old_by_id = {row["record_id"]: row for row in old_rows}
    added_ids = [
        row["record_id"] for row in new_rows if row["record_id"] not in old_by_id
    ]
    changed_rows = [
        row for row in new_rows if row != old_by_id.get(row["record_id"], row)
    ]
    assert (
        len(added_ids)
        == len(set(added_ids))
        == len(new_rows) - len(old_rows)
        == added_count
    )
    assert len({row["record_id"] for row in changed_rows}) == reversal_count
    assert all(
        row == old_by_id[row["record_id"]] | {"reversed": "S"} for row in changed_rows
    )
    orphan_keys_sql = f"SELECT check_name, key_text FROM ({REFERENCE_AUDIT})"
    assert set(
        count_rows_by_value(
            run_duckdb_query(orphan_keys_sql, before_folder, after_folder)
        )
    ) <= set(count_rows_by_value(run_duckdb_query(orphan_keys_sql, before_folder)))


@pytest.mark.parametrize("data", ["messy_data", "small_data"])
def test_repaired_items_reconcile_without_new_failures(spark, request, output, data):
    folder = request.getfixturevalue(data)
    outcomes = records(item_repair_execute(spark, folder, output=output))
    outcome_by_item = {
        (row["doc_key"], row["item_no"]): row["outcome"] for row in outcomes
    }
    repaired = {
        item
        for item, outcome in outcome_by_item.items()
        if outcome in ("posted", "reposted")
    }

    assert repaired
    for unsafe_items_sql in (ESCALATED_REPAIRS_SQL, UNKEYED_POSTING_CANDIDATES):
        assert not repaired & set(
            count_rows_by_value(
                run_duckdb_query(unsafe_items_sql, folder), "doc_key", "item_no"
            )
        )
    assert not {(key,) for key, _ in repaired} & set(
        count_rows_by_value(run_duckdb_query(WAITING_DOCUMENTS_SQL, folder))
    )
    assert set(outcome_by_item) == set(
        count_rows_by_value(run_duckdb_query(FAILING_ITEMS, folder))
    )
    assert (
        set(
            count_rows_by_value(
                run_duckdb_query(FAILING_ITEMS, folder, f"{output}/repair")
            )
        )
        == set(outcome_by_item) - repaired
    )
    reversal_count = sum(row["reversed_movements"] for row in outcomes)
    assert_only_reversed_and_added(
        folder, f"{output}/repair", reversal_count, len(repaired)
    )


def test_reversal_preview_writes_nothing_and_matches_execution(spark, extract, output):
    keys = ("FINE", "WRONG", "MISSING")
    folder = extract(
        **MASTER_DATA,
        inbound_headers=[make_header(key) for key in keys],
        inbound_items=[line(key) for key in keys],
        stock_ledger=[movement(1, "FINE"), movement(2, "WRONG", qty=3)],
    )
    reversal_request = replace(INTEGRATE_EVERYTHING, integration_kind="ESTORNAR")
    preview = count_rows_by_value(
        item_repair_execute(
            spark, folder, replace(reversal_request, command="PREVIEW"), output=output
        )
    )
    assert not get_file_mtimes(output)
    assert set(preview) == {
        ("WRONG", 1, 3, "reversed", 1, None),
        ("MISSING", 1, 4, "nothing_to_reverse", 0, None),
    }
    assert (
        count_rows_by_value(
            item_repair_execute(spark, folder, reversal_request, output=output)
        )
        == preview
    )
    ledger = stored(f"{output}/repair", "stock_ledger")
    assert set(count_rows_by_value(ledger, "record_id", "reversed")) == {
        (1, " "),
        (2, "S"),
    }


@pytest.mark.parametrize(
    ("kind", "outcome"), [("INTEGRAR", "already_fine"), ("ESTORNAR", "reversed")]
)
def test_reconciled_items_are_included_when_errors_only_is_false(
    spark, extract, kind, outcome
):
    documents = {"inbound_headers": [make_header("D1")], "inbound_items": [line("D1")]}
    folder = extract(**MASTER_DATA, **documents, stock_ledger=[movement(1, "D1")])
    request = RepairRequest("220", integration_kind=kind, errors_only=False)
    assert list(
        count_rows_by_value(item_repair_execute(spark, folder, request), "outcome")
    ) == [(outcome,)]


def test_published_commands_are_executed_and_reported(spark, extract, output):
    keys = ("WRONG", "CLOSED", "QUEUED", "TWICE", "TYPED")
    folder = extract(
        **MASTER_DATA,
        inbound_headers=[make_header(key) for key in keys],
        inbound_items=[line(key) for key in (*keys, "TWICE")],
        stock_ledger=[movement(1, "WRONG", qty=3, unit="CX"), movement(2, None)],
        production_orders=[make_order(1, "CLOSED")],
        integration_queue=[message(1, "QUEUED")],
    )
    request = replace(MARCH_REPAIR_REQUEST, command="EXECUTE")
    item_repair_commands(spark, folder, request, output)
    item_repair_execute(
        spark, folder, output=output, commands=f"{output}/repair_commands"
    )

    repair_folder = f"{output}/repair"
    report_df = item_repair_report(spark, folder, request, output, repair_folder)
    assert [
        (row["seq"], row["doc_key"], row["message"]) for row in records(report_df)
    ] == [
        (1, "CLOSED", "blocked"),
        (2, "QUEUED", "waiting"),
        (3, "TWICE", "ambiguous"),
        (4, "TYPED", "possibly_covered"),
        (5, "WRONG", "reposted"),
    ]
    ledger = count_rows_by_value(
        stored(repair_folder, "stock_ledger"), "record_id", "unit", "qty", "reversed"
    )
    assert set(ledger) == {(1, "CX", 3, "S"), (2, "KG", 10, " "), (3, "CX", 10, "")}
    assert count_rows_by_value(
        repair_follow_up(spark, folder, repair_folder), "state"
    ) == {("fixed",): 1, ("failing",): 4}


def test_round_trip_previews_and_then_reverses(spark, extract, output, stopped):
    folder = extract(
        **MASTER_DATA,
        inbound_headers=[make_header("b "), make_header("A")],
        inbound_items=[
            line("B"),
            line("A", item_no=None),
            line("A", qty_pri=2.5, product="P2"),
        ],
        stock_ledger=[
            movement(1, "B", qty=3),
            movement(1, "B", qty=3),
            movement(2, "A"),
        ],
    )
    reversal_request = replace(
        MARCH_REPAIR_REQUEST,
        integration_kind="ESTORNAR",
        product="P1",
        command="EXECUTE",
    )
    with stopped("round_trip"):
        item_repair_round_trip(
            spark, folder, MARCH_REPAIR_REQUEST, reversal_request, output=output
        )
    replies_df = item_repair_round_trip(
        spark, folder, MARCH_REPAIR_REQUEST, reversal_request, output=output
    )
    columns = ("seq", "message", "doc_key", "item_no", "qty_pri", "live_records")
    assert list(count_rows_by_value(replies_df, *columns)) == [
        (1, "no_item_key", "A", None, 10.0, 0),
        (2, "unmapped_product", "A", 1, 2.5, 1),
        (3, "reposted", "B", 1, 10.0, 0),
        (4, "nothing_to_reverse", "A", None, 10.0, 0),
        (5, "reversed", "B", 1, 10.0, 0),
    ]
    ledger = stored(f"{output}/round_trip", "stock_ledger")
    assert count_rows_by_value(ledger, "record_id", "reversed") == {
        (1, "S"): 2,
        (2, " "): 1,
    }


def test_accepted_documents_reconcile(spark, sample_data, output):
    receipts = records(event_delivery(spark, sample_data, output=output))
    delivery_folder = f"{output}/delivery-r1"
    accepted_keys = {
        (row["doc_key"],) for row in receipts if row["outcome"] == "accepted"
    }
    divergent_before = set(
        count_rows_by_value(run_duckdb_query(DIVERGENT_DOCUMENTS, sample_data))
    )

    assert {(row["doc_key"],) for row in receipts} == divergent_before
    assert {"accepted", "blocked", "waiting", "unpaired_lot"} <= {
        r["outcome"] for r in receipts
    }
    assert not accepted_keys & set(
        count_rows_by_value(run_duckdb_query(WAITING_DOCUMENTS_SQL, sample_data))
    )
    assert not accepted_keys & set(
        count_rows_by_value(
            run_duckdb_query(DIVERGENT_DOCUMENTS, sample_data, delivery_folder)
        )
    )
    totals = (
        sum(row[column] for row in receipts)
        for column in ("reversed_movements", "posted_movements")
    )
    assert_only_reversed_and_added(sample_data, delivery_folder, *totals)


@pytest.fixture
def lots(extract) -> str:
    lines = [
        line("LOT", item_no=item_no, sub_item=sub_item)
        for item_no in range(300)
        for sub_item in (0, 1)
    ]
    return extract(
        **MASTER_DATA,
        inbound_headers=[
            make_header(key, mv_type="T817") for key in ("LOT", "UNMAPPED", "UNMAPPED")
        ],
        inbound_items=[*lines, line("UNMAPPED", product="P2")],
        stock_ledger=[movement(1, "LOT", pair_key="LOT-1", qty=3)],
        integration_queue=[message(40)],
    )


@pytest.mark.parametrize(
    ("operation", "batch", "receipts"),
    [
        (
            "15",
            1,
            {("LOT", "accepted", 1, 600), ("UNMAPPED", "unmapped_product", 0, 0)},
        ),
        ("16", None, {("LOT", "accepted", 1, 0), ("UNMAPPED", "accepted", 0, 0)}),
    ],
    ids=["backfilled integration", "registered reversal"],
)
def test_event_delivery_is_idempotent(spark, lots, output, operation, batch, receipts):
    run = EventRun("monday", operation)
    if batch:
        pair_resend_backfill(spark, lots, output=output)
    else:
        pair_resend_send(
            spark, lots, ResendSelection("220", date.min, date.max), run, output
        )

    columns = ("doc_key", "outcome", "reversed_movements", "posted_movements")
    for _ in range(2):
        assert (
            set(
                count_rows_by_value(
                    event_delivery(spark, lots, run, output, batch), *columns
                )
            )
            == receipts
        )
    delivery_folder = f"{output}/delivery-monday"
    assert set(
        count_rows_by_value(stored(delivery_folder, "integration_queue"), "record_id")
    ) == {(40,), (41,), (42,)}
    parsed_lines = run_duckdb_query(
        f"FROM ({QUEUE_PAYLOAD_LOAD}) WHERE record_id > 40", delivery_folder
    )
    keys = ("doc_key", "item_no", "sub_item", "product")
    assert count_rows_by_value(parsed_lines, *keys, "qty") == count_rows_by_value(
        stored(lots, "inbound_items"), *keys, "qty_pri"
    )


def test_payloads_serialize_nulls_and_duplicate_lines(spark, extract):
    edge_case_line = line("A", item_no=None, product='ç"/\x1f ', qty_pri=0)
    folder = extract(
        inbound_headers=[
            make_header("a", mv_type="T817"),
            make_header("B", mv_type="T817", moved_on=None),
        ],
        inbound_items=[line("A", qty_pri=None), edge_case_line, edge_case_line],
        registered_events=[
            {"event_id": event_id, "doc_key": key, "operation": operation}
            for event_id, key, operation in [
                (1, "A ", "15"),
                (2, "B", "16"),
                (3, "A", "17"),
            ]
        ],
    )
    edge_case_json = '{"item":null,"sub":0,"product":"Ç\\"/\\u001F","qty":0.000}'
    lines_json = f'{edge_case_json},{edge_case_json},{{"item":1,"sub":0,"product":"P1","qty":null}}'
    assert set(
        count_rows_by_value(event_payloads(spark, folder), "line_count", "payload")
    ) == {
        (
            3,
            f'{{"doc":"A","type":"T817","date":"20230301","operation":"15","lines":[{lines_json}]}}',
        ),
        (0, '{"doc":"B","type":"T817","date":null,"operation":"16","lines":[]}'),
    }


def test_recovery_resumes_without_duplicate_postings(spark, extract, output, stopped):
    folder = extract(
        **MASTER_DATA,
        inbound_headers=[
            make_header("LOT", mv_type="T817"),
            make_header("NOTED"),
            make_header("QUEUED"),
        ],
        inbound_items=[
            line("LOT"),
            line("LOT", sub_item=1),
            line("NOTED"),
            line("QUEUED"),
        ],
        stock_ledger=[
            movement(1, "NOTED", observation="ORIGEM.PLEA001"),
            movement(2, "LOT", pair_key="LOT-1", qty=3),
        ],
        production_orders=[make_order(1, "LOT")],
        integration_queue=[
            message(1, "LOT"),
            message(2, "QUEUED", imported_on="20231026"),
        ],
    )
    with stopped("delivery", after=True):
        integration_recovery(spark, folder, output=output)
    published_mtimes = get_file_mtimes(output)
    assert count_rows_by_value(integration_recovery(spark, folder, output=output)) == {
        ("pair", "LOT", True, True, False, 1, 2): 1,
        ("item", "NOTED", False, True, False, 0, 1): 1,
        ("item", "QUEUED", True, True, True, 0, 0): 1,
    }
    assert published_mtimes.items() <= get_file_mtimes(output).items()
