from dataclasses import replace
from datetime import date, datetime

import pytest

from crosstally.operators import items
from crosstally.operators.repairs import RepairRequest
from crosstally.operators.joins import HOT_KEY_ROWS_CONF
from crosstally.plans.inputs import build_item_reconciliation
from crosstally.plans.items import ledger_by_item
from crosstally.plans.repairs import item_repair_commands, repair_results
from crosstally.sources.extract import Extract
from crosstally.sources.publish import OutputConflict
from tests.support import (
    DEFAULT_DATE,
    MASTER_DATA,
    count_rows_by_value,
    make_header,
    line,
    movement,
    records,
    stored,
)

# Document key -> (line overrides, overrides for each posting, expected verdicts).
CASES = {
    "FINE": ({}, [{}], [items.FINE]),
    "SPLIT": ({}, [{"qty": 4, "qty_aux": 1}, {"qty": 6, "qty_aux": 1}], [items.FINE]),
    "ROUNDED DOWN": ({}, [{"qty": "10.0004"}], [items.FINE]),
    "ROUNDED UP": ({}, [{"qty": "10.0005"}], [items.WRONG_QUANTITY]),
    "UNMAPPED": ({"product": "P2"}, [{"qty": 1}], [items.UNMAPPED]),
    "OTHER PRODUCT": ({}, [{"product": "E2", "qty": 1}], [items.WRONG_PRODUCT]),
    "NULL PRODUCT": ({}, [{"product": None}], [items.FINE]),
    "OTHER BRANCH": ({}, [{"branch": "0105"}], [items.FINE]),
    "MISSING": ({}, [], [items.NOT_INTEGRATED]),
    "NULL QUANTITY": ({}, [{"qty": None}], [items.NOT_INTEGRATED]),
    "MARKED N": ({}, [{"reversed": "N"}], [items.NOT_INTEGRATED]),
    "ERP'S OWN": ({}, [{"mv_code": "999"}], [items.NOT_INTEGRATED]),
    "NULL PAIR KEY": ({}, [{"pair_key": None}], [items.FINE]),
    "NULL SECOND": ({}, [{"qty_aux": None}], [items.WRONG_SECONDARY_QUANTITY]),
    "BLANK DATE": ({}, [{"issued_on": " "}], [items.WRONG_DATE]),
    "UNREADABLE DATE": ({}, [{"issued_on": "14/06/23"}], [items.FINE]),
    "BLANK ITEM": ({"item_no": 0}, [{"item_txt": " "}], [items.FINE]),
    "NULL ITEM": ({"item_no": None}, [{"item_txt": None}], [items.NOT_INTEGRATED]),
    "TWO SPELLINGS": ({}, [{}, {"item_txt": "1"}], [items.DUPLICATE, items.DUPLICATE]),
    "TWO ORDERS": (
        {},
        [{}, {"order_id": "B", "qty": 3}],
        [items.WRONG_QUANTITY, items.DUPLICATE],
    ),
    "": ({}, [{}], [items.FINE]),
    "ZERO": ({"qty_pri": 0}, [], []),
    "DETAIL": ({"sub_item": 1}, [], []),
}

MARCH_REPAIR_REQUEST = RepairRequest("220", date(2023, 3, 1), date(2023, 3, 31))


@pytest.mark.parametrize("hot_rows", ["10000", "1"], ids=["ordinary keys", "hot keys"])
def test_reconciliation_assigns_expected_verdicts(spark, extract, configure, hot_rows):
    configure({HOT_KEY_ROWS_CONF: hot_rows})
    postings = [
        (key, overrides) for key, case in CASES.items() for overrides in case[1]
    ]
    folder = extract(
        **MASTER_DATA,
        inbound_headers=[make_header(key) for key in CASES],
        inbound_items=[line(key, **case[0]) for key, case in CASES.items()],
        stock_ledger=[
            movement(n, key.lower(), **overrides)
            for n, (key, overrides) in enumerate(postings)
        ],
    )
    reconciliation = build_item_reconciliation(Extract(spark, folder))

    rows = sorted(
        count_rows_by_value(reconciliation.rows(), "doc_key", "verdict").elements()
    )
    assert rows == sorted(
        (key, verdict) for key, case in CASES.items() for verdict in case[2]
    )
    min_verdicts = set(
        count_rows_by_value(
            reconciliation.verdicts(), "doc_key", "verdict", "row_count"
        )
    )
    assert min_verdicts == {
        (key, min(case[2]), len(case[2])) for key, case in CASES.items() if case[2]
    }


@pytest.fixture
def unposted(extract):
    return extract(
        **MASTER_DATA,
        inbound_headers=[
            make_header("IN"),
            make_header("LATE", stock_date=datetime(2023, 3, 31, 10)),
            make_header("NORTH", branch="210"),
        ],
        inbound_items=[
            line("IN"),
            line("IN", item_no=2, product="p2"),
            line("LATE"),
            line("NORTH"),
        ],
        outbound_headers=[make_header("OUT", stock_date=datetime(2023, 3, 31))],
        outbound_items=[line("OUT")],
    )


@pytest.mark.parametrize(
    ("changes", "selected"),
    [
        ({"branch": "0103"}, {("IN", 1), ("IN", 2), ("OUT", 1)}),
        ({"branch": "999"}, set()),
        ({"product": "P2"}, {("IN", 2)}),
        ({"doc_key": "in", "item_no": 1}, {("IN", 1)}),
        ({"direction": "ENTRADA"}, {("IN", 1), ("IN", 2), ("OUT", 1)}),
        ({"direction": "SAIDA"}, set()),
        ({"direction": "ENTRADA", "strict_direction": True}, {("IN", 1), ("IN", 2)}),
        ({"direction": "SAIDA", "strict_direction": True}, {("OUT", 1)}),
        ({"errors_only": False}, {("TODOS", None)}),
        ({"errors_only": False, "doc_key": "ANY", "item_no": 7}, {("ANY", 7)}),
    ],
    ids=str,
)
def test_repair_request_filters_items(spark, unposted, changes, selected):
    commands_df = item_repair_commands(
        spark, unposted, replace(MARCH_REPAIR_REQUEST, **changes)
    )
    assert count_rows_by_value(commands_df, "doc_key", "item_no") == dict.fromkeys(
        selected, 1
    )


def test_invalid_integration_kind_is_rejected():
    with pytest.raises(ValueError, match="integration_kind"):
        replace(MARCH_REPAIR_REQUEST, integration_kind="INTEGRATE")


def test_repair_commands_are_idempotent_after_interruption(
    spark, unposted, output, stopped
):
    with stopped("repair_commands"):
        item_repair_commands(spark, unposted, MARCH_REPAIR_REQUEST, output)
    assert (
        item_repair_commands(spark, unposted, MARCH_REPAIR_REQUEST, output).count() == 3
    )
    assert (
        item_repair_commands(spark, unposted, MARCH_REPAIR_REQUEST, output).count() == 3
    )
    with pytest.raises(OutputConflict):
        item_repair_commands(
            spark, unposted, replace(MARCH_REPAIR_REQUEST, branch="210"), output
        )


def test_unparseable_postings_are_reported(spark, extract, output, caplog):
    posting_overrides = [
        {},
        {"item_txt": "1A"},
        {"issued_on": "20230231"},
        {"issued_on": " ", "item_txt": None},
    ]
    folder = extract(
        stock_ledger=[
            movement(n, "D1", **overrides)
            for n, overrides in enumerate(posting_overrides)
        ]
    )
    ledger_by_item(spark, folder, reports=output)
    report = stored(f"{output}/unreadable_item_postings-1", "rows")
    assert set(count_rows_by_value(report, "record_id", "bad_item", "bad_date")) == {
        (1, True, False),
        (2, False, True),
    }
    assert "2 rows" in caplog.text


def test_replies_are_ordered_by_sequence_number(spark, extract, output):
    raw_seqs = ["10", "9", "009", " ", "?", None, "70000", "-1"]
    folder = extract(
        repair_replies=[
            {"call_id": 1, "called_at": DEFAULT_DATE, "seq": seq} for seq in raw_seqs
        ]
    )
    rows = records(repair_results(spark, folder, output))
    assert [row["seq"] for row in rows] == [None, None, -1, 0, 9, 9, 10, 70000]
    assert [row["position"] for row in rows] == [1, 1, 3, 4, 5, 5, 7, 8]
    assert stored(f"{output}/repair_results", "results").num_columns == 12
    assert list(
        count_rows_by_value(stored(f"{output}/repair_results", "unreadable"), "seq")
    ) == [("?",)]
