from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crosstally.catalog import JOBS
from crosstally.operators.audits import DuplicateKeyError
from crosstally.plans.audits import key_audit
from crosstally.plans.loads import documents_load, ledger_load, queue_payload_load
from crosstally.plans.nightly import nightly_reconciliation
from crosstally.sources.schemas import SchemaError
from tests.support import (
    MASTER_DATA,
    to_arrow_table,
    count_rows_by_value,
    get_file_mtimes,
    make_header,
    line,
    message,
    movement,
)


def part(output: str, load_name: str, partition: str) -> list[dict]:
    return pq.read_table(
        Path(output, load_name, "rows.parquet", f"part={partition}")
    ).to_pylist()


def test_quarantined_movements_preserve_raw_values(spark, extract, output, stopped):
    valid_row = movement(1, "d1 ")
    invalid_row = movement(2, "d2 ", issued_on="14/06/23", item_txt="1A")
    folder = extract(stock_ledger=[valid_row, valid_row, invalid_row, invalid_row])
    with stopped("ledger_load"):
        ledger_load(spark, folder, output)
    assert count_rows_by_value(ledger_load(spark, folder, output), "outcome") == {
        ("loaded",): 1,
        ("bad_date",): 1,
    }

    (loaded,), (quarantined,) = (
        part(output, "ledger_load", partition) for partition in ("loaded", "quarantine")
    )
    assert (loaded["doc_key"], loaded["item_no"], loaded["raw"]) == ("D1", 1, None)
    assert [quarantined["raw"]] == to_arrow_table(
        "stock_ledger", [invalid_row]
    ).to_pylist()


def test_quarantined_messages_preserve_raw_payload(spark, extract, output):
    # Synthetic payloads, deliberately corrupted for this test.
    malformed_payloads = [
        '{"doc":"D1","lines":[{"item":1,',
        '{"doc":"D1"} x',
        '{"doc":"D1",}',
        '{"n":NaN}',
        "[]",
    ]
    payloads = [
        *malformed_payloads,
        '{"lines":[]}',
        '{"lines":[{"item":1},{"item":2}]}',
    ]
    folder = extract(
        integration_queue=[message(n, payload=p) for n, p in enumerate(payloads)]
    )
    queue_payload_load(spark, folder, output)

    quarantined = {
        row["raw"]: row["outcome"] for row in part(output, "payload_load", "quarantine")
    }
    assert quarantined == dict.fromkeys(malformed_payloads, "bad_json") | {
        '{"lines":[]}': "no_lines"
    }
    assert [row["line_no"] for row in part(output, "payload_load", "loaded")] == [1, 2]


def test_invalid_line_fields_do_not_affect_other_fields(spark, extract):
    payloads = [
        '{"doc":"A","lines":[{"item":1,"x":1,"x":2},{"item":2}]}',
        '{"doc":"B","lines":[{"product":{"a":1}},{"product":[1,2]},{"product":true,"item":3}]}',
        '{"doc":"C","lines":[{"product":"true"}]}',
    ]
    folder = extract(
        integration_queue=[message(n, payload=p) for n, p in enumerate(payloads)]
    )
    assert count_rows_by_value(
        queue_payload_load(spark, folder), "doc_key", "outcome", "item_no", "product"
    ) == {
        ("A", "loaded", 1, None): 1,
        ("A", "loaded", 2, None): 1,
        ("B", "loaded", None, None): 2,
        ("B", "loaded", 3, None): 1,
        ("C", "loaded", None, "true"): 1,
    }


def test_payload_with_forged_end_sentinel_is_rejected(spark, extract):
    # Synthetic malformed payload that imitates the sentinel marking the end of a complete payload.
    forged_payload = '{"doc":"A","lines":[{"item":1}]},{"end_of_payload":true}] junk'
    folder = extract(
        **MASTER_DATA,
        inbound_headers=[make_header("A")],
        inbound_items=[line("A")],
        integration_queue=[
            message(n, status="2", payload=forged_payload) for n in (1, 2)
        ],
    )
    assert count_rows_by_value(
        queue_payload_load(spark, folder), "outcome", "doc_key"
    ) == {("bad_json", None): 2}
    last_message_df = JOBS["failing_documents_last_message"](spark, folder)
    assert count_rows_by_value(last_message_df, "doc_key", "messages") == {("A", 0): 1}
    for job_name in (
        "stream_document_status",
        "stream_resend_bursts",
        "stream_posting_timeouts",
    ):
        assert JOBS[job_name](spark, folder).isEmpty()


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (ledger_load, "stock_ledger", "qty"),
        (documents_load, "outbound_items", "sub_item"),
        (nightly_reconciliation, "production_orders", "deleted"),
        (JOBS["integration_recovery"], "products", "description"),
        (JOBS["stream_ledger_totals"], "stock_ledger", "reversed"),
    ],
)
def test_missing_column_raises_schema_error(spark, extract, output, job, table, column):
    folder = extract()
    parquet_path = Path(folder, f"{table}.parquet", "part-0.parquet")
    pq.write_table(to_arrow_table(table, []).drop_columns(column), parquet_path)
    with pytest.raises(SchemaError, match=f"{table}.{column} is missing"):
        job(spark, folder, output)
    assert not get_file_mtimes(output)


def test_strict_key_audit_raises_on_duplicate_keys(spark, extract):
    unique_key_tables = {
        "inbound_headers": [make_header("D1")],
        "inbound_items": [line("D1"), line("D1", sub_item=1)],
    }
    assert key_audit(spark, extract(**unique_key_tables), strict=True).isEmpty()
    duplicates_folder = extract(
        **unique_key_tables, outbound_headers=[make_header("D1"), make_header("d1 ")]
    )
    with pytest.raises(DuplicateKeyError, match="outbound_headers 'D1' x2"):
        key_audit(spark, duplicates_folder, strict=True)
