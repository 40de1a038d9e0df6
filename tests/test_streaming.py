import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from crosstally.catalog import JOBS
from crosstally.operators.joins import HOT_KEY_ROWS_CONF
from crosstally.sources.files import Location
from crosstally.sources.publish import OutputConflict
from crosstally.streaming import live
from crosstally.streaming.queue import stream_document_status, stream_resend_bursts
from crosstally.streaming.timeouts import stream_posting_timeouts
from crosstally.streaming.verdicts import stream_item_verdicts
from tests.messy import generate_messy_tables
from tests.support import (
    MASTER_DATA,
    assert_same_rows,
    count_rows_by_value,
    append_stream_file,
    get_file_mtimes,
    make_header,
    line,
    message,
    movement,
    run_duckdb_query,
    get_reference_sql,
)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_result_is_independent_of_batching_and_restarts(
    spark, extract, output, stopped, name
):
    job = JOBS[name]
    tables = generate_messy_tables(seed=11)
    streaming_tables = {
        table: tables.pop(table) for table in ("stock_ledger", "integration_queue")
    }
    input_dir = extract(**tables)

    def append_and_run(offset: int):
        for table, rows in streaming_tables.items():
            append_stream_file(input_dir, table, rows[offset::3])
        return job(spark, input_dir, output)

    with stopped("table/batch-1", after=True):
        append_and_run(2)
    with stopped("table/batch-2"):
        append_and_run(0)
    assert_same_rows(
        append_and_run(1), run_duckdb_query(get_reference_sql(job), input_dir)
    )


def test_late_message_merges_two_bursts(spark, extract, output):
    import_times = ["10:00", "10:00", "11:00", "11:30", "12:01"]
    input_dir = extract(
        integration_queue=[
            message(n, imported_at=ts) for n, ts in enumerate(import_times)
        ]
    )
    assert count_rows_by_value(
        stream_resend_bursts(spark, input_dir, output), "messages"
    ) == {(2,): 2}
    append_stream_file(
        input_dir, "integration_queue", [message(9, imported_at="10:30")]
    )
    merged_burst = ("D1", datetime(2023, 10, 27, 10), datetime(2023, 10, 27, 11, 30), 5)
    assert count_rows_by_value(stream_resend_bursts(spark, input_dir, output)) == {
        merged_burst: 1
    }
    with pytest.raises(OutputConflict):
        stream_resend_bursts(spark, input_dir, output, gap_minutes=5)


def test_late_arriving_posting_retracts_timeout_alert(spark, extract, output):
    posting_times = {
        "EARLY": (12, 29, 59),
        "AT ONCE": (12, 30),
        "JUST": (14, 30),
        "LATE": (14, 30, 0, 1),
    }
    messages = [
        message(n, key, status="2", imported_at="12:30")
        for n, key in enumerate(posting_times)
    ]
    input_dir = extract(integration_queue=messages)
    assert stream_posting_timeouts(spark, input_dir, output).count() == 4
    for record_id, (key, time_parts) in enumerate(posting_times.items()):
        posting = movement(
            record_id, key, inserted_at=datetime(2023, 10, 27, *time_parts)
        )
        append_stream_file(input_dir, "stock_ledger", [posting])
    alerts_df = stream_posting_timeouts(spark, input_dir, output)
    assert count_rows_by_value(alerts_df, "doc_key") == {("EARLY",): 1, ("LATE",): 1}


def test_verdict_is_updated_as_postings_arrive(spark, extract, output):
    input_dir = extract(
        **MASTER_DATA, inbound_headers=[make_header("D1")], inbound_items=[line("D1")]
    )
    verdicts = []
    for postings in ([], [movement(1, "D1")], [movement(2, "D1", order_id="AGAIN")]):
        append_stream_file(input_dir, "stock_ledger", postings)
        verdicts += count_rows_by_value(
            stream_item_verdicts(spark, input_dir, output), "verdict", "row_count"
        ).elements()
    assert verdicts == [(4, 1), (8, 1), (7, 2)]


@pytest.mark.parametrize(
    ("keys", "expected"), [(["key"], [10, 11]), ([], list(range(1, 12)))]
)
def test_compaction_is_bounded_and_preserves_rows(
    spark, output, monkeypatch, keys, expected
):
    monkeypatch.setattr(live, "MERGE_EVERY", 2)
    location = Location(spark, output)
    schema = StructType.fromDDL("key INT, batch INT")

    def write_batches(table: live.IncrementalTable, *batch_ids: int) -> list[bool]:
        return [
            table.write(n, spark.sql(f"SELECT {n % 2} AS key, {n} AS batch"))
            for n in batch_ids
        ]

    assert write_batches(live.IncrementalTable(location, schema, keys), 1) == [True]
    table = live.IncrementalTable(location, schema, keys)
    assert write_batches(table, 1, 2, 3, 4, 4) == [False, True, True, True, False]
    compacted_mtimes = get_file_mtimes(f"{output}/batch-0-3")
    assert all(write_batches(table, *range(5, 12)))

    assert sorted(row.batch for row in table.read().collect()) == expected
    assert (
        compacted_mtimes and get_file_mtimes(f"{output}/batch-0-3") == compacted_mtimes
    )
    scanned_batches = {
        Path(file).parts[-3].removeprefix("batch-")
        for file in table.read().inputFiles()
    }
    assert scanned_batches == {"0-3", "4-7", "8-9", "10", "11"}
    # Batch 1 was written by an earlier run; batches 8 and 9 have only just been compacted.
    assert table.superseded() == ["1", "8", "9"]


def test_micro_batches_clean_up_scratch_tables(
    spark, extract, output, configure, scratch_tables
):
    configure({HOT_KEY_ROWS_CONF: "1"})
    documents = {"inbound_headers": [make_header("D1")], "inbound_items": [line("D1")]}
    input_dir = extract(**MASTER_DATA, **documents, stock_ledger=[movement(1, "D1")])
    assert count_rows_by_value(
        stream_item_verdicts(spark, input_dir, output), "verdict"
    ) == {(8,): 1}
    assert JOBS["stream_ledger_totals"](spark, input_dir, output).count() == 1
    assert scratch_tables() == 0


def test_output_is_readable_while_stream_is_running(spark, extract, output):
    input_dir = extract(integration_queue=[message(1)])

    def wait_for_status(batch_id: int) -> list:
        deadline = time.monotonic() + 120
        while not Path(
            output, "document_status", "table", f"batch-{batch_id}"
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.2)
        return list(
            count_rows_by_value(
                live.live_table(spark, f"{output}/document_status"), "last_status"
            )
        )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_document_status, spark, input_dir, output, every="1 second"
        )
        try:
            assert wait_for_status(1) == [("1",)]
            append_stream_file(input_dir, "integration_queue", [message(2, status="2")])
            assert wait_for_status(2) == [("2",)]
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert list(count_rows_by_value(future.result(), "messages")) == [(2,)]
