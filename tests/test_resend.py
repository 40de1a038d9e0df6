from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from crosstally.operators.events import (
    NULL_ARGUMENTS,
    REGISTRAR_ARGUMENTS,
    EventRun,
    ResendSelection,
)
from crosstally.plans.backfill import BackfillScope, pair_resend_backfill
from crosstally.plans.resend import SEND, VIEW, event_outbox, pair_resend
from crosstally.sources.publish import OutputConflict
from tests.support import (
    MASTER_DATA,
    count_rows_by_value,
    append_stream_file,
    get_file_mtimes,
    make_header,
    line,
    movement,
    stored,
)

MARCH_FIRST_SELECTION = ResendSelection("220", date(2023, 3, 1), date(2023, 3, 1))
RUN = EventRun("monday", at=datetime(2023, 3, 6, 8))


def postings(first_id: int, doc_key: str, branch: str = "0103") -> list[dict]:
    lot_fields = {"pair_key": f"{doc_key}-1", "order_id": doc_key, "branch": branch}
    return [
        movement(first_id, doc_key, mv_class="RE0", **lot_fields),
        movement(first_id + 1, doc_key, **lot_fields),
    ]


@pytest.fixture
def lots(extract):
    headers = [
        make_header("FINE"),
        make_header("UNPOSTED-LOT"),
        make_header("MORNING", moved_on=datetime(2023, 3, 1, 10)),
        make_header("NEXT DAY", moved_on=datetime(2023, 3, 2)),
        make_header("NORTH", branch="210"),
    ]
    return extract(
        **MASTER_DATA,
        inbound_headers=[row | {"mv_type": "T817"} for row in headers],
        inbound_items=[
            line(row["doc_key"], sub_item=n) for row in headers for n in (0, 1)
        ],
        stock_ledger=postings(1, "FINE"),
    )


@pytest.mark.parametrize(
    ("changes", "documents"),
    [
        ({"branch": "103"}, {"UNPOSTED-LOT"}),
        ({"branch": "999"}, set()),
        ({"divergent_only": False}, {"FINE", "UNPOSTED-LOT"}),
    ],
    ids=str,
)
def test_view_mode_filters_documents_without_writing(
    spark, lots, output, changes, documents
):
    events_df = pair_resend(
        spark, lots, replace(MARCH_FIRST_SELECTION, **changes), RUN, VIEW, output=output
    )
    assert {key for key, in count_rows_by_value(events_df, "doc_key")} == documents
    assert not get_file_mtimes(output)


def test_dry_run_returns_audit_message_without_writing(spark, lots, output):
    calls_df = pair_resend(
        spark, lots, MARCH_FIRST_SELECTION, RUN, SEND, dry_run=True, output=output
    )
    expected_audit = (
        f"TESTANDO REGISTRO: UNPOSTED-LOT-{'DBPLANT':20}-ABT0103-1-Romaneio de Gado"
    )
    assert list(count_rows_by_value(calls_df, "audit")) == [(expected_audit,)]
    assert not get_file_mtimes(output)


def test_send_is_idempotent_per_run_id(spark, lots, output, stopped):
    def send(run: EventRun):
        return count_rows_by_value(
            pair_resend(spark, lots, MARCH_FIRST_SELECTION, run, SEND, output=output),
            "run_id",
        )

    with stopped("run-monday", after=True):
        send(RUN)
    assert send(replace(RUN, at=datetime(2023, 3, 6, 9))) == {("monday",): 1}
    assert send(EventRun("tuesday")) == {("monday",): 1, ("tuesday",): 1}
    with pytest.raises(OutputConflict):
        send(replace(RUN, operation="16"))

    registered_events = stored(f"{output}/outbox/run-monday", "events")
    (call_args,) = registered_events.select(REGISTRAR_ARGUMENTS).to_pylist()
    assert len(call_args) == 15
    assert call_args["doc_key"] == "UNPOSTED-LOT"
    assert (
        tuple(name for name, value in call_args.items() if value is None)
        == NULL_ARGUMENTS
    )
    assert len(NULL_ARGUMENTS) == 7


def test_reversed_documents_are_reintegrated_after_interruption(
    spark, lots, output, stopped
):
    with stopped("run-r2"):
        event_outbox(spark, lots, output=output)
    reversal_mtimes = get_file_mtimes(output)
    append_stream_file(lots, "stock_ledger", postings(3, "NORTH", "0102"))

    outbox_df = event_outbox(spark, lots, output=output)
    assert count_rows_by_value(outbox_df, "run_id", "operation") == {
        ("r1", "16"): 4,
        ("r2", "15"): 4,
    }
    assert reversal_mtimes.items() <= get_file_mtimes(output).items()


def test_backfill_resumes_and_reprocesses_individual_days(spark, lots, output, stopped):
    def run_backfill(**scope):
        outbox_df = pair_resend_backfill(spark, lots, BackfillScope(**scope), output)
        return sorted(
            key for key, in count_rows_by_value(outbox_df, "doc_key").elements()
        )

    with stopped("batch-2"):
        run_backfill(days_per_batch=1)
    first_day_mtimes = get_file_mtimes(output)
    assert run_backfill(date_to=date(2023, 3, 1)) == ["NORTH", "UNPOSTED-LOT"]
    assert get_file_mtimes(output) == first_day_mtimes
    assert run_backfill() == run_backfill() == ["NEXT DAY", "NORTH", "UNPOSTED-LOT"]
    assert len(list(Path(output, "backfill").iterdir())) == 2

    mtimes_before_redo = get_file_mtimes(output)
    append_stream_file(
        lots, "stock_ledger", postings(3, "NORTH", "0102") + postings(5, "NEXT DAY")
    )
    assert run_backfill(branch="0102", redo=True) == ["NEXT DAY", "UNPOSTED-LOT"]
    assert mtimes_before_redo.items() <= get_file_mtimes(output).items()
