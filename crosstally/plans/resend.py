"""Jobs that resend divergent slaughter documents to the ERP.

Events are written to the outbox folder ``<output>/outbox``, with one publication per run.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crosstally.codes import EXTRACT_TIME
from crosstally.operators.events import (
    EVENT_COLUMNS,
    INTEGRATE,
    NULL_ARGUMENTS,
    REVERSAL_EVENT_TYPE,
    EventRun,
    ResendSelection,
    build_document_events,
    build_outbox_rows,
    build_slaughter_events,
)
from crosstally.parameters import validate_choice
from crosstally.plans.inputs import RESEND_TABLES, build_pair_reconciliation
from crosstally.sources.extract import Extract
from crosstally.sources.publish import PublicationSeries
from crosstally.sources.scratch import resolve_output_folder

# Resend modes: preview the events, or register them in the outbox.
VIEW = "VISUALIZAR"
SEND = "EXECUTAR"

PEAK_DAY = ResendSelection("0103", date(2023, 10, 3), date(2023, 10, 3))
FIRST_RUN = EventRun("r1", INTEGRATE, EXTRACT_TIME)

# Delay that lets the ERP process reversals before the same documents are re-integrated.
REVERSAL_HEAD_START = timedelta(hours=1)


def integration_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event for every inbound document with integration enabled, as in a full resend."""
    extract = Extract(spark, data_dir)
    return build_document_events(
        extract.table("inbound_headers"), extract.table("movement_types")
    )


def resend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events for divergent slaughter documents across all branches and dates."""
    extract = Extract(spark, data_dir)
    return events_of(extract, build_pair_reconciliation(extract).divergent_documents())


def pair_resend(
    spark: SparkSession,
    data_dir: str,
    selection: ResendSelection,
    run: EventRun,
    mode: str = VIEW,
    dry_run: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Reconcile slaughter documents for one branch and period, and preview or send their events.

    Mode 'VISUALIZAR' returns the events. Mode 'EXECUTAR' registers them and returns the outbox;
    with ``dry_run`` it only returns the calls that it would make.
    """
    validate_choice("mode", mode, VIEW, SEND)
    extract = Extract(spark, data_dir)
    if mode == VIEW:
        return _build_selected_events(extract, selection)
    if dry_run:
        return build_outbox_rows(
            _build_selected_events(extract, selection), run, dry_run
        ).drop(*NULL_ARGUMENTS)
    outbox = open_outbox(spark, output)
    publication = outbox.part(run.run_id, (selection, run))
    if not publication.is_published():
        extract.verify(*RESEND_TABLES)
        publication.ensure(
            events=build_outbox_rows(_build_selected_events(extract, selection), run)
        )
    return outbox.read("events", publication.read("events").schema).drop(
        *NULL_ARGUMENTS
    )


def pair_resend_view(
    spark: SparkSession, data_dir: str, selection: ResendSelection = PEAK_DAY
) -> DataFrame:
    """Preview the events that resending one branch's slaughter documents would register."""
    return pair_resend(spark, data_dir, selection, FIRST_RUN, VIEW)


def pair_resend_send(
    spark: SparkSession,
    data_dir: str,
    selection: ResendSelection = PEAK_DAY,
    run: EventRun = FIRST_RUN,
    output: str | None = None,
) -> DataFrame:
    """Register an event for each divergent slaughter document in one branch."""
    return pair_resend(spark, data_dir, selection, run, SEND, output=output)


def event_outbox(
    spark: SparkSession,
    data_dir: str,
    reverse_run_id: str = "r1",
    integrate_run_id: str = "r2",
    at: datetime = EXTRACT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Reverse and then re-integrate every divergent slaughter document, as two outbox runs.

    The second run is built from the first run's published events, so exactly the reversed documents
    are re-integrated even if the job resumes after the ledger has changed.
    """
    outbox = open_outbox(spark, output)
    reversal = EventRun(reverse_run_id, REVERSAL_EVENT_TYPE, at)
    integration = EventRun(integrate_run_id, INTEGRATE, at + REVERSAL_HEAD_START)
    reversal_part = outbox.part(reversal.run_id, reversal)
    if not reversal_part.is_published():
        Extract(spark, data_dir).verify(*RESEND_TABLES)
        reversal_part.ensure(
            events=build_outbox_rows(resend_events(spark, data_dir), reversal)
        )
    integration_df = build_outbox_rows(
        reversal_part.read("events").select(*EVENT_COLUMNS), integration
    )
    outbox.part(integration.run_id, (reversal, integration)).ensure(
        events=integration_df
    )
    return outbox.read("events", integration_df.schema).drop(*NULL_ARGUMENTS)


def events_of(extract: Extract, documents: DataFrame) -> DataFrame:
    headers = extract.table("inbound_headers")
    movement_types = extract.table("movement_types")
    return build_slaughter_events(headers, movement_types, documents)


def open_outbox(spark: SparkSession, output: str | None) -> PublicationSeries:
    return PublicationSeries(resolve_output_folder(spark, output) / "outbox", "run")


def _build_selected_events(extract: Extract, selection: ResendSelection) -> DataFrame:
    reconciliation = selection.narrow(build_pair_reconciliation(extract))
    return events_of(
        extract, reconciliation.divergent_documents(selection.divergent_only)
    )
