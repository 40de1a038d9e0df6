"""Jobs that apply repairs to the ledger and publish updated copies of the tables.

Nothing is posted for a document that is blocked or still has a pending message in the queue.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from crosstally.codes import EXTRACT_TIME
from crosstally.operators.booking import (
    append,
    apply_ledger_changes,
    with_new_record_ids,
)
from crosstally.operators.delivery import build_event_messages, plan_delivery
from crosstally.operators.events import EventRun, build_outbox_rows
from crosstally.operators.execution import (
    RepairPlan,
    get_active_item_records,
    plan_repair,
)
from crosstally.operators.items import FINE, ITEM_KEY, get_min_verdict_per_item
from crosstally.operators.joins import semi_join, join_lookup
from crosstally.operators.repairs import (
    ALL,
    EXECUTE,
    PREVIEW,
    RepairRequest,
    convert_replies_to_results,
    build_item_commands,
)
from crosstally.plans.backfill import get_backfilled_events, open_backfill
from crosstally.plans.inputs import (
    ERP_TABLES,
    ITEM_TABLES,
    RESEND_TABLES,
    load_document_holds,
    build_item_reconciliation,
    build_pair_reconciliation,
)
from crosstally.plans.repairs import (
    CARCASS_REVERSAL,
    FIRST_QUARTER,
    item_repair_commands,
)
from crosstally.plans.resend import FIRST_RUN, open_outbox, resend_events
from crosstally.sources.extract import Extract
from crosstally.sources.parallel import run_in_parallel
from crosstally.sources.publish import Publication
from crosstally.sources.scratch import materialize, resolve_output_folder

INTEGRATE_EVERYTHING = RepairRequest(ALL, command=EXECUTE)


def item_repair_execute(
    spark: SparkSession,
    data_dir: str,
    request: RepairRequest = INTEGRATE_EVERYTHING,
    at: datetime = EXTRACT_TIME,
    output: str | None = None,
    commands: str | None = None,
) -> DataFrame:
    """Integrate or reverse each failing item in the ledger, and return the outcomes.

    The 'EXECUTE' command publishes the repaired ledger, outcomes and replies to
    ``<output>/repair``; 'PREVIEW' is a dry run that publishes nothing. If ``commands`` is a folder
    published by ``item_repair_commands``, those commands are executed instead of the request.
    """
    extract = Extract(spark, data_dir).after(commands)
    if request.command == PREVIEW and not commands:
        return plan_requested_repair(extract, request).outcomes()
    command_source = extract.verify("commands") if commands else request
    fingerprint = (command_source, extract.verify(*ITEM_TABLES, *ERP_TABLES))
    publication = Publication(
        resolve_output_folder(spark, output), "repair", fingerprint
    )
    if not publication.is_published():
        if commands:
            repair_plan = _plan_repair_from_commands(extract, extract.table("commands"))
        else:
            repair_plan = plan_requested_repair(extract, request)
        publish_repair(extract, repair_plan, publication, at)
    return publication.read("outcomes")


def item_repair_round_trip(
    spark: SparkSession,
    data_dir: str,
    first: RepairRequest = FIRST_QUARTER,
    second: RepairRequest = CARCASS_REVERSAL,
    at: datetime = EXTRACT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Generate and execute the commands for two requests, and return the replies in sequence order.

    Previews come first. ``live_records`` counts an item's active movements in the updated ledger.
    """
    extract = Extract(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    fingerprint = (first, second, extract.verify(*ITEM_TABLES, *ERP_TABLES))
    publication = Publication(folder, "round_trip", fingerprint)
    if not publication.is_published():
        first_commands_df = item_repair_commands(
            spark, data_dir, first, (folder / "first").path
        )
        second_commands_df = item_repair_commands(
            spark, data_dir, second, (folder / "second").path
        )
        publish_repair(
            extract,
            _plan_repair_from_commands(
                extract, first_commands_df.union(second_commands_df)
            ),
            publication,
            at,
        )
    results_df = publication.read("results")
    active_df = semi_join(
        get_active_item_records(publication.read("stock_ledger")), results_df, ITEM_KEY
    )
    active_counts_df = active_df.groupBy(*ITEM_KEY).agg(
        count_distinct("record_id").alias("live_records")
    )
    return (
        join_lookup(results_df, active_counts_df, ITEM_KEY)
        .fillna(0, ["live_records"])
        .orderBy("seq")
    )


def event_payloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a JSON message containing the full document for each registered event."""
    extract = Extract(spark, data_dir)
    table_names = ("registered_events", "inbound_headers", "inbound_items")
    publication = Publication(
        resolve_output_folder(spark, output),
        "event_payloads",
        extract.verify(*table_names),
    )
    if not publication.is_published():
        publication.ensure(
            messages=build_event_messages(*map(extract.table, table_names))
        )
    return publication.read("messages")


def event_delivery(
    spark: SparkSession,
    data_dir: str,
    run: EventRun = FIRST_RUN,
    output: str | None = None,
    backfill_batch: int | None = None,
) -> DataFrame:
    """Deliver an outbox run's events as queue messages and ledger movements; return the receipts.

    If the run is not yet in the outbox under ``output``, it is first registered for all mismatched
    slaughter documents. If ``backfill_batch`` is set, events are read from that batch of the
    backfill under ``output`` instead. The queue, orders, ledger and receipts are published
    together, once per run.
    """
    extract = Extract(spark, data_dir)
    fingerprint = (backfill_batch, extract.verify(*RESEND_TABLES, *ERP_TABLES))
    folder = resolve_output_folder(spark, output)
    publication = Publication(folder, f"delivery-{run.run_id}", fingerprint)
    if publication.is_published():
        return publication.read("receipts")
    if backfill_batch is None:
        outbox = open_outbox(spark, folder.path)
        outbox_part = outbox.part(run.run_id, run)
        if run.run_id not in outbox.labels():
            outbox_part.ensure(
                events=build_outbox_rows(resend_events(spark, data_dir), run)
            )
        events = outbox_part.read("events")
    else:
        backfill = open_backfill(folder)
        if backfill_batch not in backfill.numbers():
            raise ValueError(f"{backfill.folder.path} has no batch {backfill_batch}")
        events = get_backfilled_events(backfill).filter(col("batch") == backfill_batch)
    publish_delivery(extract, events, publication, run.at)
    return publication.read("receipts")


def build_request_commands(extract: Extract, request: RepairRequest) -> DataFrame:
    """Build one command for each item selected by the request."""
    reconciliation = request.narrow(build_item_reconciliation(extract))
    items_df = (
        reconciliation.failing()
        if request.errors_only
        else get_min_verdict_per_item(reconciliation.tallies())
    )
    return build_item_commands(items_df, request)


def plan_requested_repair(extract: Extract, request: RepairRequest) -> RepairPlan:
    """Plan a request's commands. If it selects all failing items, one pass finds and evaluates them."""
    if not (request.errors_only and request.selects_everything()):
        return _plan_repair_from_commands(
            extract, build_request_commands(extract, request)
        )
    reconciliation = build_item_reconciliation(extract)
    failing_df = materialize(
        reconciliation.counted_tallies().filter(col("verdict") != FINE)
    )
    commands = build_item_commands(failing_df, request)
    return plan_repair(
        commands, reconciliation, load_document_holds(extract), failing_df
    )


def publish_repair(
    extract: Extract, repair_plan: RepairPlan, publication: Publication, at: datetime
) -> None:
    publication.ensure(
        outcomes=repair_plan.outcomes(),
        repair_replies=repair_plan.replies(at),
        results=convert_replies_to_results(repair_plan.replies(at)),
        stock_ledger=apply_ledger_changes(
            extract.table("stock_ledger"),
            repair_plan.reversals,
            repair_plan.movements,
            at,
        ),
    )


def publish_delivery(
    extract: Extract, events: DataFrame, publication: Publication, at: datetime
) -> None:
    ledger_df, orders_df, queue_df = map(extract.table, ERP_TABLES)
    delivery_plan = plan_delivery(
        events, build_pair_reconciliation(extract), load_document_holds(extract), at
    )
    inserts = [
        (delivery_plan.movements, ledger_df, ["pair_key", "mv_class"]),
        (delivery_plan.messages, queue_df, ["doc_key"]),
        (delivery_plan.orders, orders_df, ["order_id"]),
    ]
    new_movements_df, new_messages_df, new_orders_df = run_in_parallel(
        extract.spark, lambda args: with_new_record_ids(*args), inserts
    )
    publication.ensure(
        receipts=delivery_plan.receipts,
        integration_queue=append(queue_df, new_messages_df),
        production_orders=append(orders_df, new_orders_df),
        stock_ledger=apply_ledger_changes(
            ledger_df, delivery_plan.reversals, new_movements_df, at
        ),
    )


def _plan_repair_from_commands(extract: Extract, commands: DataFrame) -> RepairPlan:
    return plan_repair(
        commands, build_item_reconciliation(extract), load_document_holds(extract)
    )
