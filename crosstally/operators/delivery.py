"""Conversion of registered slaughter events into queue messages and ledger movements."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    encode,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from crosstally.codes import (
    FAILED,
    FINISHED_GOODS,
    INBOUND,
    INTEGRATED,
    INTERFACES,
    PLANT,
    PRODUCTION,
    RAW_MATERIAL,
    REQUISITION,
    SLAUGHTER,
)
from crosstally.functions.branches import to_erp_branch_or_null
from crosstally.functions.dates import day_text, format_date, timestamp_literal
from crosstally.functions.logic import first_match, map_codes
from crosstally.functions.text import normalize_text, normalize_columns
from crosstally.operators.events import INTEGRATE, REVERSAL_EVENT_TYPE
from crosstally.operators.joins import semi_join, join_lookup
from crosstally.operators.ledger import get_pair_postings
from crosstally.operators.messages import REPLY_CHARSET
from crosstally.operators.pairs import (
    DEFAULT_UNITS,
    PairReconciliation,
    filter_slaughter_headers,
)
from crosstally.operators.products import with_erp_code
from crosstally.sources.scratch import materialize

ACCEPTED = "accepted"

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class DeliveryPlan:
    """Per-document receipts, the records to reverse, and the rows to append to the ERP tables.

    The new rows have no ``record_id`` yet.
    """

    receipts: DataFrame
    reversals: DataFrame
    messages: DataFrame
    orders: DataFrame
    movements: DataFrame


def build_document_payloads(
    documents: DataFrame, headers: DataFrame, items: DataFrame
) -> DataFrame:
    """Build the ``line_count`` and JSON ``payload`` per slaughter ``doc_key`` and ``operation``.

    Each payload holds a whole document in a single value. Identical lines are pre-aggregated into
    a count and expanded again when the payload is built.
    """
    doc_keys = materialize(documents.select("doc_key").distinct())
    slaughter_headers = filter_slaughter_headers(headers).select(
        *normalize_columns("doc_key"), "moved_on"
    )
    earliest_date = F.min("moved_on").alias("moved_on")
    doc_dates = (
        semi_join(slaughter_headers, doc_keys, ["doc_key"])
        .groupBy("doc_key")
        .agg(earliest_date)
    )
    line = struct(
        col("item_no").alias("item"),
        col("sub_item").alias("sub"),
        *normalize_columns("product"),
        col("qty_pri").alias("qty"),
    )
    line_counts = (
        semi_join(
            items.withColumn("doc_key", normalize_text("doc_key")),
            doc_keys,
            ["doc_key"],
        )
        .groupBy("doc_key", line.alias("line"))
        .agg(count("*").cast("int").alias("copies"))
        .groupBy("doc_key")
        .agg(sort_array(collect_list(struct("line", "copies"))).alias("counted"))
    )
    expanded_lines = transform(
        "counted", lambda x: array_repeat(x["line"], x["copies"])
    )
    payload = struct(
        col("doc_key").alias("doc"),
        lit(SLAUGHTER).alias("type"),
        format_date("moved_on").alias("date"),
        "operation",
        "lines",
    )
    doc_contents = doc_dates.join(line_counts, "doc_key", "left")
    return (
        join_lookup(
            documents.select("doc_key", "operation").distinct(),
            doc_contents,
            ["doc_key"],
            "inner",
        )
        .withColumn("lines", coalesce(flatten(expanded_lines), array()))
        .select(
            "doc_key",
            "operation",
            size("lines").cast("long").alias("line_count"),
            to_json(payload, _KEEP_NULLS_OPTIONS).alias("payload"),
        )
    )


def build_event_messages(
    events: DataFrame, headers: DataFrame, items: DataFrame
) -> DataFrame:
    """Build the payload for each distinct event that integrates or reverses a slaughter document."""
    join_keys = ["doc_key", "operation"]
    valid_events = events.select("event_id", *normalize_columns(*join_keys))
    valid_events = valid_events.filter(
        col("operation").isin(INTEGRATE, REVERSAL_EVENT_TYPE)
    )
    return join_lookup(
        valid_events.distinct(),
        build_document_payloads(valid_events, headers, items),
        join_keys,
        "inner",
    )


def plan_delivery(
    events: DataFrame,
    reconciliation: PairReconciliation,
    held_documents: DataFrame,
    processed_at: datetime,
) -> DeliveryPlan:
    """Plan the ERP changes for outbox events, using only the latest event for each document.

    Both operations reverse the existing ledger postings for the document's lots. Integration then
    reposts each lot under its own order. A document that would not reconcile afterwards is
    rejected: it gets a failed message and no ledger changes. ``held_documents`` are not sent.
    """
    latest_event = F.max(struct("event_ts", "run_id", "operation")).alias("event")
    requests = materialize(
        events.groupBy("doc_key")
        .agg(latest_event)
        .select("doc_key", "event.run_id", "event.operation")
    )
    headers = reconciliation.headers.withColumn("doc_key", normalize_text("doc_key"))
    expected = replace(
        reconciliation, headers=semi_join(headers, requests, ["doc_key"])
    ).expected()
    mapped = with_erp_code(expected, reconciliation.product_map, "legacy")
    lots = materialize(mapped.drop("doc_no", "legacy", "description"))
    documents = materialize(
        _with_outcome(join_lookup(requests, held_documents, ["doc_key"]), lots)
    )
    accepted = documents.filter(col("outcome") == ACCEPTED).select(*requests.columns)
    accepted_lots = materialize(join_lookup(lots, accepted, ["doc_key"], "inner"))

    lot_keys = accepted_lots.select("pair_key", "doc_key").distinct()
    postings = join_lookup(
        get_pair_postings(reconciliation.ledger), lot_keys, ["pair_key"], "inner"
    )
    reversals = materialize(
        postings.groupBy("record_id").agg(F.min("doc_key").alias("doc_key"))
    )
    movements = _to_movements(accepted_lots.filter(col("operation") == INTEGRATE))
    orders = movements.filter(col("mv_class") == FINISHED_GOODS)

    receipts = documents.select(*requests.columns, "outcome")
    dfs_to_count = {"reversed_movements": reversals, "posted_movements": movements}
    for name, df in dfs_to_count.items():
        counts = df.groupBy("doc_key").agg(count("*").alias(name))
        receipts = receipts.join(counts, "doc_key", "left")
    return DeliveryPlan(
        receipts.fillna(0, list(dfs_to_count)),
        reversals,
        materialize(
            _to_queue_messages(
                documents.filter("hold IS NULL"), reconciliation, processed_at
            )
        ),
        orders.select("order_id", "branch", "product", "issued_on", "doc_key"),
        movements,
    )


def _with_outcome(requests: DataFrame, lots: DataFrame) -> DataFrame:
    """Validate each request's lots and add its ``outcome``.

    A lot's order reconciles only if it has one raw material and one finished goods movement.
    """
    is_raw = col("mv_class") == RAW_MATERIAL
    rejection_rules = {
        "unknown_branch": bool_or(to_erp_branch_or_null("branch").isNull()),
        "no_movement_date": bool_or(isnull("moved_day")),
        "unmapped_product": bool_or(isnull("erp_code")),
        "no_quantity": bool_or(col("qty").try_cast("decimal(18,6)").isNull()),
        "unpaired_lot": (count_if(is_raw) != 1) | (count_if(~is_raw) != 1),
    }
    lot_checks = lots.groupBy("doc_key", "pair_key").agg(
        F.min("branch").alias("branch"),
        *(condition.alias(name) for name, condition in rejection_rules.items()),
    )
    doc_outcomes = lot_checks.groupBy("doc_key").agg(
        F.min("branch").alias("branch"),
        first_match({name: bool_or(name) for name in rejection_rules}, ACCEPTED).alias(
            "outcome"
        ),
    )
    can_reverse = (col("operation") == REVERSAL_EVENT_TYPE) & isnotnull("outcome")
    outcome = coalesce("hold", when(can_reverse, ACCEPTED), "outcome", lit("no_lines"))
    return requests.join(doc_outcomes, "doc_key", "left").withColumn("outcome", outcome)


def _to_queue_messages(
    documents: DataFrame, reconciliation: PairReconciliation, processed_at: datetime
) -> DataFrame:
    payloads = build_document_payloads(
        documents, reconciliation.headers, reconciliation.items
    )
    return documents.join(payloads, ["doc_key", "operation"]).select(
        "doc_key",
        when(col("outcome") == ACCEPTED, INTEGRATED).otherwise(FAILED).alias("status"),
        encode("outcome", REPLY_CHARSET).alias("return_text"),
        "payload",
        lit(day_text(processed_at)).alias("imported_on"),
        lit(f"{processed_at:%H:%M}").alias("imported_at"),
        lit(PLANT).alias("origin"),
        lit(INTERFACES[INBOUND]).alias("interface"),
        "branch",
        timestamp_literal(processed_at).alias("processed_at"),
    )


def _to_movements(lots: DataFrame) -> DataFrame:
    return lots.select(
        "doc_key",
        "pair_key",
        "branch",
        col("erp_code").alias("product"),
        when(col("mv_class") == RAW_MATERIAL, REQUISITION)
        .otherwise(PRODUCTION)
        .alias("mv_code"),
        "mv_class",
        map_codes("mv_class", DEFAULT_UNITS).alias("unit"),
        format_date("moved_day").alias("issued_on"),
        "qty",
        lit(0).alias("qty_aux"),
        concat_ws("/", "run_id", "pair_key").alias("order_id"),
    )
