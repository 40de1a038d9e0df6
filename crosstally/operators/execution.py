"""Plan the execution of repair commands against a copy of the ledger."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from crosstally.codes import POSTING_CLASSES, POSTING_CODES
from crosstally.functions.branches import to_erp_branch_or_null
from crosstally.functions.dates import format_date, timestamp_literal
from crosstally.functions.logic import first_match, holds, map_codes
from crosstally.functions.text import normalize_text
from crosstally.operators.booking import with_new_record_ids
from crosstally.operators.holds import BLOCKED, STILL_WAITING
from crosstally.operators.items import FINE, ITEM_KEY, ItemReconciliation
from crosstally.operators.joins import semi_join, null_safe_join, join_lookup
from crosstally.operators.ledger import get_item_postings
from crosstally.operators.ordering import with_row_number
from crosstally.operators.repairs import EXECUTE, RESULT_COLUMNS, REVERSE
from crosstally.operators.unkeyed import (
    possibly_covered,
    get_unkeyed_postings,
    find_candidate_groups,
)
from crosstally.sources.scratch import materialize

# Outcomes that modify the ledger. Every other outcome is a reason for skipping the item.
POSTED = "posted"
REPOSTED = "reposted"
WITHDRAWN = "reversed"

# Document line columns used to build a new movement.
_POSTING_SOURCE_COLUMNS = (
    "direction",
    "branch",
    "stock_date",
    "erp_code",
    "qty_pri",
    "qty_aux",
)


@dataclass(frozen=True)
class RepairPlan:
    """Commands with their ``seq`` and outcome, the records to reverse, and the new movements."""

    commands: DataFrame
    reversals: DataFrame
    movements: DataFrame

    def outcomes(self) -> DataFrame:
        """Return each command's effect on its item, or the expected effect for a preview."""
        new_ids = self.movements.selectExpr("seq", "record_id AS posted_id")
        return self.commands.join(new_ids, "seq", "left").select(
            *ITEM_KEY,
            "verdict",
            "outcome",
            when(_requires_reversal(), col("records"))
            .otherwise(0)
            .alias("reversed_movements"),
            "posted_id",
        )

    def replies(self, called_at: datetime) -> DataFrame:
        """Return the outcomes as ``repair_replies`` rows, with one call and reply per command."""
        reply_rows = self.commands.withColumns(
            {
                "call_id": col("seq"),
                "called_at": timestamp_literal(called_at),
                "seq": col("seq").cast("string"),
                "message": col("outcome"),
                "date_from": col("date_from").cast("timestamp_ntz"),
                "date_to": col("date_to").cast("timestamp_ntz"),
                "qty_pri": expr("if(lines = 1, double(line.qty_pri), NULL)"),
            }
        )
        return reply_rows.select("call_id", "called_at", *RESULT_COLUMNS)


def plan_repair(
    commands: DataFrame,
    reconciliation: ItemReconciliation,
    document_holds: DataFrame,
    tallies: DataFrame | None = None,
) -> RepairPlan:
    """Determine the outcome of each distinct command against the current state of the tables.

    Integrating an item reverses its postings and reposts it from its document line, but only if
    that guarantees a ``FINE`` verdict and no manual posting may already cover it. Reversing an item
    only reverses its postings. Items of documents in ``document_holds`` are skipped, and previews
    make no changes. Commands are numbered with previews first, then by item.

    If the commands were just generated from the failing ``counted_tallies`` of ``reconciliation``,
    pass those as ``tallies`` to avoid recomputing the verdicts.
    """
    commands = materialize(
        commands.withColumn("doc_key", normalize_text("doc_key")).distinct()
    )
    if tallies is None:
        # Include all lines of the documents, requested or not, as they would share a new posting.
        tallies = materialize(reconciliation.of_documents(commands).counted_tallies())
    single_line = when(col("item_lines") == 1, struct(*_POSTING_SOURCE_COLUMNS)).alias(
        "line"
    )
    item_verdicts = tallies.groupBy(
        *ITEM_KEY, col("item_lines").alias("lines"), single_line
    ).agg(F.min("verdict").alias("verdict"))
    active_records = semi_join(
        get_active_item_records(reconciliation.ledger), commands, ITEM_KEY
    )
    records = materialize(active_records.distinct())
    posting_stats = records.groupBy(*ITEM_KEY).agg(
        count("*").alias("records"),
        min_by(struct("order_id", "unit"), "record_id").alias("first"),
    )
    covered = possibly_covered(
        find_candidate_groups(tallies), get_unkeyed_postings(reconciliation.postings)
    )
    covered = covered.withColumn("covered", lit(True))

    planned = join_lookup(commands, document_holds, ["doc_key"])
    for lookup_df in (item_verdicts, posting_stats, covered):
        planned = null_safe_join(planned, lookup_df, ITEM_KEY)
    is_executed = col("command") == EXECUTE
    sort_keys = [is_executed, *ITEM_KEY, *commands.columns]
    planned = with_row_number(
        materialize(planned.withColumn("outcome", _classify_outcome())),
        "seq",
        sort_keys,
    )

    executed = planned.filter(is_executed)
    # Deduplicate so that an item with several commands (e.g. overlapping requests) is posted once.
    to_post = (
        executed.filter(col("outcome").isin(POSTED, REPOSTED))
        .groupBy(*ITEM_KEY, "line", "first")
        .agg(F.min("seq").alias("seq"))
    )
    return RepairPlan(
        planned,
        semi_join(records, executed.filter(_requires_reversal()), ITEM_KEY),
        with_new_record_ids(_to_movements(to_post), reconciliation.ledger, ITEM_KEY),
    )


def get_active_item_records(ledger: DataFrame) -> DataFrame:
    """Return the active movements that reference a document item, with their order and unit."""
    keyed_postings = get_item_postings(ledger, "unit").filter(
        "doc_key <> '' AND item_no IS NOT NULL"
    )
    return keyed_postings.select(*ITEM_KEY, "record_id", "order_id", "unit")


def _requires_reversal() -> Column:
    return col("outcome").isin(REPOSTED, WITHDRAWN)


def _classify_outcome() -> Column:
    is_reversal = col("integration_kind") == REVERSE
    stock_date = col("line.stock_date")
    return first_match(
        {
            "unknown_item": isnull("lines"),
            "already_fine": ~is_reversal & (col("verdict") == FINE),
            BLOCKED: col("hold") == BLOCKED,
            STILL_WAITING: col("hold") == STILL_WAITING,
            "ambiguous": col("lines") > 1,
            "nothing_to_reverse": is_reversal & isnull("records"),
            WITHDRAWN: is_reversal,
            "no_item_key": isnull("item_no") | (col("doc_key") == ""),
            "unmapped_product": isnull("line.erp_code"),
            "unknown_branch": to_erp_branch_or_null("line.branch").isNull(),
            "bad_stock_date": ~holds(
                stock_date == stock_date.cast("date").cast("timestamp_ntz")
            ),
            "possibly_covered": col("covered"),
            POSTED: isnull("records"),
        },
        default=REPOSTED,
    )


def _to_movements(items: DataFrame) -> DataFrame:
    return items.select(
        "seq",
        *ITEM_KEY,
        format_string("%04d", "item_no").alias("item_txt"),
        to_erp_branch_or_null("line.branch").alias("branch"),
        col("line.erp_code").alias("product"),
        map_codes("line.direction", POSTING_CODES).alias("mv_code"),
        map_codes("line.direction", POSTING_CLASSES).alias("mv_class"),
        format_date("line.stock_date").alias("issued_on"),
        col("line.qty_pri").alias("qty"),
        zeroifnull("line.qty_aux").alias("qty_aux"),
        coalesce("first.order_id", lit("")).alias("order_id"),
        coalesce("first.unit", lit("")).alias("unit"),
    )
