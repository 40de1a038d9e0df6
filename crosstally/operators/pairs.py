"""Pair reconciliation: each slaughter lot needs a raw and a finished movement under one order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    isnull,
    when,
    zeroifnull,
)

from crosstally.codes import FINISHED_GOODS, RAW_MATERIAL, SLAUGHTER
from crosstally.functions.branches import branch_label, erp_branch
from crosstally.functions.dates import parse_date_or_default, truncate_to_month
from crosstally.functions.logic import first_match, holds, map_codes
from crosstally.functions.text import text_equals, normalize_columns
from crosstally.operators.joins import (
    semi_join,
    get_hot_key_threshold,
    null_safe_join,
    with_group_size,
)
from crosstally.operators.ledger import (
    PAIR_GROUP_KEYS,
    class_family,
    get_pair_postings,
    aggregate_pair_postings,
)
from crosstally.operators.ordering import get_first_group_keys, with_row_number
from crosstally.operators.products import with_erp_code
from crosstally.operators.skew import HotKeys, Layout, Together
from crosstally.sources.parallel import run_in_parallel
from crosstally.sources.scratch import materialize, materialize_with_count

# Verdicts in evaluation order. The spelling matches the plant's reports.
PENDING = "PENDENTE INTEGRACAO"
QUANTITY_MISMATCH = "QUANT. COM DIVERGECIA"
ORDER_UNPAIRED = "OP M.P <> OP P.A"
OK = "OK"

# The ERP identifies live animals only by sex, so each sex maps to one plant code and description.
ANIMAL_CODES = {"M": "80", "F": "90"}
ANIMAL_DESCRIPTIONS = {"M": "BOVINO MACHO - ABATE", "F": "BOVINO FEMEA - ABATE"}

# Default unit and report label for each movement class.
DEFAULT_UNITS = {RAW_MATERIAL: "CB", FINISHED_GOODS: "KG"}
MOVEMENT_LABELS = {RAW_MATERIAL: "REQUISIÇÃO", FINISHED_GOODS: "APONTAMENTO"}

RECONCILED_COLUMNS = (
    "branch",
    "pair_key",
    "doc_key",
    "doc_no",
    "moved_day",
    "mv_class",
    "legacy",
    "description",
    "qty",
    "erp_code",
    "order_id",
    "unit",
    "issued_day",
    "ledger_qty",
)

_REPORT_DETAILS = ("legacy", "description", "order_id", "qty", "ledger_qty")
_MOVEMENT_JOIN_KEY = ("pair_key", "branch", "family")


@dataclass(frozen=True)
class PairReconciliation:
    """Reconcile inbound document headers and items against the ledger's paired movements.

    Use ``dataclasses.replace`` to reconcile a subset or use a different ledger. When few documents
    are selected, set ``selective`` to filter out unrelated postings before aggregation.
    """

    headers: DataFrame
    items: DataFrame
    product_refs: DataFrame
    products: DataFrame
    product_map: DataFrame
    ledger: DataFrame
    selective: bool = False

    def expected(self) -> DataFrame:
        """Return the raw and finished movements expected from the slaughter documents."""
        documents_df = filter_slaughter_headers(self.headers).select(
            "moved_on", *normalize_columns("doc_key", "branch", "doc_no")
        )
        lines_df = (
            self.items.select(
                "item_no",
                "sub_item",
                "qty_pri",
                *normalize_columns("doc_key", "product"),
            )
            .join(documents_df, "doc_key")
            .join(
                self.product_refs.select(*normalize_columns("product", "sex")),
                "product",
                "left",
            )
            .join(
                self.products.select(*normalize_columns("product", "description")),
                "product",
                "left",
            )
        )
        lots_df = lines_df.groupBy(
            *(col_name for col_name in lines_df.columns if col_name != "qty_pri")
        ).agg(F.sum("qty_pri").alias("qty"))
        is_raw = col("sub_item") == 0

        def override_raw_by_sex(col_name: str, values_by_sex: dict[str, str]) -> Column:
            return coalesce(when(is_raw, map_codes("sex", values_by_sex)), col_name)

        return lots_df.select(
            erp_branch("branch").alias("branch"),
            pair_key(),
            "doc_key",
            "doc_no",
            col("moved_on").cast("date").alias("moved_day"),
            when(is_raw, RAW_MATERIAL).otherwise(FINISHED_GOODS).alias("mv_class"),
            override_raw_by_sex("product", ANIMAL_CODES).alias("legacy"),
            override_raw_by_sex("description", ANIMAL_DESCRIPTIONS).alias(
                "description"
            ),
            "qty",
        )

    def matches(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per expected movement, ERP code and matching ledger total.

        The result is materialized because ``with_order_verdicts`` reads it twice: once to count
        the rows per order and once to assign verdicts.
        """
        return materialize(self._run(_join_ledger_totals, columns))

    def rows(self) -> DataFrame:
        """Return all ``matches`` with their final verdict."""
        return with_order_verdicts(self.matches(RECONCILED_COLUMNS))

    def tallies(
        self, columns: Sequence[str], count_within: Sequence[str] = ()
    ) -> DataFrame:
        """Return partially aggregated verdicts, where each row represents ``row_count`` matches.

        ``columns`` selects from branch, document, day, class and the two quantities, which are
        summed over those matches. Other columns are never computed.
        """
        match_counts_df = materialize(
            self._run(_count_matches, [*columns, "row_count"])
        )
        return with_order_verdicts(
            match_counts_df, count_within, weight="row_count"
        ).drop("order_id")

    def divergent_documents(self, divergent_only: bool = True) -> DataFrame:
        return get_documents_to_resend(self.tallies(["doc_key"]), divergent_only)

    def divergent_over_time(
        self,
        removed_df: DataFrame,
        cleaned_ledger_df: DataFrame,
        final_ledger_df: DataFrame,
    ) -> list[DataFrame]:
        """Return ``divergent_documents`` for the current, cleaned and final ledgers.

        The cleaned ledger must differ from the current one only by the movements in
        ``removed_df``, so only the affected lots are matched against both. The final ledger may
        differ arbitrarily. Orders can span lots, so they are recounted over all matches each time.
        """
        spark = self.ledger.sparkSession
        expected = materialize(self._coded().drop("doc_no", "legacy", "description"))
        affected_lots_df = materialize(
            get_pair_postings(removed_df).select("pair_key").distinct()
        )

        def compute_match_counts(
            run: tuple[PairReconciliation, DataFrame],
        ) -> DataFrame:
            reconciliation, movements_df = run
            return materialize(
                reconciliation._run(
                    _count_matches, ["doc_key", "pair_key", "row_count"], movements_df
                )
            )

        def find_divergent_documents(matches_df: DataFrame) -> DataFrame:
            return materialize(
                get_documents_to_resend(
                    with_order_verdicts(matches_df, weight="row_count")
                )
            )

        runs = [
            (
                replace(self, selective=True),
                expected.join(affected_lots_df, "pair_key", "left_semi"),
            )
        ]
        runs += [
            (replace(self, ledger=ledger_df), expected)
            for ledger_df in (cleaned_ledger_df, final_ledger_df)
        ]
        affected_counts_df, cleaned_counts_df, final_counts_df = run_in_parallel(
            spark, compute_match_counts, runs
        )
        current_counts_df = cleaned_counts_df.join(
            affected_lots_df, "pair_key", "left_anti"
        ).unionByName(affected_counts_df)
        return run_in_parallel(
            spark,
            find_divergent_documents,
            [current_counts_df, cleaned_counts_df, final_counts_df],
        )

    def summary(self) -> DataFrame:
        """Aggregate counts and quantities by branch, month, movement class and verdict."""
        match_counts_df = self.tallies(
            ["branch", "moved_day", "mv_class", "doc_key", "qty", "ledger_qty"]
        )
        month = truncate_to_month("moved_day").alias("month")
        return match_counts_df.groupBy("branch", month, "mv_class", "verdict").agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("doc_key").alias("documents"),
            F.sum("qty").alias("qty"),
            F.sum("ledger_qty").alias("ledger_qty"),
        )

    def first_rows(self, limit: int) -> DataFrame:
        """Return the first ``limit`` rows by branch, day and lot, numbered in ``position``.

        Raw movements precede finished ones. Only the branch and day groups that start within the
        limit are sorted.
        """
        day_keys = ["branch", "moved_day"]
        report_cols = [*day_keys, "pair_key", "mv_class", *_REPORT_DETAILS]
        matches_df, match_count = materialize_with_count(
            self._run(_join_ledger_totals, report_cols)
        )
        reconciled_df = with_order_verdicts(matches_df)
        if match_count > limit:
            reconciled_df = null_safe_join(
                reconciled_df,
                get_first_group_keys(matches_df, day_keys, limit),
                day_keys,
                "left_semi",
            )
        order_by = [
            *day_keys,
            "pair_key",
            desc("mv_class"),
            "verdict",
            *_REPORT_DETAILS,
        ]
        return with_row_number(reconciled_df, "position", order_by).filter(
            col("position") <= limit
        )

    def report(self, limit: int) -> DataFrame:
        """Return ``first_rows`` sorted by position, with branch and movement labels."""
        report_df = self.first_rows(limit).select(
            "position",
            branch_label("branch").alias("branch_label"),
            "moved_day",
            "pair_key",
            map_codes("mv_class", MOVEMENT_LABELS).alias("movement"),
            "verdict",
            *_REPORT_DETAILS,
        )
        return report_df.orderBy("position")

    def _coded(self) -> DataFrame:
        return with_erp_code(self.expected(), self.product_map, "legacy")

    def _run(
        self,
        transform: Callable[..., DataFrame],
        columns: Sequence[str],
        movements_df: DataFrame | None = None,
    ) -> DataFrame:
        postings = get_pair_postings(self.ledger).select(
            *PAIR_GROUP_KEYS, "family", "qty"
        )
        expected = self._coded() if movements_df is None else movements_df
        if self.selective:
            expected, expected_count = materialize_with_count(expected)
            postings, posting_count = materialize_with_count(
                semi_join(postings, expected, ["pair_key"])
            )
            hot_keys = HotKeys("pair_key", None)
            if expected_count + posting_count >= get_hot_key_threshold(
                expected.sparkSession
            ):
                hot_keys = HotKeys.probe("pair_key", expected, postings)
        else:
            driving_df = (
                self.items.select(pair_key()) if movements_df is None else movements_df
            )
            hot_keys = HotKeys.probe("pair_key", driving_df, postings)
        matches_df = hot_keys.run(transform, _MOVEMENT_JOIN_KEY, expected, postings)
        return matches_df.selectExpr(*dict.fromkeys([*columns, "order_id", "verdict"]))


def with_order_verdicts(
    matches_df: DataFrame, count_within: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Finalize verdicts by flagging unpaired orders; a paired order has exactly two rows.

    With ``count_within``, rows are counted separately for each group of those columns, as if each
    group had been reconciled in its own run.
    """
    order_keys = [*count_within, "order_id"]
    counted_df = with_group_size(
        matches_df, order_keys, "order_rows", 2, weight, written=True
    )
    verdict = col("verdict")
    is_unpaired = ~holds(verdict != OK) & (col("order_rows") != 2)
    reconciled_df = counted_df.withColumn(
        "verdict", when(is_unpaired, ORDER_UNPAIRED).otherwise(verdict)
    )
    return reconciled_df.drop("order_rows")


def filter_slaughter_headers(headers_df: DataFrame) -> DataFrame:
    return headers_df.filter(text_equals("mv_type", SLAUGHTER))


def pair_key() -> Column:
    """Build the join key shared by both ledger movements of a document item."""
    return expr(
        "concat(upper(rtrim(doc_key)), '-', ifnull(string(item_no), '')) AS pair_key"
    )


def get_documents_to_resend(
    reconciled_df: DataFrame, divergent_only: bool = True
) -> DataFrame:
    """Return distinct document keys, limited to failed verdicts if ``divergent_only`` is set."""
    if divergent_only:
        reconciled_df = reconciled_df.filter(col("verdict") != OK)
    return reconciled_df.select("doc_key").distinct()


def _aggregate_ledger_totals(layout: Layout, postings: DataFrame) -> DataFrame:
    return aggregate_pair_postings(layout.place(postings)).selectExpr(
        *_MOVEMENT_JOIN_KEY,
        "order_id",
        "unit",
        "issued_on",
        "qty AS ledger_qty",
        "true AS posted",
    )


def _count_matches(
    layout: Layout, expected: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return rows that each represent ``row_count`` rows of ``_join_ledger_totals``.

    For hot keys, this avoids the many-to-many join between a lot's movements and its ledger totals.
    Each total is instead joined to the count of movements with the same quantity. The remaining
    movements are mismatches, unless their quantity is null.
    """
    lot_keys = [*_MOVEMENT_JOIN_KEY, "doc_key", "moved_day", "mv_class"]
    if isinstance(layout, Together):
        measure_exprs = ("qty", "ledger_qty", "1L AS row_count")
        return _join_ledger_totals(layout, expected, postings).selectExpr(
            *lot_keys, "order_id", "verdict", *measure_exprs
        )
    qty_counts_df = (
        expected.withColumn("family", class_family()).groupBy(*lot_keys, "qty").count()
    )
    lots_df = qty_counts_df.groupBy(*lot_keys).agg(
        expr("sum(count) AS movements"),
        expr("sum(nvl2(qty, 0, count)) AS unweighed"),
        expr("sum((qty * count)::DECIMAL(25, 3)) AS all_qty"),
    )
    joined_df = layout.left_join(
        lots_df, _aggregate_ledger_totals(layout, postings)
    ).fillna(0, ["ledger_qty"])
    joined_df = null_safe_join(
        joined_df.withColumn("qty", F.round("ledger_qty", 4)),
        qty_counts_df,
        [*lot_keys, "qty"],
    )
    matched_qty_expr = "ifnull((qty * count)::DECIMAL(25, 3), 0)"
    unpivot_expr = f"""stack(3,
        nvl2(posted, '{QUANTITY_MISMATCH}', '{PENDING}'),
        nvl2(posted, movements - unweighed - ifnull(count, 0), movements),
        (all_qty - nvl2(posted, {matched_qty_expr}, 0))::DECIMAL(25, 3),
        if(qty <> 0, '{OK}', NULL), nvl2(posted, count, 0), {matched_qty_expr},
        NULL, nvl2(posted, unweighed, 0), NULL) AS (verdict, row_count, qty)"""
    return (
        joined_df.selectExpr(*lot_keys, "order_id", "ledger_qty", unpivot_expr)
        .filter("row_count > 0")
        .withColumn("ledger_qty", expr("(ledger_qty * row_count)::DECIMAL(28, 6)"))
    )


def _join_ledger_totals(
    layout: Layout, expected: DataFrame, postings: DataFrame
) -> DataFrame:
    totals_df = _aggregate_ledger_totals(layout, postings)
    ledger_qty = zeroifnull("ledger_qty")
    verdict = first_match(
        {
            PENDING: isnull("posted"),
            QUANTITY_MISMATCH: F.round(ledger_qty, 4) != col("qty"),
            OK: col("qty") != 0,
        }
    )
    return layout.left_join(
        expected.withColumn("family", class_family()), totals_df
    ).withColumns(
        {
            "erp_code": expr("ifnull(erp_code, '')"),
            "unit": coalesce(
                expr("nullif(unit, '')"), map_codes("mv_class", DEFAULT_UNITS)
            ),
            "issued_day": parse_date_or_default("issued_on"),
            "ledger_qty": ledger_qty,
            "verdict": verdict,
        }
    )
