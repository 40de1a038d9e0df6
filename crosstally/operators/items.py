"""Item reconciliation: check that each production document line has one matching ledger posting.

Lines and postings are joined on document and item only, so a posting with the wrong product is
reported as a product mismatch rather than as a missing posting.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, least, when

from crosstally.functions.dates import truncate_to_month
from crosstally.functions.logic import first_match, map_codes
from crosstally.functions.text import normalize_text, normalize_columns
from crosstally.operators.joins import (
    semi_join,
    null_safe_join,
    join_lookup,
    with_group_size,
)
from crosstally.operators.ledger import get_item_postings, aggregate_item_postings
from crosstally.operators.products import with_erp_code
from crosstally.operators.skew import HotKeys, Layout, SaltedLayout
from crosstally.sources.scratch import materialize

# Profiles of the movement types whose documents are posted item by item.
PRODUCTION_PROFILES = ("ABT0104", "ABT0105", "ABT0106", "PCP0301", "PCP0302")

# Verdict codes, in evaluation order.
UNMAPPED = 1
WRONG_PRODUCT = 2
WRONG_QUANTITY = 3
NOT_INTEGRATED = 4
WRONG_SECONDARY_QUANTITY = 5
WRONG_DATE = 6
DUPLICATE = 7
FINE = 8

VERDICT_LABELS = {
    UNMAPPED: "product has no ERP code",
    WRONG_PRODUCT: "posted with the wrong product",
    WRONG_QUANTITY: "quantity differs",
    NOT_INTEGRATED: "not integrated",
    WRONG_SECONDARY_QUANTITY: "second quantity differs",
    WRONG_DATE: "date differs",
    DUPLICATE: "duplicate",
    FINE: "fine",
}

ITEM_KEY = ("doc_key", "item_no")
DIRECTED_ITEM_KEY = ("direction", *ITEM_KEY)
_DOCUMENT_KEY = ["doc_key", "direction"]
_LINE_KEY = (*ITEM_KEY, "direction", "product")

_LINE_COLUMNS = (
    *DIRECTED_ITEM_KEY,
    "branch",
    "mv_type",
    "stock_date",
    "product",
    "qty_pri",
    "qty_aux",
    "erp_code",
)
_POSTED_COLUMNS = (
    "ledger_product",
    "ledger_qty",
    "ledger_qty_aux",
    "order_id",
    "issued_day",
)

# A ledger total's secondary quantity and date, normalized for comparison with a document line.
_POSTED_AUX = "ifnull(ledger_qty_aux, 0)"
_POSTED_AT = "issued_day::TIMESTAMP_NTZ"


@dataclass(frozen=True)
class ItemReconciliation:
    """The inputs of an item reconciliation. Headers and items must have a ``direction`` column.

    Use ``dataclasses.replace`` to reconcile a subset of documents or use a different ledger. For a
    small subset, set ``selective`` to filter out other documents' postings before aggregation.
    """

    headers: DataFrame
    items: DataFrame
    movement_types: DataFrame
    product_map: DataFrame
    ledger: DataFrame
    selective: bool = False

    @cached_property
    def lines(self) -> DataFrame:
        """The document lines expected in the ledger, with their ERP product code."""
        # Never broadcast headers: their file size is a poor estimate of their in-memory size.
        return self._as_lines(
            self._postable.join(self._documents.hint("merge"), _DOCUMENT_KEY)
        )

    @cached_property
    def postings(self) -> DataFrame:
        return self._of_selection(get_item_postings(self.ledger))

    def of_documents(self, documents: DataFrame) -> "ItemReconciliation":
        """Return a reconciliation limited to ``documents``, matched on normalized ``doc_key``."""
        headers = self.headers.withColumn("doc_key", normalize_text("doc_key"))
        return replace(
            self, headers=semi_join(headers, documents, ["doc_key"]), selective=True
        )

    def rows(self) -> DataFrame:
        """Return one verdict row per line and ledger total, or one row for an unmatched line."""
        return self._run(judge_rows)

    def tallies(self) -> DataFrame:
        """Return ``rows`` without ledger columns; each result row represents ``row_count`` rows."""
        return self._run(_count_verdicts)

    def counted_tallies(self) -> DataFrame:
        """Return ``tallies`` with ``item_lines``, the item's line count across both directions."""
        return self._run(_count_verdicts_by_line_count)

    def product_pairings(self) -> DataFrame:
        """Aggregate the ``rows`` with verdict 1 or 2 by item, product and ``ledger_product``.

        Each group has its ``row_count`` and its stock date range, ``first_date`` to ``last_date``.
        """
        return self._run(_join_distinct_products)

    def verdicts(self) -> DataFrame:
        """Return the minimum verdict and the count of ``rows`` per direction and item."""
        return self._run(judge_items)

    def failing(self) -> DataFrame:
        """Return the distinct items that fail in any direction, with their minimum verdict."""
        return get_min_verdict_per_item(self.tallies().filter(col("verdict") != FINE))

    def _run(
        self, transform: Callable[[Layout, DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        def process_subset(
            layout: Layout, documents: DataFrame, items: DataFrame, postings: DataFrame
        ):
            return transform(
                layout,
                self._as_lines(layout.join(items, documents, _DOCUMENT_KEY)),
                postings,
            )

        tables = (self._documents, self._of_selection(self._postable), self.postings)
        return self._hot_documents.run(process_subset, ITEM_KEY, *tables)

    def _as_lines(self, items_with_headers: DataFrame) -> DataFrame:
        production_types = self.movement_types.filter(
            normalize_text("profile").isin(*PRODUCTION_PROFILES)
        )
        lines = items_with_headers.join(
            production_types.select(*normalize_columns("mv_type")), "mv_type"
        )
        return with_erp_code(lines, self.product_map, "product").selectExpr(
            *_LINE_COLUMNS
        )

    @cached_property
    def _documents(self) -> DataFrame:
        code_columns = normalize_columns("doc_key", "mv_type", "branch")
        return self.headers.select("direction", "stock_date", *code_columns)

    @cached_property
    def _postable(self) -> DataFrame:
        return self.items.filter("sub_item = 0 AND qty_pri <> 0").select(
            "direction",
            "item_no",
            "qty_pri",
            "qty_aux",
            *normalize_columns("doc_key", "product"),
        )

    @cached_property
    def _hot_documents(self) -> HotKeys:
        join_inputs = (
            self._postable,
            self.ledger.select(*normalize_columns("doc_key")),
        )
        selected_keys = self._selection if self.selective else None
        return HotKeys.probe(
            "doc_key", self._documents, *join_inputs, among=selected_keys
        )

    def _of_selection(self, df: DataFrame) -> DataFrame:
        return (
            df.join(self._selection, "doc_key", "left_semi") if self.selective else df
        )

    @cached_property
    def _selection(self) -> DataFrame:
        return materialize(self._documents.select("doc_key").distinct())


def judge_rows(layout: Layout, lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Join each line to every ledger total of its item and assign a verdict to each pair.

    A null on either side of a comparison does not count as a mismatch.
    """
    conditions = {
        **_build_product_conditions(),
        WRONG_QUANTITY: expr("ledger_qty <> qty_pri"),
        NOT_INTEGRATED: isnull("ledger_qty"),
        WRONG_SECONDARY_QUANTITY: expr(f"{_POSTED_AUX} <> qty_aux"),
        WRONG_DATE: expr(f"{_POSTED_AT} <> stock_date"),
    }
    pairs = layout.left_join(lines, _posted(layout, postings))
    classified = pairs.withColumn("verdict", first_match(conditions, default=FINE))
    return (
        layout.with_group_size(classified, _LINE_KEY, "row_count")
        .withColumn("verdict", least("verdict", when(col("row_count") > 1, DUPLICATE)))
        .selectExpr(*lines.columns, *_POSTED_COLUMNS, "verdict")
    )


def judge_items(layout: Layout, lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the minimum verdict and row count of ``judge_rows`` per direction and item."""
    by_item = _count_verdicts(layout, lines, postings).groupBy(*DIRECTED_ITEM_KEY)
    return by_item.agg(
        F.min("verdict").alias("verdict"), F.sum("row_count").alias("row_count")
    )


def get_min_verdict_per_item(verdicts: DataFrame) -> DataFrame:
    """Return the minimum verdict per item across both directions."""
    return verdicts.groupBy(*ITEM_KEY).agg(F.min("verdict").alias("verdict"))


def summarize_items(tallies: DataFrame) -> DataFrame:
    """Return the counts and share of each verdict per direction, branch and month."""
    group_keys = ("direction", "branch", "month")
    counts = (
        tallies.withColumn("month", truncate_to_month("stock_date"))
        .groupBy(*group_keys, "verdict")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("doc_key").alias("documents"),
        )
    )
    return counts.select(
        *group_keys,
        "verdict",
        map_codes("verdict", VERDICT_LABELS).alias("label"),
        "row_count",
        "documents",
        (
            col("row_count") / F.sum("row_count").over(Window.partitionBy(*group_keys))
        ).alias("share"),
    )


def count_verdict_changes(before: DataFrame, revised: DataFrame) -> DataFrame:
    """Count items by their verdict before and after a subset was re-evaluated."""
    revised = revised.selectExpr(*DIRECTED_ITEM_KEY, "verdict AS revised")
    verdict_exprs = (
        "verdict AS verdict_before",
        "ifnull(revised, verdict) AS verdict_after",
    )
    return (
        null_safe_join(before, revised, (*ITEM_KEY, "direction"))
        .groupBy("direction", *map(expr, verdict_exprs))
        .agg(count("*").alias("item_count"))
    )


def _join_distinct_products(
    layout: Layout, lines: DataFrame, postings: DataFrame
) -> DataFrame:
    """Pre-aggregate both sides by product so the join stays small for items with many rows."""
    line_products = (
        layout.place(lines)
        .groupBy(*_LINE_KEY, "erp_code")
        .agg(
            count("*").alias("lines"),
            F.min("stock_date").alias("first_date"),
            F.max("stock_date").alias("last_date"),
        )
    )
    ledger_products = (
        _posted(layout, postings).groupBy(*ITEM_KEY, "ledger_product").count()
    )
    row_count = expr("lines * ifnull(count, 1)")
    return (
        layout.left_join(line_products, ledger_products)
        .withColumns(
            {
                "verdict": first_match(_build_product_conditions()),
                "row_count": row_count,
            }
        )
        .filter("verdict IS NOT NULL")
        .drop("lines", "count")
    )


def _count_verdicts(layout: Layout, lines: DataFrame, postings: DataFrame) -> DataFrame:
    if isinstance(layout, SaltedLayout):
        return _count_verdicts_for_hot_keys(lines, _posted(layout, postings))
    rows = judge_rows(layout, lines, postings)
    return rows.selectExpr(*lines.columns, "verdict", "1L AS row_count")


def _count_verdicts_by_line_count(
    layout: Layout, lines: DataFrame, postings: DataFrame
) -> DataFrame:
    lines_with_count = layout.with_group_size(
        layout.place(lines), ITEM_KEY, "item_lines"
    )
    return _count_verdicts(layout, lines_with_count, postings)


def _count_verdicts_for_hot_keys(
    lines: DataFrame, ledger_totals: DataFrame
) -> DataFrame:
    """Count verdicts for hot keys, where joining every line to every total would be too costly.

    Totals are counted by patterns of product, quantity, secondary quantity and date, in which a
    field may be a wildcard. Each line then looks up how many totals pass each of its checks.
    """

    def build_pattern(*fields: str) -> str:
        return f"array({', '.join([*fields, *['NULL'] * (4 - len(fields))])})::ARRAY<ARRAY<STRING>>"

    def match_exact(value: str) -> str:
        return f"array(string({value}))"

    def match_any_if_null(value: str) -> str:
        return f"nvl2({value}, {match_exact(value)}, NULL)"

    ledger_fields = [
        match_exact(value)
        for value in ("ledger_product", "ledger_qty", _POSTED_AUX, _POSTED_AT)
    ]
    pattern_exprs = [build_pattern(*ledger_fields[:n]) for n in range(5)] + [
        build_pattern(*ledger_fields[:2], "NULL", ledger_fields[3])
    ]
    patterns = ledger_totals.selectExpr(
        *ITEM_KEY, f"explode(array({', '.join(pattern_exprs)})) AS pattern"
    )

    qty = match_exact("qty_pri")
    aux = match_any_if_null("qty_aux")
    null_match = match_exact("NULL")
    checks = [("totals", build_pattern())]
    for product in (match_exact("erp_code"), null_match):
        checks += [
            ("same_product", build_pattern(product)),
            ("no_qty", build_pattern(product, null_match)),
            ("same_qty", build_pattern(product, qty)),
            ("same_aux", build_pattern(product, qty, aux)),
            (
                "same_date",
                build_pattern(product, qty, aux, match_any_if_null("stock_date")),
            ),
            (
                "same_date",
                f"nvl2(stock_date, {build_pattern(product, qty, aux, null_match)}, NULL)",
            ),
        ]
    check_structs = ", ".join(
        f"struct('{name}' AS test, {pattern} AS pattern)" for name, pattern in checks
    )
    agg_exprs = [
        f"sum(if(test = '{name}', ifnull(count, 0), 0)) {name}" for name in dict(checks)
    ]
    distinct_lines = lines.groupBy(*lines.columns).agg(count("*").alias("copies"))
    distinct_lines = with_group_size(
        distinct_lines, _LINE_KEY, "lines", usual=1, weight="copies"
    )
    match_counts = (
        join_lookup(
            distinct_lines.selectExpr("*", f"inline(array({check_structs}))"),
            patterns.groupBy(*ITEM_KEY, "pattern").count(),
            [*ITEM_KEY, "pattern"],
        )
        .groupBy(*distinct_lines.columns)
        .agg(*map(expr, agg_exprs))
    )
    verdict_counts_sql = f"""if(erp_code IS NULL, map({UNMAPPED}, greatest(totals, 1)), map(
        {WRONG_PRODUCT}, totals - same_product,
        {WRONG_QUANTITY}, same_product - no_qty - same_qty,
        {NOT_INTEGRATED}, if(totals = 0, 1, no_qty),
        {WRONG_SECONDARY_QUANTITY}, same_qty - same_aux,
        {WRONG_DATE}, same_aux - same_date,
        if(lines * totals > 1, {DUPLICATE}, {FINE}), same_date))"""
    return (
        match_counts.selectExpr(
            "*", f"explode({verdict_counts_sql}) AS (verdict, count)"
        )
        .filter("count > 0")
        .selectExpr(*lines.columns, "verdict", "count * copies AS row_count")
    )


def _posted(layout: Layout, postings: DataFrame) -> DataFrame:
    rename_map = {name: f"ledger_{name}" for name in ("product", "qty", "qty_aux")}
    totals = aggregate_item_postings(layout.place(postings))
    return totals.withColumnsRenamed(rename_map).select(*ITEM_KEY, *_POSTED_COLUMNS)


def _build_product_conditions() -> dict[int, Column]:
    return {
        UNMAPPED: isnull("erp_code"),
        WRONG_PRODUCT: expr("ledger_product <> erp_code"),
    }
