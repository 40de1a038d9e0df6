"""Diagnostics for discrepancies between the plant and the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    sum_distinct,
    when,
    zeroifnull,
)

from crosstally.codes import (
    FINISHED_GOODS_PREFIX,
    INBOUND,
    INTERFACES,
    OUTBOUND,
    RAW_MATERIAL_PREFIX,
)
from crosstally.functions.dates import BLANK_DATE, truncate_to_month, parse_date
from crosstally.functions.logic import first_match, map_codes
from crosstally.functions.text import normalize_text, normalize_columns, is_filled
from crosstally.operators.items import (
    DIRECTED_ITEM_KEY,
    ITEM_KEY,
    UNMAPPED,
    WRONG_PRODUCT,
)
from crosstally.operators.joins import (
    null_safe_join,
    drop_null_keys,
    anti_join,
    join_lookup,
)
from crosstally.operators.ledger import (
    is_not_deleted,
    is_active_movement,
    get_item_postings,
    aggregate_item_postings,
    get_pair_postings,
    aggregate_pair_postings,
    round_to_plant_scale,
)
from crosstally.operators.loads import parse_payload_lines
from crosstally.operators.ordering import with_running_total
from crosstally.operators.pairs import pair_key
from crosstally.sources.scratch import materialize


def find_orphan_postings(ledger: DataFrame, items: DataFrame) -> DataFrame:
    """Return ledger totals whose document item or slaughter lot has no matching document line."""
    item_keys = items.select(*normalize_columns("doc_key"), "item_no")
    document_postings = get_item_postings(ledger).filter("doc_key <> ''")
    item_orphans = aggregate_item_postings(
        anti_join(document_postings, item_keys, ITEM_KEY)
    )
    lot_keys = items.filter(col("direction") == INBOUND).select(pair_key())
    pair_orphans = aggregate_pair_postings(
        anti_join(get_pair_postings(ledger), lot_keys, ["pair_key"])
    )
    return (
        item_orphans.selectExpr(
            "'item' AS flow", "branch", "doc_key AS source_key", "item_no", "qty"
        )
        .union(pair_orphans.selectExpr("'pair'", "branch", "pair_key", "NULL", "qty"))
        .groupBy("flow", "branch", "source_key", "item_no")
        .agg(count("*").alias("ledger_groups"), F.sum("qty").alias("qty"))
    )


def find_postings_under_other_orders(postings: DataFrame) -> DataFrame:
    """Return the distinct postings whose order differs from that of the item's first posting."""
    keys = (*ITEM_KEY, "mv_code")
    order_postings = postings.filter("doc_key <> '' AND order_id <> '' AND item_no > 0")
    multi_order_items = (
        order_postings.groupBy(*keys)
        .agg(
            min_by("order_id", "record_id").alias("kept_order_id"),
            (F.min("order_id") != F.max("order_id")).alias("contested"),
        )
        .filter("contested")
    )
    return (
        join_lookup(order_postings, multi_order_items, keys, "inner")
        .filter("order_id <> kept_order_id")
        .select("record_id", *keys, "order_id", "kept_order_id", "qty")
        .distinct()
    )


def suggest_mappings(pairings: DataFrame) -> DataFrame:
    """Return each unmapped product's impact and the ERP code it was most often posted under."""
    unmapped = materialize(pairings.filter(col("verdict") == UNMAPPED))
    impact = unmapped.groupBy("product").agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("doc_key").alias("documents"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    sort_key = struct(-col("votes"), "ledger_product")
    suggestions = (
        unmapped.filter("ledger_product <> ''")
        .groupBy("product", "ledger_product")
        .agg(F.sum("row_count").alias("votes"))
        .groupBy("product")
        .agg(
            min_by("ledger_product", sort_key).alias("suggested_code"),
            F.max("votes").alias("support"),
        )
    )
    return null_safe_join(impact, suggestions, ["product"]).fillna({"support": 0})


def rank_substitutes(pairings: DataFrame, top_n: int) -> DataFrame:
    """Return the top N products posted instead of each ERP product, with their share of such items."""
    counts = materialize(
        pairings.filter(col("verdict") == WRONG_PRODUCT)
        .select("erp_code", "ledger_product", *DIRECTED_ITEM_KEY)
        .distinct()
        .groupBy("erp_code", "ledger_product")
        .agg(count("*").alias("item_count"))
    )
    # Filtering on the row number alone lets Spark drop rows outside the top N before the shuffle.
    rank_window = Window.partitionBy("erp_code").orderBy(
        desc("item_count"), "ledger_product"
    )
    top_substitutes = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    totals = counts.groupBy("erp_code").agg(F.sum("item_count").alias("total"))
    return top_substitutes.join(totals, "erp_code").selectExpr(
        "erp_code",
        "place",
        "ledger_product",
        "item_count",
        "item_count / total AS share",
    )


def find_inconsistent_orders(pair_totals: DataFrame) -> DataFrame:
    """Return orders that do not have exactly one raw and one finished movement of the same lot."""
    family = col("family")
    raw_count = col("raw_rows")
    finished_count = col("finished_rows")
    problem = first_match(
        {
            "no_raw": raw_count == 0,
            "no_finished": finished_count == 0,
            "mixed_items": col("pair_keys") > 1,
            "extra_rows": (raw_count > 1) | (finished_count > 1),
        }
    )
    return (
        pair_totals.filter(
            (col("order_id") != "")
            & family.isin(RAW_MATERIAL_PREFIX, FINISHED_GOODS_PREFIX)
        )
        .groupBy("order_id")
        .agg(
            count_if(family == RAW_MATERIAL_PREFIX).alias("raw_rows"),
            count_if(family == FINISHED_GOODS_PREFIX).alias("finished_rows"),
            count_distinct("pair_key").alias("pair_keys"),
        )
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
    )


def compute_running_stock_gap(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each item's plant-to-ledger stock gap and its running total per branch and product."""
    partition_cols = ("branch", "product")
    order_cols = ("stock_date", *DIRECTED_ITEM_KEY)
    plant_totals = (
        lines.filter("stock_date IS NOT NULL")
        .groupBy(*partition_cols, *order_cols)
        .agg(sum_distinct("qty_pri").alias("moved"))
    )
    ledger_totals = postings.groupBy(*ITEM_KEY).agg(
        F.sum(round_to_plant_scale("qty")).alias("booked")
    )
    unposted_qty = col("moved") - zeroifnull("booked")
    gap = when(col("direction") == OUTBOUND, -unposted_qty).otherwise(unposted_qty)
    gaps = join_lookup(plant_totals, ledger_totals, ITEM_KEY).select(
        *partition_cols, *order_cols, gap.alias("gap")
    )
    running_gaps = with_running_total(
        gaps, "running_gap", col("gap"), order_cols, within=partition_cols
    )
    return running_gaps.withColumns(
        {c: col(c).cast("decimal(38,3)") for c in ("gap", "running_gap")}
    )


def summarize_cross_month_postings(
    headers: DataFrame, postings: DataFrame
) -> DataFrame:
    """Aggregate the postings that are dated in a different month from their document."""
    documents = (
        headers.filter("stock_date IS NOT NULL")
        .select("direction", *normalize_columns("doc_key"), "stock_date")
        .distinct()
        .select(
            "direction", "doc_key", truncate_to_month("stock_date").alias("plant_month")
        )
    )
    dated_postings = (
        postings.withColumn("issued_day", parse_date("issued_on"))
        .filter(col("issued_day") != lit(BLANK_DATE))
        .withColumn("ledger_month", truncate_to_month("issued_day"))
    )
    return (
        dated_postings.join(documents, "doc_key")
        .filter("plant_month <> ledger_month")
        .groupBy("direction", "branch", "product", "plant_month", "ledger_month")
        .agg(
            count_distinct("doc_key").alias("documents"),
            F.sum(round_to_plant_scale("qty")).cast("decimal(35,3)").alias("qty"),
        )
    )


def find_lines_changed_since_sent(queue: DataFrame, items: DataFrame) -> DataFrame:
    """Return lines whose current plant quantity differs from the latest message containing them."""
    keys = (*ITEM_KEY, "sub_item", "direction")
    direction_by_interface = {
        interface: direction for direction, interface in INTERFACES.items()
    }
    production_messages = (
        queue.withColumn("interface", normalize_text("interface"))
        .withColumn("direction", map_codes("interface", direction_by_interface))
        .filter("direction IS NOT NULL")
    )
    sent_lines = (
        drop_null_keys(parse_payload_lines(production_messages, "direction"), keys)
        .groupBy(*keys, "record_id")
        .agg(F.sum("qty").alias("qty"))
        .groupBy(*keys)
        .agg(
            F.max("record_id").alias("last_id"),
            max_by("qty", "record_id").alias("sent_qty"),
        )
    )
    current_lines = (
        items.withColumn("doc_key", normalize_text("doc_key"))
        .groupBy(*keys)
        .agg(F.sum("qty_pri").alias("current_qty"))
    )
    changed_lines = sent_lines.join(current_lines, list(keys), "left").filter(
        "sent_qty IS DISTINCT FROM current_qty"
    )
    return changed_lines.select(
        *DIRECTED_ITEM_KEY, "sub_item", "last_id", "sent_qty", "current_qty"
    )


def find_movements_after_closing(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate, for each closed order, the active movements dated after its closing date.

    An order with multiple non-deleted records is closed only when all of them are closed.
    """
    closing_dates = (
        orders.filter(is_not_deleted() & is_filled("order_id"))
        .select(*normalize_columns("order_id"), parse_date("actual_end").alias("ended"))
        .groupBy("order_id")
        .agg(expr("if(count(ended) = count(*), max(ended), NULL) AS closed_day"))
    )
    movements = ledger.filter(is_active_movement() & is_filled("order_id")).select(
        "record_id",
        *normalize_columns("order_id"),
        parse_date("issued_on").alias("issued_day"),
        "qty"
    )
    return (
        join_lookup(movements, closing_dates, ["order_id"], "inner")
        .filter("issued_day > closed_day")
        .distinct()
        .groupBy("order_id", "closed_day")
        .agg(
            count("*").alias("movements"),
            F.max("issued_day").alias("last_issued_day"),
            F.sum("qty").alias("qty"),
        )
    )
