"""Parse raw extracts into typed rows, each with an ``outcome``: loaded or a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    isnull,
    lit,
    posexplode_outer,
    struct,
    try_variant_get,
    when,
)

from crosstally.codes import DELETED, REVERSED
from crosstally.functions.dates import parse_date
from crosstally.functions.logic import first_match, holds
from crosstally.functions.text import (
    normalize_text,
    normalize_columns,
    parse_int_or_zero,
    parse_int,
)
from crosstally.operators.joins import join_lookup
from crosstally.operators.ledger import is_active_movement
from crosstally.operators.messages import (
    LINE_FIELDS,
    PAYLOAD_FIELDS,
    json_string,
    filter_plant_messages,
    with_parsed_body,
)

LOADED = "loaded"


def parse_movements(ledger: DataFrame) -> DataFrame:
    """Return one typed row per distinct ledger record. Rejected rows keep the source in ``raw``."""
    has_valid_flags = col("deleted").isin("", DELETED) & col("reversed").isin(
        "", REVERSED
    )
    outcome = first_match(
        {
            "bad_branch": ~holds(col("branch") != ""),
            "bad_date": col("issued_day").isNull(),
            "bad_item": col("item_no").isNull(),
            "bad_qty": col("qty").isNull(),
            "bad_flag": ~holds(has_valid_flags),
        },
        default=LOADED,
    )
    typed = ledger.distinct().select(
        "record_id",
        *normalize_columns("branch", "product", "mv_code", "mv_class", "unit"),
        parse_date("issued_on").alias("issued_day"),
        "qty",
        "qty_aux",
        *normalize_columns("pair_key", "doc_key"),
        parse_int_or_zero("item_txt").alias("item_no"),
        *normalize_columns("order_id", "reversed", "deleted"),
        holds(is_active_movement()).alias("live"),
        "observation",
        "inserted_at",
        struct("*").alias("raw"),
    )
    return typed.withColumns(
        {"outcome": outcome, "raw": when(outcome != LOADED, col("raw"))}
    )


def parse_document_lines(
    headers: DataFrame, items: DataFrame, movement_types: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each line to its header and validate it. Headers and items must have a ``direction``."""

    def build_key_lookup(table: DataFrame, key: str) -> DataFrame:
        return table.select(
            *normalize_columns(key), lit(True).alias(f"known_{key}")
        ).distinct()

    documents = headers.select(
        "direction",
        *normalize_columns("doc_key", "branch", "mv_type", "doc_no"),
        "stock_date",
        "moved_on",
        lit(True).alias("known_doc_key"),
    ).distinct()
    documents = join_lookup(
        documents, build_key_lookup(movement_types, "mv_type"), ["mv_type"]
    )
    lines = items.withColumns(
        {"doc_key": normalize_text("doc_key"), "product": normalize_text("product")}
    )
    joined = join_lookup(
        lines, build_key_lookup(products, "product"), ["product"]
    ).join(documents, ["doc_key", "direction"], "left")
    outcome = first_match(
        {
            "no_header": isnull("known_doc_key"),
            "bad_header": isnull("branch") | isnull("stock_date"),
            "unknown_type": isnull("known_mv_type"),
            "bad_number": isnull("item_no") | isnull("sub_item"),
            "unknown_product": isnull("known_product"),
            "no_quantity": isnull("qty_pri"),
        },
        default=LOADED,
    )
    header_columns = ("branch", "mv_type", "stock_date")
    return joined.select(*lines.columns, *header_columns, outcome.alias("outcome"))


def parse_payload_lines(queue: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode plant messages into one row per line.

    A message without lines produces a single row with its payload in ``raw``.
    """
    messages = with_parsed_body(
        filter_plant_messages(queue), PAYLOAD_FIELDS
    ).withColumns(
        {
            "doc_key": json_string("body.doc"),
            "doc_day": json_string("body.date"),
            "lines": try_variant_get(
                "body.lines", "$", f"ARRAY<STRUCT<{LINE_FIELDS}>>"
            ),
        }
    )
    has_no_lines = ~holds(array_size("lines") > 0)
    outcome = first_match(
        {"bad_json": isnull("body"), "no_lines": has_no_lines}, default=LOADED
    )
    # Compute message-level columns before exploding, so the payload isn't copied to every line.
    projected = messages.select(
        "record_id",
        outcome.alias("outcome"),
        *normalize_columns("doc_key"),
        parse_date("doc_day").alias("doc_day"),
        when(has_no_lines, col("payload")).alias("raw"),
        "lines",
        *extra_columns,
    )
    return projected.select(
        "*", posexplode_outer("lines").alias("place", "line")
    ).select(
        "record_id",
        (col("place") + 1).alias("line_no"),
        "outcome",
        "doc_key",
        "doc_day",
        parse_int("line.item").alias("item_no"),
        parse_int("line.sub").alias("sub_item"),
        json_string("line.product").alias("product"),
        col("line.qty").try_cast("decimal(15,3)").alias("qty"),
        "raw",
        *extra_columns,
    )
