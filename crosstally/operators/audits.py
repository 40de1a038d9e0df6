"""Uniqueness and referential integrity checks on the reconciliation join keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, when

from crosstally.functions.logic import map_codes
from crosstally.functions.text import normalize_text, is_filled
from crosstally.operators.ledger import is_not_deleted

# The text key column of each table. Item tables have a composite key that adds _NUMERIC_KEYS.
TEXT_KEYS = {
    "inbound_headers": "doc_key",
    "outbound_headers": "doc_key",
    "inbound_items": "doc_key",
    "outbound_items": "doc_key",
    "products": "product",
    "product_refs": "product",
    "movement_types": "mv_type",
    "product_map": "legacy",
    "production_orders": "order_id",
}
_NUMERIC_KEYS = ("item_no", "sub_item")


class ForeignKey(NamedTuple):
    """A foreign key from the ``sources`` tables to the ``target`` table on column ``key``.

    ``dangling`` and ``unused`` are the check names reported for keys that are missing from the
    target and for target keys that are never referenced, respectively.
    """

    key: str
    sources: Sequence[str]
    target: str
    dangling: str
    unused: str | None = None


FOREIGN_KEYS = (
    ForeignKey(
        "doc_key",
        ["inbound_items"],
        "inbound_headers",
        dangling="inbound_item_header",
        unused="inbound_header_items",
    ),
    ForeignKey(
        "doc_key",
        ["outbound_items"],
        "outbound_headers",
        dangling="outbound_item_header",
        unused="outbound_header_items",
    ),
    ForeignKey(
        "mv_type",
        ["inbound_headers", "outbound_headers"],
        "movement_types",
        "header_type",
    ),
    ForeignKey("order_id", ["stock_ledger"], "production_orders", "ledger_order"),
)


class DuplicateKeyError(ValueError):
    """Raised when a key that should be unique appears in multiple rows."""


def find_duplicate_keys(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return duplicate keys with their total row count and their count of distinct raw rows."""

    def count_identical_rows(table: str, key: str) -> DataFrame:
        df = _filter_keyed_rows(read_table(table), key)
        numeric_keys = (
            c if c in df.columns else f"int(NULL) AS {c}" for c in _NUMERIC_KEYS
        )
        return (
            df.groupBy(*df.columns)
            .agg(count("*").alias("copies"))
            .withColumn("key_text", normalize_text(key))
            .selectExpr(f"'{table}' AS table_name", "key_text", *numeric_keys, "copies")
        )

    return (
        reduce(
            DataFrame.union,
            (count_identical_rows(table, key) for table, key in TEXT_KEYS.items()),
        )
        .groupBy("table_name", "key_text", *_NUMERIC_KEYS)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def assert_unique(duplicates: DataFrame) -> None:
    """Raise ``DuplicateKeyError`` with a few examples if ``find_duplicate_keys`` returned rows."""
    if examples := duplicates.take(3):
        details = ", ".join(
            f"{r.table_name} {r.key_text!r} x{r.row_count}" for r in examples
        )
        raise DuplicateKeyError(f"keys are repeated, for example: {details}")


def find_orphan_keys(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return the keys that appear on only one side of a foreign key relationship.

    Both sides of every relationship are counted in a single aggregation, which avoids join skew
    from hot keys.
    """

    def select_keys(fk: ForeignKey, table: str, is_target: bool) -> DataFrame:
        return _filter_keyed_rows(read_table(table), fk.key).select(
            lit(fk.dangling).alias("link"),
            normalize_text(fk.key).alias("key_text"),
            lit(is_target).alias("is_target"),
        )

    key_dfs = [
        select_keys(fk, table, False) for fk in FOREIGN_KEYS for table in fk.sources
    ]
    key_dfs += [select_keys(fk, fk.target, True) for fk in FOREIGN_KEYS]
    unused_check = map_codes(
        "link", {fk.dangling: fk.unused for fk in FOREIGN_KEYS if fk.unused}
    )
    check_name = when(~bool_or("is_target"), col("link")).when(
        bool_and("is_target"), unused_check
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("link", "key_text")
        .agg(check_name.alias("check_name"), count("*").alias("row_count"))
        .filter("check_name IS NOT NULL")
        .select("check_name", "key_text", "row_count")
    )


def _filter_keyed_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop rows that have a null or blank key or are soft-deleted in the ERP."""
    df = df.filter(is_filled(key))
    return df.filter(is_not_deleted()) if "deleted" in df.columns else df
