"""Filter and aggregate ledger movements for the item and pair reconciliations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rtrim

from crosstally.codes import PRODUCTION, REQUISITION, REVERSED
from crosstally.functions.dates import parse_date_or_default
from crosstally.functions.logic import holds, map_codes
from crosstally.functions.text import (
    text_equals,
    normalize_text,
    normalize_columns,
    parse_int_or_zero,
    is_blank,
)

# Movement codes that the ERP generates internally, unrelated to any document item.
ERP_INTERNAL_CODES = ("999", "498")

# ERP labels for the two movement codes that documents produce.
MOVEMENT_KINDS = {PRODUCTION: "Apontamento", REQUISITION: "Requisição"}

ITEM_GROUP_KEYS = (
    "branch",
    "product",
    "mv_code",
    "order_id",
    "pair_key",
    "doc_key",
    "issued_on",
    "item_txt",
)
PAIR_GROUP_KEYS = (
    "branch",
    "pair_key",
    "issued_on",
    "unit",
    "product",
    "mv_class",
    "order_id",
)

_QUANTITY_COLUMNS = ("qty", "qty_aux")


def is_not_deleted() -> Column:
    """Match ERP records that are not soft-deleted."""
    return is_blank("deleted")


def is_active_movement() -> Column:
    """Match movements that are not deleted and have no reversal flag of any kind."""
    return is_not_deleted() & is_blank("reversed")


def is_item_posting() -> Column:
    """Match movements that count towards a document item."""
    return (
        is_active_movement()
        & ~rtrim("mv_code").isin(*ERP_INTERNAL_CODES)
        & ~holds(col("pair_key").contains("-"))
    )


def is_pair_posting() -> Column:
    """Match movements that count towards a slaughter pair. Only the 'S' flag marks a reversal."""
    return (
        is_not_deleted()
        & col("pair_key").contains("-")
        & ~text_equals("reversed", REVERSED)
    )


def class_family() -> Column:
    """Return the two-letter prefix of ``mv_class``, which distinguishes raw from finished goods."""
    return normalize_text("substr(mv_class, 1, 2)")


def round_to_plant_scale(col_name: str) -> Column:
    """Round a ledger quantity half-up to the plant's three decimal places.

    The extra digit of precision keeps the largest ledger values from overflowing when rounded up.
    """
    return col(col_name).cast("decimal(16,3)")


def get_item_postings(ledger: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the normalized movements that count towards document items, with ``item_no``."""
    item_no = parse_int_or_zero("item_txt").alias("item_no")
    return ledger.filter(is_item_posting()).select(
        "record_id",
        *normalize_columns(*ITEM_GROUP_KEYS, *extra_columns),
        item_no,
        *_QUANTITY_COLUMNS,
    )


def aggregate_item_postings(postings: DataFrame) -> DataFrame:
    """Sum the quantities from ``get_item_postings`` by ``ITEM_GROUP_KEYS``.

    Grouping uses the item number as text, so '3' and '0003' produce two totals for the same item.
    """
    return (
        postings.groupBy(*ITEM_GROUP_KEYS, "item_no")
        .agg(
            *(
                F.sum(round_to_plant_scale(c)).cast("decimal(25,3)").alias(c)
                for c in _QUANTITY_COLUMNS
            )
        )
        .select(
            *ITEM_GROUP_KEYS,
            coalesce(map_codes("mv_code", MOVEMENT_KINDS), "mv_code").alias("kind"),
            "item_no",
            parse_date_or_default("issued_on").alias("issued_day"),
            *_QUANTITY_COLUMNS,
        )
    )


def get_pair_postings(ledger: DataFrame) -> DataFrame:
    """Return the normalized movements that count towards slaughter pairs, with class ``family``."""
    return ledger.filter(is_pair_posting()).select(
        "record_id",
        *normalize_columns(*PAIR_GROUP_KEYS),
        class_family().alias("family"),
        "qty",
        "inserted_at",
    )


def aggregate_pair_postings(postings: DataFrame) -> DataFrame:
    """Sum the quantities from ``get_pair_postings`` by ``PAIR_GROUP_KEYS``, without rounding."""
    return postings.groupBy(*PAIR_GROUP_KEYS, "family").agg(F.sum("qty").alias("qty"))


def has_invalid_date() -> Column:
    """Match rows whose ``issued_on`` is neither blank nor a valid date."""
    return col("issued_on").isNotNull() & parse_date_or_default("issued_on").isNull()


def unreadable_item_postings(ledger: DataFrame) -> DataFrame:
    """Return item postings that cannot be reconciled because their item or date is unparseable."""
    has_invalid_item = (
        col("item_txt").isNotNull() & parse_int_or_zero("item_txt").isNull()
    )
    return (
        ledger.filter(is_item_posting())
        .select(
            "record_id",
            "doc_key",
            "item_txt",
            "issued_on",
            has_invalid_item.alias("bad_item"),
            has_invalid_date().alias("bad_date"),
        )
        .filter(col("bad_item") | col("bad_date"))
        .distinct()
    )
