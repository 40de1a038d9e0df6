"""Ledger updates used by repairs: reversing existing movements and appending new ones."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit, when

from crosstally.codes import REVERSED
from crosstally.functions.dates import timestamp_literal
from crosstally.operators.joins import join_lookup
from crosstally.operators.ordering import with_row_number
from crosstally.operators.skew import task_rows
from crosstally.sources.scratch import materialize_with_count

# Position of a record id in the bitmap: 512-bit page, 64-bit word in the page, and bit in the word.
_WORDS_PER_PAGE = 8
_PAGE_INDEX_SQL = "shiftright(record_id, 9)"
_WORD_INDEX_SQL = f"int(pmod(shiftright(record_id, 6), {_WORDS_PER_PAGE}))"
_BIT_MASK_SQL = "shiftleft(1L, int(record_id & 63))"


def with_new_record_ids(
    new_rows: DataFrame, table: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign sequential ids in the given order, starting after the table's maximum ``record_id``."""
    max_id = table.agg(F.max("record_id")).first()[0] or 0
    numbered = with_row_number(new_rows, "record_id", order_by)
    return numbered.withColumn("record_id", col("record_id") + max_id)


def append(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append rows to an ERP table. Missing text columns default to empty strings, as in the ERP."""
    input_columns = set(new_rows.columns)
    columns = (
        (col(field.name) if field.name in input_columns else lit("")).cast(
            field.dataType
        )
        for field in table.schema
    )
    return table.union(new_rows.select(*columns))


def apply_ledger_changes(
    ledger: DataFrame, reversals: DataFrame, movements: DataFrame, posted_at: datetime
) -> DataFrame:
    """Mark the distinct records in ``reversals`` as reversed and append ``movements``."""
    new_postings = movements.withColumns(
        {"deleted_id": lit(0), "inserted_at": timestamp_literal(posted_at)}
    )
    return append(_mark_reversed(ledger, reversals), new_postings)


def _mark_reversed(ledger: DataFrame, reversals: DataFrame) -> DataFrame:
    """Mark records as reversed, using a bitmap of their ids for the lookup.

    If the non-empty bitmap pages fit in one task, they are broadcast to avoid shuffling and sorting
    the whole ledger. Otherwise a regular join is used.
    """
    words = (
        expr(f"bit_or(if({_WORD_INDEX_SQL} = {n}, {_BIT_MASK_SQL}, 0))")
        for n in range(_WORDS_PER_PAGE)
    )
    pages, page_count = materialize_with_count(
        reversals.groupBy(expr(_PAGE_INDEX_SQL).alias("_page")).agg(
            array(*words).alias("_words")
        )
    )
    if page_count <= task_rows(ledger.sparkSession):
        pages = broadcast(pages)
    joined = join_lookup(
        ledger.withColumn("_page", expr(_PAGE_INDEX_SQL)), pages, ["_page"]
    )
    reversed_flag = when(
        expr(f"(_words[{_WORD_INDEX_SQL}] & {_BIT_MASK_SQL}) <> 0"), REVERSED
    ).otherwise(col("reversed"))
    return joined.withColumn("reversed", reversed_flag).select(*ledger.columns)
