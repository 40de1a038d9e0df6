"""Roll back logged corrections, skipping records that have been modified since."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from crosstally.functions.logic import first_match, holds
from crosstally.operators.joins import semi_join, join_lookup
from crosstally.operators.ordering import with_row_number
from crosstally.operators.prechecks import END_DATE_COLUMNS
from crosstally.sources.scratch import materialize

# Corrections only modify these columns, so a rollback must not restore any others.
CORRECTABLE_COLUMNS = {
    "integration_queue": ("status",),
    "stock_ledger": ("deleted", "deleted_id"),
    "production_orders": END_DATE_COLUMNS,
}

RESTORED = "restored"

_RECORD_KEY = ("table_name", "record_id")
_CELL_KEY = (*_RECORD_KEY, "column_name")


def plan_undo(log_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``outcome`` and ``final_value`` of each logged cell (table, record and column).

    A cell is intact if each log entry's old value equals the previous entry's new value, and the
    last new value equals the current value. A record is restored only if all its cells are valid
    and intact.
    """
    cells_df = materialize(_summarize_cell_history(log_df))
    current_df = reduce(
        DataFrame.union, (_stored(cells_df, *table) for table in tables.items())
    )

    allowed_columns = [
        f"{table}.{column}"
        for table, columns in CORRECTABLE_COLUMNS.items()
        for column in columns
    ]
    is_correctable = holds(
        concat("table_name", lit("."), "column_name").isin(allowed_columns)
    )
    is_id_column = col("column_name") == "deleted_id"
    parsed_id = expr(
        r"if(original RLIKE r'\A[+-]?[0-9]+\z', try_cast(original AS BIGINT), NULL)"
    )
    checked_df = join_lookup(cells_df, current_df, _CELL_KEY).withColumns(
        {
            "valid": is_correctable & (~is_id_column | parsed_id.isNotNull()),
            "intact": col("unbroken") & col("latest").eqNullSafe(col("stored")),
            "original": when(is_id_column, parsed_id.cast("string")).otherwise(
                col("original")
            ),
        }
    )
    checked_df = materialize(checked_df)
    conflicts_df = checked_df.filter("NOT (valid AND intact)").select(
        *_RECORD_KEY, lit(True).alias("spoilt")
    )
    outcome = first_match(
        {
            "invalid": ~col("valid"),
            "missing": isnull("found"),
            "conflict": col("spoilt"),
        },
        default=RESTORED,
    )
    final_value = expr(
        f"CASE outcome WHEN '{RESTORED}' THEN original WHEN 'conflict' THEN stored END"
    )
    outcomes_df = join_lookup(
        checked_df, conflicts_df.distinct(), _RECORD_KEY
    ).withColumn("outcome", outcome)
    return outcomes_df.select(*_CELL_KEY, "outcome", final_value.alias("final_value"))


def apply_undo(
    table_name: str, table_df: DataFrame, undo_plan_df: DataFrame
) -> DataFrame:
    """Return all rows of a table with the restored values from ``plan_undo`` applied."""
    columns = CORRECTABLE_COLUMNS[table_name]
    # Wrap in a struct to distinguish a value restored to null from one that is unchanged.
    wrapped_value = struct("final_value")
    changes_df = (
        undo_plan_df.filter(
            (col("table_name") == table_name) & (col("outcome") == RESTORED)
        )
        .groupBy("record_id")
        .agg(
            *(
                F.max(when(col("column_name") == c, wrapped_value)).alias(f"_{c}")
                for c in columns
            )
        )
    )
    dtypes = dict(table_df.dtypes)
    restored_columns = {
        c: expr(f"nvl2(_{c}, _{c}.final_value::{dtypes[c]}, {c})") for c in columns
    }
    return (
        join_lookup(table_df, changes_df, ["record_id"])
        .withColumns(restored_columns)
        .select(*table_df.columns)
    )


def _summarize_cell_history(log_df: DataFrame) -> DataFrame:
    """Return each cell's ``original`` and ``latest`` value and whether its history is ``unbroken``.

    Adjacent entries are compared by grouping on row number, so no single task has to hold a cell's
    entire history.
    """
    entries_df = with_row_number(
        log_df.distinct(), "place", ["entry_id"], within=_CELL_KEY
    )
    unpivot_expr = "stack(2, place - 1, old_value, place, new_value) AS (at, text)"
    values_df = entries_df.selectExpr(*_CELL_KEY, unpivot_expr)
    value = struct("text")
    versions_df = values_df.groupBy(*_CELL_KEY, "at").agg(
        F.min(value).alias("value"), (F.min(value) == F.max(value)).alias("agreed")
    )
    return versions_df.groupBy(*_CELL_KEY).agg(
        min_by("value", "at")["text"].alias("original"),
        max_by("value", "at")["text"].alias("latest"),
        bool_and("agreed").alias("unbroken"),
    )


def _stored(cells_df: DataFrame, table_name: str, table_df: DataFrame) -> DataFrame:
    columns = CORRECTABLE_COLUMNS[table_name]
    strings_df = table_df.select(
        "record_id", *(col(name).cast("string") for name in columns)
    )
    logged_df = semi_join(
        strings_df, cells_df.filter(col("table_name") == table_name), ["record_id"]
    ).distinct()
    values_df = logged_df.unpivot("record_id", list(columns), "column_name", "stored")
    return values_df.withColumns({"table_name": lit(table_name), "found": lit(True)})
