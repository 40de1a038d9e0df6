"""Bulk corrections whose preview, update and change log share a single condition."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from crosstally.codes import DELETED
from crosstally.operators.joins import join_lookup


@dataclass(frozen=True)
class Correction:
    """A conditional update of ``table``. All expressions are evaluated on the pre-update values."""

    table: str
    condition: Column
    assignments: Mapping[str, Column]

    def preview(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``apply`` would update, with their current values."""
        return df.filter(self.condition)

    def apply(self, df: DataFrame) -> DataFrame:
        """Return all rows with the correction applied, preserving the schema."""
        return df.withColumns(
            {
                name: when(self.condition, value).otherwise(col(name))
                for name, value in self.assignments.items()
            }
        )

    def journal(self, df: DataFrame) -> DataFrame:
        """Return one row per changed record and column, with the old and new values as strings."""
        changes = (
            struct(
                lit(name).alias("column_name"),
                col(name).cast("string").alias("old_value"),
                value.cast("string").alias("new_value"),
            )
            for name, value in self.assignments.items()
        )
        return (
            self.preview(df)
            .select(
                lit(self.table).alias("table_name"),
                "record_id",
                inline(array(*changes)),
            )
            .filter("old_value IS DISTINCT FROM new_value")
            .distinct()
        )


def soft_delete_assignments() -> dict[str, Column]:
    """Return the column assignments that the ERP uses to soft-delete a ledger record."""
    return {"deleted": lit(DELETED), "deleted_id": col("record_id")}


def update_records(
    df: DataFrame, target_ids: DataFrame, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows whose ``record_id`` is in ``target_ids``, which must have no duplicate ids."""
    flagged_ids = target_ids.select("record_id", lit(True).alias("_chosen"))
    updates = {
        name: when(col("_chosen"), value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return (
        join_lookup(df, flagged_ids, ["record_id"])
        .withColumns(updates)
        .select(*df.columns)
    )
