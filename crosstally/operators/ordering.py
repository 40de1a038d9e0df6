"""Scalable running totals, row numbers and ranks.

A plain window sorts each group, or the whole table, in one task. These operators split the sort
order into consecutive blocks and aggregate each block independently, so only one subtotal per
block is accumulated sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from crosstally.operators.joins import null_safe_join
from crosstally.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def assign_range_blocks(
    df: DataFrame, order_by: Sequence[Column | str], num_blocks: int | None = None
) -> DataFrame:
    """Range-partition into evenly sized blocks and add the partition ID as ``BLOCK_COLUMN``.

    Rows that tie on all sort keys share a block. Range bounds are sampled, so the result is
    materialized to give all consumers the same block assignment.
    """
    partitioned_df = (
        df.repartitionByRange(num_blocks, *order_by)
        if num_blocks
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned_df.withColumn(BLOCK_COLUMN, spark_partition_id()))


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of a non-null ``value`` for each ``within`` group."""
    return _cumulative_sum_over_blocks(
        assign_range_blocks(df, [*within, *order_by]),
        output_col,
        value,
        order_by,
        within,
    )


def with_running_total_by_step(
    df: DataFrame, output_col: str, value: Column, step_col: str
) -> DataFrame:
    """Add a running total ordered by a unique integer ``step_col``, deriving blocks from it."""
    return _cumulative_sum_over_blocks(
        df.withColumn(BLOCK_COLUMN, shiftright(step_col, 16)),
        output_col,
        value,
        [step_col],
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number for each ``within`` group.

    Rows are numbered inside each block as it is materialized. The source partition ID breaks ties,
    so rows with identical sort keys can also be spread across many blocks.
    """
    sort_keys = [*within, *order_by, "_origin"]
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    index_cols = {
        BLOCK_COLUMN: spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_keys)
        .withColumns(index_cols)
        .drop("_origin")
    )
    block_keys = [*within, BLOCK_COLUMN]
    offsets_df = (
        indexed_df.groupBy(*block_keys)
        .agg(count("*").alias("_subtotal"), F.min("_place").alias("_first"))
        .select(*block_keys, (_carried(within) + 1 - col("_first")).alias("_shift"))
    )
    joined_df = null_safe_join(indexed_df, offsets_df, block_keys, "inner")
    return joined_df.withColumn(output_col, expr("_place + _shift")).drop(
        *index_cols, "_shift"
    )


def get_first_group_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the distinct keys of the first ``limit`` rows in key order, without sorting ``df``."""
    group_sizes_df = materialize(df.groupBy(*keys).agg(count("*").alias("_size")))
    cumulative_df = with_running_total(group_sizes_df, "_through", col("_size"), keys)
    return materialize(
        cumulative_df.filter(expr("_through - _size") < limit).select(*keys)
    )


def with_rank(df: DataFrame, output_col: str, step_col: str) -> DataFrame:
    """Add a 1-based rank by the integer ``step_col``, with nulls first and gaps after ties."""
    tie_counts_df = df.groupBy(step_col).agg(count("*").alias("_ties"))
    ranks_df = with_running_total_by_step(
        tie_counts_df, output_col, col("_ties"), step_col
    ).select(step_col, (col(output_col) - col("_ties") + 1).alias(output_col))
    return null_safe_join(df, ranks_df, [step_col])


def _cumulative_sum_over_blocks(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    block_keys = [*within, BLOCK_COLUMN]
    offsets_df = (
        df.groupBy(*block_keys)
        .agg(F.sum(value).alias("_subtotal"))
        .select(*block_keys, _carried(within).alias("_carried"))
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        null_safe_join(df, offsets_df, block_keys, "inner")
        .withColumn(output_col, col("_carried") + F.sum(value).over(running_window))
        .drop(BLOCK_COLUMN, "_carried")
    )


def _carried(within: Sequence[str]) -> Column:
    """Return the sum of ``_subtotal`` over the preceding blocks of each group."""
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_subtotal").over(preceding_window), lit(0))
