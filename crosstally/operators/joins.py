"""Skew-resistant joins and group counts.

Adaptive query execution (AQE) splits skewed join partitions, but has three limitations that this
module works around: both inputs must come directly from a shuffle, the right side of a left join is
never split, and window functions are not handled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
)

from crosstally.functions.logic import all_of
from crosstally.sources.scratch import materialize

# Session config: approximate row count at which a key is considered hot.
HOT_KEY_ROWS_CONF = "spark.crosstally.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000

# Approximate rows per salt value for a group right at the hot key threshold.
_ROWS_PER_SALT = 16

# Maximum number of salt buckets for the right-side rows of one join key.
NUM_SALT_BUCKETS = 4096


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any join key, since they cannot match."""
    return df.filter(all_of(col(key).isNotNull() for key in keys))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, typically an aggregate.

    Null keys never match.
    """
    return null_safe_join(df, drop_null_keys(lookup_df, keys), keys, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``join_lookup``, but treat null keys as equal, as ``groupBy`` does.

    A null-safe join shuffles on its own key expressions instead of sharing a stage with adjacent
    aggregations, which allows AQE to split skewed partitions.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return join_lookup(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, including rows with a null key."""
    return join_lookup(left, right.select(*keys).distinct(), keys, "left_anti")


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def with_group_size(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    usual: int,
    weight: str | None = None,
    written: bool = False,
) -> DataFrame:
    """Add each row's group size as ``output_col``, without shuffling a whole group to one task.

    Only groups whose size differs from ``usual`` are joined back, which keeps that side small. Hot
    groups are joined separately: their rows are salted and their size is replicated to every salt.
    ``weight`` names a column with the number of rows each row represents. If ``written`` is set,
    the sizes are materialized first, so Spark knows when they are small and avoids shuffling ``df``.
    """
    hot_threshold = get_hot_key_threshold(df.sparkSession)
    num_salts = 2 + hot_threshold // _ROWS_PER_SALT
    size = F.sum(weight) if weight else count("*")
    is_hot = count("*") >= hot_threshold
    sizes = df.groupBy(*keys).agg(size.alias(output_col), is_hot.alias("_is_hot"))
    if written:
        sizes = materialize(sizes.filter(col("_is_hot") | (col(output_col) != usual)))
    all_salts = explode(sequence(lit(1), lit(num_salts))).alias("_salt")
    hot_sizes = sizes.filter("_is_hot").select(
        *keys, col(output_col).alias("_hot"), all_salts
    )
    non_default_sizes = sizes.filter(~col("_is_hot") & (col(output_col) != usual))
    unsalted_sizes = non_default_sizes.select(*keys, output_col, lit(0).alias("_salt"))

    join_keys = [*keys, "_salt"]
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(num_salts)) + 1)
    with_hot_sizes = null_safe_join(salted, hot_sizes, join_keys).withColumn(
        "_salt", expr("nvl2(_hot, _salt, 0)")
    )
    with_sizes = null_safe_join(with_hot_sizes, unsalted_sizes, join_keys)
    return with_sizes.withColumn(
        output_col, coalesce("_hot", output_col, lit(usual))
    ).drop("_salt", "_hot")


def salted_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a table of distinct rows that may have any number of rows per key.

    Right rows are salted into buckets by a hash of their content. Each left row is replicated only
    to the buckets that its key occupies, which avoids unnecessary copies.
    """
    salted_right = drop_null_keys(right, keys).withColumn(
        "_slice", pmod(F.hash(*right.columns), lit(NUM_SALT_BUCKETS))
    )
    buckets_by_key = salted_right.groupBy(*keys).agg(
        collect_set("_slice").alias("_slice")
    )
    replicated_left = join_lookup(left, buckets_by_key, keys).withColumn(
        "_slice", explode_outer("_slice")
    )
    return null_safe_join(replicated_left, salted_right, [*keys, "_slice"]).drop(
        "_slice"
    )
