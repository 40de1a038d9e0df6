"""Give hot keys a plan of their own, so that ordinary keys don't pay for them.

A reconciliation groups, joins and counts on one key. For ordinary keys a single shuffle of each
input serves all three steps. Hot keys need map-side aggregation and salting, which take several
shuffles. Both ways give the same rows; which key goes which way only affects speed.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, rand, when

from crosstally.functions.text import is_blank, is_filled
from crosstally.operators import joins
from crosstally.sources.scratch import materialize

# Maximum number of hot keys to inline in the query plan; larger sets are materialized.
_MAX_HOT_KEYS = 100_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_MIN_SAMPLE_HITS = 50

# Session config: approximate maximum number of rows per task for regular keys.
TASK_ROWS_CONF = "spark.crosstally.taskRows"
_DEFAULT_TASK_ROWS = 500_000


def task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))


@dataclass(frozen=True)
class Together:
    """Co-partition rows by key so that all steps for a key run in one task.

    Spark sizes tasks and broadcasts by compressed bytes, a poor estimate of the memory these rows
    need. Sizing is therefore left to Spark only for small inputs; otherwise ``tasks`` sets the
    partition count.
    """

    keys: Sequence[str]
    tasks: int | None = None

    @classmethod
    def sized(
        cls, spark: SparkSession, keys: Sequence[str], row_count: int
    ) -> "Together":
        """Size a layout for ``row_count`` rows, rounding up the tasks to load all cores evenly."""
        required_tasks = row_count / task_rows(spark)
        num_cores = spark.sparkContext.defaultParallelism
        return cls(
            keys,
            (
                math.ceil(required_tasks / num_cores) * num_cores
                if required_tasks > 1
                else None
            ),
        )

    def place(self, df: DataFrame) -> DataFrame:
        if self.tasks:
            return df.repartition(self.tasks, *self.keys)
        return df.repartition(*self.keys)

    def join(
        self, left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if self.tasks:
            left_df = left_df.repartition(self.tasks, *join_keys)
            right_df = right_df.repartition(self.tasks, *join_keys).hint("shuffle_hash")
        return left_df.join(right_df, join_keys)

    def left_join(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        join_strategy = "shuffle_hash" if self.tasks else "merge"
        return left_df.join(right_df.hint(join_strategy), list(self.keys), "left")

    def with_group_size(
        self, df: DataFrame, group_keys: Sequence[str], output_col: str
    ) -> DataFrame:
        return df.withColumn(
            output_col, count("*").over(Window.partitionBy(*group_keys))
        )


@dataclass(frozen=True)
class SaltedLayout:
    """Use salting and map-side aggregation to spread each key's rows across tasks."""

    keys: Sequence[str]

    def place(self, df: DataFrame) -> DataFrame:
        return df

    def join(
        self, left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return left_df.join(right_df, join_keys)

    def left_join(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return joins.salted_left_join(left_df, right_df, self.keys)

    def with_group_size(
        self, df: DataFrame, group_keys: Sequence[str], output_col: str
    ) -> DataFrame:
        return joins.with_group_size(df, group_keys, output_col, usual=1)


Layout = Together | SaltedLayout


@dataclass(frozen=True)
class HotKeys:
    """The values of a string key column that have too many rows for one task.

    ``values`` is None if there are no hot keys. ``ordinary_rows`` is the estimated total row count
    of all other keys.
    """

    column: str
    values: DataFrame | None
    ordinary_rows: int = 0

    @classmethod
    def probe(
        cls,
        key_col: str,
        driving_df: DataFrame,
        *other_dfs: DataFrame,
        among: DataFrame | None = None,
    ) -> "HotKeys":
        """Detect hot keys from a small random sample of the key column.

        Only keys present in ``driving_df`` produce output. A blank key marks a missing value and
        can appear on any number of rows: it is treated as hot if ``driving_df`` contains it, and
        is skipped otherwise. If ``among`` is given, only keys in that DataFrame are considered.
        """
        hot_key_threshold = joins.get_hot_key_threshold(driving_df.sparkSession)
        sample_threshold = min(_MIN_SAMPLE_HITS, hot_key_threshold)
        is_sampled = rand(0) < sample_threshold / hot_key_threshold
        sample_dfs = [driving_df.select(key_col).filter(is_sampled | is_blank(key_col))]
        sample_dfs += [
            df.select(key_col).filter(is_sampled & is_filled(key_col))
            for df in other_dfs
        ]
        key_counts_df = reduce(DataFrame.union, sample_dfs).groupBy(key_col).count()
        if among is not None:
            key_counts_df = key_counts_df.join(among, key_col, "left_semi")
        is_hot = (col("count") >= sample_threshold) | is_blank(key_col)
        # Regular keys are aggregated under a single null key, which sorts first.
        totals_df = key_counts_df.groupBy(
            when(is_hot, col(key_col)).alias(key_col)
        ).sum("count")
        collected_totals = totals_df.orderBy(key_col).limit(_MAX_HOT_KEYS + 2).toArrow()
        hot_keys = collected_totals.select([key_col]).drop_null()
        regular_row_count = (
            collected_totals[1][0].as_py() * hot_key_threshold // sample_threshold
            if len(hot_keys) < len(collected_totals)
            else 0
        )
        if len(hot_keys) > _MAX_HOT_KEYS:
            return cls(
                key_col,
                materialize(key_counts_df.filter(is_hot).select(key_col)),
                regular_row_count,
            )
        return cls(
            key_col,
            (
                driving_df.sparkSession.createDataFrame(hot_keys)
                if len(hot_keys)
                else None
            ),
            regular_row_count,
        )

    def run(
        self, transform: Callable[..., DataFrame], keys: Sequence[str], *dfs: DataFrame
    ) -> DataFrame:
        """Run ``transform(layout, *dfs)`` separately on regular and hot keys and union the results.

        Rows with equal ``keys`` must have the same value in ``self.column``.
        """
        regular_dfs = [df.filter(col(self.column) != "") for df in dfs]
        regular_layout = Together.sized(dfs[0].sparkSession, keys, self.ordinary_rows)
        if self.values is None:
            return transform(regular_layout, *regular_dfs)
        regular_dfs = [
            df.join(self.values, self.column, "left_anti") for df in regular_dfs
        ]
        hot_dfs = [df.join(self.values, self.column, "left_semi") for df in dfs]
        return transform(regular_layout, *regular_dfs).unionByName(
            transform(SaltedLayout(keys), *hot_dfs)
        )
