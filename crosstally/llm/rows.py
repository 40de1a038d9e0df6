"""Join and filter helpers shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, pmod, row_number, xxhash64

from crosstally.operators.joins import null_safe_join
from crosstally.sources.scratch import materialize


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    hint: str | None = None,
) -> DataFrame:
    """Left join ``df``, which may be heavily skewed, to a lookup table with one row per key.

    A salt hashed from ``salt_cols`` spreads each key across all partitions. Lookup rows are
    replicated only for the (key, salt) pairs that occur, so rare keys are not fanned out. ``df`` is
    scanned twice and should be cheap to read.
    """
    salt = pmod(xxhash64(*salt_cols), lit(get_shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn("_salt", salt)
    salted_keys = salted_df.select(key, "_salt").distinct()
    salted_lookup = salted_keys.join(lookup_df.hint(hint) if hint else lookup_df, key)
    salted_lookup = salted_lookup.hint(hint) if hint else salted_lookup
    return null_safe_join(salted_df, salted_lookup, [key, "_salt"]).drop("_salt")


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is null or not in ``excluded_df``, with all columns.

    The ids are materialized first so that Spark knows their size. If they are small enough, it
    broadcasts them and the texts are not shuffled.
    """
    ids = materialize(excluded_df.select("doc_id"))
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Each task drops its local duplicates before the shuffle."""
    row_num_col = unique_column_name(df, "place")
    numbered_df = df.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered_df.filter(col(row_num_col) == 1).drop(row_num_col)
