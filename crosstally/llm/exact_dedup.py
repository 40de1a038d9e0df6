"""Exact deduplication against a persistent digest index, using only DataFrame operations.

The index is a Parquet table bucketed and sorted by digest. Each new batch is deduplicated by
digest and sort-merge anti-joined with the index, and the remaining rows are appended. Only the
batch's digests are shuffled. The index is never shuffled, regardless of its size.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Null texts are treated as empty. The canonical document for a text is the one with the
smallest ``doc_id`` in the first batch that contained it; null ids sort last.
"""

import json
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, sha2, struct, unhex

from crosstally.llm.rows import (
    unique_column_name,
    deduplicate_by_key,
    null_to_empty,
    salted_left_join,
    get_shuffle_partitions,
)
from crosstally.sources.files import Location, ManagedFolder
from crosstally.sources.scratch import materialize

# Matches whitespace runs, except a single space, for which the replacement would be a no-op.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_LAYOUT_FILE = "_layout.json"


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalised text."""
    return unhex(
        sha2(regexp_replace(null_to_empty(text), _WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """A persistent index at ``path`` that maps each seen digest to its canonical document.

    ``buckets`` only applies when the index is created and defaults to the session's number of
    shuffle partitions. Batches must not be added concurrently. Adding a batch is idempotent: a
    rerun, including after a failure, appends only missing digests and returns the same results.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        root_dir = Location(spark, path)
        self._files = root_dir / "digests"
        if not self._files.exists():
            staging_dir = ManagedFolder(root_dir, "_draft")
            (staging_dir / _LAYOUT_FILE).write_text(
                json.dumps({"buckets": buckets or get_shuffle_partitions(spark)})
            )
            staging_dir.move_to(self._files)
        self.buckets = json.loads((self._files / _LAYOUT_FILE).read_text())["buckets"]

        # Spark reads bucketing metadata from the catalog, so each session registers the table.
        table_uri = self._files.address()
        self._table = (
            f"digests_{sha256(table_uri.encode()).hexdigest()[:24]}_{self.buckets}"
        )
        escaped_uri = table_uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{escaped_uri}'"""
        )

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every text currently in the index."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return self._merged(df, "left_anti")

    def add(self, documents: DataFrame) -> DataFrame:
        """Add a batch to the index and return the deduplication result for each row.

        The columns are ``doc_id``, ``keep_id`` (the canonical document), ``group_size`` (the number
        of rows in the batch with that text), ``kept`` and ``digest``. Identical rows get the same
        result. An empty batch returns no rows and leaves the index unchanged.
        """
        digests = self._digests(documents)
        results = salted_left_join(digests, self._admit(digests), "digest", ["doc_id"])
        is_kept = col("doc_id").eqNullSafe(col("keep_id"))
        return results.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )

    def keep_new(self, documents: DataFrame) -> DataFrame:
        """Add a batch to the index and return its canonical rows with all columns, one per text."""
        canonical_df = self._admit(self._digests(documents))
        join_key = unique_column_name(documents, "identity")

        def build_key(id_col: str, digest: Column) -> Column:
            return struct(col(id_col).cast("long").alias("id"), digest.alias("digest"))

        keyed_df = documents.withColumn(
            join_key, build_key("doc_id", text_digest("text"))
        )
        canonical_keys = canonical_df.select(
            build_key("keep_id", col("digest")).alias(join_key)
        )
        return (
            deduplicate_by_key(keyed_df, join_key)
            .join(canonical_keys, join_key)
            .drop(join_key)
        )

    @staticmethod
    def _digests(documents: DataFrame) -> DataFrame:
        doc_id = col("doc_id").cast("long")
        return materialize(
            documents.select(doc_id, text_digest("text").alias("digest"))
        )

    def _admit(self, digests: DataFrame) -> DataFrame:
        """Append new digests and return each digest's ``group_size`` and indexed ``keep_id``."""
        keep_id = F.min("doc_id").alias("keep_id")
        group_size = count("*").alias("group_size")
        # Materialize so that Spark does not push the anti-join below the deduplicating aggregation.
        groups = materialize(digests.groupBy("digest").agg(keep_id, group_size))
        self.unseen(groups.drop("group_size")).write.insertInto(self._table)
        return self._merged(groups.drop("keep_id"), "inner")

    def _merged(self, df: DataFrame, how: str) -> DataFrame:
        # Co-partition with the index so it is not shuffled and an append adds one file per bucket.
        partitioned_df = df.repartition(self.buckets, "digest")
        return partitioned_df.join(self.entries().hint("merge"), "digest", how)
