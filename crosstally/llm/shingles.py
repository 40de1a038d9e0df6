"""Represent documents as sets of hashed word shingles for Jaccard similarity search.

Nearly all documents are at a distance close to 1 from each other and from any pivot. This module
therefore first prunes what provably cannot contribute to a match: duplicate sets, shingles unique
to one set, and sets with too many unique shingles. Distances between the remaining sets stay exact.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from crosstally.llm.chars import (
    CodePointBuffer,
    SpanHasher,
    iter_chunks_with_ids,
    to_list_array,
    mix64,
    is_run_start,
    apply_text_udf,
    concat_ranges,
)
from crosstally.llm.rows import get_shuffle_partitions
from crosstally.sources.scratch import materialize

# Common shingles are estimated from a 1-in-N sample of documents, and the list is broadcast. It is
# used only to mitigate skew: false positives and false negatives do not change the results.
_SAMPLE_INTERVAL = 512
_MAX_COMMON_SHINGLES = 1 << 20
_COMMON_SENTINEL = np.iinfo(np.int32).max

_POSTINGS_SCHEMA = "bucket INT, ids ARRAY<BIGINT>, shingles ARRAY<BIGINT>"
_POINTS_SCHEMA = "id BIGINT, size BIGINT, copies BIGINT, shingles ARRAY<BIGINT>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (``words``) and the minimum Jaccard similarity for a match (``percent``)."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage lies from 1 to 100"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return 1 - self.percent / 100


def compute_shingle_sets(
    texts: Sequence[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set, and each set's sorted 64-bit hashes concatenated.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    ``width`` words produces one shingle, and a text with no words produces none.
    """
    chars = CodePointBuffer(texts)
    words = chars.runs(chars.map(lambda char: char not in " \t\n\v\f\r"))
    lowercased = chars.map(
        lambda char: ord(char.lower() if char.isascii() else char), np.uint64
    )
    widths = np.minimum(words.counts(), width)
    counts = (words.counts() - widths + 1) * (widths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingle_hasher = SpanHasher(SpanHasher(lowercased).of(words.start, words.end))
    hashes = shingle_hasher.of(starts, starts + np.repeat(widths, counts)).view(
        np.int64
    )
    for doc_hashes in np.split(hashes, np.cumsum(counts)):
        doc_hashes.sort()
    doc_idx = np.repeat(np.arange(len(texts)), counts)
    distinct_mask = is_run_start(doc_idx, hashes)
    return (
        np.bincount(doc_idx[distinct_mask], minlength=len(texts)),
        hashes[distinct_mask],
    )


class ShingleIndex:
    """Shingle sets for a corpus. Each task counts about ``bucket_shingles`` shingles in memory."""

    def __init__(
        self, documents: DataFrame, similarity: SimilarityConfig, bucket_shingles: int
    ):
        self._similarity = similarity
        self._bucket_shingles = bucket_shingles
        ids = col("doc_id").cast("long").alias("id")
        self._texts = documents.select(ids, "text").filter("id IS NOT NULL")

        def to_shingles(texts: list[str]) -> pa.ListArray:
            return to_list_array(*compute_shingle_sets(texts, similarity.words))

        sets = self._texts.select(
            "id", apply_text_udf(to_shingles, "text", "ARRAY<BIGINT>").alias("set")
        )
        digest = struct(
            F.size("set").cast("long").alias("size"),
            xxhash64(lit(1), "set").alias("high"),
            xxhash64(lit(2), "set").alias("low"),
        )
        sampled_set = when(pmod(xxhash64("id"), lit(_SAMPLE_INTERVAL)) == 0, col("set"))
        self._outline = materialize(
            sets.select("id", digest.alias("digest"), sampled_set.alias("probe"))
        )

    def digests(self) -> DataFrame:
        """Return each ``id`` with the ``size`` and 128-bit ``digest`` of its shingle set.

        The digest is null if the set is empty, or if rows with that id have different sets.
        """
        size = F.max("digest.size")
        digest = when(
            (F.min("digest") == F.max("digest")) & (size > 0), F.min("digest")
        )
        return self._outline.groupBy("id").agg(
            size.alias("size"), digest.alias("digest")
        )

    def points(self, distinct_sets: DataFrame) -> DataFrame:
        """Filter sets, given as ``id``, ``size`` and ``copies``, to those that may match another.

        The added ``shingles`` column holds the shingles that may also occur in another set, sorted
        rarest first in a globally consistent order.
        """
        spark = distinct_sets.sparkSession
        total_shingles = self._outline.agg(F.sum("digest.size")).first()[0] or 0
        min_buckets = math.ceil(total_shingles / self._bucket_shingles)
        num_buckets = max(min_buckets, spark.sparkContext.defaultParallelism)
        num_doc_buckets = max(4 * num_buckets, 2 * get_shuffle_partitions(spark))
        common_bc = spark.sparkContext.broadcast(self._common_shingles())
        similarity = self._similarity
        batch_size = self._bucket_shingles // 2

        shared_postings = (
            self._texts.mapInArrow(
                lambda batches: _emit_postings(
                    batches, similarity.words, common_bc, num_buckets, batch_size
                ),
                _POSTINGS_SCHEMA,
            )
            .repartitionById(num_buckets, "bucket")
            .mapInArrow(
                lambda batches: _filter_shared_shingles(
                    batches, common_bc, num_doc_buckets
                ),
                f"{_POSTINGS_SCHEMA}, holders ARRAY<INT>",
            )
        )
        doc_bucket_udf = arrow_udf(
            lambda ids: _assign_doc_buckets(ids, num_doc_buckets), "INT"
        )
        bucketed_sets = distinct_sets.withColumn("bucket", doc_bucket_udf("id"))
        cogrouped = bucketed_sets.groupBy("bucket").cogroup(
            shared_postings.groupBy("bucket")
        )
        return cogrouped.applyInArrow(
            lambda sets, postings: _collect_shingles(sets, postings, similarity),
            _POINTS_SCHEMA,
        )

    def _common_shingles(self) -> np.ndarray:
        min_count = max(self._bucket_shingles // (16 * _SAMPLE_INTERVAL), 2)
        counts = (
            self._outline.select(explode("probe").alias("shingle"))
            .groupBy("shingle")
            .count()
        )
        frequent = (
            counts.filter(col("count") >= min_count)
            .orderBy(desc("count"))
            .limit(_MAX_COMMON_SHINGLES)
        )
        return np.sort(frequent.toArrow()["shingle"].to_numpy())


def _emit_postings(
    batches: Iterable[pa.RecordBatch],
    width: int,
    common_bc: Broadcast,
    num_buckets: int,
    batch_size: int,
) -> Iterator[pa.RecordBatch]:
    """Emit (document id, shingle) postings, bucketed by shingle for counting.

    Common shingles need no counting, so they are bucketed by document id instead to avoid skew.
    """
    buffer, num_buffered = [], 0

    def flush() -> pa.RecordBatch:
        ids, shingles = map(np.concatenate, zip(*buffer))
        partition_keys = np.where(
            _isin_sorted(shingles, common_bc.value), ids, shingles
        )
        return _pack_by_bucket(
            _hash_to_bucket(partition_keys, num_buckets), ids=ids, shingles=shingles
        )

    for ids, texts in iter_chunks_with_ids(batches):
        counts, shingles = compute_shingle_sets(texts, width)
        buffer.append((np.repeat(ids, counts), shingles))
        num_buffered += len(shingles)
        if num_buffered >= batch_size:
            yield flush()
            buffer, num_buffered = [], 0
    if buffer:
        yield flush()


def _filter_shared_shingles(
    batches: Iterable[pa.RecordBatch], common_bc: Broadcast, num_doc_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Keep shingles that occur in multiple documents and re-bucket them by document id.

    ``holders`` is the shingle's document frequency, or ``_COMMON_SENTINEL`` for a common shingle.
    """
    if not (batches := list(batches)):
        return
    ids, shingles = _unpack_columns(pa.Table.from_batches(batches), "ids", "shingles")
    order = np.argsort(shingles)
    run_lengths = np.diff(
        np.flatnonzero(is_run_start(shingles[order])), append=len(order)
    )
    doc_freqs = np.empty(len(order), np.int32)
    doc_freqs[order] = np.repeat(run_lengths, run_lengths)
    doc_freqs[_isin_sorted(shingles, common_bc.value)] = _COMMON_SENTINEL
    keep = np.flatnonzero(doc_freqs > 1)
    ids = ids[keep]
    yield _pack_by_bucket(
        _hash_to_bucket(ids, num_doc_buckets),
        ids=ids,
        shingles=shingles[keep],
        holders=doc_freqs[keep],
    )


def _collect_shingles(
    sets: pa.Table, postings: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    sets = sets.select(["id", "size", "copies"]).sort_by("id")
    set_ids, sizes, copies = (column.to_numpy() for column in sets.columns)
    ids, shingles, doc_freqs = _unpack_columns(postings, "ids", "shingles", "holders")
    set_idx = np.searchsorted(set_ids, ids)
    keep = np.flatnonzero(_isin_sorted(ids, set_ids))
    keep = keep[doc_freqs[keep] > copies[set_idx[keep]]]
    is_candidate = (
        100 * np.bincount(set_idx[keep], minlength=len(set_ids))
        >= similarity.percent * sizes
    )
    keep = keep[is_candidate[set_idx[keep]]]
    keep = keep[np.lexsort((shingles[keep], doc_freqs[keep], set_idx[keep]))]
    keep = keep[is_run_start(set_idx[keep], shingles[keep])]
    shingle_lists = to_list_array(
        np.bincount(set_idx[keep], minlength=len(set_ids)), shingles[keep]
    )
    return sets.append_column("shingles", shingle_lists).filter(pa.array(is_candidate))


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row of arrays per bucket, which is far cheaper to shuffle than flat rows."""
    order = np.argsort(bucket_ids, kind="stable")
    run_starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    counts = np.diff(run_starts, append=len(order))
    packed = {
        name: to_list_array(counts, values[order]) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[run_starts]].astype(np.int32), **packed}
    )


def _unpack_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].combine_chunks().flatten().to_numpy() for name in names]


def _hash_to_bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )


def _assign_doc_buckets(ids: pa.Array, num_doc_buckets: int) -> pa.Array:
    return pa.array(_hash_to_bucket(ids.to_numpy(), num_doc_buckets), pa.int32())


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
