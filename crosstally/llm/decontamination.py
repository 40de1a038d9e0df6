"""Detect benchmark items in documents, even when their numbers, names and units have changed.

Items and documents are normalised to templates, whose token windows are hash-joined. Windows that
match at the same offset form an alignment. An alignment is accepted if its slots are consistent,
meaning that item values and document values map one-to-one. A window that consists mostly of slots
only matches a window with the same values.

A bounded-size bitmap of the benchmark's window hashes filters out nearly all document windows
before the join. Neither side has to be small, and texts are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    min_by,
    shiftright,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from crosstally.llm.chars import iter_chunks_with_ids, to_list_array, concat_ranges
from crosstally.llm.templates import WORD, Canonicaliser, Template
from crosstally.operators.joins import join_lookup
from crosstally.sources.scratch import materialize, materialize_with_count

# 32 MiB. Beyond a few million windows the false positive rate rises, but results stay correct.
_MAX_BITMAP_BITS = 1 << 28
_BITS_PER_WINDOW = 1 << 13

# ``slots`` holds the hash of each placeholder's value, and 0 for each plain word.
_WINDOW_SCHEMA = (
    "id BIGINT, window BIGINT, slots ARRAY<BIGINT>, weights ARRAY<FLOAT>,"
    " reading INT, position INT, tokens INT, start INT, end INT"
)

# Yields (width, hashes of all windows of that width, first token indices of the selected windows).
_WindowSelector = Callable[[Template], Iterator[tuple[int, np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds. An item leaks if a document meets ``enough_tokens`` or ``enough_share``.

    For ``enough_tokens``, a letter in a script without spaces counts as a fraction of a word.

    Windows are ``width`` tokens long, and a shorter item is a single window. Below ``least_width``
    tokens a template is too generic, so the slot values must match too. An item with fewer than
    ``least_width`` words and fewer than ``least_chars`` characters could occur in any text by
    chance, so it only matches documents that contain nothing else.

    Consistency is the number of distinct values divided by the number of distinct value pairs. It
    drops below 1 when a value maps to two others, which only happens by chance in a true variant.
    """

    width: int = 8
    least_width: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.7
    least_consistency: float = 0.8
    canonicaliser: Canonicaliser = field(default_factory=Canonicaliser.of)
    least_chars: int = 12


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig | None = None
) -> DataFrame:
    """Return one row per ``doc_id`` and leaked ``item_id``. Both inputs need a ``text`` column.

    ``coverage`` is the fraction of the item's tokens matched between the code point offsets
    ``start`` and ``end``. ``changed_slots`` counts matched tokens whose value differs in the
    document. Null or empty texts and documents with a null id never match. Duplicate rows count
    once. Texts are searched in full, other columns are ignored, and an empty input gives no rows.
    """
    config = config or MatchConfig()
    items = materialize(
        benchmark.select("item_id", "text", xxhash64("text").alias("item"))
    )
    item_texts = items.select(col("item").alias("id"), "text").distinct()
    item_windows, n_windows = materialize_with_count(
        _extract_item_windows(item_texts, config)
    )
    doc_texts = documents.select(
        col("doc_id").cast("long").alias("id"), "text"
    ).dropna()
    doc_windows = _extract_document_windows(
        doc_texts, item_windows, n_windows, config
    ).drop("weights")

    item_lookup = item_windows.selectExpr(
        "reading",
        "window",
        "id AS item",
        "position AS place",
        "tokens AS size",
        "slots AS asked",
        "weights",
    )
    hits = join_lookup(
        doc_windows, item_lookup.hint("shuffle_hash"), ["reading", "window"], "inner"
    )
    pairings = transform("asked", _align_slot)
    match_keys = ("id", "item", "reading", "size")
    span_aggs = [F.min("start").alias("start"), F.max("end").alias("end")]
    # An alignment contains each window of an item at most once, regardless of document length.
    alignments = hits.groupBy(*match_keys, col("position") - col("place")).agg(
        array_distinct(flatten(collect_set(pairings))).alias("pairings"), *span_aggs
    )
    matches = (
        alignments.filter(
            _consistency_score(col("pairings")) >= config.least_consistency
        )
        .select(*match_keys, "start", "end", inline("pairings"))
        .groupBy(*match_keys)
        .agg(
            collect_set(struct("place", "weight")).alias("places"),
            size(collect_set(expr("if(asked = given, place, NULL)"))).alias("same"),
            *span_aggs,
        )
        .withColumn("found", size("places"))
        .withColumn(
            "words", aggregate("places.weight", lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn("coverage", col("found") / col("size"))
        .withColumn("changed_slots", col("found") - col("same"))
        .filter(
            (col("words") >= config.enough_tokens)
            | (col("coverage") >= config.enough_share)
        )
    )
    best_match = F.max(struct("coverage", "changed_slots", "start", "end")).alias(
        "best"
    )
    with_item_ids = join_lookup(
        matches, items.select("item", "item_id").distinct(), ["item"], "inner"
    )
    leaks = with_item_ids.groupBy(col("id").alias("doc_id"), "item_id").agg(best_match)
    return leaks.select("doc_id", "item_id", "best.*")


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the top leak, if any, for each row.

    The top leak has the highest coverage, with ties broken by the smallest ``item_id``.
    """
    leak_details = struct("item_id", "coverage", "changed_slots", "start", "end")
    summary = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        min_by(leak_details, struct(-col("coverage"), "item_id")).alias("best"),
    )
    return join_lookup(documents.select("doc_id"), summary, ["doc_id"]).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.*",
    )


def _align_slot(asked: Column, step: Column) -> Column:
    doc_value = get("slots", step)
    # A token that is a slot on only one side was matched by value, so it counts as unchanged.
    doc_value = when((asked != 0) & (doc_value != 0), doc_value).otherwise(asked)
    return struct(
        (col("place") + step).alias("place"),
        get("weights", step).alias("weight"),
        asked.alias("asked"),
        doc_value.alias("given"),
    )


def _consistency_score(pairings: Column) -> Column:
    slots = F.filter(pairings, lambda pairing: pairing["asked"] != 0)
    item_values = slots["asked"]
    doc_values = slots["given"]
    n_values = least(
        size(array_distinct(item_values)), size(array_distinct(doc_values))
    )
    n_pairs = size(array_distinct(arrays_zip(item_values, doc_values)))
    return coalesce(try_divide(n_values, n_pairs), lit(1.0))


def _extract_item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    def select_windows(
        template: Template,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        sizes = template.tokens.counts()
        starts = template.tokens.offsets[:-1]
        n_words, n_chars = template.lengths()
        is_distinctive = (
            (sizes > config.width)
            | (n_words >= config.least_width)
            | (n_chars >= config.least_chars)
        )
        for width in range(1, config.width + 1):
            counts = np.where(
                np.minimum(sizes, config.width) == width, sizes - width + 1, 0
            )
            hashes = template.windows(width, literal=width < config.least_width)
            yield width, hashes, concat_ranges(starts, counts * is_distinctive)
            yield width, _to_whole_text_hashes(hashes), concat_ranges(
                starts, counts * ~is_distinctive
            )

    return _extract_windows(items, config.canonicaliser, select_windows)


def _extract_document_windows(
    texts: DataFrame, item_windows: DataFrame, n_windows: int, config: MatchConfig
) -> DataFrame:
    widths = item_windows.agg(collect_set(size("slots"))).first()[0]
    mask = (
        min(1 << (n_windows * _BITS_PER_WINDOW + 63).bit_length(), _MAX_BITMAP_BITS) - 1
    )
    bitmap_words = (
        item_windows.groupBy(
            shiftright(col("window").bitwiseAND(mask), 6).alias("word")
        )
        .agg(expr("bit_or(shiftleft(1L, int(window & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros((mask + 1) // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    bitmap_broadcast = texts.sparkSession.sparkContext.broadcast(bitmap)

    def probe_bitmap(hashes: np.ndarray) -> np.ndarray:
        bits = bitmap_broadcast.value.take((hashes & mask) >> 6) >> (hashes & 63)
        return np.flatnonzero(bits & 1)

    def select_windows(
        template: Template,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for width in widths:
            hashes = template.windows(width, literal=width < config.least_width)
            yield width, hashes, probe_bitmap(hashes)
            whole_text_starts = template.tokens.offsets[:-1][
                template.tokens.counts() == width
            ]
            if len(whole_text_starts):
                hashes = _to_whole_text_hashes(hashes)
                yield width, hashes, whole_text_starts[
                    probe_bitmap(hashes[whole_text_starts])
                ]

    return _extract_windows(texts, config.canonicaliser, select_windows)


def _to_whole_text_hashes(hashes: np.ndarray) -> np.ndarray:
    """Derive separate join keys that only match between texts consisting of a single window."""
    return ~hashes


def _extract_windows(
    texts: DataFrame, canonicaliser: Canonicaliser, selector: _WindowSelector
) -> DataFrame:
    """Extract the selected windows from both template variants of each ``id`` and ``text`` row."""

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in iter_chunks_with_ids(batches):
            *templates, text_starts = canonicaliser.templates(chunk)
            for variant, template in enumerate(templates):
                for width, hashes, starts in selector(template):
                    starts, text_idx = template.usable(starts, width)
                    sizes = np.full(len(starts), width)
                    token_idx = concat_ranges(starts, sizes)
                    slot_values = template.value[token_idx] * (
                        template.kind[token_idx] != WORD
                    )
                    tokens = template.tokens
                    int_columns = {
                        "reading": np.full(len(starts), variant),
                        "position": starts - tokens.offsets[text_idx],
                        "tokens": tokens.counts()[text_idx],
                        "start": tokens.start[starts] - text_starts[text_idx],
                        "end": tokens.end[starts + width - 1] - text_starts[text_idx],
                    }
                    yield pa.record_batch(
                        {
                            "id": ids[text_idx],
                            "window": hashes[starts],
                            "slots": to_list_array(sizes, slot_values.view(np.int64)),
                            "weights": to_list_array(sizes, template.weight[token_idx]),
                            **{
                                name: column.astype(np.int32)
                                for name, column in int_columns.items()
                            },
                        }
                    )

    return texts.mapInArrow(generate_windows, _WINDOW_SCHEMA)
