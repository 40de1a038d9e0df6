"""Vectorised NumPy helpers for splitting and hashing words without a per-word Python loop.

Tasks process texts in chunks. Memory usage scales with the chunk size or the longest text,
whichever is larger, and is independent of the partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Small enough for a chunk's arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_HASH_BASE = 0x9E3779B97F4A7C15
# Polynomial hashes collide systematically on long sequences, so longer spans use BLAKE2b.
_LONG_SPAN_THRESHOLD = 128


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """Yield one or more chunks of whole texts, about ``size`` bytes each. Nulls become empty."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    cumulative_bytes = np.cumsum(pc.binary_length(raw).to_numpy() + 1)
    splits = np.flatnonzero(np.diff(cumulative_bytes // size)) + 1
    for start, end in pairwise([0, *splits, len(raw)]):
        yield [text.decode(errors="replace") for text in raw[start:end].to_pylist()]


def iter_chunks_with_ids(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield ``(ids, texts)`` chunks of the non-null ``id`` column and the ``text`` column."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        for texts in chunks(batch["text"]):
            yield ids[: len(texts)], texts
            ids = ids[len(texts) :]


def apply_text_udf(
    func: Callable[[list[str]], pa.Array],
    text: Column | str,
    return_type: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time."""

    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts, size)])

    return arrow_udf(apply_to_chunks, return_type)(text)


@dataclass(frozen=True)
class Spans:
    """Sorted spans of a ``CodePointBuffer``. Text ``i`` has spans ``offsets[i]:offsets[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


class CodePointBuffer:
    """Concatenated code points of several texts, with a newline before and after each text."""

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join(["", *texts, ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._alphabet = np.flatnonzero(np.bincount(self.codes)).tolist()

    def map(self, func: Callable[[str], object], dtype: type = bool) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup.take(self.codes)

    def lower(self) -> np.ndarray:
        """Return the case-folded code points, exactly one per input character."""
        return self.map(lambda char: ord(char.casefold()[0]), np.uint64)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs where ``mask`` is true. It must be false for newlines."""
        boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        return self.spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def spans(self, start: np.ndarray, end: np.ndarray) -> Spans:
        return Spans(start, end, np.searchsorted(start, self.text_starts))


class SpanHasher:
    """Computes position-independent 64-bit hashes of arbitrary spans of a sequence."""

    def __init__(self, values: np.ndarray):
        self._values = values
        powers = np.full(len(values) + 1, _HASH_BASE, np.uint64)
        powers[0] = pow(_HASH_BASE, -len(values), 1 << 64)
        np.cumprod(powers, out=powers)
        # powers[i] * powers[-1 - i] is constant, so the reversed powers cancel a span's offset.
        self._mirrored = powers[::-1]
        self._unit = np.uint64(pow(_HASH_BASE, len(values) + 1, 1 << 64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        hashes = (
            (self._sums[end] - self._sums[start]) * self._mirrored[start] * self._unit
        )
        for span in np.flatnonzero(length > _LONG_SPAN_THRESHOLD):
            content = self._values[start[span] : end[span]].tobytes()
            hashes[span] = int.from_bytes(blake2b(content, digest_size=8).digest())
        return mix64(hashes + length)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists whose lengths are given by ``counts``."""
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
