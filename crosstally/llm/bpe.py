"""Byte-level BPE encoding and decoding as column expressions, without a shuffle.

Spark pre-tokenizes the texts into pieces. The merges are compiled once and broadcast. Each Python
worker caches its transducer in the broadcast value, so later tasks reuse the computed states.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit, regexp_extract_all

from crosstally.llm.rows import null_to_empty
from crosstally.llm.transducer import Merges, Transducer, Utf8StreamDecoder
from crosstally.sources.files import Location

# GPT-2 style pre-tokenization into contractions, words, numbers, punctuation and whitespace.
# Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode versions that tiktoken and Java 17 regexes use to classify letters and numbers.
UNICODE_VERSION = "16.0"
_JAVA_UNICODE_VERSION = "13.0"

# Approximate number of pieces per chunk. Pieces are deduplicated within a chunk before encoding.
_CHUNK_PIECES = 1 << 18
# Number of tokens decoded at a time.
_DECODE_CHUNK_SIZE = 2048


class BytePairCodec:
    """Builds encode and decode columns for one vocabulary. Special tokens are not supported."""

    def __init__(
        self, spark: SparkSession, merges: Merges, pattern: str = SPLIT_PATTERN
    ):
        self._pattern = _build_java_pattern(spark, pattern)
        self._shared = spark.sparkContext.broadcast(
            {"ranks": merges.ranks, "parts": merges.parts}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a ``.tiktoken`` rank file on the driver. Executors do not need access to it."""
        return cls(
            spark, Merges.from_rank_file(Location(spark, path).read_text()), pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode every match of the split pattern in the full text and return the token ids.

        Null and empty texts produce an empty array. Ties between merges are resolved leftmost
        first. The result does not depend on any other row or column.
        """
        vocab_broadcast = self._shared

        def encode(texts: pa.Array) -> pa.Array:
            cache = vocab_broadcast.value
            if "transducer" not in cache:
                cache["transducer"] = Transducer(Merges(cache["ranks"], cache["parts"]))
            splits = np.flatnonzero(np.diff(texts.offsets.to_numpy() // _CHUNK_PIECES))
            chunks = (
                texts[start:end] for start, end in pairwise([0, *splits, len(texts)])
            )
            return pa.concat_arrays(
                [_encode_chunk(cache["transducer"], chunk) for chunk in chunks]
            )

        pieces = regexp_extract_all(null_to_empty(text), lit(self._pattern), 0)
        return arrow_udf(encode, "ARRAY<INT>")(pieces)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array decodes to an empty string.

        Null ids, unknown ids and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return arrow_udf(self.batch_decoder(), "STRING")(ids)

    def batch_decoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return ``decode`` as a function on Arrow arrays, for tasks that already hold the ids."""
        vocab_broadcast = self._shared

        def decode(id_lists: pa.Array) -> pa.Array:
            decoder = TokenDecoder(vocab_broadcast.value["ranks"])
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            ends = np.cumsum(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ).tolist()
            texts = (
                decoder.text(flat_ids[start:end]) for start, end in pairwise([0, *ends])
            )
            return pa.array((text.encode() for text in texts), pa.string())

        return decode


class TokenDecoder:
    """Decodes token ids to text using an id-to-bytes lookup table."""

    def __init__(self, ranks: dict[bytes, int]):
        self._unknown = max(ranks.values()) + 1
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._unknown + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())

    def stream(self, id_batches: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the text completed by each batch of ids, then flush any buffered bytes."""
        utf8_decoder = Utf8StreamDecoder()
        for ids in id_batches:
            ids = np.asarray(ids, np.int64)
            tokens = self._tokens.take(np.minimum(ids.view(np.uint64), self._unknown))
            yield utf8_decoder.feed(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield utf8_decoder.finish()

    def text(self, ids: Sequence[int]) -> str:
        offsets = range(0, len(ids), _DECODE_CHUNK_SIZE)
        return "".join(
            self.stream(ids[offset : offset + _DECODE_CHUNK_SIZE] for offset in offsets)
        )


def _build_java_pattern(spark: SparkSession, pattern: str) -> str:
    """Extend the pattern with letters and numbers newer than the JVM's Unicode version.

    The ranges come from Spark's bundled ICU library and are only tested on unassigned characters.
    """
    for category in "LN":
        new_chars = spark._jvm.com.ibm.icu.text.UnicodeSet(
            f"[[:{category}:]&[:Age={UNICODE_VERSION}:]-[:Age={_JAVA_UNICODE_VERSION}:]]"
        )
        ranges = "".join(
            rf"\x{{{new_chars.getRangeStart(i):X}}}-\x{{{new_chars.getRangeEnd(i):X}}}"
            for i in range(new_chars.getRangeCount())
        )
        char_class = rf"\p{{{category}}}"
        pattern = pattern.replace(char_class, rf"[{char_class}[\p{{Cn}}&&[{ranges}]]]")
    return f"(?U){pattern}"


def _encode_chunk(transducer: Transducer, texts: pa.ListArray) -> pa.ListArray:
    pieces = texts.flatten().dictionary_encode()
    encoded = transducer.encode_all(pieces.dictionary.cast(pa.binary())).take(
        pieces.indices
    )
    piece_offsets = pc.subtract(texts.offsets, texts.offsets[0])
    # Without an explicit release, Arrow's allocator retains the memory of all earlier chunks.
    pa.default_memory_pool().release_unused()
    return pa.ListArray.from_arrays(encoded.offsets.take(piece_offsets), encoded.values)
