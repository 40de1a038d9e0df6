"""Byte-level BPE as a finite-state transducer, plus a streaming UTF-8 decoder for detokenization.

A token sequence is the BPE encoding of its bytes if and only if every adjacent token pair is the
BPE encoding of its own bytes (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA", 2024). A nondeterministic transducer can therefore propose token boundaries and validate each
against the previous token. This module determinizes it lazily with the subset construction,
building only the states that the input reaches.
"""

from array import array
from base64 import b64decode
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosstally.llm.chars import to_list_array, concat_ranges

Tokens = tuple[int, ...]

# The input alphabet is the 256 byte values plus an end-of-piece symbol.
_END_SYMBOL = 256
_NUM_SYMBOLS = 257

_SHORT_PIECE_BYTES = 48
# Maximum number of bytes processed between checks of the transition table size.
_STRIDE = 1 << 19
_CACHE_SLOTS = 1_500_007


@dataclass(frozen=True)
class Merges:
    """BPE merge table: each token's rank (also its id) and the token pair it is merged from."""

    ranks: dict[bytes, int]
    parts: dict[int, tuple[int, int]]

    @classmethod
    def from_rank_file(cls, content: str) -> "Merges":
        """Parse a rank file with one base64-encoded token and its rank per line."""
        entries = (line.split() for line in content.splitlines() if line)
        return cls.compile({b64decode(token): int(rank) for token, rank in entries})

    @classmethod
    def compile(cls, ranks: dict[bytes, int]) -> "Merges":
        """Reconstruct the merges in rank order. Raise ``ValueError`` if no merge list fits."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges, pair_ranks = cls(ranks, {}), {}
        for token in sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        ):
            splits = (
                (ranks.get(token[:n]), ranks.get(token[n:]))
                for n in range(1, len(token))
            )
            for split_pos, pair in enumerate(splits, 1):
                sizes = (split_pos, len(token) - split_pos)
                parts_exist = all(
                    size == 1 or part in merges.parts for part, size in zip(pair, sizes)
                )
                if parts_exist and _is_valid_token_pair(
                    *pair, merges.parts, pair_ranks
                ):
                    merges.parts[ranks[token]], pair_ranks[pair] = pair, ranks[token]
                    break
            else:
                raise ValueError(f"no merge of earlier tokens gives {token!r}")
        return merges


def _is_valid_token_pair(left: int, right: int, parts: dict, pair_ranks: dict) -> bool:
    """Return whether two tokens are the BPE encoding of their concatenated bytes.

    Undoes the merges at the token boundary in reverse rank order. The pair is invalid if, at any
    step, the two adjacent tokens have a higher-priority merge. Ties go to the leftmost merge.
    """
    rank_limit = float("inf")
    while pair_ranks.get((left, right), rank_limit) >= rank_limit:
        if left in parts and (right not in parts or left > right):
            rank_limit, left = left, parts[left][1]
        elif right in parts:
            rank_limit, right = right + 1, parts[right][0]
        else:
            return True
    return False


class Transducer:
    """Streaming BPE encoder that emits a token once all candidate tokenizations agree on it.

    A state is the bytes consumed but not yet emitted. Its length is bounded by the vocabulary, not
    the input, so encoding takes linear time for a piece of any length. The transition table is
    cleared when it exceeds ``max_transitions`` entries, which costs time but never changes results.
    """

    def __init__(self, merges: Merges, max_transitions: int = 600_000):
        self._ranks = merges.ranks
        self._parts = merges.parts
        self._made = {pair: token for token, pair in merges.parts.items()}
        self._sizes = {rank: len(token) for token, rank in merges.ranks.items()}
        self._openings = {
            token[:n] for token in merges.ranks for n in range(1, len(token) + 1)
        }
        self._most_arcs = max_transitions
        self._forget()

    def feed(self, pending: bytes, data: bytes) -> tuple[list[int], bytes]:
        """Return the tokens finalized by ``data`` and the next state. The initial state is empty."""
        tokens = []
        for offset in range(0, len(data), _STRIDE):
            self._make_room()
            state = self._number(pending)
            for byte in data[offset : offset + _STRIDE]:
                arc = self._arc(state * _NUM_SYMBOLS + byte)
                tokens += self._outputs[
                    self._output_ends[arc] : self._output_ends[arc + 1]
                ]
                state = self._targets[arc]
            pending = self._pending[state]
        return tokens, pending

    def finish(self, pending: bytes) -> Tokens:
        """Return the tokens for the pending bytes at end of input."""
        cached = self._endings.get(pending)
        if cached is not None:
            return cached
        for split_pos in range(len(pending)):
            last_token = self._ranks.get(pending[split_pos:])
            if last_token is not None:
                prefix = self.finish(pending[:split_pos])
                if not prefix or _is_valid_token_pair(
                    prefix[-1], last_token, self._parts, self._made
                ):
                    break
        return self._endings.setdefault(pending, (*prefix, last_token))

    def encode(self, piece: bytes) -> list[int]:
        tokens, pending = self.feed(b"", piece)
        return [*tokens, *self.finish(pending)]

    def encode_all(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode a batch of pieces. Short pieces are vectorized, advancing one byte per step."""
        is_short = pc.binary_length(pieces).to_numpy() <= _SHORT_PIECE_BYTES
        short_idx = np.flatnonzero(is_short)
        long_idx = np.flatnonzero(~is_short)
        batches = np.array_split(
            short_idx, 1 + len(short_idx) * _SHORT_PIECE_BYTES // _STRIDE
        )
        encoded = [self._in_step(pieces.take(batch)) for batch in batches]
        long_encoded = map(self.encode, pieces.take(long_idx).to_pylist())
        encoded.append(pa.array(long_encoded, pa.list_(pa.int32())))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([short_idx, long_idx]))
        )

    def _in_step(self, pieces: pa.BinaryArray) -> pa.ListArray:
        self._make_room()
        ends = np.cumsum(pc.binary_length(pieces).to_numpy())
        data = np.frombuffer(pieces.buffers()[2], np.uint8, pieces.total_values_length)
        symbols = np.insert(data.astype(np.intp), ends, _END_SYMBOL)
        starts = np.concatenate([[0], ends])[:-1] + np.arange(len(ends))
        arc_ids = np.empty(len(symbols), np.intp)
        positions = starts
        states = np.zeros(len(starts), np.intp)
        while len(positions):
            current_symbols = symbols[positions]
            arc_ids[positions] = arcs = self._arcs_of(
                states * _NUM_SYMBOLS + current_symbols
            )
            is_active = current_symbols != _END_SYMBOL
            positions = positions[is_active] + 1
            states = np.asarray(self._targets)[arcs[is_active]]
        output_starts = np.asarray(self._output_ends)[arc_ids]
        counts = np.asarray(self._output_ends)[arc_ids + 1] - output_starts
        tokens = np.asarray(self._outputs)[concat_ranges(output_starts, counts)]
        return to_list_array(np.add.reduceat(counts, starts), tokens)

    def _arcs_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the transition ids for an array of keys through a direct-mapped cache."""
        slots = keys % _CACHE_SLOTS
        cached = self._cache.take(slots, axis=0)
        misses = np.flatnonzero(cached[:, 0] != keys)
        unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
        cached[misses, 0] = keys[misses]
        cached[misses, 1] = np.fromiter(map(self._arc, unique_keys.tolist()), np.int64)[
            inverse
        ]
        self._cache[slots[misses]] = cached[misses]
        return cached[:, 1]

    def _arc(self, key: int) -> int:
        """Return the transition id for a (state, symbol) key, computing it on first use."""
        arc = self._arcs.get(key)
        if arc is None:
            state, symbol = divmod(key, _NUM_SYMBOLS)
            pending = self._pending[state] + (
                b"" if symbol == _END_SYMBOL else bytes([symbol])
            )
            emitted = (
                self.finish(pending)
                if symbol == _END_SYMBOL
                else self._certain(pending)
            )
            self._targets.append(
                self._number(pending[sum(map(self._sizes.get, emitted)) :])
            )
            self._outputs.extend(emitted)
            self._output_ends.append(len(self._outputs))
            arc = self._arcs[key] = len(self._arcs)
        return arc

    def _certain(self, pending: bytes) -> Tokens:
        """Return the longest token prefix common to all possible starts of the incomplete token."""
        common_prefix = None
        for split_pos in range(len(pending)):
            if pending[split_pos:] in self._openings:
                candidate = self.finish(pending[:split_pos])
                common_prefix = candidate if common_prefix is None else common_prefix
                while common_prefix != candidate[: len(common_prefix)]:
                    common_prefix = common_prefix[:-1]
                if not common_prefix:
                    break
        return common_prefix

    def _number(self, pending: bytes) -> int:
        state = self._states.setdefault(pending, len(self._states))
        if state == len(self._pending):
            self._pending.append(pending)
        return state

    def _make_room(self) -> None:
        if len(self._arcs) > self._most_arcs:
            self._forget()
        elif len(self._endings) > self._most_arcs // 10:
            self._endings = {b"": ()}

    def _forget(self) -> None:
        self._states, self._pending, self._endings = {b"": 0}, [b""], {b"": ()}
        self._arcs, self._targets = {}, array("q")
        self._outputs, self._output_ends = array("i"), array("q", [0])
        self._cache = np.full((_CACHE_SLOTS, 2), -1, np.int64)


# Well-formed UTF-8 sequences per the Unicode standard, as the valid range of each byte.
_CONTINUATION_RANGE = (0x80, 0xBF)
_UTF8_SEQUENCES = (
    ((0xC2, 0xDF), _CONTINUATION_RANGE),
    ((0xE0, 0xE0), (0xA0, 0xBF), _CONTINUATION_RANGE),
    ((0xE1, 0xEC), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xED, 0xED), (0x80, 0x9F), _CONTINUATION_RANGE),
    ((0xEE, 0xEF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF0, 0xF0), (0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF1, 0xF3), _CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF4, 0xF4), (0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: rest
    for (low, high), *rest in _UTF8_SEQUENCES
    for lead in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers a character split across tokens.

    The state is the byte ranges still expected for the incomplete character. Ill-formed bytes are
    replaced with U+FFFD exactly as if the whole input had been decoded at once.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        data = self._held + data
        expected_ranges, partial_len = [], 0
        # An incomplete character is at most three bytes long, so only the last three are scanned.
        for byte in data[-3:]:
            if (
                expected_ranges
                and expected_ranges[0][0] <= byte <= expected_ranges[0][1]
            ):
                expected_ranges = expected_ranges[1:]
                partial_len = partial_len + 1
            else:
                expected_ranges = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, [])
                partial_len = 1
        complete_len = len(data) - (partial_len if expected_ranges else 0)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def finish(self) -> str:
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
