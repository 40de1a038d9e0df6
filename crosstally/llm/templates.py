"""Normalize texts to templates by replacing numbers, names and units with typed placeholders."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from crosstally.llm.chars import CodePointBuffer, SpanHasher, Spans, mix64, is_run_start

WORD, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
# Units of length, area, volume, mass, time, speed, currency and proportion. They are treated as
# units only when adjacent to a number.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers
    metre metres kilometre kilometres inch inches ft foot feet yard yards mile miles
    acre acres hectare hectares ml l liter liters litre litres cup cups pint pints gallon gallons
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    cent cents dollar dollars euro euros yen rupee rupees usd eur $ € £ ¥ percent % degree degrees
"""

# Unicode character name prefixes for scripts written without spaces between words.
_IDEOGRAPHIC_SCRIPTS = ("CJK ", "IDEOGRAPHIC ", "YI ")
_PHONETIC_SCRIPTS = (
    *("HIRAGANA ", "KATAKANA", "HALFWIDTH KATAKANA", "COMBINING KATAKANA", "BOPOMOFO "),
    *(
        "THAI ",
        "LAO ",
        "KHMER ",
        "MYANMAR ",
        "TAI ",
        "NEW TAI LUE ",
        "JAVANESE ",
        "BALINESE ",
    ),
)

_GAP, _DIGIT, _LETTER, _SIGN, _IDEOGRAPH, _PHONETIC = range(6)
# Approximate number of words per token, indexed by character class.
_TOKEN_WEIGHTS = np.array([0, 1, 1, 1, 0.5, 0.25], np.float32)


@dataclass(frozen=True)
class Template:
    """Tokenized texts, with each token's ``kind`` and hashed ``value``.

    Tokens are compared by ``shape``: the value for a plain word, otherwise a placeholder for its
    kind. ``weight`` is the fraction of a word that a token represents.
    """

    tokens: Spans
    kind: np.ndarray
    value: np.ndarray
    weight: np.ndarray

    def shape(self) -> np.ndarray:
        placeholders = mix64(np.arange(UNIT + 1, dtype=np.uint64))
        return np.where(self.kind == WORD, self.value, placeholders.take(self.kind))

    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count, and its character count from first token to last.

        An ideograph counts as three characters.
        """
        tokens = self.tokens
        text_idx = self.tokens.owners()
        prev_end = np.where(
            is_run_start(text_idx), tokens.start, np.roll(tokens.end, 1)
        )
        char_counts = (
            tokens.end - prev_end + 2 * (self.weight == _TOKEN_WEIGHTS[_IDEOGRAPH])
        )
        num_texts = len(tokens.counts())
        return np.bincount(text_idx, self.weight, num_texts), np.bincount(
            text_idx, char_counts, num_texts
        )

    def windows(self, width: int, literal: bool = False) -> np.ndarray:
        """Hash each sliding window of ``width`` token shapes, even those crossing a text boundary.

        A window with less than 3/8 plain words would match any list of numbers or names, so it is
        hashed by its token values instead. If ``literal`` is true, all windows are hashed by value.
        """
        shape = self.value if literal else self.shape()
        num_windows = max(len(shape) - width + 1, 0)
        hashes = _combine_hashes(
            [shape[offset : offset + num_windows] for offset in range(width)]
        )
        word_cumsum = np.cumsum(np.append(0, self.kind == WORD))
        generic_idx = np.flatnonzero(
            8 * (word_cumsum[width:] - word_cumsum[:num_windows]) < 3 * width
        )
        hashes[generic_idx] = _combine_hashes(
            [self.value[generic_idx + offset] for offset in range(width)]
        )
        return hashes

    def usable(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Drop windows that cross a text boundary; return the remaining start tokens and text indices."""
        text_idx = np.searchsorted(self.tokens.offsets, starts, "right") - 1
        in_bounds = starts + width <= self.tokens.offsets[text_idx + 1]
        return starts[in_bounds], text_idx[in_bounds]


@dataclass(frozen=True)
class Canonicaliser:
    """Convert texts to templates of case-folded tokens.

    Tokens are runs of letters, runs of digits, and currency or percent signs. In scripts without
    spaces, such as Chinese, Japanese and Thai, every letter is a token.
    """

    number_words: np.ndarray
    units: np.ndarray

    @classmethod
    def of(
        cls, number_words: str = NUMBER_WORDS, units: str = UNITS
    ) -> "Canonicaliser":
        """Build an instance from lexicons given as whitespace-separated words."""
        return cls(
            *(
                _tokens(CodePointBuffer([lexicon]))[1]
                for lexicon in (number_words, units)
            )
        )

    def templates(self, texts: Sequence[str]) -> tuple[Template, Template, np.ndarray]:
        """Return templates without and with name placeholders, and each text's start offset.

        Names are detected by capitalization alone. The first template therefore skips name
        detection, so it matches duplicates regardless of case. The second treats every capitalized
        word as a name, even at the start of a sentence.
        """
        chars = CodePointBuffer(texts)
        tokens, values, weights, hasher = _tokens(chars)
        start, end = tokens.start, tokens.end
        has_prev = np.ones(len(start), bool)
        has_prev[tokens.offsets[:-1][tokens.counts() > 0]] = False
        gap_start, gap_end = np.roll(end, 1), start - 1
        is_space = chars.map(str.isspace)
        after_space = has_prev & is_space[gap_start] & is_space[gap_end]
        after_separator = (gap_start == gap_end) & chars.map(".,/:-".__contains__)[
            gap_end
        ]

        is_numeric = chars.map(str.isnumeric)[start]
        is_number_word = _isin_hashes(values, self.number_words)
        is_number = is_numeric | is_number_word
        after_number = np.roll(is_number, 1) & has_prev
        is_unit = (after_number | np.roll(is_number & has_prev, -1)) & _isin_hashes(
            values, self.units
        )
        kind = is_number * np.uint8(NUMBER) + is_unit * np.uint8(UNIT)
        continues_number = after_number & (
            (is_number & after_separator) | (is_number_word & after_space)
        )

        is_upper = chars.map(str.isupper)
        is_name = (kind == WORD) & is_upper[start] & ~is_upper[end - 1]
        continues_name = is_name & np.roll(is_name, 1) & after_space

        def build_template(kind: np.ndarray, is_continuation: np.ndarray) -> Template:
            first = np.flatnonzero(~is_continuation)
            last = np.append(first, len(start))[1:] - 1
            merged_values = values[first]
            multi_token = np.flatnonzero(first != last)
            merged_values[multi_token] = hasher.of(
                start[first[multi_token]], end[last[multi_token]]
            )
            spans = chars.spans(start[first], end[last])
            return Template(spans, kind[first], merged_values, weights[first])

        with_names = build_template(
            np.where(is_name, NAME, kind), continues_number | continues_name
        )
        return build_template(kind, continues_number), with_names, chars.text_starts


def _tokens(chars: CodePointBuffer) -> tuple[Spans, np.ndarray, np.ndarray, SpanHasher]:
    classes = chars.map(_classify_char, np.uint8)
    boundaries = (
        np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] >= _IDEOGRAPH)) + 1
    )
    start_idx = np.flatnonzero(classes[boundaries])
    start = boundaries[start_idx]
    end = boundaries[start_idx + 1]
    hasher = SpanHasher(chars.lower())
    return (
        chars.spans(start, end),
        hasher.of(start, end),
        _TOKEN_WEIGHTS.take(classes[start]),
        hasher,
    )


def _classify_char(char: str) -> int:
    """Return the character class used for tokenization.

    A run of digits, letters or signs forms one token. In scripts without spaces, each letter does.
    """
    category = unicodedata.category(char)
    if char.isnumeric():
        return _DIGIT
    if char.isalpha() or category.startswith("M"):
        name = unicodedata.name(char, "")
        if name.startswith(_IDEOGRAPHIC_SCRIPTS):
            return _IDEOGRAPH
        return _PHONETIC if name.startswith(_PHONETIC_SCRIPTS) else _LETTER
    return _SIGN if char == "%" or category == "Sc" else _GAP


def _combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine columns of hashes into one hash per row."""
    hashes = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        hashes *= np.uint64(0xD1342543DE82EF95)
        hashes += column
    return hashes.view(np.int64)


def _isin_hashes(values: np.ndarray, lookup_hashes: np.ndarray) -> np.ndarray:
    """Compute ``np.isin`` against a small set of hashes, prefiltering on the low 16 bits."""
    low_bits = np.zeros(1 << 16, bool)
    low_bits[lookup_hashes.astype(np.uint16)] = True
    mask = low_bits.take(values.astype(np.uint16))
    mask[mask] = np.isin(values[mask], lookup_hashes)
    return mask
