"""Score document quality with boosted trees over features of the full text.

Features are computed on the executors. Training collects only the features of a bounded sample,
never the texts. The model is a few kilobytes and ships in the UDF closure; scoring has no shuffle.
"""

from collections.abc import Sequence
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from crosstally.llm.chars import (
    CodePointBuffer,
    SpanHasher,
    to_list_array,
    is_run_start,
    apply_text_udf,
    concat_ranges,
)
from crosstally.llm.training import LabelledSample

_CHAR_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "stop",
    "comma",
    "mark",
    "symbol",
)

FEATURE_NAMES = (
    "chars",
    "words",
    "lines",
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "capitalised_word_share",
    "plain_word_share",
    "words_per_line",
    "words_per_sentence",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "repeated_line_share",
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 40_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a model on at most ``max_documents`` documents that have a ``quality`` in ``labels``."""
    sample = LabelledSample.draw(documents, labels, "quality", max_documents)

    def featurize(texts: list[str]) -> pa.ListArray:
        return to_list_array(
            np.full(len(texts), len(FEATURE_NAMES)),
            extract_text_features(texts).ravel(),
        )

    features_df = sample.rows.withColumn(
        "inputs", apply_text_udf(featurize, "text", "ARRAY<DOUBLE>")
    )
    deduped_df = features_df.groupBy("doc_id", "label").agg(
        F.min("inputs").alias("inputs")
    )
    table = deduped_df.toArrow().sort_by("doc_id")
    features = (
        table["inputs"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    targets = table["label"].to_numpy()
    return fit_boosted_trees(features, targets, sample.weights(targets), params)


def with_quality_score(
    documents: DataFrame, model: BoostedTrees, output_col: str = "quality"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the text is high quality.

    Null texts and texts without words score 0. Each row, including duplicates, is scored
    independently on its full text. All rows and other columns are kept; an empty input stays empty.
    """

    def score(texts: list[str]) -> pa.Array:
        features = extract_text_features(texts)
        return pa.array(
            model.predict(features) * (features[:, FEATURE_NAMES.index("words")] > 0)
        )

    return documents.withColumn(output_col, apply_text_udf(score, "text", "DOUBLE"))


def extract_text_features(texts: Sequence[str]) -> np.ndarray:
    """Return one row per text in ``FEATURE_NAMES`` order. A share with a zero total is 0."""
    n_texts = len(texts)
    chars = CodePointBuffer(texts)
    lengths = np.diff(chars.text_starts) - 1
    class_ids = chars.map(_classify_char, np.uint8)
    bins = (
        np.repeat(np.arange(n_texts) * len(_CHAR_CLASSES), lengths + 1) + class_ids[1:]
    )
    histogram = np.bincount(bins, minlength=n_texts * len(_CHAR_CLASSES)).reshape(
        -1, len(_CHAR_CLASSES)
    )
    class_counts = dict(zip(_CHAR_CLASSES, histogram.T))
    class_counts["line_break"] -= 1

    words = chars.runs(~chars.map(str.isspace))
    text_idx = words.owners()
    n_words = words.counts()
    word_lengths = words.end - words.start
    word_hashes = SpanHasher(chars.lower()).of(words.start, words.end)
    ngram_hasher = SpanHasher(word_hashes)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return _share(np.bincount(text_idx, values, n_texts), n_words)

    def ngram_repetition(n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the share of duplicate word n-grams and the share of the most frequent one."""
        n_ngrams = np.maximum(n_words - n + 1, 0)
        starts = concat_ranges(words.offsets[:-1], n_ngrams)
        ngram_hashes = (ngram_hasher.of(starts, starts + n) >> np.uint64(24)).astype(
            np.int64
        )
        keys = np.sort(text_idx[starts] << 40 | ngram_hashes)
        run_starts = np.flatnonzero(is_run_start(keys))
        run_text_idx = keys[run_starts] >> 40
        max_counts = np.zeros(n_texts, np.intp)
        np.maximum.at(max_counts, run_text_idx, np.diff(run_starts, append=len(keys)))
        return _share(
            n_ngrams - np.bincount(run_text_idx, minlength=n_texts), n_ngrams
        ), _share(max_counts, n_ngrams)

    lines = [[line for line in text.split("\n") if line] for text in texts]
    n_lines = np.array([len(text_lines) for text_lines in lines])
    repeated_word_share, top_word_share = ngram_repetition(1)
    upper_id = _CHAR_CLASSES.index("upper")
    features = {
        "chars": lengths,
        "words": n_words,
        "lines": n_lines,
        **{
            f"{char_class}_share": _share(counts, lengths)
            for char_class, counts in class_counts.items()
        },
        "mean_word_length": mean_per_word(word_lengths),
        "short_word_share": mean_per_word(word_lengths <= 3),
        "long_word_share": mean_per_word(word_lengths >= 20),
        "capitalised_word_share": mean_per_word(class_ids[words.start] == upper_id),
        "plain_word_share": mean_per_word(class_ids[words.end - 1] <= upper_id),
        "words_per_line": _share(n_words, n_lines),
        "words_per_sentence": _share(n_words, class_counts["stop"]),
        "stutter_share": mean_per_word(~is_run_start(text_idx, word_hashes)),
        "top_word_share": top_word_share,
        "repeated_word_share": repeated_word_share,
        "repeated_pair_share": ngram_repetition(2)[0],
        "repeated_phrase_share": ngram_repetition(5)[0],
        "repeated_line_share": _share(
            n_lines - [len(set(text_lines)) for text_lines in lines], n_lines
        ),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float64
    )


def _classify_char(char: str) -> int:
    if char.isalpha():
        char_class = "upper" if char.isupper() else "lower"
    elif char.isnumeric():
        char_class = "digit"
    elif char.isspace():
        char_class = "line_break" if char == "\n" else "space"
    elif char in ".,":
        char_class = "stop" if char == "." else "comma"
    else:
        char_class = "mark" if category(char).startswith("P") else "symbol"
    return _CHAR_CLASSES.index(char_class)


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
