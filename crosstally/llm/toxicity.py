"""Tag toxic spans with a conditional random field (CRF), and score documents from its marginals.

The CRF is trained on token labels. Without span annotations, token labels are inferred from
document labels: a word in a toxic document is labelled toxic if it, or its stem, is far more
frequent in toxic documents than in clean ones. No word list is used.

The model is fitted on a bounded sample, has a fixed size, and is broadcast. Scoring makes a single
pass over each full text and requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit, pmod, xxhash64

from crosstally.llm.chars import (
    CodePointBuffer,
    SpanHasher,
    Spans,
    chunks,
    to_list_array,
    mix64,
    apply_text_udf,
)
from crosstally.llm.crf import (
    FEATURE_HASH_BITS,
    NUM_FEATURE_BUCKETS,
    SequenceBatch,
    Crf,
)
from crosstally.llm.rows import null_to_empty
from crosstally.llm.training import LabelledSample, sigmoid

_STEM_LENGTHS = (4, 5, 6, 8)
# The first rows of SequenceBatch.slots are features of the word itself: its full form, then stems.
_NUM_WORD_FEATURES = 1 + len(_STEM_LENGTHS)

# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a feature to count as a cue.
_MIN_CUE_LIFT = 12.0
_MIN_CUE_EVIDENCE = 9.0
# Cap on the occurrences that a single document contributes to a feature's count.
_MAX_MENTIONS = 3.0

_SAMPLE_BUCKETS = 16
_BATCH_BYTES = 1 << 16
_PREDICTION_SCHEMA = "STRUCT<score: DOUBLE, spans: ARRAY<STRUCT<start: INT, end: INT, probability: DOUBLE>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF, plus a logistic regression that maps its aggregated marginals to a document score."""

    crf: Crf
    calibration: np.ndarray

    def judge(self, texts: Sequence[str]) -> pa.StructArray:
        words, sequences = _tokenize(texts)
        marginals = self.crf.marginals(sequences)
        scores = sigmoid(_summary(words, marginals) @ self.calibration) * (
            words.counts() > 0
        )

        is_toxic = marginals >= 0.5
        span_starts = np.flatnonzero(
            is_toxic & (sequences.first | ~np.roll(is_toxic, 1))
        )
        span_ends = np.flatnonzero(is_toxic & (sequences.last | ~np.roll(is_toxic, -1)))
        doc_idx = words.owners()[span_starts]
        doc_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])[doc_idx]
        spans = pa.StructArray.from_arrays(
            [
                pa.array(words.start[span_starts] - doc_offsets, pa.int32()),
                pa.array(words.end[span_ends] - doc_offsets, pa.int32()),
                pa.array(np.maximum.reduceat(marginals, span_starts)),
            ],
            ["start", "end", "probability"],
        )
        spans_by_doc = to_list_array(np.bincount(doc_idx, minlength=len(texts)), spans)
        return pa.StructArray.from_arrays(
            [pa.array(scores), spans_by_doc], ["score", "spans"]
        )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace a struct column with the text's ``score``, from 0 to 1, and toxic ``spans``.

    A span is a run of words with a toxic probability of at least 0.5. It has a ``start`` and an
    exclusive ``end`` in code points, and the maximum ``probability`` of its words. A text that is
    null or has no words scores 0. Each row, including duplicates, is scored independently using
    only its full text. All rows and other columns are preserved, so empty input stays empty.
    """
    weights_bc = documents.sparkSession.sparkContext.broadcast(model.crf.weights)
    transitions = model.crf.transitions
    calibration = model.calibration

    def predict(texts: list[str]) -> pa.StructArray:
        return ToxicityModel(Crf(weights_bc.value, transitions), calibration).judge(
            texts
        )

    return documents.withColumn(
        output_col, apply_text_udf(predict, "text", _PREDICTION_SCHEMA)
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    max_documents: int = 8_000,
    max_chars: int = 12_000_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_documents`` full texts, totalling at most ``max_chars`` characters.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). If ``spans`` is given, its ``doc_id``,
    ``start`` and ``end`` columns mark the toxic tokens. With no toxic examples, the model predicts
    everything as clean.
    """
    sample = LabelledSample.draw(documents, labels, "toxic", max_documents)
    train_df = _sample_within_budget(sample.rows, max_chars)
    if spans is not None:
        grouped_spans = (
            spans.select("doc_id", "start", "end").dropna().groupBy("doc_id")
        )
        spans_by_doc = grouped_spans.agg(
            collect_set(array("start", "end")).alias("spans")
        )
        train_df = train_df.join(spans_by_doc, "doc_id", "left")
    table = train_df.toArrow().sort_by([("turn", "ascending"), ("label", "ascending")])
    doc_labels = table["label"].to_numpy()

    batches, offset = [], 0
    for texts in chunks(table["text"].combine_chunks(), _BATCH_BYTES):
        batches.append(_Batch(*_tokenize(texts), table.slice(offset, len(texts))))
        offset += len(texts)
    tags = (
        _infer_tags_from_cues(batches)
        if spans is None
        else [b.tags_from_spans() for b in batches]
    )
    examples = [(batch.chain, batch_tags) for batch, batch_tags in zip(batches, tags)]

    # Calibrate on out-of-fold marginals, from a CRF that was not trained on the document.
    doc_features = [None] * len(batches)
    for fold in (0, 1):
        crf = Crf.fit(examples[1 - fold :: 2] or examples)
        doc_features[fold::2] = [
            _summary(b.words, crf.marginals(b.chain)) for b in batches[fold::2]
        ]
    calibration = _fit_logistic(
        np.concatenate(doc_features), doc_labels, sample.weights(doc_labels)
    )
    return ToxicityModel(Crf.fit(examples), calibration)


def _sample_within_budget(df: DataFrame, max_chars: int) -> DataFrame:
    """Bucket distinct texts by label and hash, and fill each bucket's equal budget in hash order."""
    bucket_budget = max_chars // (2 * _SAMPLE_BUCKETS)
    size = F.length(null_to_empty("text")) + 1
    bucket_window = Window.partitionBy(
        "label", pmod("turn", lit(_SAMPLE_BUCKETS))
    ).orderBy("turn")
    return (
        df.filter(size <= bucket_budget)
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("turn", xxhash64("text"))
        .withColumn("filled", F.sum(size).over(bucket_window))
        .filter(col("filled") <= bucket_budget)
    )


def _tokenize(texts: Sequence[str]) -> tuple[Spans, SequenceBatch]:
    """Return word spans and hashed features: full form, stems, suffix, previous and next word."""
    chars = CodePointBuffer(texts)
    words = chars.runs(chars.map(str.isalnum))
    start, end = words.start, words.end
    is_first = np.zeros(len(start), bool)
    is_first[words.offsets[:-1][words.counts() > 0]] = True

    hasher = SpanHasher(chars.lower())
    word_hashes = hasher.of(start, end)
    features = [
        word_hashes,
        *(hasher.of(start, np.minimum(start + n, end)) for n in _STEM_LENGTHS),
        hasher.of(np.maximum(end - 5, start), end),
        np.roll(word_hashes, 1) * ~is_first,
        np.roll(word_hashes * ~is_first, -1),
    ]
    feature_ids = np.empty((len(features), len(start)), np.int32)
    for i, feature in enumerate(features):
        feature_ids[i] = (feature * np.uint64(2 * i + 1)) >> np.uint64(
            64 - FEATURE_HASH_BITS
        )
    return words, SequenceBatch(feature_ids, is_first)


@dataclass(frozen=True)
class _Batch:
    words: Spans
    chain: SequenceBatch
    rows: pa.Table

    def in_toxic_document(self) -> np.ndarray:
        return np.repeat(self.rows["label"].to_numpy() == 1, self.words.counts())

    def word_pairs(self) -> np.ndarray:
        """Return the hash bucket of the bigram starting at each word."""
        word_ids = self.chain.slots[0].astype(np.uint64)
        return (
            mix64(word_ids * np.uint64(NUM_FEATURE_BUCKETS) + np.roll(word_ids, -1))
            % np.uint64(NUM_FEATURE_BUCKETS)
        ).astype(np.intp)

    def tags_from_spans(self) -> np.ndarray:
        tags = np.zeros(len(self.words.start), bool)
        doc_offset = 1
        for row in self.rows.select(["text", "spans"]).to_pylist():
            length = len(row["text"] or "")
            for start, end in np.clip(row["spans"] or [], 0, length) + doc_offset:
                first_word = np.searchsorted(self.words.end, start, "right")
                tags[first_word : np.searchsorted(self.words.start, end)] = True
            doc_offset += length + 1
        return tags


def _infer_tags_from_cues(batches: Sequence[_Batch]) -> list[np.ndarray]:
    """Tag words in toxic documents whose full form or stem is a toxicity cue.

    Each occurrence is down-weighted by the frequency of its bigrams, so that duplicates of one
    toxic document don't turn all of its words into cues.
    """
    bigram_counts = np.zeros(NUM_FEATURE_BUCKETS, np.float32)
    for batch in batches:
        np.add.at(bigram_counts, batch.word_pairs(), np.float32(1))
    feature_counts = np.zeros((2, NUM_FEATURE_BUCKETS), np.float32)
    for batch in batches:
        next_bigram_counts = bigram_counts[batch.word_pairs()]
        weights = 1 / np.maximum(next_bigram_counts, np.roll(next_bigram_counts, 1))
        keys = (
            batch.words.owners() * NUM_FEATURE_BUCKETS
            + batch.chain.slots[:_NUM_WORD_FEATURES]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        weighted_counts = np.bincount(
            inverse.ravel(), np.tile(weights, _NUM_WORD_FEATURES)
        )
        labels = batch.rows["label"].to_numpy()[keys // NUM_FEATURE_BUCKETS]
        np.add.at(
            feature_counts,
            (labels, keys % NUM_FEATURE_BUCKETS),
            np.minimum(weighted_counts, _MAX_MENTIONS),
        )

    class_totals = feature_counts.sum(axis=1) + 1
    candidates = np.flatnonzero(feature_counts[1] > _MAX_MENTIONS)
    observed = feature_counts[:, candidates] + 1e-9
    expected = np.outer(class_totals / class_totals.sum(), observed.sum(axis=0))
    clean_ratio, toxic_ratio = observed / expected
    is_cue = np.zeros(NUM_FEATURE_BUCKETS, bool)
    is_cue[candidates] = (toxic_ratio >= _MIN_CUE_LIFT * clean_ratio) & (
        (observed * np.log(observed / expected)).sum(axis=0) >= _MIN_CUE_EVIDENCE
    )
    return [
        batch.in_toxic_document()
        & is_cue[batch.chain.slots[:_NUM_WORD_FEATURES]].any(axis=0)
        for batch in batches
    ]


def _summary(words: Spans, marginals: np.ndarray) -> np.ndarray:
    """Return per-text calibration features: intercept, and log-scaled toxic word count and density."""
    soft_count = np.bincount(words.owners(), marginals**2, len(words.counts()))
    density = 100 * soft_count / (words.counts() + 20)
    return np.column_stack(
        [np.ones(len(density)), np.log1p(10 * soft_count), np.log1p(10 * density)]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression by Newton's method, with a prior favoring clean."""
    prior = np.zeros(features.shape[1])
    prior[0] = -3
    ridge = 0.3 * np.eye(len(prior))
    coefs = np.zeros(len(prior))
    for _ in range(30):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (weights * (labels - probs)) - ridge @ (coefs - prior)
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + ridge
        coefs += np.linalg.solve(hessian, gradient)
    return coefs
