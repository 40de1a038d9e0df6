"""Draw bounded samples of labelled documents for training the classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, crc32, xxhash64

from crosstally.sources.scratch import materialize


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate for the 20% of documents held out to evaluate accuracy."""
    return crc32(col(id_col).cast("string")) % 5 == 0


@dataclass(frozen=True)
class LabelledSample:
    """Sampled rows (``doc_id``, ``text``, ``label``) and the class counts before sampling."""

    rows: DataFrame
    totals: tuple[int, int]

    @classmethod
    def draw(
        cls, documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
    ) -> "LabelledSample":
        """Draw a stratified sample of up to ``max_documents // 2`` ids per class, in hash order.

        Labels other than 0 and 1 are ignored, and a document with both labels is treated as 1.
        """
        valid_labels = labels.filter(
            col(label_col).isin(0, 1) & col("doc_id").isNotNull()
        )
        doc_labels = materialize(
            valid_labels.groupBy("doc_id").agg(
                F.max(label_col).cast("int").alias("label")
            )
        )
        class_counts = doc_labels.agg(
            *(count_if(col("label") == label) for label in (0, 1))
        ).first()
        negatives, positives = (
            doc_labels.filter(col("label") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(max_documents // 2)
            for label in (0, 1)
        )
        sampled_labels = broadcast(negatives.union(positives))
        return cls(
            documents.select("doc_id", "text").join(sampled_labels, "doc_id"),
            tuple(class_counts),
        )

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights, normalized to mean 1, that restore the original class distribution."""
        weights = (self.totals / np.maximum(np.bincount(labels, minlength=2), 1))[
            labels
        ]
        return weights / weights.mean() if len(weights) else weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
