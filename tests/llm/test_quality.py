import random

import numpy as np
import pytest

from crosstally.llm.boosting import BoostingParams, fit_boosted_trees
from crosstally.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    extract_text_features,
    with_quality_score,
)
from crosstally.llm.training import LabelledSample, sigmoid
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, generate_words
from tests.support import count_rows_by_value, records

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_extracts_expected_text_features():
    features = dict(
        zip(
            FEATURE_NAMES,
            extract_text_features(["x", "Ab ab.\n12 ab ab\nAb ab.", ""])[1],
        )
    )
    expected = {
        "chars": 22,
        "words": 7,
        "lines": 3,
        "digit_share": 2 / 22,
        "line_break_share": 2 / 22,
        "capitalised_word_share": 2 / 7,
        "stutter_share": 2 / 7,
        "top_word_share": 4 / 7,
        "repeated_word_share": 4 / 7,
        "repeated_pair_share": 2 / 6,
        "repeated_line_share": 1 / 3,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    model = fit_boosted_trees(
        features[:2000], labels[:2000], np.ones(2000), BoostingParams(trees=30, depth=3)
    )
    assert np.mean((model.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.98

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return model.leaf[tree, node - 7]
        go_right = row[model.feature[tree, node]] > model.threshold[tree, node]
        return traverse(row, tree, 2 * node + 1 + go_right)

    expected_logits = [
        model.base + sum(traverse(row, tree) for tree in range(30))
        for row in features[:50]
    ]
    assert model.predict(features[:50]) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_scores_held_out_documents_and_edge_cases(spark):
    rng = random.Random(2)
    corpus = [
        (n, (" " if n % 3 else "$$ ").join(generate_words(rng, 40))) for n in range(200)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (None, 0),
        (150, None),
        (1, 1),
        (-1, 0),
    ]
    model = fit_quality_model(
        documents(spark, [*corpus, (-1, None)]), make_df(spark, labels, LABELS_SCHEMA)
    )

    holdout_df = documents(
        spark, corpus[150:] + [(None, text) for text in EDGE_CASE_TEXTS * 2]
    )
    scores = [
        row["score"] for row in records(with_quality_score(holdout_df, model, "score"))
    ]
    assert [score > 0.5 for score in scores[:50]] == [
        n % 3 > 0 for n in range(150, 200)
    ]
    assert scores[50:53] == [0, 0, 0] and scores[50:56] == scores[56:]
    assert all(0 <= score <= 1 for score in scores)


def test_handles_empty_tables(spark):
    model = fit_quality_model(documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert model.predict(extract_text_features(["some text"])) == pytest.approx([0.5])
    assert with_quality_score(documents(spark, []), model).isEmpty()


def test_sample_is_capped_and_reweighted_to_class_distribution(spark):
    labels_df = make_df(spark, [(n, int(n < 10)) for n in range(100)], LABELS_SCHEMA)
    docs_df = documents(spark, [(n, "text") for n in range(100)])
    sample = LabelledSample.draw(docs_df, labels_df, "quality", max_documents=10)
    assert count_rows_by_value(sample.rows, "label") == {(0,): 5, (1,): 5}
    assert sample.weights(np.array([0, 1])) == pytest.approx([1.8, 0.2])
