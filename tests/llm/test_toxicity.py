import random
from itertools import pairwise, product

import numpy as np
import pytest

from crosstally.llm.crf import SequenceBatch, Crf
from crosstally.llm.toxicity import fit_toxicity_model, with_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, generate_words
from tests.support import records

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
# Made-up words that stand in for toxic terms.
TOXIC_WORDS = ["grumbl", "snarfwit", "blorgo"]


def enumerate_tagging_probabilities(
    model: Crf, scores: np.ndarray
) -> dict[tuple, float]:
    """Return the probability of every possible tagging of a single sequence."""
    weights = {}
    for tags in product((0, 1), repeat=len(scores)):
        transition_score = sum(
            model.transitions[transition] for transition in pairwise((0, *tags, 0))
        )
        weights[tags] = np.exp(scores @ tags + transition_score)
    return {tags: weight / sum(weights.values()) for tags, weight in weights.items()}


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    model = Crf(rng.normal(size=12) * 2, rng.normal(size=(2, 2)))
    batch = SequenceBatch(np.arange(12)[None, :], np.isin(np.arange(12), [0, 7, 8]))
    observed = rng.random(12) < 0.5
    marginals = []
    transition_gradient = np.zeros((2, 2))
    for scores, observed_tags in zip(
        np.split(model.weights, [7, 8]), np.split(observed, [7, 8])
    ):
        tagging_probs = enumerate_tagging_probabilities(model, scores)
        marginals.extend(
            sum(prob * np.array(tags) for tags, prob in tagging_probs.items())
        )
        for tags, prob in [
            (tuple(map(int, observed_tags)), -1),
            *tagging_probs.items(),
        ]:
            for transition in pairwise((0, *tags, 0)):
                transition_gradient[transition] -= prob
    assert model.marginals(batch) == pytest.approx(marginals)
    assert model.gradient(batch, observed)[1] == pytest.approx(transition_gradient)


def test_marginals_are_numerically_stable_for_long_sequence_with_extreme_weights():
    feature_indices = np.random.default_rng(0).integers(2, size=(1, 200_001))
    model = Crf(np.array([-500.0, 500.0]), np.array([[0, -9.0], [0, 4.0]]))
    marginals = model.marginals(SequenceBatch(feature_indices, np.arange(200_001) == 0))
    assert np.abs(marginals - feature_indices[0]).max() < 1e-3


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str]]:
    """Generate a corpus in which every fourth document contains toxic words."""
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        words = generate_words(rng, 80)
        for _ in range(3 * (doc_id % 4 == 0)):
            words[rng.randrange(80)] = rng.choice(TOXIC_WORDS)
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (None, 1),
        (300, None),
        (-1, 0),
        (-1, 0),
    ]
    return fit_toxicity_model(
        documents(spark, [*corpus, (-1, None)]), make_df(spark, labels, LABELS_SCHEMA)
    )


def test_classifies_held_out_documents(spark, corpus, model):
    scored_rows = records(with_toxicity(documents(spark, corpus[300:]), model))
    assert all(
        (row["toxicity"]["score"] >= 0.5) == (row["doc_id"] % 4 == 0)
        for row in scored_rows
    )


def test_span_offsets_are_code_points_in_full_text(spark, model):
    text = "\U0001f404 kalo " * 20_000 + "Snarfwit, GRUMBL mine blorgo"
    (row,) = records(with_toxicity(documents(spark, [(1, text)]), model))
    spans = [text[span["start"] : span["end"]] for span in row["toxicity"]["spans"]]
    assert spans == ["Snarfwit, GRUMBL", "blorgo"]


def test_edge_case_rows_are_non_toxic_and_preserve_columns(spark, model):
    df = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    scored_df = with_toxicity(df, model)
    predictions = [row["toxicity"] for row in records(scored_df)]
    assert scored_df.columns == [*df.columns, "toxicity"]
    assert predictions[:3] == [{"score": 0, "spans": []}] * 3
    assert len(predictions) == 12 and all(
        0 <= prediction["score"] < 0.5 for prediction in predictions
    )
    assert with_toxicity(documents(spark, []), model).isEmpty()


def test_span_annotations_determine_toxic_tokens(spark, corpus):
    annotations = [
        (n, text.find("grumbl"), text.find("grumbl") + 6) for n, text in corpus
    ]
    annotations = [
        span
        for span, (_, text) in zip(annotations, corpus)
        if text.count("grumbl") == 1
    ]
    labels = [(n, text.count("grumbl")) for n, text in corpus]
    spans_df = make_df(spark, annotations, "doc_id BIGINT, start INT, end INT")
    model = fit_toxicity_model(
        documents(spark, corpus), make_df(spark, labels, LABELS_SCHEMA), spans_df
    )
    (prediction,) = model.judge(["ka blorgo lo grumbl mi"]).to_pylist()
    assert [(span["start"], span["end"]) for span in prediction["spans"]] == [(13, 19)]


def test_model_fit_without_labels_predicts_non_toxic(spark, corpus):
    model = fit_toxicity_model(
        documents(spark, corpus), make_df(spark, [], LABELS_SCHEMA)
    )
    (prediction,) = model.judge([corpus[0][1]]).to_pylist()
    assert prediction["score"] < 0.1 and not prediction["spans"]
