"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays.

Trees are complete and stored in level order, so the children of node ``n`` are ``2n + 1`` and
``2n + 2``. Traversal is vectorized across all rows and trees, with one array operation per level.
"""

from dataclasses import dataclass

import numpy as np

from crosstally.llm.training import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 80
    depth: int = 4
    bins: int = 128
    rate: float = 0.15
    # L2 regularization: shrinks leaf values and reduces the gain of splits that isolate few rows.
    ridge: float = 2.0
    least_gain: float = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble with one array row per tree.

    A sample goes to the right child when its value for ``feature`` exceeds ``threshold``.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        num_trees, num_splits = self.feature.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(inputs), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(inputs, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return sigmoid(self.base + self.leaf[tree, node - num_splits].sum(axis=1))


def fit_boosted_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit the ensemble by minimizing weighted log loss. With no training rows, it predicts 0.5."""
    positive_weight = weights @ labels
    num_splits = 2**params.depth - 1
    model = BoostedTrees(
        base=np.log((positive_weight + 0.5) / (weights.sum() - positive_weight + 0.5)),
        feature=np.zeros((params.trees, num_splits), np.intp),
        threshold=np.full((params.trees, num_splits), np.inf),
        leaf=np.zeros((params.trees, num_splits + 1)),
    )
    if not len(inputs):
        return model
    edges = np.array([_compute_bin_edges(column, params.bins) for column in inputs.T])
    binned = np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, inputs.T)
        ]
    )
    row_idx = np.arange(len(inputs))
    margin = np.full(len(inputs), model.base)
    for tree in range(params.trees):
        prob = sigmoid(margin)
        neg_gradient, hessian = weights * (labels - prob), weights * prob * (1 - prob)
        node_idx = np.zeros(len(inputs), np.intp)
        for level in range(params.depth):
            num_nodes = 2**level
            feature, split_bin = _find_best_splits(
                binned, node_idx, num_nodes, neg_gradient, hessian, params
            )
            model.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node_idx = 2 * node_idx + (
                binned[feature[node_idx], row_idx] > split_bin[node_idx]
            )
        grad_sum, hess_sum = (
            np.bincount(node_idx, values, num_splits + 1)
            for values in (neg_gradient, hessian)
        )
        model.leaf[tree] = params.rate * grad_sum / (hess_sum + params.ridge)
        margin += model.leaf[tree, node_idx]
    return model


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway to the next distinct value."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    neg_gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    num_bins = params.bins
    histogram_idx = node_idx * num_bins + binned

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, values, num_nodes * num_bins).reshape(num_nodes, num_bins)
            for idx in histogram_idx
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def leaf_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + params.ridge)

    left_grad = cumulative_histograms(neg_gradient)
    left_hess = cumulative_histograms(hessian)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gain = leaf_score(left_grad, left_hess) + leaf_score(
        total_grad - left_grad, total_hess - left_hess
    )
    gain = (gain - leaf_score(total_grad, total_hess)).reshape(num_nodes, -1)
    # If no split reaches the minimum gain, split at the last bin so that all rows go left.
    best_split = np.where(
        gain.max(axis=1) >= params.least_gain, gain.argmax(axis=1), num_bins - 1
    )
    return np.divmod(best_split, num_bins)
