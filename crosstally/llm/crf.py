"""A linear-chain conditional random field that tags each token as outside or inside a span.

The score of a tag sequence is the sum of the feature weights of its inside tokens, plus one
transition weight per pair of adjacent tags. Every sequence implicitly begins and ends outside.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Features are hashed to this many bits. Bucket 0 is reserved for missing features.
FEATURE_HASH_BITS = 22
NUM_FEATURE_BUCKETS = 1 << FEATURE_HASH_BITS

_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated sequences: one ``slots`` row per feature type; ``first`` flags their starts."""

    slots: np.ndarray
    first: np.ndarray

    @property
    def last(self) -> np.ndarray:
        return np.roll(self.first, -1)


@dataclass(frozen=True)
class Crf:
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[SequenceBatch, np.ndarray]],
        num_steps: int = 80,
        learning_rate: float = 0.7,
        l2_penalty: float = 0.3,
    ) -> "Crf":
        """Maximise the likelihood of the tags with AdaGrad, taking at least one step per batch."""
        n_inside = sum(tags.sum() for _, tags in batches)
        prior = np.log(
            (n_inside + 1e-6) / (sum(len(tags) for _, tags in batches) - n_inside + 1)
        )
        model = cls(
            np.zeros(NUM_FEATURE_BUCKETS, np.float32),
            np.array([[0, prior], [0, prior]]),
        )
        grad_sq_sum = np.ones(NUM_FEATURE_BUCKETS, np.float32)
        trans_grad_sq_sum = np.ones((2, 2))
        for step in range(max(num_steps, len(batches)) if n_inside else 0):
            batch, tags = batches[step % len(batches)]
            residuals, trans_grad = model.gradient(batch, tags)
            active = np.flatnonzero(np.abs(residuals) > 1e-4)
            buckets, inverse = np.unique(batch.slots[:, active], return_inverse=True)
            grad = np.bincount(
                inverse.ravel(), np.tile(residuals[active], len(batch.slots))
            )
            grad = grad - l2_penalty / len(batches) * model.weights[buckets]
            grad_sq_sum[buckets] += grad**2
            model.weights[buckets] += (
                learning_rate * grad / np.sqrt(grad_sq_sum[buckets])
            )
            model.weights[0] = 0
            trans_grad_sq_sum += trans_grad**2
            model.transitions[:] += (
                learning_rate * trans_grad / np.sqrt(trans_grad_sq_sum)
            )
        return model

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's probability of being inside a span, given its full sequence."""
        return self._forward_backward(batch)[0]

    def gradient(
        self, batch: SequenceBatch, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected values for each token's tag and each transition count."""
        inside_probs, forward, backward = self._forward_backward(batch)
        residuals = tags - inside_probs
        (stay_out, enter), (leave, stay_in) = np.exp(self.transitions)
        prev_forward = np.where(batch.first, 0, np.roll(forward, 1))
        both_inside = prev_forward * stay_in * backward
        expected = both_inside / (
            stay_out + enter * backward + prev_forward * leave + both_inside
        )
        stay_grad = (tags & np.roll(tags, 1) & ~batch.first).sum() - expected.sum()
        # Each span is entered and left exactly once, and the total number of transitions is fixed.
        span_grad = residuals.sum() - stay_grad
        return residuals, np.array(
            [[-2 * span_grad - stay_grad, span_grad], [span_grad, stay_grad]]
        )

    def _forward_backward(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = self.weights.take(batch.slots).sum(axis=0, dtype=np.float64)
        emissions = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        transitions = np.exp(self.transitions)
        forward = _compute_forward_odds(emissions, transitions, batch.first)
        backward = _compute_forward_odds(
            emissions[::-1], transitions.T, batch.last[::-1]
        )[::-1]
        odds = forward * backward / emissions
        return odds / (1 + odds), forward, backward


def _compute_forward_odds(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward messages as the odds of inside versus outside."""
    has_previous = ~is_start
    return _scan_mobius_transforms(
        has_previous * emissions * transitions[1, 1],
        emissions * transitions[0, 1],
        has_previous * transitions[1, 0],
        np.full(len(emissions), transitions[0, 0]),
    )


def _scan_mobius_transforms(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return every value of the recurrence ``x = (a x + b) / (c x + d)``, starting from ``x = 0``.

    Möbius transforms compose like matrices. Composing adjacent pairs halves the sequence, so the
    prefix scan takes O(n) work in O(log n) array operations.
    """
    values = b / d
    if len(values) > 1:
        a0, b0, c0, d0 = (coef[:-1:2] for coef in (a, b, c, d))
        a1, b1, c1, d1 = (coef[1::2] for coef in (a, b, c, d))
        scale = 1 / (c1 * b0 + d1 * d0)
        values[1::2] = _scan_mobius_transforms(
            (a1 * a0 + b1 * c0) * scale,
            (a1 * b0 + b1 * d0) * scale,
            (c1 * a0 + d1 * c0) * scale,
            np.ones(len(scale)),
        )
        previous = values[1:-1:2]
        values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + d[2::2])
    return values
