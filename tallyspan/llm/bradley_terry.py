"""The Bradley-Terry model: a beats b with probability sigmoid(strength a - strength b)."""

from dataclasses import dataclass

import numpy as np

_RIDGE = 1e-3
_NEWTON_STEPS = 50
# Knots of each feature's piecewise linear function, in standard deviations from its mean.
_KNOTS = np.array([-0.5, 0.5])


def sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Ranker:
    """A model of strength as a sum of piecewise linear functions, one per feature.

    Features are clipped to the range seen in training, so strengths are bounded.
    """

    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def basis(self, features: np.ndarray) -> np.ndarray:
        z_scores = (np.clip(features, self.low, self.high) - self.mean) / self.spread
        return np.concatenate(
            [z_scores, *(np.maximum(z_scores, knot) for knot in _KNOTS)], axis=-1
        )

    def strength(self, features: np.ndarray) -> np.ndarray:
        return (self.basis(features) * self.weights).sum(axis=-1)


def fit_ranker(winners: np.ndarray, losers: np.ndarray) -> Ranker:
    """Fit a ranker by minimizing logistic loss on feature differences with Newton's method.

    Row i of ``winners`` was preferred to row i of ``losers``. With no pairs, every strength is 0.
    """
    n_pairs, n_features = winners.shape
    weights = np.zeros(n_features * (1 + len(_KNOTS)))
    features = np.vstack([winners, losers]) if n_pairs else np.zeros((1, n_features))
    stats = (
        features.min(0),
        features.max(0),
        features.mean(0),
        np.maximum(features.std(0), 1e-6),
    )
    untrained = Ranker(*stats, weights)
    if not n_pairs:
        return untrained
    basis_diffs = untrained.basis(winners) - untrained.basis(losers)

    def loss(coefs: np.ndarray) -> float:
        return np.logaddexp(0, -basis_diffs @ coefs).mean() + _RIDGE / 2 * coefs @ coefs

    for _ in range(_NEWTON_STEPS):
        error_probs = sigmoid(-basis_diffs @ weights)
        gradient = _RIDGE * weights - error_probs @ basis_diffs / n_pairs
        hessian = (
            (basis_diffs.T * (error_probs * (1 - error_probs))) @ basis_diffs / n_pairs
        )
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return Ranker(*stats, weights)
