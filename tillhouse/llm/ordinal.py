"""Cumulative-logit ordinal regression on sparse features (McCullagh, "Regression Models for Ordinal Data", 1980).

A single weight vector scores each example, and ascending thresholds split the scores into ordered levels:
``P(level > k) = sigmoid(score - thresholds[k])``. Weights are non-negative, so each feature can only raise a score.
An L1 penalty encourages sparsity, and an L2 penalty spreads weight across correlated features.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import Ragged

_MAX_ITERATIONS = 60
_NEW_FEATURES_PER_ITERATION = 12
_MAX_ABS_THRESHOLD = 500.0


class SparseFeatures(NamedTuple):
    """Sparse feature matrix: per feature, the indices of the ``examples`` that have it and the matching ``values``."""

    examples: Ragged
    values: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _gradient_and_hessian(
    scores: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's first and second loss derivatives w.r.t. its score, given its level's thresholds."""
    p_above_lower = sigmoid(scores - lower)
    p_above_upper = sigmoid(scores - upper)
    return p_above_lower + p_above_upper - 1, p_above_lower * (
        1 - p_above_lower
    ) + p_above_upper * (1 - p_above_upper)


def _refit_thresholds(
    thresholds: np.ndarray, scores: np.ndarray, levels: np.ndarray
) -> None:
    """Optimise each interior threshold in place by bisecting between the adjacent thresholds."""
    for k in range(1, len(thresholds) - 1):
        scores_below = scores[levels == k - 1]
        scores_above = scores[levels == k]
        low = max(thresholds[k - 1], -_MAX_ABS_THRESHOLD)
        high = min(thresholds[k + 1], _MAX_ABS_THRESHOLD)
        while high - low > 1e-3:
            thresholds[k] = mid = (low + high) / 2
            ratio_below = np.exp(thresholds[k - 1] - mid)
            ratio_above = np.exp(mid - thresholds[k + 1])
            gradient = (
                sigmoid(mid - scores_above).sum() - sigmoid(scores_below - mid).sum()
            )
            gradient += len(scores_above) * ratio_above / (1 - ratio_above) - len(
                scores_below
            ) * ratio_below / (1 - ratio_below)
            low, high = (low, mid) if gradient > 0 else (mid, high)


def fit_cumulative_logit(
    features: SparseFeatures,
    levels: np.ndarray,
    penalty: np.ndarray | float,
    ridge: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its weights and thresholds. ``levels`` must be consecutive integers starting at 0.

    Uses active-set coordinate descent: each iteration takes a Newton step for every feature with a non-zero weight,
    and for the few zero-weight features that most violate the optimality (KKT) conditions.

    Args:
        penalty: the L1 penalty, either a scalar or one value per feature.
        ridge: the L2 penalty.
    """
    examples, values = features
    penalty = np.broadcast_to(penalty, examples.n_rows)
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / max(len(levels), 1)
    thresholds = np.concatenate(
        [[-np.inf], np.log(cumulative_probs / (1 - cumulative_probs)), [np.inf]]
    )
    weights = np.zeros(examples.n_rows)
    scores = np.zeros(len(levels))
    feature_ids = examples.owners()
    for _ in range(_MAX_ITERATIONS):
        lower = thresholds[levels]
        upper = thresholds[levels + 1]
        gradients = _gradient_and_hessian(scores, lower, upper)[0]
        violations = (
            -np.bincount(
                feature_ids, gradients[examples.values] * values, examples.n_rows
            )
            - penalty
        )
        candidates = np.flatnonzero((violations > 0) & (weights == 0))
        new_features = candidates[
            np.argsort(-violations[candidates], kind="stable")[
                :_NEW_FEATURES_PER_ITERATION
            ]
        ]
        for feature in (*np.flatnonzero(weights), *new_features):
            rows = examples.row(feature)
            x = values[examples.bounds[feature] : examples.bounds[feature + 1]]
            gradients, hessians = _gradient_and_hessian(
                scores[rows], lower[rows], upper[rows]
            )
            step = -(gradients @ x + penalty[feature] + ridge * weights[feature]) / (
                hessians @ x**2 + ridge + 1e-9
            )
            step = min(max(step, -weights[feature], -1.0), 1.0)
            weights[feature] += step
            scores[rows] += step * x
        _refit_thresholds(thresholds, scores, levels)
    return weights, thresholds[1:-1]
