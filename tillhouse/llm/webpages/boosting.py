"""Gradient-boosted oblivious trees for binary classification.

All nodes at the same level of an oblivious tree share one split, so evaluating a batch of examples takes one comparison
per level and one table lookup. This makes it cheap enough for a task to score every node of every page.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.ordinal import sigmoid

_BINS = 24
_L2_PENALTY = 2.0


class ObliviousTree(NamedTuple):
    """A tree whose level ``i`` splits ``features[i]`` at ``thresholds[i]``. Each split gives one leaf index bit."""

    features: list[int]
    thresholds: list[float]
    values: np.ndarray

    def leaves(self, examples: np.ndarray) -> np.ndarray:
        leaves = np.zeros(examples.shape[1], np.uint16)
        for feature, threshold in zip(self.features, self.thresholds):
            leaves += leaves + (examples[feature] > threshold)
        return leaves


def log_odds(trees: list[ObliviousTree], examples: np.ndarray) -> np.ndarray:
    """Return the log-odds for each column of ``examples``. Values above 0 predict the positive class."""
    return sum(
        (tree.values[tree.leaves(examples)] for tree in trees),
        np.zeros(examples.shape[1]),
    )


def _find_best_splits(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Greedily choose each level's (feature, bin) split to maximize the total gain across the current leaves."""
    n_features = len(bins)
    feature_bins = np.arange(n_features)[:, None] * _BINS + bins
    gradients, hessians = np.tile(gradients, n_features), np.tile(hessians, n_features)
    leaves = np.zeros(bins.shape[1], np.int64)
    splits = []
    for level in range(depth):
        shape = (1 << level, n_features, _BINS)
        indices = (feature_bins + leaves * (n_features * _BINS)).ravel()
        histograms = (
            np.bincount(indices, values, np.prod(shape)).reshape(shape)
            for values in (gradients, hessians)
        )
        cum_grad, cum_hess = (histogram.cumsum(axis=2) for histogram in histograms)
        gains = cum_grad**2 / (cum_hess + _L2_PENALTY)
        gains += (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _L2_PENALTY
        )
        feature, split_bin = divmod(int(gains.sum(axis=0)[:, :-1].argmax()), _BINS - 1)
        splits.append((feature, split_bin))
        leaves += leaves + (bins[feature] > split_bin)
    return splits


def fit_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.4,
    split_sample_size: int = 2_000,
) -> list[ObliviousTree]:
    """Fit gradient-boosted trees with logistic loss. ``examples`` has shape ``(n_features, n_examples)``.

    Each tree's splits are chosen on about ``split_sample_size`` examples, sampled by gradient magnitude. Its leaf
    values are computed from all examples.
    """
    edges = np.quantile(examples, np.arange(1, _BINS) / _BINS, axis=1, method="lower").T
    edges[:, 0] = examples.min(axis=1)
    bins = np.array(
        [
            np.searchsorted(feature_edges, row)
            for feature_edges, row in zip(edges, examples)
        ],
        np.uint8,
    )
    rng = np.random.default_rng(0)
    scores = np.zeros(len(labels))
    trees = []
    for _ in range(n_trees):
        probabilities = sigmoid(scores)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        importance = np.abs(gradients) + 1e-9
        sample_probs = np.minimum(importance * split_sample_size / importance.sum(), 1)
        sample_indices = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        reweighted = (
            values[sample_indices] / sample_probs[sample_indices]
            for values in (gradients, hessians)
        )
        splits = _find_best_splits(bins[:, sample_indices], *reweighted, depth)
        features = [feature for feature, _ in splits]
        thresholds = [edges[split] for split in splits]
        tree = ObliviousTree(features, thresholds, np.zeros(1 << depth))
        leaves = tree.leaves(examples)
        leaf_grad, leaf_hess = (
            np.bincount(leaves, x, 1 << depth) for x in (gradients, hessians)
        )
        tree.values[:] = -learning_rate * leaf_grad / (leaf_hess + _L2_PENALTY)
        scores += tree.values[leaves]
        trees.append(tree)
    return trees
