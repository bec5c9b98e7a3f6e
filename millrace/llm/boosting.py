"""Gradient-boosted trees for binary classification, and isotonic calibration of their margins."""

from dataclasses import dataclass
from typing import Self

import numpy as np

NUM_TREES = 60
TREE_DEPTH = 3
LEARNING_RATE = 0.2

_NUM_BINS = 48
_LEAF_PENALTY = 1.0
_SPLIT_PENALTY = 0.3


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margin))


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. A row goes right if its node's split feature exceeds the threshold."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        node = np.zeros(len(features), np.int64)
        for feature, threshold in self.levels:
            node = 2 * node + (features[rows, feature[node]] > threshold[node])
        return self.leaves[node]


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Tree]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Fit by Newton boosting on the logistic loss, with histogram-based split finding.

        Every feature has an increasing monotonic constraint: a split must favour its upper side.
        This stops a small sample from teaching the trees that a missing signal is positive evidence.
        """
        thresholds = np.stack([_candidate_thresholds(column) for column in features.T])
        bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(thresholds, features.T)], axis=1
        )
        trees, margins = [], np.zeros(len(labels))
        for _ in range(NUM_TREES):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(bins, thresholds, labels - probs, probs * (1 - probs))
            )
            margins += trees[-1].predict(features)
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing map from margins to probabilities that minimizes weighted squared error."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Self:
        """Fit with the pool adjacent violators algorithm (PAVA)."""
        margins, inverse = np.unique(margins, return_inverse=True)
        pools: list[np.ndarray] = []
        for positive, total in zip(
            *(np.bincount(inverse, w) for w in (weights * labels, weights))
        ):
            pool = np.array([positive, total, 1])
            while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
                pool += pools.pop()
            pools.append(pool)
        positive, total, pool_sizes = np.transpose(pools)
        return cls(margins, np.repeat(positive / total, pool_sizes.astype(int)))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return quantiles of the midpoints between distinct values. The last sends every row left."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _NUM_BINS).round().astype(int)]


def _grow_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Tree:
    rows = np.arange(len(bins))
    num_features = bins.shape[1]
    node, levels = np.zeros(len(bins), np.int64), []
    for depth in range(TREE_DEPTH):
        hist_index = (
            (node[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + bins
        ).ravel()
        left_residual, left_hessian = (
            np.bincount(
                hist_index, np.repeat(values, num_features), thresholds.size << depth
            )
            .reshape(-1, num_features, _NUM_BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        right_residual, right_hessian = (
            left[..., -1:] - left for left in (left_residual, left_hessian)
        )
        left_step = left_residual / (left_hessian + _LEAF_PENALTY)
        right_step = right_residual / (right_hessian + _LEAF_PENALTY)
        gain = left_residual * left_step + right_residual * right_step
        gain[..., :-1] *= (right_step > left_step)[..., :-1]
        gain[..., -1] += _SPLIT_PENALTY
        feature, split_bin = np.divmod(
            gain.reshape(len(gain), -1).argmax(axis=1), _NUM_BINS
        )
        levels.append((feature, thresholds[feature, split_bin]))
        node = 2 * node + (bins[rows, feature[node]] > split_bin[node])
    residual_sums, hessian_sums = (
        np.bincount(node, values, 1 << TREE_DEPTH) for values in (residuals, hessians)
    )
    return Tree(levels, LEARNING_RATE * residual_sums / (hessian_sums + _LEAF_PENALTY))
