"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pageloom.llm.text_statistics import sigmoid


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with one array row per tree. Node ``i`` has children ``2i + 1`` and ``2i + 2``; leaves come last.

    A sample goes right if its feature value exceeds the threshold, which is infinite for nodes that do not split.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorized over samples and trees, one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), int)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class BoostingTrainer:
    """Histogram-based Newton boosting with logistic loss and ``n_bins`` bins per feature."""

    n_trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 2.0
    n_bins: int = 128

    def fit(
        self, samples: np.ndarray, labels: np.ndarray, constraints: np.ndarray
    ) -> Forest:
        """Fit the ensemble with per-feature monotonic ``constraints``: 1 for non-decreasing, -1 for non-increasing."""
        bin_edges = np.array([self._cuts(column) for column in samples.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        margins, trees = np.full(len(labels), bias), []
        for _ in range(self.n_trees):
            predictions = sigmoid(margins)
            residuals = labels - predictions
            hessians = predictions * (1 - predictions)
            features, splits, leaves, leaf_indices = self._grow(
                bins, residuals, hessians, constraints
            )
            margins += leaves[leaf_indices]
            trees.append((features, bin_edges[features, splits], leaves))
        return Forest(bias, *map(np.array, zip(*trees)))

    def _cuts(self, column: np.ndarray) -> np.ndarray:
        """Compute upper bin edges midway between observed values: half at quantiles, half at the widest gaps."""
        distinct = np.unique(column)
        n_quantiles = self.n_bins // 2
        edge_indices = np.argsort(-np.diff(distinct), kind="stable")[
            : self.n_bins - n_quantiles - 1
        ]
        if len(edge_indices):
            quantiles = np.quantile(
                column, np.arange(n_quantiles) / n_quantiles, method="lower"
            )
            edge_indices = np.union1d(
                edge_indices, np.searchsorted(distinct[:-2], quantiles)
            )
        edges = (distinct[edge_indices] + distinct[edge_indices + 1]) / 2
        return np.append(edges, np.full(self.n_bins - len(edges), np.inf))

    def _grow(
        self,
        bins: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        constraints: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree. Return each split's feature and last left bin, the leaf values, and each row's leaf index.

        A split on a constrained feature also divides the allowed range of leaf values between the two subtrees.
        """
        n_internal = 2**self.depth - 1
        features = np.zeros(n_internal, int)
        splits = np.full(n_internal, self.n_bins - 1)
        nodes = [(np.arange(len(residuals)), -np.inf, np.inf)]
        for node in range(n_internal):
            rows, low, high = nodes[node]
            bounds = [(low, high), (low, high)]
            if best := self._best_split(
                bins[:, rows], residuals[rows], hessians[rows], constraints, low, high
            ):
                features[node], splits[node], midpoint = best
                if direction := constraints[features[node]]:
                    bounds = [(low, midpoint), (midpoint, high)][::direction]
            goes_right = bins[features[node], rows] > splits[node]
            nodes += [(rows[~goes_right], *bounds[0]), (rows[goes_right], *bounds[1])]

        leaves = np.zeros(n_internal + 1)
        leaf_indices = np.zeros(len(residuals), int)
        for leaf, (rows, low, high) in enumerate(nodes[n_internal:]):
            leaves[leaf], _ = self._step(
                residuals[rows].sum(), hessians[rows].sum(), low, high
            )
            leaf_indices[rows] = leaf
        return features, splits, self.learning_rate * leaves, leaf_indices

    def _best_split(
        self,
        bins: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        constraints: np.ndarray,
        *bounds: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, bin and child value midpoint, or None if no gain exceeds ``min_gain``."""
        histograms = [
            [np.bincount(row, stat, self.n_bins) for row in bins]
            for stat in (residuals, hessians, None)
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = (
            self._step(*side[:2], *bounds) for side in (left, right)
        )
        gains = (
            left_gain
            + right_gain
            - self._step(residuals.sum(), hessians.sum(), *bounds)[1]
        )
        gains[np.minimum(left[2], right[2]) < self.min_leaf_rows] = 0
        gains[constraints[:, None] * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > self.min_gain
            else None
        )

    def _step(
        self, residual: np.ndarray, hessian: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, ...]:
        """Return the clipped Newton step for the given residual and Hessian sums, and twice its loss reduction."""
        value = np.clip(residual / (hessian + self.l2), low, high)
        return value, value * (2 * residual - value * (hessian + self.l2))
