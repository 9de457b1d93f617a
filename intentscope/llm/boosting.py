"""Gradient-boosted trees and isotonic calibration for sampled data with a few dense features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 128
_LEARNING_RATE = 0.2
# Added to each leaf's Hessian sum to shrink the values of leaves with few rows.
_L2_PENALTY = 1.0
_MIN_GAIN = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one tree per array row.

    The root is node 1, and node n has children 2n and 2n + 1. A node that does not split has an
    infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, num_trees: int, depth: int
    ) -> BoostedTrees:
        """Fit trees by Newton boosting on the logistic loss, using histogram-based splits."""
        edges = np.stack([_bin_edges(column) for column in rows.T])
        bins = np.stack(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, rows.T)
            ]
        )
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
        shape = (num_trees, 1 << depth)
        model = cls(
            prior, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
        )
        margins = np.full(len(rows), prior)
        row_indices = np.arange(len(rows))
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probabilities = _sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.ones(len(rows), np.intp)
            for width in 1 << np.arange(depth):
                level = slice(width, 2 * width)
                node_offsets = nodes - width
                feature, edge, gain = _find_best_splits(
                    bins, node_offsets, width, residuals, hessians
                )
                features[level] = feature
                thresholds[level] = np.where(
                    gain > _MIN_GAIN, edges[feature, edge], np.inf
                )
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            nodes -= len(leaves)
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, len(leaves))
                for values in (residuals, hessians)
            )
            leaves[:] = _LEARNING_RATE * residual_sums / (hessian_sums + _L2_PENALTY)
            margins += leaves[nodes]
        return model

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated probability of label 1 for each row."""
        margins = np.full(len(rows), self.prior)
        row_indices = np.arange(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(rows), np.intp)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - len(leaves)]
        return _sigmoid(margins)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Non-decreasing map from scores to observed rates, linear between pool means."""

    scores: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit using the pool adjacent violators algorithm. Empty input gives a rate of zero."""
        unique_scores, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools = []
        for pool in np.stack(
            [counts, unique_scores * counts, np.bincount(inverse, labels)], 1
        ):
            while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        sizes, score_sums, label_sums = np.array(pools or [(1, 0, 0)]).T
        return cls(score_sums / sizes, label_sums / sizes)

    def predict(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.rates)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, evenly spaced by rank and ending with infinity."""
    values = np.unique(column)
    edges = np.append((values[:-1] + values[1:]) / 2, np.inf)
    return edges[np.linspace(0, len(edges) - 1, _BINS).round().astype(np.intp)]


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best split's feature, edge index and gain for each node in a tree level."""

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(nodes * _BINS + feature_bins, values, width * _BINS)
            for feature_bins in bins
        ]
        return (
            np.reshape(histograms, (len(bins), width, _BINS)).cumsum(2).swapaxes(0, 1)
        )

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_PENALTY)

    left_residual = build_cumulative_histograms(residuals)
    left_hessian = build_cumulative_histograms(hessians)
    total_residual = left_residual[..., -1:]
    total_hessian = left_hessian[..., -1:]
    gains = score_leaf(left_residual, left_hessian) + score_leaf(
        total_residual - left_residual, total_hessian - left_hessian
    )
    # Round so that ties between equivalent splits go to the lowest feature index.
    gains = (
        (gains - score_leaf(total_residual, total_hessian)).reshape(width, -1).round(6)
    )
    return *np.divmod(gains.argmax(1), _BINS), gains.max(1)
