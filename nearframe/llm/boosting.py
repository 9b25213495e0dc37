"""Gradient-boosted trees for binary classification with monotonic constraints.

Trees are stored as flat node arrays and grown from histograms using second-order gains
(Chen and Guestrin, 2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node i has children 2i+1 and 2i+2.

    A sample goes right if its feature value exceeds the threshold, which is infinite at unused
    nodes.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float = 0.0

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of class 1, level by level, vectorized over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), dtype=np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return self.bias + self.leaves[tree, node - num_internal_nodes].sum(axis=1)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1."""
        return sigmoid(self.margins(samples))


@dataclass(frozen=True)
class Booster:
    """Trains a ``Forest`` with the given hyperparameters."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.25
    bins: int = 128
    l2: float = 1.0
    min_leaf_rows: int = 2

    def fit(
        self,
        samples: np.ndarray,
        labels: np.ndarray,
        monotone_constraints: Sequence[int],
    ) -> Forest:
        """Fit a forest by minimizing logistic loss. It always predicts 0.5 if a class is missing.

        Predictions are non-decreasing in features with constraint 1 and non-increasing in features
        with constraint -1.
        """
        num_internal_nodes = 2**self.depth - 1
        features = np.zeros((self.trees, num_internal_nodes), dtype=np.intp)
        thresholds = np.full((self.trees, num_internal_nodes), np.inf)
        leaves = np.zeros((self.trees, num_internal_nodes + 1))
        if len(np.unique(labels)) < 2:
            return Forest(features, thresholds, leaves)

        edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)]
        )
        bias = float(np.log(labels.mean() / (1 - labels.mean())))
        margins = np.full(len(samples), bias)
        for tree in range(self.trees):
            predicted = sigmoid(margins)
            grad_stats = np.stack(
                [labels - predicted, predicted * (1 - predicted), np.ones(len(samples))]
            )
            tree_arrays = self._grow(
                samples, binned, grad_stats, np.asarray(monotone_constraints)
            )
            features[tree], thresholds[tree], leaves[tree] = tree_arrays
            margins += Forest(*(array[None] for array in tree_arrays)).margins(samples)
        return Forest(features, thresholds, leaves, bias)

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return bin edges: half at quantiles, half uniformly spaced to cover sparse ranges."""
        quantile_levels = np.linspace(0, 1, self.bins // 2)
        uniform_edges = column.min() + quantile_levels[1:] * np.ptp(column)
        return np.sort(np.append(np.quantile(column, quantile_levels), uniform_edges))

    def _grow(
        self,
        samples: np.ndarray,
        binned: np.ndarray,
        grad_stats: np.ndarray,
        monotone_constraints: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Grow one tree. A constrained split gives its subtrees disjoint leaf value bounds."""
        num_internal_nodes = 2**self.depth - 1
        features = np.zeros(num_internal_nodes, dtype=np.intp)
        thresholds = np.full(num_internal_nodes, np.inf)
        values = np.zeros(2 * num_internal_nodes + 1)
        bounds = np.tile([-np.inf, np.inf], (len(values), 1))
        node_ids = np.zeros(len(samples), dtype=np.intp)
        for node in range(num_internal_nodes):
            sample_indices = np.flatnonzero(node_ids == node)
            children = [2 * node + 1, 2 * node + 2]
            values[children], bounds[children] = values[node], bounds[node]
            node_ids[sample_indices] = children[0]
            split = self._best_split(
                binned[sample_indices],
                grad_stats[:, sample_indices],
                monotone_constraints,
                bounds[node],
            )
            if split is None:
                continue
            feature, last_left_bin, values[children] = split
            column = samples[sample_indices, feature]
            goes_right = binned[sample_indices, feature] > last_left_bin
            node_ids[sample_indices] += goes_right
            features[node] = feature
            thresholds[node] = (
                column[~goes_right].max() + column[goes_right].min()
            ) / 2
            if monotone_constraints[feature]:
                lower_child, upper_child = children[:: monotone_constraints[feature]]
                bounds[lower_child, 1] = bounds[upper_child, 0] = values[
                    children
                ].mean()
        return features, thresholds, self.learning_rate * values[num_internal_nodes:]

    def _best_split(
        self,
        binned: np.ndarray,
        grad_stats: np.ndarray,
        monotone_constraints: np.ndarray,
        bounds: np.ndarray,
    ) -> tuple[int, int, tuple[float, float]] | None:
        """Return the best split as (feature, last left bin, child values), or None if no gain."""

        def compute_value_and_gain(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            value = np.clip(sums[0] / (sums[1] + self.l2), *bounds)
            return value, value * (2 * sums[0] - (sums[1] + self.l2) * value)

        histograms = [
            [np.bincount(bins, stat, self.bins) for bins in binned.T]
            for stat in grad_stats
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        left_value, left_gain = compute_value_and_gain(left)
        right_value, right_gain = compute_value_and_gain(right)
        gains = left_gain + right_gain - left_gain[:, -1:]
        gains[np.minimum(left[2], right[2]) < self.min_leaf_rows] = 0
        gains[monotone_constraints[:, None] * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best], right_value[best]))
            if gains[best] > 1e-9
            else None
        )
