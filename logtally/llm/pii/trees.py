"""Gradient-boosted trees that score candidates in the same task that generates them.

An MLlib model would require one row per candidate and a shuffle to regroup them by document.
"""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row; the children of node n are 2n + 1 and 2n + 2."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(features))[:, None]
        nodes = np.zeros((len(features), len(trees)), dtype=np.int64)
        num_internal_nodes = self.columns.shape[1]
        for _ in range(num_internal_nodes.bit_length()):
            go_right = (
                features[rows, self.columns[trees, nodes]] > self.cuts[trees, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based splits."""
    bin_edges = np.quantile(
        features, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
    ).T
    bins = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, features.T)]
    )
    shape = (num_trees, 2**depth - 1)
    model = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape), np.zeros((num_trees, 2**depth))
    )
    rows = np.arange(len(labels))
    margins = np.zeros(len(labels))
    for tree in range(num_trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            split_features, split_bins = _find_best_splits(
                bins, nodes, 2**level, residuals, hessians
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.columns[tree, level_slice], model.cuts[tree, level_slice] = (
                split_features,
                bin_edges[split_features, split_bins],
            )
            nodes = 2 * nodes + (bins[split_features[nodes], rows] > split_bins[nodes])
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
        )
        model.leaves[tree] = (
            learning_rate * residual_sums / (hessian_sums + _L2_REGULARIZATION)
        )
        margins += model.leaves[tree, nodes]
    return model


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the scale and shift that map margins to calibrated probabilities (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    return float(weights[0]), float(weights[1])


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = nodes * _NUM_BINS + bins

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, values, num_nodes * _NUM_BINS)
                for indices in histogram_indices
            ]
        )
        return histograms.reshape(len(bins), num_nodes, _NUM_BINS).cumsum(axis=2)

    left_residual = compute_left_sums(residuals)
    left_hessian = compute_left_sums(hessians)
    gains = left_residual**2 / (left_hessian + _L2_REGULARIZATION)
    gains += (left_residual[..., -1:] - left_residual) ** 2 / (
        left_hessian[..., -1:] - left_hessian + _L2_REGULARIZATION
    )
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )
