"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

from porchlight.llm.linear_models import sigmoid

# L2 regularisation on leaf values, and the minimum Hessian sum required in each child of a split.
_L2 = 1.0
_MIN_CHILD_WEIGHT = 0.5


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per array row. The children of node ``i`` are ``2 * i + 1`` and ``2 * i + 2``.

    A sample goes right if its value of ``features[tree, i]`` exceeds ``thresholds[tree, i]``; a node with no useful
    split has an infinite threshold. ``leaves`` holds each tree's contribution, which is added to the log-odds ``bias``.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorised over all rows and trees, one level at a time."""
        n_trees, n_splits = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(
                rows, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(
            self.bias + self.leaves[tree_indices, nodes - n_splits].sum(axis=1)
        )


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    bins: int = 128,
) -> BoostedTrees:
    """Minimise the logistic loss by Newton boosting. With no training rows, the model always predicts 0.5."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    splits_shape = (trees, 2**depth - 1)
    model = BoostedTrees(
        bias,
        np.zeros(splits_shape, np.int64),
        np.full(splits_shape, np.inf),
        np.zeros((trees, 2**depth)),
    )
    if not len(rows):
        return model
    bin_edges = np.quantile(
        rows.astype(np.float64),
        np.arange(1, bins + 1) / bins,
        axis=0,
        method="midpoint",
    ).T
    bin_edges[:, -1] = np.inf
    binned = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, rows.T, strict=True)
        ]
    )

    margins = np.full(len(rows), bias)
    row_indices = np.arange(len(rows))
    for tree in range(trees):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(rows), np.int64)
        for level in range(depth):
            features, split_bins = _find_best_splits(
                binned, nodes, 2**level, bins, gradients, hessians
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_nodes], model.thresholds[tree, level_nodes] = (
                features,
                bin_edges[features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[features[nodes], row_indices] > split_bins[nodes]
            )
        leaf_sums = [
            np.bincount(nodes, weights, 2**depth) for weights in (gradients, hessians)
        ]
        model.leaves[tree] = -learning_rate * leaf_sums[0] / (leaf_sums[1] + _L2)
        margins += model.leaves[tree, nodes]
    return model


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    bins: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    hist_indices = binned + nodes * bins
    left_gradient, left_hessian = (
        np.stack(
            [
                np.bincount(idx, weights, n_nodes * bins).reshape(n_nodes, bins)
                for idx in hist_indices
            ],
            1,
        ).cumsum(2)
        for weights in (gradients, hessians)
    )
    total_gradient = left_gradient[..., -1:]
    total_hessian = left_hessian[..., -1:]
    gains = (
        left_gradient**2 / (left_hessian + _L2)
        + (total_gradient - left_gradient) ** 2 / (total_hessian - left_hessian + _L2)
        - total_gradient**2 / (total_hessian + _L2)
    )
    gains[
        np.minimum(left_hessian, total_hessian - left_hessian) < _MIN_CHILD_WEIGHT
    ] = 0
    features, split_bins = np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), bins)
    return features, np.where(gains.max(axis=(1, 2)) > 0, split_bins, bins - 1)
