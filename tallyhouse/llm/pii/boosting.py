"""Gradient-boosted trees for binary classification on small integer features, with probability calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEVELS = 48


class Tree(NamedTuple):
    """A full binary tree. Node ``n`` routes a row to ``2n + 1`` if it exceeds the threshold, otherwise to ``2n``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        node = np.ones(len(features), np.int64)
        n_leaves = len(self.leaf_value)
        for _ in range(n_leaves.bit_length() - 1):
            node = self.descend(features, node)
        return self.leaf_value[node - n_leaves]

    def descend(self, features: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return the child node that each row is routed to from its current node."""
        return 2 * node + (
            features[np.arange(len(features)), self.feature[node]]
            > self.threshold[node]
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.25,
    l2_reg: float = 1.0,
) -> list[Tree]:
    """Fit trees sequentially, each taking a Newton step on the logistic loss of the current ensemble."""
    features, inverse, counts = np.unique(
        features, axis=0, return_inverse=True, return_counts=True
    )
    positives = np.bincount(inverse, labels)
    margins = np.zeros(len(features))
    trees = []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        tree = _grow_tree(
            features,
            positives - counts * probs,
            counts * probs * (1 - probs),
            depth,
            l2_reg,
        )
        trees.append(tree._replace(leaf_value=learning_rate * tree.leaf_value))
        margins += trees[-1].predict(features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the uncalibrated log odds for each row."""
    return sum(tree.predict(features) for tree in trees)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return coefficients


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    l2_reg: float,
) -> Tree:
    """Grow a tree level by level, choosing each node's best split from per-feature histograms."""
    n_leaves, n_features = 2**depth, features.shape[1]
    tree = Tree(
        np.zeros(n_leaves, np.int64), np.zeros(n_leaves, np.int64), np.zeros(n_leaves)
    )
    node, bins = (
        np.ones(len(features), np.int64),
        features + np.arange(n_features) * LEVELS,
    )
    weights = [np.repeat(values, n_features) for values in (residuals, hessians)]
    for width in 2 ** np.arange(depth):
        flat_bins = (bins + ((node - width) * n_features * LEVELS)[:, None]).ravel()
        residual_sum, hessian_sum = (
            np.bincount(flat_bins, values, width * n_features * LEVELS)
            .reshape(width, n_features, LEVELS)
            .cumsum(axis=2)
            for values in weights
        )
        gain = residual_sum**2 / (hessian_sum + l2_reg) + (
            residual_sum[..., -1:] - residual_sum
        ) ** 2 / (hessian_sum[..., -1:] - hessian_sum + l2_reg)
        level = slice(width, 2 * width)
        tree.feature[level], tree.threshold[level] = np.divmod(
            gain.reshape(width, -1).argmax(axis=1), LEVELS
        )
        node = tree.descend(features, node)
    residual_sum, hessian_sum = (
        np.bincount(node - n_leaves, values, n_leaves)
        for values in (residuals, hessians)
    )
    return tree._replace(leaf_value=residual_sum / (hessian_sum + l2_reg))
