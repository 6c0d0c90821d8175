"""A small classification tree that is fitted on a bounded table and applied as a SQL predicate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """A split node: rows with `feature` at most `threshold` go to `low`, the others to `high`."""

    feature: int
    threshold: float
    low: Tree
    high: Tree


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree greedily by Gini impurity. Tied leaves and empty training sets predict True."""
    majority = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or len(labels) < 2 * min_leaf or labels.all() or not labels.any():
        return majority

    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    low_count = np.arange(1, len(labels))[:, None]
    low_true = np.cumsum(labels[order], axis=0)[:-1]
    high_count = len(labels) - low_count
    high_true = labels.sum() - low_true
    impurity = low_true * (1 - low_true / low_count) + high_true * (
        1 - high_true / high_count
    )
    is_valid = (values[:-1] < values[1:]) & (
        np.minimum(low_count, high_count) >= min_leaf
    )
    if not is_valid.any():
        return majority

    feature, split_idx = divmod(
        int(np.where(is_valid, impurity, np.inf).T.argmin()), len(labels) - 1
    )
    threshold = float(values[split_idx : split_idx + 2, feature].mean())
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def tree_sql(tree: Tree, features: Sequence[str]) -> str:
    """Compile the tree to a SQL predicate over the given feature expressions."""
    if isinstance(tree, bool):
        return str(tree)
    low = tree_sql(tree.low, features)
    high = tree_sql(tree.high, features)
    return f"IF({features[tree.feature]} <= {tree.threshold}D, {low}, {high})"
