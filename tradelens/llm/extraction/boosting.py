"""Gradient-boosted decision trees with logistic loss, stored as plain arrays so that any task can apply them.

Spark ML's trees score DataFrame rows in the JVM. Using them on DOM nodes would require exploding each page into rows
and shuffling them back together for decoding.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tradelens.llm.arrays import logistic

_BINS = 32
_LEAF_PENALTY = 1.0
_ROWS_PER_TREE = 4000
_FEATURE_FRACTION = 0.6


class _Tree(NamedTuple):
    """A complete binary tree. The children of node ``i`` are ``2i`` and ``2i + 1``, and the root is 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        values = rows.ravel()
        offsets = np.arange(len(rows)) * rows.shape[1]
        nodes = np.ones(len(rows), np.intp)
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = 2 * nodes + (
                values[offsets + self.features[nodes]] > self.thresholds[nodes]
            )
        return self.leaves[nodes - len(self.leaves)]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted classifier."""

    trees: list[_Tree]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row of features."""
        return sum((tree.apply(rows) for tree in self.trees), np.zeros(len(rows)))


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level by level, and return each split's column and last left bin, and each leaf's Newton step."""
    num_rows, num_cols = bins.shape
    split_cols, split_bins = np.zeros((2, 1 << depth), np.intp)
    nodes = np.zeros(num_rows, np.intp)
    for size in (1 << level for level in range(depth)):
        hist_indices = (
            (nodes[:, None] * num_cols + np.arange(num_cols)) * _BINS + bins
        ).ravel()
        grad_sum, hess_sum = (
            np.bincount(
                hist_indices, np.repeat(values, num_cols), size * num_cols * _BINS
            )
            .reshape(size, num_cols, -1)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        )
        gains = grad_sum**2 / (hess_sum + _LEAF_PENALTY)
        gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + _LEAF_PENALTY
        )
        split_cols[size : 2 * size], split_bins[size : 2 * size] = np.divmod(
            gains.reshape(size, -1).argmax(axis=1), _BINS
        )
        nodes = 2 * nodes + (
            bins[np.arange(num_rows), split_cols[size + nodes]]
            > split_bins[size + nodes]
        )
    grad_sum, hess_sum = (
        np.bincount(nodes, values, 1 << depth) for values in (gradients, hessians)
    )
    return split_cols, split_bins, -grad_sum / (hess_sum + _LEAF_PENALTY)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges of one feature. Low-cardinality features get a bin per value, even for rare values."""
    edges = np.unique(values)
    if len(edges) >= _BINS:
        edges = np.unique(
            np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
        )
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit ``num_trees`` trees, each on a random feature subset and rows sampled in proportion to their current error."""
    rng = np.random.default_rng(0)
    bin_edges = np.stack([_compute_bin_edges(values) for values in rows.T])
    bins = np.column_stack(
        [
            np.searchsorted(edges, values).astype(np.uint8)
            for edges, values in zip(bin_edges, rows.T)
        ]
    )
    log_odds, trees = np.zeros(len(rows)), []
    for _ in range(num_trees):
        predicted = logistic(log_odds)
        errors = np.abs(predicted - labels) + 1e-12
        sample_probs = np.minimum(errors * _ROWS_PER_TREE / errors.sum(), 1)
        is_sampled = rng.random(len(rows)) < sample_probs
        features = np.sort(
            rng.permutation(len(bin_edges))[
                : int(np.ceil(_FEATURE_FRACTION * len(bin_edges)))
            ]
        )
        gradients = ((predicted - labels) / sample_probs)[is_sampled]
        hessians = (predicted * (1 - predicted) / sample_probs)[is_sampled]
        split_cols, split_bins, leaf_values = _grow_tree(
            bins[is_sampled][:, features], gradients, hessians, depth
        )
        trees.append(
            _Tree(
                features[split_cols],
                bin_edges[features[split_cols], split_bins],
                learning_rate * leaf_values,
            )
        )
        log_odds += trees[-1].apply(rows)
    return BoostedTrees(trees)
