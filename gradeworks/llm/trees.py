"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays.

Splits are chosen from histograms using second-order gain (Chen and Guestrin, 2016). A split on a constrained
feature is allowed only if its child weights satisfy the constraint, and their midpoint then bounds every leaf
in both subtrees. This makes each tree, and therefore the ensemble, monotonic in that feature.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BINS = 64


class BoostingParams(NamedTuple):
    """Hyperparameters for ensemble size, tree depth, learning rate and regularization."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.25
    l2: float = 1.0
    min_leaf_rows: int = 5


class Forest(NamedTuple):
    """A tree ensemble stored as parallel node arrays.

    A row is routed to node ``left``, or to ``left + 1`` if its ``feature`` exceeds ``threshold``. Leaves have an
    infinite threshold and point to themselves, so all rows can traverse all trees in ``depth`` vectorized steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


class _Node(NamedTuple):
    """A node awaiting expansion, with its index, row indices, depth and leaf weight bounds."""

    number: int
    rows: np.ndarray
    depth: int = 0
    low: float = -np.inf
    high: float = np.inf


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams,
) -> Forest:
    """Fit boosted trees with per-feature monotonic constraints: 1 for non-decreasing, -1 for non-increasing.

    Empty input produces a model with no trees that always predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    nodes, roots = [], []
    if len(labels):
        edges = [_bin_edges(column) for column in features.T]
        bins = np.column_stack(
            [np.searchsorted(edge, column) for edge, column in zip(edges, features.T)]
        )
        margin = np.full(len(labels), bias)
        for _ in range(params.trees):
            roots.append(len(nodes))
            probs = sigmoid(margin)
            margin += _grow_tree(
                nodes,
                bins,
                edges,
                probs - labels,
                probs * (1 - probs),
                constraints,
                params,
            )
    feature, threshold, left, value = np.array(nodes, float).reshape(-1, 4).T.copy()
    return Forest(
        feature.astype(int),
        threshold,
        left.astype(int),
        value,
        np.array(roots, int),
        params.depth,
        bias,
    )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values at quantiles and at the widest gaps, which often separate classes."""
    values = np.unique(column)
    quantile_indices = np.searchsorted(
        values, np.quantile(column, np.linspace(0, 1, _BINS - 16), method="lower")
    )
    edge_indices = np.union1d(
        quantile_indices[quantile_indices < len(values) - 1],
        np.argsort(np.diff(values))[-15:],
    )
    return (values[edge_indices] + values[edge_indices + 1]) / 2


def _grow_tree(
    nodes: list,
    bins: np.ndarray,
    edges: list[np.ndarray],
    gradient: np.ndarray,
    hessian: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams,
) -> np.ndarray:
    """Append one tree to ``nodes`` and return its contribution to each row's log odds."""
    update = np.zeros(len(bins))
    stack = [_Node(len(nodes), np.arange(len(bins)))]
    nodes.append(None)
    while stack:
        node = stack.pop()
        rows = node.rows
        split = None
        if node.depth < params.depth:
            split = _best_split(
                bins[rows], gradient[rows], hessian[rows], node, constraints, params
            )
        if split is None:
            leaf_weight = np.clip(
                -gradient[rows].sum() / (hessian[rows].sum() + params.l2),
                node.low,
                node.high,
            )
            update[rows] = params.learning_rate * leaf_weight
            nodes[node.number] = (
                0,
                np.inf,
                node.number,
                params.learning_rate * leaf_weight,
            )
            continue
        feature, split_bin, midpoint = split
        nodes[node.number] = (feature, edges[feature][split_bin], len(nodes), 0.0)
        bounds = [(node.low, node.high)] * 2
        if constraints[feature]:
            bounds = [(node.low, midpoint), (midpoint, node.high)][
                :: constraints[feature]
            ]
        left_mask = bins[rows, feature] <= split_bin
        for child_mask, (low, high) in zip((left_mask, ~left_mask), bounds):
            stack.append(_Node(len(nodes), rows[child_mask], node.depth + 1, low, high))
            nodes.append(None)
    return update


def _best_split(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    node: _Node,
    constraints: Sequence[int],
    params: BoostingParams,
) -> tuple[int, int, float] | None:
    """Return the best (feature, last left bin, child weight midpoint), or None if no valid split reduces the loss."""
    n_cols = bins.shape[1]
    flat_bins = (bins + np.arange(n_cols) * _BINS).ravel()
    weights = (np.repeat(gradient, n_cols), np.repeat(hessian, n_cols), None)
    left_sums = np.stack(
        [
            np.bincount(flat_bins, w, n_cols * _BINS).reshape(n_cols, _BINS)
            for w in weights
        ]
    ).cumsum(2)
    totals = left_sums[:, :, -1:]

    def evaluate_leaf(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        leaf_weight = np.clip(-sums[0] / (sums[1] + params.l2), node.low, node.high)
        return leaf_weight, -leaf_weight * (
            sums[0] + (sums[1] + params.l2) * leaf_weight / 2
        )

    (left_weight, left_gain), (right_weight, right_gain) = evaluate_leaf(
        left_sums
    ), evaluate_leaf(totals - left_sums)
    is_valid = np.minimum(left_sums[2], totals[2] - left_sums[2]) >= max(
        1, params.min_leaf_rows
    )
    is_valid &= np.array(constraints)[:, None] * (right_weight - left_weight) >= 0
    gain = np.where(is_valid, left_gain + right_gain - evaluate_leaf(totals)[1], 0)
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (*best, (left_weight[best] + right_weight[best]) / 2)
        if gain[best] > 1e-6
        else None
    )
