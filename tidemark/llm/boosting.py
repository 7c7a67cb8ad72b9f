"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_BINS = 128


@dataclass(frozen=True)
class BoostingOptions:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 5
    l2: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with all nodes stored in parallel arrays.

    A row moves to node `left`, or to `left + 1` if its `feature` exceeds the `threshold`.
    Leaves point to themselves, so traversal is `depth` steps, vectorized over all rows and trees.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of `features`."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    value: float


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle: float


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: np.ndarray,
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Fit trees to 0/1 labels with Newton steps on the logistic loss. With no rows, the model predicts 0.5.

    `monotone_constraints` has one entry per feature: 1 if the probability must be non-decreasing in that
    feature, -1 if non-increasing, and 0 if unconstrained. A split on a constrained feature bounds the values
    of its two children to non-overlapping ranges, which all descendants inherit.
    """
    bin_edges = [_bin_edges(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), bias)
    nodes: list[_Node] = []
    roots = []
    for _ in range(options.trees):
        probs = sigmoid(logits)
        residual = labels - probs
        hessian = probs * (1 - probs)
        roots.append(len(nodes))
        queue = deque([(np.arange(len(labels)), 0, (-np.inf, np.inf))])
        while queue:
            rows, depth, bounds = queue.popleft()
            split = None
            if depth < options.depth:
                split = _find_best_split(
                    bins[rows],
                    residual[rows],
                    hessian[rows],
                    bounds,
                    monotone_constraints,
                    options,
                )
            if split is None:
                value = (
                    options.learning_rate
                    * _newton_step(
                        residual[rows].sum(), hessian[rows].sum(), bounds, options
                    )[0]
                )
                logits[rows] += value
                nodes.append(_Node(0, np.inf, len(nodes), value))
                continue
            values = features[rows, split.feature]
            goes_right = bins[rows, split.feature] > split.last_left_bin
            threshold = (values[~goes_right].max() + values[goes_right].min()) / 2
            nodes.append(
                _Node(split.feature, threshold, len(nodes) + len(queue) + 1, 0.0)
            )
            lower = (bounds[0], split.middle)
            upper = (split.middle, bounds[1])
            left, right = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                monotone_constraints[split.feature]
            ]
            queue += [
                (rows[~goes_right], depth + 1, left),
                (rows[goes_right], depth + 1, right),
            ]
    return BoostedTrees(
        *map(np.array, zip(*nodes)), np.array(roots), options.depth, bias
    )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    return (
        np.unique(np.quantile(column, np.arange(1, _NUM_BINS) / _NUM_BINS))
        if len(column)
        else column
    )


def _newton_step(
    residual_sum: np.ndarray,
    hessian_sum: np.ndarray,
    bounds: tuple[float, float],
    options: BoostingOptions,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within `bounds` and the resulting loss reduction."""
    value = np.clip(residual_sum / (hessian_sum + options.l2), *bounds)
    return value, residual_sum * value - 0.5 * (hessian_sum + options.l2) * value**2


def _find_best_split(
    bins: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    bounds: tuple[float, float],
    monotone_constraints: np.ndarray,
    options: BoostingOptions,
) -> _Split | None:
    """Find the valid split with the highest gain, using one histogram per feature."""
    n_features = len(monotone_constraints)
    flat_bins = (bins + np.arange(n_features) * _NUM_BINS).ravel()
    weights = residual, hessian, np.ones(len(bins))
    histograms = [
        np.bincount(flat_bins, np.repeat(weight, n_features), n_features * _NUM_BINS)
        for weight in weights
    ]
    left = np.reshape(histograms, (3, n_features, _NUM_BINS)).cumsum(axis=2)
    right = left[:, :, -1:] - left
    left_value, left_gain = _newton_step(left[0], left[1], bounds, options)
    right_value, right_gain = _newton_step(right[0], right[1], bounds, options)
    gain = (
        left_gain
        + right_gain
        - _newton_step(residual.sum(), hessian.sum(), bounds, options)[1]
    )
    gain[np.minimum(left[2], right[2]) < max(1, options.min_leaf_rows)] = 0
    gain[monotone_constraints[:, None] * (right_value - left_value) < 0] = 0
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        _Split(*best, (left_value[best] + right_value[best]) / 2)
        if gain[best] > 1e-9
        else None
    )
