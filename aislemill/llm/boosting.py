"""Gradient-boosted trees for binary classification, with monotonic constraints (Chen and Guestrin, KDD 2016)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from aislemill.llm.arrays import sigmoid


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in parallel arrays.

    A row at node ``n`` moves to ``left[n]``, or to ``left[n] + 1`` if its ``feature[n]`` value
    exceeds ``threshold[n]``. Leaves point to themselves, so all rows advance together for ``depth`` steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of the feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class Booster:
    """Training hyperparameters. Candidate splits come from ``bins`` quantiles of each feature."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_gain: float = 1.0
    bins: int = 128

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        monotone_constraints: Sequence[int],
    ) -> Forest:
        """Fit a forest to 0/1 labels. With no training rows, the model always predicts 0.5.

        Args:
            monotone_constraints: For each feature, 1 if the probability must be non-decreasing
                in that feature, -1 if it must be non-increasing, and 0 if unconstrained.
        """
        bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        builder = _TreeBuilder(self, features, np.array(monotone_constraints), bias)
        roots = [builder.add_tree(labels) for _ in range(self.trees)]
        return Forest(
            bias, self.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
        )


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    value: float


class _Split(NamedTuple):
    feature: int
    last_bin: int
    middle_weight: float


class _TreeBuilder:
    """Builds trees sequentially, updating each row's predicted log-odds."""

    def __init__(
        self,
        settings: Booster,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        bias: float,
    ):
        self.settings = settings
        self.directions = monotone_constraints
        self.edges = np.array(
            [_bin_edges(column, settings.bins) for column in features.T]
        )
        self.binned = np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )
        self.log_odds = np.full(len(features), bias)
        self.nodes: list[_Node | None] = []

    def add_tree(self, labels: np.ndarray) -> int:
        """Fit a tree to the current residuals and return the index of its root."""
        predictions = sigmoid(self.log_odds)
        grad_hess = np.array([predictions - labels, predictions * (1 - predictions)])
        root = self._reserve(1)
        stack = [(root, np.arange(len(labels)), 0, (-math.inf, math.inf))]
        while stack:
            node, rows, depth, bounds = stack.pop()
            node_grad_hess = grad_hess[:, rows]
            split = (
                self._best_split(rows, node_grad_hess, bounds)
                if depth < self.settings.depth
                else None
            )
            if split is None:
                value = self.settings.learning_rate * self._weight(
                    node_grad_hess.sum(axis=1), bounds
                )
                self.nodes[node] = _Node(0, math.inf, node, value)
                self.log_odds[rows] += value
                continue
            left = self._reserve(2)
            self.nodes[node] = _Node(
                split.feature, self.edges[split.feature, split.last_bin], left, 0.0
            )
            left_mask = self.binned[split.feature, rows] <= split.last_bin
            left_bounds, right_bounds = self._child_bounds(split, bounds)
            stack.append((left, rows[left_mask], depth + 1, left_bounds))
            stack.append((left + 1, rows[~left_mask], depth + 1, right_bounds))
        return root

    def _reserve(self, count: int) -> int:
        self.nodes += [None] * count
        return len(self.nodes) - count

    def _weight(self, sums: np.ndarray, bounds: tuple[float, float]) -> np.ndarray:
        """Compute the Newton step from gradient and Hessian sums, clipped to ``bounds``."""
        return np.clip(-sums[0] / (sums[1] + self.settings.l2), *bounds)

    def _gain(self, sums: np.ndarray, bounds: tuple[float, float]) -> np.ndarray:
        weight = self._weight(sums, bounds)
        return -weight * (2 * sums[0] + (sums[1] + self.settings.l2) * weight)

    def _best_split(
        self, rows: np.ndarray, grad_hess: np.ndarray, bounds: tuple[float, float]
    ) -> _Split | None:
        binned = self.binned[:, rows]
        histograms = [
            [np.bincount(bins, weights, self.settings.bins) for bins in binned]
            for weights in grad_hess
        ]
        cumulative = np.cumsum(histograms, axis=2)
        left = cumulative[:, :, :-1]
        total = cumulative[:, :, -1:]
        right = total - left
        gains = (
            self._gain(left, bounds)
            + self._gain(right, bounds)
            - self._gain(total, bounds)
        )
        left_weight = self._weight(left, bounds)
        right_weight = self._weight(right, bounds)
        gains[self.directions[:, None] * (right_weight - left_weight) < 0] = 0
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= self.settings.min_gain:
            return None
        return _Split(*best, (left_weight[best] + right_weight[best]) / 2)

    def _child_bounds(
        self, split: _Split, bounds: tuple[float, float]
    ) -> tuple[tuple[float, float], ...]:
        """Return each child's weight bounds, so that leaves below a constrained split preserve monotonicity."""
        lower = (bounds[0], split.middle_weight)
        upper = (split.middle_weight, bounds[1])
        return {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
            self.directions[split.feature]
        ]


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges midway between each quantile and the next larger value, or infinity if there is none."""
    distinct = np.append(np.unique(values), [math.inf, math.inf])
    quantiles = np.append(np.sort(values), math.inf)[
        np.arange(1, num_bins) * len(values) // num_bins
    ]
    indices = np.searchsorted(distinct, quantiles)
    return (distinct[indices] + distinct[indices + 1]) / 2
