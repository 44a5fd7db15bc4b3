"""Decision tree ensembles stored as flat node arrays: gradient boosting with monotonic constraints, and random forests.

Both are fitted on a size-limited matrix of labelled rows and score batches with one vectorized step per tree level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class Ensemble:
    """Node arrays for all trees. A row goes to child `left`, or to `left + 1` if its feature exceeds the threshold.

    Leaves point to themselves and have an infinite threshold, so every traversal can run for exactly `depth` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    sums_log_odds: bool

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        leaf_values = self.value[nodes]
        return (
            sigmoid(leaf_values.sum(axis=1))
            if self.sums_log_odds
            else leaf_values.mean(axis=1)
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    trees: int,
    depth: int,
    learning_rate: float = 0.3,
) -> Ensemble:
    """Fit gradient-boosted trees using Newton boosting on the logistic loss.

    `constraints` sets the monotonicity of the probability in each feature: 1 non-decreasing, -1 non-increasing, 0 none.
    """
    builder = _TreeBuilder(
        features, np.asarray(constraints), depth, ridge=1.0, least_weight=0.25
    )
    margins = np.zeros(len(labels))
    for _ in range(trees):
        probabilities = sigmoid(margins)
        margins += builder.grow(
            learning_rate * (labels - probabilities),
            probabilities * (1 - probabilities),
        )
    return builder.ensemble(sums_log_odds=True)


def fit_random_forest(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int = 0
) -> Ensemble:
    """Fit a random forest on bootstrap samples, using Gini impurity and sqrt(n_features) candidates per split."""
    rng = np.random.default_rng(seed)
    builder = _TreeBuilder(
        features,
        np.zeros(features.shape[1]),
        depth,
        ridge=1e-9,
        least_weight=2.0,
        random=rng,
    )
    for _ in range(trees):
        sample_weights = np.bincount(
            rng.integers(len(labels), size=len(labels)), minlength=len(labels)
        ).astype(float)
        builder.grow(sample_weights * labels, sample_weights)
    return builder.ensemble(sums_log_odds=False)


class _TreeBuilder:
    """Histogram-based tree builder. A node's value is sum(`residuals`) / (sum(`weights`) + `ridge`) over its rows."""

    def __init__(
        self,
        features: np.ndarray,
        constraints: np.ndarray,
        depth: int,
        ridge: float,
        least_weight: float,
        random: np.random.Generator | None = None,
    ):
        self._features = features
        self._directions = constraints
        self._depth = depth
        self._ridge = ridge
        self._least_weight = least_weight
        self._random = random
        self._bins = np.stack(
            [np.searchsorted(_bin_edges(column), column) for column in features.T],
            axis=1,
        )
        self._nodes: list[tuple[int, float, int, float] | None] = []
        self._roots: list[int] = []

    def ensemble(self, sums_log_odds: bool) -> Ensemble:
        columns = map(np.array, zip(*self._nodes, strict=True))
        return Ensemble(*columns, np.array(self._roots), self._depth, sums_log_odds)

    def grow(self, residuals: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Add a tree and return its prediction for each row, or 0 for rows with zero weight."""
        predictions = np.zeros(len(residuals))
        self._roots.append(len(self._nodes))
        self._nodes.append(None)
        stack = [(self._roots[-1], np.flatnonzero(weights), 0, (-math.inf, math.inf))]
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = (
                self._best_split(rows, residuals[rows], weights[rows], bounds)
                if depth < self._depth
                else None
            )
            if split is None:
                predictions[rows] = value = self._fit(
                    residuals[rows].sum(), weights[rows].sum(), bounds
                )[0]
                self._nodes[node] = (0, math.inf, node, value)
                continue
            feature, goes_left, midpoint = split
            values = self._features[rows, feature]
            left = len(self._nodes)
            self._nodes[node] = (
                feature,
                (values[goes_left].max() + values[~goes_left].min()) / 2,
                left,
                0.0,
            )
            self._nodes += [None, None]
            # For a constrained feature, bound both subtrees at the midpoint so that later splits preserve monotonicity.
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                self._directions[feature]
            ]
            stack += [
                (left, rows[goes_left], depth + 1, child_bounds[0]),
                (left + 1, rows[~goes_left], depth + 1, child_bounds[1]),
            ]
        return predictions

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        weights: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, np.ndarray, float] | None:
        """Return the best split's feature, left-child row mask and mean child value, or None if no split reduces the loss."""
        bins = self._bins[rows]
        candidates = np.flatnonzero((bins != bins[:1]).any(axis=0))
        if not len(candidates):
            return None
        if self._random:
            candidates = self._random.permutation(candidates)[
                : math.ceil(math.sqrt(bins.shape[1]))
            ]
        flat_bins = (bins[:, candidates] + BINS * np.arange(len(candidates))).ravel()
        left_residual, left_weight = (
            np.bincount(
                flat_bins, np.repeat(values, len(candidates)), BINS * len(candidates)
            )
            .reshape(-1, BINS)
            .cumsum(axis=1)
            for values in (residuals, weights)
        )
        residual_sum = residuals.sum()
        weight_sum = weights.sum()
        right_weight = np.maximum(weight_sum - left_weight, 0)
        left_value, left_gain = self._fit(left_residual, left_weight, bounds)
        right_value, right_gain = self._fit(
            residual_sum - left_residual, right_weight, bounds
        )
        is_valid = np.minimum(left_weight, right_weight) >= self._least_weight
        is_valid &= self._directions[candidates, None] * (right_value - left_value) >= 0
        gains = np.where(
            is_valid,
            left_gain + right_gain - self._fit(residual_sum, weight_sum, bounds)[1],
            0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] < 1e-6:
            return None
        return (
            candidates[best[0]],
            bins[:, candidates[best[0]]] <= best[1],
            (left_value[best] + right_value[best]) / 2,
        )

    def _fit(
        self,
        residual_sum: np.ndarray,
        weight_sum: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within `bounds` and the resulting reduction in quadratic loss."""
        value = np.clip(residual_sum / (weight_sum + self._ridge), *bounds)
        return value, value * (2 * residual_sum - value * (weight_sum + self._ridge))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return half quantile and half equal-width bin edges, so that both dense and sparse regions can be split."""
    if not len(column):
        return column
    fractions = np.arange(1, BINS // 2) / (BINS // 2)
    return np.union1d(
        np.quantile(column, fractions), column.min() + fractions * np.ptp(column)
    )
