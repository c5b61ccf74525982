"""Small gradient-boosted classifiers with isotonic calibration that score rows in plain SQL.

Models are fitted on a bounded sample of dense features and compiled to a SQL expression, so scoring a corpus needs
neither a Python UDF nor a broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. ``shrinkage`` is the L2 penalty on leaf values."""

    n_trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    shrinkage: float = 1.0
    min_gain: float = 0.5
    n_thresholds: int = 63
    n_folds: int = 3


class Split(NamedTuple):
    """An internal node: rows whose feature is below the threshold go to ``low``. Leaves are plain floats."""

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(features), tree)
    low = _predict(tree.low, features)
    high = _predict(tree.high, features)
    return np.where(features[:, tree.feature] < tree.threshold, low, high)


def _tree_to_sql(tree: Split | float, features_col: str) -> str:
    if isinstance(tree, float):
        return f"{tree!r}D"
    low = _tree_to_sql(tree.low, features_col)
    high = _tree_to_sql(tree.high, features_col)
    return f"if({features_col}[{tree.feature}] < {tree.threshold!r}D, {low}, {high})"


def _deserialize_tree(tree: list | float) -> Split | float:
    return (
        tree
        if isinstance(tree, float)
        else Split(*tree[:2], *map(_deserialize_tree, tree[2:]))
    )


def _candidate_thresholds(values: np.ndarray, max_thresholds: int) -> np.ndarray:
    """Return midpoints between consecutive distinct values, evenly spaced by rank."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    return midpoints[
        np.linspace(0, len(midpoints) - 1, min(max_thresholds, len(midpoints)))
        .round()
        .astype(int)
    ]


def _fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> list[Split | float]:
    """Minimize log loss with Newton boosting, fitting one histogram-based tree per step."""
    thresholds = [
        _candidate_thresholds(column, params.n_thresholds) for column in features.T
    ]
    n_features = len(thresholds)
    n_bins = params.n_thresholds + 1
    bins = np.column_stack(
        [
            np.searchsorted(edges, column, "right")
            for edges, column in zip(thresholds, features.T)
        ]
    )
    global_bins = bins + n_bins * np.arange(n_features)

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.shrinkage)

    def grow_tree(rows: np.ndarray, grad_hess: np.ndarray, depth: int) -> Split | float:
        total = grad_hess.sum(axis=1)
        if depth:
            node_bins = global_bins[rows].ravel()
            histograms = [
                np.bincount(node_bins, np.repeat(stat, n_features), n_features * n_bins)
                for stat in grad_hess
            ]
            low_sums = np.reshape(histograms, (2, n_features, n_bins)).cumsum(axis=2)
            gains = (
                score_node(low_sums)
                + score_node(total[:, None, None] - low_sums)
                - score_node(total)
            )
            feature, split_bin = divmod(int(gains.argmax()), n_bins)
            if gains[feature, split_bin] > params.min_gain and split_bin < len(
                thresholds[feature]
            ):
                is_low = bins[rows, feature] <= split_bin
                children = (
                    grow_tree(rows[mask], grad_hess[:, mask], depth - 1)
                    for mask in (is_low, ~is_low)
                )
                return Split(feature, float(thresholds[feature][split_bin]), *children)
        return float(params.learning_rate * total[0] / (total[1] + params.shrinkage))

    trees = [float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))]
    margins = _predict(trees[0], features)
    for _ in range(params.n_trees):
        probabilities = 1 / (1 + np.exp(-margins))
        grad_hess = np.stack(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        trees.append(grow_tree(np.arange(len(labels)), grad_hess, params.depth))
        margins += _predict(trees[-1], features)
    return trees


def isotonic_knots(scores: np.ndarray, labels: np.ndarray) -> list[tuple[float, float]]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return its knots."""
    distinct, group = np.unique(scores, return_inverse=True)
    pools = []
    for last, total, count in zip(
        distinct.tolist(),
        np.bincount(group, labels).tolist(),
        np.bincount(group).tolist(),
    ):
        first = last
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            first, _, prev_total, prev_count = pools.pop()
            total, count = total + prev_total, count + prev_count
        pools.append((first, last, total, count))
    return sorted(
        {(edge, total / count) for *edges, total, count in pools for edge in edges}
    ) or [(0.0, 0.0)]


@dataclass(frozen=True)
class CalibratedTrees:
    """A tree ensemble whose outputs sum to a margin, and the calibration knots that map it to a probability."""

    trees: list[Split | float]
    knots: list[tuple[float, float]]

    @classmethod
    def from_record(cls, record: dict[str, list]) -> CalibratedTrees:
        """Deserialize a model from a parsed JSON record."""
        return cls(
            list(map(_deserialize_tree, record["trees"])),
            list(map(tuple, record["knots"])),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict calibrated probabilities for a small batch of rows without Spark."""
        return np.interp(
            sum(_predict(tree, features) for tree in self.trees), *zip(*self.knots)
        )

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that computes the probability from the array column ``features_col``."""
        when_clauses = [
            f"WHEN margin <= {self.knots[0][0]!r}D THEN {self.knots[0][1]!r}D"
        ]
        for (left, low), (right, high) in pairwise(self.knots):
            interpolated = (
                f"{low!r}D + (margin - {left!r}D) * {(high - low) / (right - left)!r}D"
            )
            when_clauses.append(
                f"WHEN margin < {right!r}D THEN least({interpolated}, {high!r}D)"
            )
        margin = " + ".join(_tree_to_sql(tree, features_col) for tree in self.trees)
        return f"transform(array({margin}), margin -> CASE {' '.join(when_clauses)} ELSE {self.knots[-1][1]!r}D END)[0]"


def fit_calibrated_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> tuple[CalibratedTrees, np.ndarray]:
    """Fit trees on all rows and calibrate them on out-of-fold margins.

    Also returns the calibrated out-of-fold probabilities for unbiased threshold selection.
    If all labels are equal, the model always predicts that label. With no training rows, it predicts 0.
    """
    folds = np.arange(len(labels)) * params.n_folds // max(1, len(labels))
    margins = np.zeros(len(labels))
    for is_holdout in (folds == fold for fold in range(params.n_folds)):
        trees = _fit_boosted_trees(features[~is_holdout], labels[~is_holdout], params)
        margins[is_holdout] = sum(
            _predict(tree, features[is_holdout]) for tree in trees
        )
    knots = isotonic_knots(margins, labels)
    return CalibratedTrees(
        _fit_boosted_trees(features, labels, params), knots
    ), np.interp(margins, *zip(*knots))
