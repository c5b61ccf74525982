"""Exact Shapley values of a regression tree's predictions.

The value of a feature coalition is the tree's output when splits on those features follow the row, and other splits
average their branches, weighted by training row count. This value is a sum over leaves, where each leaf's term is a
product with one factor per feature on its path. The Shapley value of such a product is the integral of a low-degree
polynomial, which Gauss-Legendre quadrature computes exactly with a few points, so no subsets are enumerated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from numpy.polynomial.legendre import leggauss
from pyspark.sql import Row, SparkSession

# A leaf's lookup table doubles in size with every feature on its path.
_MAX_LOOKUP_FEATURES = 8


class PathCondition(NamedTuple):
    """A feature's interval ``(low, high]`` on a path; ``share`` is the fraction of training rows passing its splits."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's prediction and its path conditions, keyed by feature index."""

    value: float
    conditions: Mapping[int, PathCondition]


def read_leaves(spark: SparkSession, model_path: str) -> list[Leaf]:
    """List the leaves of a saved :class:`~slicewise.models.tree.RegressionTree`."""
    nodes = {
        node.id: node
        for node in spark.read.parquet(f"{model_path}/tree/data").collect()
    }

    def iter_leaves(node: Row, conditions: dict[int, PathCondition]) -> Iterator[Leaf]:
        if node.leftChild < 0:
            yield Leaf(node.prediction, conditions)
            return
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, fraction = conditions.get(feature, PathCondition())
        child_bounds = {
            node.leftChild: (low, min(high, threshold)),
            node.rightChild: (max(low, threshold), high),
        }
        for child, bounds in child_bounds.items():
            child_condition = PathCondition(
                *bounds, fraction * nodes[child].rawCount / node.rawCount
            )
            yield from iter_leaves(
                nodes[child], conditions | {feature: child_condition}
            )

    return list(iter_leaves(nodes[0], {}))


def base_value(leaves: Sequence[Leaf]) -> float:
    """Return the expected prediction with no features known, which equals the mean training target."""
    return math.fsum(
        value * math.prod(cond.share for cond in conditions.values())
        for value, conditions in leaves
    )


def _compute_leaf_contributions(leaf: Leaf, bitmasks: np.ndarray) -> np.ndarray:
    """Compute a leaf's contribution to each feature on its path, for each bitmask of satisfied conditions."""
    fractions = np.array([[condition.share] for condition in leaf.conditions.values()])
    delta = (bitmasks >> np.arange(len(fractions))[:, None] & 1) - fractions
    points, weights = leggauss((len(fractions) + 1) // 2)
    factors = fractions + (points[:, None, None] + 1) / 2 * delta
    return (
        leaf.value
        * delta
        * np.tensordot(weights / 2, factors.prod(axis=1, keepdims=True) / factors, 1)
    )


def build_contribution_tables(leaves: Sequence[Leaf]) -> dict[int, np.ndarray]:
    """Precompute contributions for every bitmask of each leaf within the feature limit, keyed by leaf index."""
    eligible = {
        index: leaf
        for index, leaf in enumerate(leaves)
        if 0 < len(leaf.conditions) <= _MAX_LOOKUP_FEATURES
    }
    return {
        index: _compute_leaf_contributions(leaf, np.arange(1 << len(leaf.conditions)))
        for index, leaf in eligible.items()
    }


def shapley_values(
    leaves: Sequence[Leaf], tables: Mapping[int, np.ndarray], features: np.ndarray
) -> np.ndarray:
    """Return each feature's contribution to the prediction for every row of a feature matrix.

    A leaf's contributions depend only on the bitmask of conditions a row satisfies. They are looked up in the tables
    from :func:`build_contribution_tables`, or computed for the observed bitmasks if the leaf has no table.
    """
    columns = features.T.copy()
    contributions = np.zeros(features.T.shape)
    for index, leaf in enumerate(leaves):
        if not leaf.conditions:
            continue
        bitmasks = np.zeros(
            len(features), np.min_scalar_type((1 << len(leaf.conditions)) - 1)
        )
        for feature, (low, high, _) in reversed(list(leaf.conditions.items())):
            bitmasks += bitmasks + (
                (columns[feature] > low) & (columns[feature] <= high)
            )
        bitmasks = bitmasks.astype(np.intp)
        table = tables.get(index)
        if table is None:
            unique_bitmasks, bitmasks = np.unique(bitmasks, return_inverse=True)
            table = _compute_leaf_contributions(leaf, unique_bitmasks)
        for feature, feature_contributions in zip(leaf.conditions, table):
            contributions[feature] += feature_contributions.take(bitmasks)
    return contributions.T
