"""Score a shallow regression tree with lookup tables, avoiding per-row vector assembly and UDF calls."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.models.tree import RegressionTree
from slicewise.operators.reshape import require_columns

# The lookup tables double in size with every tree level.
_MAX_LOOKUP_DEPTH = 8

_SPLIT_OR_LEAF = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_VALUES = "_values"
_VALUE = "_value"
_NODE = "_node"

# Each node's feature index and threshold. The children of node n are nodes 2n and 2n + 1 of the next level.
Level = list[tuple[int, float]]


def _flatten_tree(tree: DecisionTreeRegressionModel) -> tuple[list[Level], list[float]]:
    """Flatten a tree with continuous features into levels and leaf values, padding shallow leaves to full depth."""
    nodes = iter(_SPLIT_OR_LEAF.findall(tree.toDebugString))
    levels = [[] for _ in range(tree.depth)]
    leaves = []

    def add_node(depth: int, node: tuple[str, str, str]) -> None:
        feature, threshold, prediction = node
        if depth == len(levels):
            leaves.append(float(prediction))
            return
        levels[depth].append(
            (0, 0.0) if prediction else (int(feature), float(threshold))
        )
        for _ in range(2):
            add_node(depth + 1, node if prediction else next(nodes))

    add_node(0, next(nodes))
    return levels, leaves


def _node_lookup_sql(table: Iterable[float], sql_type: str = "double") -> str:
    """Build SQL to look up the current node's entry. A single string literal keeps planning cheap at any table size."""
    return f"get(cast(split('{','.join(map(str, table))}', ',') AS array<{sql_type}>), {_NODE})"


class LookupTableTree(RegressionTree):
    """A regression tree optimized for batch scoring that reads only the features used in its splits."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, or raise an error listing any missing feature columns."""
        if self.tree.depth > _MAX_LOOKUP_DEPTH:
            return super().predict(df)
        require_columns(df, self.medians, "features")
        (levels, leaves), feature_names = _flatten_tree(self.tree), list(self.medians)
        split_features = sorted(
            {feature_names[feature] for level in levels for feature, _ in level}
        )
        values = F.array(*(F.col(name).try_cast("double") for name in split_features))
        routed_df = df.withColumns({_VALUES: values, _NODE: F.lit(0)})
        for level in levels:
            features = [feature_names[feature] for feature, _ in level]
            index_sql = _node_lookup_sql(map(split_features.index, features), "int")
            median_sql = _node_lookup_sql(map(self.medians.get, features))
            imputed_sql = f"if(abs({_VALUE}) < double('inf'), {_VALUE}, {median_sql})"
            child_sql = f"2 * {_NODE} + int({imputed_sql} > {_node_lookup_sql(threshold for _, threshold in level)})"
            routed_df = routed_df.withColumn(
                _VALUE, F.expr(f"get({_VALUES}, {index_sql})")
            ).withColumn(_NODE, F.expr(child_sql))
        # Use explode to block predicate pushdown, which would grow a filter expression exponentially with tree depth.
        prediction = F.explode(F.array(F.expr(_node_lookup_sql(leaves))))
        return routed_df.withColumn("prediction", prediction).drop(
            _VALUES, _VALUE, _NODE
        )
