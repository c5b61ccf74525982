"""Profiling, standardization, correlation and PCA for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.functions.columns import is_true
from slicewise.functions.numbers import all_columns_finite, numeric_array_literal
from slicewise.functions.vectors import dot
from slicewise.operators.moments import moments
from slicewise.operators.quantiles import describe
from slicewise.operators.reshape import unpivot_finite_values
from slicewise.sources.tables import create_df_from_rows

NEAR_CONSTANT_SHARE = 0.995

# Explained variance ratios and loadings below these thresholds are floating-point noise and are reported as 0.
_MIN_SHARE = 1e-12
_MIN_LOADING = 1e-9


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute summary statistics per column and flag constant or near-constant columns, which carry no signal."""
    return describe(df, columns).select(
        "feature",
        "n_missing",
        "n_unique",
        "top_frac",
        (F.col("n_unique") <= 1).alias("is_constant"),
        is_true(F.col("top_frac") >= NEAR_CONSTANT_SHARE).alias("is_near_constant"),
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
        F.try_divide("max_value", "min_value").alias("scale_ratio"),
    )


def compute_zscores(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and ``feature`` with its z-score ``z``, which is 0 for a constant feature."""
    long_df = unpivot_finite_values(df, id_cols, columns)
    factor = F.when(
        F.min("value") < F.max("value"), F.try_divide(F.lit(1), F.stddev_pop("value"))
    ).otherwise(0)
    feature_stats = long_df.groupBy("feature").agg(
        F.avg("value").alias("mean"), factor.alias("factor")
    )
    # Adding 0 turns the -0.0 of a constant feature into 0.0.
    z = (F.col("value") - F.col("mean")) * F.col("factor") + 0.0
    # Safe to broadcast: the statistics have one row per feature, regardless of the input row count.
    return long_df.join(F.broadcast(feature_stats), "feature").select(
        *id_cols, "feature", z.alias("z")
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise correlations, using the rows where both columns of each pair are finite."""
    stats = moments(df, columns)
    rows = [
        (
            columns[i],
            columns[j],
            int(stats.n[i, j]),
            None if np.isnan(value) else float(value),
        )
        for (i, j), value in np.ndenumerate(stats.correlation())
    ]
    schema = "feature_a string, feature_b string, n_pairs bigint, correlation double"
    return create_df_from_rows(df.sparkSession, rows, schema)


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA of standardized columns. Each row of ``directions`` is a component, in descending order of variance."""

    columns: Sequence[str]
    mean: np.ndarray
    factor: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> PrincipalComponents:
        """Fit on the correlation matrix of complete rows, making each component's largest-magnitude loading positive."""
        stats = moments(df.filter(all_columns_finite(*columns)), columns)
        variances, eigenvectors = np.linalg.eigh(np.nan_to_num(stats.correlation()))
        directions = eigenvectors.T[::-1]
        dominant_loadings = np.take_along_axis(
            directions, np.abs(directions).argmax(axis=1)[:, None], axis=1
        )
        loadings = np.where(
            np.abs(directions) < _MIN_LOADING,
            0.0,
            directions * np.sign(dominant_loadings),
        )
        return cls(columns, *stats.scaling(), variances[::-1], loadings)

    def summary(self, spark: SparkSession, n_components: int = 2) -> DataFrame:
        """Return each component's explained variance ratio, with loadings for the first ``n_components``."""
        total = self.variances.sum()
        ratios = (
            np.where(self.variances < _MIN_SHARE * total, 0.0, self.variances) / total
            if total
            else np.empty(0)
        )
        rows = [
            (
                i + 1,
                ratio,
                cumulative,
                self.directions[i].tolist() if i < n_components else None,
            )
            for i, (ratio, cumulative) in enumerate(
                zip(ratios.tolist(), np.minimum(ratios.cumsum(), 1).tolist())
            )
        ]
        schema = "component int, explained_ratio double, cumulative_ratio double, loadings array<double>"
        return create_df_from_rows(spark, rows, schema)

    def with_scores(self, df: DataFrame, n_components: int = 2) -> DataFrame:
        """Filter to complete rows and add their component scores as ``pc1``, ``pc2``, etc."""
        centred = F.zip_with(
            F.array(*self.columns),
            numeric_array_literal(self.mean),
            lambda value, mean: value - mean,
        )
        weights = (
            numeric_array_literal(self.factor * direction)
            for direction in self.directions[:n_components]
        )
        scores = {
            f"pc{i}": dot(centred, weight) for i, weight in enumerate(weights, start=1)
        }
        return df.filter(all_columns_finite(*self.columns)).withColumns(scores)
