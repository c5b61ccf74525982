"""Scan a model for problems that overall RMSE misses: high-error segments and sensitivity to small perturbations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.columns import is_true
from slicewise.functions.numbers import finite
from slicewise.models.tree import RegressionTree
from slicewise.operators.quantiles import column_quantiles
from slicewise.operators.reshape import unpivot_values, union_by_name
from slicewise.plans.tips.features import TARGET
from slicewise.plans.tips.model import predict_tips
from slicewise.sources.storage import checkpoint


@dataclass(frozen=True)
class ScanSettings:
    """Features and thresholds for the vulnerability scan.

    A segment is flagged if it contains at least ``min_share`` of the rows and its RMSE exceeds ``weak_ratio``
    times the overall RMSE. A feature is flagged if perturbing it by the fraction ``nudge`` causes a relative
    change greater than ``jump`` in more than ``fragile_share`` of the predictions.
    """

    segment_features: Sequence[str] = (
        "trip_distance",
        "fare_amount",
        "duration_min",
        "passenger_count",
        "tolls_amount",
        "lpep_pickup_hour",
        "lpep_pickup_weekday",
    )
    nudged_features: Sequence[str] = ("trip_distance", "fare_amount", "duration_min")
    min_share: float = 0.01
    weak_ratio: float = 1.5
    nudge: float = 0.01
    jump: float = 0.1
    fragile_share: float = 0.05


def _segment_label(feature: str, quartiles: Sequence[float]) -> Column:
    label = F.when(finite(feature).isNull(), "missing")
    lower_bound = "-inf"
    for edge in sorted(set(quartiles)):
        label = label.when(F.col(feature) <= edge, f"({lower_bound}, {edge:g}]")
        lower_bound = f"{edge:g}"
    return label.otherwise(f"({lower_bound}, inf)")


def find_weak_segments(scored_df: DataFrame, settings: ScanSettings) -> DataFrame:
    """Bin each feature by quartile and flag high-error segments; ``measured`` is segment RMSE / overall RMSE."""
    quartiles = column_quantiles(
        scored_df, settings.segment_features, [0.25, 0.5, 0.75]
    )
    segment_labels = {
        name: _segment_label(name, quartiles.get(name, []))
        for name in settings.segment_features
    }
    squared_errors_df = scored_df.withColumn(
        "error", F.pow(F.col(TARGET) - F.col("prediction"), 2)
    )
    feature_window = Window.partitionBy("feature")
    row_share = F.col("n_rows") / F.sum("n_rows").over(feature_window)
    rmse_ratio = F.sqrt(
        F.try_divide("error", F.sum("error").over(feature_window)) / row_share
    )
    return (
        unpivot_values(squared_errors_df, ["error"], segment_labels, "feature")
        .groupBy("feature", F.col("value").alias("segment"))
        .agg(F.count("*").alias("n_rows"), F.sum("error").alias("error"))
        .select(
            F.lit("weak_segment").alias("check"),
            "feature",
            "segment",
            "n_rows",
            rmse_ratio.alias("measured"),
            F.lit(settings.weak_ratio).alias("allowed"),
            is_true(
                (rmse_ratio > settings.weak_ratio) & (row_share >= settings.min_share)
            ).alias("finding"),
        )
    )


def find_sensitive_features(
    model: RegressionTree, scored_df: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Perturb one feature at a time, up and down, and flag those the model is sensitive to.

    ``measured`` is the fraction of predictions whose relative change exceeds ``settings.jump``.
    """
    perturbations = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(f"{step:+.1%}").alias("segment"),
            F.lit(1 + step).alias("factor"),
        )
        for name in settings.nudged_features
        for step in (-settings.nudge, settings.nudge)
    ]
    perturbed_cols = {
        name: F.col(name)
        * F.when(F.col("feature") == name, F.col("factor")).otherwise(1)
        for name in settings.nudged_features
    }
    exploded_df = scored_df.withColumnRenamed("prediction", "original").select(
        "*", F.inline(F.array(*perturbations))
    )
    exceeds_tolerance = (
        F.abs(F.col("prediction") - F.col("original"))
        > F.abs("original") * settings.jump
    )
    return (
        model.predict(exploded_df.withColumns(perturbed_cols))
        .groupBy(F.lit("fragile_prediction").alias("check"), "feature", "segment")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(exceeds_tolerance.cast("double")).alias("measured"),
        )
        .withColumns(
            {
                "allowed": F.lit(settings.fragile_share),
                "finding": F.col("measured") > settings.fragile_share,
            }
        )
    )


def scan_model(
    model: RegressionTree,
    features_df: DataFrame,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Run both checks on held-out features. If any row has a ``finding``, ``blocks_promotion`` is true for all rows."""
    scored_df = predict_tips(model, features_df)
    results_df = checkpoint(
        union_by_name(
            [
                find_weak_segments(scored_df, settings),
                find_sensitive_features(model, scored_df, settings),
            ]
        )
    )
    return results_df.withColumn(
        "blocks_promotion", results_df.agg(F.bool_or("finding")).scalar()
    )
