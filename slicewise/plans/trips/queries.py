"""Exploratory reports on the trip table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.operators.quantiles import describe
from slicewise.plans.tips.features import build_candidate_features, filter_card_trips
from slicewise.plans.trips import exploration
from slicewise.sources.storage import new_workspace_path
from slicewise.sources.tables import read_table


def tip_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of tip summary statistics, with exact percentiles."""
    summary = describe(
        read_table(spark, data_dir, "taxi_trips"), ["tip_amount"], (50, 90, 95, 99)
    )
    renamed = summary.withColumnsRenamed(
        {f"{stat}_value": f"{stat}_tip" for stat in ("mean", "std", "min", "max")}
    )
    return renamed.select(
        "n_values",
        "mean_tip",
        "std_tip",
        "min_tip",
        "p50",
        "p90",
        "p95",
        "p99",
        "max_tip",
    )


def tip_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tipping across payment types."""
    return exploration.summarize_tips_by_payment_type(
        read_table(spark, data_dir, "taxi_trips")
    )


def tip_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric and calendar features of card trips by their correlation with the tip."""
    trips = filter_card_trips(read_table(spark, data_dir, "taxi_trips"))
    features = build_candidate_features(trips, without=["tip_amount"])
    return exploration.compute_target_correlations(
        trips.withColumns(features), list(features), "tip_amount"
    )


def monthly_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, total revenue and mean fare per month."""
    return exploration.summarize_by_month(read_table(spark, data_dir, "taxi_trips"))


def daily_trip_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, fares, passengers and payment mix, excluding outlier years and low-volume months."""
    trips = read_table(spark, data_dir, "taxi_trips")
    return exploration.compute_daily_trends(
        trips, exploration.ActiveMonths.of(trips, new_workspace_path(spark, "calendar"))
    )


def zone_intensity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly pickups and dropoffs per zone, excluding outlier years and low-volume months."""
    trips = read_table(spark, data_dir, "taxi_trips")
    zones = read_table(spark, data_dir, "taxi_zones")
    return exploration.compute_zone_intensity(
        trips,
        zones,
        exploration.ActiveMonths.of(trips, new_workspace_path(spark, "calendar")),
    )
