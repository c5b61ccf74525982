"""Tip model queries over a data directory's trip table. Each job that writes output uses a new workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from slicewise.operators.joins import broadcast_if_small
from slicewise.operators.partitions import repartition_small_files
from slicewise.plans.tips import diagnostics, lifecycle
from slicewise.plans.tips.features import (
    LOG_FEATURE_SOURCES,
    filter_card_trips,
    fit_log_scales,
    save_feature_spec,
    tip_features,
    with_log_scales,
    with_zone_encodings,
)
from slicewise.plans.tips.promotion import PromotionFlow
from slicewise.plans.tips.vulnerabilities import scan_model
from slicewise.sources.schemas import MONTH_COL, TRIP_ID_COL
from slicewise.sources.slices import (
    REFERENCE_MONTH,
    load_reference_and_later_slices,
    split_trips_by_reference_month,
    load_table_slices,
)
from slicewise.sources.storage import new_workspace_path
from slicewise.sources.tables import read_table, create_df_from_rows

MONITORED_MONTH = "2020-04"
EVALUATION_MONTH = "2020-08"


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_features(read_table(spark, data_dir, "taxi_trips"))


def zone_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordinal and target (mean tip) encodings of each card trip's pickup zone, fitted on the reference month."""
    trips_df = filter_card_trips(read_table(spark, data_dir, "taxi_trips"))
    encoded_df = with_zone_encodings(trips_df, F.col(MONTH_COL) == REFERENCE_MONTH)
    return encoded_df.select(TRIP_ID_COL, "pulocationid", "zone_index", "zone_mean_tip")


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rolling and expanding training windows preceding each month."""
    return diagnostics.describe_training_windows(
        read_table(spark, data_dir, "taxi_trips")
    )


def champion_promotion_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quality gates, evaluation, retraining and promotion for each month after the reference."""
    reference, later_slices = load_reference_and_later_slices(spark, data_dir)
    decisions_df = PromotionFlow(reference, new_workspace_path(spark, "promotion")).run(
        later_slices
    )
    return decisions_df.drop(
        "n_rows", "window_months", "window_rows", "champion_months"
    )


def tip_ridge_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge regression coefficients that show target leakage from the total amount."""
    report_path = f"{new_workspace_path(spark, 'leakage')}/held_out.json"
    return diagnostics.fit_leakage_coefficients(
        read_table(spark, data_dir, "taxi_trips"), report_path
    )
