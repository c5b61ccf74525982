"""Monthly drift queries that compare a data directory's trip table against the reference month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.plans.drift import report, stability
from slicewise.plans.drift.divergence import compute_js_divergence
from slicewise.plans.quality.policy import CATEGORICAL_COLUMNS
from slicewise.plans.tips.features import (
    filter_card_trips,
    get_feature_names,
    tip_features,
)
from slicewise.sources.schemas import MONTH_COL, NUMERIC_TRIP_COLUMNS
from slicewise.sources.slices import split_trips_by_reference_month
from slicewise.sources.tables import read_table


def drift_psi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PSI and the reference and current means for each monitored raw column."""
    reference_df, current_df = split_trips_by_reference_month(spark, data_dir)
    edges = stability.compute_exact_edges(reference_df, report.MONITORED_COLUMNS)
    psi_df = stability.compute_psi(reference_df, current_df, edges)
    return psi_df.select(MONTH_COL, "feature", "ref_mean", "cur_mean", "psi")


def drift_psi_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PSI computed with approximate quantile bins, along with the bin edges."""
    reference_df, current_df = split_trips_by_reference_month(spark, data_dir)
    edges = stability.compute_approximate_edges(reference_df, report.MONITORED_COLUMNS)
    psi_df = stability.with_bin_edges(
        stability.compute_psi(reference_df, current_df, edges), edges
    )
    return psi_df.select(
        MONTH_COL, "feature", "ref_values", "cur_values", "edges", "psi"
    )


def drift_feature_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PSI of each tip model feature, computed on the card trips the model uses."""
    reference_df, current_df = map(
        tip_features, split_trips_by_reference_month(spark, data_dir)
    )
    edges = stability.compute_exact_edges(reference_df, get_feature_names(reference_df))
    psi_df = stability.compute_psi(reference_df, current_df, edges)
    return psi_df.select(
        MONTH_COL, "feature", "ref_values", "cur_values", "psi", "drifted"
    )


def drift_jsd_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Jensen-Shannon divergence of each categorical column and ``ehail_fee``."""
    return compute_js_divergence(
        *split_trips_by_reference_month(spark, data_dir),
        (*CATEGORICAL_COLUMNS, "ehail_fee"),
    )


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly drift using PSI for numeric columns and Jensen-Shannon divergence for categorical ones."""
    columns = list(dict.fromkeys((*NUMERIC_TRIP_COLUMNS, *CATEGORICAL_COLUMNS)))
    report_df = report.build_drift_report(
        *split_trips_by_reference_month(spark, data_dir), columns, CATEGORICAL_COLUMNS
    )
    return report.summarize_drift(report_df)
