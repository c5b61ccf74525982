"""Combined drift report for numeric and categorical columns, with a monthly summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.operators.reshape import get_numeric_columns, present, union_by_name
from slicewise.plans.drift.divergence import compute_js_divergence
from slicewise.plans.drift.stability import BINS, compute_exact_edges, compute_psi
from slicewise.sources.schemas import MONTH_COL
from slicewise.sources.tables import create_df_from_rows

# Raw trip columns monitored for drift by default.
MONITORED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "payment_type",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "tip_amount",
    "total_amount",
)

_REPORT_SCHEMA = f"{MONTH_COL} string, feature string, kind string, psi double, drifted boolean, jsd double"


def build_drift_report(
    reference_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str] = MONITORED_COLUMNS,
    categorical_cols: Sequence[str] = (),
    bins: int = BINS,
) -> DataFrame:
    """Compute monthly drift for the ``columns`` present in both DataFrames.

    Numeric columns use PSI unless listed in ``categorical_cols``; all others use Jensen-Shannon divergence.
    """
    common_cols = present(reference_df, present(current_df, columns))
    psi_cols = [
        name
        for name in get_numeric_columns(reference_df)
        if name in common_cols and name not in categorical_cols
    ]
    jsd_cols = [name for name in common_cols if name not in psi_cols]
    report_dfs = [create_df_from_rows(reference_df.sparkSession, [], _REPORT_SCHEMA)]
    if psi_cols:
        psi_df = compute_psi(
            reference_df, current_df, compute_exact_edges(reference_df, psi_cols, bins)
        )
        report_dfs.append(psi_df.withColumn("kind", F.lit("numeric")))
    if jsd_cols:
        report_dfs.append(
            compute_js_divergence(reference_df, current_df, jsd_cols).withColumn(
                "kind", F.lit("categorical")
            )
        )
    return union_by_name(report_dfs)


def summarize_drift(report_df: DataFrame) -> DataFrame:
    """Aggregate a drift report to one row per month."""
    return report_df.groupBy(MONTH_COL).agg(
        F.avg("psi").alias("psi_mean"),
        F.max("psi").alias("psi_max"),
        F.count_if("drifted").cast("int").alias("psi_gt_0_25"),
        F.avg("jsd").alias("jsd_mean"),
        F.max("jsd").alias("jsd_max"),
    )
