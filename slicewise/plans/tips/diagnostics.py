"""Tip model diagnostics: error analysis, target leakage and candidate training windows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.numbers import (
    finite,
    is_finite,
    number,
    null_to_zero,
    relative_increase,
)
from slicewise.models.ridge import Ridge
from slicewise.operators.metrics import regression_metrics
from slicewise.operators.moments import Moments, moments_by_part
from slicewise.operators.quantiles import column_medians
from slicewise.operators.sampling import is_held_out
from slicewise.plans.tips.features import (
    TARGET,
    build_candidate_features,
    filter_card_trips,
    tip_features,
)
from slicewise.sources import storage
from slicewise.sources.schemas import CARD, MONTH_COL, TRIP_ID_COL
from slicewise.sources.tables import create_df_from_rows

ROLLING_MONTHS = 3


def compute_segment_errors(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the trip count, target mean and variance, mean residual, RMSE, MAE and R2 per segment."""
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("n_trips"),
        F.avg(TARGET).alias("mean_target"),
        F.avg(F.col(TARGET) - F.col("prediction")).alias("mean_residual"),
        F.var_pop(TARGET).alias("target_variance"),
        *regression_metrics(),
    )


def compute_monthly_decay(scored: DataFrame, training_month: str) -> DataFrame:
    """Compare each month's errors with the training month's and with a baseline that predicts the training mean."""
    monthly = storage.checkpoint(compute_segment_errors(scored, [MONTH_COL]))

    def get_training_metric(column: str) -> Column:
        return (
            monthly.filter(F.col(MONTH_COL) == training_month).select(column).scalar()
        )

    mean_shift = F.col("mean_target") - get_training_metric("mean_target")
    return monthly.select(
        MONTH_COL,
        "n_trips",
        "mean_target",
        F.sqrt(F.col("target_variance") + F.pow(mean_shift, 2)).alias("naive_rmse"),
        "rmse",
        "mae",
        "r2",
        relative_increase("rmse", get_training_metric("rmse")).alias("rmse_increase"),
    )


def fit_leakage_coefficients(
    trips: DataFrame, report_path: str, penalty: float = 1.0, seed: int = 0
) -> DataFrame:
    """Regress card tips on all numeric columns, including the total amount, and return each term's coefficient.

    Target leakage shows up as a coefficient near 1 on the total and near -1 on its other components, and as
    near-perfect metrics on a 20% holdout, which are written to ``report_path``. Both fits share one pass over the data.
    """
    features = build_candidate_features(trips, without=["tip_amount"])
    df = filter_card_trips(trips).filter(is_finite("tip_amount")).withColumns(features)
    imputed = [
        F.coalesce(finite(name), F.lit(median))
        for name, median in column_medians(df, list(features)).items()
    ]
    split_stats = moments_by_part(
        df, [*imputed, "tip_amount"], is_held_out(TRIP_ID_COL, 0.2, seed)
    )
    metrics = (
        Ridge.fit(split_stats[False], penalty).evaluate(split_stats[True])
        if len(split_stats) == 2
        else {"rmse": None, "r2": None}
    )
    storage.write_json(trips.sparkSession, report_path, metrics)
    terms = []
    if split_stats:
        merged_stats = reduce(Moments.merged, split_stats.values())
        model = Ridge.fit(merged_stats, penalty)
        coefficients = zip(
            [*features, "intercept"], [*model.coefficients.tolist(), model.intercept]
        )
        terms = [
            (term, value, int(merged_stats.n[-1, -1])) for term, value in coefficients
        ]
    return create_df_from_rows(
        trips.sparkSession, terms, "term string, coefficient double, n_trips bigint"
    )


def describe_training_windows(
    trips: DataFrame, rolling_months: int = ROLLING_MONTHS
) -> DataFrame:
    """Summarize the expanding and rolling training windows that precede each month."""
    is_card = F.col("payment_type") == CARD
    window_kind = F.col("window_kind")
    monthly = trips.groupBy(MONTH_COL).agg(
        F.count_if(is_card).alias("rows"),
        F.sum(F.when(is_card, null_to_zero(number("tip_amount")))).alias("tips"),
    )
    window_spec = Window.partitionBy(window_kind).orderBy(MONTH_COL)

    def apply_window(aggregate: Column) -> Column:
        rolling = F.when(
            window_kind == "rolling",
            aggregate.over(window_spec.rowsBetween(-rolling_months, -1)),
        )
        return rolling.otherwise(
            aggregate.over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        )

    windows = monthly.withColumn(
        "window_kind", F.explode(F.lit(["expanding", "rolling"]))
    ).select(
        MONTH_COL,
        window_kind,
        apply_window(F.min(MONTH_COL)).alias("first_month"),
        apply_window(F.max(MONTH_COL)).alias("last_month"),
        apply_window(F.count("*")).cast("int").alias("n_months"),
        apply_window(F.sum("rows")).alias("train_rows"),
        F.try_divide(apply_window(F.sum("tips")), apply_window(F.sum("rows"))).alias(
            "mean_target"
        ),
    )
    return windows.filter(F.col("n_months") > 0)


def get_window_features(
    trips: DataFrame, month: str, kind: str, rolling_months: int = ROLLING_MONTHS
) -> DataFrame:
    """Return the feature rows for one window from :func:`describe_training_windows`."""
    condition = (F.col(MONTH_COL) == month) & (F.col("window_kind") == kind)
    bounds = (
        describe_training_windows(trips, rolling_months)
        .filter(condition)
        .select("first_month", "last_month")
        .first()
    )
    if bounds is None:
        raise ValueError(f"There is no {kind} window before {month}.")
    return tip_features(trips.filter(F.col(MONTH_COL).between(*bounds)))
