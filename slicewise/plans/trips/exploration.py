"""Exploratory analysis of trips: tipping behavior, trends over time and activity by zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.numbers import (
    TOLERANCE,
    finite,
    is_finite,
    number,
    null_to_zero,
)
from slicewise.operators.ordering import top_n_overall
from slicewise.operators.quantiles import (
    column_quantiles,
    value_distribution,
    mean,
    quantile,
)
from slicewise.operators.reshape import fill_missing_labels, unpivot_values
from slicewise.sources import storage
from slicewise.sources.schemas import CARD, CASH, MONTH_COL, PICKUP_COL

MIN_TRIPS_PER_MONTH = 1_000


def compute_clipped_histogram(
    df: DataFrame, column: str, n_bins: int, upper_quantile: float
) -> DataFrame:
    """Compute an equal-width histogram of a column's finite values, clipped between 0 and ``upper_quantile``."""
    quantiles = column_quantiles(df, [column], [0, upper_quantile])
    low, high = (max(bound, 0.0) for bound in quantiles.get(column, (0.0, 0.0)))
    clipped = F.greatest(F.least(column, F.lit(high)), F.lit(0.0))
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / n_bins
    bin_no = F.least(F.floor((clipped - low + TOLERANCE) / width), F.lit(n_bins - 1))
    counts = df.filter(is_finite(column)).groupBy(bin_no.alias("id")).count()
    return (
        df.sparkSession.range(n_bins if quantiles else 0, numPartitions=1)
        .join(counts, "id", "left")
        .select(
            F.col("id").cast("int").alias("bin_no"),
            (low + F.col("id") * width).alias("bin_lo"),
            (low + (F.col("id") + 1) * width).alias("bin_hi"),
            null_to_zero("count").alias("n_values"),
        )
    )


def summarize_tips_by_payment_type(trips: DataFrame) -> DataFrame:
    """Compute the mean tip, exact median and fractions of zero, positive and missing tips per payment type."""
    tips = trips.select(
        number("payment_type").alias("payment_type"),
        number("tip_amount").alias("value"),
    )
    tip = F.col("value")
    row_count = F.col("n") + F.col("n_null")

    def fraction_where(condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, row_count))) / F.sum(row_count)

    return (
        value_distribution(
            tips.filter(F.col("payment_type").isNotNull()), ["payment_type"]
        )
        .groupBy("payment_type")
        .agg(
            F.sum(row_count).alias("n_trips"),
            mean().alias("mean_tip"),
            quantile(0.5).alias("median_tip"),
            fraction_where(null_to_zero(tip) == 0).alias("zero_frac"),
            fraction_where(tip > 0).alias("positive_frac"),
            fraction_where(tip.isNull()).alias("missing_frac"),
        )
    )


def summarize_by_month(trips: DataFrame) -> DataFrame:
    """Compute the number of trips with a pickup time, total revenue and mean fare per file month."""
    return trips.groupBy(MONTH_COL).agg(
        F.count(PICKUP_COL).alias("trips"),
        null_to_zero(F.sum(number("total_amount"))).alias("total_pay"),
        F.avg(number("fare_amount")).alias("mean_fare"),
    )


@dataclass(frozen=True)
class ActiveMonths:
    """The months a trip dataset covers, excluding outlier months caused by incorrect pickup timestamps."""

    year: int | None
    months: Sequence[int]

    @classmethod
    def of(
        cls, trips: DataFrame, report_path: str, min_trips: int = MIN_TRIPS_PER_MONTH
    ) -> ActiveMonths:
        """Find the months of the most frequent year that have at least ``min_trips`` trips.

        The underlying counts are written to ``report_path``, where rows with a null month are yearly totals.
        """
        calendar = trips.select(
            F.year(PICKUP_COL).alias("year"), F.month(PICKUP_COL).alias("month")
        ).dropna()
        rollup = (
            calendar.groupBy("year", "month")
            .count()
            .rollup("year", "month")
            .agg(F.sum("count").alias("trips"))
        )
        counts = storage.write_and_read(
            rollup.filter(F.col("year").isNotNull()), report_path, "json"
        )
        active_months = F.collect_list(
            F.when(F.col("trips") >= min_trips, F.col("month"))
        ).alias("months")
        top_year = (
            counts.groupBy("year")
            .agg(active_months, F.max("trips").alias("trips"))
            .orderBy(F.desc("trips"), "year")
            .first()
        )
        return (
            cls(top_year.year, sorted(top_year.months)) if top_year else cls(None, [])
        )

    def trips(self, trips: DataFrame) -> DataFrame:
        """Filter to trips picked up in the active months."""
        return trips.filter(
            (F.year(PICKUP_COL) == self.year)
            & F.month(PICKUP_COL).isin(list(self.months))
        )


def _month_label(month_col: str) -> Column:
    return F.format_string("%02d", month_col).alias("pickup_month")


def compute_daily_trends(trips: DataFrame, period: ActiveMonths) -> DataFrame:
    """Compute the daily trip count, mean fare, mean passenger count and card and cash payment fractions."""
    daily = (
        period.trips(trips)
        .groupBy(
            F.month(PICKUP_COL).alias("month"), F.day(PICKUP_COL).alias("day_of_month")
        )
        .agg(
            F.count("*").alias("trips"),
            F.avg(number("fare_amount")).alias("mean_fare"),
            F.avg(number("passenger_count")).alias("mean_passengers"),
            (F.count_if(F.col("payment_type") == CARD) / F.count("*")).alias(
                "card_frac"
            ),
            (F.count_if(F.col("payment_type") == CASH) / F.count("*")).alias(
                "cash_frac"
            ),
        )
    )
    return daily.select(_month_label("month"), "*").drop("month")


def compute_zone_intensity(
    trips: DataFrame, zones: DataFrame, period: ActiveMonths
) -> DataFrame:
    """Count monthly pickups and dropoffs per zone, including zones with no trips. Aggregates before joining."""
    endpoints = {"pu_count": F.col("pulocationid"), "do_count": F.col("dolocationid")}
    counts = (
        unpivot_values(
            period.trips(trips).withColumn("month", F.month(PICKUP_COL)),
            ["month"],
            endpoints,
            "end",
        )
        .groupBy("month", F.col("value").alias("locationid"))
        .agg(*(F.count_if(F.col("end") == name).alias(name) for name in endpoints))
    )
    return (
        zones.withColumn(
            "month", F.explode(F.lit(list(period.months)).cast("array<int>"))
        )
        .join(counts, ["month", "locationid"], "left")
        .select(
            _month_label("month"),
            "locationid",
            "borough",
            "zone_name",
            *(null_to_zero(name).alias(name) for name in endpoints),
        )
    )


def compute_target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's Pearson correlation with ``target`` over finite pairs, ranked by absolute value."""
    value = F.col("value")
    target_value = F.col(target)
    has_variance = (F.min(value) < F.max(value)) & (
        F.min(target_value) < F.max(target_value)
    )
    correlation = F.try_divide(
        F.covar_pop(value, target_value),
        F.stddev_pop(value) * F.stddev_pop(target_value),
    )
    correlations = (
        unpivot_values(
            df.filter(is_finite(target)),
            [target],
            {name: finite(name) for name in features},
            "feature",
        )
        .filter(value.isNotNull())
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(has_variance, correlation).alias("correlation"),
        )
    )
    sort_key = F.coalesce(-F.round(F.abs("correlation"), 9), F.lit(1.0))
    filled = fill_missing_labels(correlations, "feature", features, ["n_pairs"])
    return top_n_overall(
        filled, [sort_key, "feature"], len(features), "abs_rank"
    ).select(*filled.columns, "abs_rank")
