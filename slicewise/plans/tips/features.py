"""Feature engineering for the tip model, shared by training, evaluation and scoring."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.functions.numbers import finite, number, null_to_zero
from slicewise.functions.times import CALENDAR_PARTS, minutes_between
from slicewise.operators.joins import broadcast_if_small
from slicewise.operators.ordering import with_row_number
from slicewise.operators.quantiles import column_quantiles
from slicewise.operators.reshape import get_numeric_columns, present, require_columns
from slicewise.sources import storage
from slicewise.sources.schemas import (
    CARD,
    DROPOFF_COL,
    MONTH_COL,
    PICKUP_COL,
    TRIP_ID_COL,
)

TARGET = "target"

# The total includes the tip, so it leaks the target: a model would just learn to subtract the other charges.
LEAKING_COLUMNS = ("tip_amount", "total_amount")

# Maps each log-transformed feature to its heavy-tailed source column.
LOG_FEATURE_SOURCES = {
    "log_distance": "trip_distance",
    "log_fare": "fare_amount",
    "log_duration": "duration_min",
}
ENCODED_ZONE_COLUMN = "pulocationid"


def filter_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card payments, since cash tips are not recorded. Keep all trips if there is no payment type column."""
    return (
        trips.filter(F.col("payment_type").try_cast("double") == CARD)
        if "payment_type" in trips.columns
        else trips
    )


def build_candidate_features(
    trips: DataFrame, without: Sequence[str] = LEAKING_COLUMNS
) -> dict[str, Column]:
    """Build double-typed expressions for the numeric columns, the date parts of both timestamps and the duration."""
    features = {
        name: number(name)
        for name in get_numeric_columns(trips)
        if name not in (TRIP_ID_COL, *without)
    }
    timestamp_cols = present(trips, (PICKUP_COL, DROPOFF_COL))
    for timestamp_col in timestamp_cols:
        for part, extract in CALENDAR_PARTS.items():
            features[timestamp_col.replace("datetime", part)] = extract(
                timestamp_col
            ).cast("double")
    if len(timestamp_cols) == 2:
        features["duration_min"] = minutes_between(PICKUP_COL, DROPOFF_COL)
    return features


def tip_features(trips: DataFrame) -> DataFrame:
    """Return one row per card trip with its ID, month, unimputed features and the tip as ``target`` (0 if missing)."""
    require_columns(trips, ["tip_amount"])
    features = [
        expr.alias(name) for name, expr in build_candidate_features(trips).items()
    ]
    return filter_card_trips(trips).select(
        TRIP_ID_COL,
        MONTH_COL,
        *features,
        null_to_zero(number("tip_amount")).alias(TARGET),
    )


def get_feature_names(features: DataFrame) -> list[str]:
    """Return the feature column names of a :func:`tip_features` DataFrame, in order."""
    return [
        name
        for name in features.columns
        if name not in (TRIP_ID_COL, MONTH_COL, TARGET)
    ]


def save_feature_spec(features: DataFrame, path: str) -> None:
    """Write the ordered feature names and their types as JSON."""
    names = get_feature_names(features)
    types = dict(features.dtypes)
    spec = {"feature_cols": names, "feature_types": [types[name] for name in names]}
    storage.write_json(features.sparkSession, path, spec)


def load_feature_spec(spark: SparkSession, path: str) -> list[str] | None:
    """Return the saved feature names, or None if the file is missing or has no valid list of names."""
    try:
        spec = storage.read_json(spark, path)
    except (FileNotFoundError, json.JSONDecodeError):
        return None
    names = spec.get("feature_cols") if isinstance(spec, dict) else None
    return (
        names
        if isinstance(names, list)
        and names
        and all(isinstance(name, str) for name in names)
        else None
    )


def align_features(features: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Select ``feature_cols`` in order, with the ID, month and target. Raise an error listing any missing features."""
    require_columns(features, feature_cols, "features")
    return features.select(TRIP_ID_COL, MONTH_COL, *feature_cols, TARGET)


def fit_log_scales(
    reference: DataFrame, clip_quantile: float
) -> dict[str, dict[str, float]]:
    """Compute the ``median`` and the ``ceiling`` at ``clip_quantile`` for each heavy-tailed feature that has values."""
    quantiles = column_quantiles(
        reference, list(LOG_FEATURE_SOURCES.values()), [0.5, clip_quantile]
    )
    return {
        source: {"median": median, "ceiling": ceiling}
        for source, (median, ceiling) in quantiles.items()
    }


def with_log_scales(
    features: DataFrame, scale_params: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Add ``log1p`` of each heavy-tailed feature after median imputation and clipping to ``[0, ceiling]``."""

    def log_transform(source: str) -> Column:
        if source not in scale_params:
            return F.lit(None).cast("double")
        median = F.lit(scale_params[source]["median"])
        ceiling = F.lit(scale_params[source]["ceiling"])
        return F.log1p(
            F.greatest(F.least(F.coalesce(finite(source), median), ceiling), F.lit(0.0))
        )

    return features.withColumns(
        {name: log_transform(source) for name, source in LOG_FEATURE_SOURCES.items()}
    )


def aggregate_zone_tips(reference: DataFrame) -> DataFrame:
    """Return the total tips and trip count per pickup zone, including the null zone."""
    tip_sum = F.sum(null_to_zero(number("tip_amount")))
    return reference.groupBy(ENCODED_ZONE_COLUMN).agg(
        tip_sum.alias("zone_tips"), F.count("*").alias("zone_trips")
    )


def with_zone_mean_tip(
    trips: DataFrame, zone_tips: DataFrame, in_reference: Column
) -> DataFrame:
    """Add the target encoding ``zone_mean_tip``, using leave-one-out means for ``in_reference`` trips.

    Only reference trips need a tip amount. Null zones and zones with no other trips fall back to the global mean.
    """
    tip = (
        null_to_zero(number("tip_amount"))
        if "tip_amount" in trips.columns
        else F.lit(None)
    )
    total_tips, total_trips = zone_tips.agg(
        null_to_zero(F.sum("zone_tips")), null_to_zero(F.sum("zone_trips"))
    ).first()

    def leave_one_out_mean(tip_sum: Column, count: Column) -> Column:
        return F.when(in_reference, F.try_divide(tip_sum - tip, count - 1)).otherwise(
            F.try_divide(tip_sum, count)
        )

    zone_mean = leave_one_out_mean(F.col("zone_tips"), F.col("zone_trips"))
    mean = F.coalesce(
        zone_mean, leave_one_out_mean(F.lit(total_tips), F.lit(total_trips))
    )
    joined = trips.join(broadcast_if_small(zone_tips), ENCODED_ZONE_COLUMN, "left")
    return joined.withColumn("zone_mean_tip", mean).drop("zone_tips", "zone_trips")


def with_zone_encodings(trips: DataFrame, in_reference: Column) -> DataFrame:
    """Add the one-hot index ``zone_index`` and target encoding ``zone_mean_tip``, fitted on ``in_reference`` rows."""
    zone_tips = aggregate_zone_tips(trips.filter(in_reference))
    zones = with_row_number(
        zone_tips, [], [F.asc_nulls_last(ENCODED_ZONE_COLUMN)], "zone_index"
    )
    index = F.when(
        F.col(ENCODED_ZONE_COLUMN).isNotNull(), F.col("zone_index") - 1
    ).cast("int")
    return with_zone_mean_tip(
        trips, zones.withColumn("zone_index", index), in_reference
    )
