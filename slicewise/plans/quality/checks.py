"""Individual integrity checks, with results grouped by ``file_month``.

All checks except the schema check can be derived from two aggregations: :func:`count_column_values` and
:func:`count_distinct_records`. A job running many checks can reuse these counts to scan the trips only twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from slicewise.functions.columns import is_true
from slicewise.functions.numbers import number, null_to_zero
from slicewise.functions.times import minute_interval
from slicewise.operators.partitions import (
    added_counts,
    bounded_counts,
    bounded_task_count,
)
from slicewise.operators.reshape import present, value_counts, nan_to_null
from slicewise.plans.quality import policy
from slicewise.sources.schemas import (
    DROPOFF_COL,
    MONTH_COL,
    PICKUP_COL,
    TRIP_COLUMNS,
    TRIP_COLUMN_TYPES,
    to_ddl,
)
from slicewise.sources.tables import create_df_from_rows

_TYPE_FAMILIES = (
    NumericType,
    (StringType, CharType, VarcharType),
    (TimestampNTZType, TimestampType),
)
# These vary between trips; the remaining columns are low-cardinality codes and surcharges.
_HIGH_CARDINALITY_COLUMNS = (
    "tip_amount",
    "fare_amount",
    "total_amount",
    "trip_distance",
    PICKUP_COL,
    DROPOFF_COL,
    *policy.ZONE_COLUMNS,
)


class ColumnMatch(NamedTuple):
    """Schema comparison result for one column. The flags are null unless the column is in both schemas."""

    column_name: str
    presence: str
    expected_type: str | None
    actual_type: str | None
    family_ok: bool | None = None
    exact_match: bool | None = None


def compare_schema(
    actual: StructType, expected: Mapping[str, str] = TRIP_COLUMN_TYPES
) -> list[ColumnMatch]:
    """Compare the ``actual`` schema with the ``expected`` types, reporting both type-family and exact matches."""
    actual_types = {field.name: field.dataType for field in actual}

    def compare_column(name: str, expected_type: DataType) -> ColumnMatch:
        if name not in actual_types:
            return ColumnMatch(name, "missing", expected_type.simpleString(), None)
        actual_type = actual_types[name]
        exact_match = actual_type == expected_type
        same_family = any(
            isinstance(actual_type, family) and isinstance(expected_type, family)
            for family in _TYPE_FAMILIES
        )
        return ColumnMatch(
            name,
            "present",
            expected_type.simpleString(),
            actual_type.simpleString(),
            exact_match or same_family,
            exact_match,
        )

    extra_columns = [
        ColumnMatch(name, "extra", None, actual_types[name].simpleString())
        for name in actual_types
        if name not in expected
    ]
    return [
        compare_column(field.name, field.dataType)
        for field in StructType.fromDDL(to_ddl(expected))
    ] + extra_columns


def check_schema(
    df: DataFrame, expected: Mapping[str, str] = TRIP_COLUMN_TYPES
) -> DataFrame:
    """Return one :class:`ColumnMatch` row per expected or actual column, without reading any data."""
    return create_df_from_rows(
        df.sparkSession,
        compare_schema(df.schema, expected),
        "column_name string, presence string, expected_type string, actual_type string, "
        "family_ok boolean, exact_match boolean",
    )


def _count_rows_where(condition: Column) -> Column:
    return null_to_zero(F.sum(F.when(condition, F.col("n"))))


def count_column_values(
    trips: DataFrame, columns: Iterable[str], tally: DataFrame | None = None
) -> DataFrame:
    """Compute value counts for the ``columns`` present in ``trips``, or filter the precomputed counts in ``tally``."""
    selected_columns = present(trips, columns)
    if tally is not None:
        return tally.filter(F.col("column_name").isin(selected_columns))
    # Timestamps are nearly unique, so the value counts table grows with the input row count.
    projected_trips = trips.select(*dict.fromkeys([MONTH_COL, *selected_columns]))
    return bounded_counts(
        projected_trips,
        lambda df, group_keys: value_counts(
            df, [*group_keys, MONTH_COL], selected_columns
        ),
    )


def count_distinct_records(
    trips: DataFrame, columns: Iterable[str] = TRIP_COLUMNS
) -> DataFrame:
    """Count the occurrences of each distinct record within its slice, as column ``n``.

    Nearly all records are unique, so map-side aggregation would hold a scan task's entire input in memory
    for no benefit.
    """
    selected_columns = present(trips, columns)
    # Keep low-cardinality columns adjacent to improve shuffle compression.
    column_order = [
        name for name in selected_columns if name not in _HIGH_CARDINALITY_COLUMNS
    ]
    column_order += [
        name for name in _HIGH_CARDINALITY_COLUMNS if name in selected_columns
    ]
    records = trips.select(
        MONTH_COL, *(nan_to_null(trips, name).alias(name) for name in column_order)
    )
    return added_counts(
        records.withColumn("n", F.lit(1)), bounded_task_count(records)
    ).select(MONTH_COL, *selected_columns, "n")


def _as_number() -> Column:
    return F.coalesce("value.real", "value.whole", number("value.text"))


def profile_missingness(
    trips: DataFrame,
    columns: Sequence[str] = TRIP_COLUMNS,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Count missing values and distinct values (including null) per column, and rank columns by missing count."""
    profiled_columns = [name for name in trips.columns if name in columns]
    missing_count = _count_rows_where(F.col("value").isNull())
    column_position = F.array_position(
        F.lit(profiled_columns).cast("array<string>"), F.col("column_name")
    )
    rank_window = Window.partitionBy(MONTH_COL).orderBy(
        F.desc("missing_count"), column_position
    )
    return (
        count_column_values(trips, profiled_columns, tally)
        .groupBy(MONTH_COL, "column_name")
        .agg(
            missing_count.alias("missing_count"),
            (missing_count / F.sum("n")).alias("missing_frac"),
            F.count("*").alias("n_unique"),
        )
        .withColumn("missing_rank", F.row_number().over(rank_window))
    )


def duplicate_aggregates() -> list[Column]:
    """Return aggregate expressions for the duplicate count and fraction over :func:`count_distinct_records` output."""
    duplicate_count = F.sum("n") - F.count("*")
    return [
        duplicate_count.alias("duplicate_rows"),
        (duplicate_count / F.sum("n")).alias("duplicate_frac"),
    ]


def duplicate_rows(
    trips: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Count duplicate records in each slice, comparing all ``columns`` and excluding first occurrences."""
    return (
        count_distinct_records(trips, columns)
        .groupBy(MONTH_COL)
        .agg(F.sum("n").alias("n_rows"), *duplicate_aggregates())
    )


def check_ranges(
    trips: DataFrame,
    ranges: Mapping[str, tuple[float | None, float | None]] = policy.RANGES,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Count out-of-range values and their fraction of non-null values. An all-null column has a ``bad_frac`` of 1."""

    def get_bound(index: int) -> Column:
        column_bounds = (
            F.when(F.col("column_name") == name, bounds[index])
            for name, bounds in ranges.items()
        )
        return F.coalesce(*column_bounds, F.lit(None)).cast("double")

    value = _as_number()
    n_values = _count_rows_where(value.isNotNull())
    invalid_count = _count_rows_where((value < get_bound(0)) | (value > get_bound(1)))
    return (
        count_column_values(trips, ranges, tally)
        .groupBy(MONTH_COL, "column_name")
        .agg(
            get_bound(1).alias("hi"),
            n_values.alias("n_values"),
            invalid_count.alias("bad_count"),
            _count_rows_where(value < 0).alias("neg_count"),
            F.coalesce(F.try_divide(invalid_count, n_values), F.lit(1.0)).alias(
                "bad_frac"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def check_domains(
    trips: DataFrame,
    domains: Mapping[str, Sequence[str | float]] = policy.DOMAINS,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Count values outside the allowed set and their fraction of all rows. Missing values are treated as valid."""
    numeric_value = F.coalesce("value.real", "value.whole")
    string_value = F.col("value.text")
    is_allowed = F.lit(False)
    for name, allowed_values in domains.items():
        typed_value = (
            string_value if isinstance(allowed_values[0], str) else numeric_value
        )
        is_allowed |= (F.col("column_name") == name) & typed_value.isin(*allowed_values)
    invalid_count = _count_rows_where(F.col("value").isNotNull() & ~is_true(is_allowed))
    return (
        count_column_values(trips, domains, tally)
        .groupBy(MONTH_COL, "column_name")
        .agg(
            invalid_count.alias("bad_count"),
            (invalid_count / F.sum("n")).alias("bad_frac"),
            F.count("value").alias("n_unique"),
        )
    )


def duration_aggregates() -> list[Column]:
    """Return aggregate expressions for the fractions of negative, over-limit and null durations, weighted by ``n``."""
    duration = F.col(DROPOFF_COL) - F.col(PICKUP_COL)
    invalid_conditions = {
        "duration_neg_frac": duration < minute_interval(0),
        "duration_over_6h_frac": duration > minute_interval(policy.MAX_TRIP_MINUTES),
        "duration_nan_frac": duration.isNull(),
    }
    return [
        (_count_rows_where(condition) / F.sum("n")).alias(name)
        for name, condition in invalid_conditions.items()
    ]


def check_datetimes(trips: DataFrame) -> DataFrame:
    """Compute the fractions of trips whose duration is negative, over the limit or null."""
    return (
        trips.withColumn("n", F.lit(1))
        .groupBy(MONTH_COL)
        .agg(F.count("*").alias("n_rows"), *duration_aggregates())
    )


def count_unknown_zones(
    trips: DataFrame, zones: DataFrame, tally: DataFrame | None = None
) -> DataFrame:
    """Count zone IDs missing from the ``zones`` lookup table. Trips are aggregated by ID before the join."""
    known_zones = zones.select(
        number("locationid").alias("value"), F.lit(True).alias("known")
    ).distinct()
    has_id = F.col("value").isNotNull()
    return (
        count_column_values(trips, policy.ZONE_COLUMNS, tally)
        .withColumn("value", _as_number())
        .join(known_zones, "value", "left")
        .groupBy(MONTH_COL, "column_name")
        .agg(
            _count_rows_where(has_id).alias("n_ids"),
            _count_rows_where(has_id & F.col("known").isNull()).alias("unknown_count"),
        )
        .withColumn(
            "unknown_frac", null_to_zero(F.try_divide("unknown_count", "n_ids"))
        )
    )
