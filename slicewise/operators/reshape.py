"""Reshape DataFrames to long format so that one aggregation can cover many columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    TimestampNTZType,
)

from slicewise.functions.numbers import finite, number
from slicewise.sources.tables import create_df_from_rows

VALUE_COLUMN_TYPES = {
    "whole": "bigint",
    "real": "double",
    "moment": "timestamp_ntz",
    "text": "string",
}
_SLOT_DEFAULTS = {"whole": 0, "real": 0.0, "moment": "1970-01-01", "text": ""}


def present(frame: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in the DataFrame, in the given order."""
    available = set(frame.columns)
    return [name for name in columns if name in available]


def get_numeric_columns(frame: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in frame.schema if isinstance(field.dataType, NumericType)
    ]


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def require_columns(
    frame: DataFrame, columns: Iterable[str], description: str = "columns"
) -> None:
    """Raise a ``ValueError`` listing any ``columns`` that are missing from the DataFrame."""
    available = set(frame.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise ValueError(f"Missing required {description}: {', '.join(missing)}")


def unpivot_values(
    frame: DataFrame, ids: Sequence[str], values: dict[str, Column], name: str
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``values``, with the ``ids``, ``name`` and ``value`` columns."""
    if not values:
        null_columns = {
            name: F.lit(None).cast("string"),
            "value": F.lit(None).cast("double"),
        }
        return frame.select(*ids).withColumns(null_columns).filter(F.lit(False))
    return frame.unpivot(
        list(ids),
        [value.alias(label) for label, value in values.items()],
        name,
        "value",
    )


def unpivot_finite_values(
    frame: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "feature"
) -> DataFrame:
    """Unpivot numeric columns to long format, replacing non-finite values with null."""
    long_df = unpivot_values(
        frame,
        ids,
        {column: F.col(column).try_cast("double") for column in columns},
        name,
    )
    return long_df.withColumn("value", finite("value"))


def aggregate_per_column(
    frame: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    agg_fn: Callable[[str], Sequence[Column]],
    name: str = "column_name",
) -> DataFrame:
    """Return one row of ``agg_fn(column)`` aggregates per group and column, skipping missing columns.

    All columns are aggregated in wide format, and only the result is unpivoted.
    """
    available = present(frame, columns)
    padded_df = frame.withColumns(
        {column: F.lit(None) for column in columns if column not in available}
    )
    summaries = F.array(
        *(F.struct(F.lit(column).alias(name), *agg_fn(column)) for column in columns)
    )
    wide_df = padded_df.groupBy(*by).agg(summaries.alias("_summaries"))
    return wide_df.select(*by, F.inline("_summaries")).filter(
        F.col(name).isin(available)
    )


def fill_missing_labels(
    frame: DataFrame, name: str, labels: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Ensure a DataFrame keyed by ``name`` has a row for each label. Added rows have 0 in ``count_columns``."""
    labels_df = create_df_from_rows(
        frame.sparkSession, [(label,) for label in labels], f"{name} string"
    )
    return labels_df.join(frame, name, "left").fillna(0, count_columns)


def nan_to_null(frame: DataFrame, column: str) -> Column:
    """Replace NaN with null in a floating-point column. Other column types are returned unchanged."""
    is_floating_point = isinstance(
        frame.schema[column].dataType, (DoubleType, FloatType)
    )
    return number(column) if is_floating_point else F.col(column)


def _get_type_slot(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    if isinstance(data_type, (DoubleType, FloatType)):
        return "real"
    return "moment" if isinstance(data_type, TimestampNTZType) else "text"


def value_counts(
    frame: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    name: str = "column_name",
) -> DataFrame:
    """Count occurrences of each distinct value across columns of mixed types in one shuffle.

    Returns ``by``, the column's ``name``, the count ``n`` and ``value``. To avoid formatting or rounding,
    ``value`` is a struct with one field (slot) per type. It is null for missing values.
    """
    if not columns:
        empty_df = frame.select(*by, F.lit(None).cast("string").alias("_none")).filter(
            F.lit(False)
        )
        return value_counts(empty_df, by, ["_none"], name)
    columns, column_index, indices_by_slot = (
        list(dict.fromkeys(columns)),
        F.col("_place"),
        defaultdict(list),
    )
    for index, column in enumerate(columns):
        indices_by_slot[_get_type_slot(frame.schema[column].dataType)].append(index)

    def select_slot_value(slot: str) -> Column:
        values = {
            index: nan_to_null(frame, columns[index]).cast(VALUE_COLUMN_TYPES[slot])
            for index in indices_by_slot[slot]
        }
        return F.coalesce(
            *(F.when(column_index == index, value) for index, value in values.items())
        ).alias(slot)

    def restore_nulls(slot: str) -> Column:
        value = (
            F.when(column_index.isin(indices_by_slot[slot]), F.col(slot))
            if slot in indices_by_slot
            else F.lit(None)
        )
        return value.cast(VALUE_COLUMN_TYPES[slot]).alias(slot)

    exploded_indices = F.explode(F.lit(list(range(len(columns)))))
    long_df = frame.withColumn("_place", exploded_indices).select(
        *by, column_index, *map(select_slot_value, indices_by_slot)
    )
    # Spark groups short, non-null keys much faster, so column names and nulls are restored after aggregation.
    has_value = reduce(
        or_, (F.col(slot).isNotNull() for slot in indices_by_slot)
    ).alias("_has_value")
    filled_slots = (
        F.coalesce(
            slot, F.lit(_SLOT_DEFAULTS[slot]).cast(VALUE_COLUMN_TYPES[slot])
        ).alias(slot)
        for slot in indices_by_slot
    )
    counts = long_df.groupBy(*by, column_index, has_value, *filled_slots).agg(
        F.count("*").alias("n")
    )
    value = F.when(
        F.col("_has_value"), F.struct(*map(restore_nulls, VALUE_COLUMN_TYPES))
    )
    return counts.select(
        *by, F.get(F.lit(columns), column_index).alias(name), value.alias("value"), "n"
    )
