"""Exact quantiles that scale to groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task. This module instead counts values
before the shuffle, computes cumulative counts across partitions, and interpolates each quantile from the
one or two values at its position.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slicewise.functions.columns import ColumnOrName, as_column
from slicewise.functions.numbers import (
    exact_fraction,
    finite,
    is_finite,
    integer_divide,
)
from slicewise.operators.joins import join_lookup
from slicewise.operators.ordering import with_running_totals
from slicewise.operators.partitions import added_counts, bounded_task_count
from slicewise.operators.reshape import unpivot_finite_values, fill_missing_labels
from slicewise.sources.storage import materialize

_PIECE_ROWS = 250_000


def value_distribution(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct ``value``, with its count ``n``, ``n_before`` and ``n_total``.

    Nulls also get a row, so that all-null groups are preserved, but are counted in ``n_null`` instead of ``n``.
    """
    counts = df.groupBy(*by, "value").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("n_null")
    )
    return with_running_totals(counts, by, ["value"], ["n"])


def quantile(probability: float | Fraction, value: ColumnOrName = "value") -> Column:
    """Aggregate a :func:`value_distribution` to the quantile interpolated at position ``probability * (n - 1)``.

    Positions use integer arithmetic, so rounding errors cannot shift a quantile to an adjacent value. ``value``
    may be any order-preserving expression, such as a clipped value.
    """
    return _interpolate_quantile(
        *exact_fraction(probability).as_integer_ratio(), as_column(value)
    )


def _interpolate_quantile(
    numerator: Column | int, denominator: Column | int, value: Column
) -> Column:
    n_before = F.col("n_before")
    scaled_position = (F.col("n_total") - 1) * numerator
    position = integer_divide(scaled_position, denominator)
    weight = F.max(scaled_position % denominator / denominator)
    lower = F.max(F.when(n_before <= position, value))
    upper = F.max(F.when(n_before <= position + 1, value))
    return F.when((weight == 0) | (lower == upper), lower).otherwise(
        lower + (upper - lower) * weight
    )


def mean(value: ColumnOrName = "value") -> Column:
    """Aggregate a :func:`value_distribution` to the count-weighted mean of ``value``."""
    return F.try_divide(F.sum(as_column(value) * F.col("n")), F.sum("n"))


def _counts_by_chunk(
    df: DataFrame, by: Sequence[str], values: Sequence[Column]
) -> DataFrame:
    """Count each ``value`` per group and ``feature`` (its index in ``values``), one chunk of rows at a time."""
    names = [f"_value_{index}" for index in range(len(values))]
    chunk_size = _PIECE_ROWS

    def count_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        for index, name in enumerate(names):
            counts = chunk.group_by([*by, name], use_threads=False).aggregate(
                [([], "count_all")]
            )
            feature = pa.repeat(pa.scalar(index, pa.int32()), len(counts))
            count_columns = {
                "feature": feature,
                "value": counts[name],
                "n": counts["count_all"],
            }
            yield from pa.table(
                {key: counts[key] for key in by} | count_columns
            ).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield from count_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield from count_chunk(pa.Table.from_batches(buffer))

    schema = StructType(
        [
            *df.select(*by).schema,
            *StructType.fromDDL("feature int, value double, n bigint"),
        ]
    )
    values_df = df.select(
        *by, *(value.alias(name) for value, name in zip(values, names))
    )
    return values_df.mapInArrow(count_partition, schema)


def _all_value_counts(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count values like :func:`finite_counts`, but include null, NaN and infinite values."""
    values = [F.col(column).try_cast("double") for column in columns]
    n_tasks = bounded_task_count(df.select(*dict.fromkeys([*by, *columns])))
    if values and n_tasks > df.sparkSession.sparkContext.defaultParallelism:
        # Counting in chunks bounds a large scan task's memory without shuffling its rows.
        counts = added_counts(_counts_by_chunk(df, by, values), n_tasks)
    else:
        long_df = df.select(
            *by,
            F.posexplode(F.array(*values).cast("array<double>")).alias(
                "feature", "value"
            ),
        )
        counts = long_df.groupBy(*long_df.columns).agg(F.count("*").alias("n"))
    return counts.withColumn(
        "feature", F.get(F.lit(list(columns)).cast("array<string>"), "feature")
    )


def finite_counts(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` of each finite ``value`` per group and column, with the column name in ``feature``."""
    return _all_value_counts(df, by, columns).filter(is_finite("value"))


def finite_counts_with_nulls(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count like :func:`finite_counts`, but keep non-finite values as nulls with count 0 to preserve every group."""
    finite_only = {
        "value": finite("value"),
        "n": F.when(is_finite("value"), F.col("n")).otherwise(0),
    }
    return _all_value_counts(df, by, list(dict.fromkeys(columns))).withColumns(
        finite_only
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float | Fraction]
) -> dict[str, list[float]]:
    """Return exact quantiles of each column's finite values, omitting columns that have none."""
    return _quantiles_from_counts(finite_counts(df, [], columns), probabilities)


def with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add per-group ``n_before`` and ``n_total`` to value counts, using tasks of bounded size."""
    if bounded_task_count(counts) > counts.sparkSession.sparkContext.defaultParallelism:
        # Materialize so that the task count scales with the distinct values rather than the source rows.
        counts = materialize(counts)
    return with_running_totals(counts, by, ["value"], ["n"], bounded_task_count(counts))


def _quantiles_from_counts(
    counts: DataFrame, probabilities: Sequence[float | Fraction]
) -> dict[str, list[float]]:
    fractions = [exact_fraction(probability) for probability in probabilities]
    denominator = math.lcm(*(fraction.denominator for fraction in fractions))
    numerators = F.lit([int(fraction * denominator) for fraction in fractions])

    def quantile_bucket(rank: Column) -> Column:
        return F.floor(F.try_divide(rank, "n_total") * denominator)

    # Only values within two ranks of a multiple of 1 / denominator can contribute to a quantile.
    is_near_boundary = quantile_bucket(
        F.col("n_before") + F.col("n") + 2
    ) > quantile_bucket(F.col("n_before") - 2)
    quantiles_df = (
        with_cumulative_counts(counts, ["feature"])
        .filter(is_near_boundary)
        .select("*", F.posexplode(numerators).alias("place", "numerator"))
        .groupBy("feature", "place")
        .agg(
            _interpolate_quantile(
                F.col("numerator"), denominator, F.col("value")
            ).alias("value")
        )
    )
    rows_by_column = groupby(
        sorted(quantiles_df.collect()), key=lambda row: row.feature
    )
    return {column: [row.value for row in rows] for column, rows in rows_by_column}


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact median for imputation, or 0 if it has no finite values."""
    return medians_from_counts(finite_counts(df, [], columns), columns)


def medians_from_counts(counts: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute :func:`column_medians` from a union of any number of :func:`finite_counts` results."""
    medians = _quantiles_from_counts(counts, [0.5])
    return {column: medians.get(column, [0.0])[0] for column in columns}


def describe(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Compute summary statistics of each column's finite values in one scan, with the column name in ``feature``.

    Returns ``n_values``, ``n_missing``, ``n_unique``, ``top_frac`` (relative frequency of the mode), ``mean_value``,
    ``std_value`` (sample standard deviation), ``min_value``, ``max_value`` and ``p<percentile>``.
    """
    counts = value_distribution(unpivot_finite_values(df, [], columns), ["feature"])
    is_constant = F.min("value") == F.max("value")
    means = counts.groupBy("feature").agg(
        F.when(is_constant, F.min("value")).otherwise(mean()).alias("mean_value")
    )
    sum_of_squares = F.sum(F.pow(F.col("value") - F.col("mean_value"), 2) * F.col("n"))
    summary_df = (
        join_lookup(counts, means, ["feature"])
        .groupBy("feature", "mean_value")
        .agg(
            F.sum("n").alias("n_values"),
            F.sum("n_null").alias("n_missing"),
            F.count("value").alias("n_unique"),
            F.try_divide(F.max("n"), F.sum("n")).alias("top_frac"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum("n") - 1)).alias("std_value"),
            F.min("value").alias("min_value"),
            *(
                quantile(Fraction(percentile, 100)).alias(f"p{percentile}")
                for percentile in percentiles
            ),
            F.max("value").alias("max_value"),
        )
    )
    return fill_missing_labels(
        summary_df, "feature", columns, ["n_values", "n_missing", "n_unique"]
    )
