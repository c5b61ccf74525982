"""Jensen-Shannon divergence (JSD) for categorical columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.operators.joins import join_lookup
from slicewise.operators.reshape import union_by_name, value_counts
from slicewise.sources.schemas import MONTH_COL
from slicewise.sources.storage import checkpoint

# Probability floor applied to each category in both distributions.
_MIN_PROBABILITY = 1e-8

_COMPARISON_KEYS = [MONTH_COL, "feature"]


def _count_frequency_pairs(
    reference_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the distinct values (``n_values``) with each ``(ref_n, cur_n)`` frequency pair, per month and feature.

    A frequency is null if the value is absent from that dataset. Values with the same frequencies contribute
    equally to the divergence, so even a column of unique IDs produces only a few rows.
    """
    current_counts = checkpoint(
        value_counts(current_df, [MONTH_COL], columns, "feature")
    )
    comparisons = current_counts.select(*_COMPARISON_KEYS).distinct()
    reference_counts = join_lookup(
        value_counts(reference_df, [], columns, "feature"), comparisons, ["feature"]
    )
    combined_counts = union_by_name(
        [
            reference_counts.withColumnRenamed("n", "ref_n"),
            current_counts.withColumnRenamed("n", "cur_n"),
        ]
    )
    count_aggs = [
        F.sum(F.when(F.col("value").isNotNull(), F.col(count_col))).alias(count_col)
        for count_col in ("ref_n", "cur_n")
    ]
    aligned_counts = combined_counts.groupBy(*_COMPARISON_KEYS, "value").agg(
        *count_aggs
    )
    return aligned_counts.groupBy(*_COMPARISON_KEYS, "ref_n", "cur_n").agg(
        F.count("value").alias("n_values")
    )


def _share(weight_col: str) -> Column:
    """Normalize weights to sum to 1 over all values within each month and feature."""
    return F.try_divide(
        weight_col,
        F.sum(F.col(weight_col) * F.col("n_values")).over(
            Window.partitionBy(*_COMPARISON_KEYS)
        ),
    )


def compute_js_divergence(
    reference_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return both datasets' distinct counts and ``jsd`` per month and column. ``jsd`` is null if neither has values."""
    p = F.col("p")
    q = F.col("q")
    n_values = F.col("n_values")

    def clipped_probability(count_col: str) -> Column:
        return F.when(
            n_values > 0, F.greatest(_share(count_col), F.lit(_MIN_PROBABILITY))
        )

    def count_distinct_values(count_col: str) -> Column:
        return F.sum(F.when(F.isnotnull(count_col), n_values).otherwise(0))

    mixture = (p + q) / 2
    return (
        _count_frequency_pairs(reference_df, current_df, columns)
        .withColumns(
            {"p": clipped_probability("ref_n"), "q": clipped_probability("cur_n")}
        )
        .withColumns({"p": _share("p"), "q": _share("q")})
        .groupBy(*_COMPARISON_KEYS)
        .agg(
            count_distinct_values("ref_n").alias("ref_unique"),
            count_distinct_values("cur_n").alias("cur_unique"),
            F.abs(
                F.sum(n_values * (p * F.log(p / mixture) + q * F.log(q / mixture))) / 2
            ).alias("jsd"),
        )
    )
