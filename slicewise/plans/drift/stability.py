"""Population stability index (PSI) for numeric columns.

Each column has only a few bin edges, which are computed from the reference data and embedded in the query plan
as literals. Both datasets are then pre-aggregated to bin counts before the shuffle, in one pass over all columns.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.columns import is_true
from slicewise.functions.numbers import finite, numeric_array_literal
from slicewise.operators.quantiles import column_quantiles
from slicewise.sources.schemas import MONTH_COL

BINS = 10
MIN_VALUES = 50
DRIFT_THRESHOLD = 0.25

# Offset that separates duplicate bin edges, and the lower bound on a bin's probability.
_EDGE_EPSILON = 1e-9
_MIN_PROBABILITY = 1e-6

# Maps each column to its reference minimum followed by the inner bin edges; empty if the column has no values.
BinEdges = Mapping[str, Sequence[float]]


def compute_exact_edges(
    reference_df: DataFrame, columns: Sequence[str], bins: int = BINS
) -> BinEdges:
    """Compute equal-frequency bin edges for each column from interpolated quantiles."""
    quantiles = column_quantiles(
        reference_df, columns, [Fraction(i, bins) for i in range(bins)]
    )
    return {column: quantiles.get(column, []) for column in columns}


def compute_approximate_edges(
    reference_df: DataFrame,
    columns: Sequence[str],
    bins: int = BINS,
    accuracy: int = 4_000,
) -> BinEdges:
    """Compute bin edges from a quantile sketch, avoiding a sort. Relative rank error is at most ``1 / accuracy``."""
    probabilities = [i / bins for i in range(bins)]
    quantile_exprs = [
        F.percentile_approx(finite(column), probabilities, accuracy).alias(column)
        for column in columns
    ]
    return {
        column: edges or []
        for column, edges in reference_df.agg(*quantile_exprs).first().asDict().items()
    }


def _n_bins(edges: BinEdges) -> int:
    return max(1, *map(len, edges.values()))


def count_by_bin(
    df: DataFrame, edges: BinEdges, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, ``feature`` and ``bin_no`` in a batch or streaming DataFrame. Lower edges are inclusive.

    ``n`` and ``total`` are the count and sum of finite values. Other values get a null bin and count only in ``n_rows``.
    """
    bins, flat_edges = _n_bins(edges), []
    for column_edges in edges.values():
        adjusted_edges = list(
            accumulate(
                column_edges,
                lambda prev, edge: edge if edge > prev else prev + _EDGE_EPSILON,
            )
        )
        flat_edges += adjusted_edges + [sys.float_info.max] * (bins - len(column_edges))
    # Share one edge lookup expression across all columns; per-column expressions grow too large for codegen.
    edge_array = numeric_array_literal(flat_edges)
    value = F.col("value")
    offset = F.col("feature") * bins
    bin_no = sum(
        ((value >= edge_array[offset + i]).cast("int") for i in range(1, bins)),
        F.lit(0),
    )
    feature_values = F.array(*(F.col(name).try_cast("double") for name in edges))
    return (
        df.select(*group_cols, F.posexplode(feature_values).alias("feature", "value"))
        .withColumn("value", finite(value))
        .groupBy(*group_cols, "feature", bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count(value).alias("n"),
            F.sum(value).alias("total"),
        )
        .withColumn("feature", F.get(F.lit(list(edges)), "feature"))
    )


def _build_histograms(
    counts: DataFrame, group_cols: Sequence[str], prefix: str, bins: int
) -> DataFrame:
    n_values = F.sum("n")
    counts_by_bin = F.map_from_entries(
        F.collect_list(F.when(F.col("bin_no").isNotNull(), F.struct("bin_no", "n")))
    )
    probabilities = F.transform(
        F.sequence(F.lit(0), F.lit(bins - 1)),
        lambda bin_no: F.greatest(
            F.try_divide(counts_by_bin[bin_no], n_values), F.lit(_MIN_PROBABILITY)
        ),
    )
    return counts.groupBy(*group_cols, "feature").agg(
        n_values.alias(f"{prefix}_values"),
        F.try_divide(F.sum("total"), n_values).alias(f"{prefix}_mean"),
        probabilities.alias(f"{prefix}_shares"),
    )


def compute_psi_from_counts(
    reference_counts: DataFrame, current_counts: DataFrame, bins: int = BINS
) -> DataFrame:
    """Compute each month's PSI against the reference from :func:`count_by_bin` output."""

    def sum_array(values: Column | str) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def normalize(column: str) -> Column:
        return F.transform(column, lambda x: x / sum_array(column))

    psi_terms = F.zip_with(
        normalize("ref_shares"),
        normalize("cur_shares"),
        lambda p, q: (p - q) * F.log(p / q),
    )
    return (
        _build_histograms(current_counts, [MONTH_COL], "cur", bins)
        .join(_build_histograms(reference_counts, [], "ref", bins), "feature", "left")
        .fillna({"ref_values": 0})
        .withColumn(
            "psi",
            F.when(
                F.least("ref_values", "cur_values") >= MIN_VALUES, sum_array(psi_terms)
            ),
        )
        .withColumn("drifted", is_true(F.col("psi") > DRIFT_THRESHOLD))
        .select(
            MONTH_COL,
            "feature",
            "ref_values",
            "cur_values",
            "ref_mean",
            "cur_mean",
            "psi",
            "drifted",
        )
    )


def compute_psi(
    reference_df: DataFrame, current_df: DataFrame, edges: BinEdges
) -> DataFrame:
    """Return counts, means, ``psi`` and ``drifted`` for each month in ``current_df`` and each column in ``edges``.

    PSI is null when either dataset has too few values to populate the bins (fewer than ``MIN_VALUES``).
    """
    return compute_psi_from_counts(
        count_by_bin(reference_df, edges),
        count_by_bin(current_df, edges, [MONTH_COL]),
        _n_bins(edges),
    )


def with_bin_edges(psi_df: DataFrame, edges: BinEdges) -> DataFrame:
    """Add the inner bin ``edges`` used for each PSI value so that approximate results can be reproduced."""
    entries = [
        expr
        for name, column_edges in edges.items()
        for expr in (F.lit(name), numeric_array_literal(column_edges[1:]))
    ]
    edges_by_feature = F.create_map(*entries)
    return psi_df.withColumn(
        "edges", F.when(F.col("psi").isNotNull(), edges_by_feature[F.col("feature")])
    )
