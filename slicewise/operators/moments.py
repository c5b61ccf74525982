"""Single-pass means, variances and covariances for many columns.

With column aggregates, k columns would need k squared accumulators updated row by row. A few matrix
products per block do the same work, and the blocks of a partition are merged with the pairwise update of
Chan, Golub and LeVeque. Spark then combines the partial results for each pair of columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.operators.blocks import row_blocks


class Moments(NamedTuple):
    """Pairwise statistics: matrix entry ``[a, b]`` describes column a over the rows where a and b are finite.

    ``squares`` is the sum of a's squared deviations from its mean, and ``products`` is the sum of the
    cross-products of both columns' deviations.
    """

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def merged(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows."""
        n = self.n + other.n
        delta = other.mean - self.mean
        other_weight = other.n / np.maximum(n, 1)
        return Moments(
            n,
            np.where(self.n > 0, self.mean + delta * other_weight, other.mean),
            self.squares + other.squares + delta * delta * self.n * other_weight,
            self.products + other.products + delta * delta.T * self.n * other_weight,
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either column is constant over the shared rows."""
        has_variance = self.lowest < self.highest
        norms = np.sqrt(np.where(has_variance, self.squares, np.nan))
        return np.clip(self.products / (norms * norms.T), -1, 1)

    def scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each column's mean and unit-variance scale factor. The factor is 0 for a constant column."""
        has_variance = np.diag(self.lowest < self.highest)
        precision = np.divide(
            np.diag(self.n),
            np.diag(self.squares),
            out=np.zeros(len(has_variance)),
            where=has_variance,
        )
        return np.diag(self.mean), np.sqrt(precision)


def _block_moments(values: np.ndarray) -> Moments:
    finite_mask = np.isfinite(values)
    values = np.where(finite_mask, values, np.nan)
    # Centring on the median keeps the sums accurate despite outliers, and exactly 0 for a constant column.
    median = np.nan_to_num(
        np.take_along_axis(
            np.sort(values, axis=0), finite_mask.sum(axis=0)[None] // 2, axis=0
        )[0]
    )
    centred = np.where(finite_mask, values - median, 0.0)
    weights = finite_mask.astype(float)
    n, sums = weights.T @ weights, centred.T @ weights
    offset = sums / np.maximum(n, 1)
    is_complete = finite_mask.all(axis=1)
    incomplete_rows = values[~is_complete]
    incomplete_finite_mask = finite_mask[~is_complete]

    def compute_extrema(reducer: np.ufunc, initial: float) -> np.ndarray:
        incomplete_extrema = [
            reducer.reduce(incomplete_rows[mask], initial=initial)
            for mask in incomplete_finite_mask.T
        ]
        return reducer(
            reducer.reduce(values[is_complete], initial=initial)[:, None],
            np.column_stack(incomplete_extrema),
        )

    return Moments(
        n,
        median[:, None] + offset,
        (centred * centred).T @ weights - sums * offset,
        centred.T @ centred - sums * sums.T / np.maximum(n, 1),
        compute_extrema(np.fmin, np.inf),
        compute_extrema(np.fmax, -np.inf),
    )


def _empty_moments(n_columns: int) -> Moments:
    return _block_moments(np.full((1, n_columns), np.nan))


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial moments, one row per group and column pair with at least one complete observation."""
    moments_by_group = {}
    for block in row_blocks(batches):
        for group_id in np.unique(block["part"]).tolist():
            stats = _block_moments(block["values"][block["part"] == group_id])
            moments_by_group[group_id] = (
                moments_by_group[group_id].merged(stats)
                if group_id in moments_by_group
                else stats
            )
    for group_id, stats in moments_by_group.items():
        a, b = np.nonzero(stats.n)
        pair_stats = {name: matrix[a, b] for name, matrix in stats._asdict().items()}
        yield pa.record_batch(
            {
                "part": np.full(len(a), group_id),
                "a": a,
                "b": b,
                "other_mean": stats.mean[b, a],
                **pair_stats,
            }
        )


def moments_by_part(
    df: DataFrame, values: Sequence[Column | str], group_col: Column
) -> dict[int, Moments]:
    """Compute the moments of ``values`` for each of a few groups with integer IDs, such as folds."""
    input_df = df.select(
        F.array(*values).cast("array<double>").alias("values"),
        group_col.cast("bigint").alias("part"),
    )
    stats_ddl = ", ".join(f"{name} double" for name in ("other_mean", *Moments._fields))
    pair_window = Window.partitionBy("part", "a", "b")
    n = F.col("n")
    delta = F.col("mean") - F.col("centre")

    def pooled_mean(mean_col: str) -> Column:
        # Clamp to the range of the partition means so that the mean of a constant column stays exact.
        weighted_mean = F.sum(n * F.col(mean_col)).over(pair_window) / F.sum(n).over(
            pair_window
        )
        return F.least(
            F.greatest(weighted_mean, F.min(mean_col).over(pair_window)),
            F.max(mean_col).over(pair_window),
        )

    totals = (
        input_df.mapInArrow(
            _partition_moments, f"part bigint, a bigint, b bigint, {stats_ddl}"
        )
        .withColumns(
            {
                "centre": pooled_mean("mean"),
                "other_gap": F.col("other_mean") - pooled_mean("other_mean"),
            }
        )
        .groupBy("part", "a", "b")
        .agg(
            F.sum(n),
            F.max("centre"),
            F.sum(F.col("squares") + n * delta * delta),
            F.sum(F.col("products") + n * (delta * F.col("other_gap"))),
            F.min("lowest"),
            F.max("highest"),
        )
    )
    moments_by_group = defaultdict(lambda: _empty_moments(len(values)))
    for group_id, a, b, *entries in sorted(totals.collect()):
        for matrix, entry in zip(moments_by_group[group_id], entries):
            matrix[a, b] = entry
    return dict(moments_by_group)


def moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` over all rows."""
    return moments_by_part(df, columns, F.lit(0)).get(0) or _empty_moments(len(columns))
