"""Per-slice feature cache, computed once and reused to train and evaluate multiple models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.operators.quantiles import finite_counts, medians_from_counts
from slicewise.operators.reshape import union_by_name
from slicewise.plans.tips.features import get_feature_names, tip_features
from slicewise.session import run_concurrently
from slicewise.sources import storage
from slicewise.sources.schemas import MONTH_COL
from slicewise.sources.slices import Slice, union_slices, get_slice_scans

# Keep files small enough that even a single-month scan is parallelized across all cores.
_ROWS_PER_FILE = 100_000


def _restrict_to_slice(data_slice: Slice, df: DataFrame) -> Slice:
    """Return a copy of the slice backed by its rows in ``df``, a DataFrame derived from the slice's scan."""
    if data_slice.table is None:
        return replace(data_slice, rows=df)
    return replace(
        data_slice, rows=df.filter(F.col(MONTH_COL) == data_slice.month), table=df
    )


class FeatureCache:
    """Materializes each slice's :func:`tip_features` and their value counts in shared scratch storage.

    Training windows overlap. Monthly value counts are additive, so each window's exact medians can be computed
    without rescanning the trips.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._features: dict[Slice, Slice] = {}
        self._counts: dict[Slice, Slice] = {}

    def add(self, slices: Sequence[Slice]) -> None:
        """Cache any slices that are not cached yet. Months from the same table share a scan."""
        slices_by_scan = defaultdict(list)
        for data_slice in dict.fromkeys(slices):
            if data_slice not in self._features:
                slices_by_scan[
                    data_slice if data_slice.table is None else data_slice.table
                ].append(data_slice)
        run_concurrently(
            self._spark,
            *(
                partial(self._store, slice_group)
                for slice_group in slices_by_scan.values()
            ),
        )

    def rows(self, slices: Sequence[Slice]) -> DataFrame:
        """Return the feature DataFrame for the union of the slices."""
        self.add(slices)
        cached_df = union_by_name(
            get_slice_scans([self._features[data_slice] for data_slice in slices])
        )
        return cached_df.select(tip_features(union_slices(slices)).columns)

    def medians(
        self, slices: Sequence[Slice], feature_cols: Sequence[str]
    ) -> dict[str, float]:
        """Return the exact medians of ``feature_cols`` over the union of the slices."""
        self.add(slices)
        return medians_from_counts(
            union_by_name(
                get_slice_scans([self._counts[data_slice] for data_slice in slices])
            ),
            feature_cols,
        )

    def _store(self, slices: Sequence[Slice]) -> None:
        cache_dir = storage.new_workspace_path(self._spark, "features")
        features_df = storage.written(
            tip_features(union_slices(slices)), f"{cache_dir}/rows", _ROWS_PER_FILE
        )
        group_cols = [] if slices[0].table is None else [MONTH_COL]
        counts_df = storage.written(
            finite_counts(features_df, group_cols, get_feature_names(features_df)),
            f"{cache_dir}/counts",
        )
        for data_slice in slices:
            self._counts[data_slice], self._features[data_slice] = _restrict_to_slice(
                data_slice, counts_df
            ), _restrict_to_slice(data_slice, features_df)
