"""Tests that retraining avoids reprocessing trips and is equivalent to training from scratch."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from slicewise.operators import partitions, quantiles
from slicewise.operators.reshape import union_by_name, value_counts
from slicewise.plans.tips.features import get_feature_names, tip_features
from slicewise.plans.tips.promotion import PromotionFlow
from slicewise.plans.tips.stored_features import FeatureCache
from slicewise.sources import storage
from slicewise.sources.slices import Slice, union_slices
from tests.helpers import (
    assert_rows_equal,
    with_read_counter,
    get_physical_plan,
    make_valid_slice,
    make_valid_trips,
)

MONTHS = ("2020-01", "2020-02", "2020-03")


def _make_monthly_slices(trips):
    return [
        Slice(
            month, month, "t.parquet", trips.where(F.col("file_month") == month), trips
        )
        for month in MONTHS
    ]


def test_retraining_does_not_rescan_trips(spark, tmp_path):
    def run_flow(batch_tip):
        months = (
            make_valid_trips(spark, 20, month, tip)
            for month, tip in zip(MONTHS, ["1", batch_tip, batch_tip])
        )
        trips, rows_read = with_read_counter(union_by_name(months).coalesce(1))
        reference, *batches = _make_monthly_slices(trips)
        decisions = PromotionFlow(reference, f"{tmp_path}/{batch_tip}").run(batches)
        return decisions.where("retrained").count(), rows_read.value

    (stable_retrains, stable_rows_read), (drifted_retrains, drifted_rows_read) = (
        run_flow("1"),
        run_flow("5"),
    )
    assert (stable_retrains, drifted_retrains) == (0, 2)
    assert drifted_rows_read == stable_rows_read


@pytest.mark.parametrize("share_a_table", [True, False])
def test_cached_features_and_medians_cover_only_the_requested_window(
    spark, share_a_table
):
    distances_sql = "array(NULL, double('NaN'), double('inf'), trip_id, trip_id * month(lpep_pickup_datetime))"
    trips = union_by_name(
        make_valid_trips(spark, 10 * index, month)
        for index, month in enumerate(MONTHS, start=1)
    )
    slices = _make_monthly_slices(
        trips.withColumn("trip_distance", F.expr(f"{distances_sql}[int(trip_id % 5)]"))
    )
    slices = (
        slices
        if share_a_table
        else [replace(month_slice, table=None) for month_slice in slices]
    )
    wider_slice = make_valid_slice(spark, 5, "2020-04")
    cache = FeatureCache(spark)
    window = [slices[0], slices[2]]
    cache.add(
        [
            *slices,
            replace(
                wider_slice, rows=wider_slice.rows.withColumn("airport_fee", F.lit(1.0))
            ),
        ]
    )

    expected = tip_features(union_slices(window))
    assert cache.rows(window).dtypes == expected.dtypes
    str_cols = [F.col(name).cast("string") for name in expected.columns]
    assert_rows_equal(
        cache.rows(window).select(str_cols),
        [tuple(row) for row in expected.select(str_cols).collect()],
    )
    features = expected.toPandas()[get_feature_names(expected)]
    assert (
        cache.medians(window, list(features))
        == features[features.abs() < float("inf")].median().to_dict()
    )


def test_value_counts_distinguishes_zero_and_empty_values_from_nulls(spark):
    epoch = datetime(1970, 1, 1)
    rows = [(0, 0.0, epoch, ""), (0, -0.0, epoch, ""), (None, float("nan"), None, None)]
    df = spark.createDataFrame(rows, "a int, b double, c timestamp_ntz, d string")
    zero_values = {
        "a": (0, None, None, None),
        "b": (None, 0.0, None, None),
        "c": (None, None, epoch, None),
    }
    zero_values["d"] = (None, None, None, "")
    expected = {
        *((name, value, 2) for name, value in zero_values.items()),
        *((name, None, 1) for name in zero_values),
    }
    assert set(value_counts(df, [], df.columns).collect()) == expected


def test_finite_counts_aggregates_large_input_before_shuffle(
    spark, tmp_path, monkeypatch
):
    edge_case_sql = (
        "array(0D, -0D, NULL, double('NaN'), double('inf'))[int(id % 5)] AS a"
    )
    df = spark.range(0, 25_000, 1, 1).selectExpr(
        "if(id % 2 = 0, 'x', NULL) AS g", edge_case_sql, "int(id / 20000) AS b"
    )
    df = storage.written(df, f"{tmp_path}/rows")
    monkeypatch.setattr(
        partitions,
        "_TASK_FILE_BYTES",
        storage.get_file_size(spark, df.inputFiles()[0]) // 4,
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(quantiles, "_PIECE_ROWS", 15_000)
    counts = quantiles.finite_counts(df, ["g"], ["a", "b"])
    assert get_physical_plan(counts).count("Exchange") == 1
    group_counts = [("a", 0.0, 5_000), ("b", 0.0, 10_000), ("b", 1.0, 2_500)]
    assert sorted(counts.collect(), key=str) == [
        (group, *count) for group in ("x", None) for count in group_counts
    ]
