"""Tests for generic operators against reference implementations, using data with skewed keys, nulls and duplicates."""

from fractions import Fraction
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slicewise.operators import joins, ordering, partitions, quantiles, reshape
from slicewise.operators.moments import moments
from slicewise.sources.storage import cached
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal, get_physical_plan


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 7 > 0, (F.col("id") % 50).cast("string")
    )
    return spark.range(900, numPartitions=5).select(
        "id", key.alias("key"), (F.hash("id") % 20).alias("amount")
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_and_running_totals_match_window_functions(skewed, by):
    order = [F.desc("amount"), "id"]
    window = Window.partitionBy(*by)
    numbered = skewed.select(
        "*", F.row_number().over(window.orderBy(*order)), F.count("*").over(window)
    )
    assert_rows_equal(
        ordering.with_row_number(skewed, by, order, group_size="size"),
        numbered.collect(),
    )
    total = F.sum("amount")
    totals = skewed.select(
        "*", total.over(window.orderBy(*order)) - F.col("amount"), total.over(window)
    )
    assert_rows_equal(
        ordering.with_running_totals(skewed, by, order, ["amount"]), totals.collect()
    )


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates = spark.range(4_000, numPartitions=8).select(
        (F.col("id") * 0).alias("x")
    )
    numbered = ordering.with_row_number(duplicates, [], ["x"])
    assert (
        max(row.n_rows for row in partitions.partition_profile(numbered).collect())
        <= 1_000
    )
    assert_rows_equal(numbered, [(0, position) for position in range(1, 4_001)])


def test_join_lookup_uses_skew_join_even_when_grouping_by_join_key(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    df = session.range(20_000, numPartitions=4).withColumn(
        "key", F.when(F.col("id") < 50, F.col("id")).otherwise(0)
    )
    lookup = session.range(50).select(
        F.col("id").alias("key"), F.hash("id").alias("weight")
    )
    totals = (
        joins.join_lookup(df, lookup, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("weight")))
    )
    assert len(totals.collect()) == 50
    assert "skew=true" in get_physical_plan(totals)


def test_with_lag_handles_null_group_keys(skewed):
    numbered = ordering.with_row_number(skewed, ["key"], ["id"])
    expected = numbered.withColumn(
        "last", F.lag("amount").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows_equal(
        ordering.with_lag(numbered, ["key"], "position", {"last": "amount"}),
        expected.collect(),
    )


def test_forward_fill_crosses_all_null_blocks(spark):
    values = [None, "a", None, None, None, None, None, "b", None]
    rows = [(1, index // 2, index, value) for index, value in enumerate(values)]
    df = create_df_from_rows(spark, rows, "k int, b int, t int, v string")
    filled = ordering.forward_fill(df, ["k"], "b", "t", "v").orderBy("t")
    assert [row.v for row in filled.collect()] == [None, *"aaaaaabb"]


def test_rank_limit_is_applied_before_the_shuffle(skewed):
    assert (
        "Partial"
        in get_physical_plan(ordering.top_n_per_key(skewed, ["key"], ["id"], 2)).split(
            "Exchange"
        )[-1]
    )


def test_quantiles_match_numpy(spark):
    values = np.random.default_rng(0).normal(size=500).round(1).tolist() + [0.0] * 300
    rows = [(value, 7.0, None) for value in values] + [
        (nan, None, nan),
        (inf, None, None),
        (None, None, None),
    ]
    probs = [0, 0.1, Fraction(1, 3), 0.5, 0.995, 1]
    actual = quantiles.column_quantiles(
        create_df_from_rows(spark, rows, "a double, b double, c double"), "abc", probs
    )
    assert actual == {
        "a": pytest.approx(np.quantile(values, list(map(float, probs)))),
        "b": [7.0] * 6,
    }


def test_moments_are_robust_to_missing_values_offsets_and_partitioning(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(400, 3)) @ rng.normal(size=(3, 3))
    values[rng.random(values.shape) < 0.2] = nan
    df = create_df_from_rows(
        spark, (values + [1e7, 0, -5]).tolist(), "a double, b double, c double"
    )
    for n_partitions in (1, 7):
        actual = moments(df.repartition(n_partitions), "abc")
        np.testing.assert_allclose(
            actual.correlation(), pd.DataFrame(values).corr(), atol=1e-8
        )


def test_broadcast_if_small_respects_row_limit(spark):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert has_broadcast_hint(joins.broadcast_if_small(spark.range(10), row_limit=10))
    assert not has_broadcast_hint(
        joins.broadcast_if_small(spark.range(11), row_limit=10)
    )


def test_small_scan_is_rebalanced_only_if_skewed(spark):
    cores = spark.sparkContext.defaultParallelism
    scan = spark.range(4_000 * cores, numPartitions=4 * cores)
    assert partitions.rebalance_small_scan(scan) is scan
    assert (
        partitions.partition_profile(
            partitions.rebalance_small_scan(scan.where("id < 1000"))
        ).count()
        == cores
    )


def test_estimated_task_count_scales_with_input_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    counts = [
        partitions.estimate_task_count(session.range(n_rows))
        for n_rows in (10, 2**31, 2**60)
    ]
    assert counts == [spark.sparkContext.defaultParallelism, 1_024, 5_000]


def test_scan_of_few_files_is_repartitioned_only_if_small(spark, tmp_path, monkeypatch):
    spark.range(100, numPartitions=1).write.parquet(f"{tmp_path}/one file")
    scan = spark.read.parquet(f"{tmp_path}/one file")
    assert (
        partitions.repartition_small_files(scan).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(partitions, "_SMALL_INPUT_BYTES", 10)
    assert partitions.repartition_small_files(scan) is scan


def test_differing_rows_counts_duplicates(spark):
    left, right = (
        create_df_from_rows(spark, rows, "x int")
        for rows in ([(1,), (1,), (None,)], [(1,), (None,), (2,)])
    )
    assert_rows_equal(joins.differing_rows(left, right), [(1, 1), (2, -1)])


def test_value_counts_preserves_bigint_precision(spark):
    df = create_df_from_rows(
        spark,
        [(2**60, 0.0), (2**60 + 1, -0.0), (None, nan), (None, None)],
        "a bigint, b double",
    )
    counts = reshape.value_counts(df, [], ["a", "b"]).select(
        "column_name", F.col("value").isNull(), "n"
    )
    assert_rows_equal(
        counts,
        [
            ("a", False, 1),
            ("a", False, 1),
            ("a", True, 2),
            ("b", False, 2),
            ("b", True, 2),
        ],
    )
