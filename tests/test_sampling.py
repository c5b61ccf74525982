"""Tests that samples have exact sizes, are pseudorandom, and depend only on the input rows and the seed."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from slicewise.operators import sampling
from slicewise.plans.samples import queries
from tests.helpers import assert_rows_equal, read_arrow_table


@pytest.fixture
def rows(spark):
    label = (
        F.when(F.col("id") < 3, 2)
        .when(F.col("id") % 3 == 0, 1)
        .when(F.col("id") % 50 > 0, 0)
    )
    return spark.range(1_000).select(
        (F.col("id") * F.col("id")).alias("key"), label.alias("label")
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.sample_exact(
            df, "key", sampling.make_fraction_quota(0.1), ["label"], seed
        ),
        lambda df, seed: sampling.stratified_split(df, "key", "label", seed=seed),
        lambda df, seed: sampling.assign_replica_batches(df, "key", 3, 7, 2, seed),
        lambda df, seed: sampling.sample_with_replacement(df, "key", 2, 2, 50, seed),
    ],
)
def test_sampling_depends_on_seed_not_partitioning(rows, draw):
    baseline = draw(rows, 0).collect()
    assert_rows_equal(
        draw(rows.repartition(5).sortWithinPartitions(F.desc("key")), 0), baseline
    )
    assert set(draw(rows, 1).collect()) != set(baseline)


def test_sample_exact_selects_smallest_hashes_per_group(rows):
    hashed_rows = rows.select(
        "label", sampling.sampling_hash("key", ["label"], 0), "key"
    ).collect()
    expected = []
    for label, n_rows in Counter(row.label for row in hashed_rows).items():
        selected = sorted(row[1:] for row in hashed_rows if row.label == label)[
            : max(1, n_rows // 10)
        ]
        expected += [
            (key, label, n_rows, rank)
            for rank, (_, key) in enumerate(selected, start=1)
        ]
    assert_rows_equal(
        sampling.sample_exact(
            rows, "key", sampling.make_fraction_quota(0.1), ["label"]
        ),
        expected,
    )


def test_sample_flags_have_exact_fractions_and_are_independent(rows):
    flagged = sampling.flag_exact_samples(
        rows, "key", {"a": 0.5, "b": 0.5, "c": 0.0001}
    ).toPandas()
    assert (len(flagged), *flagged[["a", "b", "c"]].sum()) == (1_000, 500, 500, 1)
    assert 200 < (flagged.a & flagged.b).sum() < 300


def test_samples_one_percent_of_trips_per_month(spark, any_dir):
    sampled = queries.pick_exact_fraction(spark, any_dir).toPandas()
    trips = read_arrow_table(any_dir, "taxi_trips").to_pandas()
    assert sampled.trip_id.is_unique
    assert len(sampled.merge(trips)) == len(sampled)
    for month, n_rows in trips.file_month.value_counts().items():
        assert sorted(sampled[sampled.file_month == month].pick_no) == list(
            range(1, max(1, n_rows // 100) + 1)
        )


def test_stratified_split_preserves_class_proportions(spark, any_dir):
    split = queries.stratified_split_folds(spark, any_dir).toPandas()
    assert (
        split.sample_id.nunique()
        == len(split)
        == len(read_arrow_table(any_dir, "lab_samples")["y"].drop_null())
    )
    assert (split.fold_id.isna() == (split.subset == "test")).all()
    for _, class_rows in split.groupby("y"):
        subset_sizes = class_rows.subset.value_counts()
        fold_sizes = class_rows.fold_id.value_counts()
        assert abs(subset_sizes["test"] - len(class_rows) / 5) < 1
        assert abs(subset_sizes["validation"] - len(class_rows) / 5) < 1
        assert sorted(fold_sizes.index) == [0, 1, 2]
        assert fold_sizes.max() - fold_sizes.min() <= 1


def test_replicas_get_equal_full_batches_reshuffled_each_epoch(spark, awkward_dir):
    batches = (
        queries.shard_to_replicas(spark, awkward_dir)
        .toPandas()
        .sort_values(["rank_no", "batch_no", "slot"])
    )
    assert (
        batches.groupby(["epoch_no", "rank_no", "batch_no"]).slot.apply(list).tolist()
        == [list(range(64))] * 8
    )
    first_epoch_ids, second_epoch_ids = (
        epoch.sample_id.tolist() for _, epoch in batches.groupby("epoch_no")
    )
    assert len(set(first_epoch_ids)) == len(set(second_epoch_ids)) == 256
    assert first_epoch_ids != second_epoch_ids


def test_sampling_with_replacement_is_uniform_over_sparse_keys(
    spark, rows, awkward_dir
):
    counts = Counter(
        row.key
        for row in sampling.sample_with_replacement(
            rows.limit(4), "key", 5, 2, 200
        ).collect()
    )
    assert sorted(counts) == [0, 1, 4, 9]
    assert all(420 < count < 580 for count in counts.values())
    assert (
        sampling.sample_with_replacement(rows.limit(0), "key", 5, 2, 200).count() == 0
    )
    assert (
        queries.draw_batches_with_replacement(spark, awkward_dir)
        .drop("sample_id", "y")
        .distinct()
        .count()
        == 1_280
    )
