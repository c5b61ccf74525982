"""Seeded sampling, shuffling and splitting with exact sizes.

All randomness comes from a hash of the row's unique ``key``, so the same seed gives the same result
regardless of row order, partitioning or storage layout.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.numbers import (
    integer_divide,
    floor_fraction_of,
    ceil_fraction_of,
)
from slicewise.functions.randomness import random_key, random_uniform
from slicewise.operators.joins import broadcast_if_small, group_key
from slicewise.operators.ordering import with_row_number, with_running_totals

# Hashes are counted in 2**8 equal-width buckets to identify candidate rows for the sample.
_HASH_BUCKET_BITS = 8
# Sampling with replacement uses at least 2**6 buckets per sample, so few rows share a bucket with a sampled row.
_BUCKETS_PER_SAMPLE_BITS = 6


def is_held_out(key: str, fraction: float, seed: int = 0) -> Column:
    """Flag approximately ``fraction`` of the rows. Avoids a shuffle when an exact size is not required."""
    return random_uniform(key, seed=seed) < fraction


def make_fraction_quota(fraction: float) -> Callable[[Column], Column]:
    """Return a sample size function: ``fraction`` of a group's row count, rounded down, with a minimum of 1."""
    return lambda n_rows: F.greatest(floor_fraction_of(n_rows, fraction), F.lit(1))


def sampling_hash(key: str, by: Sequence[str | Column], seed: int) -> Column:
    """Return a seeded hash of the row's group and key. Rows with the smallest hashes are sampled."""
    return random_key(*by, key, seed=seed)


def sample_exact(
    df: DataFrame,
    key: str,
    quota_fn: Callable[[Column], Column],
    by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Sample ``quota_fn(n_rows)`` rows from each group without replacement, adding ``pick_no`` and ``n_rows``.

    A histogram of the hashes gives each group's cutoff bucket, so only rows up to that bucket are shuffled.
    """
    hashed_df = df.withColumns(
        {"_draw": group_key(by), "_lot": sampling_hash(key, by, seed)}
    )
    hash_bucket = F.shiftright("_lot", 64 - _HASH_BUCKET_BITS)
    group_window = Window.partitionBy("_draw")
    cutoffs = (
        hashed_df.groupBy("_draw", *by, hash_bucket.alias("_range"))
        .agg(F.count("*").alias("_lots"))
        .withColumn("n_rows", F.sum("_lots").over(group_window))
        .withColumn(
            "_lots_before",
            F.sum("_lots").over(group_window.orderBy("_range")) - F.col("_lots"),
        )
        .filter(F.col("_lots_before") < quota_fn(F.col("n_rows")))
        .groupBy("_draw", "n_rows")
        .agg(F.max("_range").alias("_last_range"))
    )
    candidates = hashed_df.join(broadcast_if_small(cutoffs), "_draw").filter(
        hash_bucket <= F.col("_last_range")
    )
    ranked_df = with_row_number(
        candidates.drop("_draw", "_last_range"), by, ["_lot", key], "pick_no"
    )
    return ranked_df.filter(F.col("pick_no") <= quota_fn(F.col("n_rows"))).drop("_lot")


def flag_exact_samples(
    df: DataFrame,
    key: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add a flag per entry of ``fractions``, marking an independent sample of that fraction of each group.

    Each sample has at least one row per group. Only the keys are sampled; full rows are flagged by comparing
    their hash with the largest sampled hash, so they do not need to be shuffled.
    """
    keyed_df = df.withColumn("_pool", group_key(by))
    candidates = keyed_df.select(
        "_pool",
        key,
        F.explode(F.lit(list(fractions)).cast("array<string>")).alias("_flag"),
    )

    def get_quota(n_rows: Column) -> Column:
        quotas = [
            F.when(F.col("_flag") == flag, make_fraction_quota(fraction)(n_rows))
            for flag, fraction in fractions.items()
        ]
        return F.coalesce(*quotas, F.lit(0))

    hashes = {
        flag: sampling_hash(key, ["_pool", F.lit(flag)], seed) for flag in fractions
    }
    max_hashes = F.struct(
        *(
            F.max(F.when(F.col("_flag") == flag, hashes[flag])).alias(flag)
            for flag in fractions
        )
    )
    sampled_df = sample_exact(candidates, key, get_quota, ["_pool", "_flag"], seed)
    cutoffs = broadcast_if_small(
        sampled_df.groupBy("_pool").agg(max_hashes.alias("_last"))
    )
    flags = {flag: hashes[flag] <= F.col("_last")[flag] for flag in fractions}
    with_cutoffs_df = (
        keyed_df.join(cutoffs, "_pool")
        if by
        else keyed_df.withColumn("_last", cutoffs.select("_last").scalar())
    )
    return with_cutoffs_df.withColumns(flags).drop("_pool", "_last")


def shuffle_within_groups(
    df: DataFrame, key: str, by: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Randomly order each group, adding the 0-based position ``place`` and the group size ``n_rows``."""
    numbered_df = with_row_number(
        df.withColumn("_lot", sampling_hash(key, by, seed)),
        by,
        ["_lot", key],
        "place",
        "n_rows",
    )
    return numbered_df.withColumn("place", F.col("place") - 1).drop("_lot")


def stratified_split(
    df: DataFrame,
    key: str,
    label_col: str,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
    folds: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``subset`` (train, validation, test) and, outside the test set, a cross-validation ``fold_id``.

    Within each class, subset sizes are less than one row from their targets and fold sizes differ by at most one.
    """
    position = F.col("place")
    test_end = ceil_fraction_of("n_rows", test_fraction)
    validation_end = test_end + floor_fraction_of("n_rows", validation_fraction)
    subset = (
        F.when(position < test_end, "test")
        .when(position < validation_end, "validation")
        .otherwise("train")
    )
    fold = F.when(position >= test_end, (position - test_end) % folds).cast("int")
    return (
        shuffle_within_groups(df, key, [label_col], seed)
        .withColumns({"subset": subset, "fold_id": fold})
        .drop("place", "n_rows")
    )


def assign_replica_batches(
    df: DataFrame,
    key: str,
    replicas: int,
    batch_size: int,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Reshuffle the rows for each epoch and assign them to replicas in full, equal-sized batches.

    Adds ``epoch_no``, ``rank_no``, ``batch_no`` and ``slot``. Rows that cannot fill a final batch on every
    replica are dropped from that epoch, because a replica with an extra step would hang waiting for the others.
    """
    epochs_df = df.withColumn(
        "epoch_no", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    )
    global_batch_size = replicas * batch_size
    assignments = {
        "rank_no": (F.col("place") % replicas).cast("int"),
        "batch_no": integer_divide("place", global_batch_size),
        "slot": (integer_divide("place", replicas) % batch_size).cast("int"),
    }
    assigned_df = shuffle_within_groups(epochs_df, key, ["epoch_no"], seed).withColumns(
        assignments
    )
    return assigned_df.filter(
        F.col("batch_no") < integer_divide("n_rows", global_batch_size)
    ).drop("place", "n_rows")


def sample_with_replacement(
    df: DataFrame, key: str, steps: int, workers: int, batch_size: int, seed: int = 0
) -> DataFrame:
    """Sample a global batch per step, uniformly with replacement, and split it across workers.

    Adds ``step_no``, ``rank_no`` and ``slot``. Empty input gives no samples. Each sample is a random position in
    hash order. Row counts per hash bucket map positions to buckets, and only rows in those buckets are ranked.
    """
    n_samples = steps * workers * batch_size
    n_rows = max(df.count(), 1)
    bucket_bits = n_samples.bit_length() + _BUCKETS_PER_SAMPLE_BITS
    hashed_df = df.withColumn("_lot", sampling_hash(key, (), seed)).withColumn(
        "_range", F.shiftright("_lot", 64 - bucket_bits)
    )
    bucket_counts = with_running_totals(
        hashed_df.groupBy("_range").count(), [], ["_range"], ["count"]
    )

    # Bin the positions to turn the range join into an equi-join. Each bin is about the size of a hash bucket.
    start = F.col("count_before")
    position = F.col("_place")
    bin_size = (n_rows >> bucket_bits) + 1
    end = start + F.col("count") - 1
    binned_df = bucket_counts.withColumn(
        "_stretch",
        F.explode(
            F.sequence(integer_divide(start, bin_size), integer_divide(end, bin_size))
        ),
    )
    samples = broadcast_if_small(
        df.sparkSession.range(n_samples)
        .withColumn("_place", F.pmod(random_key("id", seed=seed), F.lit(n_rows)))
        .join(
            binned_df,
            (integer_divide(position, bin_size) == F.col("_stretch"))
            & position.between(start, end),
        )
        .select(
            integer_divide("id", workers * batch_size).cast("int").alias("step_no"),
            (integer_divide("id", batch_size) % workers).cast("int").alias("rank_no"),
            (F.col("id") % batch_size).cast("int").alias("slot"),
            "_range",
            (position - start + 1).alias("_place"),
        )
    )
    ranked_df = with_row_number(
        hashed_df.join(samples, "_range", "left_semi"),
        ["_range"],
        ["_lot", key],
        "_place",
    )
    return samples.join(ranked_df, ["_range", "_place"]).drop(
        "_range", "_place", "_lot"
    )
