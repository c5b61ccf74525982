"""Reporting and sampling queries over the labelled measurements in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.operators import sampling
from slicewise.operators.reshape import unpivot_finite_values, fill_missing_labels
from slicewise.plans.samples import exploration
from slicewise.sources.schemas import MEASUREMENT_COLUMNS, MONTH_COL, TRIP_ID_COL
from slicewise.sources.storage import new_workspace_path
from slicewise.sources.tables import read_table


def sample_column_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measurements for missing values, constant columns and extreme scales."""
    return exploration.profile_columns(
        read_table(spark, data_dir, "lab_samples"), MEASUREMENT_COLUMNS
    )


def sample_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score of every measurement in long format, with the sample's label."""
    scores = exploration.compute_zscores(
        read_table(spark, data_dir, "lab_samples"),
        ["sample_id", "y"],
        MEASUREMENT_COLUMNS,
    )
    return scores.select("sample_id", "feature", "y", "z")


def sample_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the measurement columns."""
    return exploration.compute_correlation_matrix(
        read_table(spark, data_dir, "lab_samples"), MEASUREMENT_COLUMNS
    )


def sample_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of all principal components and the loadings of the first two."""
    return exploration.PrincipalComponents.fit(
        read_table(spark, data_dir, "lab_samples"), MEASUREMENT_COLUMNS
    ).summary(spark)


def sample_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each complete sample onto the first two principal components, keeping its label."""
    samples = read_table(spark, data_dir, "lab_samples")
    components = exploration.PrincipalComponents.fit(samples, MEASUREMENT_COLUMNS)
    return components.with_scores(samples).select("sample_id", "y", "pc1", "pc2")


def stratified_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled samples to train, validation and test sets and to three folds, stratified by class."""
    labelled = (
        read_table(spark, data_dir, "lab_samples").select("sample_id", "y").dropna()
    )
    return sampling.stratified_split(labelled, "sample_id", "y")


def shard_to_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the samples for two epochs and shard them across two replicas in full batches of 64."""
    ids = read_table(spark, data_dir, "lab_samples").select("sample_id")
    assignments = sampling.assign_replica_batches(
        ids, "sample_id", replicas=2, batch_size=64, epochs=2
    )
    return assignments.select("epoch_no", "rank_no", "batch_no", "slot", "sample_id")


def draw_batches_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five global batches with replacement, with 128 samples for each of two workers."""
    samples = read_table(spark, data_dir, "lab_samples").select("sample_id", "y")
    return sampling.sample_with_replacement(
        samples, "sample_id", steps=5, workers=2, batch_size=128, seed=7
    )


def pick_exact_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 1% of each month's trips, for example for a manual audit."""
    trips = read_table(spark, data_dir, "taxi_trips").select(MONTH_COL, TRIP_ID_COL)
    sampled = sampling.sample_exact(
        trips, TRIP_ID_COL, sampling.make_fraction_quota(0.01), [MONTH_COL]
    )
    return sampled.select(MONTH_COL, "pick_no", "n_rows", TRIP_ID_COL)
