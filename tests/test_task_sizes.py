"""Tests that stages that buffer rows in memory scale their task count with input size."""

from contextlib import ExitStack

import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F
from slicewise.operators import partitions, quantiles
from slicewise.plans.quality import checks, queries
from slicewise.plans.quality.integrity import run_integrity_checks
from slicewise.sources import storage
from slicewise.sources.schemas import TRIP_COLUMNS
from tests.helpers import assert_rows_equal, get_physical_plan, make_valid_trips

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def trips(spark, tmp_path, monkeypatch):
    """One file of 4,000 distinct trips, with the per-task byte limit lowered so that it needs 20 tasks."""
    trips_df = storage.written(
        make_valid_trips(spark, 4_000).coalesce(1), f"{tmp_path}/trips"
    )
    monkeypatch.setattr(
        partitions,
        "_TASK_FILE_BYTES",
        storage.get_file_size(spark, trips_df.inputFiles()[0]) // 20,
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    return trips_df


def _get_max_partition_rows(df):
    return max(
        n_rows for _, n_rows in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.fixture
def distinct_trips(trips):
    """The ``trips`` fixture with a unique dropoff time and distance for each row."""
    dropoff = F.expr(
        "lpep_dropoff_datetime + make_dt_interval(0, 0, 0, trip_id / 1000)"
    )
    return trips.withColumns(
        {"lpep_dropoff_datetime": dropoff, "trip_distance": F.col("trip_id") / 8}
    )


def test_records_are_counted_only_in_bounded_tasks(trips):
    counts = checks.count_distinct_records(trips)
    _, pre_shuffle_plan = get_physical_plan(counts).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert _get_max_partition_rows(counts) < 300
    df = trips.withColumn(
        "extra", F.expr("array(0D, -0D, NULL, double('NaN'))[int(trip_id % 4)]")
    )
    assert_rows_equal(
        checks.count_distinct_records(df, ["extra"]),
        [("2020-01", 0.0, 2_000), ("2020-01", None, 2_000)],
    )


def test_integrity_checks_count_values_in_bounded_tasks(trips, tmp_path, monkeypatch):
    original_value_counts = checks.value_counts
    partition_sizes = []

    def spy_value_counts(df, *args):
        partition_sizes.append(_get_max_partition_rows(df))
        return original_value_counts(df, *args)

    monkeypatch.setattr(checks, "value_counts", spy_value_counts)
    metrics = run_integrity_checks(trips, f"{tmp_path}/checks")
    assert_rows_equal(
        metrics.filter("metric = 'duplicate_rows'"),
        [("2020-01", "duplicate_rows", 0.0)],
    )
    assert max(partition_sizes) < 300


def test_single_month_is_checked_in_bounded_tasks(trips):
    month_df = trips.filter("file_month = '2020-01'")
    assert _get_max_partition_rows(checks.count_distinct_records(month_df)) < 300
    assert _get_max_partition_rows(partitions.repartition_by_size(month_df)) < 300


def test_value_counts_are_aggregated_in_bounded_tasks(distinct_trips):
    df = distinct_trips.withColumn(
        "extra", F.expr("array(0D, -0D, NULL, double('NaN'))[int(trip_id % 4)]")
    )
    counts = checks.count_column_values(df, ["lpep_dropoff_datetime", "extra"])
    assert get_physical_plan(counts).count("Exchange") <= 2
    assert _get_max_partition_rows(counts) < 300
    histogram = counts.groupBy("column_name", "n", F.col("value").isNull()).count()
    expected = [
        ("lpep_dropoff_datetime", 1, False, 4_000),
        ("extra", 2_000, False, 1),
        ("extra", 2_000, True, 1),
    ]
    assert_rows_equal(histogram, expected)


@pytest.fixture(
    params=[{"maxRecordsPerFile": 100}, {"parquet.block.size": 1}],
    ids=["files", "row_groups"],
)
def finely_stored_trips(request, spark, tmp_path, monkeypatch):
    """2,000 trips stored twice, in 100-row files or row groups that each fit in one task.

    A fifth of the trips have a null month and share one dropoff time.
    """
    edge_case_columns = {
        "file_month": F.expr("if(trip_id % 5 = 0, NULL, file_month)"),
        "lpep_dropoff_datetime": F.expr(
            "timestampadd(MINUTE, if(trip_id % 5 = 0, 0, trip_id), TIMESTAMP_NTZ '2020')"
        ),
        "store_and_fwd_flag": F.expr("array('N', 'n', '', NULL)[int(trip_id % 4)]"),
        "extra": F.expr("array(0D, -0D, NULL, double('NaN'))[int(trip_id % 4)]"),
    }
    trips_df = make_valid_trips(spark, 2_000).withColumns(edge_case_columns)
    trips_df.union(trips_df).coalesce(1).write.options(**request.param).parquet(
        f"{tmp_path}/trips"
    )
    monkeypatch.setattr(partitions, "_TASK_FILE_BYTES", 12_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    # By default, AQE coalesces partitions smaller than 1 MB, which is far above the per-task limit used here.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session.read.parquet(f"{tmp_path}/trips")


def test_splittable_input_is_partially_aggregated_before_shuffle(finely_stored_trips):
    columns = ["lpep_dropoff_datetime", "store_and_fwd_flag", "extra"]
    _, pre_shuffle_plan = get_physical_plan(
        checks.count_column_values(finely_stored_trips, columns)
    ).split("Exchange")
    assert "partial_count" in pre_shuffle_plan
    assert_rows_equal(
        partitions.checkpoint_with_bounded_scans(
            checks.profile_missingness(finely_stored_trips, columns)
        ),
        [
            ("2020-01", "extra", 1_600, 0.5, 2, 1),
            ("2020-01", "store_and_fwd_flag", 800, 0.25, 4, 2),
            ("2020-01", "lpep_dropoff_datetime", 0, 0.0, 1_600, 3),
            (None, "extra", 400, 0.5, 2, 1),
            (None, "store_and_fwd_flag", 200, 0.25, 4, 2),
            (None, "lpep_dropoff_datetime", 0, 0.0, 1, 3),
        ],
    )
    assert partitions.checkpoint_with_bounded_scans(
        checks.profile_missingness(finely_stored_trips.filter("trip_id < 0"))
    ).isEmpty()


def test_splittable_input_is_read_and_aggregated_in_bounded_tasks(finely_stored_trips):
    conf = finely_stored_trips.sparkSession.conf
    conf_keys = [
        MAX_PARTITION_BYTES_KEY,
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    original_values = list(map(conf.get, conf_keys))
    assert (
        _get_max_partition_rows(
            partitions.checkpoint_with_bounded_scans(finely_stored_trips)
        )
        <= 500
    )
    counts = partitions.checkpoint_with_bounded_scans(
        checks.count_column_values(finely_stored_trips, ["trip_id", *TRIP_COLUMNS])
    )
    assert _get_max_partition_rows(counts) < counts.count() / 10
    assert list(map(conf.get, conf_keys)) == original_values


def test_large_unsplittable_files_are_repartitioned(spark, trips, tmp_path):
    trips.write.csv(f"{tmp_path}/packed", compression="gzip")
    assert (
        _get_max_partition_rows(
            partitions.repartition_by_size(spark.read.csv(f"{tmp_path}/packed"))
        )
        < 1_000
    )


def test_median_inputs_are_counted_in_bounded_tasks(distinct_trips):
    extra = F.expr(
        "array(0D, -0D, NULL, double('NaN'), double('inf'))[int(trip_id % 5)]"
    )
    counts = quantiles.finite_counts(
        distinct_trips.withColumn("extra", extra), [], ["trip_distance", "extra"]
    )
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(counts)
    assert _get_max_partition_rows(counts) < 300
    assert_rows_equal(
        counts.groupBy("feature", "n").count(),
        [("trip_distance", 1, 4_000), ("extra", 1_600, 1)],
    )


def test_median_inputs_are_ranked_in_bounded_tasks(distinct_trips, monkeypatch):
    original_with_running_totals = quantiles.with_running_totals
    partition_sizes = []

    def spy_with_running_totals(*args):
        ranked_df = storage.checkpoint(original_with_running_totals(*args))
        partition_sizes.append(_get_max_partition_rows(ranked_df))
        return ranked_df

    monkeypatch.setattr(quantiles, "with_running_totals", spy_with_running_totals)
    medians = quantiles.column_medians(distinct_trips, ["trip_distance", "fare_amount"])
    assert medians == {"trip_distance": 1_999.5 / 8, "fare_amount": 20.0}
    assert max(partition_sizes) < 1_500


@pytest.fixture
def count_sizes(monkeypatch):
    """Record the row count of the largest output partition for each ``added_counts`` call."""
    original_added_counts = partitions.added_counts
    partition_sizes = []

    def spy_added_counts(*args):
        counts = original_added_counts(*args)
        partition_sizes.append(_get_max_partition_rows(counts))
        return counts

    for module in (partitions, quantiles):
        monkeypatch.setattr(module, "added_counts", spy_added_counts)
    return partition_sizes


class _MaxAccumulatorParam(AccumulatorParam):
    zero, addInPlace = staticmethod(int), staticmethod(max)


@pytest.fixture
def scanned_trips(spark, tmp_path):
    """1,600 trips in 32 files with a 4 MB open cost each, and an accumulator of the maximum rows read by any task."""
    session = spark.newSession()
    max_task_rows = spark.sparkContext.accumulator(0, _MaxAccumulatorParam())
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    trips_df = storage.written(
        make_valid_trips(session, 1_600), f"{tmp_path}/trips", file_rows=50
    )

    def track_task_rows(batches):
        n_rows = 0
        for batch in batches:
            n_rows += len(batch)
            yield batch
        max_task_rows.add(n_rows)

    return trips_df.mapInArrow(track_task_rows, trips_df.schema), max_task_rows


def test_integrity_checks_read_in_bounded_tasks(scanned_trips, tmp_path):
    trips, max_task_rows = scanned_trips
    metrics = run_integrity_checks(trips, f"{tmp_path}/checks")
    assert_rows_equal(
        metrics.filter("metric = 'duplicate_rows'"),
        [("2020-01", "duplicate_rows", 0.0)],
    )
    assert max_task_rows.value == 200


@pytest.mark.parametrize(
    "report", [queries.trip_duplicate_rows, queries.trip_missingness_profile]
)
def test_individual_checks_read_in_bounded_tasks(scanned_trips, monkeypatch, report):
    trips, max_task_rows = scanned_trips
    monkeypatch.setattr(queries, "read_table", lambda *_: trips)
    assert {row.file_month for row in report(trips.sparkSession, "data").collect()} == {
        "2020-01"
    }
    assert max_task_rows.value == 200


@pytest.mark.parametrize(("own", "bounded"), [("1g", str(16 << 20)), ("1m", "1m")])
def test_bounded_scans_restores_config_after_last_context_exits_even_on_error(
    spark, own, bounded
):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, own)
    with pytest.raises(ZeroDivisionError), ExitStack() as outer_stack:
        outer_stack.enter_context(partitions.bounded_scans(session))
        with partitions.bounded_scans(session):
            outer_stack.close()
            assert session.conf.get(MAX_PARTITION_BYTES_KEY) == bounded
            raise ZeroDivisionError
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == own
