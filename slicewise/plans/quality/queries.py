"""Monthly integrity reports for the trip table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.operators.partitions import checkpoint_with_bounded_scans
from slicewise.plans.quality import checks, faults, gates
from slicewise.plans.quality.integrity import run_integrity_checks
from slicewise.sources.slices import split_trips_by_reference_month
from slicewise.sources.storage import new_workspace_path, write_and_read
from slicewise.sources.tables import read_table


def trip_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored columns and types with the expected schema."""
    return checks.check_schema(read_table(spark, data_dir, "taxi_trips"))


def trip_missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values per month and column."""
    return checkpoint_with_bounded_scans(
        checks.profile_missingness(read_table(spark, data_dir, "taxi_trips"))
    )


def trip_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate records per month."""
    return checkpoint_with_bounded_scans(
        checks.duplicate_rows(read_table(spark, data_dir, "taxi_trips"))
    )


def trip_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range distances, amounts and passenger counts."""
    return checkpoint_with_bounded_scans(
        checks.check_ranges(read_table(spark, data_dir, "taxi_trips"))
    )


def trip_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid flag and code values."""
    return checkpoint_with_bounded_scans(
        checks.check_domains(read_table(spark, data_dir, "taxi_trips"))
    )


def trip_datetime_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractions of negative, excessively long and missing durations per month."""
    return checks.check_datetimes(read_table(spark, data_dir, "taxi_trips"))


def trip_unknown_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickup and dropoff zone IDs that have no match in the lookup table."""
    trips = read_table(spark, data_dir, "taxi_trips")
    zones = read_table(spark, data_dir, "taxi_zones")
    return checkpoint_with_bounded_scans(checks.count_unknown_zones(trips, zones))


def trip_integrity_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks, write their results and return summary metrics per month."""
    trips = read_table(spark, data_dir, "taxi_trips")
    zones = read_table(spark, data_dir, "taxi_zones")
    return run_integrity_checks(trips, new_workspace_path(spark, "integrity"), zones)


def batch_hard_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each monthly batch and write one JSON decision record per month."""
    verdicts = gates.hard_gate(read_table(spark, data_dir, "taxi_trips"))
    return write_and_read(verdicts, new_workspace_path(spark, "gate-decisions"), "json")


def batch_soft_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missingness spikes and categories not seen in the reference month."""
    return gates.evaluate_soft_gate(*split_trips_by_reference_month(spark, data_dir))


def trip_corruption_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject faults into a copy of each month and count the corresponding violations before and after."""
    return faults.run_fault_injection(
        read_table(spark, data_dir, "taxi_trips"), new_workspace_path(spark, "drill")
    )
