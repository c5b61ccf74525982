"""Tests for integrity checks, data quality gates and fault injection."""

import pytest
from pyspark.sql import functions as F

from slicewise.plans.quality import checks, faults, gates, queries, sql
from slicewise.plans.quality.integrity import run_integrity_checks
from slicewise.sources.schemas import DROPOFF_COL, MONTH_COL, PICKUP_COL, TRIP_COLUMNS
from slicewise.sources.storage import materialize
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    with_read_counter,
    parametrize_reports,
    read_json_lines,
    make_valid_trips,
)


@parametrize_reports(
    (queries.trip_schema_check, sql.SCHEMA_CHECK),
    (queries.trip_missingness_profile, sql.MISSINGNESS_PROFILE),
    (queries.trip_duplicate_rows, sql.DUPLICATE_ROWS),
    (queries.trip_range_checks, sql.RANGE_CHECKS),
    (queries.trip_domain_checks, sql.DOMAIN_CHECKS),
    (queries.trip_datetime_checks, sql.DATETIME_CHECKS),
    (queries.trip_unknown_zones, sql.UNKNOWN_ZONES),
    (queries.trip_integrity_scoreboard, sql.INTEGRITY_METRICS),
    (queries.batch_hard_gate, sql.HARD_GATE),
    (queries.batch_soft_gate, sql.SOFT_GATE),
)
def test_report_matches_reference_sql(spark, any_dir, report, statement):
    assert_matches_sql(report(spark, any_dir), any_dir, statement)


def test_check_schema_accepts_custom_expected_schema(spark):
    df = spark.sql("SELECT 1 AS a, 'x' AS b, true AS c, 2 AS extra")
    assert_rows_equal(
        checks.check_schema(
            df, {"a": "double", "b": "int", "c": "boolean", "gone": "string"}
        ),
        [
            ("a", "present", "double", "int", True, False),
            ("b", "present", "int", "string", False, False),
            ("c", "present", "boolean", "boolean", True, True),
            ("gone", "missing", "string", None, None, None),
            ("extra", "extra", None, "int", None, None),
        ],
    )


def test_checks_skip_missing_columns_and_write_result_tables(spark, tmp_path):
    trips = make_valid_trips(spark, 10).drop("fare_amount", "payment_type", DROPOFF_COL)
    metrics = {
        row.metric: row.metric_value
        for row in run_integrity_checks(trips, str(tmp_path)).collect()
    }
    assert metrics["schema_missing_cols"] == 3
    assert metrics["range_any_bad_cols"] == 0
    assert "duration_neg_frac" not in metrics
    assert "pulocationid_unknown_frac" not in metrics
    assert (
        len(read_json_lines(tmp_path / "ranges")),
        len(read_json_lines(tmp_path / "domains")),
    ) == (5, 3)


@pytest.mark.parametrize(("broken", "verdict"), [(3, gates.ACCEPT), (4, gates.REJECT)])
def test_hard_gate_accepts_at_most_one_percent_invalid_rows(spark, broken, verdict):
    trips = make_valid_trips(spark, 300).withColumn(
        "trip_distance", F.col("trip_id") - float(broken)
    )
    assert gates.hard_gate(trips).first().verdict == verdict


def test_hard_gate_reports_missing_column(spark):
    decision = gates.hard_gate(
        make_valid_trips(spark, 10).drop("trip_distance")
    ).first()
    assert (decision.verdict, decision.reasons) == (
        gates.REJECT,
        ["missing_column:trip_distance"],
    )


@pytest.mark.parametrize(("gaps", "spike"), [(20, False), (21, True)])
def test_missingness_spike_is_flagged_only_above_tolerance(spark, gaps, spike):
    def with_nulls(null_count):
        return make_valid_trips(spark, 100).withColumn(
            "extra", F.when(F.col("trip_id") >= null_count, 1.0)
        )

    assert (
        gates.detect_missingness_spikes(with_nulls(15), with_nulls(gaps), ["extra"])
        .first()
        .missing_spike
        is spike
    )


def test_soft_gate_returns_no_rows_for_empty_reference(spark):
    assert (
        gates.evaluate_soft_gate(
            make_valid_trips(spark, 0), make_valid_trips(spark, 5)
        ).count()
        == 0
    )


def test_injected_faults_are_reported_and_detected_by_integrity_checks(spark, tmp_path):
    trips = make_valid_trips(spark, 2_000).union(make_valid_trips(spark, 3, "2020-02"))
    fault_report = (
        faults.run_fault_injection(trips, str(tmp_path))
        .toPandas()
        .set_index(["file_month", "fault"])
    )
    large_month = fault_report.loc["2020-01"]
    small_month = fault_report.loc["2020-02"]
    assert sorted(large_month.rows_picked) == [10, 20, 20, 40, 40, 40, 40]
    assert set(small_month.rows_picked) == {1}
    assert (fault_report.found_before == 0).all()
    assert (fault_report.found_after <= fault_report.rows_picked).all()
    unmasked_faults = large_month.drop(["null_trip_distance", "null_payment_type"])
    assert (unmasked_faults.found_after == unmasked_faults.rows_picked).all()
    counts = {
        (row["file_month"], row["column_name"]): row["bad_count"]
        for row in read_json_lines(tmp_path / "domains")
    }
    assert counts["2020-01", "payment_type"] == 20


def test_fault_injection_counts_preexisting_faults(spark, awkward_dir):
    fault_report = queries.trip_corruption_drill(spark, awkward_dir).toPandas()
    gate_report = (
        queries.batch_hard_gate(spark, awkward_dir).toPandas().set_index("file_month")
    )
    preexisting = fault_report.pivot(
        index="file_month", columns="fault", values="found_before"
    )
    assert preexisting.null_tip_amount.to_dict() == gate_report.missing_target.to_dict()
    assert (
        fault_report.found_after <= fault_report.found_before + fault_report.rows_picked
    ).all()


def test_injected_faults_depend_on_severity(spark):
    trips = make_valid_trips(spark, 1_000)
    low = faults.corrupt_trips(trips, "low").toPandas()
    assert (
        low.tip_amount.isna().sum(),
        (low.trip_distance < 0).sum(),
        (low.payment_type == 99).sum(),
    ) == (10, 10, 0)
    assert set(trips.columns) - set(faults.corrupt_trips(trips, "high").columns) == {
        "fare_amount"
    }
    with pytest.raises(ValueError, match="severity"):
        faults.corrupt_trips(trips, "extreme")


def test_integrity_checks_scan_trips_exactly_twice(spark, tmp_path):
    trips, rows_read = with_read_counter(make_valid_trips(spark, 50))
    assert (
        run_integrity_checks(
            trips, str(tmp_path), spark.range(3).toDF("locationid")
        ).count()
        > 0
    )
    assert rows_read.value == 2 * 50


def test_distinct_count_shuffle_omits_hash_and_puts_low_cardinality_columns_first(
    spark,
):
    record_counts = checks.count_distinct_records(
        materialize(make_valid_trips(spark, 10))
    )
    plan_node = record_counts._jdf.queryExecution().sparkPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.child()
    shuffle_columns = list(plan_node.schema().fieldNames())
    assert set(shuffle_columns) == {MONTH_COL, *TRIP_COLUMNS, "_task"}
    low_cardinality = ("vendorid", "extra", "congestion_surcharge")
    high_cardinality = (PICKUP_COL, "fare_amount", "pulocationid")
    assert max(map(shuffle_columns.index, low_cardinality)) < min(
        map(shuffle_columns.index, high_cardinality)
    )
    assert record_counts.columns == [MONTH_COL, *TRIP_COLUMNS, "n"]


def test_edge_case_rows_are_duplicates_only_if_all_columns_match(spark):
    rows = [
        (None, None, None, None),
        (None, float("nan"), None, None),
        (None, None, "", None),
        ("2020-01", 0.0, "N", None),
        ("2020-01", -0.0, "N", None),
        ("2020-01", 1.0, None, None),
        ("2020-01", None, None, 1.0),
        ("2020-02", 1.0, None, None),
    ]
    trips = spark.createDataFrame(
        rows,
        f"{MONTH_COL} string, tip_amount double, store_and_fwd_flag string, extra double",
    )
    assert_rows_equal(
        checks.duplicate_rows(trips),
        [(None, 3, 1, 1 / 3), ("2020-01", 4, 1, 0.25), ("2020-02", 1, 0, 0.0)],
    )
    assert_rows_equal(checks.duplicate_rows(trips.limit(0)), [])
