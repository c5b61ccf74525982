"""Tests for demand replays and tick close policies."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from slicewise.plans.replay import closing, demand, queries, sql
from slicewise.plans.replay.runs import run_replay
from slicewise.plans.replay.stress import Stress, run_stress_test
from slicewise.sources.schemas import ZONE_REPORTS_SCHEMA
from slicewise.sources.slices import load_table_slices
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_reports,
    read_json_lines,
    read_json,
)


@parametrize_reports(
    (queries.replay_prepare_assets, sql.TICK_DEMAND),
    (queries.replay_zone_baseline, sql.ZONE_BASELINE),
    (queries.replay_need_decisions, sql.NEED_DECISIONS),
    (queries.replay_delayed_demand, sql.DELAYED_DECISIONS),
    (queries.replay_blocking_run, sql.BLOCKING_DECISIONS),
    (queries.replay_async_run, sql.EARLY_CLOSE_DECISIONS),
    (queries.replay_tick_metrics, sql.TICK_METRICS),
    (queries.replay_mode_comparison, sql.MODE_COMPARISON),
    (queries.replay_decision_changes, sql.DECISION_CHANGES),
    (queries.replay_repeat_stragglers, sql.REPEAT_STRAGGLERS),
)
def test_report_matches_reference_sql(spark, any_dir, report, statement):
    assert_matches_sql(report(spark, any_dir), any_dir, statement)


@pytest.mark.parametrize(
    "months", [("2020-01", "2020-03"), ("2020-02", "2020-01"), ("2019-12", "2020-01")]
)
def test_months_must_be_consecutive_in_same_year(spark, awkward_dir, months):
    with pytest.raises(ValueError, match="not adjacent"):
        demand.ReplayAssets.build(*load_table_slices(spark, awkward_dir, months))


def test_persisted_assets_are_loaded_and_validated_against_trips(
    spark, awkward_dir, tmp_path
):
    reference, replay = load_table_slices(spark, awkward_dir, queries.REPLAY_MONTHS)
    demand.prepare_assets(reference, replay, str(tmp_path), n_zones=2, tick_minutes=60)
    assert (
        demand.compute_need_decisions(
            demand.ReplayAssets.load(spark, str(tmp_path))
        ).count()
        == 2 * 29 * 24
    )
    modified_replay = replace(
        replay, rows=replay.rows.withColumn("pulocationid", F.lit(5))
    )
    with pytest.raises(RuntimeError, match="direct count"):
        demand.prepare_assets(
            reference, modified_replay, str(tmp_path), n_zones=2, tick_minutes=60
        )


@pytest.fixture
def reports(spark):
    """Zone 2 is on time at tick 0 and late at tick 1, where zone 1 also retries with a conflicting decision."""
    rows = [
        (0, 1, "OK", 10),
        (0, 2, "NEED", 10),
        (1, 1, "OK", 20),
        (1, 1, "NEED", 20),
        (1, 2, "OK", 700),
    ]
    report_rows = [
        (report_id, 1, *row[:3], 0.1, row[3], None)
        for report_id, row in enumerate(rows)
    ]
    return create_df_from_rows(spark, report_rows, ZONE_REPORTS_SCHEMA)


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (closing.ClosePolicy(completion_fraction=0.5), ("NEED", True, 20)),
        (closing.ClosePolicy(timeout_ms=500, fallback="always_ok"), ("OK", True, 500)),
        (closing.ClosePolicy(timeout_ms=699, fallback="none"), (None, False, 699)),
        (closing.BLOCKING_POLICY, ("OK", False, 700)),
    ],
)
def test_close_policy_determines_slow_zone_decision(reports, policy, expected):
    outcomes = closing.with_outcome(closing.close_ticks(reports, policy), policy)
    slow_zone_df = closing.select_decision_columns(outcomes).where(
        "tick_id = 1 AND zone_id = 2"
    )
    assert_rows_equal(
        slow_zone_df.select("decision", "used_fallback", "close_ms"), [expected]
    )


def test_stress_increases_blocking_latency_more_than_async_latency(spark, data_dir):
    baseline = queries.replay_mode_comparison(spark, data_dir).toPandas().mean()
    stressed = queries.replay_stress_test(spark, data_dir).toPandas().mean()
    delta = stressed - baseline
    assert delta.blocking_mean_ms > 2 * delta.async_mean_ms > 0
    assert delta.fallbacks > 0
    assert stressed.async_max_ms <= 2_000


@pytest.mark.parametrize(
    ("slow", "repeated", "ignored"), [(0, 0, (0, 1)), (0, 1, (0, 6)), (1, 1, (10, 0))]
)
def test_stress_counts_late_and_duplicate_reports(reports, slow, repeated, ignored):
    metrics = run_stress_test(
        reports, Stress(slow_zone_share=slow, repeat_share=repeated)
    )
    assert_rows_equal(metrics.select("late_reports", "duplicate_reports"), [ignored])


def test_duplicate_reports_do_not_change_closed_ticks(reports):
    duplicated_df = Stress(slow_zone_share=0, repeat_share=1).apply(reports)
    assert duplicated_df.count() == 2 * reports.count()
    assert_rows_equal(
        closing.close_ticks(duplicated_df), closing.close_ticks(reports).collect()
    )


def test_run_replay_writes_artifacts_and_is_idempotent(reports, tmp_path):
    policy = closing.ClosePolicy(completion_fraction=0.5)
    first_run_rows = run_replay(reports, str(tmp_path), policy).collect()
    assert_rows_equal(run_replay(reports, str(tmp_path), policy), first_run_rows)
    assert (
        len(first_run_rows) == len(read_json_lines(tmp_path / "latency_log.json")) == 4
    )
    assert read_json(tmp_path / "run_config.json")["fallback"] == "always_previous"
    ticks = {
        tick["tick_id"]: tick
        for tick in read_json_lines(tmp_path / "tick_summary.json")
    }
    assert (ticks[1]["late_reports"], ticks[1]["duplicate_reports"]) == (1, 1)
    assert (tmp_path / "metrics.csv").exists()
    with pytest.raises(ValueError, match="another configuration"):
        run_replay(reports, str(tmp_path), closing.BLOCKING_POLICY)
