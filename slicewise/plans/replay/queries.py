"""Demand replay and tick closing queries over the trips and recorded zone reports in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.plans.replay import analysis, closing, demand
from slicewise.plans.replay.runs import run_replay
from slicewise.plans.replay.stress import run_stress_test
from slicewise.sources.slices import REFERENCE_MONTH, load_table_slices
from slicewise.sources.storage import new_workspace_path, write_and_read
from slicewise.sources.tables import read_table

REPLAY_MONTHS = (REFERENCE_MONTH, "2020-02")


def replay_prepare_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the replay assets, and return demand per active zone and tick."""
    assets = demand.prepare_assets(
        *load_table_slices(spark, data_dir, REPLAY_MONTHS),
        new_workspace_path(spark, "assets"),
    )
    return assets.demand.select(
        "zone_id", "tick_id", "tick_start", "zone_rank", "reference_trips", "demand"
    )


def replay_zone_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active zone's baseline demand by hour and weekday."""
    return demand.ReplayAssets.build(
        *load_table_slices(spark, data_dir, REPLAY_MONTHS)
    ).baseline


def replay_need_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the replay assets, then write a NEED or OK decision for each active zone and tick."""
    assets_dir = new_workspace_path(spark, "assets")
    assets = demand.prepare_assets(
        *load_table_slices(spark, data_dir, REPLAY_MONTHS), assets_dir
    )
    return write_and_read(
        demand.compute_need_decisions(assets), f"{assets_dir}/decisions"
    )


def replay_delayed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how recommendations change when store-and-forward trips arrive two ticks late."""
    return demand.compare_delayed_decisions(
        demand.ReplayAssets.build(*load_table_slices(spark, data_dir, REPLAY_MONTHS))
    )


def replay_blocking_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each tick only when all zones have reported."""
    reports = read_table(spark, data_dir, "zone_reports")
    return run_replay(
        reports, new_workspace_path(spark, "blocking"), closing.BLOCKING_POLICY
    ).drop("used_fallback")


def replay_async_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each tick on quorum or timeout; zones that have not reported fall back to their previous decision."""
    return run_replay(
        read_table(spark, data_dir, "zone_reports"), new_workspace_path(spark, "async")
    ).drop("report_id")


def replay_tick_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-tick latencies, fallback counts and ignored report counts in async mode."""
    reports = read_table(spark, data_dir, "zone_reports")
    closed_cells = closing.close_ticks(reports)
    return analysis.compute_tick_metrics(
        closed_cells,
        closing.ignored_reports(closing.deduplicate_reports(reports), closed_cells),
    )


def replay_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blocking and async modes for each replay."""
    closed_cells = closing.close_ticks(read_table(spark, data_dir, "zone_reports"))
    return analysis.compare_close_modes(closing.with_outcome(closed_cells))


def replay_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blocking and async modes with 25% of zones delayed by three seconds and some reports duplicated."""
    return run_stress_test(read_table(spark, data_dir, "zone_reports"))


def replay_decision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones and ticks whose decision differs between blocking and async modes."""
    closed_cells = closing.close_ticks(read_table(spark, data_dir, "zone_reports"))
    return analysis.changed_decisions(
        closed_cells,
        closing.select_decision_columns(closing.with_outcome(closed_cells)),
    )


def replay_repeat_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones that repeatedly fail to report before the tick closes."""
    return analysis.find_repeat_stragglers(
        closing.close_ticks(read_table(spark, data_dir, "zone_reports"))
    )
