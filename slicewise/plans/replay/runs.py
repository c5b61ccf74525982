"""Run a replay end to end under one close policy and write its outputs."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from slicewise.plans.replay import closing
from slicewise.plans.replay.analysis import compute_tick_metrics
from slicewise.session import run_concurrently
from slicewise.sources import storage


def run_replay(
    reports: DataFrame,
    output_dir: str,
    policy: closing.ClosePolicy = closing.ClosePolicy(),
) -> DataFrame:
    """Close all ticks and return one decision per replay, tick and zone.

    Writes the configuration, decisions, ignored reports, latency log and tick metrics (as CSV and a JSON summary)
    to ``output_dir``. Reruns are idempotent: only missing outputs are written, so no rows are duplicated.
    """
    storage.register_output_config(reports.sparkSession, output_dir, asdict(policy))
    closed_cells = closing.close_ticks(reports, policy)
    decisions = closing.select_decision_columns(
        closing.with_outcome(closed_cells, policy)
    )
    latencies = closed_cells.dropna(subset="arrival_ms").select(
        *closing.CELL_KEYS, "task_latency_s", "arrival_ms", "accepted"
    )

    def write_metrics() -> None:
        ignored = closing.ignored_reports(
            closing.deduplicate_reports(reports), closed_cells
        )
        stored_ignored = storage.write_and_read(
            ignored, f"{output_dir}/ignored_reports"
        )
        metrics = storage.write_and_read(
            compute_tick_metrics(closed_cells, stored_ignored),
            f"{output_dir}/tick_summary.json",
            "json",
        )
        storage.write_if_absent(metrics, f"{output_dir}/metrics.csv", "csv")

    stored_decisions, *_ = run_concurrently(
        reports.sparkSession,
        lambda: storage.write_and_read(decisions, f"{output_dir}/decisions"),
        lambda: storage.write_if_absent(
            latencies, f"{output_dir}/latency_log.json", "json"
        ),
        write_metrics,
    )
    return stored_decisions
