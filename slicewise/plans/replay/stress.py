"""Stress-test tick closing policies by simulating delayed and duplicate report delivery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.randomness import random_uniform
from slicewise.plans.replay import analysis, closing
from slicewise.plans.replay.closing import ZONE_KEYS


@dataclass(frozen=True)
class Stress:
    """Delays about ``slow_zone_share`` of zones by ``delay_ms`` and duplicates about ``repeat_share`` of reports."""

    slow_zone_share: float = 0.25
    delay_ms: int = 3_000
    repeat_share: float = 0.05
    seed: int = 0

    def apply(self, reports: DataFrame) -> DataFrame:
        """Return the reports with simulated delays and duplicates."""
        delay = F.when(
            random_uniform(*ZONE_KEYS, seed=self.seed) < self.slow_zone_share,
            self.delay_ms,
        ).otherwise(0)
        n_copies = F.when(
            random_uniform("report_id", seed=self.seed) < self.repeat_share, 2
        ).otherwise(1)
        delayed_cols = {
            "arrival_ms": F.col("arrival_ms") + delay,
            "task_latency_s": F.col("task_latency_s") + delay / 1_000,
            "received_at": F.col("received_at")
            + F.make_dt_interval(secs=delay / 1_000),
        }
        return (
            reports.withColumns(delayed_cols)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), n_copies)))
            .drop("_copy")
        )


def run_stress_test(reports: DataFrame, scenario: Stress = Stress()) -> DataFrame:
    """Compare blocking and early-close modes under ``scenario``, and count late and duplicate reports per replay."""
    received = scenario.apply(reports)
    closed = closing.close_ticks(received)
    count_cols = ["late_reports", "duplicate_reports"]
    ignored = closing.ignored_reports(closing.deduplicate_reports(received), closed)
    totals = ignored.groupBy("replay_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return (
        analysis.compare_close_modes(closing.with_outcome(closed))
        .join(totals, "replay_id", "left")
        .fillna(0, count_cols)
    )
