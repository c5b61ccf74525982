"""Streaming aggregations that are independent of arrival order.

Rows may be arbitrarily late, so there is no watermark and the state is as large as the result. Each
function accepts both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.times import floor_to_minutes
from slicewise.plans.experiments.trials import REPORT_ORDER, TRIAL_KEYS, attempts
from slicewise.plans.replay.demand import TICK_MINUTES
from slicewise.sources.schemas import PICKUP_COL


def zone_demand(trips: DataFrame, tick_minutes: int = TICK_MINUTES) -> DataFrame:
    """Count pickups per ``zone_id`` and ``tick_start``."""
    return (
        trips.dropna(subset=[PICKUP_COL, "pulocationid"])
        .groupBy(
            F.col("pulocationid").alias("zone_id"),
            floor_to_minutes(PICKUP_COL, tick_minutes).alias("tick_start"),
        )
        .agg(F.count("*").alias("demand"))
    )


def player_counters(events: DataFrame) -> DataFrame:
    """Return the event count and latest event time for each player."""
    return events.groupBy("player_id").agg(
        F.count("*").alias("events"), F.max("event_ts").alias("last_event_ts")
    )


def latest_trial_results(reports: DataFrame) -> DataFrame:
    """Return each trial's latest report with a finite score, by report time rather than arrival order."""
    latest_report_expr = F.max(
        F.struct(*REPORT_ORDER, "score", "best_iteration")
    ).alias("last")
    latest_by_trial = attempts(reports).groupBy(*TRIAL_KEYS).agg(latest_report_expr)
    return latest_by_trial.select(
        *TRIAL_KEYS,
        "last.report_id",
        "last.reported_at",
        "last.score",
        "last.best_iteration",
    )
