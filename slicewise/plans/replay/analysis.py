"""Analyze the latency and accuracy trade-offs of closing ticks early."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.numbers import finite, null_to_zero
from slicewise.operators.joins import join_lookup
from slicewise.operators.ordering import forward_fill
from slicewise.operators.reshape import union_by_name
from slicewise.plans.replay.closing import BLOCK_KEYS, CELL_KEYS, TICK_KEYS, ZONE_KEYS


def compute_tick_metrics(
    closed_cells: DataFrame, ignored_reports: DataFrame
) -> DataFrame:
    """Compute each tick's close time, on-time and fallback zone counts, ignored report counts and task latencies."""
    latency = finite("task_latency_s")
    mean_latency = F.col("mean_latency_s")
    return (
        union_by_name([closed_cells, ignored_reports])
        .groupBy(*TICK_KEYS)
        .agg(
            F.max("close_ms").alias("close_ms"),
            F.count_if("accepted").alias("zones_completed"),
            F.count_if(~F.col("accepted")).alias("zones_fallback"),
            null_to_zero(F.sum("late_reports")).alias("late_reports"),
            null_to_zero(F.sum("duplicate_reports")).alias("duplicate_reports"),
            F.avg(latency).alias("mean_latency_s"),
            F.max(latency).alias("max_latency_s"),
        )
        .withColumn(
            "max_mean_ratio",
            F.when(mean_latency > 0, F.try_divide("max_latency_s", mean_latency)),
        )
    )


def compare_close_modes(outcomes: DataFrame) -> DataFrame:
    """Compare async and blocking modes per replay. Blocking waits for every zone and accepts all first reports."""
    all_zones_reported = F.count("arrival_ms") == F.count("*")
    return (
        outcomes.groupBy(*TICK_KEYS)
        .agg(
            F.count("*").alias("n_zones"),
            F.when(all_zones_reported, F.max("arrival_ms")).alias("blocking_ms"),
            F.max("close_ms").alias("async_ms"),
            F.count_if(~F.col("accepted")).alias("fallbacks"),
            F.count_if(F.col("decision") != F.col("outcome")).alias(
                "changed_decisions"
            ),
        )
        .groupBy("replay_id")
        .agg(
            F.max("n_zones").alias("n_zones"),
            F.count("*").alias("n_ticks"),
            F.count_if(F.col("blocking_ms").isNull()).alias("stalled_ticks"),
            F.avg("blocking_ms").alias("blocking_mean_ms"),
            F.max("blocking_ms").alias("blocking_max_ms"),
            F.avg("async_ms").alias("async_mean_ms"),
            F.max("async_ms").alias("async_max_ms"),
            F.sum("fallbacks").alias("fallbacks"),
            F.sum("changed_decisions").alias("changed_decisions"),
        )
    )


def changed_decisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the cells whose stored decision differs between two runs or exists in only one of them."""
    left, right = (run.select(*CELL_KEYS, "decision") for run in (before, after))
    joined = left.toDF(*CELL_KEYS, "decision_before").join(
        right.toDF(*CELL_KEYS, "decision_after"), CELL_KEYS, "full"
    )
    return joined.filter(~F.col("decision_before").eqNullSafe(F.col("decision_after")))


def find_repeat_stragglers(
    closed_cells: DataFrame, streak_threshold: int = 3
) -> DataFrame:
    """Return each zone's miss count, longest miss streak and the first tick where a streak hit ``streak_threshold``.

    Ticks are numbered consecutively, so a streak's length is the distance from the zone's last accepted tick.
    """
    preceding_blocks = (
        Window.partitionBy("replay_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        closed_cells.groupBy(*BLOCK_KEYS)
        .agg(F.count_distinct("tick_id").alias("ticks"))
        .select(
            *BLOCK_KEYS,
            null_to_zero(F.sum("ticks").over(preceding_blocks)).alias("offset"),
        )
    )
    block_window = Window.partitionBy(*ZONE_KEYS, "block").orderBy("tick_id")
    numbered_cells = (
        join_lookup(closed_cells, offsets, BLOCK_KEYS)
        .withColumn("tick_no", F.col("offset") + F.row_number().over(block_window))
        .withColumn("last_accepted", F.when(F.col("accepted"), F.col("tick_no")))
    )
    streak = F.col("tick_no") - null_to_zero("last_accepted")
    return (
        forward_fill(numbered_cells, ZONE_KEYS, "block", "tick_id", "last_accepted")
        .groupBy(*ZONE_KEYS)
        .agg(
            F.count("*").alias("n_ticks"),
            F.count_if(~F.col("accepted")).alias("missed_ticks"),
            F.max(streak).alias("longest_streak"),
            F.min(F.when(streak == streak_threshold, F.col("tick_id"))).alias(
                "flagged_tick"
            ),
        )
    )
