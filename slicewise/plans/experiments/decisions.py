"""Retraining and promotion rules, applied to all recorded runs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.columns import is_true
from slicewise.functions.numbers import (
    all_columns_finite,
    exceeds,
    finite,
    relative_increase,
)
from slicewise.operators.ordering import with_row_number, with_lag
from slicewise.tracking.runs import FINISHED


def _filter_finished_runs(runs: DataFrame, step: str) -> DataFrame:
    return runs.filter((F.col("run_status") == FINISHED) & (F.col("run_step") == step))


def retrain_decisions(runs: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Flag monitoring runs for retraining when the relative RMSE increase over the baseline exceeds ``threshold``."""
    baselines = runs.select(
        F.col("run_id").alias("source_run_id"), finite("rmse").alias("baseline_rmse")
    )
    reason = (
        F.when(F.col("cur_rmse").isNull(), "no_current_metric")
        .when(F.col("rmse_increase").isNull(), "no_baseline")
        .when(exceeds("rmse_increase", threshold), "degraded")
        .otherwise("stable")
    )
    return (
        _filter_finished_runs(runs, "monitor")
        .select("run_id", "source_run_id", finite("rmse").alias("cur_rmse"))
        .join(baselines, "source_run_id", "left")
        .withColumn("rmse_increase", relative_increase("cur_rmse", "baseline_rmse"))
        .withColumns(
            {
                "reason": reason,
                "retrain_needed": reason == "degraded",
                "threshold": F.lit(threshold),
            }
        )
    )


def promotion_decisions(runs: DataFrame, min_improvement: float = 0.01) -> DataFrame:
    """Approve a retrained candidate if its batch passed integrity checks and it beat the champion.

    The previous candidate must also have beaten the champion, on a different evaluation batch.
    """
    is_evaluated = (
        all_columns_finite("rmse", "champion_rmse") & F.col("eval_batch").isNotNull()
    )
    beats_champion = is_evaluated & exceeds(
        (1 - min_improvement) * F.col("champion_rmse"), F.col("rmse")
    )
    candidate_cols = (
        "run_id",
        "experiment_id",
        "start_time",
        "eval_batch",
        "rmse",
        "champion_rmse",
        "hard_failure",
    )
    candidates = _filter_finished_runs(runs, "retrain").select(
        *candidate_cols, beats_champion.alias("wins")
    )
    numbered_df = with_row_number(
        candidates, ["experiment_id"], ["start_time", "run_id"]
    )
    reason = (
        F.when(~F.col("hard_failure").eqNullSafe(False), "integrity")
        .when(~is_evaluated, "not_evaluated")
        .when(~F.col("wins"), "no_gain")
        .when(~F.col("won_before"), "not_persistent")
        .otherwise("approved")
    )
    return (
        with_lag(
            numbered_df,
            ["experiment_id"],
            "position",
            {"last_won": "wins", "last_batch": "eval_batch"},
        )
        .withColumn(
            "won_before",
            is_true(
                F.col("last_won") & ~F.col("last_batch").eqNullSafe(F.col("eval_batch"))
            ),
        )
        .withColumns(
            {
                "reason": reason,
                "promote": reason == "approved",
                "min_improvement": F.lit(min_improvement),
            }
        )
        .drop("position", "last_won", "last_batch")
    )
