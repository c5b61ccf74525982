"""Analysis of hyperparameter tuning reports. Each retry emits another report, so a trial can have multiple attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.numbers import is_finite
from slicewise.operators.ordering import first_per_key, with_row_number

TRIAL_KEYS = ("study_id", "trial_id")
REPORT_ORDER = ("reported_at", "report_id")


def attempts(reports: DataFrame) -> DataFrame:
    """Return the reports with a finite score."""
    return reports.filter(is_finite("score"))


def summarize_retries(reports: DataFrame) -> DataFrame:
    """Compare each study's mean score over all attempts (biased by retries) with its first- and last-attempt means."""
    report_struct = F.struct(*REPORT_ORDER, "score")
    return (
        attempts(reports)
        .groupBy(*TRIAL_KEYS)
        .agg(
            F.count("*").alias("attempts"),
            F.sum("score").alias("total"),
            F.min(report_struct)["score"].alias("first"),
            F.max(report_struct)["score"].alias("final"),
        )
        .groupBy("study_id")
        .agg(
            F.sum("attempts").alias("attempt_count"),
            F.count("*").alias("trial_count"),
            (F.sum("total") / F.sum("attempts")).alias("attempt_mean"),
            F.avg("first").alias("first_mean"),
            F.avg("final").alias("final_mean"),
            F.sort_array(
                F.collect_list(F.when(F.col("attempts") > 1, F.col("trial_id")))
            ).alias("duplicate_trial_ids"),
        )
    )


def build_leaderboard(reports: DataFrame) -> DataFrame:
    """Return each trial's first valid result with its hyperparameters, completion order and score rank."""
    first_attempts = first_per_key(attempts(reports), TRIAL_KEYS, REPORT_ORDER)
    numbered_df = with_row_number(
        first_attempts, ["study_id"], REPORT_ORDER, "completion"
    )
    return with_row_number(
        numbered_df, ["study_id"], [F.desc("score"), "trial_id"], "score_rank"
    ).select(
        *TRIAL_KEYS,
        (F.col("completion") - 1).cast("int").alias("completion_idx"),
        F.col("score_rank").cast("int"),
        "score",
        "best_iteration",
        "params.*",
    )
