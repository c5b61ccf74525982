"""Queries over the trial reports, fold curves and tracked runs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.plans.experiments import curves, decisions, metadata, trials
from slicewise.plans.tips.features import build_candidate_features
from slicewise.sources.storage import new_workspace_path, write_and_read
from slicewise.sources.tables import read_table
from slicewise.tracking.registry import ModelRegistry


def trial_report_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how retries bias each study's mean score across attempts."""
    return trials.summarize_retries(read_table(spark, data_dir, "trial_reports"))


def study_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's trials with their hyperparameters, completion order and score rank."""
    return trials.build_leaderboard(read_table(spark, data_dir, "trial_reports"))


def fold_best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best iteration of each fold's validation curve."""
    return curves.find_best_iterations(read_table(spark, data_dir, "fold_curves"))


def trial_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the best AUC and best iteration across each trial's folds."""
    return curves.summarize_cross_validation(fold_best_iteration(spark, data_dir))


def trial_median_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which recorded curves median pruning would have stopped and the number of steps saved."""
    return curves.median_stopping(read_table(spark, data_dir, "fold_curves"))


def retrain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retraining decision for each monitoring run and write the decisions to JSON."""
    decisions_df = decisions.retrain_decisions(
        read_table(spark, data_dir, "tracked_runs")
    )
    return write_and_read(
        decisions_df, new_workspace_path(spark, "retrain-decisions"), "json"
    ).drop("source_run_id", "threshold")


def promotion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion decision for each retrained candidate and write the decisions to JSON."""
    decisions_df = decisions.promotion_decisions(
        read_table(spark, data_dir, "tracked_runs")
    )
    saved_df = write_and_read(
        decisions_df, new_workspace_path(spark, "promotion-decisions"), "json"
    )
    return saved_df.select(
        "run_id", "experiment_id", "wins", "won_before", "reason", "promote"
    )


def flip_model_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the runs' aliases into a new registry and promote each model's candidate to production."""
    registry = ModelRegistry(spark, new_workspace_path(spark, "registry"))
    registry.aliases.upsert(
        metadata.get_registered_aliases(read_table(spark, data_dir, "tracked_runs"))
    )
    return registry.flip(f"{registry.root}/not_flipped")


def feature_spec_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check saved feature lists against the features available from the current trip table."""
    available_features = list(
        build_candidate_features(read_table(spark, data_dir, "taxi_trips"))
    )
    return metadata.check_spec_alignment(
        read_table(spark, data_dir, "tracked_runs"), available_features
    )


def infer_param_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which of the runs' string parameters hold datetimes or numbers."""
    params_df = read_table(spark, data_dir, "tracked_runs").select(F.inline("params"))
    return metadata.infer_text_types(params_df, "param_name", "param_text")
