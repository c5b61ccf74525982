"""Tip model lifecycle jobs: tracked training, monitoring and retraining runs, plus batch scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.models.attribution import (
    base_value,
    read_leaves,
    shapley_values,
    build_contribution_tables,
)
from slicewise.models.tree import RegressionTree, TreeSettings, filled_features
from slicewise.operators.blocks import matrix_function
from slicewise.operators.metrics import rmse
from slicewise.operators.partitions import bounded_scans
from slicewise.operators.reshape import present, union_by_name
from slicewise.operators.sampling import is_held_out
from slicewise.plans.drift.report import build_drift_report, summarize_drift
from slicewise.plans.drift.shapes import SHAPE_COLUMNS, positive_shapes
from slicewise.plans.drift.stability import BINS
from slicewise.plans.quality.faults import corrupt_trips
from slicewise.plans.quality.integrity import run_integrity_checks
from slicewise.plans.tips.features import (
    TARGET,
    align_features,
    filter_card_trips,
    tip_features,
)
from slicewise.plans.tips.model import (
    evaluate,
    fit_tip_model,
    load_tip_model,
    predict_tips,
    save_tip_model,
)
from slicewise.session import run_concurrently
from slicewise.sources import storage
from slicewise.sources.schemas import MONTH_COL, TRIP_COLUMNS, TRIP_ID_COL
from slicewise.sources.slices import Slice, union_slices
from slicewise.sources.tables import create_df_from_records
from slicewise.tracking.runs import RunStore

_MONITORING_SUMMARY_SCHEMA = (
    "cur_rows bigint, schema_missing_cols int, missing_frac_max double, range_worst_bad_frac double, "
    "domain_worst_bad_frac double, duration_neg_frac double, psi_mean double, psi_max double, psi_gt_0_25 int, "
    "eval_rows bigint, baseline_rmse double, cur_rmse double, rmse_increase double"
)
_COMPARISON_SCHEMA = (
    "train_rows bigint, eval_rows bigint, naive_rmse double, baseline_rmse double, new_rmse double, "
    "delta_rmse double, new_model_wins boolean"
)


def train_initial_model(
    reference: Slice,
    run_store: RunStore,
    settings: TreeSettings = TreeSettings(),
    validation_share: float = 0.2,
) -> DataFrame:
    """Run integrity checks on a slice, train the initial model on it and log the run with its validation metrics.

    Returns the ``subset`` (train or validation), target and prediction for each card trip.
    """
    features_df = tip_features(reference.rows)
    is_validation = is_held_out(TRIP_ID_COL, validation_share, settings.seed)
    params = asdict(settings) | {"validation_share": validation_share}
    with bounded_scans(run_store.spark), run_store.start("train", params) as run:
        model, lineage, _ = run_concurrently(
            run_store.spark,
            lambda: fit_tip_model(features_df.filter(~is_validation), settings),
            lambda: reference.lineage("training"),
            lambda: run_integrity_checks(reference.rows, run.path("integrity")),
        )
        run.inputs = [lineage]
        run.model_uri, run.metrics = run_concurrently(
            run_store.spark,
            lambda: save_tip_model(model, features_df, run.path("model")),
            lambda: evaluate(model, features_df.filter(is_validation)),
        )
    subset = F.when(is_validation, "validation").otherwise("train")
    return predict_tips(model, features_df).select(
        TRIP_ID_COL, subset.alias("subset"), TARGET, "prediction"
    )


def _measure_decay(
    model: RegressionTree, trips_df: DataFrame, baseline_rmse: float | None
) -> dict[str, float | None]:
    metrics = evaluate(model, tip_features(trips_df))
    is_comparable = baseline_rmse and metrics["rmse"] is not None
    return {
        "eval_rows": metrics["rows"],
        "baseline_rmse": baseline_rmse,
        "cur_rmse": metrics["rmse"],
        "rmse_increase": (
            (metrics["rmse"] - baseline_rmse) / baseline_rmse if is_comparable else None
        ),
    }


def _measure_drift(
    reference_df: DataFrame, trips_df: DataFrame, bins: int, path: str
) -> dict[str, float | None]:
    drift_df = storage.write_and_read(
        build_drift_report(reference_df, trips_df, bins=bins), path, "json"
    )
    summary = summarize_drift(drift_df).drop(MONTH_COL).first()
    return summary.asDict() if summary else {"psi_gt_0_25": 0}


def _write_distribution_shapes(
    reference_df: DataFrame, trips_df: DataFrame, path: str
) -> None:
    combined_df = union_by_name(
        filter_card_trips(df).select(MONTH_COL, *present(df, SHAPE_COLUMNS))
        for df in (reference_df, trips_df)
    )
    storage.write_table(
        positive_shapes(combined_df, present(combined_df, SHAPE_COLUMNS)), path, "json"
    )


def monitor(
    reference: Slice,
    current: Slice,
    run_store: RunStore,
    model_uri: str | None = None,
    bins: int = BINS,
    fault_severity: str | None = None,
) -> DataFrame:
    """Check a new slice for integrity issues, drift from the reference and model decay; return a one-row summary.

    Uses the latest trained model unless ``model_uri`` is given. Decay is measured against the RMSE logged
    by the model's training run. Set ``fault_severity`` to inject faults into the slice and test alerting.
    """
    spark = run_store.spark
    source_run = (
        run_store.run_of_model(model_uri)
        if model_uri
        else run_store.latest_training_run()
    )
    model_uri = model_uri or source_run.model_uri
    trips_df = (
        corrupt_trips(current.rows, fault_severity) if fault_severity else current.rows
    )
    params = {"model_uri": model_uri, "bins": bins, "damage": fault_severity}
    with run_store.start("monitor", params, source_run and source_run.run_id) as run:
        decay_metrics, drift_metrics, integrity_metrics, run.inputs, _ = (
            run_concurrently(
                spark,
                lambda: _measure_decay(
                    load_tip_model(spark, model_uri),
                    trips_df,
                    source_run and source_run.metrics.get("rmse"),
                ),
                lambda: _measure_drift(
                    reference.rows, trips_df, bins, run.path("drift")
                ),
                lambda: dict(
                    run_integrity_checks(trips_df, run.path("integrity"))
                    .drop(MONTH_COL)
                    .collect()
                ),
                lambda: [reference.lineage("reference"), current.lineage("current")],
                lambda: _write_distribution_shapes(
                    reference.rows, trips_df, run.path("shapes")
                ),
            )
        )
        counts = {
            "cur_rows": run.inputs[1]["rows"],
            "schema_missing_cols": len({*TRIP_COLUMNS} - {*trips_df.columns}),
        }
        run.metrics = integrity_metrics | drift_metrics | decay_metrics | counts
        summary = {
            "model_uri": model_uri,
            "source_run_id": run.source_run_id,
            "slice": current.name,
            **run.metrics,
        }
        storage.write_json(spark, run.path("summary.json"), summary)
    return create_df_from_records(spark, [run.metrics], _MONITORING_SUMMARY_SCHEMA)


def retrain(
    training: Sequence[Slice],
    evaluation: Slice,
    run_store: RunStore,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a new model on ``training`` and return a one-row comparison with the latest model on ``evaluation``.

    The new model uses the same features as the baseline, so the two are interchangeable.
    """
    spark = run_store.spark
    source_run = run_store.latest_training_run()
    baseline_model = load_tip_model(spark, source_run.model_uri)
    train_df = align_features(
        tip_features(union_slices(training)), list(baseline_model.medians)
    )
    eval_df = tip_features(evaluation.rows)

    def evaluate_mean_predictor() -> dict[str, float | None]:
        train_rows, mean_target = train_df.agg(F.count("*"), F.avg(TARGET)).first()
        return {
            "train_rows": train_rows,
            "naive_rmse": eval_df.agg(rmse(TARGET, F.lit(mean_target))).first()[0],
        }

    with bounded_scans(spark), run_store.start(
        "retrain", asdict(settings), source_run.run_id
    ) as run:
        model, baseline_metrics, run.metrics, run.inputs = run_concurrently(
            spark,
            lambda: fit_tip_model(train_df, settings),
            lambda: evaluate(baseline_model, eval_df),
            evaluate_mean_predictor,
            lambda: [
                *(data_slice.lineage("training") for data_slice in training),
                evaluation.lineage("evaluation"),
            ],
        )
        run.model_uri, new_metrics = run_concurrently(
            spark,
            lambda: save_tip_model(model, train_df, run.path("model")),
            lambda: evaluate(model, eval_df),
        )
        delta_rmse = (
            new_metrics["rmse"] - baseline_metrics["rmse"]
            if new_metrics["rows"]
            else None
        )
        run.metrics |= new_metrics | {
            "baseline_rmse": baseline_metrics["rmse"],
            "delta_rmse": delta_rmse,
        }
        run.tags = {"new_model_wins": delta_rmse is not None and delta_rmse < 0}
    comparison = (
        run.metrics
        | run.tags
        | {"eval_rows": new_metrics["rows"], "new_rmse": new_metrics["rmse"]}
    )
    return create_df_from_records(spark, [comparison], _COMPARISON_SCHEMA)


def _build_unlabelled_features(trips_df: DataFrame) -> DataFrame:
    return tip_features(trips_df.withColumn("tip_amount", F.lit(None).cast("double")))


def score_batch(trips_df: DataFrame, model_uri: str, output_path: str) -> DataFrame:
    """Score each card trip with a saved model and write the predictions as Parquet. Tip labels are not required."""
    scored_df = predict_tips(
        load_tip_model(trips_df.sparkSession, model_uri),
        _build_unlabelled_features(trips_df),
    )
    return storage.written(
        scored_df.select(TRIP_ID_COL, MONTH_COL, "prediction"), output_path
    )


def explain_batch(trips_df: DataFrame, model_uri: str, output_dir: str) -> DataFrame:
    """Write each card trip's prediction, decomposed into a ``base_value`` and per-feature Shapley ``contributions``.

    Also writes each feature's mean absolute contribution per month, to track feature importance over time.
    """
    model = load_tip_model(trips_df.sparkSession, model_uri)
    leaves = read_leaves(trips_df.sparkSession, model_uri)
    explain = partial(shapley_values, leaves, build_contribution_tables(leaves))
    contributions = matrix_function(
        explain, filled_features(model.medians), "array<double>"
    )
    shap_cols = F.lit(base_value(leaves)).alias("base_value"), contributions.alias(
        "contributions"
    )
    scored_df = predict_tips(model, _build_unlabelled_features(trips_df))
    shap_df = storage.written(
        scored_df.select(TRIP_ID_COL, MONTH_COL, "prediction", *shap_cols),
        f"{output_dir}/contributions",
    )
    agg_exprs = (
        F.avg(F.abs(F.col("contributions")[index])).alias(name)
        for index, name in enumerate(model.medians)
    )
    importance_df = (
        shap_df.groupBy(MONTH_COL)
        .agg(*agg_exprs)
        .unpivot(MONTH_COL, None, "feature", "mean_abs_contribution")
    )
    storage.write_table(importance_df, f"{output_dir}/importance_by_month", "json")
    return shap_df
