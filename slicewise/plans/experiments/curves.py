"""Analysis of cross-validation curves, using each fold's latest non-empty curve with only finite values."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.numbers import (
    all_elements_finite,
    null_to_zero,
    integer_divide,
)
from slicewise.models.search import STARTUP_TRIALS, WARMUP_STEPS, MedianRule
from slicewise.operators.ordering import first_per_key, with_row_number
from slicewise.sources import storage

FOLD_KEYS = ("study_id", "trial_id", "fold_id")

# Maximum number of curves per study and fold that a task evaluates at once.
PRUNING_BATCH_SIZE = 10_000

_SERIES_KEYS = ["study_id", "fold_id"]
_PRUNING_SCHEMA = (
    "study_id bigint, trial_id int, fold_id int, valid_auc array<double>, pruned_at int"
)


def _filter_valid_curves(curves: DataFrame) -> DataFrame:
    return curves.filter((F.size("valid_auc") > 0) & all_elements_finite("valid_auc"))


def _get_latest_attempts(curves: DataFrame) -> DataFrame:
    return first_per_key(curves, FOLD_KEYS, [F.desc("curve_id")]).drop("curve_id")


def find_best_iterations(curves: DataFrame) -> DataFrame:
    """Return each fold's best AUC, the first iteration that reached it, and its last AUC.

    Curves are reduced to these metrics before retries are deduplicated, to avoid shuffling the full arrays.
    """
    curve = F.col("valid_auc")
    summaries = _filter_valid_curves(curves).select(
        *FOLD_KEYS,
        "curve_id",
        F.size(curve).alias("n_steps"),
        F.array_max(curve).alias("best_auc"),
        (F.array_position(curve, F.array_max(curve)) - 1)
        .cast("int")
        .alias("best_iteration"),
        F.element_at(curve, -1).alias("last_auc"),
    )
    return _get_latest_attempts(summaries)


def summarize_cross_validation(folds: DataFrame) -> DataFrame:
    """Average :func:`find_best_iterations` results per trial, rounding the mean iteration half to even."""
    return folds.groupBy("study_id", "trial_id").agg(
        F.count("*").cast("int").alias("n_folds"),
        F.avg("best_auc").alias("score"),
        F.bround(F.avg("best_iteration")).cast("int").alias("best_iteration"),
    )


def _prune_batch(curves: pa.Table, earlier: pa.Table) -> pa.Table:
    curves = curves.sort_by("position")
    earlier = earlier.sort_by("value")
    values_by_step = defaultdict(list)
    for step, value in zip(earlier["step"].to_pylist(), earlier["value"].to_pylist()):
        values_by_step[step].append(value)
    rule = MedianRule(
        min(curves["position"][0].as_py() - 1, STARTUP_TRIALS), values_by_step
    )
    pruned_at = []
    for curve in map(np.ndarray.tolist, curves["valid_auc"].to_numpy()):
        pruned_at.append(rule.pruning_step(curve))
        if pruned_at[-1] is None:
            rule.complete(curve)
    return curves.select([*FOLD_KEYS, "valid_auc"]).append_column(
        "pruned_at", pa.array(pruned_at, pa.int32())
    )


def _steps(curves: DataFrame) -> DataFrame:
    steps = curves.select(
        *_SERIES_KEYS, F.posexplode("valid_auc").alias("step", "value")
    )
    return steps.filter(F.col("step") >= WARMUP_STEPS)


def _trim_to_median_candidates(
    step_values: DataFrame, max_new_values: int
) -> DataFrame:
    """Trim each step's values symmetrically to those that could be a median after up to ``max_new_values`` additions."""
    ranked_df = with_row_number(
        step_values, [*_SERIES_KEYS, "step"], ["value"], "rank", "n"
    )
    return ranked_df.filter(
        F.abs(2 * F.col("rank") - F.col("n") - 1) <= max_new_values + 1
    ).drop("rank", "n")


def median_stopping(
    curves: DataFrame, batch_size: int = PRUNING_BATCH_SIZE
) -> DataFrame:
    """Replay median pruning per study and fold, returning each curve's pruned flag, pruning step and steps saved.

    Each decision depends on all earlier ones, so trials are evaluated in order, in batches of bounded size. From
    earlier batches, a task needs only the values near each step's median, which are preselected in Spark. The batch
    range is bisected recursively and each half receives only its median candidates, keeping the work near linear.
    """
    spark = curves.sparkSession
    work_dir = storage.new_workspace_path(curves.sparkSession, "median-stopping")
    latest_df = _get_latest_attempts(
        _filter_valid_curves(curves).select(*FOLD_KEYS, "curve_id", "valid_auc")
    )
    numbered_df = with_row_number(latest_df, _SERIES_KEYS, ["trial_id"])
    numbered_df = numbered_df.withColumn(
        "wave", integer_divide(F.col("position") - 1, batch_size)
    )
    numbered_df.write.partitionBy("wave").parquet(f"{work_dir}/waves")
    staged_df = spark.read.schema(numbered_df.schema).parquet(f"{work_dir}/waves")

    def read_results(batch_ids: range) -> DataFrame:
        return spark.read.schema(_PRUNING_SCHEMA).parquet(
            *(f"{work_dir}/{batch_id}" for batch_id in batch_ids)
        )

    def process_batches(batch_ids: range, earlier: DataFrame) -> None:
        first_batch_df = staged_df.filter(F.col("wave") == batch_ids.start)
        if batch_ids.start:
            earlier = storage.materialize(
                _trim_to_median_candidates(
                    earlier.join(first_batch_df, _SERIES_KEYS, "semi"),
                    len(batch_ids) * batch_size,
                )
            )
        if len(batch_ids) == 1:
            cogrouped = first_batch_df.groupBy(_SERIES_KEYS).cogroup(
                earlier.groupBy(_SERIES_KEYS)
            )
            storage.write_table(
                cogrouped.applyInArrow(_prune_batch, _PRUNING_SCHEMA),
                f"{work_dir}/{batch_ids.start}",
            )
        else:
            first_half = batch_ids[: len(batch_ids) // 2]
            second_half = batch_ids[len(batch_ids) // 2 :]
            process_batches(first_half, earlier)
            process_batches(
                second_half,
                earlier.unionByName(
                    _steps(read_results(first_half).filter(F.col("pruned_at").isNull()))
                ),
            )

    all_batch_ids = range(staged_df.agg(null_to_zero(F.max("wave"))).first()[0] + 1)
    process_batches(all_batch_ids, _steps(curves.limit(0)))
    results_df = read_results(all_batch_ids)
    steps_saved = null_to_zero(F.size("valid_auc") - 1 - F.col("pruned_at")).alias(
        "steps_saved"
    )
    return results_df.select(
        *FOLD_KEYS,
        F.col("pruned_at").isNotNull().alias("pruned"),
        "pruned_at",
        steps_saved,
    )
