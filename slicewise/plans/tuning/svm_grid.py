"""Cross-validated grid search for a support vector classifier. All fits share each pass over the data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import product
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.models.support_vectors import (
    KernelMap,
    SupportVectorClassifier,
    Weights,
    hinge_sums,
    minimize_hinges,
)
from slicewise.operators.blocks import Block, cached_blocks, sum_blocks
from slicewise.operators.metrics import classification_report, confusion_matrix
from slicewise.operators.moments import Moments, moments_by_part
from slicewise.operators.partitions import rebalance_small_scan
from slicewise.operators.sampling import stratified_split
from slicewise.plans.samples.cleaning import AXES, POINT_TYPES, usable_samples
from slicewise.sources import storage
from slicewise.sources.tables import read_csv, create_df_from_records
from slicewise.tracking.runs import RunStore

# Sentinel fold ID for fits trained on all folds, so the best parameters need no separate refit.
_NO_FOLD = -1
# Sized so that a block's design matrix stays in the CPU cache while all penalties are evaluated.
_BLOCK_ROWS = 2_500

_RESULTS_SCHEMA = (
    "kernel string, penalty_c double, gamma string, n_rows bigint, majority_share double, cv_accuracy double, "
    "is_best boolean, test_accuracy double, test_macro_f1 double"
)

# Kernel maps are keyed by (held-out fold, gamma), with gamma None if linear. Fit keys append the penalty.
Kernels = Mapping[tuple[int, float | None], KernelMap]


@dataclass(frozen=True)
class Grid:
    """The hyperparameters to search. A gamma of ``scale`` means ``1 / n_features`` on standardized features."""

    kernels: Sequence[str] = ("linear", "rbf")
    penalties: Sequence[float] = (0.1, 1.0, 10.0, 100.0)
    gammas: Sequence[str] = ("scale", "0.1", "0.01", "0.001")
    folds: int = 5
    test_share: float = 0.25
    seed: int = 0


def _resolve_gamma(kernel: str, gamma: str) -> float | None:
    if kernel == "linear":
        return None
    return 1 / len(AXES) if gamma == "scale" else float(gamma)


def _build_kernel_maps(train_df: DataFrame, grid: Grid) -> Kernels:
    """Build a kernel map for each held-out fold and gamma, fitting the scaling on its training folds only."""
    fold_moments = moments_by_part(
        train_df,
        [F.col("features")[axis] for axis in range(len(AXES))],
        F.col("fold_id"),
    )
    if len(fold_moments) < grid.folds:
        raise ValueError(f"There are too few points for {grid.folds} folds.")
    gammas = dict.fromkeys(
        _resolve_gamma(*params) for params in product(grid.kernels, grid.gammas)
    )
    kernels = {}
    for fold, gamma in product((*fold_moments, _NO_FOLD), gammas):
        scaling = reduce(
            Moments.merged,
            (
                moments
                for other_fold, moments in fold_moments.items()
                if other_fold != fold
            ),
        ).scaling()
        kernels[fold, gamma] = (
            KernelMap(*scaling)
            if gamma is None
            else KernelMap.radial(*scaling, gamma, grid.seed)
        )
    return kernels


def _iter_fit_inputs(
    kernels: Kernels, block: Block, weights: Weights, held_out: bool
) -> Iterator[tuple]:
    """Yield each fit's key, design matrix and signed labels for a block's training or held-out rows."""
    for (fold, gamma), kernel in kernels.items():
        if fit_keys := [key for key in weights if key[:2] == (fold, gamma)]:
            indices = np.flatnonzero((block["fold_id"] == fold) == held_out)
            design, labels = (
                kernel.design(block["features"].T.take(indices, axis=1).T),
                2.0 * block["label"][indices] - 1,
            )
            yield from ((key, design, labels) for key in fit_keys)


def _compute_training_sums(kernels: Kernels, weights: Weights, block: Block) -> dict:
    fit_inputs = _iter_fit_inputs(kernels, block, weights, held_out=False)
    return {
        key: hinge_sums(design, labels, 1.0, weights[key])
        for key, design, labels in fit_inputs
    }


def _count_held_out_correct(kernels: Kernels, weights: Weights, block: Block) -> dict:
    fit_inputs = _iter_fit_inputs(kernels, block, weights, held_out=True)
    correct_masks = {
        key: (design @ weights[key] > 0) == (labels > 0)
        for key, design, labels in fit_inputs
    }
    return {
        key: np.array([is_correct.sum(), len(is_correct)])
        for key, is_correct in correct_masks.items()
    }


def _cross_validate_grid(
    train_df: DataFrame, grid: Grid
) -> tuple[list[dict], SupportVectorClassifier]:
    """Return each candidate's mean CV accuracy, with the best flagged, and the best model fitted on all folds."""
    kernels = _build_kernel_maps(train_df, grid)
    initial_weights = {
        (*kernel_key, penalty): np.zeros(kernel.width)
        for kernel_key, kernel in kernels.items()
        for penalty in grid.penalties
    }
    with cached_blocks(
        rebalance_small_scan(train_df.select("features", "label", "fold_id")),
        _BLOCK_ROWS,
    ) as blocks:
        weights = minimize_hinges(
            blocks,
            initial_weights,
            {key: key[2] for key in initial_weights},
            partial(_compute_training_sums, kernels),
        )
        accuracy_counts = sum_blocks(
            blocks, list(weights), partial(_count_held_out_correct, kernels, weights)
        )
    results = []
    for kernel, penalty, gamma in product(grid.kernels, grid.penalties, grid.gammas):
        accuracy = fmean(
            np.divide(*accuracy_counts[fold, _resolve_gamma(kernel, gamma), penalty])
            for fold in range(grid.folds)
        )
        results.append(
            {
                "kernel": kernel,
                "penalty_c": penalty,
                "gamma": gamma,
                "cv_accuracy": accuracy,
            }
        )
    best = max(results, key=lambda result: result["cv_accuracy"])
    kernel_key = (_NO_FOLD, _resolve_gamma(best["kernel"], best["gamma"]))
    best_model = SupportVectorClassifier(
        kernels[kernel_key], weights[*kernel_key, best["penalty_c"]]
    )
    return [result | {"is_best": result is best} for result in results], best_model


def run_grid_search(
    csv_path: str, run_store: RunStore, grid: Grid = Grid()
) -> DataFrame:
    """Tune a classifier on a CSV file's valid samples and evaluate it on a test split; return one row per candidate.

    The run stores the grid results as CSV, the best model with its scaling, and its confusion matrix and report.
    """
    samples = usable_samples(read_csv(run_store.spark, csv_path, POINT_TYPES), AXES)
    labelled = samples.select(
        "sample_id", F.array(*AXES).alias("features"), F.col("y").alias("label")
    )
    split_df = storage.checkpoint(
        stratified_split(
            labelled,
            "sample_id",
            "label",
            grid.test_share,
            0,
            folds=grid.folds,
            seed=grid.seed,
        )
    )
    class_counts = [row["count"] for row in split_df.groupBy("label").count().collect()]
    with run_store.start("tune", asdict(grid)) as run:
        run.inputs = [
            {
                "path": csv_path,
                "context": "training",
                "rows": sum(class_counts),
                "columns": POINT_TYPES,
            }
        ]
        results, best_model = _cross_validate_grid(
            split_df.filter(F.col("subset") != "test"), grid
        )
        best_model.save(run_store.spark, run.path("model"))
        confusion = confusion_matrix(
            best_model.predict(split_df.filter(F.col("subset") == "test"))
        )
        report = classification_report(
            storage.write_and_read(confusion, run.path("confusion_matrix"), "json")
        )
        scores = storage.write_and_read(
            report, run.path("class_report"), "json"
        ).first()
        best = next(result for result in results if result["is_best"])
        best |= {"test_accuracy": scores.accuracy, "test_macro_f1": scores.macro_f1}
        dataset_stats = {
            "n_rows": sum(class_counts),
            "majority_share": max(class_counts) / sum(class_counts),
        }
        results_df = create_df_from_records(
            run_store.spark,
            [result | dataset_stats for result in results],
            _RESULTS_SCHEMA,
        )
        storage.write_table(results_df.coalesce(1), run.path("grid.csv"), "csv")
        run.model_uri, run.tags = run.path("model"), {
            name: best[name] for name in ("kernel", "penalty_c", "gamma")
        }
        run.metrics = {
            name: best[name]
            for name in ("cv_accuracy", "test_accuracy", "test_macro_f1")
        }
    return results_df
