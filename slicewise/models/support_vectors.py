"""Support vector regression and classification. Spark ML provides only a linear classifier.

Both minimize half the squared weight norm plus C times the total hinge loss. Each pass replaces the hinge
losses with quadratic upper bounds at the current weights and solves the resulting least-squares problem, which
lowers the objective. Momentum halves the number of passes, and multiple models can share each pass.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.operators.blocks import Block, Sums, matrix_function, sum_blocks
from slicewise.operators.reshape import require_columns
from slicewise.sources import storage

# Convergence threshold for the objective's relative decrease per pass. Fitting fails if not reached in MAX_PASSES.
_TOLERANCE = 1e-4
MAX_PASSES = 1_000
# Caps the curvature of the quadratic bound for rows at the hinge point, to avoid amplifying rounding errors.
_MIN_DISTANCE = 0.01

Weights = Mapping[Hashable, np.ndarray]


def hinge_sums(
    design: np.ndarray, sign: Any, offset: Any, weights: np.ndarray
) -> np.ndarray:
    """Sum the loss ``max(0, offset - sign * design @ weights)`` and the normal equations of its quadratic bound."""
    slack = offset - sign * (design @ weights)
    distance = np.maximum(np.abs(slack), _MIN_DISTANCE)
    weighted = design.T * np.sqrt(0.5 / distance)
    rhs = design.T @ (sign * (offset + distance) / (2 * distance))
    return np.concatenate(
        [[np.maximum(slack, 0).sum()], rhs, (weighted @ weighted.T).ravel()]
    )


@dataclass
class _FitState:
    """One model's optimizer state: its best ``weights`` so far and the lookahead point ``probe`` to evaluate next."""

    penalty: float
    weights: np.ndarray
    probe: np.ndarray
    objective: float = np.inf
    streak: int = 0
    finished: bool = False

    def advance(self, sums: np.ndarray) -> None:
        rhs, *gram = self.penalty * sums[1:].reshape(-1, len(self.probe))
        objective = self.probe @ self.probe / 2 + self.penalty * sums[0]
        if objective > self.objective and self.streak > 1:
            # The step overshot, so reset the momentum and restart from the best weights.
            self.probe, self.streak = self.weights, 0
            return
        new_weights = np.linalg.solve(np.eye(len(self.probe)) + gram, rhs)
        self.finished = self.objective - objective <= _TOLERANCE * objective
        self.probe = new_weights + self.streak / (self.streak + 3) * (
            new_weights - self.weights
        )
        self.weights, self.objective, self.streak = (
            new_weights,
            objective,
            self.streak + 1,
        )


def minimize_hinges(
    rows: DataFrame | RDD[Block],
    start: Weights,
    penalties: Mapping[Hashable, float],
    compute_sums: Callable[[Weights, Block], Sums],
) -> Weights:
    """Fit several models to convergence; ``compute_sums`` returns a block's :func:`hinge_sums` per active model."""
    states = {
        name: _FitState(penalties[name], weights, weights)
        for name, weights in start.items()
    }
    for _ in range(MAX_PASSES):
        lookahead_weights = {
            name: state.probe for name, state in states.items() if not state.finished
        }
        sums = sum_blocks(
            rows, list(lookahead_weights), partial(compute_sums, lookahead_weights)
        )
        if not sums:
            raise ValueError("There are no rows to train on.")
        for name, model_sums in sums.items():
            states[name].advance(model_sums)
        if all(state.finished for state in states.values()):
            return {name: state.weights for name, state in states.items()}
    raise RuntimeError(
        f"The fit has not converged in {MAX_PASSES} passes; scale the features or lower the penalty."
    )


@dataclass(frozen=True)
class LinearSupportVectorRegressor:
    """A linear model that ignores errors up to ``epsilon`` and penalizes larger ones linearly."""

    coefficients: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        target: str,
        penalty: float = 1.0,
        epsilon: float = 0.2,
    ) -> LinearSupportVectorRegressor:
        """Fit the model. All feature and target values must be finite."""

        def compute_sums(weights: Weights, block: Block) -> Sums:
            design, y = block["design"], block["target"]
            lower_sums, upper_sums = (
                hinge_sums(design, sign, sign * y - epsilon, weights[target])
                for sign in (1, -1)
            )
            return {target: lower_sums + upper_sums}

        train_df = rows.select(
            F.array(*features, F.lit(1.0)).alias("design"),
            F.col(target).alias("target"),
        )
        with storage.cached(train_df):
            fitted = minimize_hinges(
                train_df,
                {target: np.zeros(len(features) + 1)},
                {target: penalty},
                compute_sums,
            )
        *coefficients, intercept = fitted[target].tolist()
        return cls(dict(zip(features, coefficients)), intercept)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, or raise an error listing any missing feature columns."""
        require_columns(rows, self.coefficients, "features")
        terms = (F.col(name) * weight for name, weight in self.coefficients.items())
        return rows.withColumn("prediction", sum(terms, F.lit(self.intercept)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``."""
        storage.write_json(spark, f"{path}/weights.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearSupportVectorRegressor:
        """Load a saved model."""
        return cls(**storage.read_json(spark, f"{path}/weights.json"))


@dataclass(frozen=True)
class KernelMap:
    """Standardizes features and maps them to a space in which the kernel is a dot product.

    ``gamma=None`` selects the linear kernel. Otherwise the RBF kernel is approximated by the Nystroem
    method, using similarities to a small set of ``landmarks``.
    """

    mean: np.ndarray
    factor: np.ndarray
    gamma: float | None = None
    landmarks: np.ndarray | None = None
    projection: np.ndarray | None = None

    @classmethod
    def radial(
        cls,
        mean: np.ndarray,
        factor: np.ndarray,
        gamma: float,
        seed: int,
        size: int = 48,
    ) -> KernelMap:
        """Build an RBF map from ``size`` random landmarks spread slightly wider than standardized data."""
        landmarks = np.random.default_rng(seed).normal(
            scale=1.25, size=(size, len(mean))
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        above_cutoff = eigenvalues > 1e-9 * eigenvalues[-1]
        return cls(
            mean,
            factor,
            gamma,
            landmarks,
            eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]),
        )

    @property
    def width(self) -> int:
        """The number of columns in the design matrix."""
        return 1 + (len(self.mean) if self.gamma is None else self.projection.shape[1])

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build a column-major design matrix of the mapped features, followed by an intercept column."""
        scaled = (features - self.mean) * self.factor
        columns = np.empty((self.width, len(features)))
        if self.gamma is None:
            columns[:-1] = scaled.T
        else:
            np.matmul(
                self.projection.T,
                _rbf_kernel(self.landmarks, scaled, self.gamma),
                out=columns[:-1],
            )
        columns[-1] = 1
        return columns.T


def _rbf_kernel(left: np.ndarray, right: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the pairwise RBF kernel matrix, using a single matrix product for all exponents."""
    factors = gamma * np.vstack(
        [2 * left.T, -(left**2).sum(axis=1), -np.ones(len(left))]
    )
    exponents = factors.T @ np.vstack(
        [right.T, np.ones(len(right)), (right**2).sum(axis=1)]
    )
    return np.exp(exponents, out=exponents)


@dataclass(frozen=True)
class SupportVectorClassifier:
    """A fitted binary classifier for labels 0 and 1, including its feature scaling."""

    kernel: KernelMap
    weights: np.ndarray

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from the ``features`` array column."""
        margin = matrix_function(
            lambda features: self.kernel.design(features) @ self.weights,
            F.col("features"),
        )
        return rows.withColumn("prediction", (margin > 0).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``."""
        storage.write_json(spark, f"{path}/weights.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SupportVectorClassifier:
        """Load a saved model."""
        saved = storage.read_json(spark, f"{path}/weights.json")
        kernel = {
            key: np.array(value) if isinstance(value, list) else value
            for key, value in saved["kernel"].items()
        }
        return cls(KernelMap(**kernel), np.array(saved["weights"]))
