"""Closed-form ridge regression from the moments of the features and target, with the target as the last column."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from slicewise.operators.moments import Moments


@dataclass(frozen=True)
class Ridge:
    """Minimizes the sum of squared errors plus ``penalty`` times the squared coefficients, without scaling."""

    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, rows: Moments, penalty: float = 1.0) -> Ridge:
        """Solve the centred normal equations, which leaves the intercept unpenalized."""
        gram, means = rows.products, np.diag(rows.mean)
        coefficients = np.linalg.solve(
            gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
        )
        return cls(coefficients, float(means[-1] - means[:-1] @ coefficients))

    def evaluate(self, rows: Moments) -> dict[str, float | None]:
        """Compute ``rmse`` and ``r2`` from an evaluation set's moments, which are sufficient for a linear model."""
        residual_weights = np.append(-self.coefficients, 1.0)
        n_rows = rows.n[-1, -1]
        ss_total = rows.products[-1, -1]
        bias = np.diag(rows.mean) @ residual_weights - self.intercept
        sse = max(
            residual_weights @ rows.products @ residual_weights + n_rows * bias**2, 0.0
        )
        return {
            "rmse": float(np.sqrt(sse / n_rows)),
            "r2": float(1 - sse / ss_total) if ss_total > 0 else None,
        }
