"""Tests for estimator optimality, convergence and kernel approximation."""

from itertools import product

import numpy as np
import pytest

from slicewise.models import support_vectors
from slicewise.models.support_vectors import KernelMap, LinearSupportVectorRegressor
from slicewise.sources.tables import create_df_from_rows


@pytest.fixture(scope="module")
def points(spark):
    """Return labeled points with a two-feature interaction, a constant feature, tied values and 10% label noise."""
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 10, (2, 900)).astype(float)
    label = ((a > 3) & (b < 7)) ^ (rng.random(900) < 0.1)
    rows = [(key, a[key], b[key], 1.0, int(label[key]), key % 3) for key in range(900)]
    return create_df_from_rows(
        spark, rows, "key bigint, a double, b double, c double, label int, part int"
    ).coalesce(2)


def test_support_vector_regression_reaches_optimum_despite_outliers(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 10, 400)
    y = 2 * x + 1 + rng.normal(0, 0.3, 400) + 100 * (rng.random(400) < 0.05)
    df = create_df_from_rows(
        spark, zip(x.tolist(), y.tolist()), "x double, y double"
    ).coalesce(2)
    model = LinearSupportVectorRegressor.fit(df, ["x"], "y")

    def objective(slope, intercept):
        return (slope**2 + intercept**2) / 2 + np.maximum(
            np.abs(y - slope * x - intercept) - 0.2, 0
        ).sum()

    grid_losses = [
        objective(*point)
        for point in product(np.linspace(1.9, 2.1, 81), np.linspace(0.5, 1.5, 81))
    ]
    assert (
        objective(model.coefficients["x"], model.intercept) <= min(grid_losses) * 1.001
    )


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(support_vectors, "MAX_PASSES", 2)
    df = spark.range(50).selectExpr("double(id) AS x", "double(id * id) AS y")
    with pytest.raises(RuntimeError, match="not converged"):
        LinearSupportVectorRegressor.fit(df, ["x"], "y")


def test_kernel_map_approximates_rbf_kernel():
    points = np.random.default_rng(2).uniform(-1.5, 1.5, (50, 2))
    mapped = KernelMap.radial(np.zeros(2), np.ones(2), gamma=0.5, seed=0).design(
        points
    )[:, :-1]
    exact_kernel = np.exp(-0.5 * ((points[:, None] - points) ** 2).sum(axis=2))
    np.testing.assert_allclose(mapped @ mapped.T, exact_kernel, atol=0.01)
