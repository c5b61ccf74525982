"""Tests for the tip model's engineered features and Shapley values."""

from math import log1p

import numpy as np
import pytest
from pyspark.sql import functions as F

from slicewise.models import attribution
from slicewise.plans.tips import features, queries
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal


def test_zone_encodings_match_expected_values(spark):
    rows = [
        (1, True, 7, 2.0),
        (2, True, 7, 4.0),
        (3, True, 3, 9.0),
        (4, True, None, None),
        (5, False, 7, 99.0),
    ]
    rows.append((6, False, 8, 1.0))
    trips = create_df_from_rows(
        spark, rows, "id int, known boolean, pulocationid int, tip_amount double"
    )
    assert_rows_equal(
        features.with_zone_encodings(trips, F.col("known")).select(
            "id", "zone_index", "zone_mean_tip"
        ),
        [
            (1, 1, 4.0),
            (2, 1, 2.0),
            (3, 0, 2.0),
            (4, None, 5.0),
            (5, 1, 3.0),
            (6, None, 3.75),
        ],
    )


def test_contribution_tables_skip_quadrature_and_preserve_shapley_values(monkeypatch):
    conditions = {
        feature: attribution.PathCondition(-1.0, feature / 4, 0.6)
        for feature in range(10)
    }
    shallow = attribution.Leaf(2.0, {7: conditions[7], 2: conditions[2]})
    deep = attribution.Leaf(-3.0, conditions)
    rows = np.random.default_rng(0).normal(size=(200, 10))
    tables = attribution.build_contribution_tables([shallow, deep])
    assert list(tables) == [0]
    actual = attribution.shapley_values([shallow, deep], tables, rows)
    np.testing.assert_allclose(
        actual, attribution.shapley_values([shallow, deep], {}, rows), atol=1e-15
    )
    in_bounds = (rows > -1) & (rows <= np.arange(10) / 4)
    predictions = 2.0 * in_bounds[:, [7, 2]].all(axis=1) - 3.0 * in_bounds.all(axis=1)
    np.testing.assert_allclose(
        attribution.base_value([shallow, deep]) + actual.sum(axis=1),
        predictions,
        atol=1e-12,
    )
    monkeypatch.delattr(attribution, "leggauss")
    assert attribution.shapley_values([shallow], tables, rows).any()
