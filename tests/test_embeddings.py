"""Tests for contrastive scores against a brute-force reference implementation."""

import numpy as np
import pandas as pd
import pytest

from slicewise.plans.embeddings import contrast, queries
from slicewise.sources.tables import read_table
from tests.helpers import assert_rows_equal, read_arrow_table


def _read_valid_views(data_dir):
    for view in read_arrow_table(data_dir, "view_embeddings").to_pylist():
        vector = np.array(view["embedding"] or [], float)
        if len(vector) == 32 and np.isfinite(vector).all() and vector.any():
            yield view | {"direction": vector / np.sqrt(vector @ vector)}


def _compute_expected_scores(data_dir):
    views = list(_read_valid_views(data_dir))
    for view in views:
        others = [
            other
            for other in views
            if other["batch_id"] == view["batch_id"] and other is not view
        ]
        positives = [
            view["direction"] @ other["direction"]
            for other in others
            if other["pair_no"] == view["pair_no"]
        ]
        negatives = [
            view["direction"] @ other["direction"]
            for other in others
            if other["pair_no"] != view["pair_no"]
        ]
        if len(positives) == 1:
            positive_is_nearest = all(
                positives[0] > similarity for similarity in negatives
            )
            loss = np.log(np.exp(positives + negatives).sum()) - positives[0]
            view_key = view["batch_id"], view["rank_no"], view["view_id"]
            yield *view_key, len(others), positives[0], max(
                negatives, default=None
            ), positive_is_nearest, loss


def test_losses_match_brute_force(spark, any_dir):
    expected = list(_compute_expected_scores(any_dir))
    assert_rows_equal(queries.view_match_quality(spark, any_dir), expected)
    scores = pd.DataFrame(
        [(*score[:2], score[-1]) for score in expected],
        columns=["batch", "rank", "loss"],
    )
    batch_means = scores.groupby("batch").loss.mean()
    rank_losses = scores.groupby(["batch", "rank"]).loss
    by_rank = [
        (batch, rank, len(losses), losses.mean(), batch_means[batch])
        for (batch, rank), losses in rank_losses
    ]
    assert_rows_equal(queries.contrastive_batch_loss(spark, any_dir), by_rank)


@pytest.mark.parametrize("tile_size", [2, 30])
def test_scores_are_independent_of_tile_size(spark, awkward_dir, tile_size):
    views = read_table(spark, awkward_dir, "view_embeddings")
    assert_rows_equal(
        contrast.score_views(views, tile_size=tile_size),
        _compute_expected_scores(awkward_dir),
    )


def test_every_dropped_view_is_reported(spark, awkward_dir):
    views = read_table(spark, awkward_dir, "view_embeddings")
    reported = contrast.unusable_views(views).toPandas()
    assert len(reported) == views.count() - len(list(_read_valid_views(awkward_dir)))
    assert set(reported.defect) == {"missing", "misshapen", "not_finite", "all_zero"}
