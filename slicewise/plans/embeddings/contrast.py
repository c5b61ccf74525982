"""Contrastive metrics that compare each image view with its positive and its in-batch negatives.

The loss is defined over a view's entire batch, but pairs are never materialized as rows. Each batch is split into
tiles of bounded size. A task multiplies two tiles as matrices and returns partial aggregates per view.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.numbers import all_elements_finite
from slicewise.operators.blocks import to_numpy
from slicewise.operators.joins import join_lookup

DIMENSIONS = 32
TILE_SIZE = 2_048

_VIEW_KEYS = ["batch_id", "rank_no", "view_id"]
_PARTIAL_SUMS_SCHEMA = (
    "batch_id bigint, rank_no int, view_id bigint, n_candidates bigint, exp_sum double, n_mates bigint, "
    "mate_similarity double, negative_similarity double"
)


def _invalid_reason(dimensions: int) -> Column:
    embedding = F.col("embedding")
    return (
        F.when(embedding.isNull(), "missing")
        .when(F.size(embedding) != dimensions, "misshapen")
        .when(~all_elements_finite(embedding), "not_finite")
        .when((F.array_min(embedding) == 0) & (F.array_max(embedding) == 0), "all_zero")
    )


def unusable_views(views: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return views whose embedding is null, the wrong size, non-finite or all zeros, with the reason in ``defect``."""
    return views.select(
        *_VIEW_KEYS, _invalid_reason(dimensions).alias("defect")
    ).filter(F.col("defect").isNotNull())


def _normalize_embeddings(tile: pa.Table) -> np.ndarray:
    vectors = to_numpy(tile["embedding"].combine_chunks()).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _aggregate_tile_similarities(rows: pa.Table) -> pa.Table:
    """Aggregate similarities per view, either between two tiles or within a single tile."""
    tile_ids = rows["tile"].to_numpy()
    tiles = [
        rows.filter(tile_ids == tile_id)
        for tile_id in {tile_ids[0], rows["other_tile"][0].as_py()}
    ]
    if not all(tile.num_rows for tile in tiles):
        return pa.table({})
    similarity = _normalize_embeddings(tiles[0]) @ _normalize_embeddings(tiles[-1]).T
    is_positive_pair = (
        tiles[0]["pair_no"].to_numpy()[:, None] == tiles[-1]["pair_no"].to_numpy()
    )
    if len(tiles) == 1:
        np.fill_diagonal(similarity, -np.inf)
        np.fill_diagonal(is_positive_pair, False)
    positive_indices = np.divmod(
        np.flatnonzero(is_positive_pair), is_positive_pair.shape[1]
    )
    exp_similarity = np.exp(similarity)
    positive_similarity, similarity[positive_indices] = (
        similarity[positive_indices],
        -np.inf,
    )

    def aggregate_tile(axis: int, tile: pa.Table) -> pa.Table:
        aggregates = {
            "n_candidates": np.full(
                len(tile), similarity.shape[1 - axis] - (len(tiles) == 1)
            ),
            "exp_sum": exp_similarity.sum(axis=1 - axis),
            "n_mates": np.bincount(positive_indices[axis], minlength=len(tile)),
            "mate_similarity": np.bincount(
                positive_indices[axis], positive_similarity, len(tile)
            ).astype(float),
            "negative_similarity": similarity.max(axis=1 - axis),
        }
        return pa.table({name: tile[name] for name in _VIEW_KEYS} | aggregates)

    return pa.concat_tables(
        aggregate_tile(axis, tile) for axis, tile in enumerate(tiles)
    )


def score_views(
    views: DataFrame, dimensions: int = DIMENSIONS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Score each valid view that has exactly one positive (another view of the same image) in its batch.

    Returns the cosine similarity to the positive and to the hardest negative, whether the positive is more
    similar, and the ``loss``: the cross-entropy of identifying the positive among all other views in the batch.
    """
    tile_counts = views.groupBy("batch_id").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    tile_pair_key = F.struct(
        "batch_id", F.least("tile", "other_tile"), F.greatest("tile", "other_tile")
    )
    hardest_negative = F.nullif(F.max("negative_similarity"), F.lit(-np.inf))
    return (
        join_lookup(
            views.filter(_invalid_reason(dimensions).isNull()),
            tile_counts.filter(F.col("n_tiles") > 1),
            ["batch_id"],
            "left",
        )
        .withColumn("tile", F.pmod(F.xxhash64("view_id"), n_tiles))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(*_VIEW_KEYS, "pair_no", "embedding", "tile", "other_tile")
        .groupBy(tile_pair_key)
        .applyInArrow(_aggregate_tile_similarities, _PARTIAL_SUMS_SCHEMA)
        .groupBy(*_VIEW_KEYS)
        .agg(
            F.sum("n_mates").alias("n_mates"),
            F.sum("n_candidates").alias("n_candidates"),
            F.sum("mate_similarity").alias("mate_similarity"),
            hardest_negative.alias("hardest_negative"),
            (F.sum("mate_similarity") > F.max("negative_similarity")).alias(
                "mate_is_closest"
            ),
            F.greatest(
                F.log(F.sum("exp_sum")) - F.sum("mate_similarity"), F.lit(0.0)
            ).alias("loss"),
        )
        .filter(F.col("n_mates") == 1)
        .drop("n_mates")
    )


def compute_batch_losses(scores: DataFrame) -> DataFrame:
    """Average the :func:`score_views` loss over each worker's local views and over the whole batch."""
    batch_window = Window.partitionBy("batch_id")
    batch_loss = F.sum(F.col("local_loss") * F.col("n_views")).over(
        batch_window
    ) / F.sum("n_views").over(batch_window)
    local_losses = scores.groupBy("batch_id", "rank_no").agg(
        F.count("*").alias("n_views"), F.avg("loss").alias("local_loss")
    )
    return local_losses.withColumn("batch_loss", batch_loss)
