"""Reports on the view embeddings in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.plans.embeddings import contrast
from slicewise.sources.storage import new_workspace_path, write_table
from slicewise.sources.tables import read_table


def view_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each view's similarity to its positive and to its hardest negative."""
    return contrast.score_views(read_table(spark, data_dir, "view_embeddings"))


def contrastive_batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's loss and each worker's local estimate of it, and write invalid views to JSON."""
    views = read_table(spark, data_dir, "view_embeddings")
    write_table(
        contrast.unusable_views(views),
        new_workspace_path(spark, "unusable-views"),
        "json",
    )
    return contrast.compute_batch_losses(contrast.score_views(views))
