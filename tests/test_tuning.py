"""Tests for classifiers and hyperparameter search, using exact results where possible, else held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from slicewise.operators.sampling import stratified_split
from slicewise.plans.tuning import queries, svm_grid
from slicewise.sources.schemas import MEASUREMENT_COLUMNS
from slicewise.sources.tables import read_table
from tests.helpers import read_json


def test_grid_search_converts_rows_to_bounded_blocks_once(spark, monkeypatch):
    block_sizes = []

    def record_block_sizes(blocks_rdd, initial_weights, *args):
        block_sizes.extend(blocks_rdd.map(lambda block: len(block["label"])).collect())
        return initial_weights

    monkeypatch.setattr(svm_grid, "minimize_hinges", record_block_sizes)
    train_df = spark.range(30_000).selectExpr(
        "array(id / 7, id % 9) AS features", "id % 2 AS label", "id % 5 AS fold_id"
    )
    svm_grid._cross_validate_grid(
        train_df.withColumn("fold_id", F.col("fold_id").cast("int")), svm_grid.Grid()
    )
    assert sum(block_sizes) == 30_000
    assert max(block_sizes) <= 2_500
