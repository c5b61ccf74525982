"""Test threshold-based top-k inner product search against brute-force scoring."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest

from slicewise.llm import queries
from slicewise.llm.top_k import SearchLayout, top_inner_products
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal, read_arrow_table
from tests.llm.corpora import write_table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def _compute_expected_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidates = [
            (-sum(map(math.prod, zip(vectors[query_id], vector))), i)
            for i, vector in vectors.items()
            if i != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return rows


def test_embedding_ranking_matches_brute_force(spark, data_dir, tmp_path):
    valid_embeddings = dict(
        enumerate(read_arrow_table(data_dir, "embeddings")["embedding"].to_pylist())
    ) | {-20: [0.0] * 64}
    all_embeddings = valid_embeddings | {
        -40: None,
        -60: [1.0, None],
        -80: [math.nan],
        -100: [math.inf],
        -120: [-math.inf],
    }
    embedding_array = pa.array(all_embeddings.values(), pa.list_(pa.float32()))
    input_dir = write_table(
        tmp_path, "embeddings", vec_id=list(all_embeddings), embedding=embedding_array
    )
    result_df = queries.top_inner_products(spark, input_dir)
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in valid_embeddings.items()
    }
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(
        result_df,
        _compute_expected_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        ),
    )


@pytest.mark.parametrize(
    ("layout", "largest"),
    [
        (SearchLayout(40, 15, 2), 2),
        (SearchLayout(), 1400),
        (SearchLayout(100, 20, 3), 2**13),
        (SearchLayout(7, 100, 5), 2**28),
    ],
)
def test_handles_ties_duplicates_and_large_scores_across_blocks(spark, layout, largest):
    rng = random.Random(0)
    vectors = {
        i: [rng.randint(-largest, largest) for _ in range(rng.randint(0, 4))]
        for i in range(200)
    }
    vectors |= {i: [largest, 1, -1] for i in range(200, 300)}
    vectors_df = create_df_from_rows(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 6, layout=layout
    )
    assert_rows_equal(
        result_df, _compute_expected_top_k(vectors, list(range(0, 300, 7)), 6)
    )


def test_handles_nulls_duplicate_ids_and_small_or_empty_inputs(spark):
    rows = [
        (1, [1], 0),
        (1, [1], 0),
        (2, [-3], 0),
        (2, [-2], 0),
        (None, [9], 0),
        (3, None, 0),
        (4, [None], 0),
    ]
    vectors_df = create_df_from_rows(spark, rows, f"{VECTORS_SCHEMA}, score int")
    result_df = top_inner_products(vectors_df, vectors_df, 5, skip_own=False)
    assert_rows_equal(
        result_df, [(1, 1, 1, 1), (1, 2, 2, -2), (2, 1, 2, 4), (2, 2, 1, -2)]
    )
    assert_rows_equal(top_inner_products(vectors_df, vectors_df.limit(0), 5), [])
    assert_rows_equal(top_inner_products(vectors_df.limit(0), vectors_df, 5), [])
