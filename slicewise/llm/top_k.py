"""Exact top-k inner product search using the three-phase uniform threshold method (Cao and Wang, 2004).

The dimensions are split into ``m`` slices, so each score is the sum of ``m`` partial scores. Each row block has a
local list of partial scores per slice and query.

1. Gather the top entries of every local list. The k-th best total among them is a safe cutoff.
2. Send the cutoff to every block. A row can only reach it if one of its partial scores reaches the uniform
   threshold of cutoff / m, so only those entries are candidates.
3. Look up the candidates' remaining partial scores, and rank only the rows whose exact total reaches the cutoff.

Each task processes one query block and one row block. The cutoff includes the tie-breaking id, so the blocks emit
only slightly more than k rows per query regardless of the number of ties.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.columns import ColumnOrName
from slicewise.operators.joins import broadcast_if_small
from slicewise.sources.storage import materialize

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_SCORES_PER_BATCH = 1 << 19
_SCORE_LIMIT = 1 << 62
# Numeric dtypes, fastest first, mapped to a magnitude below which they represent every integer exactly.
_EXACT_INTEGER_LIMITS = {
    np.float32: 1 << 23,
    np.float64: 1 << 52,
    np.int64: _SCORE_LIMIT,
}

EntryIndices = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for the search. They never affect the result."""

    rows_per_block: int = 8192
    queries_per_block: int = 8192
    n_slices: int = 2


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Map each component x to floor(scale * x). Return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad the vectors of two tables to the same width, using the fastest dtype that keeps all scores exact."""
    columns = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    dimensions = np.arange(max(sizes.max() for sizes in lengths))
    matrices = [
        np.zeros((len(column), len(dimensions)), np.int64) for column in columns
    ]
    for matrix, column, sizes in zip(matrices, columns, lengths):
        matrix[dimensions < sizes[:, None]] = column.flatten().to_numpy()
    score_bound = math.prod(
        np.linalg.norm(matrix.astype(float), axis=1).max() for matrix in matrices
    )
    for dtype, limit in _EXACT_INTEGER_LIMITS.items():
        if score_bound < limit:
            return [matrix.astype(dtype) for matrix in matrices]
    raise OverflowError(
        "Inner products of these vectors may not fit a long; quantize them with a smaller scale."
    )


def _mask_to_indices(mask: np.ndarray) -> EntryIndices:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _select_top_entries(depth: int, lists: np.ndarray, _: pa.Table) -> EntryIndices:
    """Phase one: select the top ``depth`` entries of each list, plus one to allow for a self-match."""
    depth = min(depth + 1, lists.shape[2])
    mask = np.zeros(lists.shape[1:], bool)
    for scores in lists:
        np.put_along_axis(
            mask, np.argpartition(scores, -depth)[:, -depth:], True, axis=1
        )
    return _mask_to_indices(mask)


def _select_above_threshold(lists: np.ndarray, queries: pa.Table) -> EntryIndices:
    """Phase two: select entries where any partial score reaches the uniform threshold, ceil(cutoff / m)."""
    threshold = -(-queries["cutoff"].to_numpy() // len(lists))
    return _mask_to_indices(
        (lists >= threshold.astype(lists.dtype)[:, None]).any(axis=0)
    )


def _search_block(
    selector: Callable[[np.ndarray, pa.Table], EntryIndices],
    top_n: int,
    n_slices: int,
    skip_own: bool,
    queries: pa.Table,
    rows: pa.Table,
) -> Iterator[np.ndarray]:
    """Compute exact scores for the selected candidates, and yield each query's ``top_n`` that reach its cutoff."""
    query_slices, row_slices = (
        np.array_split(matrix, n_slices, axis=1)
        for matrix in _to_padded_matrices(queries, rows)
    )
    row_ids = rows["id"].to_numpy()
    batch_size = max(1, _SCORES_PER_BATCH // len(rows))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        lists = np.empty((n_slices, len(batch), len(rows)), row_slices[0].dtype)
        for left, right, partial_scores in zip(query_slices, row_slices, lists):
            np.matmul(left[start : start + batch_size], right.T, out=partial_scores)
        query_idx, row_idx = selector(lists, batch)
        query_id, cutoff, cutoff_id = (
            batch[name].to_numpy()[query_idx] for name in ("id", "cutoff", "cutoff_id")
        )
        vec_id = row_ids[row_idx]
        score = lists[:, query_idx, row_idx].astype(np.int64).sum(axis=0)
        meets_cutoff = (score > cutoff) | (score == cutoff) & (vec_id <= cutoff_id)
        entries = np.stack([query_id, vec_id, score])[
            :, meets_cutoff & ((query_id != vec_id) | (not skip_own))
        ]
        entries = entries[:, np.lexsort([entries[1], -entries[2], entries[0]])]
        yield entries[
            :,
            np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
            < top_n,
        ]


def _prepare_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed = vectors.select(
        F.col(vec_id).cast("bigint"), F.col(vector).cast("array<bigint>")
    ).toDF("id", "vector")
    valid = typed.filter(F.isnotnull("id") & F.forall("vector", F.isnotnull))
    return materialize(valid.groupBy("id").agg(F.max("vector").alias("vector")))


def _rank_by_score(entries: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return entries.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "vector",
    skip_own: bool = True,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top-scoring rows per query.

    Vectors must contain integers (see :func:`quantize`), and shorter ones are zero-padded. Ties are broken by the
    smaller id. ``skip_own`` excludes the row with the same id as the query. Rows with a null id, vector or
    component are dropped, and ids are deduplicated by keeping the greatest vector. Other columns are ignored.
    The result is empty if either input is empty.
    """
    queries, rows = _prepare_vectors(queries, vec_id, vector), _prepare_vectors(
        rows, vec_id, vector
    )
    n_blocks = {
        "query_block": max(1, math.ceil(queries.count() / layout.queries_per_block)),
        "row_block": max(1, math.ceil(rows.count() / layout.rows_per_block)),
    }

    def group_by_blocks(df: DataFrame, block_col: str, other_col: str):
        bucketed = df.withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks[block_col])).cast("int")
        )
        return bucketed.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_col] - 1)))
        ).groupBy(*n_blocks)

    def search(
        query_df: DataFrame,
        selector: Callable[[np.ndarray, pa.Table], EntryIndices],
        top_n: int,
    ) -> DataFrame:
        def search_cogroup(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            results = [np.empty((3, 0), np.int64)]
            if len(query_block) and len(row_block):
                results += _search_block(
                    selector, top_n, layout.n_slices, skip_own, query_block, row_block
                )
            return pa.table(
                list(np.hstack(results)), names=["query_id", "vec_id", "score"]
            )

        pairs = group_by_blocks(query_df, "query_block", "row_block").cogroup(
            group_by_blocks(rows, "row_block", "query_block")
        )
        return _rank_by_score(pairs.applyInArrow(search_cogroup, _SCORES_SCHEMA))

    # Rows are hash-partitioned, so a block rarely holds more than twice its expected share of the top k.
    no_cutoff = {"cutoff": F.lit(-_SCORE_LIMIT), "cutoff_id": F.lit(0).cast("bigint")}
    candidates = search(
        queries.withColumns(no_cutoff),
        partial(_select_top_entries, k),
        min(k, 2 * k // n_blocks["row_block"] + 1),
    )
    cutoffs = (
        candidates.filter(F.col("rank") == k)
        .select("query_id", "score", "vec_id")
        .toDF("id", *no_cutoff)
    )
    with_cutoffs = queries.join(broadcast_if_small(cutoffs), "id", "left")
    with_cutoffs = with_cutoffs.withColumns(
        {name: F.coalesce(name, default) for name, default in no_cutoff.items()}
    )
    return search(with_cutoffs, _select_above_threshold, k).filter(F.col("rank") <= k)
