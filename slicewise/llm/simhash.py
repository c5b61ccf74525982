"""Near-duplicate detection with SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments and bucketed by the value of each segment. Two fingerprints within a small
Hamming distance must nearly match in at least one segment. Each bucket therefore probes the buckets within a
small Hamming ball of its own value, and only their members are compared in full.

Identical fingerprints are deduplicated first. Skewed buckets are split into blocks that are compared in separate
tasks, and each task emits only the edges needed to preserve connectivity rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slicewise.functions.columns import ColumnOrName
from slicewise.llm.batches import (
    batch_column,
    sizes_to_offsets,
    ranges,
    reduce_segments,
    chunk_by_size,
    sanitize_text,
)
from slicewise.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from slicewise.llm.words import WHITESPACE_SPLIT_TABLE, Words
from slicewise.operators.joins import join_lookup, broadcast_if_small
from slicewise.sources.storage import checkpoint

BITS = 64
HASH_SEED = 42
BLOCK_SIZE = 1024
_COMPARISONS_PER_BATCH = 1 << 19
# Above this many fingerprints, three-segment buckets get so large that two segments cost less despite more probes.
_THREE_SEGMENT_LIMIT = 1 << 32


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    first_word = ranges(words.bounds[:-1], n_shingles)
    starts = words.starts[first_word]
    stops = words.starts[first_word + np.repeat(lengths, n_shingles)] - 1
    joined = words.joined
    spans = zip(starts.tolist(), stops.tolist())
    hashes = np.array(
        [xxh64_intdigest(joined[start:stop], HASH_SEED) for start, stop in spans],
        np.uint64,
    )
    offsets = sizes_to_offsets(n_shingles)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(BITS):
        n_set = reduce_segments(np.add, hashes.view(np.int64) >> bit & 1, offsets)
        fingerprints |= (2 * n_set > n_shingles).astype(np.int64) << bit
    return pa.array(fingerprints)


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint, setting each bit that is set in the XXH64 of over half the word shingles.

    A text shorter than a shingle is treated as one shingle. Nulls and texts with no words have fingerprint 0.
    """
    return batch_column(
        partial(_compute_fingerprints, shingle_words), sanitize_text(text), "bigint"
    )


class Segment(NamedTuple):
    """A contiguous bit range of a fingerprint and the Hamming radius to search for candidates."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return every XOR mask that flips at most ``radius`` bits."""
        bits = [1 << bit for bit in range(self.width)]
        return [
            sum(flipped)
            for n_flips in range(self.radius + 1)
            for flipped in combinations(bits, n_flips)
        ]


def split_into_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Return segments with the smallest radii that still find every pair within ``max_distance`` bits."""
    if not 2 <= n_segments <= BITS or max_distance < 0:
        raise ValueError(f"Use 2 to {BITS} segments and a distance of 0 or more.")
    widths = [len(range(i, BITS, n_segments)) for i in range(n_segments)]
    radii = [
        (max_distance - i) // n_segments
        for i in range(min(n_segments, max_distance + 1))
    ]
    return [
        Segment(sum(widths[:i]), widths[i], radius) for i, radius in enumerate(radii)
    ]


def _build_index(fingerprints: DataFrame, segments: list[Segment]) -> DataFrame:
    """Assign each fingerprint to one bucket per segment, and split buckets into blocks of about :data:`BLOCK_SIZE`.

    The bucket key is a long with the segment index in the upper 32 bits and the segment value in the lower 32.
    """
    buckets = [
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << width) - 1)
        + (i << 32)
        for i, (shift, width, _) in enumerate(segments)
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    skewed = (
        entries.groupBy("bucket")
        .agg(F.ceil(F.count("*") / BLOCK_SIZE).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    with_counts = join_lookup(
        entries, broadcast_if_small(skewed), ["bucket"], "left"
    ).fillna({"n_blocks": 1})
    block = F.pmod(F.xxhash64("fingerprint"), "n_blocks").alias("block")
    return checkpoint(
        with_counts.groupBy("bucket", "n_blocks", block).agg(
            F.collect_list("fingerprint").alias("members")
        )
    )


def _pair_neighbouring_blocks(index: DataFrame, segments: list[Segment]) -> DataFrame:
    """Pair each block (``members``) with every block in its Hamming ball (``others``), emitting each pair once."""

    def explode_block_ids(count_col: str, start: Column) -> Column:
        return F.explode(F.sequence(start, F.col(count_col) - 1))

    buckets = index.select("bucket", "n_blocks").distinct()
    probe_masks = F.array(
        *(F.lit(np.array(segment.ball(), np.int64)) for segment in segments)
    )
    probes = (
        buckets.withColumn(
            "mask", F.explode(probe_masks[F.shiftright("bucket", 32).cast("int")])
        )
        .select(
            "bucket",
            "n_blocks",
            F.col("bucket").bitwiseXOR(F.col("mask")).alias("other_bucket"),
        )
        .filter("other_bucket >= bucket")
    )
    blocks = index.select("bucket", "block", "members")
    first_other_block = F.when(
        F.col("bucket") == F.col("other_bucket"), F.col("block")
    ).otherwise(0)
    return (
        probes.join(buckets.toDF("other_bucket", "n_other_blocks"), "other_bucket")
        .withColumn("block", explode_block_ids("n_blocks", F.lit(0)))
        .join(blocks, ["bucket", "block"])
        .filter("bucket != other_bucket OR n_blocks > 1 OR size(members) > 1")
        .withColumn(
            "other_block", explode_block_ids("n_other_blocks", first_other_block)
        )
        .join(
            blocks.toDF("other_bucket", "other_block", "others"),
            ["other_bucket", "other_block"],
        )
        .select("members", "others")
    )


def _find_close_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs from paired blocks whose full Hamming distance is at most ``max_distance``."""
    for batch in batches:
        members, others = (column.flatten().to_numpy() for column in batch.columns)
        n_members, n_others = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        starts = np.repeat(sizes_to_offsets(n_others)[:-1], n_members)
        sizes = np.repeat(n_others, n_members)
        for chunk in chunk_by_size(sizes, _COMPARISONS_PER_BATCH):
            left = np.repeat(members[chunk], sizes[chunk])
            right = others[ranges(starts[chunk], sizes[chunk])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield np.stack([left[is_match], right[is_match]])


def group_fingerprints(
    rows: DataFrame, max_distance: int = 4, n_segments: int | None = None
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to rows of ``doc_id`` and ``fingerprint``.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. ``n_segments`` affects
    only performance, and by default is chosen from the number of distinct fingerprints.
    """
    rows = checkpoint(rows.select("doc_id", "fingerprint"))
    distinct = checkpoint(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    segments = split_into_segments(
        n_segments or (3 if distinct.count() <= _THREE_SEGMENT_LIMIT else 2),
        max_distance,
    )
    candidates = _pair_neighbouring_blocks(_build_index(distinct, segments), segments)
    edges = candidates.mapInArrow(
        lambda batches: contract_edges(_find_close_pairs(max_distance, batches)),
        EDGE_SCHEMA,
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = join_lookup(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    return join_lookup(
        rows, components.select("fingerprint", "component_id"), ["fingerprint"]
    )


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for every row.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with
    a null id still connect other rows, and a group with only null ids has a null ``component_id``. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), simhash(text, shingle_words).alias("fingerprint")
    )
    return group_fingerprints(rows, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Ties on id are broken by the text hash, and exact duplicates are reduced to one row. All texts with no words
    belong to the same group. Empty input returns an empty DataFrame.
    """
    key = F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("content"),
    )
    keyed = docs.select(key.alias("doc_id"), F.col(text).alias("text"))
    groups = near_duplicate_groups(
        keyed, shingle_words=shingle_words, max_distance=max_distance
    )
    canonical_keys = groups.filter("doc_id = component_id").select(
        F.col("doc_id").alias("key")
    )
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    deduped = rows.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("copy = 1")
    return deduped.join(canonical_keys.distinct(), "key", "left_semi").select("row.*")
