"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from slicewise.llm import components, queries, simhash
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal, read_arrow_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    write_documents,
)


def _compute_expected_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def _compute_expected_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    group_ids = np.arange(len(values))
    while not np.array_equal(
        group_ids,
        next_group_ids := np.where(adjacency, group_ids, len(values)).min(axis=1),
    ):
        group_ids = next_group_ids
    return group_ids.tolist()


def test_near_duplicate_groups_match_brute_force(spark, data_dir, tmp_path):
    long_text = " ".join(generate_words(random.Random(0), 300_000))
    texts = [*EDGE_CASE_TEXTS, "A b", "a\x0bB", long_text, f"{long_text} more"]
    texts += read_arrow_table(data_dir, "documents")["text"].to_pylist()
    fingerprints = list(map(_compute_expected_fingerprint, texts))
    expected = zip(
        range(len(texts)),
        map("{:016x}".format, fingerprints),
        _compute_expected_groups(fingerprints, 4),
    )
    assert_rows_equal(
        queries.near_duplicate_groups(spark, write_documents(tmp_path, texts)), expected
    )


@pytest.mark.parametrize(("n_segments", "max_distance"), [(2, 4), (3, 4), (4, 2)])
def test_finds_all_matches_in_oversized_buckets(
    spark, monkeypatch, n_segments, max_distance
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 5)
    rng = random.Random(n_segments)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < 900:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df_from_rows(
        spark, enumerate(signed_fingerprints), "doc_id bigint, fingerprint bigint"
    )
    result_df = simhash.group_fingerprints(fingerprints_df, max_distance, n_segments)
    assert_rows_equal(
        result_df.select("doc_id", "component_id"),
        enumerate(_compute_expected_groups(fingerprints, max_distance)),
    )


def test_connected_components_span_partitions_and_buffer_flushes(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 4)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    shuffled_nodes = random.Random(0).sample(range(60), 60)
    chains = shuffled_nodes[:45], shuffled_nodes[45:]
    edges = [
        sorted(pair, reverse=True) for chain in chains for pair in zip(chain, chain[1:])
    ]
    result_df = components.connected_components(
        create_df_from_rows(session, edges * 2, components.EDGE_SCHEMA)
    )
    assert_rows_equal(
        result_df,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "one two", "a"),
        (3, "one two", "a"),
        (5, "ONE  two", "b"),
        (None, "one two", "c"),
        (3, "else", "d"),
    ]
    rows += [
        (None, "unnamed", "e"),
        (None, "also unnamed", None),
        (7, None, "f"),
        (8, "", "g"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        create_df_from_rows(spark, rows, "doc_id bigint, text string, key string")
    )
    assert_rows_equal(deduplicated_df, [rows[i] for i in (0, 4, 5, 6, 7)])


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
