"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import re
from collections import defaultdict

from slicewise.llm import queries
from slicewise.llm.decontamination import drop_contaminated, find_benchmark_passages
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal, read_arrow_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    digest,
    documents,
    generate_random_texts,
    write_documents,
    write_table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def _tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower())
    )


def _compute_expected_overlap(
    texts: list[str | None], items: list[str | None]
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, words in enumerate(map(_tokenize, items)):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(str(item_id))
    rows = []
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, words in enumerate(map(_tokenize, texts)):
        spans = [
            (i, i + n)
            for n in ngram_lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        matched_positions = {pos for start, stop in spans for pos in range(start, stop)}
        matched_items = sorted(
            {item for start, stop in spans for item in ngram_index[words[start:stop]]}
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_items),
                digest(matched_items),
                bool(matched_positions),
            )
        )
    return rows


def test_overlap_matches_brute_force(spark, data_dir, tmp_path):
    fragments = ["q ", "Q, ", "zé ", "zÉ_", "7\n", "qq "]
    items = [
        None,
        "",
        "?!",
        "same same",
        "x same",
        *generate_random_texts(fragments[:3], 6, 25, seed=1),
        *generate_random_texts(fragments, 6, 5, seed=2),
    ]
    items += read_arrow_table(data_dir, "benchmark")["text"].to_pylist()
    items.append(" ".join(f"N{i}" for i in range(2009)))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(fragments, 200, 40),
        *generate_random_texts(fragments[:3], 100, 60),
        "w " * 700_000 + items[-1],
    ]
    texts += [
        " ".join(f"n{i}" for i in range(start, start + 10))
        for start in (*range(988, 1003), 1999, 2000)
    ]
    texts += read_arrow_table(data_dir, "documents")["text"].to_pylist()
    write_table(tmp_path, "benchmark", item_id=list(range(len(items))), text=items)
    assert_rows_equal(
        queries.benchmark_overlap(spark, write_documents(tmp_path, texts)),
        _compute_expected_overlap(texts, items),
    )


def test_passage_offsets_refer_to_original_text(spark):
    items = [
        (1, "What is the café's name?", "Blue Moon"),
        (1, None, "Blue Moon"),
        (None, "stray item", None),
    ]
    benchmark_df = create_df_from_rows(
        spark, items, "item_id bigint, question string, answer string"
    )
    text = "😀 Quiz: WHAT is -- the café's\nname!! It's «é» blue_moon. A stray item"
    (row,) = collect_sorted_by_id(
        find_benchmark_passages(
            documents(spark, [text]), benchmark_df, item_texts=("question", "answer")
        )
    )
    passages = [text[passage["start"] : passage["end"]] for passage in row["passages"]]
    assert passages == [
        "WHAT is -- the café's\nname",
        "blue_moon",
        "stray item",
    ] and row["item_ids"] == ["1"]


def test_sharded_benchmark_matches_single_automaton(spark):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS + generate_random_texts(["a ", "b ", "c "], 80, 12) * 2
    )
    benchmark_df = create_df_from_rows(
        spark, enumerate(["a b c", "b c a a", "c c", "a b c"]), ITEMS_SCHEMA
    )
    sharded_df = find_benchmark_passages(
        docs_df, benchmark_df, max_automaton_text_bytes=10
    )
    assert collect_sorted_by_id(sharded_df) == collect_sorted_by_id(
        find_benchmark_passages(docs_df, benchmark_df)
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [
        (None, "clean", "p"),
        (None, "clean", "p"),
        (1, None, None),
        (1, "a leak here", "p"),
    ]
    docs_df = create_df_from_rows(
        spark, rows, "doc_id bigint, text string, passages string"
    )
    benchmark_df = create_df_from_rows(spark, [(0, "Leak")], ITEMS_SCHEMA)
    assert_rows_equal(drop_contaminated(docs_df, benchmark_df), rows[:3])
    assert_rows_equal(drop_contaminated(docs_df, benchmark_df.limit(0)), rows)
    assert_rows_equal(drop_contaminated(docs_df.limit(0), benchmark_df), [])
