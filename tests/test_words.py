"""Tests for word statistics."""

from collections import Counter

import pytest

from slicewise.plans.words import counting, queries, sql
from slicewise.sources.tables import read_table, create_df_from_rows
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_reports,
    get_physical_plan,
    read_json,
)


@parametrize_reports(
    (queries.top_words, sql.TOP_WORDS),
    (queries.word_bucket_summary, sql.BUCKET_SUMMARY),
    (queries.chunk_word_stats, sql.CHUNK_STATISTICS),
)
def test_report_matches_reference_sql(spark, any_dir, report, statement):
    assert_matches_sql(report(spark, any_dir), any_dir, statement)


def test_word_counts_match_reference_sql(spark, any_dir):
    assert_matches_sql(
        counting.word_counts(read_table(spark, any_dir, "documents")),
        any_dir,
        sql.WORD_COUNTS,
    )


def test_file_word_counts_are_validated_and_summarized(spark, tmp_path):
    texts = {"a.txt": "to be\r\n\n  or not\xa0to be\n", "b.txt": "Être, to"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    counts = counting.count_words_in_files(
        spark, [f"{tmp_path}/{name}" for name in texts], f"{tmp_path}/out", repeat=3
    )
    assert_rows_equal(counts, Counter(" ".join(texts.values()).split() * 3).items())
    summary = read_json(tmp_path / "out/summary.json")
    assert summary["matches_direct_count"]
    assert summary["top_words"][:3] == [["to", 9], ["be", 6], ["not", 3]]


def test_validation_detects_incorrect_counts(spark, tmp_path, monkeypatch):
    (tmp_path / "a.txt").write_text("a a b c")
    original_word_counts = counting.word_counts
    monkeypatch.setattr(
        counting,
        "word_counts",
        lambda df: original_word_counts(df).replace({"a": "b", "b": "a"}),
    )
    counting.count_words_in_files(spark, [f"{tmp_path}/a.txt"], f"{tmp_path}/out")
    assert read_json(tmp_path / "out/summary.json")["matches_direct_count"] is False
    assert read_json(tmp_path / "out/summary.json")["wrong_words"] == ["a", "b"]


def test_blank_files_are_rejected(spark, tmp_path):
    (tmp_path / "a.txt").write_text(" \n\t\n")
    with pytest.raises(ValueError, match="no text"):
        counting.count_words_in_files(spark, [f"{tmp_path}/a.txt"], f"{tmp_path}/out")


def test_chunk_statistics_match_known_values(spark):
    texts = {9: "z", 2: "b a", 3: " ", 4: None, 5: "a c b", 7: "d d d"}
    chunks = counting.compute_chunk_statistics(
        create_df_from_rows(spark, texts.items(), "doc_id bigint, text string")
    )
    assert_rows_equal(chunks, [(0, 2, 3, 8, ["d", "b", "a"]), (1, 9, 1, 1, ["z"])])


def test_chunk_tokenization_matches_word_counts_without_explode(spark):
    # Synthetic input: every code point up to U+3FFF, separated by the letter "x".
    documents = create_df_from_rows(
        spark, [(1, "x".join(map(chr, range(0x4000))))], "doc_id bigint, text string"
    )
    chunks = counting.compute_chunk_statistics(documents, how_many=100)
    assert "Generate" not in get_physical_plan(chunks)
    counts, (chunk,) = dict(counting.word_counts(documents).collect()), chunks.collect()
    assert (chunk.num_tokens, set(chunk.top_words)) == (
        sum(counts.values()),
        set(counts),
    )
