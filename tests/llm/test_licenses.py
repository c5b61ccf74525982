"""Test license detection: markers against a brute-force search, and fuzzy matching of notices."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from slicewise.llm import queries
from slicewise.llm.license_notices import NOTICES
from slicewise.llm.licenses import LicenseIndex, find_licenses
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal, read_arrow_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_texts,
    write_documents,
)

LICENSE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}


def _compute_expected_markers(text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower()
    )
    ngrams = (
        (start, b" ".join(words[start : start + length]))
        for length in (2, 3)
        for start in range(len(words) - length + 1)
    )
    matches = [
        (start, LICENSE_PHRASES[ngram])
        for start, ngram in ngrams
        if ngram in LICENSE_PHRASES
    ]
    positions = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        ",".join(labels),
    )


def test_markers_match_brute_force(spark, data_dir, tmp_path):
    fragments = [
        "CC",
        "cc-",
        "by ",
        "General Public ",
        "LICENSE.",
        "all\nrights ",
        "reserved",
        " ",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc",
        "by",
        *generate_random_texts(fragments, 1500, 12),
        "cc by x " * 200_000,
    ]
    texts += read_arrow_table(data_dir, "documents")["text"].to_pylist()
    for row, text in zip(
        collect_sorted_by_id(
            queries.license_labels(spark, write_documents(tmp_path, texts))
        ),
        texts,
        strict=True,
    ):
        assert tuple(row.values())[1:6] == _compute_expected_markers(text)
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0.6 <= row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_every_notice_matches_its_own_template(spark):
    rows = collect_sorted_by_id(
        find_licenses(
            documents(
                spark, [f"Some words. {template} More." for _, template in NOTICES]
            )
        )
    )
    for row, (label, _) in zip(rows, NOTICES):
        assert (label, 1.0) in [
            (match["label"], match["score"]) for match in row["licenses"]
        ]


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    mit_template = "Permission is hereby granted, free of charge, to {} obtaining a copy of this software and associated "
    mit_template += (
        "documentation files (the Software), to deal in the Software {} restriction"
    )
    cases = {
        mit_template.format("any natural or legal person", "without"): ["mit"],
        mit_template.format("any person", "with one"): [],
        mit_template.format("any " * 30, "without"): [],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
        "under the GNU Lesser General Public License, version 3": ["lgpl-3.0", "gpl"],
        "Er kam mit dem Apache, ohne License": [],
    }
    rows = collect_sorted_by_id(find_licenses(documents(spark, cases)))
    assert {
        row["text"]: [match["label"] for match in row["licenses"]] for row in rows
    } == cases


def test_custom_templates_report_offsets_and_preserve_other_columns(spark):
    index = LicenseIndex([("house", "for [internal use] only")], markers=())
    rows = [(None, "😀 For INTERNAL-use only", "x")] * 2 + [(1, None, None)]
    docs_df = create_df_from_rows(
        spark, rows, "doc_id int, text string, licenses string"
    )
    result_df = find_licenses(docs_df, index=index).select(
        "doc_id", "n_words", "licenses.start", F.col("licenses.end")
    )
    assert_rows_equal(result_df, [(None, 5, [6], [18])] * 2 + [(1, 0, [], [])])
    assert find_licenses(docs_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex([("vague", "anything goes")])
