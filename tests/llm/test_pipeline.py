"""Test the pipeline end to end on a corpus with an injected test case for each stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from slicewise.llm.bpe import default_tokenizer
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal
from tests.llm.corpora import generate_words, write_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, row string"


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    texts = {i: " ".join(generate_words(rng, 80)) for i in range(100)}
    question = " ".join(generate_words(rng, 14))
    clean_texts = {i: texts[i] for i in range(23, 100)} | {
        None: "a text without an id",
        100: None,
    }
    # The insults and the password are synthetic test data.
    injected_texts = {i: f"{texts[i]} you stupid idiot" for i in range(20)}
    injected_texts |= {
        20: f"{texts[20]} {question}",
        21: f"{texts[21]} password=madeup123",
        101: texts[30].upper(),
        102: "",
    }
    rows = [
        (doc_id, text, None, text and len(text), "r")
        for doc_id, text in (clean_texts | injected_texts).items()
        if text != ""
    ]
    rows += [(102, "", None, 0, "r"), rows[0]]
    create_df_from_rows(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_table(
        tmp_path,
        "labels",
        doc_id=list(range(3, 90)),
        toxic=[int(i < 20) for i in range(3, 90)],
    )
    input_dir = write_table(tmp_path, "benchmark", item_id=[0], text=[question])

    result_df = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")
    decoded_text = default_tokenizer(spark).decode("token_ids")
    expected = clean_texts | {21: f"{texts[21]} [SECRET]"}
    actual_df = result_df.select("doc_id", "text", "n_chars", "row", decoded_text)
    assert_rows_equal(
        actual_df,
        [
            (doc_id, text, text and len(text), "r", text or "")
            for doc_id, text in expected.items()
        ],
    )
    assert result_df.filter(
        "round_trips AND n_tokens = size(token_ids)"
    ).count() == len(expected)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            spark.read.parquet(f"{tmp_path}/out/{name}").dtypes
            == create_df_from_rows(spark, [], DOCUMENTS_SCHEMA).dtypes
        )

    failing_stages = [
        (name, lambda *_: pytest.fail("A finished stage ran again."))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out").count() == len(
        expected
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id bigint, toxic int",
        "benchmark": "item_id bigint, text string",
    }
    for name, schema in schemas.items():
        create_df_from_rows(spark, [], schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
