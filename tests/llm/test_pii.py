"""Test PII detection: strict matches against reference regexes, and the classifier on held-out sentences."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from slicewise.llm import pii, queries
from slicewise.llm.pii_examples import generate_synthetic_examples
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal, get_physical_plan, read_arrow_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    digest,
    documents,
    generate_random_texts,
    write_documents,
)

# All addresses, numbers and dates in this file are synthetic test data.


def _is_valid_card_number(value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def _find_expected_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_default_model(spark)


def test_strict_spans_match_reference_regexes(spark, data_dir, tmp_path):
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        "+",
        "_",
        " ",
        "é",
        "😀",
        "x",
        "1",
        "0",
        "255",
        "256",
        "1.2.3.4",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
        "+49",
        "00000000000000000000007",
        "0000",
        "(",
        "\n",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + generate_random_texts(fragments, 1500, 14)
        + read_arrow_table(data_dir, "documents")["text"].to_pylist()
    )
    rows = collect_sorted_by_id(
        queries.personal_data_spans(spark, write_documents(tmp_path, texts))
    )
    for row, text in zip(rows, texts, strict=True):
        expected = _find_expected_spans(text or "")
        assert row["base_sha256"] == digest(expected), text
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(kind in s for s in expected) for kind in REFERENCE_RULES
        ]
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected
        assert re.search("[0-9@]", text or "") or row["spans"] == ""


def test_context_distinguishes_pii_from_false_positives(spark, model):
    cases = {
        "Né à Paris 😀, please call 2025550147 after six": "Né à Paris 😀, please call [PHONE] after six",
        "Your order 2025550147 has left": None,
        "She was born on 1984-03-12 in a village": "She was born on [BIRTH_DATE] in a village",
        "First published 1984-03-12 in a magazine": None,
        "The SSN 123-45-6789 is void": "The SSN [NATIONAL_ID] is void",
        "ask jo [at] example [dot] org about it": "ask [EMAIL] about it",
        "Pay by card 4111 1111 1111 1111 12/29": "Pay by card [CARD] 12/29",
        "It took until 12:30:45 to count 123456789 bytes": None,
        "a@b.org or +1 202 555 0147, from 10.0.0.1.": "[EMAIL] or [PHONE], from [IP].",
        "overlap 10.0.0.1@example.org!": "overlap [EMAIL]!",
    }
    redacted_rows = collect_sorted_by_id(
        pii.redact_personal_data(documents(spark, cases), model)
    )
    assert [row["text"] for row in redacted_rows] == [
        redacted_text or text for text, redacted_text in cases.items()
    ]


def test_held_out_sentences_are_annotated_correctly(spark, model):
    rows = (
        pii.find_personal_data(generate_synthetic_examples(spark, 1000, seed=1), model)
        .toArrow()
        .to_pylist()
    )
    predicted_spans = [
        [
            {name: span[name] for name in ("kind", "start", "end")}
            for span in row["personal_data"]
        ]
        for row in rows
    ]
    assert (
        np.mean([spans == row["spans"] for spans, row in zip(predicted_spans, rows)])
        > 0.95
    )


def test_long_and_adversarial_texts_are_fully_scanned(spark, model):
    texts = [
        filler * 100_000 + " x@example.org" for filler in ("a", "7", "1 ", "a.", "+1")
    ] + ["é x@example.org " * 20_000]
    result_df = pii.find_personal_data(documents(spark, texts), model)
    last_span = F.element_at("personal_data", -1)
    assert_rows_equal(
        result_df.select(F.size("personal_data"), last_span["end"]),
        [(t.count("@"), len(t.rstrip())) for t in texts],
    )


def test_preserves_other_columns_nulls_and_duplicate_rows(spark, model):
    rows = [(None, "a@b.org", 1, "r"), (None, "a@b.org", 1, "r"), (2, None, None, None)]
    docs_df = create_df_from_rows(
        spark, rows, "doc_id bigint, text string, span int, personal_data string"
    )
    assert_rows_equal(
        pii.redact_personal_data(docs_df, model),
        [(None, "[EMAIL]", 1, "r")] * 2 + rows[2:],
    )
    result_df = pii.find_personal_data(docs_df.where("span = 7"), model)
    assert result_df.columns == docs_df.columns and result_df.count() == 0


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model, data_dir):
    plan = get_physical_plan(
        pii.find_personal_data(
            spark.read.parquet(f"{data_dir}/documents.parquet"), model
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_untrained_model_redacts_only_strict_spans(spark):
    untrained_model = pii.fit_pii_model(generate_synthetic_examples(spark, 0))
    redacted_df = pii.redact_personal_data(
        documents(spark, ["call 2025550147 or a@b.org"]), untrained_model
    )
    assert_rows_equal(redacted_df, [(0, "call 2025550147 or [EMAIL]")])


def test_threshold_trades_off_false_negatives_and_false_positives():
    probabilities = np.array([0.1, 0.4, 0.4, 0.4, 0.9])
    labels = np.array([0, 0, 0, 1, 1])
    assert 0.4 < pii.find_best_threshold(probabilities, labels, miss_cost=1) <= 0.9
    assert 0.1 < pii.find_best_threshold(probabilities, labels, miss_cost=3) <= 0.4
