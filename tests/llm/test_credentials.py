"""Test secret detection: strong matches against reference regexes, and linking of weak matches."""

from __future__ import annotations

import re

from slicewise.llm import queries
from slicewise.llm.credentials import find_secrets, redact_secrets
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal, read_arrow_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    digest,
    documents,
    generate_random_texts,
    write_documents,
)

# All credentials in this file are synthetic test data.
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
OPAQUE_TOKEN = "madeUp7Key9ForTests3xQzWvB"
KEY_START = "-----BEGIN RSA PRIVATE KEY-----"
KEY_END = "-----END RSA PRIVATE KEY-----"

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def _find_expected_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_strong_spans_match_reference_regexes(spark, data_dir, tmp_path):
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
        "abc",
        "0123456789ab",
        "AKIA",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts([*fragments, "MADEUP00", "\n\n"], 3000, 16),
        f"é {ACCESS_KEY} " * 60_000,
    ]
    texts += [
        f"{ACCESS_KEY}\n{filler * 300_000}x"
        for filler in (" ", "a", "://a:", "eyJ-", "hf_")
    ]
    texts += [
        f"{KEY_START} {OPAQUE_TOKEN}{' ' * 300_000}{f' {KEY_START}' * 20_000}",
        f"ghp_{OPAQUE_TOKEN}",
    ]
    texts += read_arrow_table(data_dir, "documents")["text"].to_pylist()
    for row, text in zip(
        collect_sorted_by_id(
            queries.secret_spans(spark, write_documents(tmp_path, texts))
        ),
        texts,
        strict=True,
    ):
        expected = _find_expected_spans(text or "")
        assert row["base_sha256"] == digest(expected), text
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(kind in s for s in expected) for kind in REFERENCE_RULES
        ]
        assert set(expected) <= set(row["spans"].split(","))


def test_weak_matches_require_a_linked_match_in_scope(spark):
    cases = {
        "pwd=abc1": [],
        "user=jo": [],
        "pwd=abc1 pwd=abc2": [],
        "user=jo host=db.example.org": [],
        f"{OPAQUE_TOKEN} https://example.org": [],
        "é user=jo\npwd=abc1": ["jo", "abc1"],
        "user=jo\n \npwd=abc1": [],
        "user=jo\r\n[other]\r\npwd=abc1 host=db:5432": ["abc1", "db:5432"],
        f"user=jo {'é' * 194} pwd=abc1": ["jo", "abc1"],
        f"user=jo {'é' * 195} pwd=abc1": ["jo", "abc1"],
        f"pwd=abc1 {'é' * 100_000} user=jo": ["abc1", "jo"],
        f"user=jo {'é' * 195}\n\npwd=abc1": [],
        f"user={OPAQUE_TOKEN}": [],
        "Authorization: Bearer made.up.value": [],
        "curl -H 'Authorization: Bearer made.up.value' https://example.org/v1": [
            "made.up.value",
            "example.org",
        ],
        f"{OPAQUE_TOKEN} {ACCESS_KEY}": [OPAQUE_TOKEN, ACCESS_KEY],
        "postgres://jo:abc1@db.example.org/x": ["jo", "abc1", "db.example.org"],
    }
    rows = collect_sorted_by_id(find_secrets(documents(spark, cases).coalesce(1)))
    assert {
        row["text"]: [row["text"][s["start"] : s["end"]] for s in row["secrets"]]
        for row in rows
    } == cases
    assert rows[-1]["secrets"][1]["linked_roles"] == ["identifier", "endpoint"]


def test_detects_secret_and_identifier_separated_by_long_token(spark):
    # These session credentials are synthetic test data.
    text = f"SecretAccessKey: {OPAQUE_TOKEN}\nSessionToken: {OPAQUE_TOKEN * 30}\nAccessKeyId: ASIA{'MADEUP00' * 2}"
    (scanned_row,) = collect_sorted_by_id(find_secrets(documents(spark, [text])))
    assert OPAQUE_TOKEN in [
        text[span["start"] : span["end"]] for span in scanned_row["secrets"]
    ]
    (redacted_row,) = collect_sorted_by_id(redact_secrets(documents(spark, [text])))
    assert (
        redacted_row["text"]
        == "SecretAccessKey: [SECRET]\nSession[SECRET]\nAccessKeyId: [SECRET]"
    )


def test_redacts_standalone_private_keys_and_tokens(spark):
    secrets = [
        line_break.join([KEY_START, OPAQUE_TOKEN, OPAQUE_TOKEN, "abc=", KEY_END])
        for line_break in ("\r\n", "\\n", " ")
    ]
    secrets += [
        f"{KEY_START}\nProc-Type: 4,ENCRYPTED\n\n{OPAQUE_TOKEN}\n{KEY_END}",
        f"{KEY_START}\n{OPAQUE_TOKEN}",
    ]
    secrets += [
        f"ghp_{OPAQUE_TOKEN}",
        f"xoxb-12-{OPAQUE_TOKEN}",
        f"eyJmadeUpHead.eyJmadeUpClaims.{OPAQUE_TOKEN}",
    ]
    non_secrets = [
        f"Keys begin with {KEY_START} and end with {KEY_END}",
        "hf_hub_download_with_many_retries",
    ]
    non_secrets += [
        f"-----BEGIN PUBLIC KEY-----\n{OPAQUE_TOKEN}\n-----END PUBLIC KEY-----"
    ]
    redacted_rows = collect_sorted_by_id(
        redact_secrets(
            documents(
                spark, [f"é {secret} and so on" for secret in secrets] + non_secrets
            )
        )
    )
    assert [row["text"] for row in redacted_rows] == ["é [SECRET] and so on"] * len(
        secrets
    ) + non_secrets


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [(None, f"é token={'ab' * 15} 😀 {ACCESS_KEY}", "s")] * 2
    rows += [(1, None, None), (2, "", "s"), (3, "fine", "s")]
    docs_df = create_df_from_rows(
        spark, rows, "doc_id bigint, text string, secrets string"
    )
    assert_rows_equal(
        redact_secrets(docs_df), [(None, "é [SECRET] 😀 [SECRET]", "s")] * 2 + rows[2:]
    )
    assert_rows_equal(redact_secrets(docs_df.limit(0)), [])
