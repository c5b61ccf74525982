"""Tests comparing speculative BPE with the tokenizers library."""

from __future__ import annotations

import json
import os
import random
import string
from itertools import product

import numpy as np
import pytest
import tokenizers

from slicewise.llm import queries
from slicewise.llm.bpe import Merges, Tokenizer, default_tokenizer, tokenize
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


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return default_tokenizer(spark)


def test_token_ids_and_decoded_texts_match_library(spark, library, data_dir, tmp_path):
    fragments = [
        *"as'0.=é中😀 \n\t\r\x1c\x85  ²",
        "'s",
        "'ll",
        "  ",
        "the",
        "ing",
        "<|endoftext|>",
        "<|",
    ]
    rng = random.Random(0)
    long_words = [
        "a" * 20_001,
        " " * 5000,
        "=" * 3000,
        "".join(rng.choices("etaoinshr", k=20_000)),
        "ab " * 500_000,
    ]
    unicode_text = "".join(
        f"{chr(code_point)}'s"
        for code_point in [*range(0xD800), *range(0xE000, 0x34000)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(fragments, 2000, 25),
        *long_words,
        unicode_text,
    ]
    texts += read_arrow_table(data_dir, "documents")["text"].to_pylist()
    id_lists = [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    decoded = library.decode_batch(id_lists, skip_special_tokens=False)
    expected = [
        (doc_id, len(ids), digest(ids), digest([decoded[doc_id]]))
        for doc_id, ids in enumerate(id_lists)
    ]
    assert_rows_equal(
        queries.token_round_trip(spark, write_documents(tmp_path, texts)), expected
    )


def test_long_words_with_many_distinct_merges_match_library(spark, library, tokenizer):
    rng = random.Random(0)
    alphabets = (string.ascii_letters, list(map(chr, range(0x4E00, 0x6000))), "acgt")
    texts = ["".join(rng.choices(alphabet, k=300_000)) for alphabet in alphabets]
    actual = [
        row["token_ids"]
        for row in collect_sorted_by_id(tokenize(documents(spark, texts), tokenizer))
    ]
    assert actual == [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def test_pair_is_compatible_iff_reencoding_preserves_it():
    merge_rules = [
        (0, 0),
        (0, 1),
        (256, 256),
        (1, 0),
        (256, 0),
        (257, 257),
        (1, 1),
        (259, 256),
        (257, 0),
        (262, 257),
    ]
    merges = Merges(merge_rules)
    token_bytes = {0: [0], 1: [1]}
    for token, (left, right) in enumerate(merge_rules, 256):
        token_bytes[token] = token_bytes[left] + token_bytes[right]

    def reencode(*tokens: int) -> tuple[int, ...]:
        data = np.array([byte for token in tokens for byte in token_bytes[token]])
        return tuple(merges.apply(data, np.zeros(len(data), int))[0])

    pairs = list(
        product(
            [token for token in token_bytes if reencode(token) == (token,)], repeat=2
        )
    )
    assert merges.compatible(*np.array(pairs).T).tolist() == [
        reencode(*pair) == pair for pair in pairs
    ]


def test_decoding_arbitrary_ids_matches_library(spark, library, tokenizer):
    rng = random.Random(0)
    id_lists = [[], [50256, 99_999]] + [
        [rng.randrange(upper_bound) for _ in range(12)]
        for upper_bound in [256, 50257] * 200
    ]
    df = create_df_from_rows(
        spark,
        [*enumerate(id_lists), (-1, None), (-2, [None, -5, 64])],
        "n int, ids array<int>",
    )
    expected = [
        *enumerate(library.decode_batch(id_lists, skip_special_tokens=False)),
        (-1, ""),
        (-2, "a"),
    ]
    assert_rows_equal(df.select("n", tokenizer.decode("ids")), expected)


def test_tokenize_preserves_rows_and_other_columns(spark, tokenizer):
    docs = create_df_from_rows(
        spark,
        [(None, "a", "x")] * 2 + [(1, None, None)],
        "doc_id int, text string, token_ids string",
    )
    assert_rows_equal(
        tokenize(docs, tokenizer), [(None, "a", [64], 1)] * 2 + [(1, None, [], 0)]
    )
    assert_rows_equal(tokenize(docs.limit(0), tokenizer), [])


def test_rejects_unsupported_tokenizer_config(library):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}})
