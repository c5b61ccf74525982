"""Edge case tests for column expressions."""

import sys
from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from slicewise.functions import json_values, numbers, randomness, text, times, vectors
from slicewise.sources.tables import create_df_from_rows


@pytest.fixture
def apply(spark):
    def evaluate(function, data_type, values):
        df = create_df_from_rows(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [row[0] for row in df.select(function("x")).collect()]

    return evaluate


def test_number_nulls_nan_and_finite_also_nulls_infinity(apply):
    values = [1.5, nan, inf, -inf, None]
    assert apply(numbers.number, "double", values) == [1.5, None, inf, -inf, None]
    assert apply(numbers.finite, "double", values) == [1.5, None, None, None, None]
    assert apply(numbers.number, "string", ["2", "two", None]) == [2.0, None, None]


def test_floor_and_ceil_fractions_are_exact(apply):
    assert apply(
        lambda n: numbers.floor_fraction_of(n, 0.29), "bigint", [100, 99, 10**17]
    ) == [29, 28, 29 * 10**15]
    assert apply(
        lambda n: numbers.ceil_fraction_of(n, 0.07), "bigint", [100, 101, 0]
    ) == [7, 8, 0]


def test_only_plain_decimals_are_parsed(apply):
    strings = [
        "1",
        "-.5",
        "2e3",
        "1d",
        "NaN",
        "Infinity",
        "1e999",
        " 1",
        "1\n",
        "",
        None,
    ]
    assert (
        apply(numbers.parse_decimal, "string", strings)
        == [1.0, -0.5, 2000.0] + [None] * 8
    )


def test_numeric_array_literal_preserves_precision(spark):
    values = [0.1, -1e-9, 5e-324, sys.float_info.max]
    assert tuple(
        spark.range(1)
        .select(
            numbers.numeric_array_literal(values), numbers.numeric_array_literal([])
        )
        .first()
    ) == (values, [])


def test_words_matches_python_str_split(apply):
    all_characters = "x".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    assert apply(text.words, "string", [all_characters, " ", None]) == [
        all_characters.split(),
        [],
        None,
    ]


def test_alphabet_bucket_uses_lowercase_code_point(apply):
    letters = [chr(code) for code in range(33, 0x2200)]
    expected = [
        (letter.lower()[0] > "i") + (letter.lower()[0] > "r") for letter in letters
    ]
    assert apply(text.alphabet_bucket, "string", letters) == expected


def test_time_functions_ignore_daylight_saving(apply):
    midnight = times.timestamp_ntz_literal(datetime(2020, 3, 8))
    dst_gap_bucket = datetime(2020, 3, 8, 2, 15)
    bucket_end = datetime(2020, 3, 8, 2, 29, 59, 999_999)
    after_dst_gap = datetime(2020, 3, 8, 4, 0, 30)
    assert apply(
        lambda x: times.floor_to_minutes(x, 15), "timestamp_ntz", [bucket_end]
    ) == [dst_gap_bucket]
    assert apply(
        lambda x: times.minutes_between(midnight, x), "timestamp_ntz", [after_dst_gap]
    ) == [240.5]


def test_parse_json_document_returns_null_for_malformed_json(apply):
    documents = [
        '{"a": 1}\n',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, {}',
        '{"a": 1, "b": [1 2]}',
        "",
        None,
    ]
    assert (
        apply(
            lambda x: json_values.parse_json_document(x, "a int")["a"],
            "string",
            documents,
        )
        == [1] + [None] * 7
    )


def test_get_json_integer_accepts_any_numeric_notation_but_rejects_strings(apply):
    values = [
        "9007199254740993",
        "100.0",
        "1e3",
        "2.5",
        '"3"',
        "true",
        "null",
        "[1]",
        "1e30",
    ]
    documents = [f'{{"n": {value}}}' for value in values]
    actual = apply(
        lambda x: json_values.get_json_integer(F.parse_json(x), "$.n"),
        "string",
        documents,
    )
    assert actual == [2**53 + 1, 100, 1_000] + [None] * 6


def test_cosine_similarity_is_scale_invariant(apply):
    actual = apply(
        lambda x: vectors.cosine(x, F.lit([3.0, 4.0])),
        "array<float>",
        [[30, 40], [-4, 3], [0, 0], [1]],
    )
    assert actual == [1.0, 0.0, None, None]


def test_random_samples_match_expected_distributions(spark):
    uniform = randomness.random_uniform("id", seed=1)
    normal = randomness.random_normal("id", seed=1)
    stats = spark.range(1_000_000).agg(
        F.min(uniform), F.max(uniform), F.avg(uniform), F.avg(normal), F.std(normal)
    )
    assert tuple(stats.first()) == pytest.approx((0, 1, 0.5, 0, 1), abs=0.003)
