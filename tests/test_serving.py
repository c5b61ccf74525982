"""Tests for parsing and validating model serving requests."""

import json

import pytest

from slicewise.plans.tips import serving
from slicewise.sources.tables import create_df_from_rows
from tests.helpers import assert_rows_equal


def _make_payload(columns, data):
    return json.dumps({"dataframe_split": {"columns": columns, "data": data}})


def _make_duplicated_requests(spark, payloads):
    """Build a DataFrame that contains each request twice to simulate redelivery."""
    return create_df_from_rows(
        spark, list(enumerate(payloads)) * 2, "request_id bigint, payload string"
    )


def test_values_are_matched_by_column_name_and_parsed_strictly(spark):
    data = [
        [1, "x", "2.5e0", 9],
        ["n/a", 0, None, 9],
        [True, 0, [1], 9],
        [1, 2],
        "[1, 2, 3, 4]",
        None,
    ]
    data.append([-0.1, 0, 1e300, 9])
    payloads = [
        _make_payload(["b", "other", "a", "b"], data),
        _make_payload(["A", "b"], [[1, 2]]),
        _make_payload(["a", "b"], []),
    ]
    assert_rows_equal(
        serving.parse_request_rows(
            _make_duplicated_requests(spark, payloads), ["a", "b"]
        ),
        [
            (0, 0, 2.5, 1.0, True),
            *((0, row_no, None, None, False) for row_no in range(1, 6)),
            (0, 6, 1e300, -0.1, True),
            (1, 0, None, 2.0, False),
        ],
    )


def test_malformed_requests_report_a_reason_and_yield_no_rows(spark):
    # These malformed payloads are synthetic test data.
    valid_payload = _make_payload(["a"], [[1]])
    wrong_schema_payloads = [
        '{"inputs": [[1]]}',
        _make_payload("a", [[1]]),
        _make_payload(["a"], 1),
    ]
    requests = _make_duplicated_requests(
        spark, [None, valid_payload[:-1], valid_payload + "}", *wrong_schema_payloads]
    )
    reasons = [
        "no_payload",
        "invalid_json",
        "invalid_json",
        "no_column_list",
        "no_column_list",
        "no_data_list",
    ]
    assert_rows_equal(serving.find_malformed_requests(requests), enumerate(reasons))
    assert serving.parse_request_rows(requests, ["a"]).count() == 0
