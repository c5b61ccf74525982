"""Detect leaked credentials, including multi-part credentials.

A username, a high-entropy string or a host is harmless alone, but together they can grant access. Detectors emit
candidate matches with the role of identifier, secret or endpoint. An interval join then links matches at any distance
within the same scope, which is a paragraph or a section of a configuration file. Strong matches are always reported,
and weak matches only if they are linked to a match with a complementary role.

Scopes never span documents, so the join runs within each task and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.llm.batches import (
    batch_column,
    code_points_between,
    group_values_by_row,
    build_struct_array,
    text_bytes,
    sanitize_text,
)
from slicewise.llm.spans import redacted

ROLES = IDENTIFIER, SECRET, ENDPOINT = ("identifier", "secret", "endpoint")

_SPANS_SCHEMA = """array<struct<kind string, role string, start int, end int, start_byte int, end_byte int,
    strong boolean, linked_roles array<string>>>"""
# A blank line, a section heading or a document marker.
_SCOPE_DELIMITER = re.compile(rb"\n[ \t]*+(?:\[[^\[\]\n]+\]|---)?[ \t\r]*+(?=\n)")
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_MIN_ENTROPY_BITS = 3.5

# An ASCII-armoured key. Newlines may be escaped, as in JSON, or replaced by spaces, and the key may be truncated.
_ARMOUR_BREAK = r"(?:\s|\\[rn])+"
_ARMOUR_LABEL = r"(?: [A-Z0-9]+)? PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY_PATTERN = (
    rf"-----BEGIN{_ARMOUR_LABEL}(?:\r?\n[A-Za-z-]+: [^\r\n]{{0,100}})*(?:{_ARMOUR_BREAK}[A-Za-z0-9+/=]{{24,}})+"
    rf"(?:(?:{_ARMOUR_BREAK}[A-Za-z0-9+/=]{{1,23}}){{0,2}}{_ARMOUR_BREAK}-----END{_ARMOUR_LABEL})?"
)
# Documented token prefixes for GitHub, GitLab, Slack, Stripe, Google, npm and Hugging Face.
_TOKEN_PREFIXES = "gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|npm_|hf_"


def _looks_random(match: re.Match) -> bool:
    value = match[0]
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    return entropy >= _MIN_ENTROPY_BITS and all(
        re.search(pattern, value) for pattern in (b"[a-z]", b"[A-Z]", b"[0-9]")
    )


class Detector(NamedTuple):
    """Regex rule that emits the capture ``group`` of each accepted match as a candidate.

    A weak detector requires another match in the same scope with one of the roles in ``needs``.
    """

    kind: str
    role: str
    pattern: str
    needs: tuple[str, ...] = ()
    group: int = 0
    accepts: Callable[[re.Match], bool] = bool


DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:(password|passwd|secret|token|api_?key)){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        accepts=lambda match: len(match[2]) >= 6,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
    Detector("private_key", SECRET, _PRIVATE_KEY_PATTERN),
    Detector(
        "service_token",
        SECRET,
        rf"\b(?:{_TOKEN_PREFIXES})[\w-]{{20,}}",
        accepts=_looks_random,
    ),
    Detector(
        "web_token",
        SECRET,
        r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,})",
        group=1,
    ),
    Detector(
        "authorization",
        SECRET,
        rf"(?i:authorization{_ASSIGNMENT_PATTERN}(?:basic|bearer))\x20+([\w.~+/-]{{8,}}=*)",
        needs=(IDENTIFIER, ENDPOINT),
        group=1,
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i:user_?(?:name|id)?|login|(?:client|app|key|tenant)_?id|account_?(?:name|sid)){_ASSIGNMENT_PATTERN}"
        r"([\w.@-]{2,})",
        needs=(SECRET,),
        group=1,
    ),
    Detector("session_access", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b", needs=(SECRET,)),
    Detector(
        "url_user",
        IDENTIFIER,
        r"://([\w.%+-]+):[\w.%+!$&*~^=-]+@",
        needs=(SECRET,),
        group=1,
    ),
    Detector(
        "url_password",
        SECRET,
        r"://[\w.%+-]*:([\w.%+!$&*~^=-]+)@",
        needs=(ENDPOINT,),
        group=1,
    ),
    Detector(
        "password",
        SECRET,
        rf"(?i:pass(?:word|wd|phrase)|(?:\b|_)pass|pwd|secret|(?:access|account|private)_?key){_ASSIGNMENT_PATTERN}"
        r"([\w!#$%&*+./=?@^~-]{3,})",
        needs=(IDENTIFIER, ENDPOINT),
        group=1,
    ),
    Detector(
        "opaque",
        SECRET,
        r"[A-Za-z0-9+/_-]{24,}={0,2}",
        needs=(IDENTIFIER,),
        accepts=_looks_random,
    ),
    Detector(
        "url",
        ENDPOINT,
        r"://(?:[\w.%+!$&*~^=:-]+@)?([\w.-]*\w(?::[0-9]+)?)",
        needs=(SECRET,),
        group=1,
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?:[a-z]+://)?([\w.-]*\w(?::[0-9]+)?)",
        needs=(SECRET,),
        group=1,
    ),
)


def _find_candidates(texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    """Yield the row, start byte, detector index and end byte of each candidate. Rows are prefiltered with Arrow."""
    raw = texts.cast(pa.large_binary())
    for detector_id, detector in enumerate(DETECTORS):
        pattern = re.compile(detector.pattern.encode())
        for row in pc.indices_nonzero(
            pc.match_substring_regex(raw, detector.pattern)
        ).to_pylist():
            for match in filter(detector.accepts, pattern.finditer(raw[row].as_py())):
                yield row, match.start(detector.group), detector_id, match.end(
                    detector.group
                )


def _has_related_match(
    scope: np.ndarray, start: np.ndarray, end: np.ndarray, is_eligible: np.ndarray
) -> np.ndarray:
    """Interval semi-join: return whether each match has an eligible, non-overlapping match in the same scope."""
    n_scopes = scope.max(initial=0) + 1
    min_end = np.full(n_scopes, np.iinfo(np.int64).max)
    max_start = np.full(n_scopes, -1)
    np.minimum.at(min_end, scope[is_eligible], end[is_eligible])
    np.maximum.at(max_start, scope[is_eligible], start[is_eligible])
    return (min_end[scope] <= start) | (max_start[scope] >= end)


def _scan(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    row, start_byte, detector_id, end_byte = (
        np.array(sorted(_find_candidates(texts)), np.int64).reshape(-1, 4).T
    )
    start, end = code_points_between(
        data, offsets[row], offsets[row] + np.stack([start_byte, end_byte])
    )

    # Each document and each delimiter starts a new scope.
    boundaries = [
        match.end()
        for i in np.unique(row)
        for match in _SCOPE_DELIMITER.finditer(data, *offsets[i : i + 2])
    ]
    scope = row + np.searchsorted(boundaries, offsets[row] + start_byte)
    role = np.array([detector.role for detector in DETECTORS])[detector_id]
    required_roles = np.array(
        [[other in detector.needs for other in ROLES] for detector in DETECTORS]
    )[detector_id]
    is_strong, is_reported = ~required_roles.any(axis=1), np.ones(len(row), bool)
    # Iterate to a fixed point, because a weak match that is dropped can no longer support other matches.
    while True:
        role_masks = (
            _has_related_match(scope, start, end, is_reported & (role == other))
            for other in ROLES
        )
        is_linked = np.column_stack(list(role_masks)) & (role[:, None] != ROLES)
        is_supported = is_strong | (required_roles & is_linked).any(axis=1)
        if np.array_equal(is_supported, is_reported):
            break
        is_reported = is_supported

    span_index, linked_role = np.nonzero(is_linked)
    spans = build_struct_array(
        kind=pa.array([detector.kind for detector in DETECTORS]).take(detector_id),
        role=role,
        start=start,
        end=end,
        start_byte=start_byte,
        end_byte=end_byte,
        strong=is_strong,
        linked_roles=group_values_by_row(
            pa.array(ROLES).take(linked_role), span_index, len(row)
        ),
    )
    return group_values_by_row(spans.filter(is_reported), row[is_reported], len(texts))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column of detected spans, sorted by start offset and then by :data:`DETECTORS` order.

    Matches are linked if they share a scope and do not overlap, regardless of the text between them. Each span
    records whether it is ``strong`` and which other roles it is linked to. Null and empty texts have no spans.
    """
    return docs.withColumn(
        "secrets", batch_column(_scan, sanitize_text(text), _SPANS_SCHEMA)
    )


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every detected span with ``[SECRET]``, preserving all rows, columns and remaining text."""
    scanned = find_secrets(
        docs.select(F.col(text).alias("text"), F.struct("*").alias("row"))
    )
    return scanned.withColumn(
        "row", F.col("row").withField(text, redacted("text", "secrets", "SECRET"))
    ).select("row.*")
