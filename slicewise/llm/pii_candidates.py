"""Proposing spans that may be personal data, and describing their format and context, with built-in functions only.

Patterns start only where a run of their characters starts and never give back what they took, so that a scan is
linear in the length of a text and cannot overflow the matcher's stack.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewise.llm.spans import bytes_between, let, prefix_scan

# Words that announce each kind of personal data.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach",
    "ip": "ip|ipv6|address|host|client|login",
    "card": "card|visa|mastercard|amex|payment|charged?|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|dial|telefon|handy",
    "national_id": "ssn|social security|taxpayer|tax id|national id",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "address": "address|lives?|living|ship|deliver|home",
}
KINDS = tuple(CONTEXT_KEYWORDS)
# Words before, and units after, a value that is about a thing and not a person.
_NON_PII_KEYWORDS = "order|invoice|serial|isbn|sku|part|ref|ticket|tracking|version|build|total|price|published|updated"
_UNITS = "%|€|usd|eur|km|kg|ms|bytes|units|items|views|people"

_BYTES_BEFORE, _BYTES_AFTER = 32, 16
_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|[a-z]{2}"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Way"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Whether a value has 12 to 19 digits that pass the Luhn check."""

    def check(digits: Column) -> Column:
        def add(total: Column, place: Column) -> Column:
            weighted = (F.ascii(F.substring(digits, -place, 1)) - ord("0")) * (
                2 - place % 2
            )
            return total + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), check)


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("double") <= 255)


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![\w+])(?:{pattern})(?!\w)"


class CandidateGenerator(NamedTuple):
    """Proposes the leftmost, non-overlapping matches of a pattern.

    With ``is_valid``, it proposes only those that pass, and they are certain. Others are left to the classifier.
    Every match holds one of the characters that it ``needs``, so texts without any are not searched.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None
    needs: str = string.digits


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        "@",
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){11,}+", is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        "+",
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.])[\w.]++{_AT}(?:[a-z0-9-]++{_DOT}){{1,4}}(?:{_TOP_LEVEL_DOMAINS})\b",
        needs="aA@",
    ),
    CandidateGenerator(
        "ip",
        _with_word_boundaries(r"\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}"),
        needs=":",
    ),
    CandidateGenerator(
        "card",
        _with_word_boundaries(r"\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"),
    ),
    CandidateGenerator(
        "phone",
        _with_word_boundaries(
            r"(?:\(\d{2,5}\)|\d{2,5})[ ./-]?\d{3,4}[ .-]?\d{3,4}|0\d(?:[ .]\d\d){4}"
        ),
    ),
    CandidateGenerator(
        "national_id", _with_word_boundaries(r"\d{3}([ -]?)\d\d\1\d{4}")
    ),
    CandidateGenerator(
        "iban",
        _with_word_boundaries(r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
    ),
    CandidateGenerator(
        "birth_date",
        _with_word_boundaries(
            r"\d\d?[./-]\d\d?[./-](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d"
        ),
    ),
    CandidateGenerator(
        "address",
        _with_word_boundaries(
            rf"\d{{1,5}} (?:[A-Z][a-z]++ ){{1,3}}(?:{_STREET_SUFFIXES})"
        ),
    ),
)
_PREFILTERS = list(dict.fromkeys(each.needs for each in GENERATORS))


def _extract_matches(text: Column, holds: Column, number: int) -> Column:
    """One generator's matches and, if there are any, the gaps around them. ``holds`` says which needs are met."""
    _, pattern, _, needs = GENERATORS[number]

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return F.struct(
            F.lit(number).alias("generator"), values.alias("values"), gaps.alias("gaps")
        )

    return let(
        F.when(
            holds[_PREFILTERS.index(needs)],
            F.regexp_extract_all(text, F.lit(pattern), 0),
        ),
        with_gaps,
    )


def _compute_offsets(found: Column) -> Column:
    """Add gaps and matches up to offsets: code points in the upper half of a long, bytes in the lower."""

    def size(text: Column) -> Column:
        return F.shiftleft(F.length(text).cast("bigint"), 32) + F.octet_length(text)

    def offsets(name: str, packed: Column) -> list[Column]:
        halves = {
            name: F.shiftright(packed, 32),
            f"{name}_byte": packed.bitwiseAND(0xFFFFFFFF),
        }
        return [half.cast("int").alias(field) for field, half in halves.items()]

    def span(value: Column, end: Column) -> Column:
        edges = *offsets("start", end - size(value)), *offsets("end", end)
        return F.struct(
            found["generator"].alias("generator"), value.alias("value"), *edges
        )

    steps = F.transform(
        found["values"], lambda value, i: size(found["gaps"][i]) + size(value)
    )
    return F.zip_with(found["values"], prefix_scan(steps, operator.add), span)


def _passes_validation(span: Column) -> Column:
    """True or false for the matches of a generator with a check, and null for others."""
    checked = [
        (number, each.is_valid)
        for number, each in enumerate(GENERATORS)
        if each.is_valid
    ]
    return F.coalesce(
        *(
            F.when(span["generator"] == number, is_valid(span["value"]))
            for number, is_valid in checked
        )
    )


def _features(
    kind: Column, value: Column, before: Column, after: Column
) -> list[Column]:
    """What the classifier sees of a candidate: its kind, its format and its context."""
    counted = (
        "[0-9]",
        "[A-Za-z]",
        " ",
        r"\.",
        "-",
        ":",
        r"[(\[]",
        "[0-9]+",
        r"(?i)\bdot\b",
    )
    return [
        *(kind == each for each in KINDS),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in counted),
        value.startswith("0"),
        is_card_number(value),
        F.coalesce(
            *(
                F.when(kind == each, before.rlike(rf"(?i)\b(?:{cues})\b"))
                for each, cues in CONTEXT_KEYWORDS.items()
            )
        ),
        before.rlike(rf"(?i)\b(?:{_NON_PII_KEYWORDS})\b"),
        before.rlike(r"(?i)\b(?:my|me|his|her|our|your|their)\b"),
        before.rlike(r"(?:[$#=/]|\d[ .,-]?)\z"),
        after.rlike(r"\A[ .,-]?\d"),
        after.rlike(rf"(?i)\A ?(?:{_UNITS})(?!\w)"),
    ]


def _build_candidate(raw: Column, span: Column) -> Column:
    kind = F.lit([each.kind for each in GENERATORS])[span["generator"]]
    before = bytes_between(
        raw,
        F.greatest(span["start_byte"] - _BYTES_BEFORE, F.lit(0)),
        span["start_byte"],
    )
    after = bytes_between(raw, span["end_byte"], span["end_byte"] + _BYTES_AFTER)
    seen = F.array(kind, span["value"], before, after)
    features = let(
        seen,
        lambda parts: F.array(
            *(x.cast("double") for x in _features(*(parts[i] for i in range(4))))
        ),
    )
    return F.struct(
        kind.alias("kind"),
        *(
            span[name].alias(name)
            for name in ("start", "end", "start_byte", "end_byte")
        ),
        F.lit([each.is_valid is not None for each in GENERATORS])[
            span["generator"]
        ].alias("certain"),
        features.alias("features"),
    )


def find_candidates(text: Column) -> Column:
    """All proposed spans of a text, with their ``features`` and whether they are ``certain``. They may overlap."""

    def propose(whole: Column) -> Column:
        needs_met = F.array(
            *(reduce(operator.or_, map(whole.contains, needs)) for needs in _PREFILTERS)
        )
        found = let(
            needs_met,
            lambda holds: F.array(
                *(_extract_matches(whole, holds, n) for n in range(len(GENERATORS)))
            ),
        )
        placed = F.flatten(
            F.transform(
                F.filter(found, lambda each: F.size(each["values"]) > 0),
                _compute_offsets,
            )
        )
        spans = F.filter(
            placed, lambda span: F.coalesce(_passes_validation(span), F.lit(True))
        )
        return let(
            whole.cast("binary"),
            lambda raw: F.transform(spans, lambda span: _build_candidate(raw, span)),
        )

    return let(text, propose)
