"""Native Spark expressions for working with text spans.

A span has a ``kind``, ``start`` and ``end`` code point offsets, and ``start_byte`` and ``end_byte`` UTF-8 offsets.
Slicing uses byte offsets so that its cost does not depend on the span's position in the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewise.functions.columns import ColumnOrName, as_column
from slicewise.llm.batches import sanitize_text


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; in array functions Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(initial)).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)


def max_preceding_end(spans: Column) -> Column:
    """Return the maximum ``end_byte`` of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end_byte"], 0), F.greatest)


def bytes_between(text_bytes: Column, start: Column, stop: Column) -> Column:
    """Decode the byte range ``[start, stop)`` as a string."""
    return F.substring(text_bytes, start + 1, stop - start).cast("string")


def redacted(
    text: ColumnOrName, spans: ColumnOrName, label: str | None = None
) -> Column:
    """Replace each span with ``[label]``, defaulting to its kind (e.g. ``[EMAIL]``). Spans must be sorted by start.

    Overlapping spans are merged into one placeholder. A text with no spans is returned unchanged, even if null.
    """
    spans = as_column(spans)

    def redact(text_bytes: Column, ends: Column) -> Column:
        def redact_span(span: Column, i: Column) -> Column:
            placeholder = F.format_string(
                "[%s]", F.lit(label) if label else F.upper(span["kind"])
            )
            prefix = bytes_between(text_bytes, ends[i], span["start_byte"])
            return F.when(span["start_byte"] >= ends[i], F.concat(prefix, placeholder))

        suffix = bytes_between(text_bytes, F.element_at(ends, -1), F.length(text_bytes))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    result = let(
        sanitize_text(text).cast("binary"),
        lambda raw: let(max_preceding_end(spans), lambda ends: redact(raw, ends)),
    )
    return F.when(F.size(spans) > 0, result).otherwise(as_column(text))
