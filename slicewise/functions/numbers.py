"""Numeric column expressions with null and NaN handling.

Spark distinguishes NaN from null and sorts it above every number. Source data uses both for missing values, so
these expressions convert NaN to null before comparison or aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewise.functions.columns import ColumnOrName, as_column, is_true

# Comparisons treat differences up to this size as floating-point error and ignore them.
TOLERANCE = 1e-9

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def number(column: ColumnOrName) -> Column:
    """Cast to double, returning null for NaN or unparseable values. Infinities are preserved."""
    return F.nanvl(as_column(column).try_cast("double"), F.lit(None))


def is_finite(column: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null input."""
    return F.abs(as_column(column).try_cast("double")) < math.inf


def finite(column: ColumnOrName) -> Column:
    """Cast to double, returning null unless the value is finite."""
    value = as_column(column).try_cast("double")
    return F.when(F.abs(value) < math.inf, value)


def all_columns_finite(*columns: ColumnOrName) -> Column:
    """Return true if every column contains a finite number, otherwise false."""
    return is_true(reduce(and_, map(is_finite, columns)))


def all_elements_finite(array: ColumnOrName) -> Column:
    """Return true if every array element is finite and non-null, otherwise false."""
    return is_true(F.forall(array, is_finite))


def numeric_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite numbers with a single ``F.expr`` call, regardless of length."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})").cast(
        "array<double>"
    )


def null_to_zero(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def exceeds(value: ColumnOrName, threshold: Column | float) -> Column:
    """Return true if ``value`` exceeds ``threshold`` by more than :data:`TOLERANCE`."""
    return as_column(value) - threshold > TOLERANCE


def relative_increase(current: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the increase as a fraction of the baseline, or null unless the baseline is positive."""
    baseline = as_column(baseline)
    return F.when(baseline > 0, F.try_divide(as_column(current) - baseline, baseline))


def exact_fraction(ratio: float | Fraction) -> Fraction:
    """Convert a ratio to an exact fraction, so 0.1 becomes 1/10 rather than the nearest double."""
    return Fraction(ratio).limit_denominator(100_000)


def floor_fraction_of(count: ColumnOrName, ratio: float | Fraction) -> Column:
    """Compute ``floor(count * ratio)`` using integer arithmetic."""
    fraction = exact_fraction(ratio)
    return F.call_function(
        "div",
        as_column(count).cast("bigint") * fraction.numerator,
        F.lit(fraction.denominator),
    )


def ceil_fraction_of(count: ColumnOrName, ratio: float | Fraction) -> Column:
    """Compute ``ceil(count * ratio)`` using integer arithmetic."""
    return as_column(count) - floor_fraction_of(count, 1 - exact_fraction(ratio))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for values beyond double precision."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def is_numeric_string(text: ColumnOrName) -> Column:
    """Return true if the entire string is a decimal number in plain or scientific notation."""
    return as_column(text).rlike(rf"\A{DECIMAL_PATTERN}\z")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, returning null on failure."""
    return F.when(is_numeric_string(text), finite(text))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string such as ``7`` or ``7.0`` as an integer, returning null on failure."""
    return F.regexp_extract(text, r"\A([+-]?[0-9]+)(?:\.0*)?\z", 1).try_cast("bigint")
