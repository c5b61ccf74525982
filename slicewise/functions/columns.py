"""Helpers for working with column names and Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, for non-nullable flags."""
    return F.coalesce(condition, F.lit(False))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row explode so Spark cannot inline it into downstream filters."""
    return F.explode(F.array(expr))
