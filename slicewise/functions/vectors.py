"""Vector operations on array columns, computed in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewise.functions.columns import ColumnOrName


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product, or null if the lengths differ or any element is null."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector))


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the cosine similarity, or null if either input is a zero vector."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))
