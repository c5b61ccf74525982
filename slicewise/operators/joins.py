"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.operators.partitions import has_at_most
from slicewise.sources.storage import checkpoint

BROADCAST_ROW_LIMIT = 200_000


def group_key(by: Sequence[str]) -> Column:
    """Combine grouping columns into a single null-safe key."""
    return F.struct(*by) if by else F.lit(0)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` on ``keys`` with null-safe equality.

    Joining on a struct key also prevents downstream steps from inheriting the join's partitioning. Adaptive query
    execution (AQE) can then split skewed partitions, and a later finer-grained grouping gets its own shuffle.
    """
    keyed_df = lookup_df.withColumn("_key", group_key(keys)).drop(*keys)
    return (
        rows.withColumn("_key", group_key(keys))
        .join(keyed_df, "_key", how)
        .drop("_key")
    )


def broadcast_if_small(
    lookup_df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Checkpoint a narrow lookup table and add a broadcast hint if it has at most ``row_limit`` rows.

    Spark cannot reliably estimate an aggregate's size, and shuffles the large side of the join before the actual
    size is known. Above the limit, the join shuffles and adaptive query execution handles skewed keys.
    """
    checkpointed_df = checkpoint(lookup_df)
    return (
        F.broadcast(checkpointed_df)
        if has_at_most(checkpointed_df, row_limit)
        else checkpointed_df
    )


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two DataFrames as multisets in a single shuffle.

    Returns each row whose counts differ, with ``surplus`` set to the left count minus the right count. An empty
    result means the inputs are equal.
    """
    signed_df = left.withColumn("surplus", F.lit(1)).unionByName(
        right.withColumn("surplus", F.lit(-1))
    )
    return (
        signed_df.groupBy(*left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter(F.col("surplus") != 0)
    )
