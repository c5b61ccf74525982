"""User-defined aggregates, written as column expressions so that they run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of partial results per key, regardless of the partition count.
_N_BUCKETS = 1024


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate computed by merging partial states.

    ``start`` is the initial (empty) state. ``partial`` is an aggregate expression that computes a partial state.
    ``merge`` combines two states and must be commutative and associative. ``finish`` converts a state to a struct
    whose fields become the output columns.
    """

    start: Column
    partial: Column
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column]

    def partial_results(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Pre-aggregate ``df`` to a bounded number of ``state`` rows per key, which can be stored and combined."""
        bucketed_df = df.withColumn("_lane", F.spark_partition_id() % _N_BUCKETS)
        return (
            bucketed_df.groupBy(*by, "_lane")
            .agg(self.partial.alias("state"))
            .drop("_lane")
        )

    def combine(self, partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Merge partial results, from one input or the union of several, into the final result for each key."""
        result = F.aggregate(
            F.collect_list("state"), self.start, self.merge, self.finish
        )
        return (
            partials_df.groupBy(*by)
            .agg(result.alias("_result"))
            .select(*by, "_result.*")
        )

    def apply(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Aggregate ``df`` to one row per key."""
        return self.combine(self.partial_results(df, by), by)
