"""Range partitioning of wide tables into a small number of shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from slicewise.functions.numbers import integer_divide
from slicewise.operators.ordering import with_row_number, with_running_totals
from slicewise.sources import storage

SHARD_ID_COL = "shard_id"


def _find_shard_boundaries(df: DataFrame, key: str, n_shards: int) -> list[Row]:
    """Return the sorted boundary keys at which a new shard starts; there are fewer than ``n_shards``.

    Each row holds the key's ``value``, its ``first_row`` and ``last_row`` offsets, and the shard ``size``.
    """
    key_ranges = with_running_totals(
        df.groupBy(key).agg(F.count("*").alias("n")), [], [key], ["n"]
    ).select(
        F.col(key).alias("value"),
        F.col("n_before").alias("first_row"),
        (F.col("n_before") + F.col("n") - 1).alias("last_row"),
        integer_divide(F.col("n_total") + n_shards - 1, n_shards).alias("size"),
    )
    previous_row = F.greatest(F.col("first_row") - 1, F.lit(0))
    boundaries = key_ranges.filter(
        integer_divide("last_row", F.col("size"))
        > integer_divide(previous_row, F.col("size"))
    )
    return sorted(boundaries.collect(), key=lambda boundary: boundary.first_row)


def with_shard_id(df: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Assign rows, ordered by a non-null ``key``, to shards of ``ceil(row count / n_shards)`` rows.

    Only the key column is sorted, to find the shard boundaries. The wide rows are then compared against those
    boundaries without a shuffle. Row numbers are computed only for keys that span multiple shards.
    """
    shard_id, split_key_shards = F.lit(0), {}
    for boundary in _find_shard_boundaries(df, key, n_shards):
        shard_id = F.when(
            F.col(key) >= boundary.value, boundary.last_row // boundary.size
        ).otherwise(shard_id)
        if boundary.first_row // boundary.size < boundary.last_row // boundary.size:
            split_key_shards[boundary.value] = integer_divide(
                boundary.first_row + F.col("_copy") - 1, boundary.size
            )
    if not split_key_shards:
        return df.withColumn(SHARD_ID_COL, shard_id)
    is_split_key = F.col(key).isin(*split_key_shards)
    split_shard_id = F.coalesce(
        *(F.when(F.col(key) == value, expr) for value, expr in split_key_shards.items())
    ).cast("int")
    split_df = with_row_number(
        df.filter(is_split_key), [key], [key], "_copy"
    ).withColumn(SHARD_ID_COL, split_shard_id)
    return (
        df.filter(~is_split_key)
        .withColumn(SHARD_ID_COL, shard_id)
        .unionByName(split_df.drop("_copy"))
    )


def write_shards(df: DataFrame, key: str, path: str, n_shards: int) -> None:
    """Write each shard as Parquet to ``shard_id=<number>``, skipping shards completed by an earlier run."""
    spark = df.sparkSession
    storage.register_output_config(
        spark, f"{path}/_layout", {"key": key, "n_shards": n_shards}
    )
    completed_shards = [
        int(name.removeprefix(f"{SHARD_ID_COL}="))
        for name in storage.list_dir(spark, path)
    ]
    if len(completed_shards) == n_shards:
        return
    staging_path = storage.get_staging_path(f"{path}/{SHARD_ID_COL}")
    with_shard_id(df, key, n_shards).filter(
        ~F.col(SHARD_ID_COL).isin(completed_shards)
    ).write.partitionBy(SHARD_ID_COL).parquet(staging_path)
    for name in storage.list_dir(spark, staging_path):
        storage.publish(spark, f"{staging_path}/{name}", f"{path}/{name}")


def read_shards(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all shards into one DataFrame with the given schema plus ``shard_id``."""
    return spark.read.schema(f"{schema}, {SHARD_ID_COL} int").parquet(path)


def read_balanced_partitions(
    spark: SparkSession, path: str, n_partitions: int
) -> DataFrame:
    """Read a table into ``n_partitions`` even partitions regardless of file count, checkpointed to keep them stable."""
    return storage.checkpoint(
        spark.read.parquet(path).drop(SHARD_ID_COL).repartition(n_partitions)
    )
