"""Helpers for streaming file sources, running queries and upserting their output."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from slicewise.sources.keyed_table import KeyedTable
from slicewise.sources.schemas import to_ddl

# Process a backlog in micro-batches of this size to limit reprocessing after a failure.
FILES_PER_BATCH = 1_000


def arriving_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory or glob, oldest first, with an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    parent_dir, name = posixpath.split(path.rstrip("/"))
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(posixpath.join(parent_dir, f"{{{name}}}"))
    )


def run_stream(
    writer: DataStreamWriter, output_dir: str, poll_seconds: float | None = None
) -> None:
    """Process available data and stop, or poll every ``poll_seconds``. Resumes from the checkpoint in ``output_dir``."""
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        **trigger
    ).start().awaitTermination()


def make_upsert_sink(
    table: KeyedTable, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable:
    """Return an idempotent ``foreachBatch`` sink that upserts each micro-batch into ``table`` exactly once."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.latest_version() < batch_id:
            table.upsert(transform(batch_df) if transform else batch_df, batch_id)
        else:
            # The query's state store is only updated if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    return upsert_batch


def upsert_stream_to_table(
    updates: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    poll_seconds: float | None = None,
) -> KeyedTable:
    """Upsert a streaming aggregate into a table under ``output_dir`` that is readable after every micro-batch."""
    table = KeyedTable(
        updates.sparkSession, f"{output_dir}/table", keys, to_ddl(dict(updates.dtypes))
    )
    run_stream(
        updates.writeStream.outputMode("update").foreachBatch(make_upsert_sink(table)),
        output_dir,
        poll_seconds,
    )
    return table
