"""Trigger the model promotion flow whenever a monthly slice arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.plans.tips.promotion import PromotionFlow
from slicewise.sources import storage
from slicewise.sources.slices import FILE_FORMATS, read_slice
from slicewise.streaming.files import run_stream

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def promote_on_arrival(
    spark: SparkSession,
    landing_dir: str,
    flow: PromotionFlow,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Run the flow once for each new slice in ``landing_dir``, and return all of the flow's decisions so far.

    A slice is a file or directory that must be complete once it has its final name. The stream only detects new
    files; the flow's persisted records handle restarts, simultaneous arrivals and duplicate deliveries of a month.
    """
    root = storage.qualify_path(spark, landing_dir)
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*.{{{','.join(FILE_FORMATS)}}}",
    }
    top_level_name = F.substring_index(F.substr("path", F.lit(len(root) + 2)), "/", 1)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        names = sorted(
            name for (name,) in batch_df.select(top_level_name).distinct().collect()
        )
        slices_by_month = {
            trip_slice.month: trip_slice
            for trip_slice in (
                read_slice(spark, f"{root}/{name}") for name in reversed(names)
            )
        }
        flow.run(
            [
                trip_slice
                for month, trip_slice in slices_by_month.items()
                if month > flow.reference.month
            ]
        )

    file_stream = spark.readStream.load(
        root, "binaryFile", _BINARY_FILE_SCHEMA, **options
    ).select("path")
    run_stream(
        file_stream.writeStream.foreachBatch(process_batch), flow.folder, poll_seconds
    )
    return flow.decisions()
