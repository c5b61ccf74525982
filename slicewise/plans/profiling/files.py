"""Read and filter training job logs and traces, with one whole file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.sources.text_files import read_whole_files

LOG_SUFFIX = "_stdout.log"

_TRACE_NAME_PATTERN = r"_rank([0-9]+)\.json\z"


def read_profiler_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the logs and traces under a directory and add the ID columns required by the profiling reports.

    Files in the same directory share a ``sweep_id``. Those with the same name before the log or rank suffix
    also share a ``job_id``.
    """
    return read_whole_files(spark, input_dir).withColumns(
        {
            "file_id": F.xxhash64("file_path"),
            "sweep_id": F.xxhash64(F.regexp_replace("file_path", r"/[^/]*\z", "")),
            "job_id": F.xxhash64(F.regexp_replace("file_path", r"_[^_]*\z", "")),
        }
    )


def logs(files: DataFrame) -> DataFrame:
    """Filter to log files."""
    return files.filter(F.col("file_name").endswith(LOG_SUFFIX))


def filter_traces(files: DataFrame) -> DataFrame:
    """Filter to trace files and extract ``rank_no`` from the file name."""
    rank = F.regexp_extract("file_name", _TRACE_NAME_PATTERN, 1).try_cast("int")
    return files.filter(F.col("file_name").rlike(_TRACE_NAME_PATTERN)).withColumn(
        "rank_no", rank
    )
