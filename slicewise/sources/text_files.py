"""Text file readers that return one row per line or one row per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.functions.text import is_not_blank
from slicewise.sources.tables import create_df_from_rows


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read non-blank UTF-8 lines into the ``text`` column; raise if there are none."""
    lines = spark.read.text(list(paths)).toDF("text").filter(is_not_blank("text"))
    if lines.isEmpty():
        raise ValueError(f"There is no text in {', '.join(paths)}")
    return lines


def read_whole_files(
    spark: SparkSession, input_dir: str, pattern: str = "*"
) -> DataFrame:
    """Recursively read the files in ``input_dir`` whose names match the glob ``pattern``, one row per file.

    Columns: ``file_path``, ``file_name``, ``written_at`` and ``content``. Spark does not scan zero-byte
    files, so they are added from its file listing with a null ``written_at``.
    """
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    files = spark.read.text(input_dir, wholetext=True, **options).select(
        "_metadata.file_path",
        "_metadata.file_name",
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("written_at"),
        F.col("value").alias("content"),
    )
    listed_files = create_df_from_rows(
        spark,
        [(path.replace(":///", ":/", 1),) for path in files.inputFiles()],
        "file_path string",
    )
    scanned_files = spark.read.load(input_dir, "binaryFile", **options).select(
        "_metadata.file_path"
    )
    empty_files = listed_files.join(scanned_files, "file_path", "left_anti")
    empty_file_cols = {
        "file_name": F.substring_index("file_path", "/", -1),
        "content": F.lit(""),
    }
    return files.unionByName(
        empty_files.withColumns(empty_file_cols), allowMissingColumns=True
    )
