"""I/O helpers for storage shared by all executors, addressed by any Hadoop-compatible path.

Nothing here deletes or overwrites data. Output is written to a hidden staging path and renamed into
place, so an existing path is always complete and an interrupted job is safe to rerun.
"""

from __future__ import annotations

import json
import logging
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MICROSECOND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# By default, Spark's text writers trim whitespace and truncate timestamps to milliseconds.
_TEXT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": _MICROSECOND_FORMAT,
    },
    "json": {"ignoreNullFields": "false", "timestampNTZFormat": _MICROSECOND_FORMAT},
}


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the cluster's shared scratch directory; only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="slicewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared storage for the outputs of one run."""
    workspace_dir = f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"
    log.info("Writing to %s", workspace_dir)
    return workspace_dir


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, so that it survives executor loss."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block; lost partitions are recomputed.

    Also configures the session so that AQE can coalesce small partitions and split skewed ones in cached plans.
    """
    frame.sparkSession.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
    )
    try:
        yield frame.persist(level)
    finally:
        frame.unpersist()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def _read_row_groups(spark: SparkSession, path: str) -> list | None:
    """Return row group metadata from a file's Parquet footer, or None if it has no readable footer."""
    parquet = spark._jvm.org.apache.parquet
    hadoop_conf = spark._jsc.hadoopConfiguration()
    _, hadoop_path = _get_fs_and_path(spark, path)
    try:
        input_file = parquet.hadoop.util.HadoopInputFile.fromPath(
            hadoop_path, hadoop_conf
        )
        # Without explicit options, Parquet would reload the Hadoop configuration for every file.
        options = parquet.HadoopReadOptions.builder(hadoop_conf, hadoop_path).build()
        with closing(
            parquet.hadoop.ParquetFileReader.open(input_file, options)
        ) as reader:
            row_groups = reader.getRowGroups()
    except (Py4JJavaError, PySparkException):
        return None
    return [row_groups.get(index) for index in range(row_groups.size())]


def fits_split_size(spark: SparkSession, path: str, n_bytes: int) -> bool:
    """Return whether the file, or each of its compressed Parquet row groups, is at most ``n_bytes``."""
    if get_file_size(spark, path) <= n_bytes:
        return True
    row_groups = _read_row_groups(spark, path)
    return row_groups is not None and all(
        row_group.getCompressedSize() <= n_bytes for row_group in row_groups
    )


def read_parquet_row_count(spark: SparkSession, path: str) -> int | None:
    """Return a Parquet file's row count without scanning its data, or None if its footer is unreadable."""
    row_groups = _read_row_groups(spark, path)
    return (
        None
        if row_groups is None
        else sum(row_group.getRowCount() for row_group in row_groups)
    )


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden entries of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_staging_path(path: str) -> str:
    """Return a unique hidden sibling of ``path``, so that readers skip in-progress output."""
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f".staging-{uuid.uuid4().hex}"
    )


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Rename this run's staged output to ``path``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, staged)[1], target_path):
        raise OSError(f"Could not publish {staged} as {path}")


def write_table(
    frame: DataFrame,
    path: str,
    file_format: str = "parquet",
    file_rows: int | None = None,
) -> None:
    """Write ``frame`` to a new directory, with at most ``file_rows`` rows per file if set; raise if ``path`` exists."""
    spark = frame.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    staging_path = get_staging_path(path)
    options = _TEXT_OPTIONS.get(file_format, {}) | (
        {"maxRecordsPerFile": file_rows} if file_rows else {}
    )
    frame.write.format(file_format).options(**options).save(staging_path)
    publish(spark, staging_path, path)


def written(frame: DataFrame, path: str, file_rows: int | None = None) -> DataFrame:
    """Write ``frame`` as a new Parquet table and read it back."""
    write_table(frame, path, file_rows=file_rows)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_if_absent(frame: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``frame`` unless ``path`` already exists from an earlier attempt."""
    if not exists(frame.sparkSession, path):
        write_table(frame, path, file_format)


def write_and_read(
    frame: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``frame`` as Parquet or JSON unless ``path`` exists, then read the stored table."""
    write_if_absent(frame, path, file_format)
    return frame.sparkSession.read.load(
        path, file_format, frame.schema, **_TEXT_OPTIONS.get(file_format, {})
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a scratch table. Unlike a checkpoint, it provides size statistics and column pruning."""
    return write_and_read(
        frame, f"{get_scratch_dir(frame.sparkSession)}/table-{uuid.uuid4().hex}"
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small payload to a new file; raise if ``path`` exists."""
    staging_path = get_staging_path(path)
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)


def _to_json(record: Any) -> str:
    """Serialize a record to JSON; arrays become lists and other unsupported types, such as datetimes, strings."""
    return json.dumps(
        record,
        ensure_ascii=False,
        default=lambda value: getattr(value, "tolist", value.__str__)(),
    )


def write_json(spark: SparkSession, path: str, record: Any) -> None:
    """Write one small record, such as a configuration or a summary, as a new JSON file."""
    write_bytes(spark, path, _to_json(record).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a record written by :func:`write_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def load_or_compute(spark: SparkSession, path: str, step: Callable[[], Any]) -> Any:
    """Load the JSON record at ``path``, first running ``step`` and saving its result if the file does not exist."""
    if not exists(spark, path):
        write_json(spark, path, step())
    return read_json(spark, path)


def register_output_config(
    spark: SparkSession, folder: str, config: dict[str, Any]
) -> None:
    """Save the run configuration in ``folder``; raise if a different one is stored, so reruns cannot mix results."""
    if load_or_compute(
        spark, f"{folder}/run_config.json", lambda: config
    ) != json.loads(_to_json(config)):
        raise ValueError(
            f"{folder} holds the results of another configuration; choose a new folder."
        )
