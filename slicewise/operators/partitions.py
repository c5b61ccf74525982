"""Partition sizing, rebalancing and skew profiling."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.functions.numbers import null_to_zero
from slicewise.operators.reshape import nan_to_null
from slicewise.sources.storage import checkpoint, get_file_size, fits_split_size

_LARGE_SCAN_TASKS_PER_CORE = 8
_SMALL_INPUT_BYTES = 128 << 20
_ESTIMATED_TASK_BYTES = 16 << 20
# Compressed columnar data expands 10-30x when held as rows in a hash table or sort buffer.
_TASK_FILE_BYTES = 8 << 20
_TASK_COLUMN = "_task"

_SCAN_FILE_BYTES = 16 << 20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_limits_lock = Lock()
_active_limits: dict[tuple[SparkSession, str], list[str]] = {}

_TYPE_WIDTH_BYTES = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
}
_TYPE_WIDTH_BYTES |= dict.fromkeys(
    ("bigint", "double", "timestamp", "timestamp_ntz"), 8
)


def has_at_most(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``df`` has at most ``n_rows`` rows, stopping as soon as the limit is exceeded."""
    return not df.select().offset(n_rows).take(1)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count from plan size, capped at the shuffle partition count but at least one per core."""
    spark = df.sparkSession
    n_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_tasks = min(
        n_bytes // _ESTIMATED_TASK_BYTES,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(n_tasks, spark.sparkContext.defaultParallelism)


def bounded_task_count(df: DataFrame) -> int:
    """Return a task count for a stage that buffers all its rows. It scales with input file size and has no cap."""
    n_bytes = sum(
        get_file_size(df.sparkSession, unquote(file)) for file in df.inputFiles()
    )
    return max(n_bytes // _TASK_FILE_BYTES, estimate_task_count(df))


@contextmanager
def _limit_conf(
    spark: SparkSession, setting: str, strictest: Callable[..., str], limit: int
) -> Iterator[None]:
    """Temporarily set a config to the ``strictest`` (``min`` or ``max``) of its original value and all active limits."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _limits_lock:
        values = _active_limits.setdefault((spark, setting), [spark.conf.get(setting)])
        values.append(str(limit))
        spark.conf.set(setting, strictest(values, key=parse_bytes))
    try:
        yield
    finally:
        with _limits_lock:
            values.remove(str(limit))
            spark.conf.set(setting, strictest(values, key=parse_bytes))
            if len(values) == 1:
                del _active_limits[spark, setting]


def bounded_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the file split size for actions run in this context. Parquet row groups are never split.

    A shuffle into hundreds of partitions buffers all rows of a scan task in memory, which can take a gigabyte at the
    default split size. Contexts may overlap across threads; the original split size is restored when the last one exits.
    """
    return _limit_conf(spark, _MAX_PARTITION_BYTES_KEY, min, _SCAN_FILE_BYTES)


def checkpoint_with_bounded_scans(df: DataFrame) -> DataFrame:
    """Compute and checkpoint a DataFrame within :func:`bounded_scans`.

    For large inputs, both scans and shuffles are sized to :func:`bounded_task_count`, so the partial and final
    aggregation tasks stay small even with high-cardinality keys.
    """
    spark = df.sparkSession
    n_tasks = bounded_task_count(df)
    with bounded_scans(spark), ExitStack() as stack:
        if n_tasks > spark.sparkContext.defaultParallelism:
            stack.enter_context(
                _limit_conf(spark, _MAX_PARTITION_BYTES_KEY, min, _TASK_FILE_BYTES)
            )
            stack.enter_context(
                _limit_conf(spark, _SHUFFLE_PARTITIONS_KEY, max, n_tasks)
            )
            stack.enter_context(
                _limit_conf(spark, _ADVISORY_PARTITION_SIZE_KEY, min, _TASK_FILE_BYTES)
            )
        return checkpoint(df)


def rebalance_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small scan before expensive work if its rows are concentrated in a few partitions.

    A single large row group or a filter can cause this skew. Large scans already use all cores and are
    returned unchanged.
    """
    n_partitions = scan.rdd.getNumPartitions()
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    if n_partitions > _LARGE_SCAN_TASKS_PER_CORE * n_cores:
        return scan
    row_counts = [
        n_rows for _, n_rows in scan.groupBy(F.spark_partition_id()).count().collect()
    ]
    n_tasks = max(1, min(n_cores, sum(row_counts)))
    is_balanced = 2 * len(row_counts) >= n_partitions and max(
        row_counts, default=0
    ) * n_tasks <= 2 * sum(row_counts)
    return scan if is_balanced else scan.repartition(n_tasks)


def _repartition_with_task_id(
    df: DataFrame, row_hash: Column, n_tasks: int
) -> DataFrame:
    """Repartition by ``row_hash`` and add a task ID column that can be grouped on without another shuffle."""
    return df.withColumn(
        _TASK_COLUMN, F.pmod(row_hash, F.lit(n_tasks)).cast("int")
    ).repartitionById(n_tasks, _TASK_COLUMN)


def _has_small_splits(df: DataFrame) -> bool:
    files = df.inputFiles()
    return bool(files) and all(
        fits_split_size(df.sparkSession, unquote(file), _TASK_FILE_BYTES)
        for file in files
    )


def repartition_by_size(df: DataFrame) -> DataFrame:
    """Repartition into :func:`bounded_task_count` partitions and add the partition ID as ``_task``.

    Returns ``df`` unchanged if one task per core is enough, or if :func:`checkpoint_with_bounded_scans` can
    read the files in small enough splits.
    """
    n_tasks = bounded_task_count(df)
    if n_tasks <= df.sparkSession.sparkContext.defaultParallelism or _has_small_splits(
        df
    ):
        return df
    return _repartition_with_task_id(
        df, F.xxhash64(F.spark_partition_id(), *df.columns), n_tasks
    )


def bounded_counts(
    df: DataFrame, count_fn: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    """Return ``count_fn(df, [])``, a DataFrame of keys and their counts ``n``, using tasks of bounded size.

    ``count_fn(df, by)`` must also group by the ``by`` columns. Materialize the result with
    :func:`checkpoint_with_bounded_scans` so that the task count of both aggregation phases scales with the input.
    Rows are counted map-side and only the counts are shuffled, unless a file cannot be split finely enough.
    """
    partitioned_df = repartition_by_size(df)
    if partitioned_df is df:
        return count_fn(df, [])
    return added_counts(
        count_fn(partitioned_df, [_TASK_COLUMN]).drop(_TASK_COLUMN),
        bounded_task_count(df),
    )


def added_counts(partial_counts: DataFrame, n_tasks: int) -> DataFrame:
    """Sum ``n`` grouped by all other columns, using ``n_tasks`` tasks and no map-side aggregation."""
    keys = partial_counts.drop("n").columns
    grouped = _repartition_with_task_id(
        partial_counts, F.xxhash64(*keys), n_tasks
    ).groupBy(_TASK_COLUMN, *keys)
    return grouped.agg(null_to_zero(F.sum("n")).alias("n")).drop(_TASK_COLUMN)


def repartition_small_files(scan: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Unlike :func:`rebalance_small_scan`, this runs no job."""
    spark = scan.sparkSession
    files = scan.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(files) < n_cores
        and sum(get_file_size(spark, unquote(file)) for file in files)
        < _SMALL_INPUT_BYTES
    )
    return scan.repartition(n_cores) if is_small else scan


def value_bytes(df: DataFrame, name: str) -> Column:
    """Return each value's size in bytes: its fixed type width, or else its UTF-8 length. Null and NaN count as 0."""
    value = nan_to_null(df, name)
    width = _TYPE_WIDTH_BYTES.get(dict(df.dtypes)[name])
    return null_to_zero(
        F.when(value.isNotNull(), width)
        if width
        else F.octet_length(value.cast("string"))
    ).cast("bigint")


def partition_profile(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Profile skew by returning each non-empty partition's ``block_id``, row count, byte size and ``extra_aggs``."""
    row_bytes = sum(value_bytes(df, name) for name in df.columns)
    return df.groupBy(F.spark_partition_id().alias("block_id")).agg(
        F.count("*").alias("n_rows"), F.sum(row_bytes).alias("size_bytes"), *extra_aggs
    )
