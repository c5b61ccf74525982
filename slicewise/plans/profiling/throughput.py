"""Training throughput (images per second) from job logs. Only parsed fields are shuffled, never raw log content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.columns import is_true
from slicewise.functions.numbers import DECIMAL_PATTERN, number, null_to_zero
from slicewise.operators.joins import join_lookup
from slicewise.operators.ordering import first_per_key, with_row_number, with_lag
from slicewise.plans.profiling.files import logs

SETTING_TYPES = {
    "world_size": "int",
    "model": "string",
    "batch_size": "int",
    "num_workers": "int",
}

_FILE_COLUMNS = ("file_id", "sweep_id", "job_id", "written_at")

# Require a two-space indent, since unindented warnings can otherwise look like data lines. Also require
# a trailing newline, since a final line without one was truncated.
_LINE_PATTERN = r"(?md)^  {}\r?\n"
_SUMMARY_PATTERN = (
    r"\Arank [0-9]+: profiled_steps=([0-9]+), profiled_images=([0-9]+), "
    rf"avg_profiled_step_time=({DECIMAL_PATTERN})s, loss=({DECIMAL_PATTERN}|nan|-?inf)\z"
)
_DEVICE_PATTERN = r"(?s)\Arank [0-9]+: local_rank=[^(]*\((.*)\)"


def _extract_setting(name: str, data_type: str) -> Column:
    return F.nullif(
        F.regexp_extract("content", _LINE_PATTERN.format(f"{name}=(.*?)"), 1), F.lit("")
    ).try_cast(data_type)


def _parse_rank_lines(files: DataFrame) -> DataFrame:
    """Return the first ``summary`` and device per log and rank. A log with no rank lines still yields one row."""
    line = F.col("line")
    steps, images, seconds, loss = (
        F.regexp_extract(line, _SUMMARY_PATTERN, group) for group in range(1, 5)
    )
    summary = F.struct(
        "line_no",
        steps.try_cast("int").alias("profiled_steps"),
        images.try_cast("bigint").alias("profiled_images"),
        number(seconds).alias("step_seconds"),
        number(loss).alias("loss"),
    )
    device = F.struct(
        "line_no", F.regexp_extract(line, _DEVICE_PATTERN, 1).alias("name")
    )
    rank_lines = F.regexp_extract_all(
        "content", F.lit(_LINE_PATTERN.format("(rank [0-9]+: .*?)")), 1
    )
    return (
        logs(files)
        .withColumns(
            {
                name: _extract_setting(name, data_type)
                for name, data_type in SETTING_TYPES.items()
            }
        )
        .select(
            *_FILE_COLUMNS,
            *SETTING_TYPES,
            F.posexplode_outer(rank_lines).alias("line_no", "line"),
        )
        .select(
            *_FILE_COLUMNS,
            *SETTING_TYPES,
            F.regexp_extract(line, "[0-9]+", 0).try_cast("int").alias("rank_no"),
            F.when(line.rlike(_SUMMARY_PATTERN), summary).alias("summary"),
            F.when(line.rlike(_DEVICE_PATTERN), device).alias("device"),
        )
        .repartition("file_id")
        .groupBy(*_FILE_COLUMNS, *SETTING_TYPES, "rank_no")
        .agg(
            F.min("summary").alias("summary"),
            F.min("device")["name"].alias("device_name"),
        )
    )


def parse_rank_summaries(files: DataFrame) -> DataFrame:
    """Return one row per log and rank that has a complete summary line, including the job's settings and device."""
    summaries = _parse_rank_lines(files).filter(F.col("summary").isNotNull())
    return summaries.select(
        "file_id", "rank_no", "job_id", *SETTING_TYPES, "device_name", "summary.*"
    ).drop("line_no")


def find_logs_without_summary(files: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return logs with no rows in the :func:`parse_rank_summaries` output, such as logs from crashed jobs."""
    return (
        logs(files)
        .select("file_id", "job_id", "file_name")
        .join(summaries, "file_id", "left_anti")
    )


def compute_log_throughput(files: DataFrame) -> DataFrame:
    """Compute each log's throughput as the total images across ranks divided by the slowest rank's duration.

    Throughput is null unless every rank reported a summary and the duration is positive.
    """
    has_throughput = F.col("is_complete") & (F.col("window_seconds") > 0)
    return (
        _parse_rank_lines(files)
        .groupBy(*_FILE_COLUMNS, *SETTING_TYPES)
        .agg(
            F.max(F.when(F.col("rank_no") == 0, F.col("device_name"))).alias(
                "device_name"
            ),
            F.count("summary").cast("int").alias("n_ranks"),
            null_to_zero(F.sum("summary.profiled_images")).alias("total_images"),
            F.max(
                F.col("summary.profiled_steps") * F.col("summary.step_seconds")
            ).alias("window_seconds"),
        )
        .withColumn("is_complete", F.col("n_ranks").eqNullSafe(F.col("world_size")))
        .withColumn(
            "images_per_second",
            F.when(has_throughput, F.try_divide("total_images", "window_seconds")),
        )
    )


def compute_job_throughput(files: DataFrame) -> DataFrame:
    """Return each job's throughput from its latest uploaded log with a non-null throughput."""
    valid_logs = compute_log_throughput(files).filter(
        F.col("images_per_second").isNotNull()
    )
    return first_per_key(valid_logs, ["job_id"], [F.desc("file_id")])


def compute_tuning_progress(jobs: DataFrame) -> DataFrame:
    """Number each sweep's jobs chronologically and compute their speedup over the previous and first jobs."""
    job_throughput = jobs.select(
        "sweep_id", "job_id", "written_at", "images_per_second"
    )
    numbered_jobs = with_row_number(
        job_throughput, ["sweep_id"], ["written_at", "job_id"], "rung"
    )
    baselines = numbered_jobs.filter(F.col("rung") == 1).select(
        "sweep_id", F.col("images_per_second").alias("first")
    )
    lagged_jobs = with_lag(
        numbered_jobs, ["sweep_id"], "rung", {"previous": "images_per_second"}
    )
    return join_lookup(lagged_jobs, baselines, ["sweep_id"]).select(
        "sweep_id",
        "job_id",
        F.col("rung").cast("int"),
        "images_per_second",
        F.try_divide("images_per_second", "previous").alias("vs_previous"),
        F.try_divide("images_per_second", "first").alias("vs_first"),
    )


def select_fastest_jobs(jobs: DataFrame) -> DataFrame:
    """Select each sweep's fastest job by throughput rounded to six decimals, breaking ties by lowest ``job_id``."""
    sort_key = -F.round("images_per_second", 6)
    fastest_job = F.min(
        F.struct(
            sort_key.alias("slowness"), "job_id", "images_per_second", *SETTING_TYPES
        )
    )
    return (
        jobs.groupBy("sweep_id")
        .agg(F.count("*").alias("n_jobs"), fastest_job.alias("best"))
        .select("sweep_id", "n_jobs", "best.*")
        .withColumn(
            "global_batch_size",
            F.col("batch_size").cast("bigint") * F.col("world_size"),
        )
        .drop("slowness", "world_size")
    )


def compare_devices(jobs: DataFrame) -> DataFrame:
    """Compare each device type's mean throughput with that of the slowest type on the same settings."""
    setting_columns = ("model", "batch_size", "num_workers", "world_size")
    min_throughput = F.min("mean_images_per_second").over(
        Window.partitionBy(*setting_columns)
    )
    return (
        jobs.dropna(subset=[*setting_columns, "device_name"])
        .groupBy(*setting_columns, "device_name")
        .agg(
            F.count("*").alias("n_jobs"),
            F.avg("images_per_second").alias("mean_images_per_second"),
        )
        .withColumn(
            "vs_slowest", F.try_divide("mean_images_per_second", min_throughput)
        )
        .withColumn("worth_triple_price", is_true(F.col("vs_slowest") > 3))
    )
