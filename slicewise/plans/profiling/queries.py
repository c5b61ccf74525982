"""Profiling reports for the training logs and traces in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.operators.partitions import repartition_small_files
from slicewise.plans.profiling import bottlenecks, throughput, traces
from slicewise.sources.storage import new_workspace_path, write_and_read, write_table
from slicewise.sources.tables import read_table


def _read_profiler_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiler_files")


def parse_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logs into one row per log and rank, and write a report of logs with no summary."""
    files = _read_profiler_table(spark, data_dir)
    output_dir = new_workspace_path(spark, "logs")
    summaries = write_and_read(
        throughput.parse_rank_summaries(files), f"{output_dir}/ranks"
    )
    write_table(
        throughput.find_logs_without_summary(files, summaries),
        f"{output_dir}/without_summary",
        "json",
    )
    return summaries


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log's global throughput in images per second."""
    log_throughput = throughput.compute_log_throughput(
        _read_profiler_table(spark, data_dir)
    )
    return log_throughput.select(
        "file_id",
        "job_id",
        "n_ranks",
        "total_images",
        "window_seconds",
        "is_complete",
        "images_per_second",
    )


def tuning_ladder_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's speedup over the previous and first jobs in its sweep."""
    return throughput.compute_tuning_progress(
        throughput.compute_job_throughput(_read_profiler_table(spark, data_dir))
    )


def best_sweep_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-throughput configuration in each sweep."""
    return throughput.select_fastest_jobs(
        throughput.compute_job_throughput(_read_profiler_table(spark, data_dir))
    )


def device_throughput_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare device types on identical settings and flag those whose speedup justifies three times the price."""
    return throughput.compare_devices(
        throughput.compute_job_throughput(_read_profiler_table(spark, data_dir))
    )


def parse_trace_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the traces into a table of timed events, and write a report of malformed traces."""
    files = _read_profiler_table(spark, data_dir)
    write_table(
        traces.unreadable_traces(files),
        new_workspace_path(spark, "unreadable-traces"),
        "json",
    )
    return traces.extract_timed_events(repartition_small_files(files))


def trace_span_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of training step time spent in each phase, per rank."""
    return traces.span_shares(
        repartition_small_files(_read_profiler_table(spark, data_dir))
    )


def trace_gpu_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report utilization and compute/communication overlap for each GPU."""
    return traces.gpu_overlap(
        repartition_small_files(_read_profiler_table(spark, data_dir))
    )


def trace_stage_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stage imbalance and communication overhead for two-stage jobs."""
    return traces.stage_balance(
        repartition_small_files(_read_profiler_table(spark, data_dir))
    )


def trace_memory_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute memory allocations to the phase in which they happened."""
    return traces.memory_by_phase(
        repartition_small_files(_read_profiler_table(spark, data_dir))
    )


def training_bottleneck_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each traced job's bottleneck and slowest rank, and write summaries and a report of malformed traces."""
    files = _read_profiler_table(spark, data_dir)
    output_dir = new_workspace_path(spark, "bottlenecks")
    write_table(
        traces.unreadable_traces(files), f"{output_dir}/unreadable_traces", "json"
    )
    diagnoses = write_and_read(
        bottlenecks.diagnose_bottlenecks(repartition_small_files(files)),
        f"{output_dir}/diagnoses",
    )
    write_table(
        bottlenecks.format_diagnoses(diagnoses), f"{output_dir}/summaries", "json"
    )
    return diagnoses
