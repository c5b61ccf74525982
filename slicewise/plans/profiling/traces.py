"""Analyze training step time and memory usage from profiler traces in the Trace Event Format."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.columns import evaluate_once
from slicewise.functions.json_values import (
    is_json,
    parse_json_document,
    get_json_string,
    get_json_integer,
)
from slicewise.functions.numbers import null_to_zero
from slicewise.operators.ordering import first_per_key
from slicewise.plans.profiling.files import filter_traces

STEP_SPAN = "train_step"


def _parse_event(entry: Column) -> Column:
    """Parse a trace entry into a struct. Fields are extracted individually because their types vary across tools."""
    return F.struct(
        get_json_string(entry, "$.ph").alias("phase_code"),
        get_json_string(entry, "$.cat").alias("category"),
        get_json_string(entry, "$.name").alias("event_name"),
        get_json_integer(entry, "$.tid").alias("thread_no"),
        get_json_integer(entry, "$.ts").alias("start_us"),
        get_json_integer(entry, "$.dur").alias("duration_us"),
    )


def _parse_trace_entries() -> Column:
    return parse_json_document("content", "traceEvents array<variant>")["traceEvents"]


def _filter_timed_events(entries: Column | str, category: str) -> Column:
    """Return the complete events in ``category`` that have a name, start time and duration."""
    matching_entries = F.filter(
        entries,
        lambda entry: (get_json_string(entry, "$.cat") == category)
        & (get_json_string(entry, "$.ph") == "X"),
    )
    return F.filter(
        F.transform(matching_entries, _parse_event),
        lambda event: event.event_name.isNotNull()
        & event.start_us.isNotNull()
        & event.duration_us.isNotNull(),
    )


def unreadable_traces(files: DataFrame) -> DataFrame:
    """Return traces that are not valid JSON documents, such as those truncated by a crash."""
    return (
        filter_traces(files)
        .where(~is_json("content"))
        .select("file_id", "job_id", "file_name")
    )


def extract_timed_events(files: DataFrame) -> DataFrame:
    """Return one row per complete event of any category, with ``event_no`` as its index in ``traceEvents``."""
    return (
        filter_traces(files)
        .select(
            "file_id",
            F.posexplode(_parse_trace_entries()).alias("event_no", "entry"),
            "job_id",
            "rank_no",
        )
        .withColumn("event", _parse_event(F.col("entry")))
        .where(F.col("event.phase_code") == "X")
        .select("file_id", "event_no", "job_id", "rank_no", "event.*")
        .drop("phase_code")
    )


def sum_duration_where(condition: Column) -> Column:
    """Return an aggregate expression for the total duration of spans matching ``condition``."""
    return null_to_zero(F.sum(F.when(condition, F.col("duration_us"))))


def span_shares(files: DataFrame) -> DataFrame:
    """Sum span durations by trace and name, as a fraction of training step time. Durations include nested spans."""
    step_time = F.max(F.when(F.col("span_name") == STEP_SPAN, F.col("total_us"))).over(
        Window.partitionBy("file_id")
    )
    return (
        filter_traces(files)
        .select(
            "file_id",
            "rank_no",
            F.inline(_filter_timed_events(_parse_trace_entries(), "user_annotation")),
        )
        .groupBy("file_id", F.col("event_name").alias("span_name"), "rank_no")
        .agg(F.count("*").alias("n_spans"), F.sum("duration_us").alias("total_us"))
        .withColumn("step_share", F.try_divide("total_us", step_time))
    )


def aggregate_spans_by_rank(
    files: DataFrame, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Apply ``agg_exprs`` to the spans in the latest valid trace uploaded for each job and rank."""
    trace_totals = (
        filter_traces(files)
        .where(is_json("content"))
        .select(
            "file_id",
            "job_id",
            "rank_no",
            F.inline_outer(
                _filter_timed_events(_parse_trace_entries(), "user_annotation")
            ),
        )
        .groupBy("file_id", "job_id", "rank_no")
        .agg(*(expr.alias(alias) for alias, expr in agg_exprs.items()))
    )
    return first_per_key(trace_totals, ["job_id", "rank_no"], [F.desc("file_id")])


def stage_balance(files: DataFrame) -> DataFrame:
    """Compare per-step stage durations in two-stage jobs and compute the fraction of time spent on communication.

    Even ranks run the first stage; odd ranks run the second stage and the loss. Only the latest valid trace
    uploaded for each rank is used.
    """
    event_name = F.col("event_name")
    is_even_rank = F.col("rank_no") % 2 == 0
    agg_exprs = {
        "staged_spans": F.count_if(event_name.isin("stage0_forward", "stage1_forward")),
        "stage0_time": sum_duration_where(
            is_even_rank & (event_name == "stage0_forward")
        ),
        "stage0_steps": F.count_if(is_even_rank & (event_name == STEP_SPAN)),
        "stage1_time": sum_duration_where(
            ~is_even_rank & event_name.isin("stage1_forward", "loss_calculation")
        ),
        "stage1_steps": F.count_if(~is_even_rank & (event_name == STEP_SPAN)),
        "step_time": sum_duration_where(event_name == STEP_SPAN),
        "transfer": sum_duration_where(
            event_name.startswith("send_") | event_name.startswith("recv_")
        ),
        "gather": sum_duration_where(event_name == "gather_embeddings"),
        "sync": sum_duration_where(event_name.startswith("grad_sync")),
    }
    stage0_us = F.try_divide("stage0_time", "stage0_steps")
    stage1_us = F.try_divide("stage1_time", "stage1_steps")
    return (
        aggregate_spans_by_rank(files, agg_exprs)
        .groupBy("job_id")
        .agg(*(F.sum(alias).alias(alias) for alias in agg_exprs))
        .where(F.col("staged_spans") > 0)
        .select(
            "job_id",
            stage0_us.alias("stage0_us"),
            stage1_us.alias("stage1_us"),
            F.try_divide(stage1_us, stage0_us).alias("imbalance"),
            *(
                F.try_divide(comm_type, "step_time").alias(f"{comm_type}_share")
                for comm_type in ("transfer", "gather", "sync")
            ),
        )
    )


def _interval_union_length(intervals: Column) -> Column:
    """Return the length of the union of ``intervals``, which must be sorted by ``start``."""

    def merge_interval(acc: Column, interval: Column) -> Column:
        max_end = F.greatest(acc.reach, interval.end)
        added_length = max_end - F.greatest(acc.reach, interval.start)
        return F.struct(
            (acc.length + added_length).alias("length"), max_end.alias("reach")
        )

    initial_value = F.struct(F.lit(0), F.lit(None)).cast(
        "struct<length: bigint, reach: bigint>"
    )
    return F.aggregate(intervals, initial_value, merge_interval)["length"]


def gpu_overlap(files: DataFrame) -> DataFrame:
    """Measure GPU utilization and compute/communication overlap for each trace.

    Each trace is a single row, so its kernel intervals are sorted and merged within the row to avoid a shuffle.
    """

    def to_interval(kernel: Column) -> Column:
        end = kernel.start_us + kernel.duration_us
        is_comm = kernel.event_name.startswith("comm_")
        return F.struct(
            kernel.start_us.alias("start"), end.alias("end"), is_comm.alias("is_comm")
        )

    kernel_events = F.filter(
        _filter_timed_events(_parse_trace_entries(), "kernel"),
        lambda kernel: kernel.duration_us > 0,
    )
    kernels = F.col("kernels")
    gpu_times = (
        filter_traces(files)
        .select(
            "file_id",
            evaluate_once(F.sort_array(F.transform(kernel_events, to_interval))).alias(
                "kernels"
            ),
        )
        .where(F.size(kernels) > 0)
        .select(
            "file_id",
            (F.array_max(kernels["end"]) - F.array_min(kernels["start"])).alias(
                "window_us"
            ),
            _interval_union_length(
                F.filter(kernels, lambda kernel: ~kernel.is_comm)
            ).alias("compute_us"),
            _interval_union_length(
                F.filter(kernels, lambda kernel: kernel.is_comm)
            ).alias("comm_us"),
            _interval_union_length(kernels).alias("busy_us"),
        )
    )
    overlap = F.col("compute_us") + F.col("comm_us") - F.col("busy_us")
    metrics = {
        "overlap_us": overlap,
        "compute_share": F.col("compute_us") / F.col("window_us"),
        "busy_share": F.col("busy_us") / F.col("window_us"),
        "hidden_share": F.try_divide(overlap, "comm_us"),
    }
    return gpu_times.withColumns(metrics).drop("busy_us")


def first_holding_span(
    times: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[int]:
    """Return the lowest index of a span containing each timestamp, or -1 if there is none.

    Uses a single sweep-line pass, so ``times`` must be sorted in ascending order.
    """
    pending_spans = np.argsort(starts)[::-1].tolist()
    active_heap = []
    span_indices = []
    for timestamp in times:
        while pending_spans and starts[pending_spans[-1]] <= timestamp:
            heapq.heappush(active_heap, pending_spans.pop())
        while active_heap and ends[active_heap[0]] <= timestamp:
            heapq.heappop(active_heap)
        span_indices.append(active_heap[0] if active_heap else -1)
    return span_indices


def _find_enclosing_spans(
    times: pd.Series, starts: pd.Series, ends: pd.Series
) -> pd.Series:
    return pd.Series(map(first_holding_span, times, starts, ends), dtype=object)


def memory_by_phase(files: DataFrame) -> DataFrame:
    """Aggregate each trace's allocations by their shortest enclosing span, or ``outside`` if there is none.

    Uses a sweep-line algorithm to avoid a range join, whose cost would be O(events * spans).
    """

    def parse_allocation(entry: Column) -> Column:
        timestamp = F.floor(F.try_variant_get(entry, "$.ts", "decimal(28,9)")).try_cast(
            "bigint"
        )
        size, total_allocated = (
            F.try_variant_get(entry, f"$.args['{name}']", "bigint")
            for name in ("Bytes", "Total Allocated")
        )
        is_complete = (
            timestamp.isNotNull() & size.isNotNull() & total_allocated.isNotNull()
        )
        return F.when(
            is_complete,
            F.struct(
                timestamp.alias("time"),
                size.alias("size"),
                total_allocated.alias("held"),
            ),
        )

    def to_sortable_span(span: Column) -> Column:
        start = span.start_us.alias("start")
        end = (span.start_us + span.duration_us).alias("end")
        return F.struct(
            span.duration_us, -span.start_us, span.event_name.alias("name"), start, end
        )

    def with_phase(event: Column, span_index: Column) -> Column:
        return event.withField(
            "phase", F.coalesce(F.get("spans", span_index)["name"], F.lit("outside"))
        )

    memory_entries = F.filter(
        "entries", lambda entry: get_json_string(entry, "$.name") == "[memory]"
    )
    span_indices = F.pandas_udf(_find_enclosing_spans, "array<int>")(
        "events.time", "spans.start", "spans.end"
    )
    size = F.col("size")
    return (
        filter_traces(files)
        .where(F.col("content").contains("memory"))
        .select("file_id", evaluate_once(_parse_trace_entries()).alias("entries"))
        .where(F.col("entries").isNotNull())
        .select(
            "file_id",
            F.sort_array(
                F.array_compact(F.transform(memory_entries, parse_allocation))
            ).alias("events"),
            F.sort_array(
                F.transform(
                    _filter_timed_events("entries", "user_annotation"), to_sortable_span
                )
            ).alias("spans"),
        )
        .withColumn("holders", span_indices)
        .select("file_id", F.inline(F.zip_with("events", "holders", with_phase)))
        .groupBy("file_id", "phase")
        .agg(
            F.count("*").alias("n_events"),
            F.sum(F.greatest(size, F.lit(0))).alias("allocated_bytes"),
            F.sum(F.greatest(-size, F.lit(0))).alias("freed_bytes"),
            F.max("held").alias("peak_bytes"),
        )
    )
