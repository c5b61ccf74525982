"""Diagnose training job bottlenecks by comparing timings across ranks.

A communication operation finishes on all participating ranks at the same time, so the rank with the shortest
duration arrived last and did not wait. Any additional time on the other ranks is wait time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.operators.joins import join_lookup
from slicewise.plans.profiling.traces import (
    STEP_SPAN,
    aggregate_spans_by_rank,
    sum_duration_where,
)
from slicewise.sources.storage import checkpoint

# Recommended fix for each bottleneck type. Order matters: earlier entries win ties.
ADVICE = {
    "input": "add loader workers or make preprocessing cheaper",
    "compute": "use a faster device, mixed precision or a smaller model",
    "communication": "use larger batches, fewer synchronizations or a faster link",
    "waiting": "balance the work between the ranks",
}
_TIE_TOLERANCE_US = 1e-6


def _compute_step_times(files: DataFrame) -> DataFrame:
    """Compute each rank's mean phase durations per training step, or null if the rank has no steps."""
    event_name = F.col("event_name")
    is_stage = event_name.startswith("stage")
    phase_conditions = {
        "step": event_name == STEP_SPAN,
        "input": event_name.isin("next_batch", "prepare_views"),
        "compute": event_name.isin(
            "forward", "backward", "loss", "loss_calculation", "optimizer_step"
        )
        | is_stage,
        "exchange": event_name.isin("extra_sync", "gather_embeddings")
        | event_name.rlike(r"\A(grad_sync|send_|recv_)"),
    }
    count_exprs = {
        "n_steps": F.count_if(event_name == STEP_SPAN),
        "stage_spans": F.count_if(is_stage),
    }
    rank_totals = aggregate_spans_by_rank(
        files,
        count_exprs
        | {
            phase: sum_duration_where(condition)
            for phase, condition in phase_conditions.items()
        },
    )
    return rank_totals.withColumns(
        {phase: F.try_divide(phase, "n_steps") for phase in phase_conditions}
    )


def diagnose_bottlenecks(files: DataFrame) -> DataFrame:
    """Return each traced job's mean phase durations per step, longest phase (``bottleneck``) and ``slowest_rank``.

    In a pipeline-parallel job, even and odd ranks run different stages, so ranks are only compared within a stage.
    """
    rank_times = checkpoint(
        _compute_step_times(files).withColumn("busy", F.col("step") - F.col("exchange"))
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("input", "compute", "exchange", "stage_spans")
    ]
    n_ranks = F.sum("n_ranks")
    communication_us = F.when(
        F.sum("stage_spans") > 0,
        F.try_divide(F.sum(F.col("n_ranks") * F.col("least")), n_ranks),
    )
    communication_us = communication_us.otherwise(F.min("least"))
    job_times = (
        rank_times.groupBy("job_id", F.col("rank_no") % 2)
        .agg(
            *sum_exprs,
            F.count("step").alias("n_ranks"),
            F.min("exchange").alias("least"),
            F.max("busy").alias("busy"),
        )
        .groupBy("job_id")
        .agg(
            n_ranks.cast("int").alias("n_ranks"),
            F.try_divide(F.sum("input"), n_ranks).alias("input_us"),
            F.try_divide(F.sum("compute"), n_ranks).alias("compute_us"),
            communication_us.alias("communication_us"),
            F.greatest(
                F.try_divide(F.sum("exchange"), n_ranks) - communication_us, F.lit(0.0)
            ).alias("waiting_us"),
            F.max("busy").alias("busiest"),
        )
    )
    max_phase_us = F.greatest(*(f"{phase}_us" for phase in ADVICE))
    bottleneck = F.coalesce(
        *(
            F.when(F.col(f"{phase}_us") >= max_phase_us - _TIE_TOLERANCE_US, phase)
            for phase in ADVICE
        )
    )
    return (
        join_lookup(
            rank_times.select("job_id", "rank_no", "busy"), job_times, ["job_id"]
        )
        .filter(F.col("busy") >= F.col("busiest") - _TIE_TOLERANCE_US)
        .groupBy(*job_times.drop("busiest").columns, bottleneck.alias("bottleneck"))
        .agg(F.min("rank_no").alias("slowest_rank"))
    )


def format_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Format each job's diagnosis as a human-readable summary."""
    advice = F.coalesce(
        *(F.when(F.col("bottleneck") == phase, text) for phase, text in ADVICE.items())
    )
    template = "Limited by %s; rank %d of %d is the slowest. Try to %s."
    summary = F.format_string(template, "bottleneck", "slowest_rank", "n_ranks", advice)
    return diagnoses.select("job_id", summary.alias("summary"))
