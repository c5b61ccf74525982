"""Close replay ticks while handling late, duplicate and missing zone reports.

A cell is one (replay, tick, zone) combination. A replay can have any number of ticks and zones, so no step
collects all of either: close times are derived from counts per arrival time, and each zone's ticks are
processed in blocks that carry forward only their last value.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.columns import is_true
from slicewise.functions.numbers import ceil_fraction_of
from slicewise.operators.joins import join_lookup
from slicewise.operators.ordering import forward_fill, first_per_key
from slicewise.plans.replay.demand import OK
from slicewise.sources.storage import checkpoint

ZONE_KEYS = ["replay_id", "zone_id"]
TICK_KEYS = ["replay_id", "tick_id"]
CELL_KEYS = ["replay_id", "tick_id", "zone_id"]
BLOCK_KEYS = ["replay_id", "block"]

TICKS_PER_BLOCK = 64

# Fallback strategies for a zone with no on-time report: its previous decision (initially OK), OK, or no decision.
FALLBACKS = ("always_previous", "always_ok", "none")

_REPORT_COLUMNS = ("arrival_ms", "report_id", "decision", "task_latency_s")


@dataclass(frozen=True)
class ClosePolicy:
    """A tick closes once ``completion_fraction`` of the zones have reported, or after ``timeout_ms``."""

    completion_fraction: float = 0.75
    timeout_ms: int | None = 2_000
    fallback: str = "always_previous"

    def __post_init__(self) -> None:
        if not 0 < self.completion_fraction <= 1:
            raise ValueError("The completion fraction must be above 0 and at most 1.")
        if self.fallback not in FALLBACKS:
            raise ValueError(
                f"The fallback must be one of {', '.join(FALLBACKS)}, not {self.fallback!r}."
            )


BLOCKING_POLICY = ClosePolicy(completion_fraction=1.0, timeout_ms=None, fallback="none")


def is_late() -> Column:
    """True for a report that arrived after its tick closed."""
    return is_true(F.col("arrival_ms") > F.col("close_ms"))


def _compute_close_times(
    first_reports: DataFrame, replay_zones: DataFrame, policy: ClosePolicy
) -> DataFrame:
    """Return one row per replay and block, with ``ticks`` as an array of (``tick_id``, ``close_ms``) structs."""
    quorum = ceil_fraction_of(F.count("*"), policy.completion_fraction).alias("needed")
    timeout = F.lit(policy.timeout_ms)
    arrival_counts = first_reports.groupBy(
        *BLOCK_KEYS, "tick_id", F.least("arrival_ms", timeout).alias("moment")
    ).count()
    return (
        join_lookup(
            arrival_counts, replay_zones.groupBy("replay_id").agg(quorum), ["replay_id"]
        )
        .withColumn(
            "is_complete",
            F.sum("count").over(Window.partitionBy(*TICK_KEYS).orderBy("moment"))
            >= F.col("needed"),
        )
        .groupBy(*BLOCK_KEYS, "tick_id")
        .agg(
            F.coalesce(
                F.min(F.when(F.col("is_complete"), F.col("moment"))), timeout
            ).alias("close_ms")
        )
        .groupBy(*BLOCK_KEYS)
        .agg(F.collect_list(F.struct("tick_id", "close_ms")).alias("ticks"))
    )


def close_ticks(
    reports: DataFrame,
    policy: ClosePolicy = ClosePolicy(),
    zones: DataFrame | None = None,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Return every cell with its ``block``, its tick's ``close_ms``, and whether its first report was ``accepted``.

    Report columns are null for cells with no report, and ``close_ms`` is null for ticks that never close. Each
    replay's ticks are inferred from its reports, as are its zones unless ``zones`` is given. ``zones`` must have
    one row per replay and zone; its extra columns are passed through to that zone's cells. ``materialize`` is
    applied to results that are read more than once.
    """
    first_reports = materialize(
        first_per_key(
            reports.select(*CELL_KEYS, *_REPORT_COLUMNS),
            CELL_KEYS,
            ["arrival_ms", "report_id"],
        )
    )
    replay_zones = (
        first_reports.select(ZONE_KEYS).distinct() if zones is None else zones
    )
    blocks = _compute_close_times(
        first_reports.withColumn("block", F.floor(F.col("tick_id") / TICKS_PER_BLOCK)),
        replay_zones,
        policy,
    )
    zone_blocks = join_lookup(blocks, replay_zones, ["replay_id"]).repartition(
        *BLOCK_KEYS, "zone_id"
    )
    cells = zone_blocks.select("*", F.inline("ticks")).drop("ticks")
    is_accepted = F.col("arrival_ms").isNotNull() & ~is_late()
    return materialize(
        cells.join(first_reports, CELL_KEYS, "left").withColumn("accepted", is_accepted)
    )


def with_outcome(
    closed_cells: DataFrame,
    policy: ClosePolicy = ClosePolicy(),
    initial: Column | str = OK,
) -> DataFrame:
    """Add ``outcome``: the accepted decision or the fallback. ``initial`` seeds each zone's forward fill."""
    outcomes = closed_cells.withColumn(
        "outcome", F.when(F.col("accepted"), F.col("decision"))
    )
    if policy.fallback == "always_previous":
        filled = forward_fill(outcomes, ZONE_KEYS, "block", "tick_id", "outcome")
        return filled.withColumn("outcome", F.coalesce("outcome", F.lit(initial)))
    return (
        outcomes.fillna({"outcome": OK}) if policy.fallback == "always_ok" else outcomes
    )


def select_decision_columns(outcomes: DataFrame) -> DataFrame:
    """Select the output columns for each cell; ``report_id`` is null unless a report was accepted."""
    is_accepted = F.col("accepted")
    return outcomes.select(
        *CELL_KEYS,
        F.when(is_accepted, F.col("report_id")).alias("report_id"),
        F.col("outcome").alias("decision"),
        (~is_accepted & F.col("outcome").isNotNull()).alias("used_fallback"),
        "close_ms",
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, recording the number of occurrences in ``copies``."""
    return merge_deliveries(reports.withColumn("copies", F.lit(1)))


def merge_deliveries(report_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Group identical reports, summing their ``copies`` and computing any ``extra_aggs``."""
    return report_counts.groupBy(*CELL_KEYS, *_REPORT_COLUMNS).agg(
        F.sum("copies").alias("copies"), *extra_aggs
    )


def ignored_reports(report_counts: DataFrame, closed_cells: DataFrame) -> DataFrame:
    """Return the ignored reports with their ``late_reports`` and ``duplicate_reports`` counts.

    ``report_counts`` is the output of :func:`deduplicate_reports`.
    """
    cell_lookup = closed_cells.select(
        *CELL_KEYS, "close_ms", F.col("report_id").alias("first_id")
    )
    copies = F.col("copies")
    accepted_copies = (F.col("report_id") == F.col("first_id")).cast("int")
    ignored_counts = join_lookup(report_counts, cell_lookup, CELL_KEYS).select(
        *CELL_KEYS,
        "report_id",
        "arrival_ms",
        F.when(is_late(), copies).otherwise(0).alias("late_reports"),
        F.when(is_late(), 0)
        .otherwise(copies - accepted_copies)
        .alias("duplicate_reports"),
    )
    return ignored_counts.filter(F.col("late_reports") + F.col("duplicate_reports") > 0)
