"""Replay a month of trips as a stateful stream that tracks recent demand for each active zone."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from slicewise.functions.numbers import integer_divide
from slicewise.plans.replay.demand import (
    HISTORY_TICKS,
    ReplayAssets,
    TickCalendar,
    recommendation,
)
from slicewise.sources import storage
from slicewise.sources.tables import create_df_from_rows
from slicewise.streaming.files import arriving_files, run_stream

PICKUPS_SCHEMA = "zone_id bigint, tick_id int"

_COUNTS_SCHEMA = f"{PICKUPS_SCHEMA}, demand bigint"
_CLOSED_TICKS_SCHEMA = (
    f"{_COUNTS_SCHEMA}, recent_demand array<bigint>, late_pickups bigint"
)
_DECISIONS_SCHEMA = f"{_COUNTS_SCHEMA}, recent_demand array<bigint>, decision string, previous_decision string"
_STATE_SCHEMA = "open_tick int, open_demand bigint, recent_demand array<bigint>, late_pickups bigint"


def _preaggregate_with_heartbeats(
    zone_ids: Sequence[int], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Count pickups before the shuffle, and emit a zero-count heartbeat per zone at each batch's latest tick."""
    for pickups in batches:
        if len(pickups):
            yield pickups[pickups.zone_id.isin(zone_ids)].value_counts().reset_index(
                name="demand"
            )
            yield pd.DataFrame(
                {"zone_id": zone_ids, "tick_id": pickups.tick_id.max(), "demand": 0}
            )


def _update_zone_state(
    key: tuple[int], counts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a zone's state and emit its newly closed ticks; the latest tick stays open for more pickups."""
    open_tick, open_demand, recent_demand, late_pickups = (
        state.get if state.exists else (0, 0, [], 0)
    )
    demand_by_tick = Counter({open_tick: open_demand})
    for counts_pdf in counts:
        demand_by_tick.update(counts_pdf.groupby("tick_id").demand.sum().to_dict())
    late_pickups += sum(
        count for tick, count in demand_by_tick.items() if tick < open_tick
    )
    latest_tick = max(demand_by_tick)
    closed_ticks = []
    for tick in range(open_tick, latest_tick):
        closed_ticks.append(
            (*key, tick, demand_by_tick[tick], recent_demand, late_pickups)
        )
        recent_demand = [*recent_demand, demand_by_tick[tick]][-HISTORY_TICKS:]
    state.update(
        (latest_tick, demand_by_tick[latest_tick], recent_demand, late_pickups)
    )
    yield pd.DataFrame(
        closed_ticks,
        columns=["zone_id", "tick_id", "demand", "recent_demand", "late_pickups"],
    )


def recommend(
    pickups: DataFrame,
    assets: ReplayAssets,
    output_dir: str,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Write a decision per active zone and closed tick from a time-ordered stream of pickups.

    Returns all decisions so far. Each is written exactly once, and demand history is restored on restart. Late
    pickups for a closed tick do not affect decisions; their running count is written as ``late_pickups``.
    """
    zone_ids = [zone.zone_id for zone in assets.zones.collect()]
    closed_ticks = (
        pickups.select("zone_id", "tick_id")
        .mapInPandas(partial(_preaggregate_with_heartbeats, zone_ids), _COUNTS_SCHEMA)
        .groupBy("zone_id")
        .applyInPandasWithState(
            _update_zone_state,
            _CLOSED_TICKS_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    tick_id = F.col("tick_id")
    previous_decision = F.when(
        tick_id > 0,
        recommendation(F.try_element_at("recent_demand", F.lit(-1)), "last_threshold"),
    )
    decisions = (
        assets.with_threshold(
            assets.with_threshold(closed_ticks, tick_id), tick_id - 1, "last_threshold"
        )
        .withColumns(
            {
                "decision": recommendation("demand"),
                "previous_decision": previous_decision,
            }
        )
        .drop("threshold", "last_threshold")
    )
    run_stream(
        decisions.writeStream.format("parquet").option(
            "path", f"{output_dir}/decisions"
        ),
        output_dir,
        poll_seconds,
    )
    return pickups.sparkSession.read.schema(_DECISIONS_SCHEMA).parquet(
        f"{output_dir}/decisions"
    )


def _write_pickup_periods(
    trips: DataFrame, ticks: TickCalendar, output_dir: str, n_periods: int
) -> None:
    """Write pickups partitioned into consecutive periods. A final sentinel row with a null zone closes the last tick."""
    spark = trips.sparkSession
    staging_path = storage.get_staging_path(output_dir)
    sentinel_df = create_df_from_rows(spark, [(None, ticks.count)], PICKUPS_SCHEMA)
    pickups = ticks.pickups(trips).select(sentinel_df.columns).union(sentinel_df)
    period = F.format_string(
        "%05d", integer_divide(F.col("tick_id") * n_periods, ticks.count + 1)
    )
    pickups.withColumn("period", period).write.partitionBy("period").parquet(
        staging_path
    )
    storage.publish(spark, staging_path, output_dir)


def replay_month(
    trips: DataFrame, assets: ReplayAssets, output_dir: str, n_periods: int = 2
) -> DataFrame:
    """Replay a historical month through :func:`recommend` one period at a time, resuming after an interruption."""
    spark = trips.sparkSession
    prepared_dir = f"{output_dir}/prepared"
    landing_dir = f"{output_dir}/arrived"
    if not storage.exists(spark, prepared_dir):
        _write_pickup_periods(trips, assets.ticks, prepared_dir, n_periods)

    def process_available_files() -> DataFrame:
        # A period's files are not ordered by tick, so they must be processed in a single micro-batch.
        return recommend(
            arriving_files(
                spark, f"{landing_dir}/*", PICKUPS_SCHEMA, files_per_batch=None
            ),
            assets,
            output_dir,
        )

    decisions = (
        process_available_files() if storage.exists(spark, landing_dir) else None
    )
    for period in storage.list_dir(spark, prepared_dir):
        storage.publish(
            spark,
            f"{prepared_dir}/{period}",
            f"{landing_dir}/{period.removeprefix('period=')}",
        )
        decisions = process_available_files()
    return decisions
