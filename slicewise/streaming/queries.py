"""Entry points that run the streaming jobs over all files of the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.plans.experiments.trials import TRIAL_KEYS
from slicewise.plans.replay.demand import prepare_assets
from slicewise.plans.replay.queries import REPLAY_MONTHS
from slicewise.plans.words.counting import word_counts
from slicewise.sources import schemas
from slicewise.sources.slices import (
    REFERENCE_MONTH,
    split_trips_by_reference_month,
    load_table_slices,
)
from slicewise.sources.storage import new_workspace_path
from slicewise.sources.tables import read_table, get_table_path
from slicewise.streaming import aggregates
from slicewise.streaming.decisions import upsert_first_decisions
from slicewise.streaming.files import arriving_files, upsert_stream_to_table
from slicewise.streaming.need import replay_month
from slicewise.streaming.slice_monitor import monitor_slices
from slicewise.streaming.tick_close import TickCloser


def stream_zone_demand_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain pickup counts per zone and 15-minute window as trips arrive."""
    demand = aggregates.zone_demand(
        arriving_files(
            spark, get_table_path(data_dir, "taxi_trips"), schemas.TRIPS_SCHEMA
        )
    )
    return upsert_stream_to_table(
        demand, new_workspace_path(spark, "zone-demand"), ["zone_id", "tick_start"]
    ).read()


def stream_player_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running event count per player."""
    events = arriving_files(
        spark, get_table_path(data_dir, "game_events"), schemas.GAME_EVENTS_SCHEMA
    )
    return upsert_stream_to_table(
        aggregates.player_counters(events),
        new_workspace_path(spark, "players"),
        ["player_id"],
    ).read()


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running word count as documents arrive."""
    documents = arriving_files(
        spark, get_table_path(data_dir, "documents"), schemas.DOCUMENTS_SCHEMA
    )
    return upsert_stream_to_table(
        word_counts(documents), new_workspace_path(spark, "word-counts"), ["word"]
    ).read()


def stream_trial_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trial reports into a table, keeping the latest report for each trial."""
    reports = arriving_files(
        spark, get_table_path(data_dir, "trial_reports"), schemas.TRIAL_REPORTS_SCHEMA
    )
    return upsert_stream_to_table(
        aggregates.latest_trial_results(reports),
        new_workspace_path(spark, "trials"),
        TRIAL_KEYS,
    ).read()


def stream_idempotent_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one decision per replay, tick and zone, despite retries and duplicate deliveries."""
    reports = arriving_files(
        spark, get_table_path(data_dir, "zone_reports"), schemas.ZONE_REPORTS_SCHEMA
    )
    return upsert_first_decisions(
        reports, new_workspace_path(spark, "decisions")
    ).read()


def stream_slice_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each incoming month and measure its drift from the reference month."""
    reference_trips, _ = split_trips_by_reference_month(spark, data_dir)
    trips = arriving_files(
        spark, get_table_path(data_dir, "taxi_trips"), schemas.TRIPS_SCHEMA
    )
    monitored_trips = trips.filter(F.col(schemas.MONTH_COL) != REFERENCE_MONTH)
    return monitor_slices(
        monitored_trips, reference_trips, new_workspace_path(spark, "slice-monitor")
    ).read()


def stream_need_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a month as a stream, emitting a recommendation per active zone as each tick closes."""
    (reference_slice, replay_slice), output_dir = load_table_slices(
        spark, data_dir, REPLAY_MONTHS
    ), new_workspace_path(spark, "need")
    return replay_month(
        replay_slice.rows,
        prepare_assets(reference_slice, replay_slice, f"{output_dir}/assets"),
        output_dir,
    )


def stream_tick_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close ticks on the stream of zone reports, and return each zone's final counters."""
    closer = TickCloser(
        read_table(spark, data_dir, "zone_reports"),
        new_workspace_path(spark, "tick-close"),
    )
    # The table's files are not ordered by tick, so they must be processed in a single micro-batch.
    closer.consume(
        arriving_files(
            spark,
            get_table_path(data_dir, "zone_reports"),
            schemas.ZONE_REPORTS_SCHEMA,
            None,
        )
    )
    closer.finish()
    return closer.counters.read()
