"""Queries over the gameplay events in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.plans.telemetry import events
from slicewise.sources.schemas import GAME_EVENTS_SCHEMA
from slicewise.sources.shards import read_balanced_partitions, read_shards, write_shards
from slicewise.sources.storage import new_workspace_path
from slicewise.sources.tables import read_table, get_table_path

SHARDS = 8


def telemetry_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its hour, purchase and crash flags and latency band."""
    enriched = events.enrich_events(read_table(spark, data_dir, "game_events"))
    return enriched.select(
        "event_id",
        "latency_ms",
        "hour_of_day",
        "is_purchase",
        "is_crash",
        "latency_band",
    )


def telemetry_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, mean latency and total spend per region."""
    return events.summarize_regions(read_table(spark, data_dir, "game_events"))


def telemetry_paid_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid event rate per region."""
    return events.paid_event_rate().apply(
        read_table(spark, data_dir, "game_events"), ["region"]
    )


def telemetry_sort_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all events in timestamp order, dropping the payload column."""
    return events.number_events_by_time(read_table(spark, data_dir, "game_events"))


def telemetry_write_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as eight contiguous shards, read them back and summarize each shard."""
    output_dir = new_workspace_path(spark, "shards")
    write_shards(
        read_table(spark, data_dir, "game_events"), "event_id", output_dir, SHARDS
    )
    return events.summarize_shards(read_shards(spark, output_dir, GAME_EVENTS_SCHEMA))


def telemetry_block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events into eight partitions and report row and byte counts per partition to show skew."""
    return events.profile_partitions(
        read_balanced_partitions(
            spark, get_table_path(data_dir, "game_events"), SHARDS
        ),
        SHARDS,
    )
