"""Reports on gameplay events. Only the shard and partition reports read the large payload column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.numbers import number, null_to_zero
from slicewise.operators.aggregates import MergeableAggregate
from slicewise.operators.ordering import with_row_number
from slicewise.operators.partitions import partition_profile, value_bytes
from slicewise.sources.shards import SHARD_ID_COL

# Inclusive upper bound of each latency band in milliseconds; higher latencies are labelled "spiky".
LATENCY_BANDS = {"fast": 60, "stable": 120, "slow": 240}


def enrich_events(events: DataFrame) -> DataFrame:
    """Add the hour, purchase and crash flags and a latency band, which is null for a null or negative latency."""
    latency = F.col("latency_ms")
    band = F.when(latency.isNull() | (latency < 0), None)
    for name, upper_bound in LATENCY_BANDS.items():
        band = band.when(latency <= upper_bound, name)
    return events.withColumns(
        {
            "hour_of_day": F.hour("event_ts"),
            "is_purchase": F.col("event_type").eqNullSafe("purchase"),
            "is_crash": F.col("event_type").eqNullSafe("crash"),
            "latency_band": band.otherwise("spiky"),
        }
    )


def summarize_regions(events: DataFrame) -> DataFrame:
    """Return the event count, mean latency and total spend per region."""
    return events.groupBy("region").agg(
        F.count("*").alias("events"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.sum(number("spend_usd")).alias("total_spend_usd"),
    )


def paid_event_rate() -> MergeableAggregate:
    """Build an aggregate for the rate of positive-spend events. Rates cannot be merged, so the state is two counts."""

    def make_state(paid: Column, total: Column) -> Column:
        return F.struct(
            paid.cast("bigint").alias("paid_events"),
            total.cast("bigint").alias("total_events"),
        )

    return MergeableAggregate(
        start=make_state(F.lit(0), F.lit(0)),
        partial=make_state(F.count_if(number("spend_usd") > 0), F.count("*")),
        merge=lambda acc, x: make_state(
            acc.paid_events + x.paid_events, acc.total_events + x.total_events
        ),
        finish=lambda state: state.withField(
            "paid_event_rate", state.paid_events / state.total_events
        ),
    )


def number_events_by_time(events: DataFrame) -> DataFrame:
    """Add a 1-based row number ordered by timestamp, then ID. The payload is dropped first to avoid shuffling it."""
    pruned = events.drop("payload_blob")
    return with_row_number(
        pruned, [], ["event_ts", "event_id"], "sort_position"
    ).select("sort_position", *pruned.columns)


def summarize_shards(sharded_events: DataFrame) -> DataFrame:
    """Return the row count, event ID range and total payload length in characters per shard."""
    return sharded_events.groupBy(SHARD_ID_COL).agg(
        F.count("*").alias("n_rows"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
        null_to_zero(F.sum(F.length("payload_blob"))).alias("payload_chars"),
    )


def profile_partitions(events: DataFrame, n_partitions: int) -> DataFrame:
    """Return row, byte and payload byte counts per partition, including empty partitions, with overall totals."""
    total_cols = {
        "n_rows": "total_rows",
        "size_bytes": "total_bytes",
        "payload_bytes": "total_payload_bytes",
    }
    partition_stats = partition_profile(
        events, F.sum(value_bytes(events, "payload_blob")).alias("payload_bytes")
    )
    partition_ids = events.sparkSession.range(n_partitions).select(
        F.col("id").cast("int").alias("block_id")
    )
    profile = partition_ids.join(partition_stats, "block_id", "left").fillna(0)
    return profile.withColumns(
        {
            total: F.sum(metric).over(Window.partitionBy())
            for metric, total in total_cols.items()
        }
    )
