"""Store one decision per cell (replay, tick and zone) from a stream with retries and duplicate deliveries.

Reports may be arbitrarily late, so seen IDs can never expire. They are kept in a table rather than in a
state store. Both tables are bucketed by replay, so a micro-batch reads only the buckets of its replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.plans.replay.closing import CELL_KEYS
from slicewise.session import run_concurrently
from slicewise.sources.keyed_table import KeyedTable
from slicewise.sources.storage import cached
from slicewise.streaming.files import run_stream

_DEDUP_KEYS = ["replay_id", "report_id"]
_DECISIONS_SCHEMA = (
    "replay_id bigint, tick_id int, zone_id bigint, report_id bigint, decision string, arrival_ms bigint, "
    "ignored_retries bigint"
)


def deduplicate_new_reports(reports: DataFrame, seen_keys: DataFrame) -> DataFrame:
    """Drop duplicate and already processed reports; each task partially deduplicates before the shuffle."""
    return (
        reports.select(*CELL_KEYS, "report_id", "decision", "arrival_ms")
        .distinct()
        .join(seen_keys, _DEDUP_KEYS, "left_anti")
    )


def merge_decisions(stored_decisions: DataFrame, new_reports: DataFrame) -> DataFrame:
    """For each cell in ``new_reports``, keep the earliest stored or new report; count the rest as ``ignored_retries``."""
    matched_decisions = stored_decisions.join(
        new_reports.select(CELL_KEYS).distinct(), CELL_KEYS, "left_semi"
    )
    first_report = F.min(F.struct("arrival_ms", "report_id", "decision"))
    retry_count = F.sum(F.col("ignored_retries") + 1) - 1
    return (
        matched_decisions.unionByName(
            new_reports.withColumn("ignored_retries", F.lit(0))
        )
        .groupBy(*CELL_KEYS)
        .agg(first_report.alias("first"), retry_count.alias("ignored_retries"))
        .select(
            *CELL_KEYS,
            "first.report_id",
            "first.decision",
            "first.arrival_ms",
            "ignored_retries",
        )
    )


def upsert_first_decisions(
    reports: DataFrame, output_dir: str, poll_seconds: float | None = None
) -> KeyedTable:
    """Upsert each cell's earliest report into a table. Reprocessing a micro-batch is idempotent."""
    spark = reports.sparkSession
    bucket_cols = ["replay_id"]
    decisions_table = KeyedTable(
        spark,
        f"{output_dir}/table",
        CELL_KEYS,
        _DECISIONS_SCHEMA,
        bucket_by=bucket_cols,
    )
    seen_table = KeyedTable(
        spark,
        f"{output_dir}/seen",
        _DEDUP_KEYS,
        "replay_id bigint, report_id bigint",
        bucket_by=bucket_cols,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets = seen_table.buckets_of(batch_df)
        with cached(
            deduplicate_new_reports(batch_df, seen_table.read(batch_id - 1, buckets))
        ) as new_reports:
            run_concurrently(
                spark,
                lambda: decisions_table.upsert(
                    merge_decisions(
                        decisions_table.read(batch_id - 1, buckets), new_reports
                    ),
                    batch_id,
                ),
                lambda: seen_table.upsert(new_reports.select(_DEDUP_KEYS), batch_id),
            )

    run_stream(
        reports.writeStream.foreachBatch(process_batch), output_dir, poll_seconds
    )
    return decisions_table
