"""Close ticks on a live stream of zone reports.

Tick completeness depends on all zones, and a zone's fallback depends on all its ticks, so keyed state
would have to hold a whole replay in one task. Instead, each micro-batch is processed by the batch operators,
with state in two small tables: per-zone counters and pending reports for each replay's latest tick.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.columns import is_true
from slicewise.functions.numbers import null_to_zero
from slicewise.operators.joins import join_lookup
from slicewise.operators.reshape import union_by_name
from slicewise.plans.replay import closing
from slicewise.plans.replay.closing import ZONE_KEYS, ClosePolicy
from slicewise.plans.replay.demand import NEED, OK
from slicewise.session import run_concurrently
from slicewise.sources import storage
from slicewise.sources.keyed_table import KeyedTable
from slicewise.sources.schemas import to_ddl
from slicewise.sources.tables import create_df_from_rows
from slicewise.streaming.files import run_stream

_COUNTER_COLUMNS = (
    "accepted_ticks",
    "fallback_ticks",
    "duplicate_reports",
    "late_reports",
    "need_ticks",
)
_COUNTERS_SCHEMA = to_ddl(
    dict.fromkeys((*ZONE_KEYS, *_COUNTER_COLUMNS), "bigint")
    | {"last_decision": "string"}
)
_DECISIONS_SCHEMA = (
    "replay_id bigint, tick_id int, zone_id bigint, report_id bigint, decision string, used_fallback boolean, "
    "close_ms bigint"
)
_PENDING_COLUMN_TYPES = {
    "replay_id": "bigint",
    "tick_id": "int",
    "zone_id": "bigint",
    "arrival_ms": "bigint",
}
_PENDING_COLUMN_TYPES |= {
    "report_id": "bigint",
    "decision": "string",
    "task_latency_s": "double",
    "copies": "bigint",
}

# Greater than any tick ID or micro-batch ID.
_END_SENTINEL = 2**62


def _make_event_time(tick_id: Column | str, milliseconds: Column | str) -> Column:
    return F.struct(tick_id, milliseconds).cast("struct<tick: bigint, ms: bigint>")


class TickCloser:
    """Closes ticks for replays whose ``zones`` are known and whose reports arrive ordered by tick and time.

    A tick's decisions are written exactly once, as soon as a later report shows that it has closed. It is
    added to the counters once a newer tick starts, since only then are all its late reports known.
    """

    def __init__(
        self, zones: DataFrame, output_dir: str, policy: ClosePolicy = ClosePolicy()
    ) -> None:
        self._spark = zones.sparkSession
        self._folder = output_dir
        self._policy = policy
        storage.register_output_config(self._spark, output_dir, vars(policy))
        self._zones = storage.write_and_read(
            zones.select(ZONE_KEYS).distinct(), f"{output_dir}/zones"
        )
        self.counters = KeyedTable(
            self._spark, f"{output_dir}/counters", ZONE_KEYS, _COUNTERS_SCHEMA
        )

    def consume(self, reports: DataFrame, poll_seconds: float | None = None) -> None:
        """Process a stream of reports, resuming from where any previous call stopped."""
        if storage.exists(self._spark, f"{self._folder}/decisions/{_END_SENTINEL}"):
            raise RuntimeError(f"The replays in {self._folder} are finished.")
        run_stream(
            reports.writeStream.foreachBatch(self._advance), self._folder, poll_seconds
        )

    def finish(self) -> None:
        """Signal the end of the stream, which closes and counts each replay's last tick."""
        self._advance(None, _END_SENTINEL)

    def decisions(self) -> DataFrame:
        """Read the decisions of all closed ticks."""
        decisions_dir = f"{self._folder}/decisions"
        batch_paths = [
            f"{decisions_dir}/{batch_id}"
            for batch_id in storage.list_dir(self._spark, decisions_dir)
        ]
        if not batch_paths:
            return create_df_from_rows(self._spark, [], _DECISIONS_SCHEMA)
        return self._spark.read.schema(_DECISIONS_SCHEMA).parquet(*batch_paths)

    def stray_reports(self) -> DataFrame:
        """Count the reports that were excluded because their zone does not belong to their replay."""
        pending = self._spark.read.parquet(f"{self._folder}/pending/*")
        unmatched = join_lookup(pending, self._zones, ZONE_KEYS, "anti")
        return unmatched.groupBy(*ZONE_KEYS).agg(F.sum("copies").alias("n_reports"))

    def _advance(self, batch_df: DataFrame | None, batch_id: int) -> None:
        """Derive a micro-batch's outputs from those of the previous batch, so that retries are idempotent.

        Only decisions, pending reports and counters are written. Other reused DataFrames are cached for the batch.
        """
        received = self._pending_and_new(batch_df, batch_id)
        if received is not None:
            with ExitStack() as stack:
                self._write_step(
                    received,
                    batch_id,
                    lambda df: stack.enter_context(storage.cached(df)),
                )

    def _write_step(
        self,
        received: DataFrame,
        batch_id: int,
        cache: Callable[[DataFrame], DataFrame],
    ) -> None:
        flagged = cache(
            join_lookup(
                received,
                self._zones.withColumn("is_known", F.lit(True)),
                ZONE_KEYS,
                "left",
            )
        )
        reports = flagged.filter("is_known")
        unmatched = flagged.withColumn("copies", F.expr("copies - old_copies")).filter(
            "is_known IS NULL AND copies > 0"
        )
        # For each zone of the replays in this batch, attach the replay's watermarks and the zone's previous counters.
        zone_watermarks = join_lookup(
            self._zones,
            _compute_watermarks(reports, at_end=batch_id == _END_SENTINEL),
            ["replay_id"],
        )
        zones = cache(
            join_lookup(
                zone_watermarks, self.counters.read(batch_id - 1), ZONE_KEYS, "left"
            )
        )
        cells = closing.close_ticks(
            reports,
            self._policy,
            zones.select(*ZONE_KEYS, "before", "now", "last_decision"),
            cache,
        )
        outcomes = cache(
            closing.with_outcome(
                cells, self._policy, F.coalesce("last_decision", F.lit(OK))
            )
        )

        close_time = _make_event_time(
            "tick_id", F.coalesce("close_ms", F.lit(_END_SENTINEL))
        )
        is_past_tick = F.col("tick_id") < F.col("now.tick")
        newly_closed = outcomes.filter(
            (close_time < F.col("now")) & ~is_true(close_time < F.col("before"))
        )
        ignored = closing.ignored_reports(reports, outcomes.filter(is_past_tick))
        pending = union_by_name(
            [
                join_lookup(reports, zones.select(*ZONE_KEYS, "now"), ZONE_KEYS).filter(
                    ~is_past_tick
                ),
                unmatched,
            ]
        )
        storage.write_if_absent(
            closing.select_decision_columns(newly_closed),
            f"{self._folder}/decisions/{batch_id}",
        )
        run_concurrently(
            self._spark,
            lambda: storage.write_if_absent(
                pending.select(*_PENDING_COLUMN_TYPES),
                f"{self._folder}/pending/{batch_id}",
            ),
            lambda: self.counters.upsert(
                _update_counters(zones, outcomes.filter(is_past_tick), ignored),
                batch_id,
            ),
        )

    def _pending_and_new(
        self, batch_df: DataFrame | None, batch_id: int
    ) -> DataFrame | None:
        """Merge new reports with those pending from the previous batch, which are counted in ``old_copies``."""
        pending_dir, dfs = f"{self._folder}/pending", []
        previous_batch_ids = [
            int(name)
            for name in storage.list_dir(self._spark, pending_dir)
            if int(name) < batch_id
        ]
        if previous_batch_ids:
            pending = self._spark.read.schema(to_ddl(_PENDING_COLUMN_TYPES)).parquet(
                f"{pending_dir}/{max(previous_batch_ids)}"
            )
            dfs.append(pending.withColumn("old_copies", F.col("copies")))
        if batch_df is not None:
            dfs.append(
                batch_df.withColumns({"copies": F.lit(1), "old_copies": F.lit(0)})
            )
        return (
            closing.merge_deliveries(
                union_by_name(dfs), F.sum("old_copies").alias("old_copies")
            )
            if dfs
            else None
        )


def _compute_watermarks(reports: DataFrame, at_end: bool) -> DataFrame:
    """Compute each replay's previous (``before``) and current (``now``) event-time watermark."""
    event_time = _make_event_time("tick_id", "arrival_ms")
    current_watermark = (
        _make_event_time(F.lit(_END_SENTINEL), F.lit(0))
        if at_end
        else F.max(event_time)
    )
    previous_watermark = F.max(F.when(F.col("old_copies") > 0, event_time))
    return reports.groupBy("replay_id").agg(
        previous_watermark.alias("before"), current_watermark.alias("now")
    )


def _update_counters(
    counters: DataFrame, outcomes: DataFrame, ignored: DataFrame
) -> DataFrame:
    increments = outcomes.select(
        *ZONE_KEYS,
        F.col("tick_id").alias("as_of"),
        F.col("outcome").alias("last_decision"),
        F.col("accepted").cast("bigint").alias("accepted_ticks"),
        (~F.col("accepted")).cast("bigint").alias("fallback_ticks"),
        (F.col("outcome") == NEED).cast("bigint").alias("need_ticks"),
    )
    totals = [null_to_zero(F.sum(column)).alias(column) for column in _COUNTER_COLUMNS]
    return (
        union_by_name(
            [counters.withColumn("as_of", F.lit(-_END_SENTINEL)), increments, ignored]
        )
        .groupBy(*ZONE_KEYS)
        .agg(*totals, F.max_by("last_decision", "as_of").alias("last_decision"))
    )
