"""Count pickups per zone and tick, and recommend NEED where demand is unusually high.

A reference month determines the active zones and their baseline demand; the following month is replayed.
Trips are pre-aggregated before any shuffle, so downstream data scales with zones times ticks.
"""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicewise.functions.numbers import exceeds, integer_divide
from slicewise.functions.times import (
    floor_to_minutes,
    minute_interval,
    timestamp_ntz_literal,
)
from slicewise.operators.joins import differing_rows
from slicewise.session import run_concurrently
from slicewise.sources import storage
from slicewise.sources.schemas import PICKUP_COL
from slicewise.sources.slices import Slice, union_slices
from slicewise.sources.tables import create_df_from_rows

NEED, OK = "NEED", "OK"

ACTIVE_ZONES = 20
TICK_MINUTES = 15
HISTORY_TICKS = 4

_TABLES = ("zones", "baseline", "demand")
_BASELINE_KEYS = ["zone_id", "hour_of_day", "day_of_week"]


@dataclass(frozen=True)
class TickCalendar:
    """A calendar month (``YYYY-MM``) divided into fixed-length ticks numbered from 0."""

    month: str
    tick_minutes: int = TICK_MINUTES

    def __post_init__(self) -> None:
        if self.tick_minutes < 1 or 60 % self.tick_minutes:
            raise ValueError("A whole number of ticks must make an hour.")

    @property
    def start(self) -> datetime:
        return datetime.strptime(self.month, "%Y-%m")

    @property
    def end(self) -> datetime:
        return self.start + timedelta(
            days=monthrange(self.start.year, self.start.month)[1]
        )

    @property
    def count(self) -> int:
        return (self.end - self.start) // timedelta(minutes=self.tick_minutes)

    def start_of(self, tick_id: Column) -> Column:
        """Return the start timestamp of a tick."""
        return timestamp_ntz_literal(self.start) + minute_interval(
            tick_id * self.tick_minutes
        )

    def pickups(self, trips: DataFrame) -> DataFrame:
        """Filter to trips picked up during the month and add ``zone_id`` and ``tick_id``."""
        minute_of_month = (
            (F.day(PICKUP_COL) - 1) * 24 + F.hour(PICKUP_COL)
        ) * 60 + F.minute(PICKUP_COL)
        month_trips = trips.filter(
            (F.col(PICKUP_COL) >= timestamp_ntz_literal(self.start))
            & (F.col(PICKUP_COL) < timestamp_ntz_literal(self.end))
        )
        tick_id = integer_divide(minute_of_month, self.tick_minutes).cast("int")
        return month_trips.withColumns(
            {"zone_id": F.col("pulocationid"), "tick_id": tick_id}
        )


def _build_dense_demand(
    trips: DataFrame, ticks: TickCalendar, zones: DataFrame
) -> DataFrame:
    """Return one row per zone and tick with its total ``demand`` and ``withheld`` (store-and-forward) trip count."""
    counts = (
        ticks.pickups(trips)
        .join(zones, "zone_id", "semi")
        .groupBy("zone_id", "tick_id")
        .agg(
            F.count("*").alias("demand"),
            F.count_if(~F.col("store_and_fwd_flag").eqNullSafe("N")).alias("withheld"),
        )
    )
    return (
        zones.withColumn(
            "tick_id", F.explode(F.sequence(F.lit(0), F.lit(ticks.count - 1)))
        )
        .withColumn("tick_start", ticks.start_of(F.col("tick_id")))
        .join(counts, ["zone_id", "tick_id"], "left")
        .fillna(0, ["demand", "withheld"])
    )


def _time_of_week(timestamp: Column | str) -> dict[str, Column]:
    return {"hour_of_day": F.hour(timestamp), "day_of_week": F.weekday(timestamp)}


@dataclass(frozen=True)
class ReplayAssets:
    """Precomputed inputs that let a replay run without reading raw trips.

    ``zones`` holds the active zones, ``baseline`` their typical demand by hour and weekday (Monday is 0), and
    ``demand`` their pickup counts for every tick of the replayed month, including empty ticks.
    """

    ticks: TickCalendar
    zones: DataFrame
    baseline: DataFrame
    demand: DataFrame

    @classmethod
    def build(
        cls,
        reference: Slice,
        replay: Slice,
        n_zones: int = ACTIVE_ZONES,
        tick_minutes: int = TICK_MINUTES,
    ) -> ReplayAssets:
        """Build assets for the reference month's ``n_zones`` busiest zones, breaking ties by lowest zone ID."""
        reference_ticks = TickCalendar(reference.month, tick_minutes)
        replay_ticks = TickCalendar(replay.month, tick_minutes)
        if (
            reference_ticks.end != replay_ticks.start
            or reference_ticks.start.year != replay_ticks.start.year
        ):
            raise ValueError(
                f"{reference.month} and {replay.month} are not adjacent months of one year."
            )
        reference_trips = union_slices([reference])
        zone_counts = (
            reference_ticks.pickups(reference_trips)
            .dropna(subset="zone_id")
            .groupBy("zone_id")
            .count()
        )
        top_zones = zone_counts.orderBy(F.desc("count"), "zone_id").take(n_zones)
        zones = create_df_from_rows(
            reference_trips.sparkSession,
            [
                (zone_id, rank, n_trips)
                for rank, (zone_id, n_trips) in enumerate(top_zones, start=1)
            ],
            "zone_id bigint, zone_rank int, reference_trips bigint",
        )
        baseline = (
            _build_dense_demand(reference_trips, reference_ticks, zones)
            .withColumns(_time_of_week("tick_start"))
            .groupBy(*_BASELINE_KEYS)
            .agg(
                F.count("*").cast("int").alias("n_ticks"),
                F.avg("demand").alias("mean_demand"),
                F.stddev_pop("demand").alias("std_demand"),
            )
        )
        return cls(
            replay_ticks,
            zones,
            baseline,
            _build_dense_demand(union_slices([replay]), replay_ticks, zones),
        )

    @classmethod
    def load(cls, spark: SparkSession, assets_dir: str) -> ReplayAssets:
        """Load the assets written by :func:`prepare_assets`."""
        config = storage.read_json(spark, f"{assets_dir}/run_config.json")
        tables = (spark.read.parquet(f"{assets_dir}/{name}") for name in _TABLES)
        return cls(
            TickCalendar(config["replay_month"], config["tick_minutes"]), *tables
        )

    def with_threshold(
        self, df: DataFrame, tick_id: Column, output_col: str = "threshold"
    ) -> DataFrame:
        """Add the demand threshold for each zone and tick: the baseline mean plus one standard deviation."""
        thresholds = self.baseline.select(
            *_BASELINE_KEYS,
            (F.col("mean_demand") + F.col("std_demand")).alias(output_col),
        )
        with_time_keys = df.withColumns(_time_of_week(self.ticks.start_of(tick_id)))
        return with_time_keys.join(thresholds, _BASELINE_KEYS).drop(
            "hour_of_day", "day_of_week"
        )


def prepare_assets(
    reference: Slice,
    replay: Slice,
    output_dir: str,
    n_zones: int = ACTIVE_ZONES,
    tick_minutes: int = TICK_MINUTES,
) -> ReplayAssets:
    """Write the assets for two consecutive months; raise if the stored demand differs from the source trip counts."""
    spark = replay.rows.sparkSession
    assets = ReplayAssets.build(reference, replay, n_zones, tick_minutes)
    sources = {
        "reference": reference.path,
        "replay": replay.path,
        "replay_month": replay.month,
    }
    storage.register_output_config(
        spark, output_dir, sources | {"n_zones": n_zones, "tick_minutes": tick_minutes}
    )
    write_tasks = (
        partial(storage.write_and_read, getattr(assets, name), f"{output_dir}/{name}")
        for name in _TABLES
    )
    stored_assets = ReplayAssets(assets.ticks, *run_concurrently(spark, *write_tasks))
    expected = (
        replay.rows.filter(
            F.trunc(PICKUP_COL, "month") == stored_assets.ticks.start.date()
        )
        .groupBy(
            F.col("pulocationid").alias("zone_id"),
            floor_to_minutes(PICKUP_COL, tick_minutes).alias("tick_start"),
        )
        .agg(F.count("*").alias("demand"))
        .join(assets.zones, "zone_id", "semi")
    )
    if not differing_rows(
        expected,
        stored_assets.demand.filter(F.col("demand") > 0).select(expected.columns),
    ).isEmpty():
        raise RuntimeError(
            f"The demand in {output_dir} differs from a direct count of {replay.path}."
        )
    return stored_assets


def recommendation(demand: Column | str, threshold_col: str = "threshold") -> Column:
    """Return NEED if demand exceeds the threshold, otherwise OK."""
    return F.when(exceeds(demand, F.col(threshold_col)), NEED).otherwise(OK)


def compute_need_decisions(assets: ReplayAssets) -> DataFrame:
    """Compute a recommendation for each zone and tick, with the rolling mean demand over the preceding ticks."""
    trailing_window = (
        Window.partitionBy("zone_id").orderBy("tick_id").rowsBetween(-HISTORY_TICKS, -1)
    )
    return assets.with_threshold(assets.demand, F.col("tick_id")).select(
        "zone_id",
        "tick_id",
        "demand",
        F.avg("demand").over(trailing_window).alias("recent_mean"),
        "threshold",
        recommendation("demand").alias("decision"),
    )


def compare_delayed_decisions(assets: ReplayAssets, delay_ticks: int = 2) -> DataFrame:
    """Compare each recommendation with the one made when store-and-forward trips arrive ``delay_ticks`` late."""
    released = F.lag("withheld", delay_ticks, 0).over(
        Window.partitionBy("zone_id").orderBy("tick_id")
    )
    return (
        assets.with_threshold(assets.demand, F.col("tick_id"))
        .select(
            "zone_id",
            "tick_id",
            "demand",
            "withheld",
            released.alias("released"),
            "threshold",
        )
        .withColumn(
            "visible_demand", F.col("demand") - F.col("withheld") + F.col("released")
        )
        .withColumns(
            {
                "decision": recommendation("demand"),
                "delayed_decision": recommendation("visible_demand"),
            }
        )
        .drop("threshold")
    )
