"""Synthetic datasets of any size for trying out the jobs. Each row is determined by its index and the seed."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.functions.randomness import random_key, random_normal, random_uniform
from slicewise.functions.times import timestamp_ntz_literal

# Sampling weights for generated events by region, platform and type.
REGION_WEIGHTS = {"NA": 0.36, "EU": 0.27, "APAC": 0.22, "LATAM": 0.10, "MEA": 0.05}
PLATFORM_WEIGHTS = {"pc": 0.42, "console": 0.18, "mobile": 0.40}
EVENT_TYPE_WEIGHTS = {
    "match_start": 0.28,
    "match_end": 0.22,
    "quest": 0.25,
    "purchase": 0.07,
    "crash": 0.03,
    "chat": 0.15,
}


def game_events(
    spark: SparkSession,
    n_rows: int,
    seed: int = 0,
    start: datetime = datetime(2025, 1, 1),
    days: int = 14,
    payload_chars: int = 2_000,
) -> DataFrame:
    """Generate wide telemetry rows with long-tailed latency (doubled for crashes) and spend on purchases only."""

    def sample_uniform(salt: str, low: float, high: float) -> Column:
        return low + (high - low) * random_uniform(F.lit(salt), "id", seed=seed)

    def sample_categorical(salt: str, weights: Mapping[str, float]) -> Column:
        draw = sample_uniform(salt, 0, 1)
        cumulative_weights = zip(weights, accumulate(weights.values()))
        return F.coalesce(
            *(F.when(draw < threshold, name) for name, threshold in cumulative_weights),
            F.lit([*weights][-1]),
        )

    event_type = sample_categorical("type", EVENT_TYPE_WEIGHTS)
    latency = sample_uniform("base", 5, 25) + F.exp(
        4.17 + 0.59 * random_normal("id", seed=seed)
    )
    spend = F.when(
        event_type == "purchase", F.round(sample_uniform("spend", 0.99, 59.99), 2)
    ).otherwise(0)
    event_ts = timestamp_ntz_literal(start) + F.make_dt_interval(
        secs=F.floor(sample_uniform("time", 0, days * 86_400))
    )
    return spark.range(n_rows).select(
        F.col("id").alias("event_id"),
        event_ts.alias("event_ts"),
        F.floor(sample_uniform("player", 10_000, 90_000)).alias("player_id"),
        F.floor(sample_uniform("session", 100_000, 900_000)).alias("session_id"),
        sample_categorical("region", REGION_WEIGHTS).alias("region"),
        sample_categorical("platform", PLATFORM_WEIGHTS).alias("platform"),
        event_type.alias("event_type"),
        sample_uniform("level", 1, 60).cast("smallint").alias("level_id"),
        (latency.cast("int") * F.when(event_type == "crash", 2).otherwise(1)).alias(
            "latency_ms"
        ),
        spend.cast("float").alias("spend_usd"),
        (sample_uniform("tester", 0, 1) < 0.02).alias("is_test_user"),
        F.rpad(F.hex(random_key("id", seed=seed)), payload_chars, "x").alias(
            "payload_blob"
        ),
    )


def two_clusters(
    spark: SparkSession,
    n_rows: int,
    seed: int = 0,
    spread: float = 2.0,
    gap: float = 5.0,
) -> DataFrame:
    """Generate two Gaussian clusters in ``x1``, ``x2``, centred ``gap`` apart on each axis; ``y`` is the label."""
    label = (F.col("id") % 2).cast("int")
    features = [
        ((label - 0.5) * gap + spread * random_normal(F.lit(x), "id", seed=seed)).alias(
            x
        )
        for x in ("x1", "x2")
    ]
    return spark.range(n_rows).select(
        F.col("id").alias("sample_id"), *features, label.alias("y")
    )


def linear_regression(
    spark: SparkSession,
    n_rows: int,
    seed: int = 0,
    n_features: int = 6,
    noise: float = 12.0,
) -> DataFrame:
    """Generate standard normal features ``x0``, ``x1``, ... and a noisy linear target ``y`` with random coefficients."""
    coefficients = np.random.default_rng(seed).uniform(0, 100, n_features).tolist()
    features = {
        f"x{index}": random_normal(F.lit(index), "id", seed=seed)
        for index in range(n_features)
    }
    signal = sum(
        F.col(name) * coefficient for name, coefficient in zip(features, coefficients)
    )
    target = signal + noise * random_normal(F.lit("noise"), "id", seed=seed)
    return (
        spark.range(n_rows).withColumns(features).select(*features, target.alias("y"))
    )
