"""Run all integrity checks as one job, producing a report per check and per-slice metrics for alerting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.operators.partitions import checkpoint_with_bounded_scans
from slicewise.operators.reshape import unpivot_values, union_by_name
from slicewise.plans.quality import checks, policy
from slicewise.session import run_concurrently
from slicewise.sources import storage
from slicewise.sources.schemas import (
    DROPOFF_COL,
    MONTH_COL,
    PICKUP_COL,
    TRIP_COLUMN_TYPES,
)


def run_integrity_checks(
    trips: DataFrame,
    output_dir: str,
    zones: DataFrame | None = None,
    expected_types: Mapping[str, str] = TRIP_COLUMN_TYPES,
) -> DataFrame:
    """Write each check's results as JSON under ``output_dir`` and return ``metric`` and ``metric_value`` per slice.

    Checks with a missing input, such as the zone lookup or a timestamp column, are skipped. The trips are scanned
    twice: once for per-column value counts and once for full-record counts.
    """
    columns = dict.fromkeys(
        [*expected_types, *policy.RANGES, *policy.DOMAINS, *policy.ZONE_COLUMNS]
    )
    duration_aggs = (
        checks.duration_aggregates()
        if {PICKUP_COL, DROPOFF_COL} <= set(trips.columns) & set(expected_types)
        else []
    )
    by_slice = checks.count_distinct_records(trips, expected_types).groupBy(MONTH_COL)
    value_counts, record_stats = run_concurrently(
        trips.sparkSession,
        lambda: checkpoint_with_bounded_scans(
            checks.count_column_values(trips, columns)
        ),
        lambda: checkpoint_with_bounded_scans(
            by_slice.agg(
                F.sum("n").alias("n_rows"),
                *checks.duplicate_aggregates(),
                *duration_aggs,
            )
        ),
    )
    check_dfs = {
        "schema": checks.check_schema(trips, expected_types),
        "missingness": checks.profile_missingness(
            trips, list(expected_types), value_counts
        ),
        "duplicates": record_stats.select(
            MONTH_COL, "n_rows", "duplicate_rows", "duplicate_frac"
        ),
        "ranges": checks.check_ranges(trips, tally=value_counts),
        "domains": checks.check_domains(trips, tally=value_counts),
    }
    if duration_aggs:
        check_dfs["datetimes"] = record_stats.drop("duplicate_rows", "duplicate_frac")
    if zones is not None:
        check_dfs["zones"] = checks.count_unknown_zones(trips, zones, value_counts)
    write_tasks = [
        partial(storage.write_and_read, df, f"{output_dir}/{name}", "json")
        for name, df in check_dfs.items()
    ]
    tables = dict(zip(check_dfs, run_concurrently(trips.sparkSession, *write_tasks)))
    return _build_metrics_summary(
        tables, checks.compare_schema(trips.schema, expected_types)
    )


def _build_metrics_summary(
    tables: Mapping[str, DataFrame], column_matches: Sequence[checks.ColumnMatch]
) -> DataFrame:
    def build_rule_metrics(prefix: str) -> dict[str, Column]:
        bad_frac = F.col("bad_frac")
        return {
            f"{prefix}_worst_bad_frac": F.max(bad_frac),
            f"{prefix}_any_bad_cols": F.count_if(bad_frac > 0),
        }

    duration_metrics = (
        "duration_neg_frac",
        "duration_over_6h_frac",
        "duration_nan_frac",
    )
    metrics_by_check = {
        # The duplicates table has a row for every slice, so attach the slice-independent schema counts here.
        "duplicates": {
            "schema_missing_cols": F.lit(
                sum(column.presence == "missing" for column in column_matches)
            ),
            "schema_extra_cols": F.lit(
                sum(column.presence == "extra" for column in column_matches)
            ),
            "schema_bad_family_dtypes": F.lit(
                sum(column.family_ok is False for column in column_matches)
            ),
            "schema_bad_exact_dtypes": F.lit(
                sum(column.exact_match is False for column in column_matches)
            ),
            "duplicate_rows": F.max("duplicate_rows"),
            "duplicate_rows_frac": F.max("duplicate_frac"),
        },
        "missingness": {
            "missing_frac_mean": F.avg("missing_frac"),
            "missing_frac_max": F.max("missing_frac"),
        },
        "ranges": build_rule_metrics("range"),
        "domains": build_rule_metrics("domain"),
        "datetimes": {name: F.max(name) for name in duration_metrics},
    }
    summaries = [
        _summarize(tables[name], metrics)
        for name, metrics in metrics_by_check.items()
        if name in tables
    ]
    if "zones" in tables:
        metric = F.concat("column_name", F.lit("_unknown_frac"))
        summaries.append(
            tables["zones"].select(
                MONTH_COL, metric.alias("metric"), F.col("unknown_frac").alias("value")
            )
        )
    return union_by_name(summaries).withColumnRenamed("value", "metric_value")


def _summarize(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    wide_df = df.groupBy(MONTH_COL).agg(
        *(expr.cast("double").alias(name) for name, expr in metrics.items())
    )
    return unpivot_values(
        wide_df, [MONTH_COL], {name: F.col(name) for name in metrics}, "metric"
    )
