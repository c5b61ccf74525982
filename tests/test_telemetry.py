"""Tests for telemetry reports."""

import pytest

from slicewise.plans.telemetry import events, queries, sql
from slicewise.sources.tables import read_table, create_df_from_rows
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_reports,
    get_physical_plan,
    read_arrow_table,
)


@parametrize_reports(
    (queries.telemetry_enrich, sql.ENRICHED_EVENTS),
    (queries.telemetry_region_summary, sql.REGION_SUMMARY),
    (queries.telemetry_paid_event_rate, sql.PAID_EVENT_RATE),
    (queries.telemetry_sort_narrow, sql.EVENTS_IN_TIME_ORDER),
    (queries.telemetry_write_shards, sql.SHARD_REPORT),
)
def test_report_matches_reference_sql(spark, any_dir, report, statement):
    assert_matches_sql(report(spark, any_dir), any_dir, statement)


def test_merged_partial_aggregates_match_full_aggregate(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "game_events")
    rate = events.paid_event_rate()
    left, right = (
        rate.partial_results(df.where(cond), ["region"])
        for cond in ("event_id < 99", "event_id >= 99")
    )
    assert_matches_sql(
        rate.combine(right.union(left), ["region"]), awkward_dir, sql.PAID_EVENT_RATE
    )


@pytest.mark.parametrize(
    "report", [queries.telemetry_region_summary, queries.telemetry_paid_event_rate]
)
def test_summaries_prune_payload_column_and_aggregate_before_shuffle(
    spark, data_dir, report
):
    plan = get_physical_plan(report(spark, data_dir))
    assert "payload_blob" not in plan
    assert "Python" not in plan
    assert "partial_count" in plan


def test_partitions_are_balanced_and_cover_all_events(spark, data_dir):
    profile = queries.telemetry_block_profile(spark, data_dir).toPandas()
    table = read_arrow_table(data_dir, "game_events")
    assert sorted(profile.block_id) == list(range(8))
    assert profile.n_rows.between(len(table) / 9, len(table) / 7).all()
    assert set(profile.total_rows) == {len(table)}
    assert set(profile.total_payload_bytes) == {
        len("".join(table["payload_blob"].drop_null().to_pylist()).encode())
    }


def test_partition_sizes_match_known_values(spark):
    rows = [(1, 2, float("nan"), True, "é!"), (None, None, 1.5, None, None)]
    df = create_df_from_rows(
        spark,
        rows,
        "id bigint, level smallint, spend float, is_test boolean, payload_blob string",
    )
    assert_rows_equal(
        events.profile_partitions(df.coalesce(1), 2),
        [(0, 2, 18, 3, 2, 18, 3), (1, 0, 0, 0, 2, 18, 3)],
    )
