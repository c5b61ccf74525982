"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slicewise.plans.experiments.trials import TRIAL_KEYS
from slicewise.plans.replay import demand
from slicewise.plans.replay.sql import EARLY_CLOSE_DECISIONS
from slicewise.plans.words.counting import word_counts
from slicewise.plans.words.sql import WORD_COUNTS
from slicewise.sources import schemas
from slicewise.sources.keyed_table import KeyedTable
from slicewise.sources.slices import split_trips_by_reference_month, load_table_slices
from slicewise.sources.tables import read_table, create_df_from_rows
from slicewise.streaming import aggregates, decisions, need, queries, sql
from slicewise.streaming.files import arriving_files, upsert_stream_to_table
from slicewise.streaming.slice_monitor import monitor_slices
from slicewise.streaming.tick_close import TickCloser
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_reports,
    get_physical_plan,
    read_arrow_table,
)


@parametrize_reports(
    (queries.stream_zone_demand_ticks, sql.ZONE_DEMAND),
    (queries.stream_player_counters, sql.PLAYER_COUNTERS),
    (queries.stream_trial_upsert, sql.LATEST_TRIAL_RESULTS),
    (queries.stream_idempotent_decisions, sql.FIRST_DECISIONS),
    (queries.stream_slice_monitor, sql.SLICE_DECISIONS),
    (queries.stream_need_decisions, sql.DECISIONS_WITH_HISTORY),
    (queries.stream_tick_close, sql.ZONE_COUNTERS),
    (queries.stream_word_count, WORD_COUNTS),
)
def test_report_matches_reference_sql(spark, any_dir, report, statement):
    assert_matches_sql(report(spark, any_dir), any_dir, statement)


def _deliver_in_batches(table, input_dir: Path, offsets=None):
    """Split a table at the row offsets (default: three batches), yielding each batch index after writing its file."""
    input_dir.mkdir()
    for index, (start, end) in enumerate(
        pairwise([0, *(offsets or [len(table) // 3, len(table) // 2]), len(table)])
    ):
        pq.write_table(table[start:end], input_dir / f"{index}.parquet")
        yield index


@pytest.fixture
def crash_after_upsert(monkeypatch):
    """Return a runner that fails a stream after a batch is upserted but before Spark commits it to the checkpoint."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise OSError("stopped for the test")

    def run_with_crash(run_stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            run_stream()

    return run_with_crash


@pytest.mark.parametrize(
    ("name", "schema", "aggregate", "keys", "statement"),
    [
        (
            "taxi_trips",
            schemas.TRIPS_SCHEMA,
            aggregates.zone_demand,
            ["zone_id", "tick_start"],
            sql.ZONE_DEMAND,
        ),
        (
            "game_events",
            schemas.GAME_EVENTS_SCHEMA,
            aggregates.player_counters,
            ["player_id"],
            sql.PLAYER_COUNTERS,
        ),
        ("documents", schemas.DOCUMENTS_SCHEMA, word_counts, ["word"], WORD_COUNTS),
        (
            "trial_reports",
            schemas.TRIAL_REPORTS_SCHEMA,
            aggregates.latest_trial_results,
            TRIAL_KEYS,
            sql.LATEST_TRIAL_RESULTS,
        ),
    ],
    ids=["demand", "players", "words", "trials"],
)
def test_aggregates_are_correct_across_batches_and_crash_recovery(
    spark,
    awkward_dir,
    tmp_path,
    crash_after_upsert,
    name,
    schema,
    aggregate,
    keys,
    statement,
):
    def run_stream():
        return upsert_stream_to_table(
            aggregate(arriving_files(spark, f"{tmp_path}/in", schema)),
            f"{tmp_path}/out",
            keys,
        )

    for index in _deliver_in_batches(
        read_arrow_table(awkward_dir, name), tmp_path / "in"
    ):
        if index == 1:
            crash_after_upsert(run_stream)
        else:
            table = run_stream()
            assert table.read().count() > 0
    assert_matches_sql(table.read(), awkward_dir, statement)


def test_first_decision_upsert_is_idempotent_on_crash_and_redelivery(
    spark, awkward_dir, tmp_path, crash_after_upsert
):
    def run_stream():
        stream_df = arriving_files(spark, f"{tmp_path}/in", schemas.ZONE_REPORTS_SCHEMA)
        return decisions.upsert_first_decisions(stream_df, f"{tmp_path}/out")

    for index in _deliver_in_batches(
        pa.concat_tables([read_arrow_table(awkward_dir, "zone_reports")] * 2),
        tmp_path / "in",
    ):
        if index == 1:
            crash_after_upsert(run_stream)
        else:
            table = run_stream()
    assert_matches_sql(table.read(), awkward_dir, sql.FIRST_DECISIONS)
    reports = read_table(spark, awkward_dir, "zone_reports")
    plan = get_physical_plan(
        decisions.merge_decisions(
            table.read(), decisions.deduplicate_new_reports(reports, reports.limit(1))
        )
    )
    assert "Arrow" not in plan
    assert "Python" not in plan


def test_slice_monitor_evaluates_month_across_all_batches(
    spark, awkward_dir, tmp_path, crash_after_upsert
):
    reference, monitored_df = split_trips_by_reference_month(spark, awkward_dir)

    def run_stream(ref_df=reference):
        return monitor_slices(
            arriving_files(spark, f"{tmp_path}/in", schemas.TRIPS_SCHEMA),
            ref_df,
            f"{tmp_path}/out",
        )

    for index in _deliver_in_batches(monitored_df.toArrow(), tmp_path / "in", [300]):
        if index == 0:
            crash_after_upsert(run_stream)
    assert_matches_sql(run_stream().read(), awkward_dir, sql.SLICE_DECISIONS)
    with pytest.raises(ValueError, match="another configuration"):
        run_stream(monitored_df)


@pytest.fixture(scope="module")
def month(spark, awkward_dir, tmp_path_factory):
    reference, replay = load_table_slices(spark, awkward_dir, ["2020-01", "2020-02"])
    return replay.rows, demand.prepare_assets(
        reference, replay, str(tmp_path_factory.mktemp("assets"))
    )


def test_decisions_are_emitted_after_tick_ends_even_if_it_spans_batches(
    spark, awkward_dir, month, tmp_path
):
    trips, assets = month
    sentinel_df = create_df_from_rows(
        spark, [(None, assets.ticks.count)], need.PICKUPS_SCHEMA
    )
    pickups = (
        assets.ticks.pickups(trips)
        .select(sentinel_df.columns)
        .union(sentinel_df)
        .orderBy("tick_id")
        .toArrow()
    )
    offsets = [3, len(pickups) // 2]
    assert pickups["tick_id"][2] == pickups["tick_id"][3]
    for index in _deliver_in_batches(pickups, tmp_path / "in", offsets):
        decisions_df = need.recommend(
            arriving_files(spark, f"{tmp_path}/in", need.PICKUPS_SCHEMA),
            assets,
            f"{tmp_path}/out",
        )
        latest_tick = pickups["tick_id"][[*offsets, len(pickups)][index] - 1].as_py()
        assert decisions_df.count() == demand.ACTIVE_ZONES * latest_tick
    assert_matches_sql(decisions_df, awkward_dir, sql.DECISIONS_WITH_HISTORY)


def test_late_pickups_are_counted(spark, month, tmp_path):
    _, assets = month
    zone = assets.zones.first().zone_id
    pickups = create_df_from_rows(
        spark, [(zone, 1), (zone, 0), (zone, 0), (zone, 2)], need.PICKUPS_SCHEMA
    )
    for _ in _deliver_in_batches(pickups.toArrow(), tmp_path / "in", [1]):
        need.recommend(
            arriving_files(spark, f"{tmp_path}/in", need.PICKUPS_SCHEMA),
            assets,
            f"{tmp_path}/out",
        )
    decisions_df = spark.read.parquet(f"{tmp_path}/out/decisions").filter(
        f"zone_id = {zone}"
    )
    assert_rows_equal(
        decisions_df.select("tick_id", "demand", "late_pickups"), [(0, 0, 0), (1, 1, 2)]
    )


def test_replay_handles_period_with_unordered_files_over_batch_limit(
    awkward_dir, month, tmp_path, monkeypatch
):
    trips, assets = month
    monkeypatch.setattr(
        need, "arriving_files", partial(arriving_files, files_per_batch=2)
    )
    decisions_df = need.replay_month(trips.repartition(4), assets, str(tmp_path))
    assert len(list(tmp_path.glob("arrived/00000/*.parquet"))) > 2
    assert_matches_sql(decisions_df, awkward_dir, sql.DECISIONS_WITH_HISTORY)


def test_interrupted_replay_resumes_from_next_period(
    awkward_dir, month, tmp_path, monkeypatch
):
    def fail(*args):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(need, "recommend", fail)
        need.replay_month(*month, str(tmp_path))
    assert_matches_sql(
        need.replay_month(*month, str(tmp_path)),
        awkward_dir,
        sql.DECISIONS_WITH_HISTORY,
    )


def test_tick_closer_is_correct_across_batches_and_crash_recovery(
    spark, awkward_dir, tmp_path, crash_after_upsert
):
    def run_stream():
        closer = TickCloser(
            read_table(spark, awkward_dir, "zone_reports"), f"{tmp_path}/out"
        )
        closer.consume(
            arriving_files(spark, f"{tmp_path}/in", schemas.ZONE_REPORTS_SCHEMA)
        )
        return closer

    sort_keys = [
        (column, "ascending") for column in ("tick_id", "arrival_ms", "report_id")
    ]
    reports = read_arrow_table(awkward_dir, "zone_reports").sort_by(sort_keys)
    for index in _deliver_in_batches(reports, tmp_path / "in", [25, len(reports) // 2]):
        if index == 1:
            crash_after_upsert(run_stream)
        else:
            closer = run_stream()
    closer.finish()
    assert_matches_sql(closer.counters.read(), awkward_dir, sql.ZONE_COUNTERS)
    assert_matches_sql(
        closer.decisions().drop("report_id"), awkward_dir, EARLY_CLOSE_DECISIONS
    )
    with pytest.raises(RuntimeError, match="finished"):
        run_stream()


def test_tick_waits_for_tied_arrivals_and_is_emitted_once_after_time_advances(
    spark, tmp_path
):
    arrivals = [(1, 10), (2, 20), (3, 30), (4, 30), (4, 31), (1, 50), (9, 60)]
    rows = [
        (report_id, 1, 0, zone, "NEED", 0.1, arrival, None)
        for report_id, (zone, arrival) in enumerate(arrivals)
    ]
    reports = create_df_from_rows(spark, rows, schemas.ZONE_REPORTS_SCHEMA)
    closer = TickCloser(reports.filter("zone_id < 9"), f"{tmp_path}/out")
    decision_counts = []
    for _ in _deliver_in_batches(reports.toArrow(), tmp_path / "in", [3, 5]):
        closer.consume(
            arriving_files(spark, f"{tmp_path}/in", schemas.ZONE_REPORTS_SCHEMA)
        )
        decision_counts.append(closer.decisions().count())
    closer.finish()
    assert [
        *decision_counts,
        closer.decisions().filter("NOT used_fallback").count(),
    ] == [0, 4, 4, 4]
    assert_rows_equal(
        closer.counters.read().select("zone_id", "late_reports"),
        [(1, 1), (2, 0), (3, 0), (4, 1)],
    )
    assert_rows_equal(closer.stray_reports(), [(1, 9, 1)])
