"""Tests for champion model promotion on valid, drifted and invalid batches."""

import shutil
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from slicewise.plans.quality.sql import HARD_GATE
from slicewise.plans.tips import promotion, queries
from slicewise.plans.tips.promotion import CHAMPION, PromotionCriteria, PromotionFlow
from slicewise.plans.tips.vulnerabilities import ScanSettings
from slicewise.sources import storage
from slicewise.sources.slices import Slice, read_slice
from slicewise.streaming.promotion import promote_on_arrival
from tests.helpers import (
    assert_rows_equal,
    with_read_counter,
    read_json,
    run_sql,
    make_valid_trips,
)

BASELINE_TIP_EXPR = "fare_amount / 5 + hash(trip_id) % 2"


@pytest.fixture(scope="module")
def months(spark, tmp_path_factory):
    """Return five monthly slices: the reference, one without drift, one with null tips and two with higher tips."""
    folder = tmp_path_factory.mktemp("slices")
    slices = []
    for month, tip in enumerate(
        [
            BASELINE_TIP_EXPR,
            BASELINE_TIP_EXPR,
            "NULL",
            f"{BASELINE_TIP_EXPR} + 3",
            f"{BASELINE_TIP_EXPR} + 3",
        ],
        start=1,
    ):
        path = f"{folder}/trips_2020-0{month}.parquet"
        storage.write_table(
            make_valid_trips(spark, 1_000, f"2020-0{month}", tip).drop("file_month"),
            path,
        )
        slices.append(read_slice(spark, path))
    return slices


def test_decisions_on_real_data_follow_promotion_criteria(spark, data_dir):
    verdicts = dict(
        run_sql(data_dir, HARD_GATE).to_pandas()[["file_month", "verdict"]].values
    )
    champion_version = latest_version = 1
    for decision in queries.champion_promotion_flow(spark, data_dir).collect():
        assert decision.rejected == (verdicts.pop(decision.file_month) != "accept")
        assert decision.retrained == (
            not decision.rejected
            and decision.rmse_champion > 1.1 * decision.rmse_baseline
        )
        improved = (
            decision.retrained
            and decision.rmse_candidate < 0.99 * decision.rmse_champion
        )
        assert decision.promoted == (
            improved and decision.rmse_candidate_ref <= 1.05 * decision.rmse_baseline
        )
        latest_version += decision.retrained
        champion_version = latest_version if decision.promoted else champion_version
        assert decision.champion_version == champion_version
    assert list(verdicts) == ["2020-01"]
    assert champion_version > 1


def test_flow_resumes_at_failed_step_and_promotes_improved_candidate(
    months, tmp_path, monkeypatch
):
    reference, *batches = months
    PromotionFlow(reference, str(tmp_path)).run(batches[:2])

    def fail(*args):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(promotion, "fit_tip_model", fail)
        PromotionFlow(reference, str(tmp_path)).run(batches[2:])
    assert sorted(path.stem for path in tmp_path.glob("batches/2020-04/[!.]*")) == [
        "evaluation",
        "gate",
    ]

    monkeypatch.setattr(promotion, "hard_gate", fail)
    flow = PromotionFlow(reference, str(tmp_path))
    flow.run(batches[2:])
    assert_rows_equal(
        flow.run(batches).select(
            "file_month",
            "rejected",
            "eval_rows",
            "retrained",
            "promoted",
            "champion_version",
        ),
        [
            ("2020-02", False, 1_000, False, False, 1),
            ("2020-03", True, None, False, False, 1),
            ("2020-04", False, 1_000, True, False, 1),
            ("2020-05", False, 1_000, True, True, 3),
        ],
    )
    versions = flow.registry.versions("tip_model")
    old, rejected, new = (
        flow.registry.describe("tip_model", version)["tags"] for version in versions
    )
    assert (old["role"], rejected["decision_reason"], new["role"]) == (
        "previous_champion",
        "no_gain",
        CHAMPION,
    )
    assert new["trained_on_batches"] == ["2020-01", "2020-02", "2020-04"]
    assert flow.registry.resolve("tip_model", CHAMPION) == 3
    assert (
        read_json(flow.record_path("2020-03", "decision"))["reason"] == "missing_target"
    )
    assert_rows_equal(
        flow.runs.table().groupBy("run_status").count(),
        [("FINISHED", 3), ("FAILED", 1)],
    )


def test_scan_findings_and_missing_columns_block_promotion(months, tmp_path):
    reference, valid_batch, _, *drifted_batches = months
    criteria = PromotionCriteria(
        scan=ScanSettings(["trip_distance"], ["fare_amount"], weak_ratio=0.5)
    )
    flow = PromotionFlow(reference, str(tmp_path), criteria=criteria)
    outcomes = flow.run(
        [replace(valid_batch, rows=valid_batch.rows.drop("extra")), *drifted_batches]
    ).collect()
    assert [outcome.champion_version for outcome in outcomes] == [1, 1, 1]
    reasons = [
        read_json(flow.record_path(outcome.file_month, "decision"))["reason"]
        for outcome in outcomes
    ]
    assert reasons == ["missing_column:extra", "no_gain", "scan_findings"]


def test_table_scan_count_is_independent_of_batch_count(spark, tmp_path):
    month = F.format_string("2020-%02d", F.col("trip_id") % 7 + 1)
    trips, rows_read = with_read_counter(
        make_valid_trips(spark, 70, tip="1").withColumn("file_month", month)
    )
    names = [f"2020-0{month_number}" for month_number in range(1, 8)]
    reference, *batches = (
        Slice(name, name, "t.parquet", trips.where(month == name), trips)
        for name in names
    )
    PromotionFlow(reference, f"{tmp_path}/one").run(batches[:1])
    single_batch_rows_read = rows_read.value
    assert (
        PromotionFlow(reference, f"{tmp_path}/six")
        .run(batches)
        .where("eval_rows = 10")
        .count()
        == 6
    )
    assert rows_read.value == 2 * single_batch_rows_read


def test_each_new_batch_triggers_flow_once_with_rolling_window(
    spark, months, tmp_path, monkeypatch
):
    reference, *batches = months
    flow = PromotionFlow(reference, f"{tmp_path}/flow", rolling_months=1)

    def ingest_batches(incoming_batches, prefix=""):
        for batch in incoming_batches:
            shutil.copytree(
                batch.path, tmp_path / f"inbox/{prefix}{batch.name}.parquet"
            )
        return promote_on_arrival(
            spark,
            f"{tmp_path}/inbox",
            PromotionFlow(reference, flow.folder, rolling_months=1),
        )

    def register_then_fail(*args, register=PromotionFlow._register):
        register(*args)
        raise OSError("stopped for the test")

    assert ingest_batches(batches[:2]).count() == 2
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(PromotionFlow, "_register", register_then_fail)
        ingest_batches(batches[2:3])
    decisions = ingest_batches(batches[:3], "again_")
    assert_rows_equal(
        decisions.select(
            "file_month", "n_rows", "window_months", "window_rows", "champion_months"
        ),
        [
            ("2020-02", 1_000, ["2020-01"], 1_000, ["2020-01"]),
            ("2020-03", 1_000, None, None, ["2020-01"]),
            ("2020-04", 1_000, ["2020-02"], 1_000, ["2020-01"]),
        ],
    )
    assert flow.registry.versions("tip_model") == [1, 2]
    retrain_run = flow.runs.get(
        flow.runs.table().where("run_step = 'retrain'").first().run_id
    )
    assert [
        (dataset["context"], dataset["name"], dataset["rows"])
        for dataset in retrain_run.inputs
    ] == [
        ("reference", "trips_2020-01", 1_000),
        ("evaluation", "trips_2020-04", 1_000),
        ("training", "trips_2020-02", 1_000),
    ]
