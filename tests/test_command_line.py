"""Tests that CLI commands dispatch to the correct jobs."""

import pyarrow.parquet as pq
import pytest

from slicewise import __main__ as command_line
from slicewise.sources import storage
from tests.helpers import read_json_lines, read_json, make_valid_trips


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)

    def run_cli(*args):
        command_line.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_parser_converts_argument_types():
    parsed = command_line.build_parser().parse_args(
        "promote out ref a b --scan --min-improvement 0.02".split()
    )
    assert (parsed.batches, parsed.scan, parsed.min_improvement) == (
        ["a", "b"],
        True,
        0.02,
    )


def test_reports_run_by_name(run, awkward_dir, tmp_path):
    assert "reject_batch" in run(
        "report", "batch_hard_gate", awkward_dir, "--output", tmp_path / "gate"
    )
    with pytest.raises(ValueError, match="Choose from: .*drift_psi_report"):
        run("report", "unknown", awkward_dir)


def test_generated_points_can_be_cleaned(run, tmp_path):
    run("generate", "clusters", 200, tmp_path / "points")
    run("clean", tmp_path / "points", tmp_path / "clean", "--cutoff", 3)
    assert 0.1 < read_json(tmp_path / "clean/summary.json")["kept_fraction"] < 0.6


def test_watch_infers_month_from_file_name(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    for path, tip in {
        "trips_2020-01.parquet": "1",
        "inbox/green_trips_2020-07.parquet": "NULL",
    }.items():
        pq.write_table(
            make_valid_trips(spark, 60, tip=tip)
            .drop("file_month", "trip_id")
            .toArrow(),
            tmp_path / path,
        )
    output = run(
        "watch",
        tmp_path / "inbox",
        tmp_path / "trips_2020-01.parquet",
        tmp_path / "out",
    )
    assert "|2020-07|60|reject_batch|" in output.replace(" ", "")


def test_slices_are_checked_and_replayed(spark, run, tmp_path):
    january, february = (
        f"{tmp_path}/trips_{month}.csv" for month in ("2020-01", "2020-02")
    )
    storage.write_table(
        make_valid_trips(spark, 50).drop("file_month", "trip_id"), january, "csv"
    )
    storage.write_table(
        make_valid_trips(spark, 50, "2020-02").drop("file_month", "trip_id", "extra"),
        february,
        "csv",
    )
    assert "missing_column:extra" in run(
        "check", february, tmp_path / "checks", "--reference", january
    )
    assert len(read_json_lines(tmp_path / "checks/warnings")) == 19
    run("prepare-replay", january, february, tmp_path / "assets", "--tick-minutes", 60)
    assert "NEED" in run("recommend", tmp_path / "assets")


def test_close_ticks_passes_options_to_closing_policy(run, awkward_dir, tmp_path):
    run(
        "close-ticks",
        f"{awkward_dir}/zone_reports.parquet",
        tmp_path,
        "--timeout-ms",
        5,
        "--fallback",
        "none",
    )
    assert read_json(tmp_path / "run_config.json") == {
        "completion_fraction": 0.75,
        "timeout_ms": 5,
        "fallback": "none",
    }


def test_ingest_and_zones_commands_build_data_directory(spark, run, tmp_path):
    pq.write_table(
        make_valid_trips(spark, 9).drop("file_month").toArrow(),
        tmp_path / "trips_2020-01.parquet",
    )
    (tmp_path / "lookup.csv").write_text("LocationID,Borough,Zone\n2,Marsh,Docks\n")
    run("ingest", tmp_path / "data", tmp_path / "trips_2020-01.parquet")
    run(
        "zones",
        tmp_path / "data/taxi_zones.parquet",
        "--lookup-csv",
        tmp_path / "lookup.csv",
    )
    assert "|2020-01|pulocationid|9|9|1.0|" in run(
        "report", "trip_unknown_zones", tmp_path / "data"
    ).replace(" ", "")
