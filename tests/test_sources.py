"""Tests for readers and writers: lossless round trips, input validation, and idempotent reruns."""

import json
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from slicewise.sources import shards, slices, storage, synthetic, zones
from slicewise.sources.keyed_table import KeyedTable
from slicewise.sources.schemas import GAME_EVENTS_SCHEMA, MONTH_COL
from slicewise.sources.tables import read_csv, read_table, create_df_from_rows
from tests.helpers import assert_rows_equal, read_json_lines, read_json


@pytest.mark.parametrize("file_format", slices.FILE_FORMATS)
def test_slice_round_trip_is_lossless(spark, awkward_dir, tmp_path, file_format):
    (month,) = slices.load_table_slices(spark, awkward_dir, ["2020-02"])
    path = f"{tmp_path}/green_trips_2020-02.{file_format}"
    storage.write_table(month.rows.drop(MONTH_COL), path, file_format)
    assert_rows_equal(
        slices.read_slice(spark, path).rows.select(month.rows.columns),
        month.rows.collect(),
    )


@pytest.mark.parametrize("text", ["NA", "two\nlines"])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, text):
    rows = list(enumerate(["", None, " a ", 'say "hi", \\', text]))
    storage.write_table(
        create_df_from_rows(spark, rows, "id int, text string"),
        f"{tmp_path}/t.csv",
        "csv",
    )
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/t.csv", {"id": "int"}, multi_line="\n" in text),
        rows,
    )


def test_generated_ids_are_stable_when_input_splits_change(spark, tmp_path):
    path = f"{tmp_path}/trips_2020-01.parquet"
    session = spark.newSession()
    pq.write_table(
        pa.table({"fare_amount": list(map(float, range(100)))}), path, row_group_size=16
    )
    df = slices.read_slice(session, path).rows
    first_id, _ = min(df.select("trip_id", "fare_amount").collect())
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    assert_rows_equal(
        df.select("trip_id", "fare_amount"),
        [(first_id + i, float(i)) for i in range(100)],
    )


def _write_fares(path, fares):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({"fare_amount": pa.array(fares, pa.float64())}), path, row_group_size=2
    )


def test_read_slices_rejects_unknown_extensions_and_missing_files(spark, tmp_path):
    with pytest.raises(ValueError, match="suffix"):
        slices.read_slices(spark, [f"{tmp_path}/trips_2020-01.xlsx"])
    with pytest.raises(FileNotFoundError, match="None of these"):
        slices.read_slices(spark, [f"{tmp_path}/trips_2020-01.csv"])


def test_read_zones_uses_geojson_unless_lookup_is_given(spark, tmp_path):
    features = [
        {"properties": {"locationid": "4", "zone": "Café"}},
        {"properties": {"locationid": 4.5}},
    ]
    valid_geojson = json.dumps({"features": features}, indent=1)
    (tmp_path / "maps").mkdir()
    (tmp_path / "maps/whole.geojson").write_text(valid_geojson)
    (tmp_path / "maps/cut.geojson").write_text(valid_geojson.replace("4", "5")[:-2])
    (tmp_path / "lookup.csv").write_text(
        'LocationID,Borough,Zone\n1,Marsh,"Docks, Lower"\n'
    )
    geojson_zones = zones.read_zones(
        spark, maps=f"{tmp_path}/maps", report=f"{tmp_path}/report"
    )
    assert_rows_equal(geojson_zones, [(4, "Café", None), (None, None, None)])
    assert [
        record["file_path"][-11:] for record in read_json_lines(tmp_path / "report")
    ] == ["cut.geojson"]
    assert_rows_equal(
        zones.read_zones(spark, f"{tmp_path}/lookup.csv", f"{tmp_path}/maps"),
        [(1, "Docks, Lower", "Marsh")],
    )


@pytest.mark.parametrize(
    "keys",
    [[], [5], [1, 2, 3], [7] * 9, [1, 2, 2, 2, 2, 2, 2, 3, 4, 4, 9, 9, 9], range(16)],
)
def test_shards_are_contiguous_regardless_of_duplicate_keys(spark, keys):
    shard_size = -(-len(keys) // 4)
    df = create_df_from_rows(spark, [(key,) for key in reversed(keys)], "key bigint")
    assert_rows_equal(
        shards.with_shard_id(df, "key", 4),
        [(key, i // shard_size) for i, key in enumerate(keys)],
    )


def test_rerun_writes_only_missing_shards(spark, tmp_path, monkeypatch):
    df = spark.range(10)
    original_publish = storage.publish

    def fail_on_last_shard(session, staging_path, path):
        if path.endswith("shard_id=2"):
            raise OSError("stopped for the test")
        original_publish(session, staging_path, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "publish", fail_on_last_shard)
        shards.write_shards(df, "id", str(tmp_path), 3)
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("shard_id=*/*")}
    shards.write_shards(df, "id", str(tmp_path), 3)
    assert mtimes
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    assert_rows_equal(
        shards.read_shards(spark, str(tmp_path), "id bigint"),
        [(key, key // 4) for key in range(10)],
    )


def test_keyed_table_upserts_once_per_version_and_compacts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key int, value int", snapshot_every=2
    )
    expected = {}
    assert table.read().count() == 0
    for version, changes in enumerate([{1: 1, None: 1}, {1: 2}, {2: 3}, {None: None}]):
        table.upsert(create_df_from_rows(spark, changes.items(), table.schema), version)
        expected |= changes
    table.upsert(create_df_from_rows(spark, [(1, 99)], table.schema), 3)
    assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.read(0), [(1, 1), (None, 1)])
    assert (tmp_path / "snapshot/2").exists()


def test_compaction_skips_unchanged_buckets(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        "key int, value int",
        snapshot_every=1,
        n_buckets=4,
    )
    for changes in (dict.fromkeys(range(20), 0), {1: 1}, {7: 2}, {7: 3}, {7: 4}):
        table.upsert(create_df_from_rows(spark, changes.items(), table.schema))
    assert [
        len(list(tmp_path.glob(f"snapshot/{version}/bucket=*"))) for version in (1, 3)
    ] == [4, 1]
    assert_rows_equal(
        table.read(), (dict.fromkeys(range(20), 0) | {1: 1, 7: 4}).items()
    )
    bucket_rows = dict(
        table.read(
            3, table.buckets_of(create_df_from_rows(spark, [(7,)], "key int"))
        ).collect()
    )
    assert bucket_rows[7] == 3
    assert len(bucket_rows) < 20
    assert table.superseded_folders(4) == [
        f"{tmp_path}/changes/{version}" for version in range(4)
    ]


def test_existing_config_and_output_are_not_overwritten(spark, tmp_path):
    storage.register_output_config(spark, str(tmp_path), {"seed": 1})
    with pytest.raises(ValueError, match="another configuration"):
        storage.register_output_config(spark, str(tmp_path), {"seed": 2})
    with pytest.raises(FileExistsError):
        storage.write_table(spark.range(1), str(tmp_path))


def test_cluster_requires_checkpoint_dir(spark):
    assert storage.new_workspace_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_scratch_dir(yarn_session)


def test_synthetic_tables_have_expected_schema_and_distributions(spark):
    events = synthetic.game_events(spark, 5_000, payload_chars=50)
    assert (
        events.schema.simpleString()
        == StructType.fromDDL(GAME_EVENTS_SCHEMA).simpleString()
    )
    rows = events.toPandas()
    assert rows.region.value_counts(normalize=True).to_dict() == pytest.approx(
        synthetic.REGION_WEIGHTS, abs=0.03
    )
    assert ((rows.spend_usd > 0) == (rows.event_type == "purchase")).all()
    assert set(rows.payload_blob.str.len()) == {50}
    centroids = synthetic.two_clusters(spark, 2_000).toPandas().groupby("y").x1.mean()
    assert centroids.tolist() == pytest.approx([-2.5, 2.5], abs=0.3)
    samples = synthetic.linear_regression(spark, 2_000).toPandas().to_numpy()
    assert np.sqrt(
        np.linalg.lstsq(samples[:, :-1], samples[:, -1])[1] / 2_000
    ) == pytest.approx(12, abs=1)
