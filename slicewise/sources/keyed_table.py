"""Idempotent upserts on plain Parquet, for clusters without a table format that supports MERGE."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.operators.ordering import first_per_key
from slicewise.sources import storage
from slicewise.sources.tables import create_df_from_rows

_VERSION, _BUCKET = "_version", "bucket"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as versioned directories of changed rows.

    An upsert atomically writes only its changes, and a read keeps the latest row per key. After
    ``snapshot_every`` upserts, changes are compacted into the affected buckets to bound read amplification;
    other buckets are not rewritten. Rows are bucketed by ``bucket_by``, which defaults to all key columns.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: str
    snapshot_every: int = 16
    bucket_by: Sequence[str] = ()
    n_buckets: int = 256

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes`` (one row per key) as the next or given version. Replaying a version is a no-op."""
        if version is None:
            version = self.latest_version() + 1
        versioned_df = changes.withColumn(_VERSION, F.lit(version).cast("bigint"))
        storage.write_if_absent(versioned_df, f"{self.path}/changes/{version}")
        snapshots, change_paths = self._live_parts(version)
        if len(change_paths) > self.snapshot_every:
            affected_buckets = self.buckets_of(self._scan(change_paths))
            self._write_snapshot(version, affected_buckets)
            manifest = snapshots | dict.fromkeys(affected_buckets, version)
            storage.write_json(
                self.spark, f"{self.path}/manifests/{version}", list(manifest.items())
            )

    def read(
        self, version: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (the latest by default), optionally restricted to ``buckets``."""
        snapshots, change_paths = self._live_parts(
            self.latest_version() if version is None else version
        )
        selected_buckets = [
            bucket for bucket in snapshots if buckets is None or bucket in buckets
        ]
        df = self._scan(
            change_paths
            + [
                f"{self.path}/snapshot/{snapshots[bucket]}/{_BUCKET}={bucket}"
                for bucket in selected_buckets
            ]
        )
        if buckets is not None:
            df = df.filter(self._bucket().isin(list(buckets)))
        needs_dedup = len(change_paths) + bool(selected_buckets) > 1
        return (
            first_per_key(df, self.keys, [F.desc(_VERSION)]) if needs_dedup else df
        ).drop(_VERSION)

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the rows of ``df`` hash to."""
        return [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]

    def latest_version(self) -> int:
        """Return the version of the latest upsert, or -1 if there is none."""
        return max(self._versions("changes"), default=-1)

    def superseded_folders(self, version: int) -> list[str]:
        """List directories not needed to read ``version`` or later, which a retention job can delete."""
        snapshots, change_paths = self._live_parts(version)
        live_paths = {
            *change_paths,
            *(f"{self.path}/snapshot/{v}" for v in snapshots.values()),
        }
        older_versions = [
            (subdir, v)
            for subdir in ("changes", "snapshot")
            for v in self._versions(subdir)
            if v < version
        ]
        return sorted(
            {f"{self.path}/{subdir}/{v}" for subdir, v in older_versions} - live_paths
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*(self.bucket_by or self.keys)), F.lit(self.n_buckets))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read ``paths``. Snapshot rows have a null version, so any change takes precedence over them."""
        schema = f"{self.schema}, {_VERSION} bigint"
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_df_from_rows(self.spark, [], schema)
        )

    def _write_snapshot(self, version: int, buckets: Collection[int]) -> None:
        snapshot_path = f"{self.path}/snapshot/{version}"
        if not storage.exists(self.spark, snapshot_path):
            df = self.read(version, buckets).withColumn(_BUCKET, self._bucket())
            staging_path = storage.get_staging_path(snapshot_path)
            df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(
                staging_path
            )
            storage.publish(self.spark, staging_path, snapshot_path)

    def _versions(self, subdir: str) -> list[int]:
        return [
            int(name) for name in storage.list_dir(self.spark, f"{self.path}/{subdir}")
        ]

    def _live_parts(self, version: int) -> tuple[dict[int, int], list[str]]:
        """Return each bucket's latest snapshot version and the uncompacted change paths, as of ``version``."""
        manifest_version = max(
            (v for v in self._versions("manifests") if v <= version), default=-1
        )
        snapshots = (
            dict(
                storage.read_json(
                    self.spark, f"{self.path}/manifests/{manifest_version}"
                )
            )
            if manifest_version >= 0
            else {}
        )
        change_versions = [
            v for v in self._versions("changes") if manifest_version < v <= version
        ]
        return snapshots, [f"{self.path}/changes/{v}" for v in change_versions]
