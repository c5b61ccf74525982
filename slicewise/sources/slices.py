"""Readers for monthly trip files (slices) and their lineage metadata."""

from __future__ import annotations

import logging
import posixpath
import re
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.operators.reshape import union_by_name
from slicewise.sources import storage
from slicewise.sources.numbering import with_file_order
from slicewise.sources.schemas import (
    DROPOFF_COL,
    MONTH_COL,
    PICKUP_COL,
    TRIP_ID_COL,
    TRIP_COLUMN_TYPES,
)
from slicewise.sources.tables import (
    lowercase_column_names,
    read_csv,
    read_table,
    get_table_path,
)

log = logging.getLogger(__name__)

FILE_FORMATS = ("parquet", "csv")
SLICE_COLUMN_TYPES = {TRIP_ID_COL: "bigint", **TRIP_COLUMN_TYPES}

# The month of the trip table used for model training and as the baseline for comparing other months.
REFERENCE_MONTH = "2020-01"

# A generated ID stores the row position in the low bits and a hash of the slice name in the high bits.
_ROW_POSITION_BITS = 36


@dataclass(frozen=True)
class Slice:
    """One month of trips. ``rows`` has the source columns plus ``trip_id`` and ``file_month``.

    A slice filtered from a loaded table references that ``table``, so that multiple slices can share a scan.
    """

    name: str
    month: str
    path: str
    rows: DataFrame
    table: DataFrame | None = None

    @property
    def file_format(self) -> str:
        return _parse_slice_path(self.path)[1]

    def lineage(self, context: str) -> dict[str, Any]:
        """Return lineage metadata for a run record; ``context`` describes how the run used the slice."""
        return {
            "name": self.name,
            "path": self.path,
            "context": context,
            "rows": self.rows.count(),
            "columns": dict(self.rows.dtypes),
        }


def _parse_slice_path(path: str) -> tuple[str, str]:
    name, _, suffix = posixpath.basename(path.rstrip("/")).rpartition(".")
    if not name or suffix.lower() not in FILE_FORMATS:
        raise ValueError(
            f"Cannot read {path}: the suffix must be one of {', '.join(FILE_FORMATS)}."
        )
    return name, suffix.lower()


def scan_slice(spark: SparkSession, path: str, **csv_options: bool) -> Slice:
    """Read ``<prefix>_<month>.parquet`` or ``.csv`` with only its source columns; invalid timestamps become null.

    Missing columns are not added and Parquet keeps its stored types, so that integrity checks see the
    source schema.
    """
    name, file_format = _parse_slice_path(path)
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    is_csv = file_format == "csv"
    df = (
        read_csv(spark, path, SLICE_COLUMN_TYPES, **csv_options)
        if is_csv
        else lowercase_column_names(spark.read.parquet(path))
    )
    df = df.withColumns(
        {
            column: F.col(column).try_cast("timestamp_ntz")
            for column in (PICKUP_COL, DROPOFF_COL)
            if column in df.columns
        }
    )
    return Slice(name, re.sub(r"^.*_", "", name), path, df)


def _get_base_trip_id(slice_name: str) -> int:
    return (
        zlib.crc32(slice_name.encode()) % (1 << 63 - _ROW_POSITION_BITS)
        << _ROW_POSITION_BITS
    )


def read_slice(spark: SparkSession, path: str, **csv_options: bool) -> Slice:
    """Read a slice with :func:`scan_slice`, then add ``file_month`` and, if missing, ``trip_id``.

    Generated IDs are deterministic: they depend only on the slice name and the row position.
    """
    trip_slice = scan_slice(spark, path, **csv_options)
    df = trip_slice.rows
    if TRIP_ID_COL not in df.columns:
        df, _ = with_file_order(df, TRIP_ID_COL, trip_slice.file_format)
        df = df.withColumn(
            TRIP_ID_COL, F.col(TRIP_ID_COL) + _get_base_trip_id(trip_slice.name)
        )
    return replace(trip_slice, rows=df.withColumn(MONTH_COL, F.lit(trip_slice.month)))


def read_slices(
    spark: SparkSession, paths: Sequence[str], **csv_options: bool
) -> tuple[list[Slice], list[str]]:
    """Return the existing slices and the missing paths; raise if no slice exists or two ID ranges collide."""
    slices, missing_paths = [], []
    for path in paths:
        try:
            slices.append(read_slice(spark, path, **csv_options))
        except FileNotFoundError:
            log.warning("Skipping the missing slice %s", path)
            missing_paths.append(path)
    if not slices:
        raise FileNotFoundError(f"None of these slices exists: {', '.join(paths)}")
    if len({_get_base_trip_id(trip_slice.name) for trip_slice in slices}) < len(slices):
        raise ValueError(
            f"Two of these slices cannot be told apart by name; rename one: {', '.join(paths)}"
        )
    return slices, missing_paths


def get_slice_scans(slices: Sequence[Slice]) -> list[DataFrame]:
    """Return the slices' rows in as few DataFrames as possible; slices of the same table share a scan."""
    scans = [trip_slice.rows for trip_slice in slices if trip_slice.table is None]
    for table in dict.fromkeys(
        trip_slice.table for trip_slice in slices if trip_slice.table is not None
    ):
        scans.append(
            table.filter(
                F.col(MONTH_COL).isin(
                    [
                        trip_slice.month
                        for trip_slice in slices
                        if trip_slice.table is table
                    ]
                )
            )
        )
    return scans


def union_slices(slices: Sequence[Slice]) -> DataFrame:
    """Union slices by column name, casting to the declared types and filling missing columns with null."""

    def conform_to_schema(df: DataFrame) -> DataFrame:
        actual_types = dict(df.dtypes)
        required_casts = {
            name: dtype
            for name, dtype in SLICE_COLUMN_TYPES.items()
            if actual_types.get(name) != dtype
        }
        return df.withColumns(
            {
                name: (F.col(name) if name in actual_types else F.lit(None)).try_cast(
                    dtype
                )
                for name, dtype in required_casts.items()
            }
        )

    return union_by_name(map(conform_to_schema, get_slice_scans(slices)))


def load_table_slices(
    spark: SparkSession, data_dir: str, months: Iterable[str] | None = None
) -> list[Slice]:
    """Return one slice per requested month of the trip table; defaults to all months in ascending order."""
    trips = read_table(spark, data_dir, "taxi_trips")
    if months is None:
        months = sorted(
            row[MONTH_COL] for row in trips.select(MONTH_COL).distinct().collect()
        )
    path = get_table_path(data_dir, "taxi_trips")
    return [
        Slice(
            f"trips_{month}",
            month,
            path,
            trips.filter(F.col(MONTH_COL) == month),
            trips,
        )
        for month in months
    ]


def load_reference_and_later_slices(
    spark: SparkSession, data_dir: str
) -> tuple[Slice, list[Slice]]:
    """Return the trip table's reference slice and all later slices; raise if the reference month is missing."""
    slices = [
        trip_slice
        for trip_slice in load_table_slices(spark, data_dir)
        if trip_slice.month >= REFERENCE_MONTH
    ]
    if not slices or slices[0].month != REFERENCE_MONTH:
        raise ValueError(
            f"There are no trips of the reference month {REFERENCE_MONTH}."
        )
    return slices[0], slices[1:]


def split_trips_by_reference_month(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the loaded trip table into the reference month and all other months."""
    trips = read_table(spark, data_dir, "taxi_trips")
    return trips.filter(F.col(MONTH_COL) == REFERENCE_MONTH), trips.filter(
        F.col(MONTH_COL) != REFERENCE_MONTH
    )
