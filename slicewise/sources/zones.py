"""Load the zone lookup table from a CSV file or from GeoJSON feature properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.functions.json_values import is_json, parse_json_document
from slicewise.functions.numbers import parse_integer
from slicewise.operators.reshape import require_columns
from slicewise.sources import storage
from slicewise.sources.tables import read_csv
from slicewise.sources.text_files import read_whole_files

_LOOKUP_COLUMNS = ("locationid", "zone_name", "borough")
# Geometries are omitted from the schema, so the parser skips them.
_GEOJSON_SCHEMA = "features array<struct<properties: struct<locationid: string, zone: string, borough: string>>>"


def parse_geojson_zones(files: DataFrame) -> DataFrame:
    """Extract the distinct zones from the GeoJSON in ``content``; non-integer IDs become null."""
    features = files.select(
        F.explode(
            parse_json_document("content", _GEOJSON_SCHEMA)["features"]["properties"]
        ).alias("zone")
    )
    zones = features.select(
        parse_integer(F.trim("zone.locationid")), "zone.zone", "zone.borough"
    )
    return zones.toDF(*_LOOKUP_COLUMNS).distinct()


def read_zones(
    spark: SparkSession,
    lookup_csv: str | None = None,
    maps: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Read the lookup CSV if given; otherwise derive the lookup from the GeoJSON files under ``maps``.

    Files that are not entirely valid JSON are skipped, and their paths are written to ``report`` if it is set.
    """
    if lookup_csv:
        lookup = read_csv(
            spark, lookup_csv, {"locationid": "bigint"}
        ).withColumnRenamed("zone", "zone_name")
        require_columns(lookup, _LOOKUP_COLUMNS)
        return lookup.select(*_LOOKUP_COLUMNS)
    if not maps:
        raise ValueError("Give a lookup CSV or a folder of maps.")
    files = read_whole_files(spark, maps)
    if report:
        storage.write_table(
            files.filter(~is_json("content")).select("file_path"), report, "json"
        )
    return parse_geojson_zones(files)
