"""Helpers for reading named tables and CSV files, and for creating small DataFrames from local records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MALFORMED_RECORD_COL = "malformed_record"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its stored schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names, since publishers change their capitalization between files."""
    return df.toDF(*(name.lower() for name in df.columns))


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    multi_line: bool = False,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read CSV with a header and cast columns to ``column_types`` by name, regardless of column order.

    Unparseable values become null and undeclared columns remain strings. An empty field is null, while a
    quoted empty string stays empty: setting ``nullValue`` to a sentinel that never occurs distinguishes the two.

    By default each line is one row, so files are splittable and an unbalanced quote corrupts only its own line.
    With ``keep_malformed``, lines with the wrong field count keep their raw text in :data:`MALFORMED_RECORD_COL`.
    Values that span lines need ``multi_line``. An unbalanced quote could then merge rows, so that mode fails fast.
    """
    options = {
        "header": True,
        "escape": '"',
        "nullValue": "\0",
        "multiLine": multi_line,
    }
    raw_df = spark.read.csv(
        path, mode="FAILFAST" if multi_line else "PERMISSIVE", **options
    )
    if keep_malformed and not multi_line:
        schema = StructType(list(raw_df.schema)).add(MALFORMED_RECORD_COL, "string")
        raw_df = spark.read.csv(
            path, schema, columnNameOfCorruptRecord=MALFORMED_RECORD_COL, **options
        )
    raw_df = lowercase_column_names(raw_df)
    return raw_df.withColumns(
        {
            name: F.col(name).try_cast(column_types[name])
            for name in raw_df.columns
            if name in column_types
        }
    )


def create_df_from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from mappings, such as a job's decisions; missing fields become null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from positional rows, such as a policy or model coefficients."""
    column_names = StructType.fromDDL(schema).names
    return create_df_from_records(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )
