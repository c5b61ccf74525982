"""Helpers for building test inputs and comparing results against expected rows or DuckDB queries."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.sources.schemas import DROPOFF_COL, PICKUP_COL, TRIP_COLUMN_TYPES
from slicewise.sources.slices import Slice


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (list, tuple)):
        return 2, tuple(map(_sort_key, value))
    if value is None or value != value:
        return 0, value is None
    return 1, round(value, 6) if isinstance(value, float) else value


def _same(left: Any, right: Any) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_same, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that a result equals the expected rows, ignoring order and within floating-point tolerance."""
    actual_rows = sorted(
        _rows(actual.toArrow() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [pair for pair in zip(actual_rows, expected_rows) if not _same(*pair)]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(actual: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, statement)

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, field.type.id, getattr(field.type, "value_type", None))
            for field in table.schema
        ]

    assert get_column_types(actual_table) == get_column_types(expected_table)
    assert_rows_equal(actual_table, _rows(expected_table))


def parametrize_reports(*cases: tuple[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over pairs of a ``report`` function and its reference SQL ``statement``."""
    return pytest.mark.parametrize(
        ("report", "statement"), cases, ids=[report.__name__ for report, _ in cases]
    )


def make_valid_trips(
    spark: SparkSession,
    n_rows: int,
    month: str = "2020-01",
    tip: str = "fare_amount / 5",
) -> DataFrame:
    """Create valid card-paid trips for one month, with tips computed by the SQL expression ``tip``."""
    pickup = f"TIMESTAMP_NTZ '{month}-01' + make_dt_interval(0, id % 600)"
    column_exprs = {
        PICKUP_COL: pickup,
        DROPOFF_COL: f"{pickup} + INTERVAL 10 MINUTES",
        "store_and_fwd_flag": "'N'",
        "trip_distance": "1 + id % 7",
        "fare_amount": "5 + id % 4 * 10",
    }
    columns = [
        F.expr(column_exprs.get(name, "1")).cast(dtype).alias(name)
        for name, dtype in TRIP_COLUMN_TYPES.items()
    ]
    trips = spark.range(n_rows, numPartitions=2).select(
        F.col("id").alias("trip_id"), *columns
    )
    return trips.withColumns(
        {"file_month": F.lit(month), "tip_amount": F.expr(tip).cast("double")}
    )


def make_valid_slice(
    spark: SparkSession,
    n_rows: int,
    month: str = "2020-01",
    tip: str = "fare_amount / 5",
) -> Slice:
    """Wrap the output of :func:`make_valid_trips` in a slice."""
    return Slice(
        f"trips_{month}",
        month,
        f"trips_{month}.parquet",
        make_valid_trips(spark, n_rows, month, tip),
    )


def read_arrow_table(data_dir: str, name: str) -> pa.Table:
    """Read a Parquet table from a data directory without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_json(path: str | Path) -> Any:
    """Read a file that contains a single JSON record."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def read_json_lines(table_dir: str | Path) -> list[dict]:
    """Read all records from a table's JSON Lines part files."""
    parts = sorted(Path(table_dir).glob("part-*"))
    return [
        json.loads(line)
        for part in parts
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts the rows read by Spark jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
