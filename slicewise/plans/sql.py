"""DuckDB SQL fragments shared across the plan packages."""

from __future__ import annotations

from collections.abc import Iterable

from slicewise.sources.schemas import NUMERIC_TRIP_COLUMNS, TRIP_COLUMN_TYPES

_DOUBLE_COLUMNS = [
    name for name, dtype in TRIP_COLUMN_TYPES.items() if dtype == "double"
]
_DATE_PART_TEMPLATES = {
    "year": "year({})",
    "month": "month({})",
    "weekday": "isodow({}) - 1",
    "hour": "hour({})",
}

TRIPS_WITHOUT_NAN = "(SELECT * REPLACE ({}) FROM taxi_trips)".format(
    ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in _DOUBLE_COLUMNS)
)

TIME_FEATURES = {
    f"lpep_{event}_{part}": template.format(f"lpep_{event}_datetime")
    for event in ("pickup", "dropoff")
    for part, template in _DATE_PART_TEMPLATES.items()
} | {
    "duration_min": "(epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 1e6 / 60"
}

MODEL_FEATURES = [
    name
    for name in (*NUMERIC_TRIP_COLUMNS, *TIME_FEATURES)
    if name not in ("tip_amount", "total_amount")
]

CARD_TRIPS = "(SELECT *, {} FROM {} WHERE payment_type = 1)".format(
    ", ".join(f"{expr} AS {name}" for name, expr in TIME_FEATURES.items()),
    TRIPS_WITHOUT_NAN,
)


def union_per_column(columns: Iterable[str], template: str) -> str:
    """Build a UNION ALL of ``template`` rendered with each column's name (``{column}``) and index (``{place}``)."""
    return "\nUNION ALL\n".join(
        template.format(column=column, place=index)
        for index, column in enumerate(columns)
    )


def unpivot_finite_sql(table: str, id_cols: str, columns: Iterable[str]) -> str:
    """Build SQL that unpivots a table to ``id_cols``, ``feature`` and ``x``, replacing non-finite values with null."""
    value_expr = "CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"
    return union_per_column(
        columns,
        f"SELECT {id_cols}, '{{column}}' AS feature, {value_expr} AS x FROM {table}",
    )
