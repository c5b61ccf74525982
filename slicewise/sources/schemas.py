"""Explicit schemas for file-based source tables."""

from __future__ import annotations

from collections.abc import Mapping

TRIP_ID_COL = "trip_id"
MONTH_COL = "file_month"
PICKUP_COL = "lpep_pickup_datetime"
DROPOFF_COL = "lpep_dropoff_datetime"

# The columns of a published trip record, in file order, with their expected types.
TRIP_COLUMN_TYPES = {
    "vendorid": "bigint",
    PICKUP_COL: "timestamp_ntz",
    DROPOFF_COL: "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "string",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "double",
    "trip_type": "double",
    "congestion_surcharge": "double",
}
TRIP_COLUMNS = tuple(TRIP_COLUMN_TYPES)
NUMERIC_TRIP_COLUMNS = tuple(
    name for name, dtype in TRIP_COLUMN_TYPES.items() if dtype in ("bigint", "double")
)

# payment_type codes.
CARD, CASH = 1, 2

MEASUREMENT_COLUMNS = tuple(f"x{i}" for i in range(1, 31))


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


TRIPS_SCHEMA = to_ddl({TRIP_ID_COL: "bigint", MONTH_COL: "string", **TRIP_COLUMN_TYPES})
DOCUMENTS_SCHEMA = "doc_id bigint, text string"
ZONE_REPORTS_SCHEMA = (
    "report_id bigint, replay_id bigint, tick_id int, zone_id bigint, decision string, "
    "task_latency_s double, arrival_ms bigint, received_at timestamp_ntz"
)
GAME_EVENTS_SCHEMA = (
    "event_id bigint, event_ts timestamp_ntz, player_id bigint, session_id bigint, region string, "
    "platform string, event_type string, level_id smallint, latency_ms int, spend_usd float, "
    "is_test_user boolean, payload_blob string"
)
TRIAL_REPORTS_SCHEMA = (
    "report_id bigint, study_id bigint, trial_id int, reported_at timestamp_ntz, score double, "
    "best_iteration int, params struct<max_depth: int, eta: double, subsample: double, "
    "colsample_bytree: double, reg_lambda: double>"
)
