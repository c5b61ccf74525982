"""Wall-clock arithmetic on ``timestamp_ntz`` values. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewise.functions.columns import ColumnOrName, as_column

# Weekdays are numbered from Monday = 0.
CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "weekday": F.weekday,
    "hour": F.hour,
}

_DATETIME_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a datetime."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def minute_interval(minutes: Column | int) -> Column:
    """Build an interval of the given number of minutes."""
    return F.make_dt_interval(mins=F.lit(minutes).cast("int"))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional minutes with microsecond precision; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double") / 60


def floor_to_minutes(timestamp: ColumnOrName, window_minutes: int) -> Column:
    """Round ``timestamp`` down to the start of its tumbling window; ``window_minutes`` must divide a day evenly."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    return F.to_date(timestamp).cast("timestamp_ntz") + minute_interval(
        minute_of_day - minute_of_day % window_minutes
    )


def is_datetime_string(text: ColumnOrName) -> Column:
    """Return true for a valid ``YYYY-MM-DD`` date, optionally followed by a space or ``T`` and ``HH:MM:SS``."""
    return F.regexp_extract(text, _DATETIME_PATTERN, 1).try_cast("date").isNotNull()
