"""Data quality rules and thresholds for trip slices."""

# Allowed ranges, with inclusive bounds. The duration range applies only to DataFrames that have that column.
RANGES = {
    "trip_distance": (0.0, 200.0),
    "fare_amount": (0.0, 500.0),
    "tip_amount": (0.0, 200.0),
    "tolls_amount": (0.0, 200.0),
    "total_amount": (0.0, 1000.0),
    "passenger_count": (0.0, 10.0),
    "duration_min": (0.0, 360.0),
}

# Allowed values of flags and codes.
DOMAINS = {
    "store_and_fwd_flag": ("Y", "N"),
    "payment_type": (1, 2, 3, 4, 5, 6),
    "trip_type": (1, 2),
    "ratecodeid": (1, 2, 3, 4, 5, 6),
}

ZONE_COLUMNS = ("pulocationid", "dolocationid")
CATEGORICAL_COLUMNS = (
    "vendorid",
    "store_and_fwd_flag",
    "ratecodeid",
    *ZONE_COLUMNS,
    "payment_type",
    "trip_type",
)

MAX_TRIP_MINUTES = 360

# Maximum fraction of a batch's rows that may violate a hard rule.
HARD_RULE_TOLERANCE = 0.01
# Maximum increase in a column's missing fraction over the reference that does not trigger a warning.
MISSING_SPIKE_TOLERANCE = 0.05
