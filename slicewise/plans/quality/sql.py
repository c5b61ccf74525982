"""DuckDB SQL equivalents of the integrity reports."""

from slicewise.plans.quality.policy import (
    CATEGORICAL_COLUMNS,
    DOMAINS,
    RANGES,
    ZONE_COLUMNS,
)
from slicewise.plans.sql import TRIPS_WITHOUT_NAN, union_per_column
from slicewise.sources.schemas import TRIP_COLUMNS, TRIP_COLUMN_TYPES

_TRIPS_CTE = f"WITH trips AS {TRIPS_WITHOUT_NAN}"

SCHEMA_CHECK = f"""
WITH expected (column_name, expected_type) AS (VALUES {", ".join(map(repr, TRIP_COLUMN_TYPES.items()))}),
types (column_type, type_name, family) AS (
    VALUES ('SMALLINT', 'smallint', 'number'), ('INTEGER', 'int', 'number'), ('BIGINT', 'bigint', 'number'),
           ('FLOAT', 'float', 'number'), ('DOUBLE', 'double', 'number'), ('VARCHAR', 'string', 'text'),
           ('TIMESTAMP', 'timestamp_ntz', 'time')
),
actual AS (
    SELECT column_name, type_name AS actual_type, family
    FROM (DESCRIBE SELECT * FROM taxi_trips) JOIN types USING (column_type)
)
SELECT column_name,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra' ELSE 'present' END
           AS presence,
       expected_type, actual_type, actual.family = types.family AS family_ok, expected_type = actual_type AS exact_match
FROM expected FULL JOIN actual USING (column_name) LEFT JOIN types ON type_name = expected_type
"""

_MISSINGNESS_TEMPLATE = """
SELECT file_month, '{column}' AS column_name, {place} AS place, count(*) - count({column}) AS missing_count,
       (count(*) - count({column})) / count(*) AS missing_frac,
       count(DISTINCT {column}) + (count({column}) < count(*))::BIGINT AS n_unique, count(*) AS n_rows
FROM trips GROUP BY file_month
"""

MISSINGNESS_PROFILE = f"""
{_TRIPS_CTE}
SELECT file_month, column_name, missing_count, missing_frac, n_unique,
       (row_number() OVER (PARTITION BY file_month ORDER BY missing_count DESC, place))::INT AS missing_rank
FROM ({union_per_column(TRIP_COLUMNS, _MISSINGNESS_TEMPLATE)})
"""

DUPLICATE_ROWS = f"""
{_TRIPS_CTE},
records AS (SELECT file_month, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (trip_id) FROM trips) GROUP BY file_month)
SELECT file_month, count(*) AS n_rows, count(*) - n AS duplicate_rows, (count(*) - n) / count(*) AS duplicate_frac
FROM trips JOIN records USING (file_month) GROUP BY file_month, n
"""

_UPPER_BOUNDS = {
    name: high for name, (_, high) in RANGES.items() if name in TRIP_COLUMNS
}

RANGE_CHECKS = f"""
{_TRIPS_CTE},
limits (column_name, hi) AS (VALUES {", ".join(map(repr, _UPPER_BOUNDS.items()))}),
cells AS ({union_per_column(_UPPER_BOUNDS, "SELECT file_month, '{column}' AS column_name, {column} AS x FROM trips")})
SELECT file_month, column_name, hi::DOUBLE AS hi, count(x) AS n_values,
       count(*) FILTER (x < 0 OR x > hi) AS bad_count, count(*) FILTER (x < 0) AS neg_count,
       CASE WHEN n_values = 0 THEN 1 ELSE bad_count / n_values END AS bad_frac,
       min(x) AS min_value, max(x) AS max_value
FROM cells JOIN limits USING (column_name) GROUP BY file_month, column_name, hi
"""

_DOMAIN_CHECK_TEMPLATE = """
SELECT file_month, '{0}' AS column_name, count(*) FILTER ({0} NOT IN {1}) AS bad_count,
       bad_count / count(*) AS bad_frac, count(DISTINCT {0}) AS n_unique
FROM trips GROUP BY file_month
"""

DOMAIN_CHECKS = _TRIPS_CTE + "UNION ALL".join(
    _DOMAIN_CHECK_TEMPLATE.format(*rule) for rule in DOMAINS.items()
)

DATETIME_CHECKS = """
SELECT file_month, count(*) AS n_rows, count(*) FILTER (micros < 0) / count(*) AS duration_neg_frac,
       count(*) FILTER (micros > 21600000000) / count(*) AS duration_over_6h_frac,
       count(*) FILTER (micros IS NULL) / count(*) AS duration_nan_frac
FROM (SELECT file_month, epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) AS micros FROM taxi_trips)
GROUP BY file_month
"""

UNKNOWN_ZONES = union_per_column(
    ZONE_COLUMNS,
    """
    SELECT file_month, '{column}' AS column_name, count({column}) AS n_ids, n_ids - count(locationid) AS unknown_count,
           unknown_count / greatest(n_ids, 1) AS unknown_frac
    FROM taxi_trips LEFT JOIN taxi_zones ON locationid = {column} GROUP BY file_month
    """,
)

INTEGRITY_METRICS = f"""
WITH stored AS ({SCHEMA_CHECK}),
gaps AS (
    SELECT file_month, avg(missing_frac) AS missing_frac_mean, max(missing_frac) AS missing_frac_max
    FROM ({MISSINGNESS_PROFILE}) GROUP BY file_month
),
copies AS (SELECT file_month, duplicate_rows, duplicate_frac AS duplicate_rows_frac FROM ({DUPLICATE_ROWS})),
ranges AS (
    SELECT file_month, max(bad_frac) AS range_worst_bad_frac, count(*) FILTER (bad_frac > 0) AS range_any_bad_cols
    FROM ({RANGE_CHECKS}) GROUP BY file_month
),
domains AS (
    SELECT file_month, max(bad_frac) AS domain_worst_bad_frac, count(*) FILTER (bad_frac > 0) AS domain_any_bad_cols
    FROM ({DOMAIN_CHECKS}) GROUP BY file_month
),
durations AS (SELECT * EXCLUDE (n_rows) FROM ({DATETIME_CHECKS})),
zones AS (
    SELECT file_month, max(unknown_frac) FILTER (column_name = 'pulocationid') AS pulocationid_unknown_frac,
           max(unknown_frac) FILTER (column_name = 'dolocationid') AS dolocationid_unknown_frac
    FROM ({UNKNOWN_ZONES}) GROUP BY file_month
),
wide AS (
    SELECT *, (SELECT count(*) FROM stored WHERE presence = 'missing') AS schema_missing_cols,
           (SELECT count(*) FROM stored WHERE presence = 'extra') AS schema_extra_cols,
           (SELECT count(*) FROM stored WHERE NOT family_ok) AS schema_bad_family_dtypes,
           (SELECT count(*) FROM stored WHERE NOT exact_match) AS schema_bad_exact_dtypes
    FROM gaps NATURAL JOIN copies NATURAL JOIN ranges NATURAL JOIN domains NATURAL JOIN durations NATURAL JOIN zones
)
SELECT file_month, metric, metric_value::DOUBLE AS metric_value
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (file_month)) INTO NAME metric VALUE metric_value)
"""

HARD_GATE = f"""
{_TRIPS_CTE},
counts AS (
    SELECT file_month, count(*) AS n_rows,
           count(*) FILTER (lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL) AS invalid_datetime,
           count(*) - count(tip_amount) AS missing_target, count(*) FILTER (trip_distance < 0) AS negative_distance,
           count(*) FILTER (lpep_dropoff_datetime < lpep_pickup_datetime) AS dropoff_before_pickup
    FROM trips GROUP BY file_month
)
SELECT *,
       if(100 * dropoff_before_pickup > n_rows, ['dropoff_before_pickup'], [])
           || if(100 * invalid_datetime > n_rows, ['invalid_datetime'], [])
           || if(100 * missing_target > n_rows, ['missing_target'], [])
           || if(100 * negative_distance > n_rows, ['negative_distance'], []) AS reasons,
       if(len(reasons) > 0, 'reject_batch', 'accept') AS verdict
FROM counts
"""

_UNSEEN_CATEGORIES_TEMPLATE = """
SELECT file_month, '{column}' AS column_name, count(DISTINCT unseen) AS unseen_values, count(unseen) AS unseen_rows
FROM (SELECT file_month, if(bool_or(file_month = '2020-01') OVER (PARTITION BY {column}), NULL, {column}) AS unseen
      FROM trips)
GROUP BY file_month
"""

SOFT_GATE = f"""
{_TRIPS_CTE},
gaps AS ({union_per_column(TRIP_COLUMNS, _MISSINGNESS_TEMPLATE)}),
unseen AS ({union_per_column(CATEGORICAL_COLUMNS, _UNSEEN_CATEGORIES_TEMPLATE)})
SELECT cur.file_month, cur.column_name, ref.missing_frac AS ref_missing_frac, cur.missing_frac AS cur_missing_frac,
       20 * (cur.missing_count * ref.n_rows - ref.missing_count * cur.n_rows) > cur.n_rows * ref.n_rows
           AS missing_spike,
       unseen_values, unseen_rows, missing_spike OR coalesce(unseen_values, 0) > 0 AS integrity_warn
FROM gaps AS cur LEFT JOIN unseen USING (file_month, column_name)
JOIN gaps AS ref ON ref.column_name = cur.column_name AND ref.file_month = '2020-01'
WHERE cur.file_month <> '2020-01'
"""
