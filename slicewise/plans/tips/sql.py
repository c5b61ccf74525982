"""DuckDB SQL queries for the tip model's inputs."""

from slicewise.plans.sql import (
    CARD_TRIPS,
    MODEL_FEATURES,
    TRIPS_WITHOUT_NAN,
    unpivot_finite_sql,
)

FEATURE_FRAME = f"""
SELECT trip_id, file_month, {", ".join(f"{name}::DOUBLE AS {name}" for name in MODEL_FEATURES)},
       coalesce(tip_amount, 0) AS target
FROM {CARD_TRIPS}
"""

LOG_SCALED_FEATURES = f"""
WITH trips AS {CARD_TRIPS},
cells AS ({unpivot_finite_sql("trips", "trip_id, file_month", ("trip_distance", "fare_amount", "duration_min"))}),
learned AS (
    SELECT feature, quantile_cont(x, 0.5) AS middle, quantile_cont(x, 0.995) AS tail
    FROM cells WHERE file_month = '2020-01' GROUP BY feature
),
scaled AS (
    SELECT trip_id, feature, if(middle IS NULL, NULL, ln(1 + greatest(least(coalesce(x, middle), tail), 0))) AS x
    FROM cells LEFT JOIN learned USING (feature)
)
SELECT trip_id, max(x) FILTER (feature = 'trip_distance') AS log_distance,
       max(x) FILTER (feature = 'fare_amount') AS log_fare, max(x) FILTER (feature = 'duration_min') AS log_duration
FROM scaled GROUP BY trip_id
"""

ZONE_ENCODINGS = f"""
WITH trips AS (
    SELECT trip_id, pulocationid, if(file_month = '2020-01', coalesce(tip_amount, 0), NULL) AS known_tip
    FROM {CARD_TRIPS}
),
positions AS (
    SELECT pulocationid, (row_number() OVER (ORDER BY pulocationid) - 1)::INT AS zone_index
    FROM trips WHERE known_tip IS NOT NULL AND pulocationid IS NOT NULL GROUP BY pulocationid
)
SELECT trip_id, pulocationid, zone_index,
       coalesce(if(pulocationid IS NULL, NULL, avg(known_tip) OVER same_zone), avg(known_tip) OVER any_zone)
           AS zone_mean_tip
FROM trips LEFT JOIN positions USING (pulocationid)
WINDOW same_zone AS (
           PARTITION BY pulocationid ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
       ),
       any_zone AS (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""

TRAINING_WINDOWS = f"""
WITH batches AS (
    SELECT file_month, row_number() OVER (ORDER BY file_month) AS place, count(*) FILTER (payment_type = 1) AS n,
           sum(coalesce(tip_amount, 0)) FILTER (payment_type = 1) AS tips
    FROM {TRIPS_WITHOUT_NAN} GROUP BY file_month
),
kinds AS (SELECT file_month, place, unnest(['expanding', 'rolling']) AS window_kind FROM batches)
SELECT kinds.file_month, window_kind, min(batches.file_month) AS first_month, max(batches.file_month) AS last_month,
       count(*)::INT AS n_months, sum(n)::BIGINT AS train_rows, sum(tips) / nullif(sum(n), 0) AS mean_target
FROM kinds JOIN batches
    ON batches.place < kinds.place AND (window_kind = 'expanding' OR batches.place >= kinds.place - 3)
GROUP BY kinds.file_month, window_kind
"""
