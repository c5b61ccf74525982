"""DuckDB SQL equivalents of the exploratory trip reports."""

from slicewise.plans.sql import (
    CARD_TRIPS,
    MODEL_FEATURES,
    TRIPS_WITHOUT_NAN,
    unpivot_finite_sql,
)

TIP_STATISTICS = """
SELECT count(*) AS n_values, favg(tip) AS mean_tip, stddev_samp(tip) AS std_tip, min(tip) AS min_tip,
       quantile_cont(tip, 0.5) AS p50, quantile_cont(tip, 0.9) AS p90, quantile_cont(tip, 0.95) AS p95,
       quantile_cont(tip, 0.99) AS p99, max(tip) AS max_tip
FROM (SELECT tip_amount AS tip FROM taxi_trips WHERE isfinite(tip_amount))
"""

TIP_HISTOGRAM = """
WITH clipped AS (
    SELECT greatest(least(tip_amount, quantile_cont(tip_amount, 0.995) OVER ()), 0) AS tip
    FROM taxi_trips WHERE isfinite(tip_amount)
),
span AS (
    SELECT if(min(tip) = max(tip), 0.5, 0) AS margin, min(tip) - margin AS low, (max(tip) + margin - low) / 60 AS width
    FROM clipped HAVING count(*) > 0
),
bins AS (
    SELECT bin_no::INT AS bin_no, low + bin_no * width AS bin_lo, low + (bin_no + 1) * width AS bin_hi
    FROM (SELECT *, unnest(range(60)) AS bin_no FROM span)
)
SELECT bins.*, count(tip) AS n_values
FROM bins LEFT JOIN clipped ON tip + 1e-9 > bin_lo AND (tip + 1e-9 <= bin_hi OR bin_no = 59) GROUP BY ALL
"""

TIPS_BY_PAYMENT_TYPE = f"""
SELECT payment_type, count(*) AS n_trips, avg(tip_amount) AS mean_tip, median(tip_amount) AS median_tip,
       count(*) FILTER (coalesce(tip_amount, 0) = 0) / count(*) AS zero_frac,
       count(*) FILTER (tip_amount > 0) / count(*) AS positive_frac,
       count(*) FILTER (tip_amount IS NULL) / count(*) AS missing_frac
FROM {TRIPS_WITHOUT_NAN} WHERE payment_type IS NOT NULL GROUP BY payment_type
"""

TIP_CORRELATIONS = f"""
WITH trips AS {CARD_TRIPS},
cells AS (
    SELECT *, x IS NOT NULL AND isfinite(tip_amount) AS paired
    FROM ({unpivot_finite_sql("trips", "tip_amount", (*MODEL_FEATURES, "total_amount"))})
),
measured AS (
    SELECT feature, count(*) FILTER (paired) AS n_pairs,
           if(count(DISTINCT x) FILTER (paired) > 1 AND count(DISTINCT tip_amount) FILTER (paired) > 1,
              corr(x, tip_amount) FILTER (paired), NULL) AS correlation
    FROM cells GROUP BY feature
)
SELECT *, (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature))::INT AS abs_rank
FROM measured
"""

MONTHLY_SUMMARY = f"""
SELECT file_month, count(lpep_pickup_datetime) AS trips, coalesce(sum(total_amount), 0) AS total_pay,
       avg(fare_amount) AS mean_fare
FROM {TRIPS_WITHOUT_NAN} GROUP BY file_month
"""

_ACTIVE_MONTHS_CTE = f"""
WITH busy AS (
    SELECT *, strftime(lpep_pickup_datetime, '%m') AS pickup_month FROM {TRIPS_WITHOUT_NAN}
    WHERE year(lpep_pickup_datetime) = (
        SELECT year(lpep_pickup_datetime) AS pickup_year FROM taxi_trips WHERE pickup_year IS NOT NULL
        GROUP BY pickup_year ORDER BY count(*) DESC, pickup_year LIMIT 1
    )
    QUALIFY count(*) OVER (PARTITION BY pickup_month) >= 1000
)"""

DAILY_TRENDS = f"""
{_ACTIVE_MONTHS_CTE}
SELECT pickup_month, day(lpep_pickup_datetime)::INT AS day_of_month, count(*) AS trips, avg(fare_amount) AS mean_fare,
       avg(passenger_count) AS mean_passengers, count(*) FILTER (payment_type = 1) / count(*) AS card_frac,
       count(*) FILTER (payment_type = 2) / count(*) AS cash_frac
FROM busy GROUP BY ALL
"""

ZONE_INTENSITY = f"""
{_ACTIVE_MONTHS_CTE},
grid AS (SELECT unnest((SELECT list(DISTINCT pickup_month) FROM busy)) AS pickup_month, * FROM taxi_zones),
pickups AS (SELECT pickup_month, pulocationid AS locationid, count(*) AS pu FROM busy GROUP BY ALL),
dropoffs AS (SELECT pickup_month, dolocationid AS locationid, count(*) AS dropped FROM busy GROUP BY ALL)
SELECT pickup_month, locationid, borough, zone_name, coalesce(pu, 0) AS pu_count, coalesce(dropped, 0) AS do_count
FROM grid LEFT JOIN pickups USING (pickup_month, locationid) LEFT JOIN dropoffs USING (pickup_month, locationid)
"""
