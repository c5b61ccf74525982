"""DuckDB SQL equivalents of the queries on labelled measurements."""

from slicewise.plans.sql import unpivot_finite_sql, union_per_column
from slicewise.sources.schemas import MEASUREMENT_COLUMNS

_CELLS_CTE = f"WITH cells AS ({unpivot_finite_sql('lab_samples', 'sample_id, y', MEASUREMENT_COLUMNS)})"

CLEAN_POINTS = (
    "SELECT sample_id, x1, x2, y FROM lab_samples WHERE abs(x1) < 10 AND abs(x2) < 10"
)

COLUMN_HEALTH = f"""
{_CELLS_CTE}
SELECT feature, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_unique,
       max(equals) / nullif(count(x), 0) AS top_frac, n_unique <= 1 AS is_constant,
       coalesce(top_frac >= 0.995, false) AS is_near_constant, favg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value, max(x) / nullif(min(x), 0) AS scale_ratio
FROM (SELECT *, count(x) OVER (PARTITION BY feature, x) AS equals FROM cells) GROUP BY feature
"""

STANDARD_SCORES = f"""
{_CELLS_CTE}
SELECT sample_id, feature, y,
       if(min(x) OVER same = max(x) OVER same, x - x, (x - avg(x) OVER same) / stddev_pop(x) OVER same) AS z
FROM cells WINDOW same AS (PARTITION BY feature)
"""

_CORRELATION_TEMPLATE = """
SELECT feature AS feature_a, '{column}' AS feature_b, count(other) AS n_pairs,
       if(count(DISTINCT x) FILTER (other IS NOT NULL) > 1 AND count(DISTINCT other) > 1, corr(x, other), NULL)
           AS correlation
FROM (SELECT feature, x, if(x IS NOT NULL AND isfinite({column}), {column}, NULL) AS other
      FROM cells JOIN lab_samples USING (sample_id))
GROUP BY feature
"""

CORRELATION_MATRIX = _CELLS_CTE + union_per_column(
    MEASUREMENT_COLUMNS, _CORRELATION_TEMPLATE
)

MEASUREMENT_AUC = f"""
{_CELLS_CTE},
ranked AS (
    SELECT feature, y,
           rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS place
    FROM cells WHERE x IS NOT NULL AND y IN (0, 1)
)
SELECT feature, count(*) FILTER (y = 1) AS n_pos, count(*) FILTER (y = 0) AS n_neg,
       (sum(place) FILTER (y = 1) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
FROM (SELECT DISTINCT feature FROM cells) LEFT JOIN ranked USING (feature) GROUP BY feature
"""
