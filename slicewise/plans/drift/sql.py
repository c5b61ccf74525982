"""DuckDB SQL equivalents of the drift reports."""

from collections.abc import Iterable

from slicewise.plans.drift.report import MONITORED_COLUMNS
from slicewise.plans.quality.policy import CATEGORICAL_COLUMNS
from slicewise.plans.sql import (
    CARD_TRIPS,
    MODEL_FEATURES,
    TRIPS_WITHOUT_NAN,
    unpivot_finite_sql,
    union_per_column,
)
from slicewise.sources.schemas import NUMERIC_TRIP_COLUMNS


def _build_psi_sql(trips_sql: str, columns: Iterable[str]) -> str:
    return f"""
    WITH RECURSIVE trips AS {trips_sql},
    cells AS ({unpivot_finite_sql("trips", "file_month", columns)}),
    sorted AS (
        SELECT feature, list(x ORDER BY x) AS xs, count(*) - 1 AS top
        FROM cells WHERE file_month = '2020-01' AND x IS NOT NULL GROUP BY feature
    ),
    deciles AS (
        SELECT feature, k, xs[k * top // 10 + 1] AS below,
               below + (coalesce(xs[k * top // 10 + 2], below) - below) * (k * top % 10 / 10) AS decile
        FROM (SELECT *, unnest(range(10)) AS k FROM sorted)
    ),
    edges AS (
        SELECT feature, k, decile AS edge FROM deciles WHERE k = 0
        UNION ALL
        SELECT edges.feature, deciles.k, if(decile > edge, decile, edge + 1e-9)
        FROM edges JOIN deciles ON deciles.feature = edges.feature AND deciles.k = edges.k + 1
    ),
    counts AS (
        SELECT file_month, cells.feature, coalesce(k, 0) AS k, count(*) AS in_bin
        FROM cells ASOF LEFT JOIN edges ON cells.feature = edges.feature AND x >= edge
        WHERE x IS NOT NULL GROUP BY ALL
    ),
    sides AS (SELECT file_month, feature, count(x) AS n, favg(x) AS mean FROM cells GROUP BY ALL),
    shares AS (
        SELECT file_month, feature, k, n, mean, greatest(in_bin / n, 1e-6) AS raised,
               raised / sum(raised) OVER (PARTITION BY file_month, feature) AS share
        FROM (SELECT *, unnest(range(10)) AS k FROM sides) LEFT JOIN counts USING (file_month, feature, k)
    )
    SELECT cur.file_month, cur.feature, coalesce(ref.n, 0) AS ref_values, cur.n AS cur_values,
           ref.mean AS ref_mean, cur.mean AS cur_mean,
           if(ref.n >= 50 AND cur.n >= 50, sum((ref.share - cur.share) * ln(ref.share / cur.share)), NULL) AS psi
    FROM shares AS cur LEFT JOIN shares AS ref
        ON ref.feature = cur.feature AND ref.k = cur.k AND ref.file_month = '2020-01'
    WHERE cur.file_month <> '2020-01' GROUP BY cur.file_month, cur.feature, ref.n, cur.n, ref.mean, cur.mean
    """


def _build_jsd_sql(columns: Iterable[str]) -> str:
    category_id_template = (
        "SELECT file_month, '{column}' AS feature, "
        "if({column} IS NULL, NULL, dense_rank() OVER (ORDER BY {column})) AS category FROM trips"
    )
    return f"""
    WITH trips AS {TRIPS_WITHOUT_NAN},
    counts AS (SELECT file_month, feature, category, count(*) AS n FROM ({union_per_column(columns, category_id_template)}) GROUP BY ALL),
    comparisons AS (SELECT DISTINCT file_month, feature FROM counts WHERE file_month <> '2020-01'),
    aligned AS (
        SELECT comparisons.file_month, feature, category, sum(n) FILTER (counts.file_month = '2020-01') AS ref_n,
               sum(n) FILTER (counts.file_month <> '2020-01') AS cur_n
        FROM comparisons JOIN counts USING (feature)
        WHERE counts.file_month IN ('2020-01', comparisons.file_month) AND category IS NOT NULL GROUP BY ALL
    ),
    raised AS (
        SELECT *, greatest(ref_n / sum(ref_n) OVER side, 1e-8) AS a, greatest(cur_n / sum(cur_n) OVER side, 1e-8) AS b
        FROM aligned WINDOW side AS (PARTITION BY file_month, feature)
    ),
    shares AS (
        SELECT *, a / sum(a) OVER side AS p, b / sum(b) OVER side AS q
        FROM raised WINDOW side AS (PARTITION BY file_month, feature)
    )
    SELECT file_month, feature, count(ref_n) AS ref_unique, count(cur_n) AS cur_unique,
           sum(p * ln(2 * p / (p + q)) + q * ln(2 * q / (p + q))) / 2 AS jsd
    FROM comparisons LEFT JOIN shares USING (file_month, feature) GROUP BY ALL
    """


RAW_COLUMN_PSI = f"""
SELECT file_month, feature, ref_mean, cur_mean, psi FROM ({_build_psi_sql(TRIPS_WITHOUT_NAN, MONITORED_COLUMNS)})
"""

FEATURE_PSI = f"""
SELECT file_month, feature, ref_values, cur_values, psi, coalesce(psi > 0.25, false) AS drifted
FROM ({_build_psi_sql(CARD_TRIPS, MODEL_FEATURES)})
"""

CATEGORY_DIVERGENCE = _build_jsd_sql((*CATEGORICAL_COLUMNS, "ehail_fee"))

DRIFT_SUMMARY = f"""
SELECT * FROM (
    SELECT file_month, avg(psi) AS psi_mean, max(psi) AS psi_max, (count(*) FILTER (psi > 0.25))::INT AS psi_gt_0_25
    FROM ({_build_psi_sql(TRIPS_WITHOUT_NAN, [name for name in NUMERIC_TRIP_COLUMNS if name not in CATEGORICAL_COLUMNS])})
    GROUP BY file_month
) JOIN (
    SELECT file_month, avg(jsd) AS jsd_mean, max(jsd) AS jsd_max FROM ({_build_jsd_sql(CATEGORICAL_COLUMNS)})
    GROUP BY file_month
) USING (file_month)
"""

CARD_DISTRIBUTION_SHAPES = f"""
WITH trips AS {CARD_TRIPS},
cells AS ({unpivot_finite_sql("trips", "file_month", ("tip_amount", "fare_amount", "trip_distance"))}),
limits AS (
    SELECT file_month, feature, count(x) AS n_values, avg((x <= 0)::INT) AS nonpos_frac,
           if(count(*) FILTER (x > 0) > 20, quantile_cont(x, 0.995) FILTER (x > 0), NULL) AS clip_at
    FROM cells GROUP BY ALL
),
clipped AS (
    SELECT limits.*, if(x > 0, least(x, clip_at), NULL) AS x FROM limits JOIN cells USING (file_month, feature)
)
SELECT * EXCLUDE (x), quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       favg(x) AS clipped_mean
FROM clipped GROUP BY ALL
"""
