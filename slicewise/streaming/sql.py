"""DuckDB reference queries for the expected output of each stream after all rows have arrived."""

from slicewise.plans.drift.sql import RAW_COLUMN_PSI
from slicewise.plans.quality.sql import HARD_GATE
from slicewise.plans.replay.sql import CLOSED_CELLS_CTE, DEMAND_CTE

ZONE_DEMAND = """
SELECT pulocationid AS zone_id, time_bucket(INTERVAL 15 MINUTE, lpep_pickup_datetime) AS tick_start, count(*) AS demand
FROM taxi_trips WHERE zone_id IS NOT NULL AND tick_start IS NOT NULL GROUP BY ALL
"""

PLAYER_COUNTERS = "SELECT player_id, count(*) AS events, max(event_ts) AS last_event_ts FROM game_events GROUP BY ALL"

LATEST_TRIAL_RESULTS = """
SELECT study_id, trial_id, report_id, reported_at, score, best_iteration FROM trial_reports WHERE isfinite(score)
QUALIFY row_number() OVER (PARTITION BY study_id, trial_id ORDER BY reported_at DESC, report_id DESC) = 1
"""

FIRST_DECISIONS = """
SELECT replay_id, tick_id, zone_id, report_id, decision, arrival_ms,
       count(DISTINCT report_id) OVER cell - 1 AS ignored_retries
FROM zone_reports WINDOW cell AS (PARTITION BY replay_id, tick_id, zone_id)
QUALIFY row_number() OVER (cell ORDER BY arrival_ms, report_id) = 1
"""

SLICE_DECISIONS = f"""
SELECT file_month, n_rows, verdict, if(verdict = 'accept', max(psi), NULL) AS psi_max,
       if(verdict = 'accept', count(*) FILTER (psi > 0.25), NULL)::INT AS drifted_features
FROM ({HARD_GATE}) JOIN ({RAW_COLUMN_PSI}) USING (file_month) GROUP BY file_month, n_rows, verdict
"""

DECISIONS_WITH_HISTORY = f"""
{DEMAND_CTE}
SELECT zone_id, tick_id, demand,
       coalesce(list(demand) OVER (history ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), []) AS recent_demand,
       decision, lag(decision) OVER history AS previous_decision
FROM replayed WINDOW history AS (PARTITION BY zone_id ORDER BY tick_id)
"""

ZONE_COUNTERS = f"""
{CLOSED_CELLS_CTE}
SELECT replay_id, zone_id, count(*) FILTER (accepted) AS accepted_ticks,
       count(*) FILTER (NOT accepted) AS fallback_ticks, sum(duplicates)::BIGINT AS duplicate_reports,
       sum(late)::BIGINT AS late_reports, count(*) FILTER (outcome = 'NEED') AS need_ticks,
       arg_max(outcome, tick_id) AS last_decision
FROM outcomes GROUP BY replay_id, zone_id
"""
