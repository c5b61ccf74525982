"""DuckDB SQL equivalents of the replay queries."""

# The final CTE, "replayed", has one row per active zone and tick of the replayed month.
DEMAND_CTE = """
WITH pickups AS (
    SELECT file_month, pulocationid AS zone_id, time_bucket(INTERVAL 15 MINUTE, lpep_pickup_datetime) AS tick_start,
           count(*) AS n, count(*) FILTER (store_and_fwd_flag IS DISTINCT FROM 'N') AS held
    FROM taxi_trips WHERE strftime(lpep_pickup_datetime, '%Y-%m') = file_month AND pulocationid IS NOT NULL GROUP BY ALL
),
zones AS (
    SELECT zone_id, sum(n)::BIGINT AS reference_trips,
           (row_number() OVER (ORDER BY sum(n) DESC, zone_id))::INT AS zone_rank
    FROM pickups WHERE file_month = '2020-01' GROUP BY zone_id QUALIFY zone_rank <= 20
),
ticks AS (
    SELECT *, hour(tick_start)::INT AS hour_of_day, (isodow(tick_start) - 1)::INT AS day_of_week,
           (date_diff('minute', TIMESTAMP '2020-02-01', tick_start) / 15)::INT AS tick_id,
           coalesce(n, 0) AS demand, coalesce(held, 0) AS withheld
    FROM (SELECT *, unnest(range(TIMESTAMP '2020-01-01', TIMESTAMP '2020-03-01', INTERVAL 15 MINUTE)) AS tick_start
          FROM zones)
    LEFT JOIN pickups USING (zone_id, tick_start)
),
baseline AS (
    SELECT zone_id, hour_of_day, day_of_week, count(*)::INT AS n_ticks, avg(demand) AS mean_demand,
           stddev_pop(demand) AS std_demand
    FROM ticks WHERE tick_id < 0 GROUP BY ALL
),
replayed AS (
    SELECT *, mean_demand + std_demand AS threshold, if(demand > threshold + 1e-9, 'NEED', 'OK') AS decision
    FROM ticks JOIN baseline USING (zone_id, hour_of_day, day_of_week) WHERE tick_id >= 0
)"""

TICK_DEMAND = f"{DEMAND_CTE} SELECT zone_id, tick_id, tick_start, zone_rank, reference_trips, demand FROM replayed"

ZONE_BASELINE = f"{DEMAND_CTE} SELECT * FROM baseline"

NEED_DECISIONS = f"""
{DEMAND_CTE}
SELECT zone_id, tick_id, demand,
       avg(demand) OVER (PARTITION BY zone_id ORDER BY tick_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS recent_mean,
       threshold, decision
FROM replayed
"""

DELAYED_DECISIONS = f"""
{DEMAND_CTE}
SELECT zone_id, tick_id, demand, withheld, lag(withheld, 2, 0) OVER (PARTITION BY zone_id ORDER BY tick_id) AS released,
       demand - withheld + released AS visible_demand, decision,
       if(visible_demand > threshold + 1e-9, 'NEED', 'OK') AS delayed_decision
FROM replayed
"""

# The final CTE, "outcomes", has one row per replay, tick and zone under the early-close policy.
CLOSED_CELLS_CTE = """
WITH rosters AS (SELECT replay_id, list(DISTINCT zone_id) AS zones FROM zone_reports GROUP BY replay_id),
firsts AS (
    SELECT * FROM zone_reports
    QUALIFY row_number() OVER (PARTITION BY replay_id, tick_id, zone_id ORDER BY arrival_ms, report_id) = 1
),
ticks AS (
    SELECT replay_id, tick_id, zones, least(arrivals[(3 * len(zones) + 3) // 4], 2000) AS close_ms,
           arrivals[len(zones)] AS blocking_ms
    FROM (SELECT replay_id, tick_id, list(arrival_ms ORDER BY arrival_ms) AS arrivals FROM firsts GROUP BY ALL)
    JOIN rosters USING (replay_id)
),
received AS (
    SELECT replay_id, tick_id, zone_id, count(*) FILTER (arrival_ms > close_ms) AS late,
           greatest(count(*) FILTER (arrival_ms <= close_ms) - 1, 0) AS duplicates
    FROM zone_reports JOIN ticks USING (replay_id, tick_id) GROUP BY ALL
),
outcomes AS (
    SELECT *, coalesce(arrival_ms <= close_ms, false) AS accepted,
           coalesce(last(if(accepted, decision, NULL) IGNORE NULLS)
                    OVER (PARTITION BY replay_id, zone_id ORDER BY tick_id), 'OK') AS outcome
    FROM (SELECT *, unnest(zones) AS zone_id FROM ticks)
    LEFT JOIN firsts USING (replay_id, tick_id, zone_id) LEFT JOIN received USING (replay_id, tick_id, zone_id)
)"""

BLOCKING_DECISIONS = f"""
{CLOSED_CELLS_CTE}
SELECT replay_id, tick_id, zone_id, report_id, decision, blocking_ms AS close_ms FROM outcomes
"""

EARLY_CLOSE_DECISIONS = f"""
{CLOSED_CELLS_CTE}
SELECT replay_id, tick_id, zone_id, outcome AS decision, NOT accepted AS used_fallback, close_ms FROM outcomes
"""

TICK_METRICS = f"""
{CLOSED_CELLS_CTE}
SELECT replay_id, tick_id, close_ms, count(*) FILTER (accepted) AS zones_completed,
       count(*) FILTER (NOT accepted) AS zones_fallback, sum(late)::BIGINT AS late_reports,
       sum(duplicates)::BIGINT AS duplicate_reports,
       avg(task_latency_s) FILTER (isfinite(task_latency_s)) AS mean_latency_s,
       max(task_latency_s) FILTER (isfinite(task_latency_s)) AS max_latency_s,
       if(mean_latency_s > 0, max_latency_s / mean_latency_s, NULL) AS max_mean_ratio
FROM outcomes GROUP BY replay_id, tick_id, close_ms
"""

MODE_COMPARISON = f"""
{CLOSED_CELLS_CTE}
SELECT replay_id, count(DISTINCT zone_id) AS n_zones, count(DISTINCT tick_id) AS n_ticks,
       count(DISTINCT tick_id) FILTER (blocking_ms IS NULL) AS stalled_ticks, avg(blocking_ms) AS blocking_mean_ms,
       max(blocking_ms) AS blocking_max_ms, avg(close_ms) AS async_mean_ms, max(close_ms) AS async_max_ms,
       count(*) FILTER (NOT accepted) AS fallbacks, count(*) FILTER (decision <> outcome) AS changed_decisions
FROM outcomes GROUP BY replay_id
"""

DECISION_CHANGES = f"""
{CLOSED_CELLS_CTE}
SELECT replay_id, tick_id, zone_id, decision AS decision_before, outcome AS decision_after
FROM outcomes WHERE decision IS DISTINCT FROM outcome
"""

REPEAT_STRAGGLERS = f"""
{CLOSED_CELLS_CTE},
runs AS (
    SELECT *, count(*) FILTER (accepted) OVER (PARTITION BY replay_id, zone_id ORDER BY tick_id) AS run_no FROM outcomes
),
streaks AS (
    SELECT *, count(*) FILTER (NOT accepted) OVER (PARTITION BY replay_id, zone_id, run_no ORDER BY tick_id) AS streak
    FROM runs
)
SELECT replay_id, zone_id, count(*) AS n_ticks, count(*) FILTER (NOT accepted) AS missed_ticks,
       max(streak) AS longest_streak, min(tick_id) FILTER (streak = 3) AS flagged_tick
FROM streaks GROUP BY replay_id, zone_id
"""
