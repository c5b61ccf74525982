"""DuckDB SQL equivalents of the telemetry queries."""

ENRICHED_EVENTS = """
SELECT event_id, latency_ms, hour(event_ts)::INT AS hour_of_day,
       coalesce(event_type = 'purchase', false) AS is_purchase, coalesce(event_type = 'crash', false) AS is_crash,
       CASE WHEN latency_ms > 240 THEN 'spiky' WHEN latency_ms > 120 THEN 'slow' WHEN latency_ms > 60 THEN 'stable'
            WHEN latency_ms >= 0 THEN 'fast' END AS latency_band
FROM game_events
"""

REGION_SUMMARY = """
SELECT region, count(*) AS events, avg(latency_ms) AS mean_latency_ms,
       sum(spend_usd::DOUBLE) FILTER (NOT isnan(spend_usd)) AS total_spend_usd
FROM game_events GROUP BY region
"""

PAID_EVENT_RATE = """
SELECT region, count(*) FILTER (spend_usd > 0 AND NOT isnan(spend_usd)) AS paid_events, count(*) AS total_events,
       paid_events / total_events AS paid_event_rate
FROM game_events GROUP BY region
"""

EVENTS_IN_TIME_ORDER = """
SELECT row_number() OVER (ORDER BY event_ts, event_id) AS sort_position, * EXCLUDE (payload_blob) FROM game_events
"""

SHARD_REPORT = """
SELECT shard_id::INT AS shard_id, count(*) AS n_rows, min(event_id) AS first_event_id, max(event_id) AS last_event_id,
       coalesce(sum(length(payload_blob)), 0)::BIGINT AS payload_chars
FROM (SELECT *, (row_number() OVER (ORDER BY event_id) - 1) // ((count(*) OVER () + 7) // 8) AS shard_id
      FROM game_events)
GROUP BY shard_id
"""
