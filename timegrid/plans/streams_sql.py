"""Batch DuckDB SQL queries that compute the expected final output of the streaming monitors."""

from timegrid.plans.shared_sql import (
    ERROR_CATEGORY_EXPR,
    GRID_CTE,
    IS_STORABLE,
    NOW,
    VOLUME,
    minutes,
)

STREAM_ERROR_INTAKE = f"""
SELECT {ERROR_CATEGORY_EXPR} AS error_category, date_trunc('hour', error_timestamp) AS error_hour, count(*) AS error_count,
       count(*) FILTER (resolved_timestamp IS NULL) AS unresolved_count, max(error_timestamp) AS last_occurrence
FROM collection_errors WHERE error_timestamp IS NOT NULL GROUP BY 1, 2
"""

STREAM_COLLECTOR_ERROR_STATE = """
WITH RECURSIVE outcomes AS (
    SELECT collector_name, occurred_at, message, kind = 'error' AS failed,
           row_number() OVER (PARTITION BY collector_name ORDER BY occurred_at, event_id) AS step
    FROM (SELECT DISTINCT * FROM collector_events WHERE kind IN ('error', 'success'))),
walk AS (
    SELECT 0::BIGINT AS step, collector_name, status, consecutive_errors, last_error_message, last_error_at
    FROM collector_state
    UNION ALL
    SELECT outcomes.step, walk.collector_name, if(failed AND consecutive_errors >= 5, 'error', status),
           if(failed, coalesce(consecutive_errors, 0) + 1, 0), if(failed, message, NULL), if(failed, occurred_at, NULL)
    FROM walk JOIN outcomes ON outcomes.collector_name = walk.collector_name AND outcomes.step = walk.step + 1)
SELECT * EXCLUDE (step) FROM walk QUALIFY step = max(step) OVER (PARTITION BY collector_name)
"""

# These counts are exact; the streaming query only approximates unique_items.
_EXACT_DELIVERIES_TEMPLATE = """
SELECT time_bucket(INTERVAL {width}, slot_ts) AS window_start, count(*) FILTER (NOT is_late) AS record_count,
       count(*) FILTER (is_late) AS late_records, count(DISTINCT item_id) FILTER (NOT is_late) AS unique_items
FROM (SELECT item_id, time_bucket(INTERVAL 5 MINUTE, ts) AS slot_ts,
             received_at > slot_ts + INTERVAL 20 MINUTE AS is_late
      FROM price_feed WHERE ts IS NOT NULL)
GROUP BY window_start
"""
EXACT_INTERVAL_COUNTS = _EXACT_DELIVERIES_TEMPLATE.format(width="5 MINUTE")
EXACT_DAILY_DELIVERIES = _EXACT_DELIVERIES_TEMPLATE.format(width="1 DAY")

STREAM_DELIVERY_SHORTFALLS = f"""
WITH {GRID_CTE}, counts AS ({EXACT_INTERVAL_COUNTS}),
judged AS (
    SELECT slot, median(record_count) AS usual
    FROM grid JOIN counts ON window_start BETWEEN slot - INTERVAL 7 DAY AND slot - INTERVAL 1 DAY
         AND epoch_us(window_start) % 86400000000 = epoch_us(slot) % 86400000000
    WHERE record_count > 0 AND slot + INTERVAL 20 MINUTE <= {NOW} GROUP BY slot HAVING count(*) >= 3),
short AS (
    SELECT slot, usual, coalesce(record_count, 0) AS punctual, coalesce(late_records, 0) AS late,
           slot - row_number() OVER (ORDER BY slot) * INTERVAL 5 MINUTE AS run
    FROM judged LEFT JOIN counts ON window_start = slot WHERE 2 * coalesce(record_count, 0) < usual)
SELECT min(slot) AS shortfall_start, max(slot) + INTERVAL 5 MINUTE AS shortfall_end, count(*) AS windows,
       count(*) FILTER (punctual = 0) AS empty_windows, sum(usual) AS usual_records,
       sum(punctual)::BIGINT AS record_count, sum(late)::BIGINT AS late_records,
       if(2 * sum(punctual + late) >= sum(usual), 'delayed', 'lost') AS outcome
FROM short GROUP BY run
"""

STREAM_SKIPPED_INTERVALS = f"""
WITH {GRID_CTE}
SELECT slot AS slot_ts, min(received_at) AS first_received_at, count(DISTINCT item_id) AS late_items
FROM grid LEFT JOIN (FROM price_feed WHERE {IS_STORABLE}) ON ts = slot
WHERE slot + INTERVAL 15 MINUTE < (SELECT max(received_at) FROM price_feed)
GROUP BY slot HAVING count(*) FILTER (received_at <= slot + INTERVAL 15 MINUTE) = 0
"""

STREAM_HOURLY_TREND = f"""
SELECT item_id, date_trunc('hour', ts) AS hour, count(*) AS intervals, avg(avg_high_price) AS avg_price,
       sum({VOLUME})::BIGINT AS volume
FROM (FROM price_feed WHERE {IS_STORABLE}
      QUALIFY row_number() OVER (PARTITION BY ts, item_id ORDER BY received_at, record_id) = 1)
GROUP BY ALL
"""

STREAM_ITEM_SILENCES = f"""
SELECT item_id, ts AS last_seen, lead(ts) OVER (PARTITION BY item_id ORDER BY ts) AS resumed_at,
       {minutes("ts", f"coalesce(resumed_at, {NOW})")} AS silent_minutes
FROM price_feed WHERE {IS_STORABLE} AND ts < {NOW}
QUALIFY silent_minutes > 60
"""
