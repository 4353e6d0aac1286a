"""DuckDB reference queries for the monitoring reports."""

from timegrid.plans.shared_sql import (
    NOW,
    START,
    VOLUME,
    freshness_tier,
    minutes,
    rounded_percent,
)

_BUCKET = "time_bucket(INTERVAL 5 MINUTE, ts)"
_IN_LAST_HOUR = f"ts > {NOW} - INTERVAL 1 HOUR"

COMPLETENESS_LAST_HOUR = f"""
SELECT 13::BIGINT AS total_expected, count(DISTINCT ts) AS total_actual,
       {rounded_percent("total_actual", "13")} AS completeness_percentage,
       CASE WHEN total_actual = 13 THEN 'COMPLETE' WHEN total_actual >= 13 * 0.95 THEN 'NEAR_COMPLETE'
            WHEN total_actual >= 13 * 0.8 THEN 'PARTIAL' ELSE 'CRITICAL' END AS status
FROM prices WHERE {_IN_LAST_HOUR}
"""

HOURLY_COMPLETENESS = f"""
SELECT hour, count(DISTINCT ts) FILTER (ts = {_BUCKET}) AS total_actual,
       {rounded_percent("total_actual", "12")} AS completeness_percentage,
       CASE WHEN total_actual = 12 THEN 'COMPLETE' WHEN total_actual >= 10 THEN 'PARTIAL' ELSE 'CRITICAL' END AS status,
       count(*) FILTER (ts <> {_BUCKET}) AS off_grid_rows
FROM range({START}, {NOW}, INTERVAL 1 HOUR) hours(hour) LEFT JOIN prices ON date_trunc('hour', ts) = hour
GROUP BY hour
"""

PRESENCE_HEATMAP = f"""
SELECT {_BUCKET} AS time_interval, count(*) AS record_count, count(DISTINCT item_id) AS unique_items
FROM prices WHERE ts > {NOW} - INTERVAL 6 HOUR GROUP BY ALL
"""

INTERVAL_RECORDS = f"""
SELECT {_BUCKET} AS interval_time, count(*) AS total_records, count(DISTINCT item_id) AS unique_items,
       count(avg_high_price) AS with_high_price, count(avg_low_price) AS with_low_price
FROM prices WHERE {_IN_LAST_HOUR} GROUP BY ALL
ORDER BY interval_time DESC LIMIT 12
"""

INTERVAL_VOLUME_STATS = f"""
SELECT {_BUCKET} AS interval_time, sum(high_price_volume)::BIGINT AS total_high_volume,
       sum(low_price_volume)::BIGINT AS total_low_volume, sum({VOLUME})::BIGINT AS combined_volume,
       avg(high_price_volume) AS avg_high_volume, avg(low_price_volume) AS avg_low_volume
FROM prices WHERE {_IN_LAST_HOUR} GROUP BY ALL
ORDER BY interval_time DESC LIMIT 12
"""

STALE_ITEMS = f"""
SELECT item_id, max(ts) AS last_seen, {minutes("last_seen", NOW)} AS minutes_ago
FROM prices GROUP BY item_id
HAVING last_seen > {NOW} - INTERVAL 24 HOUR AND last_seen < {NOW} - INTERVAL 1 HOUR
ORDER BY last_seen DESC, item_id LIMIT 20
"""

TRADEABLE_ITEMS_MISSING = f"""
SELECT item_id, name, tradeable FROM item_catalog
WHERE tradeable AND item_id NOT IN (SELECT item_id FROM prices WHERE {_IN_LAST_HOUR})
"""

ITEM_COMPLETENESS = f"""
SELECT name, item_id, count(*) AS record_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM prices JOIN item_catalog USING (item_id)
WHERE ts > {NOW} - INTERVAL 7 DAY GROUP BY ALL
ORDER BY record_count DESC, item_id LIMIT 30
"""

ITEM_TIME_RANGES = """
SELECT item_id, count(*) AS record_count, min(ts) AS first_seen, max(ts) AS last_seen FROM prices GROUP BY item_id
"""

STORE_TOTALS = f"""
SELECT count(*) AS total_records, count(DISTINCT item_id) AS unique_items, min(ts) AS oldest_record,
       max(ts) AS newest_record, {minutes("min(ts)", "max(ts)")} / 60 AS data_span_hours,
       count(*) FILTER ({_IN_LAST_HOUR}) AS records_last_hour, {minutes("max(ts)", NOW)} AS minutes_lag,
       {freshness_tier("minutes_lag")} AS status
FROM prices
"""

DATA_FRESHNESS = f"""
SELECT max(ts) AS latest_timestamp, {NOW} AS check_time, {minutes("max(ts)", NOW)} AS minutes_lag,
       {freshness_tier("minutes_lag")} AS status
FROM prices
"""

RECENT_ACTIVITY = f"""
SELECT max(ts) AS latest_timestamp, count(*) FILTER (ts > {NOW} - INTERVAL 5 MINUTE) AS records_last_5min,
       count(*) FILTER (ts > {NOW} - INTERVAL 10 MINUTE) AS records_last_10min, count(*) AS records_last_hour,
       if(records_last_10min > 0, 'YES - Data flowing', 'NO - No recent data') AS data_status
FROM prices WHERE {_IN_LAST_HOUR}
"""

INSERT_RATE = f"""
SELECT avg(written) AS avg_records_per_minute, max(written) AS peak_records_per_minute,
       min(written) AS min_records_per_minute, count(*) AS minutes_sampled
FROM (SELECT count(*) AS written FROM prices WHERE inserted_at > {NOW} - INTERVAL 10 MINUTE
      GROUP BY date_trunc('minute', inserted_at))
"""

NEWEST_ROWS = "SELECT * FROM prices ORDER BY ts DESC, item_id LIMIT 5"

MONITORING_CYCLE = f"""
SELECT check_time, max(ts) AS latest_timestamp, {minutes("max(ts)", "check_time")} AS minutes_lag,
       {freshness_tier("minutes_lag")} AS status,
       coalesce(sum(written) FILTER ({minutes("ts", "check_time")} < 5), 0)::BIGINT AS records_last_5min,
       coalesce(sum(written) FILTER ({minutes("ts", "check_time")} < 60), 0)::BIGINT AS records_last_hour,
       if(minutes_lag < 10, 'YES - Data flowing', 'NO - No recent data') AS data_status
FROM range({START} + INTERVAL 2 MINUTE, {NOW}, INTERVAL 5 MINUTE) checks(check_time)
LEFT JOIN (SELECT ts, inserted_at, count(*) AS written FROM prices GROUP BY ALL) ON inserted_at <= check_time
GROUP BY check_time
"""

DASHBOARD_MARKET_PANEL = f"""
SELECT date_trunc('hour', ts) AS time, count(*) AS records, sum({VOLUME})::BIGINT AS volume,
       avg(avg_high_price - avg_low_price) AS avg_spread
FROM prices WHERE ts BETWEEN {START} AND {NOW} GROUP BY ALL
"""

# Exact distinct counts to compare with the sketch estimates.
EXACT_ACTIVE_ITEMS = """
SELECT 'hour' AS grain, date_trunc('hour', ts) AS period_start, count(*) AS record_count,
       count(DISTINCT item_id) AS unique_items
FROM prices GROUP BY ALL
UNION ALL SELECT 'day', date_trunc('day', ts), count(*), count(DISTINCT item_id) FROM prices GROUP BY ALL
UNION ALL SELECT 'all', date_trunc('day', min(ts)), count(*), count(DISTINCT item_id) FROM prices HAVING count(*) > 0
"""
