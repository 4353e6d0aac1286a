"""DuckDB SQL for the error queries."""

from timegrid.plans.shared_sql import ERROR_CATEGORY_EXPR, NOW

ERROR_TRACKING_UPGRADE = f"""
SELECT error_id, collector_name, error_timestamp, {ERROR_CATEGORY_EXPR} AS error_category, retry_count,
       coalesce(resolved_timestamp,
                if(error_timestamp < {NOW} - INTERVAL 24 HOUR AND retry_count >= 3, {NOW}, NULL)) AS resolved_timestamp
FROM collection_errors
"""

ERROR_SUMMARY = """
SELECT collector_name, error_category, date_trunc('hour', error_timestamp) AS error_hour, count(*) AS error_count,
       min(error_timestamp) AS first_occurrence, max(error_timestamp) AS last_occurrence,
       list_sort(list(DISTINCT left(error_message, 100)), 'ASC', 'NULLS LAST') AS sample_messages
FROM collection_errors WHERE resolved_timestamp IS NULL GROUP BY ALL
"""

ERROR_STREAKS = """
WITH numbered AS (
    SELECT *, count(*) FILTER (kind = 'success') OVER (
        PARTITION BY collector_name ORDER BY occurred_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS streak
    FROM (SELECT DISTINCT * FROM collector_events WHERE kind IN ('error', 'success')))
SELECT collector_name, first(event_id ORDER BY occurred_at, event_id) AS first_event_id,
       min(occurred_at) AS streak_start, max(occurred_at) FILTER (kind = 'error') AS streak_end,
       count(*) FILTER (kind = 'error') AS consecutive_errors, consecutive_errors >= 5 AS shuts_down,
       consecutive_errors >= 6 AS is_error_state, max(occurred_at) FILTER (kind = 'success') AS recovered_at
FROM numbered GROUP BY collector_name, streak HAVING consecutive_errors > 0
"""

OUTAGE_ERROR_CAUSES = f"""
WITH outages AS (
    SELECT ts AS outage_start, lead(ts) OVER (ORDER BY ts) AS outage_end FROM prices
    QUALIFY outage_end > outage_start + INTERVAL 10 MINUTE),
logged AS (
    SELECT *, count(error_id) OVER (PARTITION BY outage_start, category) AS in_category
    FROM outages LEFT JOIN (SELECT *, {ERROR_CATEGORY_EXPR} AS category FROM collection_errors)
        ON error_timestamp >= outage_start AND error_timestamp < outage_end)
SELECT outage_start, outage_end, count(error_id) AS error_count, count(DISTINCT collector_name) AS collectors,
       first(category ORDER BY in_category DESC, category) AS main_category, max(in_category) AS main_count
FROM logged GROUP BY ALL
"""
