"""DuckDB SQL for the gap queries."""

from timegrid.plans.shared_sql import (
    GRID_CTE,
    IS_STORABLE,
    NOW,
    START,
    minutes,
    rounded_minutes,
    rounded_ratio,
)

_MISSING_SLOTS_CTES = f"""{GRID_CTE},
missing AS (
    SELECT item_id, slot FROM (SELECT DISTINCT item_id FROM prices WHERE ts BETWEEN {START} AND {NOW}), grid
    EXCEPT SELECT item_id, ts FROM prices)"""

ITEM_MISSING_SLOTS = f"""
WITH {_MISSING_SLOTS_CTES}
SELECT item_id, slot AS gap_start,
       coalesce(lead(slot) OVER (PARTITION BY item_id ORDER BY slot), slot + INTERVAL 5 MINUTE) AS gap_end,
       1::BIGINT AS missing_intervals
FROM missing
"""

ITEM_GAP_RANGES = f"""
WITH {_MISSING_SLOTS_CTES}
SELECT item_id, min(slot) AS gap_start, max(slot) + INTERVAL 5 MINUTE AS gap_end, count(*) AS missing_intervals
FROM (SELECT *, epoch(slot) / 300 - row_number() OVER (PARTITION BY item_id ORDER BY slot) AS island FROM missing)
GROUP BY item_id, island
"""

# Rows that gap_register_update inserts. Excludes gap_id, whose values are implementation-defined.
UNREGISTERED_GAPS = f"""
SELECT item_id, gap_start, gap_end, (missing_intervals * 5)::INTEGER AS duration_minutes,
       missing_intervals::INTEGER AS missing_intervals, {NOW} AS detected_at, 'open' AS status, 0 AS fill_attempts
FROM ({ITEM_GAP_RANGES}) found
WHERE NOT EXISTS (
    FROM data_gaps known
    WHERE coalesce(known.item_id, found.item_id) = found.item_id
      AND known.gap_start <= found.gap_start AND known.gap_end >= found.gap_end)
"""

GRID_GAPS = f"""
WITH {GRID_CTE}
SELECT slot AS time, 1 AS gap, 'Missing Data' AS status FROM grid WHERE slot NOT IN (SELECT ts FROM prices)
"""

BUCKET_SERIES = f"""
WITH {GRID_CTE}
SELECT slot AS time, nullif(count(ts), 0) AS records, (count(ts) = 0)::INTEGER AS gap_indicator
FROM grid LEFT JOIN (FROM prices WHERE ts <= {NOW}) ON time_bucket(INTERVAL 5 MINUTE, ts) = slot
GROUP BY slot
"""

RECENT_MISSING_SLOTS = f"""
WITH {GRID_CTE}
SELECT slot AS missing_timestamp, 'GAP' AS status,
       {minutes("lag(slot) OVER (ORDER BY slot)", "slot")} AS minutes_since_previous
FROM grid WHERE slot >= {NOW} - INTERVAL 1 HOUR AND slot < {NOW} AND slot NOT IN (SELECT ts FROM prices)
ORDER BY slot DESC LIMIT 50
"""

EMPTY_SLOTS_24H = f"""
WITH {GRID_CTE}
SELECT slot AS expected_time, count(ts) AS records_found
FROM grid LEFT JOIN prices ON ts = slot
WHERE slot >= {NOW} - INTERVAL 24 HOUR
GROUP BY slot HAVING count(ts) = 0
"""

RECENT_OUTAGES = f"""
SELECT ts AS outage_start, next_ts AS outage_end, {minutes("ts", "next_ts")} AS duration_minutes,
       {rounded_ratio("epoch_us(next_ts) - epoch_us(ts)", "300000000")}::BIGINT AS missing_intervals,
       missing_intervals - 1 AS missing_slots
FROM (SELECT ts, lead(ts) OVER (ORDER BY ts) AS next_ts FROM prices WHERE ts > {NOW} - INTERVAL 6 HOUR)
WHERE next_ts > ts + INTERVAL 10 MINUTE
ORDER BY ts DESC LIMIT 10
"""

RECENT_GAPS = f"""
SELECT gap_id, item_id, gap_start, gap_end, {rounded_minutes("gap_start", "gap_end")}::INTEGER AS duration_minutes,
       status, detected_at, fill_attempts
FROM data_gaps WHERE detected_at > {NOW} - INTERVAL 7 DAY
ORDER BY detected_at DESC, gap_id LIMIT 50
"""

GAP_REFILL = f"""
WITH open_gaps AS (FROM data_gaps WHERE status IN ('open', 'in_progress')),
slots AS (
    FROM (SELECT gap_id, item_id, gap_start,
                 unnest(range(time_bucket(INTERVAL 5 MINUTE, gap_start), gap_end, INTERVAL 5 MINUTE)) AS slot
          FROM open_gaps)
    WHERE slot >= gap_start),
records AS (FROM price_feed WHERE {IS_STORABLE}),
classified AS (
    SELECT gap_id, slot,
           if(item_id IS NULL, slot IN (SELECT ts FROM prices),
              EXISTS (FROM prices WHERE ts = slot AND prices.item_id = slots.item_id)) AS is_stored,
           if(item_id IS NULL, slot IN (SELECT ts FROM records),
              EXISTS (FROM records WHERE ts = slot AND records.item_id = slots.item_id)) AS is_delivered
    FROM slots)
SELECT gap_id, item_id, count(slot) AS expected_intervals, count(*) FILTER (NOT is_stored) AS missing_before,
       count(*) FILTER (NOT is_stored AND NOT is_delivered) AS missing_after,
       if(missing_after = 0, 'filled', 'unfillable') AS status, if(missing_after = 0, {NOW}, NULL) AS filled_at,
       if(missing_after = 0, 'gap_refill', NULL) AS filled_by, coalesce(fill_attempts, 0) + 1 AS fill_attempts
FROM open_gaps LEFT JOIN classified USING (gap_id)
GROUP BY gap_id, item_id, open_gaps.fill_attempts
"""
