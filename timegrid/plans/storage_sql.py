"""DuckDB reference queries for store merges, integrity checks and maintenance."""

from timegrid.plans.shared_sql import (
    IS_STORABLE,
    NOW,
    PRICE_VALUES,
    VALID_STATUSES,
    VOLUME,
    rounded_minutes,
)

_RECORDS_CTE = f"records AS (SELECT DISTINCT * FROM price_feed WHERE {IS_STORABLE})"
_NEW_RECORDS_CTES = f"""{_RECORDS_CTE},
new_records AS (
    FROM records ANTI JOIN prices USING (ts, item_id)
    QUALIFY row_number() OVER (PARTITION BY ts, item_id ORDER BY received_at, record_id) = 1)"""


def _constraint_check_sql(rule_name: str, from_clause: str, condition: str) -> str:
    violations_expr = f"count(*) FILTER (({condition}) IS NOT TRUE)"
    return f"SELECT '{rule_name}' AS rule, count(*) AS checked, {violations_expr} AS violations FROM {from_clause}"


def _key_integrity_sql(table: str, *key_columns: str) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return f"""
SELECT '{table}' AS table_name, total_rows, null_key_rows, repeated_keys, surplus_rows, orphan_rows, orphan_items
FROM (SELECT count(*) AS total_rows, count(*) FILTER (NOT ({key_not_null})) AS null_key_rows FROM {table}),
     (SELECT count(*) AS repeated_keys, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
      FROM (SELECT count(*) AS copies FROM {table} WHERE {key_not_null} GROUP BY {", ".join(key_columns)}) WHERE copies > 1),
     (SELECT count(item_id) AS orphan_rows, count(DISTINCT item_id) AS orphan_items
      FROM {table} ANTI JOIN item_catalog USING (item_id))"""


PRICE_INSERT_IGNORE = f"""
WITH {_NEW_RECORDS_CTES}
FROM prices UNION ALL SELECT ts, item_id, {PRICE_VALUES}, received_at FROM new_records
"""

LATEST_PRICE_UPSERT = f"""
WITH {_RECORDS_CTE},
quotes AS (
    SELECT item_id, ts, avg_high_price, avg_low_price, received_at AS updated_at
    FROM records SEMI JOIN item_catalog USING (item_id)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY received_at DESC, record_id DESC) = 1)
FROM quotes UNION ALL FROM latest_prices ANTI JOIN quotes USING (item_id)
"""

LATEST_PRICE_REPAIR = f"""
SELECT item_id, ts, avg_high_price, avg_low_price, coalesce(updated_at, {NOW}) AS updated_at,
       CASE WHEN inserted_at IS NULL THEN 'kept'
            WHEN item_id IN (SELECT item_id FROM latest_prices) THEN 'advanced' ELSE 'added' END AS action
FROM (FROM latest_prices UNION ALL BY NAME FROM prices) SEMI JOIN item_catalog USING (item_id)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts DESC, inserted_at NULLS FIRST) = 1
"""

BATCH_METRICS = f"""
WITH {_NEW_RECORDS_CTES}
SELECT batch_id, min(received_at) AS received_at, count(*) AS items_processed,
       count(*) FILTER (is_new) AS records_inserted, count(*) FILTER (NOT is_new) AS records_skipped,
       count(*) FILTER (avg_high_price IS NULL OR avg_low_price IS NULL) AS items_with_null_prices,
       count(*) FILTER (coalesce(high_price_volume, 0) = 0 AND coalesce(low_price_volume, 0) = 0)
           AS items_with_zero_volume,
       {rounded_minutes("max(ts)", "min(received_at)")}::BIGINT AS timestamp_lag_minutes
FROM (SELECT DISTINCT *, record_id IN (SELECT record_id FROM new_records) AS is_new FROM price_feed)
GROUP BY batch_id
"""

IGNORED_CORRECTIONS = f"""
WITH {_NEW_RECORDS_CTES},
kept AS (
    SELECT ts, item_id, 'store' AS kept_from, [{PRICE_VALUES}] AS kept_values FROM prices
    UNION ALL SELECT ts, item_id, 'feed', [{PRICE_VALUES}] FROM new_records)
SELECT ts, item_id, kept_from, count(*) OVER (PARTITION BY ts, item_id) AS corrections,
       kept_values[1] AS kept_high_price, kept_values[2] AS kept_low_price, record_id AS last_record_id,
       avg_high_price AS last_high_price, avg_low_price AS last_low_price
FROM records JOIN kept USING (ts, item_id)
WHERE [{PRICE_VALUES}] IS DISTINCT FROM kept_values
QUALIFY row_number() OVER (PARTITION BY ts, item_id ORDER BY received_at DESC, record_id DESC) = 1
"""

CONSTRAINT_VIOLATIONS = "\nUNION ALL ".join(
    [
        _constraint_check_sql("feed_ts", "price_feed", "ts IS NOT NULL"),
        _constraint_check_sql("feed_item", "price_feed", "item_id IS NOT NULL"),
        _constraint_check_sql(
            "event_status",
            "collector_events WHERE kind IN ('save', 'update')",
            f"status IN {VALID_STATUSES}",
        ),
        _constraint_check_sql(
            "state_status", "collector_state", f"status IN {VALID_STATUSES}"
        ),
        _constraint_check_sql(
            "run_status",
            "backfill_progress",
            "status IN ('pending', 'running', 'completed', 'paused', 'error')",
        ),
        _constraint_check_sql(
            "run_direction", "backfill_progress", "direction IN ('backward', 'forward')"
        ),
        _constraint_check_sql(
            "gap_status",
            "data_gaps",
            "status IN ('open', 'in_progress', 'filled', 'unfillable')",
        ),
        _constraint_check_sql("gap_range", "data_gaps", "gap_end > gap_start"),
    ]
)

KEY_INTEGRITY = "\nUNION ALL".join(
    [
        _key_integrity_sql("price_feed", "ts", "item_id"),
        _key_integrity_sql("prices", "ts", "item_id"),
        _key_integrity_sql("latest_prices", "item_id"),
        _key_integrity_sql("data_gaps", "item_id", "gap_start"),
    ]
)

PRICE_RETENTION = """
SELECT day, rows_before, if(dropped, 0, rows_before) AS rows_after, dropped
FROM (SELECT ts::DATE AS day, count(*) AS rows_before,
             day + INTERVAL 1 DAY <= TIMESTAMP '2024-07-24 12:00:00' - INTERVAL 6 MONTH AS dropped
      FROM prices GROUP BY day)
"""

DAY_PARTITION_PROFILE = f"""
SELECT ts::DATE AS day, count(*) AS record_count, count(DISTINCT item_id) AS unique_items,
       count(DISTINCT ts) AS unique_times, min(ts) AS first_ts, max(ts) AS last_ts,
       day + INTERVAL 1 DAY <= {NOW} - INTERVAL 7 DAY AS compacted
FROM prices GROUP BY day
"""

STORE_BACKUP_RESTORE = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS original_rows, count(*) AS restored_rows, true AS identical
    FROM {table}"""
    for table in ("item_catalog", "latest_prices", "prices")
)

PRICE_CHANGE_24H_MIGRATION = f"""
SELECT ts, prices.item_id, avg_high_price - avg_low_price AS spread, {VOLUME} AS total_volume,
       avg_high_price - earlier_price AS price_change_24h
FROM prices ASOF LEFT JOIN (
    SELECT item_id, ts + INTERVAL 24 HOUR AS usable_from, avg_high_price AS earlier_price
    FROM prices WHERE avg_high_price IS NOT NULL) earlier
ON earlier.item_id = prices.item_id AND ts >= usable_from
"""
