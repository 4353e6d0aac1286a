"""DuckDB SQL for the collector state and backfill queries. Event logs are replayed one event at a time."""

from timegrid.plans.shared_sql import NOW, VALID_STATUSES, minutes, rounded_percent

_TARGET_TS = f"({NOW} - INTERVAL 6 MONTH)"
_METADATA = "(CASE WHEN json_valid(metadata) THEN metadata END)::JSON"
_PROCESSED_PERCENT = rounded_percent(
    "intervals_processed", "total_intervals_to_process"
)
_PROGRESS_PERCENT = f"if(total_intervals_to_process > 0, {_PROCESSED_PERCENT}, 0)"
_IS_LATEST_RUN = "row_number() OVER (PARTITION BY collector_name ORDER BY started_at DESC NULLS FIRST, run_id) = 1"
_REMAINING_MICROS = "epoch_us(position_ts) - epoch_us(target_timestamp)"

COLLECTOR_STATE_SAVE = f"""
WITH saves AS (
    FROM collector_events WHERE kind = 'save' AND position_ts IS NOT NULL AND status IN {VALID_STATUSES}
    QUALIFY row_number() OVER (PARTITION BY collector_name ORDER BY occurred_at DESC, event_id DESC) = 1)
FROM collector_state ANTI JOIN saves USING (collector_name)
UNION ALL
SELECT collector_name, position_ts, saves.status, coalesce(saves.metadata, '{{}}'), started_at, occurred_at,
       last_error_message, last_error_at, if(updated_at IS NULL, 0, consecutive_errors)
FROM saves LEFT JOIN collector_state USING (collector_name)
"""

COLLECTOR_STATE_GUARDED_UPDATE = f"""
WITH RECURSIVE updates AS (
    SELECT *, row_number() OVER (PARTITION BY collector_name ORDER BY occurred_at, event_id) AS step
    FROM (SELECT DISTINCT * FROM collector_events WHERE kind = 'update' AND status IN {VALID_STATUSES})),
initial AS (
    FROM collector_state
    UNION ALL BY NAME
    SELECT DISTINCT collector_name, '{{}}' AS metadata FROM updates ANTI JOIN collector_state USING (collector_name)),
walk AS (
    SELECT 0::BIGINT AS step, initial AS state FROM initial
    UNION ALL
    SELECT updates.step, if(state.status = 'error' AND status <> 'running', state, struct_pack(
        collector_name := collector_name, last_processed_timestamp := position_ts, status := status,
        metadata := coalesce(nullif(metadata, '{{}}'), state.metadata),
        started_at := coalesce(state.started_at, if(status = 'running', occurred_at, NULL)), updated_at := occurred_at,
        last_error_message := NULL, last_error_at := NULL, consecutive_errors := 0))
    FROM walk JOIN updates ON collector_name = state.collector_name AND updates.step = walk.step + 1)
SELECT state.* FROM walk QUALIFY step = max(step) OVER (PARTITION BY state.collector_name)
"""

RESUME_POSITIONS = f"""
SELECT collector_name, last_processed_timestamp AS state_ts, data_ts,
       abs({minutes("state_ts", "data_ts")}) AS drift_minutes,
       ['data', 'equal', 'state'][sign(epoch_us(state_ts) - epoch_us(data_ts)) + 2] AS ahead,
       abs({minutes("state_ts", "oldest")}) AS backfill_drift_minutes,
       least(state_ts, data_ts) - INTERVAL 5 MINUTE AS restart_ts
FROM collector_state, (SELECT max(ts) AS data_ts, min(ts) AS oldest FROM prices)
"""

COLLECTOR_STATUS = f"""
SELECT collector_name, status, last_processed_timestamp,
       {minutes("last_processed_timestamp", NOW)} AS minutes_since_last, consecutive_errors, updated_at,
       {minutes("updated_at", NOW)} AS minutes_since_update, {_METADATA} ->> '$.mode' AS mode
FROM collector_state
"""

BACKFILL_PLAN = f"""
SELECT slot_ts, row_number() OVER (ORDER BY slot_ts DESC) AS seq,
       NOT EXISTS (FROM interval_payloads WHERE mode = 'backfill' AND http_status = 200 AND requested_ts = slot_ts)
           AS to_fetch
FROM (SELECT unnest(range(min(ts), {_TARGET_TS}, -INTERVAL 5 MINUTE)) AS slot_ts
      FROM prices HAVING min(ts) > {_TARGET_TS} + INTERVAL 10 MINUTE)
"""

BACKFILL_PROGRESS_ETA = f"""
SELECT coalesce((epoch_us(max(slot_ts)) - epoch_us({_TARGET_TS})) // 300000000, 0) AS total_intervals,
       count(*) FILTER (NOT to_fetch) AS processed, greatest(total_intervals - processed, 0) AS remaining,
       if(total_intervals = 0, 0, 100 * processed / total_intervals) AS done_pct, remaining * 1.2e0 / 3600 AS eta_hours
FROM ({BACKFILL_PLAN})
"""

BACKFILL_RETENTION_CHECK = rf"""
SELECT collector_name,
       coalesce(if(json_type(document, '$.backfill_months') IN ('BIGINT', 'UBIGINT'),
                   try_cast(document ->> '$.backfill_months' AS INTEGER), NULL), 6) AS backfill_months,
       if(json_type(document, '$.drop_after') = 'VARCHAR',
          try_cast(regexp_extract(document ->> '$.drop_after', '(?i)([0-9]+)\s*month', 1) AS INTEGER), NULL)
           AS retention_months,
       CASE WHEN retention_months IS NULL THEN 'unknown' WHEN backfill_months > retention_months THEN 'mismatch'
            ELSE 'ok' END AS verdict,
       if(verdict = 'ok', 0, backfill_months - retention_months) AS months_purged,
       if(verdict = 'ok', 0,
          288 * date_diff('day', {NOW} - to_months(backfill_months), {NOW} - to_months(retention_months)))
           AS intervals_purged
FROM (SELECT collector_name, {_METADATA} AS document FROM collector_state)
WHERE (document ->> '$.type') = 'backfill'
"""

BACKFILL_RUN_TRACKING = f"""
WITH RECURSIVE reports AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY occurred_at, event_id) AS step
    FROM (SELECT DISTINCT * FROM collector_events WHERE run_id IS NOT NULL)),
stored AS (
    SELECT run_id, struct_pack(
        collector_name, target_timestamp, position_ts, status, intervals_processed,
        items_processed := items_processed::BIGINT, api_calls_made := api_calls_made::BIGINT, started_at, completed_at,
        updated_at, total_intervals_to_process) AS run
    FROM backfill_progress),
walk AS (
    SELECT 0::BIGINT AS step, run_id, run FROM stored FULL JOIN (SELECT DISTINCT run_id FROM reports) USING (run_id)
    UNION ALL
    SELECT reports.step, walk.run_id, CASE
        WHEN run IS NULL AND kind = 'run_start' AND target_ts IS NOT NULL THEN struct_pack(
            collector_name := collector_name, target_timestamp := target_ts, position_ts := occurred_at,
            status := 'running', intervals_processed := 0, items_processed := 0::BIGINT, api_calls_made := 0::BIGINT,
            started_at := occurred_at, completed_at := NULL::TIMESTAMPTZ, updated_at := occurred_at,
            total_intervals_to_process := NULL::INTEGER)
        WHEN run IS NOT NULL AND kind = 'run_progress' THEN struct_update(
            run, position_ts := position_ts, intervals_processed := intervals_processed,
            items_processed := run.items_processed + items_processed, api_calls_made := run.api_calls_made + api_calls,
            updated_at := occurred_at)
        WHEN run IS NOT NULL AND kind = 'run_complete' THEN struct_update(
            run, status := 'completed', completed_at := occurred_at, updated_at := occurred_at)
        ELSE run END
    FROM walk JOIN reports ON reports.run_id = walk.run_id AND reports.step = walk.step + 1)
SELECT * EXCLUDE (total_intervals_to_process), {_PROGRESS_PERCENT} AS progress_percentage
FROM (SELECT run_id, run.* FROM walk WHERE run IS NOT NULL QUALIFY step = max(step) OVER (PARTITION BY run_id))
"""

ACTIVE_BACKFILL_STATUS = f"""
SELECT collector_name, run_id, position_ts, target_timestamp, status, {_PROGRESS_PERCENT} AS pct_complete,
       intervals_processed, api_calls_made,
       {rounded_percent("intervals_processed::BIGINT * 300000000", _REMAINING_MICROS)} AS calculated_progress, updated_at
FROM backfill_progress WHERE status IN ('running', 'paused') QUALIFY {_IS_LATEST_RUN}
"""

UNFINISHED_BACKFILL_PROGRESS = f"""
SELECT collector_name, run_id, target_timestamp, position_ts, intervals_processed, items_processed, api_calls_made,
       started_at, {minutes("started_at", NOW)} / 60 AS hours_running,
       if(position_ts IS NULL, 0, {rounded_percent(_REMAINING_MICROS, f"epoch_us({NOW}) - epoch_us(target_timestamp)")})
           AS remaining_pct,
       if(position_ts IS NULL, NULL, 100 - remaining_pct) AS done_pct
FROM backfill_progress WHERE completed_at IS NULL QUALIFY {_IS_LATEST_RUN}
"""
