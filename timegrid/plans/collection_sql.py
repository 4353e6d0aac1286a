"""DuckDB reference SQL for the expected store contents after the collectors run."""

from timegrid.plans import fleet_sql
from timegrid.plans.documents_sql import (
    CATALOG_PARSING,
    INTERVAL_PARSING,
    INTERVAL_PAYLOAD_OUTCOMES,
    LATEST_PARSING,
)
from timegrid.plans.shared_sql import (
    NOW,
    PRICE_VALUES,
    VOLUME,
    minutes,
    rounded_minutes,
)
from timegrid.schemas import ITEM_ATTRIBUTES

_ATTRIBUTES = ", ".join(ITEM_ATTRIBUTES)
_HISTORY_COLUMNS = f"ts, item_id, {PRICE_VALUES}, fetched_at AS inserted_at"

_LIVE_RECORDS = f"""
live_records AS (
    SELECT *, date_trunc('second', CASE WHEN form = 'missing' THEN fetched_at
                                        WHEN abs({minutes("requested_ts", "strict_ts")}) > 5 THEN requested_ts
                                        ELSE strict_ts END) AS ts
    FROM interval_records WHERE mode = 'live' AND form NOT IN ('naive', 'invalid'))"""

_REFRESHED_CATALOG = f"""
named_entries AS (
    SELECT *, min(fetched_at) OVER by_document AS first_fetched_at,
           rank() OVER by_document = 1 AND item_id NOT IN (SELECT item_id FROM item_catalog) AS is_new
    FROM catalog_entries WHERE item_id IS NOT NULL AND name IS NOT NULL
    WINDOW by_document AS (PARTITION BY item_id ORDER BY fetched_at, payload_id)),
refreshed_catalog AS (
    SELECT item_id, {_ATTRIBUTES}, coalesce(created_at, first_fetched_at) AS created_at, fetched_at AS updated_at
    FROM named_entries LEFT JOIN (SELECT item_id, created_at FROM item_catalog) USING (item_id)
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY fetched_at DESC, payload_id DESC, if(is_new, 1, -1) * position::BIGINT) = 1
    UNION ALL FROM item_catalog ANTI JOIN named_entries USING (item_id))"""


def _first_new_records_sql(records: str, history_table: str) -> str:
    return f"""(FROM {records} ANTI JOIN {history_table} USING (ts, item_id)
          QUALIFY row_number() OVER (PARTITION BY ts, item_id ORDER BY fetched_at, payload_id) = 1)"""


def _target_ts_sql(months: int) -> str:
    return f"({NOW} - INTERVAL {months} MONTH)"


def _backfill_rows_sql(history_table: str, months: int) -> str:
    planned_records_sql = f"""(
        SELECT *, requested_ts AS ts FROM interval_records, (SELECT min(ts) AS oldest FROM {history_table})
        WHERE mode = 'backfill' AND oldest > {_target_ts_sql(months)} + INTERVAL 10 MINUTE
          AND requested_ts > {_target_ts_sql(months)} AND requested_ts <= oldest
          AND (epoch_us(oldest) - epoch_us(requested_ts)) % 300000000 = 0)"""
    return f"SELECT {_HISTORY_COLUMNS} FROM {_first_new_records_sql(planned_records_sql, history_table)}"


def _snapshot_refresh_ctes(catalog_table: str) -> str:
    return f"""
quotes AS (
    SELECT item_id, ts, avg_high_price, avg_low_price, fetched_at AS updated_at
    FROM (SELECT *, 1 AS turn FROM live_records UNION ALL BY NAME SELECT *, 2 AS turn FROM latest_records)
    SEMI JOIN {catalog_table} USING (item_id)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, turn DESC, payload_id DESC) = 1),
refreshed_snapshot AS (FROM quotes UNION ALL FROM latest_prices ANTI JOIN quotes USING (item_id))"""


def _run_report_sql(
    run_number: int, months: int, before_table: str, after_table: str
) -> str:
    return f"""
SELECT {run_number} AS run, {months} AS months, {_target_ts_sql(months)} AS target_ts, min(ts) AS start_ts,
       CASE WHEN start_ts IS NULL THEN 'no_data' WHEN start_ts <= target_ts + INTERVAL 10 MINUTE THEN 'already_complete'
            ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', (epoch_us(start_ts) - epoch_us(target_ts)) // 300000000, 0) AS total_intervals,
       (SELECT count(*) FROM {after_table}) - count(*) AS rows_added, (SELECT count(*) FROM {after_table}) AS rows_after
FROM {before_table}"""


def _table_report_sql(before_table: str, after_table: str, time_col: str) -> str:
    return f"""
SELECT '{before_table}' AS table_name, (SELECT count(*) FROM {before_table}) AS rows_before, count(*) AS rows_after,
       count(DISTINCT item_id) AS unique_items, min({time_col}) AS oldest, max({time_col}) AS newest
FROM {after_table}"""


_HISTORY_AFTER_LIVE_INGEST = f"FROM prices UNION ALL SELECT {_HISTORY_COLUMNS} FROM {_first_new_records_sql('live_records', 'prices')}"

LIVE_PRICE_INGEST = (
    f"WITH {INTERVAL_PARSING}, {_LIVE_RECORDS} {_HISTORY_AFTER_LIVE_INGEST}"
)

LIVE_SNAPSHOT_REFRESH = f"""
WITH {INTERVAL_PARSING}, {_LIVE_RECORDS}, {LATEST_PARSING}, {_snapshot_refresh_ctes("item_catalog")}
FROM refreshed_snapshot
"""

LIVE_INGEST_RESTART = f"""
WITH {INTERVAL_PARSING}, {_LIVE_RECORDS},
restarts AS (
    SELECT collector_name,
           least(last_processed_timestamp, (SELECT max(ts) FROM prices)) - INTERVAL 5 MINUTE AS restart_ts
    FROM (SELECT DISTINCT collector_name FROM interval_payloads WHERE mode = 'live')
    LEFT JOIN collector_state USING (collector_name)),
replayed AS (
    FROM interval_documents JOIN restarts USING (collector_name)
    WHERE mode = 'live' AND requested_ts IS NOT NULL AND (restart_ts IS NULL OR requested_ts > restart_ts)),
replayed_records AS (FROM live_records SEMI JOIN replayed USING (payload_id)),
added AS {_first_new_records_sql("replayed_records", "prices")},
tallied AS (
    SELECT collector_name, restart_ts,
           (SELECT count(*) FROM replayed WHERE collector_name = restarts.collector_name) AS documents,
           (SELECT count(*) FROM added WHERE collector_name = restarts.collector_name) AS inserted,
           (SELECT count(*) FROM replayed_records WHERE collector_name = restarts.collector_name) AS records,
           (SELECT max(requested_ts) FROM replayed_records WHERE collector_name = restarts.collector_name) AS reached
    FROM restarts)
SELECT collector_name, restart_ts, documents, inserted, records - inserted AS skipped,
       coalesce(reached, restart_ts) AS position_ts
FROM tallied
"""

HISTORICAL_BACKFILL = f"WITH {INTERVAL_PARSING} {_backfill_rows_sql('prices', 6)}"

BACKFILL_LATE_RESPONSES = (
    f"FROM ({HISTORICAL_BACKFILL}) WHERE inserted_at > {NOW} - INTERVAL 5 DAY"
)

BACKFILL_RETRY_OUTCOMES = f"""
WITH planned_attempts AS (
    SELECT DISTINCT payload_id, collector_name, requested_ts, fetched_at, outcome NOT IN ('ok', 'empty') AS failed,
           outcome
    FROM interval_payloads JOIN ({INTERVAL_PAYLOAD_OUTCOMES}) USING (payload_id, mode)
    WHERE mode = 'backfill' AND requested_ts IN (SELECT slot_ts FROM ({fleet_sql.BACKFILL_PLAN}))),
requests AS (
    SELECT collector_name, requested_ts, count(*) AS attempts, count(*) FILTER (failed) AS failures,
           max(fetched_at) AS last_fetched_at,
           last(outcome ORDER BY fetched_at, payload_id) FILTER (failed) AS last_fault
    FROM planned_attempts GROUP BY ALL)
SELECT *, CASE WHEN failures = attempts AND attempts < 8
               THEN last_fetched_at + to_minutes(least(pow(2, attempts - 1), 60)::INTEGER) END AS retry_at,
       CASE WHEN failures < attempts THEN 'answered' WHEN retry_at IS NULL THEN 'given_up'
            WHEN retry_at <= {NOW} THEN 'due' ELSE 'waiting' END AS state
FROM requests WHERE failures > 0
"""

BACKFILL_EXTENSION_RESTART = f"""
WITH {INTERVAL_PARSING},
after_first AS (FROM prices UNION ALL {_backfill_rows_sql("prices", 3)}),
after_second AS (FROM after_first UNION ALL {_backfill_rows_sql("after_first", 6)}),
after_third AS (FROM after_second UNION ALL {_backfill_rows_sql("after_second", 6)})
{_run_report_sql(1, 3, "prices", "after_first")}
UNION ALL {_run_report_sql(2, 6, "after_first", "after_second")}
UNION ALL {_run_report_sql(3, 6, "after_second", "after_third")}
"""

CATALOG_REFRESH = f"WITH {CATALOG_PARSING}, {_REFRESHED_CATALOG} FROM refreshed_catalog"

STORE_BOOTSTRAP = f"""
WITH seeds(collector_name, metadata) AS (VALUES
    ('realtime_collector', '{{"type":"realtime","mode":"normal"}}'),
    ('backfill_collector', '{{"type":"backfill","direction":"backward"}}'),
    ('metadata_collector', '{{"type":"metadata","update_interval_hours":24}}'),
    ('database_init', NULL)),
seeded AS (
    FROM collector_state
    UNION ALL BY NAME
    SELECT *, if(collector_name = 'database_init', {NOW}, NULL) AS last_processed_timestamp, 'stopped' AS status,
           0 AS consecutive_errors, {NOW} AS updated_at
    FROM seeds ANTI JOIN collector_state USING (collector_name))
FROM seeded WHERE collector_name <> 'database_init'
UNION ALL
SELECT * REPLACE (
    {NOW} AS updated_at,
    '{{"init_version":"1.0","init_timestamp":"2024-01-31T00:00:00+00:00","timezone":"UTC","init_completed":true}}'
        AS metadata)
FROM seeded WHERE collector_name = 'database_init'
"""

COLLECTOR_ENTRY_POINT = f"""
WITH {CATALOG_PARSING}, {_REFRESHED_CATALOG}, {INTERVAL_PARSING}, {_LIVE_RECORDS}, {LATEST_PARSING},
{_snapshot_refresh_ctes("refreshed_catalog")},
after_live AS ({_HISTORY_AFTER_LIVE_INGEST}),
after_backfill AS (FROM after_live UNION ALL {_backfill_rows_sql("after_live", 6)})
{_table_report_sql("item_catalog", "refreshed_catalog", "updated_at")}
UNION ALL {_table_report_sql("latest_prices", "refreshed_snapshot", "ts")}
UNION ALL {_table_report_sql("prices", "after_backfill", "ts")}
"""

_PAUSE_TS = "TIMESTAMPTZ '2023-11-01 00:00:00+00'"

BACKFILL_STOP_RESUME = f"""
WITH {INTERVAL_PARSING},
planned_days AS (
    SELECT slot_ts::DATE AS day, count(*) AS planned, min(slot_ts) AS position_ts,
           count(*) FILTER (NOT to_fetch) AS processed
    FROM ({fleet_sql.BACKFILL_PLAN}) GROUP BY ALL),
stored_days AS (
    SELECT ts::DATE AS day, count(*) FILTER (is_there_at_stop) AS rows_at_stop, count(*) AS rows_at_end
    FROM (SELECT ts, true AS is_there_at_stop FROM prices
          UNION ALL SELECT ts, ts >= {_PAUSE_TS} FROM ({_backfill_rows_sql("prices", 6)}))
    GROUP BY ALL)
SELECT day, if(position_ts >= {_PAUSE_TS}, 1, 2) AS run, planned, position_ts, processed,
       100 * sum(processed) OVER (ORDER BY day DESC)
           / (SELECT total_intervals FROM ({fleet_sql.BACKFILL_PROGRESS_ETA})) AS done_pct,
       coalesce(rows_at_stop, 0) AS rows_at_stop, coalesce(rows_at_end, 0) AS rows_at_end
FROM planned_days LEFT JOIN stored_days USING (day)
"""

_STEP_MICROS = 60 * 86_400_000_000

BACKFILL_CLEAN_SHUTDOWN = f"""
WITH {INTERVAL_PARSING},
added AS ({_backfill_rows_sql("prices", 6)}),
planned AS (SELECT slot_ts, epoch_us(slot_ts) - epoch_us({_target_ts_sql(6)}) AS distance FROM ({fleet_sql.BACKFILL_PLAN})),
first_step AS (
    SELECT min(slot_ts) AS position_at_stop
    FROM planned, (SELECT max(distance) AS span, least(span, {_STEP_MICROS}) AS step FROM planned)
    WHERE distance // step = span // step HAVING count(*) > 0)
SELECT position_at_stop, (SELECT count(*) FROM added WHERE ts >= position_at_stop) AS rows_at_stop,
       'paused' AS run_status_at_stop, 'stopped' AS collector_status_at_stop,
       (SELECT count(*) FROM added) AS rows_at_end, 'completed' AS run_status_at_end,
       'stopped' AS collector_status_at_end
FROM first_step
"""

_IS_MISSING_PRICE = "avg_high_price IS NULL OR avg_low_price IS NULL"
_HAS_NO_VOLUME = (
    "coalesce(high_price_volume, 0) = 0 AND coalesce(low_price_volume, 0) = 0"
)

BACKFILL_STEP_METRICS = f"""
WITH {INTERVAL_PARSING},
planned AS (
    SELECT slot_ts AS requested_ts, (epoch_us(slot_ts) - epoch_us({_target_ts_sql(6)})) // (30 * 86400000000) AS stretch
    FROM ({fleet_sql.BACKFILL_PLAN})),
steps AS (SELECT requested_ts, max(stretch) OVER () - stretch + 1 AS step FROM planned),
answers AS (
    SELECT step, count(*) AS responses, avg(response_ms) AS mean_response_ms,
           count(*) FILTER ((http_status = 200 AND is_well_formed) IS NOT TRUE) AS unusable_responses
    FROM interval_documents JOIN steps USING (requested_ts)
    JOIN (SELECT payload_id, response_ms FROM interval_payloads) USING (payload_id)
    WHERE mode = 'backfill' GROUP BY step),
records AS (
    SELECT step, count(*) AS processed, count(*) FILTER ({_IS_MISSING_PRICE}) AS without_price,
           count(*) FILTER ({_HAS_NO_VOLUME}) AS without_volume, max(requested_ts) AS newest_ts
    FROM interval_records JOIN steps USING (requested_ts)
    JOIN (SELECT payload_id FROM interval_payloads) USING (payload_id)
    WHERE mode = 'backfill' GROUP BY step),
added AS (
    SELECT step, count(*) AS inserted FROM ({_backfill_rows_sql("prices", 6)}) JOIN steps ON ts = requested_ts GROUP BY step)
SELECT step, responses, unusable_responses, mean_response_ms, coalesce(processed, 0) AS items_processed,
       coalesce(inserted, 0) AS records_inserted, 0::BIGINT AS records_updated,
       items_processed - records_inserted AS records_skipped, coalesce(without_price, 0) AS items_with_null_prices,
       coalesce(without_volume, 0) AS items_with_zero_volume, newest_ts,
       {rounded_minutes("newest_ts", NOW)}::BIGINT AS timestamp_lag_minutes
FROM answers LEFT JOIN records USING (step) LEFT JOIN added USING (step)
"""


def _write_metrics_sql(
    collector: str,
    operation: str,
    responses: str,
    usable: str,
    records: str,
    inserted: str,
    updated: str,
    flaws: str,
) -> str:
    """Build the write metrics query for one operation. ``responses`` and ``records`` include duplicate deliveries."""
    return f"""
SELECT '{collector}_collector' AS collector_name, '{operation}' AS operation,
       (SELECT count(*) FROM {responses}) AS responses,
       (SELECT count(*) FROM {responses} ANTI JOIN {usable} USING (payload_id)) AS unusable_responses,
       count(*) AS items_processed, (SELECT count(*) FROM {inserted}) AS records_inserted,
       (SELECT count(*) FROM {updated}) AS records_updated, {flaws}
FROM {records}"""


_WRITE_METRICS_QUERIES = (
    _write_metrics_sql(
        collector="metadata",
        operation="catalog_refresh",
        responses="catalog_payloads",
        usable="catalog_documents",
        records="named_entries JOIN (SELECT payload_id FROM catalog_payloads) USING (payload_id)",
        inserted="refreshed_catalog ANTI JOIN item_catalog USING (item_id)",
        updated="item_catalog SEMI JOIN named_entries USING (item_id)",
        flaws="NULL::BIGINT AS without_price, NULL::BIGINT AS without_volume, NULL::TIMESTAMPTZ AS newest_ts",
    ),
    _write_metrics_sql(
        collector="realtime",
        operation="price_ingest",
        responses="live_deliveries",
        usable="""(FROM interval_documents
                   WHERE http_status = 200 AND is_well_formed AND form NOT IN ('naive', 'invalid'))""",
        records="live_records JOIN live_deliveries USING (payload_id)",
        inserted=_first_new_records_sql("live_records", "prices"),
        updated="(FROM prices LIMIT 0)",
        flaws=f"count(*) FILTER ({_IS_MISSING_PRICE}), count(*) FILTER ({_HAS_NO_VOLUME}), max(ts)",
    ),
    _write_metrics_sql(
        collector="realtime",
        operation="snapshot_refresh",
        responses="latest_payloads",
        usable="""(FROM latest_bodies WHERE http_status = 200 AND json_type(document, '$.data') = 'OBJECT'
                   AND payload_id NOT IN (SELECT payload_id FROM latest_entries WHERE NOT is_valid))""",
        records="""(FROM live_records JOIN live_deliveries USING (payload_id) UNION ALL BY NAME
                    FROM latest_records JOIN (SELECT payload_id FROM latest_payloads) USING (payload_id))""",
        inserted="quotes ANTI JOIN latest_prices USING (item_id)",
        updated="quotes SEMI JOIN latest_prices USING (item_id)",
        flaws=f"count(*) FILTER ({_IS_MISSING_PRICE}), NULL, max(ts)",
    ),
)

# Assumes each stream processes its input in one micro-batch; across several, a row can be inserted and then updated.
COLLECTOR_WRITE_METRICS = f"""
WITH {CATALOG_PARSING}, {_REFRESHED_CATALOG}, {INTERVAL_PARSING}, {_LIVE_RECORDS}, {LATEST_PARSING},
{_snapshot_refresh_ctes("refreshed_catalog")},
live_deliveries AS (SELECT payload_id FROM interval_payloads WHERE mode = 'live')
SELECT * EXCLUDE (without_price, without_volume, newest_ts),
       items_processed - records_inserted - records_updated AS records_skipped,
       without_price AS items_with_null_prices, without_volume AS items_with_zero_volume, newest_ts,
       {rounded_minutes("newest_ts", NOW)}::BIGINT AS max_lag_minutes
FROM ({" UNION ALL ".join(_WRITE_METRICS_QUERIES)})
WHERE responses > 0 OR items_processed > 0
"""

COLLECTOR_WRITE_AUDIT = f"""
WITH {INTERVAL_PARSING}, {_LIVE_RECORDS},
after_live AS ({_HISTORY_AFTER_LIVE_INGEST})
SELECT operation, 'agrees' AS verdict, count(*) AS records_inserted, count(*) AS rows_stored, min(ts) AS oldest_ts,
       max(ts) AS newest_ts
FROM (SELECT 'price_ingest' AS operation, ts FROM {_first_new_records_sql("live_records", "prices")}
      UNION ALL SELECT 'backfill', ts FROM ({_backfill_rows_sql("after_live", 6)}))
GROUP BY operation
"""

_ITEM_VERSIONS = f"""
left_by_documents AS (
    SELECT item_id, 1 AS turn, fetched_at AS valid_from, payload_id, {_ATTRIBUTES} FROM named_entries
    QUALIFY row_number() OVER (PARTITION BY item_id, payload_id ORDER BY if(is_new, 1, -1) * position::BIGINT) = 1),
changes AS (
    FROM (SELECT item_id, 0 AS turn, updated_at AS valid_from, NULL::BIGINT AS payload_id, {_ATTRIBUTES}
          FROM item_catalog UNION ALL FROM left_by_documents)
    QUALIFY row({_ATTRIBUTES})
        IS DISTINCT FROM lag(row({_ATTRIBUTES})) OVER (PARTITION BY item_id ORDER BY turn, valid_from, payload_id)),
item_versions AS (
    SELECT item_id, (row_number() OVER in_turn)::INTEGER AS version, valid_from,
           lead(valid_from) OVER in_turn AS valid_to, payload_id, {_ATTRIBUTES}
    FROM changes WINDOW in_turn AS (PARTITION BY item_id ORDER BY turn, valid_from, payload_id))"""

CATALOG_CHANGE_HISTORY = (
    f"WITH {CATALOG_PARSING}, {_REFRESHED_CATALOG}, {_ITEM_VERSIONS} FROM item_versions"
)

VOLUME_AGAINST_PAST_LIMITS = f"""
WITH {CATALOG_PARSING}, {_REFRESHED_CATALOG}, {_ITEM_VERSIONS},
daily AS (
    SELECT item_id, ts::DATE AS day, max(ts) AS last_trade, sum({VOLUME})::BIGINT AS volume FROM prices GROUP BY ALL)
SELECT item_id, day, volume, version, name, buy_limit, if(buy_limit > 0, volume / buy_limit, NULL) AS limits_traded
FROM daily JOIN item_versions USING (item_id) WHERE version = 1 OR valid_from <= last_trade
QUALIFY version = max(version) OVER (PARTITION BY item_id, day)
"""
