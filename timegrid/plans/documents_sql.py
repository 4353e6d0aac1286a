"""DuckDB SQL for the raw response queries, plus the parsing CTEs reused by the collector queries."""

from timegrid.plans.shared_sql import HAS_PRICE, NOW, PRICE_VALUES, minutes
from timegrid.schemas import ITEM_ATTRIBUTES

_MAX_EPOCH_SECONDS = 253402300799
_ISO_TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(Z|([+-])([01]\d|2[0-3]):([0-5]\d))?"
_IS_ITEM_KEY = (
    "(regexp_full_match(key, '0|[1-9][0-9]*') AND try_cast(key AS BIGINT) IS NOT NULL)"
)

_JSON_TYPES = {
    "string": "'VARCHAR'",
    "boolean": "'BOOLEAN'",
    "int": "'BIGINT', 'UBIGINT'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "decimal(10,3)": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "date": "'VARCHAR'",
}
_CATALOG_FIELDS = {
    name: {"description": "examine", "buy_limit": "limit"}.get(name, name)
    for name in ITEM_ATTRIBUTES
}


def _value(field: str, data_type: str = "bigint") -> str:
    return f"try_cast(entry ->> '$.{field}' AS {data_type})"


def _type_check_sql(field: str, data_type: str = "bigint") -> str:
    json_type = f"coalesce(json_type(entry, '$.{field}'), 'NULL')"
    matches_type = f"{json_type} IN ({_JSON_TYPES[data_type]}) AND {_value(field, data_type)} IS NOT NULL"
    if data_type == "date":
        matches_type += (
            rf" AND regexp_full_match(entry ->> '$.{field}', '\d{{4}}-\d\d-\d\d')"
        )
    return f"({json_type} = 'NULL' OR {matches_type})"


def _catalog_column_sql(name: str, data_type: str) -> str:
    value = _value(_CATALOG_FIELDS[name], data_type)
    if data_type == "boolean":
        value = f"if(json_exists(entry, '$.{name}'), {value}, {name.startswith('tradeable')})"
    return f"{value} AS {name}"


def _parsed(table: str) -> str:
    return f"SELECT DISTINCT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS document FROM {table}"


def _data_entries_sql(documents_cte: str) -> str:
    return f"""(SELECT payload_id, member.key, member.value AS entry
          FROM {documents_cte}, json_each(document, '$.data') member WHERE json_type(document, '$.data') = 'OBJECT')"""


# Defines the interval_documents CTE (with is_well_formed and the body timestamp) and the interval_records CTE.
INTERVAL_PARSING = f"""
interval_bodies AS ({_parsed("interval_payloads")}),
interval_entries AS (
    SELECT payload_id, try_cast(key AS BIGINT) AS item_id, {_value("avgHighPrice")} AS avg_high_price,
           {_value("avgLowPrice")} AS avg_low_price, {_value("highPriceVolume")} AS high_price_volume,
           {_value("lowPriceVolume")} AS low_price_volume,
           {_IS_ITEM_KEY} AND json_type(entry) = 'OBJECT' AND {_type_check_sql("avgHighPrice")} AND {_type_check_sql("avgLowPrice")}
               AND {_type_check_sql("highPriceVolume")} AND {_type_check_sql("lowPriceVolume")} AS is_valid
    FROM {_data_entries_sql("interval_bodies")}),
stated_times AS (
    SELECT *, coalesce(json_type(document, '$.timestamp'), 'NULL') AS time_type, document ->> '$.timestamp' AS stated,
           regexp_extract(stated, '{_ISO_TIMESTAMP_PATTERN}', ['clock', 'zone', 'sign', 'hours', 'minutes']) AS iso,
           CASE WHEN time_type = 'NULL' THEN 'missing'
                WHEN time_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN if(try_cast(stated AS DOUBLE) = 0, 'missing', 'epoch')
                WHEN regexp_full_match(stated, '[0-9]+') THEN 'epoch_text'
                WHEN regexp_full_match(stated, '{_ISO_TIMESTAMP_PATTERN}') THEN if(iso['zone'] = '', 'naive', 'zoned') END AS shape,
           if(shape LIKE 'epoch%', try_cast(floor(try_cast(stated AS DECIMAL(28,12)) * 1000000) AS BIGINT),
              epoch_us(try_cast(iso['clock'] AS TIMESTAMP)) - 60000000 * coalesce(
                  try_cast(iso['sign'] || iso['hours'] AS BIGINT) * 60
                  + try_cast(iso['sign'] || iso['minutes'] AS BIGINT), 0)
           ) AS micros
    FROM interval_bodies),
interval_documents AS (
    SELECT payload_id, collector_name, mode, requested_ts, fetched_at, http_status, document,
           coalesce(json_type(document, '$.data') = 'OBJECT', false) AS has_data,
           has_data AND payload_id NOT IN (SELECT payload_id FROM interval_entries WHERE NOT is_valid)
               AS is_well_formed,
           if(shape = 'missing' OR shape IS NOT NULL AND micros >= 0 AND micros // 1000000 <= {_MAX_EPOCH_SECONDS},
              shape, 'invalid') AS form,
           make_timestamptz(if(form IN ('epoch', 'epoch_text', 'zoned'), micros, NULL)) AS strict_ts,
           make_timestamptz(if(form IN ('missing', 'invalid'), NULL, micros)) AS lenient_ts
    FROM stated_times),
interval_records AS (
    FROM interval_documents JOIN interval_entries USING (payload_id)
    WHERE http_status = 200 AND is_well_formed AND {HAS_PRICE})"""

# Defines the latest_records CTE.
LATEST_PARSING = f"""
latest_bodies AS ({_parsed("latest_payloads")}),
latest_entries AS (
    SELECT payload_id, try_cast(key AS BIGINT) AS item_id, {_value("high")} AS avg_high_price,
           {_value("low")} AS avg_low_price, coalesce({_value("highTime")}, 0) AS high_time,
           coalesce({_value("lowTime")}, 0) AS low_time,
           {_IS_ITEM_KEY} AND json_type(entry) = 'OBJECT' AND {_type_check_sql("high")} AND {_type_check_sql("low")}
               AND {_type_check_sql("highTime")} AND high_time BETWEEN 0 AND {_MAX_EPOCH_SECONDS}
               AND {_type_check_sql("lowTime")} AND low_time BETWEEN 0 AND {_MAX_EPOCH_SECONDS} AS is_valid
    FROM {_data_entries_sql("latest_bodies")}),
latest_records AS (
    SELECT *, CASE WHEN high_time > 0 THEN 'high' WHEN low_time > 0 THEN 'low' ELSE 'fetched' END AS time_source,
           CASE time_source WHEN 'high' THEN to_timestamp(high_time) WHEN 'low' THEN to_timestamp(low_time)
                ELSE fetched_at END AS ts
    FROM latest_bodies JOIN latest_entries USING (payload_id)
    WHERE http_status = 200 AND {HAS_PRICE}
      AND payload_id NOT IN (SELECT payload_id FROM latest_entries WHERE NOT is_valid))"""

# Defines the catalog_documents and catalog_entries CTEs, both restricted to valid documents.
CATALOG_PARSING = f"""
catalog_bodies AS (
    FROM ({_parsed("catalog_payloads")}) WHERE http_status = 200 AND json_type(document) IN ('OBJECT', 'ARRAY')),
raw_entries AS (
    SELECT payload_id, fetched_at, position,
           if(is_array, nullif({_value("id")}, 0), try_cast(key AS BIGINT)) AS item_id,
           {", ".join(_catalog_column_sql(name, data_type) for name, data_type in ITEM_ATTRIBUTES.items())},
           (is_array OR {_IS_ITEM_KEY}) AND json_type(entry) = 'OBJECT' AND {_type_check_sql("id")}
               AND {" AND ".join(_type_check_sql(_CATALOG_FIELDS[name], data_type) for name, data_type in ITEM_ATTRIBUTES.items())}
               AS is_valid
    FROM (SELECT payload_id, fetched_at, json_type(document) = 'ARRAY' AS is_array, member.id AS position, member.key,
                 member.value AS entry
          FROM catalog_bodies, json_each(document) member)),
catalog_documents AS (
    FROM catalog_bodies WHERE payload_id NOT IN (SELECT payload_id FROM raw_entries WHERE NOT is_valid)),
catalog_entries AS (FROM raw_entries SEMI JOIN catalog_documents USING (payload_id))"""

INTERVAL_FILE_RECORDS = f"""
WITH {INTERVAL_PARSING}
SELECT payload_id, item_id, requested_ts, {PRICE_VALUES} FROM interval_records
"""

LATEST_PAYLOAD_RECORDS = f"""
WITH {LATEST_PARSING}
SELECT payload_id, item_id, ts, time_source, avg_high_price, avg_low_price FROM latest_records
"""

INTERVAL_PAYLOAD_OUTCOMES = f"""
WITH {INTERVAL_PARSING},
counts AS (
    SELECT payload_id, count(*) AS held, count(*) FILTER ({HAS_PRICE}) AS priced FROM interval_entries GROUP BY ALL)
SELECT payload_id, mode,
       CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status >= 500 THEN 'server_error' WHEN http_status <> 200 THEN 'http_error'
            WHEN document IS NULL THEN 'invalid_json' WHEN NOT has_data THEN 'no_data'
            WHEN NOT is_well_formed THEN 'bad_entry' WHEN mode = 'live' AND form IN ('naive', 'invalid') THEN 'bad_time'
            WHEN priced > 0 THEN 'ok' ELSE 'empty' END AS outcome,
       if(outcome IN ('ok', 'empty'), coalesce(held, 0), NULL) AS entries,
       if(outcome IN ('ok', 'empty'), coalesce(priced, 0), NULL) AS records
FROM interval_documents LEFT JOIN counts USING (payload_id)
"""

PAYLOAD_TIME_NORMALIZATION = f"""
WITH {INTERVAL_PARSING}
SELECT payload_id, form, strict_ts, lenient_ts,
       if(epoch_us(strict_ts) % 1000000 = 0, strftime(strict_ts, '%Y-%m-%dT%H:%M:%S+00:00'),
          strftime(strict_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00')) AS iso_text
FROM interval_documents WHERE json_type(document) = 'OBJECT'
"""

ITEM_ID_COVERAGE = f"""
WITH {CATALOG_PARSING},
source_ids AS (SELECT item_id FROM catalog_entries WHERE item_id IS NOT NULL),
stored AS (SELECT item_id, count(*) AS stored_rows, min(ts) AS first_seen FROM prices GROUP BY item_id)
SELECT item_id, item_id IN (FROM source_ids) AS in_source, item_id IN (SELECT item_id FROM item_catalog) AS in_catalog,
       coalesce(stored_rows, 0) AS price_rows, first_seen
FROM (FROM source_ids UNION SELECT item_id FROM item_catalog UNION SELECT item_id FROM prices)
LEFT JOIN stored USING (item_id)
"""

CATALOG_REFRESH_COUNTS = f"""
WITH {CATALOG_PARSING},
classified AS (
    SELECT payload_id, CASE
        WHEN name IS NULL OR item_id IS NULL THEN 'dropped'
        WHEN item_id IN (SELECT item_id FROM item_catalog) OR EXISTS (
            FROM catalog_entries earlier
            WHERE earlier.item_id = entry.item_id AND earlier.name IS NOT NULL
              AND (earlier.fetched_at, earlier.payload_id) < (entry.fetched_at, entry.payload_id)) THEN 'updated'
        ELSE 'added' END AS fate
    FROM catalog_entries entry)
SELECT payload_id, count(*) FILTER (fate = 'added') AS items_added, count(*) FILTER (fate = 'updated') AS items_updated,
       count(*) FILTER (fate = 'dropped') AS entries_dropped
FROM catalog_documents LEFT JOIN classified USING (payload_id) GROUP BY payload_id
"""

COLLECTION_LAG = f"""
SELECT DISTINCT payload_id, collector_name, coalesce({minutes("requested_ts", "fetched_at")}, 0) AS lag_minutes,
       CASE WHEN requested_ts IS NULL THEN 'INIT' WHEN lag_minutes > 2 THEN 'CATCH-UP' ELSE 'LIVE' END AS cycle_mode,
       CASE WHEN lag_minutes > 30 THEN 'significant' WHEN lag_minutes > 10 THEN 'catching_up' ELSE 'none' END AS alert
FROM interval_payloads WHERE mode = 'live'
"""

INTERVAL_RETRY_OUTCOMES = f"""
WITH {INTERVAL_PARSING}
SELECT collector_name, requested_ts, count(*) AS attempts, min(fetched_at) AS first_attempt_at,
       min(fetched_at) FILTER (gave_records) AS first_data_at,
       CASE WHEN first_data_at <= first_attempt_at + INTERVAL 15 MINUTE THEN 'delivered'
            WHEN first_attempt_at + INTERVAL 15 MINUTE <= {NOW} THEN 'skipped' ELSE 'waiting' END AS outcome
FROM (SELECT *, payload_id IN (SELECT payload_id FROM interval_records) AS gave_records FROM interval_documents)
WHERE mode = 'live' AND requested_ts IS NOT NULL
GROUP BY collector_name, requested_ts
"""

API_HEALTH_HOURLY = """
SELECT endpoint, date_trunc('hour', fetched_at) AS hour, count(*) AS requests,
       count(*) FILTER (http_status = 200) AS succeeded, count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status >= 500) AS server_errors, count(*) FILTER (http_status IS NULL) AS no_response,
       avg(response_ms) AS avg_response_ms, max(response_ms) AS max_response_ms
FROM (SELECT DISTINCT *, '5m' AS endpoint FROM interval_payloads
      UNION ALL BY NAME SELECT DISTINCT *, 'latest' AS endpoint FROM latest_payloads
      UNION ALL BY NAME SELECT DISTINCT * FROM catalog_payloads)
GROUP BY ALL
"""
