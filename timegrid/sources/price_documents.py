"""Validate and flatten responses from the five-minute and latest-price endpoints.

Both bodies look like ``{"data": {"<item id>": {<four integers>}}}``. A body is well-formed if every key is an item
id and every entry is an object whose four fields are 64-bit integers, null or missing. One malformed entry invalidates
the whole document. Parsing needs no shuffle and supports both batch and streaming DataFrames. Duplicate documents
produce duplicate records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.functions import json_values
from timegrid.functions.prices import has_price
from timegrid.functions.times import SECOND, SLOT, micros, micros_between, time_bucket
from timegrid.sources.body_times import MAX_TIMESTAMP_MICROS, with_parsed_timestamp
from timegrid.sources.responses import (
    successful_response_body,
    with_optimizer_barrier,
    classify_http_status,
)

INTERVAL_ENDPOINT = "5m"
LATEST_ENDPOINT = "latest"

# Maps record column names to source field names.
INTERVAL_FIELDS = {
    "avg_high_price": "avgHighPrice",
    "avg_low_price": "avgLowPrice",
    "high_price_volume": "highPriceVolume",
    "low_price_volume": "lowPriceVolume",
}
LATEST_FIELDS = {
    "avg_high_price": "high",
    "avg_low_price": "low",
    "high_time": "highTime",
    "low_time": "lowTime",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
}


def parse_interval_documents(
    documents_df: DataFrame, strict_time_zones: bool = True
) -> DataFrame:
    """Parse and validate five-minute responses, and resolve the interval timestamp of each.

    Adds ``data`` (the entries by key), ``fault`` (null if the document is valid) and ``ts``. Backfill responses use
    ``requested_ts``. Live responses use the body timestamp, falling back to ``requested_ts`` if the two are more than
    one slot apart, or to ``fetched_at`` if the body has none. Live timestamps are truncated to whole seconds.
    """
    parsed_df = with_parsed_timestamp(
        parse_interval_bodies(documents_df), F.col("stated_time")
    )
    body_ts = F.col("strict_ts" if strict_time_zones else "lenient_ts")
    live_ts = (
        F.when(F.expr("time_form = 'missing'"), F.col("fetched_at"))
        .when(
            F.abs(micros_between("requested_ts", body_ts)) > micros(SLOT),
            F.col("requested_ts"),
        )
        .otherwise(body_ts)
    )
    return (
        parsed_df.withColumn("live_ts", time_bucket(live_ts, SECOND))
        .withColumns(
            {
                "ts": F.expr("if(mode = 'live', live_ts, requested_ts)"),
                "fault": F.expr(
                    "coalesce(fault, if(mode = 'live' AND live_ts IS NULL, 'bad_time', NULL))"
                ),
            }
        )
        .drop("stated_time", "time_form", "strict_ts", "lenient_ts", "live_ts")
    )


def parse_interval_bodies(documents_df: DataFrame) -> DataFrame:
    """Validate five-minute responses without parsing their timestamp. Adds ``data``, ``fault`` and ``stated_time``."""
    return _parse_bodies(documents_df, list(INTERVAL_FIELDS.values()))


def parse_latest_documents(documents_df: DataFrame) -> DataFrame:
    """Validate latest-price responses. Adds ``data`` and ``fault``; an out-of-range trade time is a ``bad_entry``."""
    max_epoch_seconds = MAX_TIMESTAMP_MICROS // micros(SECOND)
    has_out_of_range_time = F.expr(
        "exists(map_values(data), entry -> least(entry.highTime, entry.lowTime) < 0"
        f" OR greatest(entry.highTime, entry.lowTime) > {max_epoch_seconds})"
    )
    parsed_df = _parse_bodies(documents_df, list(LATEST_FIELDS.values())).drop(
        "stated_time"
    )
    return parsed_df.withColumn(
        "fault", F.coalesce("fault", F.when(has_out_of_range_time, "bad_entry"))
    )


def priced_entry_count() -> Column:
    """Return the number of entries with a price in a parsed five-minute response, or null if it is invalid."""
    return F.expr(
        """CASE WHEN fault IS NULL THEN bigint(size(filter(
               map_values(data), entry -> entry.avgHighPrice IS NOT NULL OR entry.avgLowPrice IS NOT NULL))) END"""
    )


def explode_interval_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per priced entry of each valid document, with document columns, ``item_id`` and four values."""
    return _explode_entries(parsed_df, INTERVAL_FIELDS)


def explode_latest_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per priced entry of each valid document.

    ``ts`` is the last high-side trade time, falling back to the low-side trade time and then to ``fetched_at``;
    ``time_source`` records which was used. The source API uses 0 for an unknown trade time.
    """
    return _explode_entries(parsed_df, LATEST_FIELDS).selectExpr(
        "* EXCEPT (high_time, low_time)",
        "coalesce(timestamp_seconds(coalesce(nullif(high_time, 0), nullif(low_time, 0))), fetched_at) AS ts",
        "CASE WHEN high_time <> 0 THEN 'high' WHEN low_time <> 0 THEN 'low' ELSE 'fetched' END AS time_source",
    )


def _parse_bodies(documents_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each body once with an explicit schema. Only rejected bodies are parsed again, to classify the fault."""
    entry_ddl = ", ".join(f"{name} bigint" for name in fields)
    schema = f"pair array<struct<data map<string, struct<{entry_ddl}>>, timestamp variant>>, refused string"
    # As in json_values.parse_json, the sentinel is the second element only if the body has no trailing content.
    sentinel_suffix = f',{{"timestamp":"{json_values.END_OF_TEXT_SENTINEL}"}}]}}'
    parsed_body = F.from_json(
        F.concat(
            F.lit('{"pair":['), successful_response_body(), F.lit(sentinel_suffix)
        ),
        schema,
        _STRICT_JSON_OPTIONS,
    )

    is_well_formed = (
        F.expr(
            f"""_parsed.refused IS NULL AND string(get(_parsed.pair, 1).timestamp) = '{json_values.END_OF_TEXT_SENTINEL}'
            AND size(_parsed.pair) = 2 AND forall(map_values(data), entry -> entry IS NOT NULL)"""
        )
        & F.forall(F.map_keys("data"), json_values.is_item_key)
    )
    body_variant = json_values.parse_json("body")
    body_fault = (
        F.when(is_well_formed, None)
        .when(body_variant.isNull(), "invalid_json")
        .when(
            F.try_variant_get(body_variant, "$.data", "map<string, variant>").isNull(),
            "no_data",
        )
        .otherwise("bad_entry")
    )
    return (
        documents_df.withColumn("_parsed", with_optimizer_barrier(parsed_body))
        .selectExpr(
            "*",
            "get(_parsed.pair, 0).data AS data",
            "get(_parsed.pair, 0).timestamp AS stated_time",
        )
        .withColumn(
            "fault",
            with_optimizer_barrier(F.coalesce(classify_http_status(), body_fault)),
        )
        .drop("_parsed")
    )


def _explode_entries(parsed_df: DataFrame, field_mapping: dict[str, str]) -> DataFrame:
    value_exprs = (f"entry.{field} AS {name}" for name, field in field_mapping.items())
    return (
        parsed_df.filter("fault IS NULL")
        .selectExpr("*", "explode(data) AS (key, entry)")
        .selectExpr("*", "try_cast(key AS bigint) AS item_id", *value_exprs)
        .drop("body", "data", "stated_time", "fault", "key", "entry")
        .filter(has_price())
    )
