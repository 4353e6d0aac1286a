"""Test response parsing, the landing zone and SQL queries over tables."""

from datetime import date
from decimal import Decimal

from tests.builders import write_table_file, at, create_df, price, response, values
from timegrid.functions.json_values import END_OF_TEXT_SENTINEL
from timegrid.analytics.views import build_sql_views
from timegrid.schemas import (
    CATALOG_PAYLOADS,
    COLLECTION_ERRORS,
    INTERVAL_PAYLOADS,
    LATEST_PAYLOADS,
    PRICES,
    TableSpec,
)
from timegrid.sources.body_times import normalize_body_timestamps
from timegrid.sources.catalog_documents import (
    parse_catalog_documents,
    explode_catalog_entries,
)
from timegrid.sources.landing import LandingFolder
from timegrid.sources.price_documents import (
    parse_interval_documents,
    parse_latest_documents,
    explode_interval_records,
    explode_latest_records,
)
from timegrid.sources.sql import run_sql
from timegrid.sources.tables import DataFolder


def documents(spark, bodies, spec=INTERVAL_PAYLOADS, **overrides):
    return create_df(
        spark,
        spec,
        [
            response(payload_id, body, **overrides)
            for payload_id, body in enumerate(bodies)
        ],
    )


def test_normalizes_body_timestamps_in_all_formats(spark):
    ten_am = at("10:00")
    cases = [
        (1705312800, "epoch", ten_am),
        (1705312800.25, "epoch", at("10:00:00.25")),
        ("1705312800", "epoch_text", ten_am),
        ("0", "epoch_text", at("1970-01-01")),
        ("2024-01-15T10:00:00Z", "zoned", ten_am),
        ("2024-01-15 15:30:00+05:30", "zoned", ten_am),
        ("2024-01-15T09:30:00-00:30", "zoned", ten_am),
        ("2024-01-15T10:00:00", "naive", ten_am),
        (0, "missing", None),
        (None, "missing", None),
        ("1705312800\n", "invalid", None),
        ("2024-01-15T24:00:00Z", "invalid", None),
        ("2024-01-15T10:00:00.1234567Z", "invalid", None),
        ("1970-01-01T00:00:00+01:00", "invalid", None),
        ("9" * 30, "invalid", None),
        (1e300, "invalid", None),
        (False, "invalid", None),
    ]
    normalized_df = normalize_body_timestamps(
        documents(spark, [{"timestamp": raw_ts} for raw_ts, _, _ in cases])
    )
    assert values(normalized_df, "payload_id", "form", "lenient_ts", "strict_ts") == [
        (payload_id, form, ts, None if form == "naive" else ts)
        for payload_id, (_, form, ts) in enumerate(cases)
    ]


def test_live_response_uses_body_timestamp_unless_out_of_tolerance_or_missing(spark):
    timestamps = [
        "2024-01-15T10:04:00.9Z",
        "2024-01-15T10:05:00Z",
        "2024-01-15T10:05:00.5Z",
        None,
        "2024-01-15T10:02:00",
    ]
    live_df = documents(
        spark,
        [{"data": {}, "timestamp": ts} for ts in timestamps],
        requested_ts=at("10:00"),
    )
    assert values(parse_interval_documents(live_df), "payload_id", "ts", "fault") == [
        (0, at("10:04"), None),
        (1, at("10:05"), None),
        (2, at("10:00"), None),
        (3, at("10:01"), None),
        (4, None, "bad_time"),
    ]
    lenient_df = parse_interval_documents(live_df, strict_time_zones=False)
    assert values(lenient_df, "payload_id", "ts", "fault")[4] == (4, at("10:02"), None)


def test_drops_entries_without_prices_and_keeps_zero_prices(spark):
    data = {
        "1": {"avgLowPrice": 0, "lowPriceVolume": 0},
        "2": {"avgHighPrice": None, "highPriceVolume": 5},
        "3": {},
    }
    records_df = explode_interval_records(
        parse_interval_documents(documents(spark, [{"data": data}]))
    )
    assert values(
        records_df, "item_id", "avg_high_price", "avg_low_price", "low_price_volume"
    ) == [(1, None, 0, 0)]


def test_classifies_faults_in_malformed_bodies(spark):
    cases = {
        '{"data":{}} and more': "invalid_json",
        '{"data":{"1":{"avgHighPrice":NaN}}}': "invalid_json",
        '{"data":{"1":{"avgHighPrice":"x"}}': "invalid_json",
        '{"data":{},}': "invalid_json",
        "null": "no_data",
        '{"data":[]}': "no_data",
        '{"data":{"1":{"avgHighPrice":1},"total":{}}}': "bad_entry",
        '{"data":{"1":{"avgHighPrice":1e2}}}': "bad_entry",
        '{"data":{"1":{"avgHighPrice":{"a":[1]}},"2":{}}}': "bad_entry",
        '{"data":{"1":{"venue":{"avgHighPrice":"x"}}}}': None,
    }
    parsed_df = parse_interval_documents(documents(spark, cases))
    assert values(parsed_df, "payload_id", "fault") == list(enumerate(cases.values()))


def test_latest_price_timestamp_falls_back_from_high_to_low_to_fetch_time(spark):
    data = {
        "1": {"low": 5, "highTime": 1705312800, "lowTime": 1705312860},
        "2": {"high": 5, "highTime": 0, "lowTime": 1705312920},
        "3": {"high": 5, "highTime": 0, "lowTime": None},
    }
    records_df = explode_latest_records(
        parse_latest_documents(documents(spark, [{"data": data}], LATEST_PAYLOADS))
    )
    assert values(records_df, "item_id", "ts", "time_source") == [
        (1, at("10:00"), "high"),
        (2, at("10:02"), "low"),
        (3, at("10:01"), "fetched"),
    ]


def test_catalog_defaults_apply_to_missing_flags_but_not_explicit_nulls(spark):
    array_body = [
        {"id": 1, "name": "A"},
        {"id": 2, "members": None, "tradeable": None},
        {"id": 0},
        {"name": "No id"},
    ]
    object_body = {
        "3": {
            "members": True,
            "examine": "Shiny.",
            "limit": 70,
            "weight": 0.4535,
            "release_date": "2005-01-26",
        }
    }
    entries_df = explode_catalog_entries(
        parse_catalog_documents(
            documents(spark, [array_body, object_body], CATALOG_PAYLOADS)
        )
    )
    assert values(entries_df, "item_id", "members", "tradeable") == [
        (1, False, True),
        (2, None, None),
        (3, True, True),
    ]
    assert values(
        entries_df.filter("item_id = 3"),
        "description",
        "buy_limit",
        "weight",
        "release_date",
    ) == [("Shiny.", 70, Decimal("0.454"), date(2005, 1, 26))]


def test_landing_zone_round_trips_documents_and_skips_corrupt_file(spark, tmp_path):
    original_df = documents(
        spark,
        ['{\n "data": {}\r\n}', "", None, '"😀 \u2028"'],
        fetched_at="10:01:02.345678",
    )
    landing_zone = LandingFolder(spark, str(tmp_path))
    landing_zone.land(INTERVAL_PAYLOADS, original_df)
    # Simulate a truncated file.
    (tmp_path / INTERVAL_PAYLOADS.name / "damaged.json").write_text(
        '{"payload_id": 9, "collec'
    )
    assert values(landing_zone.read(INTERVAL_PAYLOADS)) == values(original_df)


def test_columns_missing_from_older_files_are_read_as_null(spark, tmp_path):
    write_table_file(
        tmp_path,
        TableSpec(COLLECTION_ERRORS.name, {"error_id": "bigint"}),
        [{"error_id": 1}],
    )
    assert values(
        DataFolder(spark, str(tmp_path)).read(COLLECTION_ERRORS),
        "error_id",
        "retry_count",
    ) == [(1, None)]


def test_sql_supports_derived_columns_macros_and_functions(spark):
    views = build_sql_views(
        {
            "prices": create_df(
                spark, PRICES, [*map(price, ["09:59", "10:00", "10:07", "10:11"])]
            )
        }
    )
    query = """
        WITH shown AS (SELECT * FROM prices p WHERE $__timeFilter(p.ts))
        SELECT time_bucket(INTERVAL 5 MINUTES, ts) AS time, spread, total_volume, $__timeTo() AS until FROM shown;"""
    assert values(
        run_sql(spark, query, views, time_range=(at("10:00"), at("10:07")))
    ) == [
        (at("10:00"), 10, 1, at("10:07")),
        (at("10:05"), 10, 1, at("10:07")),
    ]
    assert not spark.catalog.tableExists("prices")


def test_sql_parameters_are_bound_not_interpolated(spark):
    # Simulate a SQL injection attempt.
    injection = "disk' OR '1' = '1"
    query = "SELECT :text AS text, categorize_error(:text) AS category, '{}' AS braces FROM prices"
    result_df = run_sql(
        spark,
        query,
        {"prices": create_df(spark, PRICES, [price("10:00")])},
        {"text": injection},
    )
    assert values(result_df) == [(injection, "RESOURCE", "{}")]


def test_rejects_bodies_that_spoof_end_of_text_sentinel(spark):
    # Synthetic suffixes that deliberately corrupt an otherwise valid body.
    suffixes = [
        f',{{"timestamp":"{END_OF_TEXT_SENTINEL}"}}',
        f',"{END_OF_TEXT_SENTINEL}"',
        ',"end of text"]',
    ]
    spoofed_df = documents(
        spark, ['{"data":{"1":{"avgHighPrice":7}}}' + suffix for suffix in suffixes]
    )
    assert (
        values(parse_interval_documents(spoofed_df), "fault") == [("invalid_json",)] * 3
    )
    assert normalize_body_timestamps(spoofed_df).isEmpty()
