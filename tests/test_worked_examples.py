"""Check the built-in queries against hand-computed results, using synthetic data with ties, nulls and boundary values."""

from datetime import date
from math import sqrt

import pytest
from pytest import approx

from tests.builders import (
    write_table_file,
    at,
    collector,
    collector_event,
    item,
    price,
    record,
    response,
    values,
)
from tests.odd_market import SPECS
from timegrid.functions.times import DAY, HOUR, SLOT
from timegrid.plans import collection, documents, errors, fleet, market, storage

NOW = at("2024-01-16")
CATALOG = [item(item_id, f"Item {item_id}") for item_id in range(1, 6)]
SINGLE_PRICE_BODY = {"data": {"1": {"avgLowPrice": 0}}}


@pytest.fixture
def tables(tmp_path):
    """Write a data directory with the given rows. The item catalog defaults to ``CATALOG``; other tables are empty."""

    def write_tables(**rows_by_table):
        for spec in SPECS:
            write_table_file(
                tmp_path,
                spec,
                {"item_catalog": CATALOG, **rows_by_table}.get(spec.name, []),
            )
        return str(tmp_path)

    return write_tables


def run(run_id, name, status="running", **overrides):
    defaults = {
        "target_timestamp": at("00:00"),
        "direction": "backward",
        "updated_at": at("01:00"),
    }
    return {
        "run_id": run_id,
        "collector_name": name,
        "status": status,
        **defaults,
        **overrides,
    }


def test_top_spreads(spark, tables):
    rows = [
        price("10:00", 1, 2000, 1700),
        price("11:00", 1, 2000, 2100),
        price("00:00", 1, 9000, 1),
    ]
    rows += [
        price("10:00", 2, 4000, 3800),
        price("11:00", 2, 5000, None),
        price("10:00", 3, 1000, 1),
    ]
    rows += [
        price("10:00", 4, 2000, 2000),
        price("2024-01-17", 5, 1001, 0),
        price("10:00", 9, 2000, 1),
    ]
    data_dir = tables(prices=rows)
    expected = [("Item 1", 1, 100.0, 2000.0, 5.0), ("Item 5", 5, 1001.0, 1001.0, 100.0)]
    assert (
        values(market.top_spread_items(spark, data_dir, now=NOW, limit=2)) == expected
    )
    assert values(market.top_spread_items(spark, data_dir, now=NOW), "item_id") == [
        (1,),
        (2,),
        (5,),
    ]


def test_volatility(spark, tables):
    highs_by_item = {
        1: [90, 110] * 5,
        2: [0] * 10,
        3: [7] * 10,
        4: [7] * 10,
        5: [1, 900] * 4 + [1, None],
    }
    rows = [
        price(at("10:00") + i * SLOT, item_id, high)
        for item_id, highs in highs_by_item.items()
        for i, high in enumerate(highs)
    ]
    assert values(
        market.price_volatility(
            spark, tables(prices=[*rows, price("00:00", 5)]), now=NOW, limit=3
        )
    ) == [
        ("Item 1", 1, approx(sqrt(1000 / 9)), 100.0, approx(sqrt(1000 / 9))),
        ("Item 2", 2, 0.0, 0.0, None),
        ("Item 3", 3, 0.0, 7.0, 0.0),
    ]


def test_volume_changes(spark, tables):
    rows = [
        price("22:00", 1, volume=999),
        price("22:05", 1, volume=160),
        price("23:00", 1, volume=151),
    ]
    rows += [
        price("22:30", 2, volume=None),
        price("2024-01-16", 2, volume=4, low_price_volume=5),
    ]
    rows += [price("22:30", 3, volume=1), price("23:30", 3, volume=10)]
    assert values(
        market.volume_change(spark, tables(prices=rows), now=NOW, limit=2)
    ) == [
        ("Item 1", 1, at("23:00"), at("22:00"), 151, 160, -9, -5.63),
        ("Item 2", 2, NOW, at("22:00"), 9, 0, 9, None),
    ]


def test_candles(spark, tables):
    rows = [
        price("10:00", high=None, low=10, volume=7, low_price_volume=2),
        price("10:05", high=30, volume=1),
    ]
    rows += [
        price("10:30", high=60, volume=None),
        price("10:59:59", high=30),
        price("11:00", high=None, volume=None),
    ]
    assert values(market.hourly_candles(spark, tables(prices=rows))) == [
        (1, at("10:00"), 30, 30, 60, 30, 40.0, 11, 20.0),
        (1, at("11:00"), None, None, None, None, None, 0, None),
    ]


def test_daily_leaders(spark, tables):
    rows = [
        price("2024-01-14 23:59:59", 2, volume=8),
        price("00:00", 2, low=None, volume=5),
        price("09:00", volume=5),
    ]
    rows += [price("2024-01-13", 1, volume=None), price("09:00", 9, volume=99)]
    assert values(market.daily_market_leaders(spark, tables(prices=rows))) == [
        (date(2024, 1, 13), 1, 1, "Item 1", 0, 10.0, None, None),
        (date(2024, 1, 14), 1, 2, "Item 2", 8, 10.0, None, None),
        (date(2024, 1, 15), 1, 1, "Item 1", 5, 10.0, None, None),
        (date(2024, 1, 15), 2, 2, "Item 2", 5, None, None, -3),
    ]


def test_spread_quantiles_return_observed_values_beyond_double_precision(spark, tables):
    rows = [
        price("10:00", 1, 2**53 + 1, 0),
        price("10:00", 2, 0, 2**62 + 3),
        price("10:05", 2, 5, 0),
    ]
    assert values(
        market.approx_spread_quantiles(spark, tables(prices=rows)),
        "item_id",
        "p05",
        "p95",
    ) == [
        (1, 2**53 + 1, 2**53 + 1),
        (2, -(2**62) - 3, 5),
    ]


def test_run_tracking(spark, tables):
    existing_runs = [
        run(
            1,
            "a",
            total_intervals_to_process=800,
            items_processed=None,
            api_calls_made=4,
        )
    ]
    progress = {
        "position_ts": at("05:00"),
        "intervals_processed": 1,
        "items_processed": 3,
        "api_calls": 2,
    }
    events = [
        *[collector_event(1, "run_progress", "10:00", run_id=1, **progress)] * 2,
        collector_event(2, "run_start", "10:05", run_id=1, target_ts=at("03:00")),
        collector_event(3, "run_progress", "11:00", "b", run_id=2, **progress),
        collector_event(4, "run_start", "11:00", "b", run_id=2, target_ts=at("03:00")),
        collector_event(5, "run_complete", "11:00", "b", run_id=2),
        collector_event(6, "run_start", "12:00", run_id=3),
    ]
    assert values(
        fleet.backfill_run_tracking(
            spark, tables(backfill_progress=existing_runs, collector_events=events)
        )
    ) == [
        (
            1,
            "a",
            at("00:00"),
            at("05:00"),
            "running",
            1,
            None,
            6,
            None,
            None,
            at("10:00"),
            0.13,
        ),
        (
            2,
            "b",
            at("03:00"),
            at("11:00"),
            "completed",
            0,
            0,
            0,
            at("11:00"),
            at("11:00"),
            at("11:00"),
            0.0,
        ),
    ]


def test_retention_check(spark, tables):
    state_rows = [
        collector(
            "a", metadata='{"type": "backfill", "drop_after": "1 year 4 MONTHS"}'
        ),
        collector(
            "b",
            metadata='{"type": "backfill", "backfill_months": 3, "drop_after": "3months"}',
        ),
        collector(
            "c",
            metadata='{"type": "backfill", "backfill_months": null, "drop_after": "90 days"}',
        ),
        collector("d", metadata='{"type": "Backfill"}'),
        collector("e"),
    ]
    assert values(
        fleet.backfill_retention_check(
            spark, tables(collector_state=state_rows), now=NOW
        )
    ) == [
        ("a", 6, 4, "mismatch", 2, 62 * 288),
        ("b", 3, 3, "ok", 0, 0),
        ("c", 6, None, "unknown", None, None),
    ]


def test_active_and_unfinished_runs(spark, tables):
    progress = {
        "position_ts": at("06:00"),
        "intervals_processed": 9,
        "total_intervals_to_process": 160,
    }
    runs = [
        run(1, "a", started_at=at("10:30"), **progress),
        run(2, "a", "paused", started_at=at("10:30")),
    ]
    runs += [run(3, "b", started_at=at("23:00")), run(5, "b", "error")]
    runs += [
        run(
            4,
            "b",
            "paused",
            position_ts=at("00:00"),
            intervals_processed=1,
            completed_at=NOW,
        )
    ]
    data_dir = tables(backfill_progress=runs)
    active_df = fleet.active_backfill_status(spark, data_dir)
    assert values(active_df, "run_id", "pct_complete", "calculated_progress") == [
        (1, 5.63, 12.5),
        (4, 0.0, None),
    ]
    unfinished_df = fleet.unfinished_backfill_progress(spark, data_dir, now=NOW)
    assert values(
        unfinished_df, "run_id", "hours_running", "remaining_pct", "done_pct"
    ) == [
        (1, 13.5, 25.0, 75.0),
        (5, None, 0.0, None),
    ]


def test_outage_causes(spark, tables):
    log_entries = [
        ("10:10", "a", "TIMEOUT of the api"),
        ("10:15", "a", "bad JSON"),
        ("10:20", None, None),
    ]
    log_entries += [("10:25", "b", "disk"), ("10:05", "b", "disk")]
    error_rows = [
        {
            "error_id": error_id,
            "error_timestamp": at(ts),
            "collector_name": name,
            "error_message": message,
        }
        for error_id, (ts, name, message) in enumerate(log_entries)
    ]
    rows = [price(ts) for ts in ("09:00", "10:00", "10:10", "10:25")]
    assert values(
        errors.outage_error_causes(
            spark, tables(prices=rows, collection_errors=error_rows)
        )
    ) == [
        (at("09:00"), at("10:00"), 0, 0, None, 0),
        (at("10:10"), at("10:25"), 3, 1, "API", 1),
    ]


def test_key_integrity(spark, tables):
    feed_rows = (
        [record(1, "10:00")] * 3
        + [record(2, None, 9)] * 2
        + [record(3, "10:00", None), record(4, "10:00", 8)]
    )
    gaps = [
        {"gap_id": gap_id, "gap_start": at("10:00"), "gap_end": NOW, "status": "open"}
        for gap_id in (1, 2)
    ]
    assert values(
        storage.key_integrity(
            spark, tables(price_feed=feed_rows, prices=[price("10:00")], data_gaps=gaps)
        )
    ) == [
        ("data_gaps", 2, 2, 0, 0, 0, 0),
        ("latest_prices", 0, 0, 0, 0, 0, 0),
        ("price_feed", 7, 3, 1, 2, 3, 2),
        ("prices", 1, 0, 0, 0, 0, 0),
    ]


def test_retry_outcomes(spark, tables):
    attempts = [
        ("a", "10:00", None),
        ("a", "10:15", SINGLE_PRICE_BODY),
        ("b", "10:00", {"data": {"1": {}}}),
    ]
    attempts += [
        ("b", "10:15:01", SINGLE_PRICE_BODY),
        ("c", "23:45", None),
        ("c", "23:45", "{"),
        ("d", "23:45:01", None),
    ]
    responses = [
        response(
            payload_id,
            body,
            fetched_at,
            collector_name=name,
            requested_ts=NOW - DAY + HOUR,
        )
        for payload_id, (name, fetched_at, body) in enumerate(attempts)
    ]
    data_dir = tables(
        interval_payloads=[*responses, responses[0], response(99, SINGLE_PRICE_BODY)]
    )
    assert values(
        documents.interval_retry_outcomes(spark, data_dir, now=NOW).drop("requested_ts")
    ) == [
        ("a", 2, at("10:00"), at("10:15"), "delivered"),
        ("b", 2, at("10:00"), at("10:15:01"), "skipped"),
        ("c", 2, at("23:45"), None, "skipped"),
        ("d", 1, at("23:45:01"), None, "waiting"),
    ]


def test_catalog_counts(spark, tables):
    array_body = [{"id": 7, "name": "New"}] * 2 + [
        {"id": 1, "name": "Known"},
        {"id": 0, "name": "No id"},
        {"id": 8},
    ]
    object_body = {
        "7": {"name": "Again"},
        "8": {"name": "Named now"},
        "2": {"name": None},
    }
    responses = [
        response(2, object_body),
        *[response(1, array_body)] * 2,
        response(3, []),
        response(4, object_body, http_status=500),
    ]
    counts_df = documents.catalog_refresh_counts(
        spark, tables(catalog_payloads=responses)
    )
    assert values(counts_df) == [(1, 2, 1, 2), (2, 1, 1, 1), (3, 0, 0, 0)]


def test_backtest(spark, tables):
    rows = [
        price("2024-01-14 12:00", 4, 2000, 1),
        *(price("2024-01-14 12:05", item_id, 2000, 1800) for item_id in (1, 2, 3)),
    ]
    rows += [
        price("12:00", 1, 30, 10, 1, low_price_volume=9),
        price("15:55", 1, 50, 0, 3, low_price_volume=5),
    ]
    rows += [price("13:00", 2, 5, 8, 7, low_price_volume=7)]
    catalog = [item(1), item(2, buy_limit=2), item(3, buy_limit=-1), item(4)]
    assert values(
        market.spread_trade_backtest(spark, tables(prices=rows, item_catalog=catalog))
    ) == [
        (at("12:00"), 1, 1, 10.0, 10.0, 45.0, 4, 140.0),
        (at("12:00"), 2, 2, 10.0, 8.0, 5.0, 2, -6.0),
        (at("12:00"), 3, 3, 10.0, None, None, 0, 0.0),
    ]


def test_summary_report(spark, tables):
    rows = [
        price("2024-01-07", 1, 50),
        price("10:00", 1, None, volume=4),
        price("2024-01-13", 2, 200, 150),
    ]
    assert values(market.report_entry_point(spark, tables(prices=rows), now=NOW)) == [
        ("item_price_trend", 1, 1, at("2024-01-07"), 50.0),
        ("item_price_trend", 1, 2, at("10:00"), None),
        ("most_active_items", 1, 1, None, 4.0),
        ("top_spread_items", 2, 1, None, 25.0),
    ]


def test_paused_and_resumed_backfill(spark, tables, caplog):
    requested_times = [
        "2023-07-17 06:00",
        "2023-07-17 06:00",
        "2023-07-16 23:55",
        "2023-07-16",
    ]
    responses = [
        response(i, SINGLE_PRICE_BODY, mode="backfill", requested_ts=at(ts))
        for i, ts in enumerate(requested_times)
    ]
    data_dir = tables(prices=[price("2023-07-18")], interval_payloads=responses)
    assert values(
        collection.backfill_stop_resume(
            spark, data_dir, now=NOW, pause_at=at("2023-07-17")
        )
    ) == [
        (date(2023, 7, 16), 2, 287, at("2023-07-16 00:05"), 1, approx(200 / 576), 0, 1),
        (date(2023, 7, 17), 1, 288, at("2023-07-17"), 1, approx(100 / 576), 1, 1),
        (date(2023, 7, 18), 1, 1, at("2023-07-18"), 0, 0.0, 1, 1),
    ]
    assert "The saved position is 2023-07-17 00:00" in caplog.text


def test_backtest_tie_breaking_matches_spread_ranking(spark, tables):
    # Every item's spread is exactly 10% of its price, and none of the means is an integer.
    highs_by_item = {
        item_id: [10 * (200 + 7 * item_id + offset) for offset in (0, 1, 3)]
        for item_id in range(1, 31)
    }
    rows = [
        price(f"10:0{i}", item_id, high, high * 9 // 10)
        for item_id in highs_by_item
        for i, high in enumerate(highs_by_item[item_id])
    ]
    data_dir = tables(
        prices=[*rows, price("12:00")], item_catalog=[*map(item, highs_by_item)]
    )
    ranked_ids = [
        row.item_id
        for row in market.top_spread_items(spark, data_dir, now=at("12:00")).collect()
    ]
    backtest_ranks = values(
        market.spread_trade_backtest(spark, data_dir), "place", "item_id"
    )
    assert backtest_ranks == list(
        enumerate(ranked_ids, start=1)
    ) and ranked_ids == list(range(1, 21))
