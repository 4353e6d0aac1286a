"""Tests for analytics reports on small tables with hand-computed expected results."""

import pytest

from tests.builders import (
    at,
    collector,
    collector_event,
    create_df,
    item,
    price,
    record,
    values,
)
from tests.comparison import assert_same_rows, run_sql
from tests.odd_market import EdgeCaseMarket
from timegrid.analytics import (
    backfill,
    collectors,
    coverage,
    feed,
    gaps,
    health,
    market,
    series,
)
from timegrid.functions.times import MINUTE, SLOT
from timegrid.operators.grid import Grid
from timegrid.plans.market_sql import PRICE_SPIKES
from timegrid.plans.storage_sql import PRICE_CHANGE_24H_MIGRATION
from timegrid.schemas import (
    COLLECTOR_EVENTS,
    COLLECTOR_STATE,
    DATA_GAPS,
    INTERVAL_PAYLOADS,
    ITEM_CATALOG,
    PRICE_FEED,
    PRICES,
)
from timegrid.settings import Settings
from timegrid.sources.tables import DataFolder

HALF_HOUR_GRID = Grid(at("10:00"), at("10:30"))


@pytest.fixture
def patchy(spark):
    """Return prices where item 1 is missing three slots, item 2 is not grid-aligned and item 3 is out of range."""
    rows = [
        *map(price, ["10:00", "10:10", "10:25", "10:30"]),
        price("10:01", 2),
        price("09:00", 3),
    ]
    return create_df(spark, PRICES, rows)


def test_gap_end_is_the_next_missing_slot(patchy):
    assert values(
        gaps.find_item_missing_slots(patchy, HALF_HOUR_GRID).filter("item_id = 1"),
        "gap_start",
        "gap_end",
    ) == [
        (at("10:05"), at("10:15")),
        (at("10:15"), at("10:20")),
        (at("10:20"), at("10:25")),
    ]


def test_gap_ranges_merge_consecutive_slots(patchy):
    assert values(gaps.find_item_gaps(patchy, HALF_HOUR_GRID)) == [
        (1, at("10:05"), at("10:10"), 1),
        (1, at("10:15"), at("10:25"), 2),
        (2, at("10:00"), at("10:35"), 7),
    ]


def test_gap_is_registered_only_if_a_single_row_covers_it(spark, patchy):
    registered_gaps = [
        (None, "10:04", "10:10"),
        (1, "10:15", "10:20"),
        (1, "10:20", "10:25"),
        (2, "09:00", "10:34"),
    ]
    rows = [
        {"item_id": item_id, "gap_start": at(start), "gap_end": at(end)}
        for item_id, start, end in registered_gaps
    ]
    unregistered_df = gaps.find_unregistered_gaps(
        patchy, create_df(spark, DATA_GAPS, rows), HALF_HOUR_GRID
    )
    assert values(unregistered_df, "item_id", "gap_start") == [
        (1, at("10:15")),
        (2, at("10:00")),
    ]


def test_outage_must_exceed_ten_minutes(spark):
    prices_df = create_df(
        spark, PRICES, [*map(price, ["10:00", "10:05", "10:20", "10:30"])]
    )
    assert values(gaps.find_recent_outages(prices_df, at("12:00"))) == [
        (at("10:05"), at("10:20"), 15.0, 3, 2)
    ]


def test_full_hour_is_partial_in_recent_report_but_complete_in_hourly_report(spark):
    prices_df = create_df(
        spark, PRICES, [price(at("10:00") + slot * SLOT) for slot in range(13)]
    )
    assert values(coverage.compute_recent_completeness(prices_df, at("11:00"))) == [
        (13, 12, 92.31, "PARTIAL")
    ]
    hourly_df = coverage.compute_hourly_completeness(
        prices_df, at("09:00"), at("10:00")
    )
    assert values(hourly_df) == [
        (at("09:00"), 0, 0.0, "CRITICAL", 0),
        (at("10:00"), 12, 100.0, "COMPLETE", 0),
    ]


def test_health_check_ignores_rows_inserted_after_check_time(spark):
    prices_df = create_df(
        spark,
        PRICES,
        [
            price("10:00", inserted_at=at("10:05")),
            price("10:05", inserted_at=at("10:16")),
        ],
    )
    checks_df = health.replay_health_checks(
        prices_df, Grid(at("10:00"), at("10:20"), 10 * MINUTE)
    )
    assert values(
        checks_df, "check_time", "latest_timestamp", "status", "records_last_hour"
    ) == [
        (at("10:00"), None, "CRITICAL", 0),
        (at("10:10"), at("10:00"), "WARNING", 1),
        (at("10:20"), at("10:05"), "WARNING", 2),
    ]


def test_restart_precedes_the_earlier_of_checkpoint_and_latest_data(spark):
    state_df = create_df(
        spark,
        COLLECTOR_STATE,
        [collector("a", last_processed_timestamp=at("10:00")), collector("b")],
    )
    restarts = [
        values(
            collectors.compute_resume_positions(
                state_df, create_df(spark, PRICES, rows)
            ),
            "collector_name",
            "restart_ts",
        )
        for rows in ([price("10:10")], [])
    ]
    assert restarts == [
        [("a", at("09:55")), ("b", at("10:05"))],
        [("a", at("09:55")), ("b", None)],
    ]


def test_five_consecutive_errors_trigger_shutdown_and_six_set_error_state(spark):
    kinds = ["error"] * 5 + ["success"] + ["error"] * 3 + ["save"] + ["error"] * 3
    events = [
        collector_event(i, kind, at("10:00") + i * 4 * MINUTE)
        for i, kind in enumerate(kinds)
    ]
    streaks_df = collectors.find_error_streaks(
        create_df(spark, COLLECTOR_EVENTS, events * 2)
    )
    assert values(
        streaks_df, "consecutive_errors", "shuts_down", "is_error_state", "recovered_at"
    ) == [
        (5, True, False, at("10:20")),
        (6, True, True, None),
    ]


@pytest.mark.parametrize(
    ("oldest", "planned", "total"),
    [
        ("00:20", ["00:20", "00:15", "00:10", "00:05"], 4),
        ("00:11", ["00:11", "00:06", "00:01"], 2),
        ("00:10", [], 0),
    ],
)
def test_backfill_steps_back_from_oldest_row_to_midnight(spark, oldest, planned, total):
    plan = backfill.BackfillPlan.behind(
        at(oldest), Settings(backfill_months=2, fixed_time=at("2024-03-15 17:00"))
    )
    work_list_df = backfill.build_work_list(
        plan, create_df(spark, INTERVAL_PAYLOADS, [])
    )
    assert values(work_list_df, "seq", "slot_ts") == list(
        enumerate(map(at, planned), start=1)
    )
    assert plan.total_intervals == total


def test_ranking_excludes_items_missing_from_catalog(spark):
    prices_df = create_df(
        spark,
        PRICES,
        [price("10:00", 9, volume=50), price("10:00", 2), price("10:00", 1, low=None)],
    )
    ranking_df = market.find_most_active_items(
        prices_df,
        create_df(spark, ITEM_CATALOG, [item(1), item(2)]),
        at("11:00"),
        limit=1,
    )
    assert values(ranking_df) == [("Widget", 1, 1, 100.0, None, None)]


def test_last_correction_excludes_later_duplicates_of_retained_values(spark):
    records = [
        record(record_id, "10:00", high=high)
        for record_id, high in enumerate([5, 0, None, 5])
    ]
    corrections_df = feed.find_ignored_corrections(
        create_df(spark, PRICE_FEED, records * 2), create_df(spark, PRICES, [])
    )
    assert values(
        corrections_df, "kept_from", "kept_high_price", "corrections", "last_record_id"
    ) == [("feed", 5, 2, 2)]


def test_blockwise_scans_match_reference_sql(spark, tmp_path):
    data_dir = EdgeCaseMarket(seed=2).write(tmp_path)
    prices_df = DataFolder(spark, data_dir).read(PRICES)
    assert_same_rows(
        series.detect_spikes(prices_df).toArrow(), run_sql(data_dir, PRICE_SPIKES)
    )
    expected = run_sql(data_dir, PRICE_CHANGE_24H_MIGRATION)
    derived_df = series.with_derived_columns(prices_df)
    assert_same_rows(derived_df.select(expected.column_names).toArrow(), expected)
