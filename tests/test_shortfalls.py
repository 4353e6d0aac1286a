"""Test detection of windows whose record counts fall far below the baseline from previous days."""

import re

import pytest

from tests.builders import at, create_df, values
from timegrid.analytics.shortfalls import ShortfallRule, find_shortfalls
from timegrid.cli import main
from timegrid.functions.times import DAY, HOUR, SLOT
from timegrid.operators.grid import Grid
from timegrid.schemas import INTERVAL_COUNTS
from timegrid.streaming.deliveries import detect_delivery_shortfalls

START = at("10:00")


def day(days_ago, *on_time_counts, late=0):
    """Build one day's count rows for consecutive windows starting at 10:00, skipping windows whose count is None."""
    return [
        {
            "window_start": START - days_ago * DAY + i * SLOT,
            "record_count": count,
            "late_records": late,
        }
        for i, count in enumerate(on_time_counts)
        if count is not None
    ]


def test_consecutive_shortfalls_are_merged_and_classified_as_lost_or_delayed(spark):
    baseline_rows = [
        row
        for days_ago in (1, 2, 3)
        for row in day(days_ago, 100, 100, 100, 100, 100, 4)
    ]
    counts_df = create_df(
        spark, INTERVAL_COUNTS, baseline_rows + day(0, 49, None, 1, 50, 20, 2, late=30)
    )
    assert values(find_shortfalls(counts_df, Grid(START, START + HOUR))) == [
        (at("10:00"), at("10:15"), 3, 1, 300.0, 50, 60, "lost"),
        (at("10:20"), at("10:25"), 1, 0, 100.0, 20, 30, "delayed"),
    ]


def test_baseline_is_robust_to_outages_and_spikes_and_requires_more_than_two_days(
    spark,
):
    daily_counts = [
        (10, 10),
        (0, 10),
        (0, 0),
        (12, None),
        (9000, None),
        (0, None),
        (None, None),
        (1, 10),
    ]
    counts_df = create_df(
        spark,
        INTERVAL_COUNTS,
        [
            row
            for days_ago, counts in enumerate(daily_counts, start=1)
            for row in day(days_ago, *counts)
        ],
    )
    shortfalls_df = find_shortfalls(counts_df, Grid(START, START + HOUR))
    assert values(shortfalls_df, "shortfall_start", "windows", "usual_records") == [
        (START, 1, 12.0)
    ]


def test_detection_evaluates_only_closed_windows_and_prunes_partitions(
    spark, store, tmp_path
):
    rows = [row for days_ago in range(1, 12) for row in day(days_ago, 10, 10, 10)]
    store.table(INTERVAL_COUNTS).append(create_df(spark, INTERVAL_COUNTS, rows))
    before_close_df = detect_delivery_shortfalls(store, START, at("10:19"))
    assert before_close_df.count() == 0
    assert (
        min(
            re.search(r"utc_day=([\d-]+)", path)[1]
            for path in before_close_df.inputFiles()
        )
        == "2024-01-08"
    )

    report_path = str(tmp_path / "report")
    main(
        [
            "activity",
            store.root,
            "shortfalls",
            "--now",
            "2024-01-15T10:25:00Z",
            "--hours",
            "1",
            "--output",
            report_path,
        ]
    )
    assert values(
        spark.read.parquet(report_path), "shortfall_start", "shortfall_end"
    ) == [(START, at("10:10"))]


def test_rejects_invalid_rule_and_window_width(spark):
    with pytest.raises(ValueError, match="min_days"):
        ShortfallRule(days=2)
    with pytest.raises(ValueError, match="divide a day"):
        find_shortfalls(
            create_df(spark, INTERVAL_COUNTS, []), Grid(START, START, 7 * HOUR)
        )
