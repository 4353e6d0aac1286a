"""Edge-case tests for column expressions and time arithmetic."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.builders import at, values
from timegrid.functions import json_values, tiers, times
from timegrid.functions.errors import keyword_category
from timegrid.functions.numbers import rounded_percent, sample_stddev
from timegrid.functions.times import HOUR, SECOND, SLOT
from timegrid.settings import Settings


def evaluate(spark, *expressions):
    aliased_cols = (
        expression.alias(f"value_{index}")
        for index, expression in enumerate(expressions)
    )
    return list(values(spark.range(1).select(*aliased_cols))[0])


def test_ensure_utc_converts_offsets_and_rejects_naive_datetimes():
    assert (
        times.ensure_utc(datetime(2024, 1, 15, 12, tzinfo=timezone(2 * HOUR))).hour
        == 10
    )
    assert times.ensure_utc(datetime(2024, 1, 15, 10), strict=False) == at("10:00")
    with pytest.raises(ValueError, match="no time zone"):
        times.ensure_utc(datetime(2024, 1, 15, 10))


@pytest.mark.parametrize(
    ("moment", "months", "expected"),
    [
        ("2024-08-31 10:00", 6, "2024-02-29 10:00"),
        ("2023-03-31", 1, "2023-02-28"),
        ("2024-01-15", 13, "2022-12-15"),
    ],
)
def test_subtract_months_clamps_to_month_end(moment, months, expected):
    assert times.subtract_months(at(moment), months) == at(expected)


def test_settings_reject_negative_durations():
    with pytest.raises(ValueError, match="negative"):
        Settings(restart_overlap=-SLOT)


def test_buckets_and_days_use_utc_and_floor_pre_epoch_timestamps(spark):
    before_epoch = at("1969-12-31 23:59:59.5")
    after_midnight = at("00:59:59.999999")
    assert evaluate(
        spark,
        times.time_bucket(before_epoch, SLOT),
        times.utc_day(before_epoch),
        times.time_bucket(after_midnight, HOUR),
        times.utc_day(after_midnight),
        times.utc_hour_of_day(after_midnight),
    ) == [at("1969-12-31 23:55"), date(1969, 12, 31), at("00:00"), date(2024, 1, 15), 0]


def test_iso_text_matches_isoformat_including_dst_gap(spark):
    timestamps = [
        at("2024-03-10 02:30"),
        at("10:00:00.000010"),
        at("9999-12-31 23:59:59.999999"),
        times.EPOCH,
    ]
    assert evaluate(spark, *map(times.iso_text, timestamps)) == [
        ts.isoformat() for ts in timestamps
    ]


def test_elapsed_minutes_round_half_away_from_zero(spark):
    start = at("10:00")
    durations = [
        times.rounded_elapsed(start, start + seconds * SECOND)
        for seconds in (150, 149, -150)
    ]
    assert evaluate(spark, *durations) == [3, 2, -3]


def test_is_recent_has_exclusive_lower_bound_and_no_upper_bound(spark):
    timestamps = [at("09:00"), at("09:00") + timedelta(microseconds=1), at("23:00")]
    assert evaluate(
        spark, *(times.is_recent(ts, at("10:00"), HOUR) for ts in timestamps)
    ) == [False, True, True]


def test_rounded_percent_handles_rounding_ties_and_division_by_zero(spark):
    ratios = [(12, 13), (201, 20_000), (-201, 20_000), (1, 0), (2**62, 1)]
    actual = evaluate(
        spark, *(rounded_percent(F.lit(part), F.lit(total)) for part, total in ratios)
    )
    assert actual == [92.31, 1.01, -1.01, None, 100.0 * 2**62]


def test_stddev_of_constant_values_is_exactly_zero(spark):
    constant_df = spark.range(343, numPartitions=7).select(
        F.lit(10**15 + 1).alias("price")
    )
    assert values(constant_df.agg(sample_stddev("price"))) == [(0.0,)]
    assert values(constant_df.limit(1).agg(sample_stddev("price"))) == [(None,)]


def test_tier_thresholds(spark):
    freshness = evaluate(
        spark, *(tiers.freshness_tier(F.lit(lag)) for lag in (5, 5.1, 15, 16, None))
    )
    assert freshness == ["HEALTHY", "WARNING", "WARNING", "CRITICAL", "CRITICAL"]
    completeness = evaluate(
        spark,
        *(tiers.completeness_tier(F.lit(count), 20) for count in (21, 20, 19, 16, 15)),
    )
    assert completeness == [
        "NEAR_COMPLETE",
        "COMPLETE",
        "NEAR_COMPLETE",
        "PARTIAL",
        "CRITICAL",
    ]


def test_keyword_category_returns_first_match(spark):
    # Synthetic error messages.
    expected = {
        None: "UNKNOWN",
        "Database connection timeout": "NETWORK",
        "Rate limited by API": "RATE_LIMIT",
        "sql error": "DATABASE",
        "invalid JSON": "API",
        "disk full": "RESOURCE",
        "x": "UNKNOWN",
    }
    messages_df = spark.range(1).select(
        F.explode(F.lit(list(expected))).alias("error_message")
    )
    assert dict(values(messages_df, "error_message", keyword_category())) == expected


def test_parse_json_requires_single_complete_value(spark):
    # All but the first two strings are intentionally malformed.
    json_strings = [
        '{"a": 1}',
        " [1]\n",
        '{"a": 1} x',
        "1, 2",
        "{'a': 1}",
        "",
        '{"a": [1',
        "1]",
    ]
    is_valid = evaluate(
        spark,
        *(json_values.parse_json(F.lit(text)).isNotNull() for text in json_strings),
    )
    assert is_valid == [True, True, False, False, False, False, False, False]
