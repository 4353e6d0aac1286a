"""Streaming monitors. Each processes all available input in a data folder, then returns its output table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from timegrid.functions.times import DAY, SLOT
from timegrid.plans.defaults import AS_OF, build_reporting_grid, create_working_store
from timegrid.schemas import (
    COLLECTION_ERRORS,
    COLLECTOR_EVENTS,
    COLLECTOR_STATE,
    PRICE_FEED,
)
from timegrid.sources.tables import DataFolder
from timegrid.streaming import deliveries, errors, feed
from timegrid.streaming.runner import await_all


def stream_error_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize and ingest the error stream, and return hourly error counts per category."""
    store = create_working_store(spark, data_dir)
    await_all(
        *errors.start_error_ingest(
            store, DataFolder(spark, data_dir).stream(COLLECTION_ERRORS)
        )
    )
    return store.table(errors.HOURLY_ERROR_COUNTS).read()


def stream_collector_error_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process error and success events, and return each collector's consecutive error count and status."""
    store = create_working_store(spark, data_dir, COLLECTOR_STATE)
    await_all(
        errors.start_error_state(
            store, DataFolder(spark, data_dir).stream(COLLECTOR_EVENTS)
        )
    )
    state_df = store.table(COLLECTOR_STATE).read()
    return state_df.select(
        "collector_name",
        "status",
        "consecutive_errors",
        "last_error_message",
        "last_error_at",
    )


def stream_interval_counts(
    spark: SparkSession, data_dir: str, *, width: timedelta = SLOT
) -> DataFrame:
    """Return on-time and late delivery counts and estimated distinct items per window (five minutes by default)."""
    store = create_working_store(spark, data_dir)
    await_all(
        deliveries.start_interval_counts(
            store, DataFolder(spark, data_dir).stream(PRICE_FEED)
        )
    )
    return deliveries.get_delivery_counts(store, width)


def stream_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up five-minute delivery counts and distinct item estimates by UTC day, without rescanning raw records."""
    return stream_interval_counts(spark, data_dir, width=DAY)


def stream_delivery_shortfalls(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Return periods with under half the baseline record count on time, and whether the rest were late or missing."""
    store = create_working_store(spark, data_dir)
    await_all(
        deliveries.start_interval_counts(
            store, DataFolder(spark, data_dir).stream(PRICE_FEED)
        )
    )
    return deliveries.detect_delivery_shortfalls(
        store, build_reporting_grid(now, start).start, now
    )


def stream_skipped_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Return the slots that received no feed records within 15 minutes, along with any late arrivals."""
    store = create_working_store(spark, data_dir)
    feed_stream = DataFolder(spark, data_dir).stream(PRICE_FEED)
    await_all(
        feed.start_skipped_intervals(
            store, feed_stream, build_reporting_grid(now, start)
        )
    )
    return store.table(feed.SKIPPED_INTERVALS).read()


def stream_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly price and volume per item from the feed, deduplicating replays and including late records."""
    store = create_working_store(spark, data_dir)
    await_all(
        feed.start_hourly_trend(store, DataFolder(spark, data_dir).stream(PRICE_FEED))
    )
    return store.table(feed.HOURLY_TREND).read()


def stream_item_silences(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return an inactivity alert for each period of more than an hour in which the feed had no price for an item."""
    store = create_working_store(spark, data_dir)
    feed_stream = DataFolder(spark, data_dir).stream(PRICE_FEED)
    await_all(feed.start_item_inactivity_tracking(store, feed_stream))
    return feed.get_inactivity_alerts(store, now)
