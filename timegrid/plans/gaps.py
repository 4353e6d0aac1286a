"""Queries that detect, register and fill gaps in the price history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from timegrid.analytics import gaps
from timegrid.functions.times import DAY, HOUR, SLOT, rounded_elapsed
from timegrid.jobs.gaps import refill_gaps, register_gaps
from timegrid.plans.defaults import (
    AS_OF,
    read_table,
    build_reporting_grid,
    create_working_store,
)
from timegrid.schemas import DATA_GAPS, PRICE_FEED, PRICES


def item_missing_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    now: datetime = AS_OF,
    step: timedelta = SLOT,
) -> DataFrame:
    """Return each item's missing slots from ``start`` to ``now``."""
    return gaps.find_item_missing_slots(
        read_table(spark, data_dir, PRICES), build_reporting_grid(now, start, step)
    )


def item_gap_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    now: datetime = AS_OF,
    step: timedelta = SLOT,
) -> DataFrame:
    """Return each item's ranges of consecutive missing slots, with their lengths."""
    return gaps.find_item_gaps(
        read_table(spark, data_dir, PRICES), build_reporting_grid(now, start, step)
    )


def grid_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Return the slots from ``start`` to ``now`` that have no rows for any item."""
    return gaps.build_gap_series(
        read_table(spark, data_dir, PRICES), build_reporting_grid(now, start)
    )


def bucket_series(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Count rows per five-minute bucket from ``start`` to ``now``, flagging empty buckets."""
    return gaps.build_bucket_series(
        read_table(spark, data_dir, PRICES), build_reporting_grid(now, start)
    )


def recent_missing_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Return the missing slots within ``lookback``, each with the minutes since the previous missing slot."""
    return gaps.find_recent_missing_slots(
        read_table(spark, data_dir, PRICES, since=now - lookback - HOUR), now, lookback
    )


def empty_slots_24h(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Return the slots with no data within ``lookback`` (24 hours by default)."""
    return gaps.find_recent_empty_slots(
        read_table(spark, data_dir, PRICES, since=now - lookback - HOUR), now, lookback
    )


def recent_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = 6 * HOUR,
) -> DataFrame:
    """Return the 10 most recent outages longer than 10 minutes within ``lookback``."""
    return gaps.find_recent_outages(
        read_table(spark, data_dir, PRICES, since=now - lookback), now, lookback
    )


def recent_gaps(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return the 50 most recently detected gaps from the last seven days."""
    return gaps.get_recently_detected_gaps(read_table(spark, data_dir, DATA_GAPS), now)


def gap_register_update(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Insert newly detected price history gaps into the gaps table and return the inserted rows."""
    store = create_working_store(spark, data_dir, DATA_GAPS)
    new_gaps = register_gaps(
        store,
        read_table(spark, data_dir, PRICES),
        build_reporting_grid(now, start),
        now,
    )
    return gaps.with_duration(new_gaps).select(
        "gap_id",
        "item_id",
        "gap_start",
        "gap_end",
        "duration_minutes",
        rounded_elapsed("gap_start", "gap_end", SLOT)
        .cast("int")
        .alias("missing_intervals"),
        "detected_at",
        "status",
        "fill_attempts",
    )


def gap_refill(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Fill the open gaps in the gaps table from the price feed and return the outcome for each."""
    store = create_working_store(spark, data_dir, PRICES, DATA_GAPS)
    return refill_gaps(store, read_table(spark, data_dir, PRICE_FEED), now).select(
        "gap_id",
        "item_id",
        "expected_intervals",
        "missing_before",
        "missing_after",
        "status",
        "filled_at",
        "filled_by",
        "fill_attempts",
    )
