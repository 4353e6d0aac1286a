"""Coverage and completeness of the price history by interval, hour, day and item."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from timegrid.analytics.market import with_item_names
from timegrid.functions.numbers import rounded_percent
from timegrid.functions.prices import total_volume
from timegrid.functions.tiers import completeness_tier
from timegrid.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SLOT,
    WEEK,
    elapsed,
    to_timestamp_column,
    is_recent,
    offset_in_step,
    time_bucket,
    utc_day,
)
from timegrid.operators.grid import Grid


def compute_recent_completeness(
    prices: DataFrame, now: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return one row comparing the distinct timestamps since ``now - lookback`` with the expected slot count.

    The expected count includes both endpoints but the actual count excludes the start, so a complete hour scores
    12 of 13. Alert thresholds are calibrated to this scale; ``compute_hourly_completeness`` gives the true percentage.
    """
    expected_slots = lookback // SLOT + 1
    counts = prices.filter(is_recent("ts", now, lookback)).agg(
        F.lit(expected_slots).cast("bigint").alias("total_expected"),
        F.count_distinct("ts").alias("total_actual"),
    )
    return _with_completeness(counts, expected_slots)


def compute_hourly_completeness(
    prices: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Compute the percentage of filled slots (out of 12) and the off-grid row count per hour, including empty hours."""
    hourly_grid = Grid(first_hour, last_hour, HOUR)
    is_on_grid = offset_in_step("ts", SLOT) == 0
    counts = (
        prices.filter(
            (F.col("ts") >= to_timestamp_column(first_hour))
            & (F.col("ts") < to_timestamp_column(last_hour + HOUR))
        )
        .groupBy(time_bucket("ts", SLOT).alias("bucket"))
        .agg(
            F.bool_or(is_on_grid).alias("is_filled"),
            F.count_if(~is_on_grid).alias("off_grid"),
        )
        .groupBy(hourly_grid.slot_of("bucket").alias("slot"))
        .agg(
            F.count_if("is_filled").alias("total_actual"),
            F.sum("off_grid").alias("off_grid_rows"),
        )
    )
    all_hours = (
        hourly_grid.slots(prices.sparkSession).join(counts, "slot", "left").fillna(0)
    )
    return _with_completeness(all_hours, HOUR // SLOT).select(
        hourly_grid.time_of("slot").alias("hour"),
        "total_actual",
        "completeness_percentage",
        "status",
        "off_grid_rows",
    )


def count_rows_per_bucket(
    prices: DataFrame, now: datetime, lookback: timedelta = 6 * HOUR
) -> DataFrame:
    """Count rows and distinct items in each non-empty five-minute bucket."""
    return _group_recent_by_bucket(prices, now, lookback, "time_interval").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("item_id").alias("unique_items"),
    )


def interval_records(
    prices: DataFrame, now: datetime, lookback: timedelta = HOUR, limit: int = 12
) -> DataFrame:
    """Count rows, distinct items and non-null high and low prices for the latest intervals."""
    counts = _group_recent_by_bucket(prices, now, lookback, "interval_time").agg(
        F.count("*").alias("total_records"),
        F.count_distinct("item_id").alias("unique_items"),
        F.count("avg_high_price").alias("with_high_price"),
        F.count("avg_low_price").alias("with_low_price"),
    )
    return counts.orderBy(F.desc("interval_time")).limit(limit)


def compute_interval_volumes(
    prices: DataFrame, now: datetime, lookback: timedelta = HOUR, limit: int = 12
) -> DataFrame:
    """Compute the market-wide total and mean volume on each side for the latest intervals."""
    volumes = _group_recent_by_bucket(prices, now, lookback, "interval_time").agg(
        F.sum("high_price_volume").alias("total_high_volume"),
        F.sum("low_price_volume").alias("total_low_volume"),
        F.sum(total_volume()).alias("combined_volume"),
        F.avg("high_price_volume").alias("avg_high_volume"),
        F.avg("low_price_volume").alias("avg_low_volume"),
    )
    return volumes.orderBy(F.desc("interval_time")).limit(limit)


def get_item_time_ranges(prices: DataFrame) -> DataFrame:
    """Return each item's row count and first and last timestamps."""
    return prices.groupBy("item_id").agg(
        F.count("*").alias("record_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def find_best_covered_items(
    prices: DataFrame,
    catalog: DataFrame,
    now: datetime,
    lookback: timedelta = WEEK,
    limit: int = 30,
) -> DataFrame:
    """Return the catalog items with the highest row counts within ``lookback``."""
    time_ranges = get_item_time_ranges(prices.filter(is_recent("ts", now, lookback)))
    return (
        with_item_names(time_ranges, catalog)
        .orderBy(F.desc("record_count"), "item_id")
        .limit(limit)
    )


def find_stale_items(
    prices: DataFrame,
    now: datetime,
    lookback: timedelta = DAY,
    stale_after: timedelta = HOUR,
    limit: int = 20,
) -> DataFrame:
    """Return items seen within ``lookback`` whose latest row is older than ``stale_after``, most recent first."""
    return (
        get_item_time_ranges(prices.filter(is_recent("ts", now, lookback)))
        .select("item_id", "last_seen", elapsed("last_seen", now).alias("minutes_ago"))
        .filter(F.col("minutes_ago") > stale_after / MINUTE)
        .orderBy(F.desc("last_seen"), "item_id")
        .limit(limit)
    )


def find_missing_tradeable_items(
    prices: DataFrame, catalog: DataFrame, now: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return tradeable items with no recent rows, including those with no price history at all."""
    recent_item_ids = (
        prices.filter(is_recent("ts", now, lookback)).select("item_id").distinct()
    )
    return (
        catalog.filter("tradeable")
        .select("item_id", "name", "tradeable")
        .join(recent_item_ids, "item_id", "left_anti")
    )


def get_known_item_ids(
    source_entries: DataFrame, catalog: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return every item ID in the source, catalog or price history, and which of these datasets contain it."""
    item_references = (
        source_entries.selectExpr("item_id", "true AS in_source")
        .unionByName(
            catalog.selectExpr("item_id", "true AS in_catalog"),
            allowMissingColumns=True,
        )
        .unionByName(prices.select("item_id", "ts"), allowMissingColumns=True)
    )
    return item_references.groupBy("item_id").agg(
        F.expr("count(in_source) > 0 AS in_source"),
        F.expr("count(in_catalog) > 0 AS in_catalog"),
        F.count("ts").alias("price_rows"),
        F.min("ts").alias("first_seen"),
    )


def compute_daily_profile(prices: DataFrame) -> DataFrame:
    """Compute the row count, distinct item and timestamp counts, and time range for each UTC day."""
    return prices.groupBy(utc_day("ts").alias("day")).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("item_id").alias("unique_items"),
        F.count_distinct("ts").alias("unique_times"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _group_recent_by_bucket(
    prices: DataFrame, now: datetime, lookback: timedelta, bucket_col: str
) -> GroupedData:
    return prices.filter(is_recent("ts", now, lookback)).groupBy(
        time_bucket("ts", SLOT).alias(bucket_col)
    )


def _with_completeness(counts: DataFrame, expected_slots: int) -> DataFrame:
    actual_slots = F.col("total_actual")
    return counts.withColumns(
        {
            "completeness_percentage": rounded_percent(
                actual_slots, F.lit(expected_slots)
            ),
            "status": completeness_tier(actual_slots, expected_slots),
        }
    )
