"""Market reports on trading volume, spreads, volatility and activity over time.

Every report aggregates the price history before joining the catalogue. The join then has one row per item (or item and
period) on either side, so a heavily traded item cannot skew it and the catalogue need not fit in memory.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timegrid.functions.numbers import percent, rounded_percent, sample_stddev
from timegrid.functions.prices import spread, spread_percent, total_volume
from timegrid.functions.times import (
    DAY,
    HOUR,
    WEEK,
    is_recent,
    time_bucket,
    utc_day,
    utc_hour_of_day,
)

ItemIds = int | Collection[int] | None


def with_item_names(item_stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join the catalogue on ``item_id`` and add the item's name as the first column."""
    return item_stats.join(catalog.select("item_id", "name"), "item_id").select(
        "name", *item_stats.columns
    )


def find_most_active_items(
    prices: DataFrame,
    catalog: DataFrame,
    now: datetime,
    lookback: timedelta = DAY,
    limit: int = 20,
) -> DataFrame:
    """Return the items with the highest traded volume, with their mean prices and spread."""
    item_stats = (
        prices.filter(is_recent("ts", now, lookback))
        .groupBy("item_id")
        .agg(
            F.sum(total_volume()).alias("total_volume"),
            F.avg("avg_high_price").alias("avg_high_price"),
            F.avg("avg_low_price").alias("avg_low_price"),
            F.avg(spread()).alias("avg_spread"),
        )
    )
    return (
        with_item_names(item_stats, catalog)
        .orderBy(F.desc("total_volume"), "item_id")
        .limit(limit)
    )


def find_widest_spreads(
    prices: DataFrame,
    catalog: DataFrame,
    now: datetime,
    lookback: timedelta = DAY,
    min_price: int = 1000,
    limit: int = 20,
) -> DataFrame:
    """Return the items with the widest positive spread relative to price, using rows priced above ``min_price``."""
    item_stats = (
        prices.filter(is_recent("ts", now, lookback))
        .filter((F.col("avg_high_price") > min_price) & F.isnotnull("avg_low_price"))
        .groupBy("item_id")
        .agg(
            F.avg(spread()).alias("avg_spread"),
            F.avg("avg_high_price").alias("avg_price"),
            spread_percent(spread(), "avg_high_price"),
        )
        .filter("avg_spread > 0")
    )
    return (
        with_item_names(item_stats, catalog)
        .orderBy(F.desc("spread_percent"), "item_id")
        .limit(limit)
    )


def find_most_volatile_items(
    prices: DataFrame,
    catalog: DataFrame,
    now: datetime,
    lookback: timedelta = DAY,
    min_rows: int = 10,
    limit: int = 20,
) -> DataFrame:
    """Rank items by the coefficient of variation of their high price. A mean of 0 gives null, which ranks first."""
    item_stats = (
        prices.filter(is_recent("ts", now, lookback) & F.isnotnull("avg_high_price"))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("rows"),
            sample_stddev("avg_high_price").alias("price_stddev"),
            F.avg("avg_high_price").alias("avg_price"),
        )
        .filter(F.col("rows") >= min_rows)
        .withColumn(
            "volatility_pct", percent(F.col("price_stddev"), F.col("avg_price"))
        )
        .drop("rows")
    )
    return (
        with_item_names(item_stats, catalog)
        .orderBy(F.desc_nulls_first("volatility_pct"), "item_id")
        .limit(limit)
    )


def find_item_with_most_rows(prices: DataFrame) -> int | None:
    """Return the id of the item with the most rows, or None if there are no rows."""
    top_row = (
        prices.groupBy("item_id").count().orderBy(F.desc("count"), "item_id").first()
    )
    return top_row.item_id if top_row else None


def compute_price_trend(
    prices: DataFrame,
    item_id: ItemIds,
    now: datetime,
    lookback: timedelta = WEEK,
    bucket: timedelta = HOUR,
) -> DataFrame:
    """Compute the mean high price and traded volume per time bucket for one or a few items.

    The item and time filters are pushed down to the Parquet scan.
    """
    item_ids = list(item_id) if isinstance(item_id, Collection) else [item_id]
    return (
        prices.filter(F.col("item_id").isin(item_ids) & is_recent("ts", now, lookback))
        .groupBy("item_id", time_bucket("ts", bucket).alias("hour"))
        .agg(
            F.avg("avg_high_price").alias("avg_price"),
            F.sum(total_volume()).alias("volume"),
        )
    )


def find_largest_volume_changes(
    prices: DataFrame,
    catalog: DataFrame,
    now: datetime,
    lookback: timedelta = 2 * HOUR,
    limit: int = 20,
) -> DataFrame:
    """Return the largest changes in an item's volume from one hour to any later hour.

    Only an item's top and bottom ``limit + 1`` hours by volume are paired. This pruning does not affect the result:
    a pair with any other hour is outranked by ``limit`` pairs that use these instead.
    """
    item_window = Window.partitionBy("item_id")
    top_or_bottom_rank = F.least(
        F.row_number().over(item_window.orderBy("volume", "hour")),
        F.row_number().over(item_window.orderBy(F.desc("volume"), "hour")),
    )
    preceding_hours_window = item_window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hour_pairs = (
        prices.filter(is_recent("ts", now, lookback))
        .groupBy("item_id", time_bucket("ts", HOUR).alias("hour"))
        .agg(F.sum(total_volume()).alias("volume"))
        .withColumn("place", top_or_bottom_rank)
        .filter(F.col("place") <= limit + 1)
        .withColumn(
            "earlier",
            F.collect_list(F.struct("hour", "volume")).over(preceding_hours_window),
        )
        .selectExpr("item_id", "hour", "volume", "explode(earlier) AS previous")
        .selectExpr(
            "item_id",
            "hour AS last_hour",
            "previous.hour AS previous_hour",
            "volume AS last_hour_volume",
            "previous.volume AS previous_hour_volume",
            "volume - previous.volume AS volume_change",
        )
    )
    return (
        with_item_names(hour_pairs, catalog)
        .orderBy(F.abs("volume_change").desc(), "item_id", "last_hour", "previous_hour")
        .limit(limit)
        .withColumn(
            "volume_change_pct",
            rounded_percent(F.col("volume_change"), F.col("previous_hour_volume")),
        )
    )


def compute_volume_by_hour_of_day(
    prices: DataFrame, now: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    """Compute the mean volume per record for each hour of the UTC day."""
    return (
        prices.filter(is_recent("ts", now, lookback))
        .groupBy(utc_hour_of_day("ts").alias("hour_of_day"))
        .agg(
            F.avg(total_volume()).alias("avg_volume"), F.count("*").alias("data_points")
        )
    )


def compute_candles(prices: DataFrame, bucket: timedelta = HOUR) -> DataFrame:
    """Compute OHLC and mean of the high price per item and time bucket, with volume and the volume-weighted price."""
    # Price times volume can overflow 64 bits, so turnover is summed as a double.
    turnover = F.expr("""coalesce(double(avg_high_price) * high_price_volume, 0)
           + coalesce(double(avg_low_price) * low_price_volume, 0)""")
    priced_volume = F.expr("""coalesce(nvl2(avg_high_price, high_price_volume, 0), 0)
           + coalesce(nvl2(avg_low_price, low_price_volume, 0), 0)""")
    high_price_ts = F.expr("nvl2(avg_high_price, ts, NULL)")
    return prices.groupBy("item_id", time_bucket("ts", bucket).alias("hour")).agg(
        F.min_by("avg_high_price", high_price_ts).alias("open_price"),
        F.max_by("avg_high_price", high_price_ts).alias("close_price"),
        F.max("avg_high_price").alias("max_price"),
        F.min("avg_high_price").alias("min_price"),
        F.avg("avg_high_price").alias("avg_price"),
        F.sum(total_volume()).alias("volume"),
        F.try_divide(F.sum(turnover), F.sum(priced_volume)).alias("weighted_price"),
    )


def find_daily_leaders(
    prices: DataFrame, catalog: DataFrame, top_n: int = 20, min_rows: int = 10
) -> DataFrame:
    """Return each UTC day's most traded items, with spread, volatility and day-over-day volume change."""
    volatility = percent(sample_stddev("avg_high_price"), F.avg("avg_high_price"))
    daily_stats = prices.groupBy("item_id", utc_day("ts").alias("day")).agg(
        F.sum(total_volume()).alias("total_volume"),
        F.avg(spread()).alias("avg_spread"),
        F.when(F.count("avg_high_price") >= min_rows, volatility).alias(
            "volatility_pct"
        ),
    )
    lag_window = Window.partitionBy("item_id").orderBy("day")
    prev_day_volume = F.when(
        F.lag("day").over(lag_window) == F.date_sub("day", 1),
        F.lag("total_volume").over(lag_window),
    )
    rank_window = Window.partitionBy("day").orderBy(F.desc("total_volume"), "item_id")
    return (
        with_item_names(daily_stats, catalog)
        .withColumn("volume_change", F.col("total_volume") - prev_day_volume)
        .withColumn("place", F.row_number().over(rank_window))
        # Spark applies this limit in every task before the shuffle, so no task receives a whole day.
        .filter(F.col("place") <= top_n)
        .select(
            "day",
            "place",
            "item_id",
            "name",
            "total_volume",
            "avg_spread",
            "volatility_pct",
            "volume_change",
        )
    )
