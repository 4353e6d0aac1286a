"""Dashboard queries and completeness and freshness checks for the price history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from timegrid.analytics import coverage, health, sketches
from timegrid.analytics.views import build_sql_views
from timegrid.functions.times import DAY, HOUR, MINUTE, WEEK, micros, floor_datetime
from timegrid.jobs.summaries import HOURLY_ITEM_SKETCHES, record_item_sketches
from timegrid.operators.grid import Grid
from timegrid.plans.defaults import (
    AS_OF,
    read_boundary_partitions,
    read_table,
    build_reporting_grid,
    create_working_store,
)
from timegrid.schemas import ITEM_CATALOG, PRICE_FEED, PRICES
from timegrid.sources.sql import run_sql

# Offset of each health check from the start of its slot. The previous slot should have been written by then.
CHECK_DELAY = 2 * MINUTE

MARKET_PANEL_SQL = """
SELECT window.start AS time, count(*) AS records, sum(total_volume) AS volume, avg(spread) AS avg_spread
FROM prices
WHERE $__timeFilter(ts)
GROUP BY window(ts, :step)
"""


def completeness_last_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Return actual and expected interval counts for the lookback window, with a completeness status."""
    return coverage.compute_recent_completeness(
        read_table(spark, data_dir, PRICES, since=now - lookback), now, lookback
    )


def hourly_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Count how many of the 12 slots in each completed hour have data."""
    first_hour = floor_datetime(build_reporting_grid(now, start).start, HOUR)
    last_hour = floor_datetime(now - HOUR, HOUR)
    return coverage.compute_hourly_completeness(
        read_table(spark, data_dir, PRICES), first_hour, last_hour
    )


def presence_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = 6 * HOUR,
) -> DataFrame:
    """Count rows and distinct items per five-minute bucket in the lookback window."""
    return coverage.count_rows_per_bucket(
        read_table(spark, data_dir, PRICES, since=now - lookback), now, lookback
    )


def interval_records(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Count rows, distinct items and non-null high and low prices in each of the latest 12 intervals."""
    return coverage.interval_records(
        read_table(spark, data_dir, PRICES, since=now - lookback), now, lookback
    )


def interval_volume_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Return market volume statistics for each of the latest 12 intervals."""
    return coverage.compute_interval_volumes(
        read_table(spark, data_dir, PRICES, since=now - lookback), now, lookback
    )


def stale_items(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Return the 20 most recently seen items that have had no data for more than an hour."""
    return coverage.find_stale_items(
        read_table(spark, data_dir, PRICES, since=now - lookback), now, lookback
    )


def tradeable_items_missing(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Return all tradeable items with no rows in the lookback window."""
    prices = read_table(spark, data_dir, PRICES, since=now - lookback)
    return coverage.find_missing_tradeable_items(
        prices, read_table(spark, data_dir, ITEM_CATALOG), now, lookback
    )


def item_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = WEEK,
) -> DataFrame:
    """Return the top 30 items by row count in the lookback window."""
    prices = read_table(spark, data_dir, PRICES, since=now - lookback)
    return coverage.find_best_covered_items(
        prices, read_table(spark, data_dir, ITEM_CATALOG), now, lookback
    )


def item_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's first timestamp, last timestamp and row count in the price history."""
    return coverage.get_item_time_ranges(read_table(spark, data_dir, PRICES))


def store_totals(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return a single-row summary of the price history's size, time span and freshness."""
    return health.summarize_history(read_table(spark, data_dir, PRICES), now)


def data_freshness(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return the age of the latest row and its freshness status."""
    return health.compute_freshness(read_boundary_partitions(spark, data_dir), now)


def recent_activity(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return the ingestion status and row counts for the last 5, 10 and 60 minutes."""
    return health.summarize_recent_activity(
        read_table(spark, data_dir, PRICES, since=now - HOUR), now
    )


def insert_rate(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Summarize rows inserted per minute over the last 10 minutes."""
    return health.compute_insert_rate(read_table(spark, data_dir, PRICES), now)


def newest_rows(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """The five newest rows of the history."""
    return health.get_latest_rows(
        read_boundary_partitions(spark, data_dir, limit), limit
    )


def monitoring_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Replay the period's five-minute health checks, using only the data available at each check time."""
    check_grid = Grid(build_reporting_grid(now, start).start + CHECK_DELAY, now)
    return health.replay_health_checks(read_table(spark, data_dir, PRICES), check_grid)


def dashboard_market_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    now: datetime = AS_OF,
    step: timedelta = HOUR,
) -> DataFrame:
    """Run the dashboard SQL over the given time range, returning row count, volume and average spread per step."""
    start = build_reporting_grid(now, start).start
    tables = build_sql_views(
        {PRICES.name: read_table(spark, data_dir, PRICES, since=start)}
    )
    return run_sql(
        spark,
        MARKET_PANEL_SQL,
        tables,
        {"step": f"{micros(step)} microseconds"},
        (start, now),
    )


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly item sketches and use them to estimate distinct items per hour, per day and overall."""
    store = create_working_store(spark, data_dir)
    record_item_sketches(store, read_table(spark, data_dir, PRICES))
    return sketches.active_items(store.table(HOURLY_ITEM_SKETCHES).read())


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each collector's arrival lag (typical and worst case)."""
    return sketches.compute_arrival_lag(read_table(spark, data_dir, PRICE_FEED))
