"""Market reports over the price history."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timegrid.analytics import backtest, market, series, sketches
from timegrid.functions.times import DAY, HOUR, WEEK
from timegrid.plans.by_name import run_by_name
from timegrid.plans.defaults import AS_OF, read_table, build_reporting_grid
from timegrid.schemas import ITEM_CATALOG, PRICES
from timegrid.sources.tables import conform_to_schema, create_literal_df

_MARKET_REPORT_COLUMNS = {
    "report": "string",
    "item_id": "bigint",
    "place": "int",
    "hour": "timestamp",
    "value": "double",
}


def most_active_items(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = DAY,
    limit: int = 20,
) -> DataFrame:
    """The twenty most traded items of the last day, with their mean prices and spread."""
    prices = read_table(spark, data_dir, PRICES, since=now - lookback)
    return market.find_most_active_items(
        prices, read_table(spark, data_dir, ITEM_CATALOG), now, lookback, limit=limit
    )


def top_spread_items(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = DAY,
    min_price: int = 1000,
    limit: int = 20,
) -> DataFrame:
    """The twenty items with the widest relative spread in the last day, where flipping pays best."""
    prices = read_table(spark, data_dir, PRICES, since=now - lookback)
    items = read_table(spark, data_dir, ITEM_CATALOG)
    return market.find_widest_spreads(
        prices, items, now, lookback, min_price=min_price, limit=limit
    )


def item_price_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    item_id: market.ItemIds = None,
    now: datetime = AS_OF,
    lookback: timedelta = WEEK,
) -> DataFrame:
    """One item's hourly price and volume over the last week; by default, of the item with the most rows."""
    if item_id is None:
        item_id = market.find_item_with_most_rows(read_table(spark, data_dir, PRICES))
    return market.compute_price_trend(
        read_table(spark, data_dir, PRICES, since=now - lookback),
        item_id,
        now,
        lookback,
    )


def price_volatility(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = DAY,
    limit: int = 20,
) -> DataFrame:
    """The twenty items whose price was least steady in the last day."""
    prices = read_table(spark, data_dir, PRICES, since=now - lookback)
    return market.find_most_volatile_items(
        prices, read_table(spark, data_dir, ITEM_CATALOG), now, lookback, limit=limit
    )


def volume_change(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = 2 * HOUR,
    limit: int = 20,
) -> DataFrame:
    """The twenty sharpest rises or falls in an item's volume between the latest hours."""
    prices = read_table(spark, data_dir, PRICES, since=now - lookback)
    return market.find_largest_volume_changes(
        prices, read_table(spark, data_dir, ITEM_CATALOG), now, lookback, limit=limit
    )


def hour_of_day_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = WEEK,
) -> DataFrame:
    """Mean volume by hour of the day over the last week, which shows when the market is liquid."""
    return market.compute_volume_by_hour_of_day(
        read_table(spark, data_dir, PRICES, since=now - lookback), now, lookback
    )


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly chart candles of every item over the whole history."""
    return market.compute_candles(read_table(spark, data_dir, PRICES))


def daily_market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's twenty most traded items, with spread, volatility and change in volume."""
    return market.find_daily_leaders(
        read_table(spark, data_dir, PRICES), read_table(spark, data_dir, ITEM_CATALOG)
    )


def price_grid_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Every item's five-minute series without holes, the last known prices carried forward."""
    return series.fill_forward(
        read_table(spark, data_dir, PRICES), build_reporting_grid(now, start)
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices more than four standard deviations from their item's previous 24 hours."""
    return series.detect_spikes(read_table(spark, data_dir, PRICES))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's usual, low and high spread, as approximate percentiles."""
    return sketches.compute_spread_quantiles(read_table(spark, data_dir, PRICES))


def spread_trade_backtest(
    spark: SparkSession, data_dir: str, *, min_price: int = 1000, limit: int = 20
) -> DataFrame:
    """What the list of widest spreads would have earned in each four-hour window of the history."""
    prices = read_table(spark, data_dir, PRICES)
    items = read_table(spark, data_dir, ITEM_CATALOG)
    return backtest.backtest_spreads(prices, items, min_price, limit)


def report_entry_point(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """A briefing from reports requested by name: three rankings, and the price trends of the five most traded items."""
    reports = (most_active_items, top_spread_items, price_volatility, item_price_trend)
    request = partial(
        run_by_name,
        {report.__name__: report for report in reports},
        spark,
        data_dir,
        now=now,
    )

    def section(name: str, value: str, **settings: object) -> DataFrame:
        rows = request(name, **settings)
        if "hour" in rows.columns:
            order = Window.partitionBy("item_id").orderBy("hour")
        else:
            # A ranking is no longer than its limit.
            order = Window.orderBy(F.desc_nulls_first(value), "item_id")
        derived = {
            "report": F.lit(name),
            "place": F.row_number().over(order),
            "value": F.col(value),
        }
        return conform_to_schema(rows.withColumns(derived), _MARKET_REPORT_COLUMNS)

    active = section(
        "most_active_items", "total_volume", lookback=3 * DAY, limit=5
    ).collect()
    sections = [
        create_literal_df(
            spark, _MARKET_REPORT_COLUMNS, [row.asDict() for row in active]
        ),
        section(
            "top_spread_items", "spread_percent", lookback=WEEK, min_price=100, limit=50
        ),
        section("price_volatility", "volatility_pct", lookback=2 * DAY, limit=10),
        section(
            "item_price_trend",
            "avg_price",
            item_id=[row.item_id for row in active],
            lookback=10 * DAY,
        ),
    ]
    return reduce(DataFrame.unionByName, sections)
