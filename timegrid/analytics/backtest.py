"""Backtest of a strategy that trades the items with the widest spreads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timegrid.functions.prices import spread, spread_percent
from timegrid.functions.times import DAY, HOUR, offset_in_step, step_number, step_start

TRADING_WINDOW = 4 * HOUR
_TRADE_COLUMNS = ("buy_volume", "buy_price", "sell_volume", "sell_price")


def backtest_spreads(
    prices: DataFrame, items: DataFrame, min_price: int = 1000, limit: int = 20
) -> DataFrame:
    """Simulate buying low and selling high in each four-hour window, using the preceding day's widest spreads.

    Trades execute at each side's volume-weighted price. Units are capped by both sides' volumes and the buy limit.
    """
    prices_with_period = prices.withColumn("period", step_number("ts", TRADING_WINDOW))
    rank_window = Window.partitionBy("period").orderBy(
        F.desc("spread_percent"), "item_id"
    )
    return (
        _aggregate_trading_windows(prices_with_period, min_price)
        .filter("spread_percent > 0")
        .join(prices_with_period.select("period").distinct(), "period", "left_semi")
        .join(items.select("item_id", "buy_limit"), "item_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit)
        .withColumn(
            "units",
            F.expr(
                "least(nvl(buy_volume, 0), nvl(sell_volume, 0), if(buy_limit < 0, 0, buy_limit))"
            ),
        )
        .select(
            step_start("period", TRADING_WINDOW).alias("window_start"),
            *("item_id", "place", "spread_percent", "buy_price", "sell_price", "units"),
            F.expr("if(units = 0, 0D, units * (sell_price - buy_price)) AS profit"),
        )
    )


def _aggregate_trading_windows(prices: DataFrame, min_price: int) -> DataFrame:
    """Compute the trailing one-day spread and the trade aggregates per item and window in a single pass.

    Each window is aggregated once and exploded to the next six windows. Rows exactly one day old are excluded.
    """
    windows_per_day = DAY // TRADING_WINDOW
    window_offset = F.col("ahead")
    is_eligible = (F.col("avg_high_price") > min_price) & F.isnotnull("avg_low_price")

    def sum_spread_and_price(condition: Column) -> Column:
        metrics = {"spread": spread(), "price": F.col("avg_high_price")}
        return F.struct(
            *(
                F.sum(F.when(condition, value)).alias(name)
                for name, value in metrics.items()
            )
        )

    return (
        prices.groupBy("item_id", "period")
        .agg(
            sum_spread_and_price(is_eligible).alias("whole"),
            sum_spread_and_price(
                is_eligible & (offset_in_step("ts", TRADING_WINDOW) > 0)
            ).alias("after_opening"),
            *_trade_aggregates("low", "buy"),
            *_trade_aggregates("high", "sell"),
        )
        .withColumn(
            "ahead",
            F.expr(f"explode(sequence(0, nvl2(whole.price, {windows_per_day}, 0)))"),
        )
        .withColumn(
            "past",
            F.when(window_offset == windows_per_day, F.col("after_opening")).when(
                window_offset > 0, F.col("whole")
            ),
        )
        .groupBy("item_id", (F.col("period") + window_offset).alias("period"))
        .agg(
            spread_percent("past.spread", "past.price"),
            *(
                F.max(F.when(window_offset == 0, F.col(name))).alias(name)
                for name in _TRADE_COLUMNS
            ),
        )
    )


def _trade_aggregates(side: str, prefix: str) -> tuple[Column, Column]:
    volume = f"if(avg_{side}_price > 0 AND {side}_price_volume > 0, {side}_price_volume, NULL)"
    weighted_avg_price = f"sum(double(avg_{side}_price) * {volume}) / sum({volume})"
    return F.expr(f"sum({volume}) AS {prefix}_volume"), F.expr(
        f"{weighted_avg_price} AS {prefix}_price"
    )
