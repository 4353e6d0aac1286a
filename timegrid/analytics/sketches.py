"""Approximate reports built on sketches that can be merged across tasks, hours and days."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.analytics.requests import RETRY_TIMEOUT
from timegrid.functions.prices import spread
from timegrid.functions.times import DAY, HOUR, MINUTE, elapsed, time_bucket

# 2**14 registers of one byte each give a standard error below 1%.
ITEM_SKETCH_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def item_sketch(item_id: Column | str) -> Column:
    """Return an aggregate expression for a HyperLogLog sketch of the non-null item ids."""
    return F.hll_sketch_agg(item_id, ITEM_SKETCH_PRECISION)


def hourly_item_sketches(prices: DataFrame) -> DataFrame:
    """Compute the record count and a sketch of the item ids for each UTC hour."""
    return prices.groupBy(time_bucket("ts", HOUR).alias("hour")).agg(
        F.count("*").alias("record_count"), item_sketch("item_id").alias("items")
    )


def active_items(hourly_sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into record counts and estimated distinct items per hour, per day and overall."""
    return (
        hourly_sketches.withColumns(
            {"day": time_bucket("hour", DAY), "start": F.col("hour")}
        )
        .rollup("day", "hour")
        .agg(
            time_bucket(F.min("start"), DAY).alias("first_day"),
            F.sum("record_count").alias("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("unique_items"),
        )
        .selectExpr(
            "CASE WHEN hour IS NOT NULL THEN 'hour' WHEN day IS NOT NULL THEN 'day' ELSE 'all' END AS grain",
            "coalesce(hour, first_day) AS period_start",
            "record_count",
            "unique_items",
        )
    )


def compute_spread_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate each item's 5th, 50th and 95th spread percentiles, which are robust to outliers such as mistyped trades.

    Each result is an observed spread. The sketch uses doubles and loses precision beyond 2**53, so those estimates are
    joined back to the input to recover the exact values.
    """
    spreads = prices.withColumn("spread", spread()).filter("spread IS NOT NULL")
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = _aggregate_quantiles(
        spreads, "item_id", "spread", quantiles, F.count("*").alias("observations")
    )
    large_spreads = (
        spreads.filter(~F.col("spread").between(1 - 2**53, 2**53 - 1))
        .select("item_id", "spread")
        .distinct()
    )
    exact_exprs = (
        f"nvl(min(if(double(spread) = double({name}), spread, NULL)), min({name})) {name}"
        for name in quantiles
    )
    return (
        estimates.join(large_spreads, "item_id", "left")
        .groupBy("item_id", "observations")
        .agg(*map(F.expr, exact_exprs))
    )


def compute_arrival_lag(feed: DataFrame) -> DataFrame:
    """Estimate each collector's median and tail latency in minutes, from a record's interval to its arrival."""
    lags = feed.filter("ts IS NOT NULL").withColumn("lag", elapsed("ts", "received_at"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    late_count = F.count_if(F.col("lag") > RETRY_TIMEOUT / MINUTE).alias(
        "over_15_minutes"
    )
    return _aggregate_quantiles(
        lags,
        "collector_name",
        "lag",
        quantiles,
        F.count("*").alias("records"),
        late_count,
    )


def _aggregate_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    ).alias("estimates")
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return (
        df.groupBy(group_col)
        .agg(*extra_aggs, estimates)
        .selectExpr("* EXCEPT (estimates)", *quantile_exprs)
    )
