"""Health checks for the price history: data flow, ingestion rate and freshness."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timegrid.functions.tiers import flow_status, freshness_tier
from timegrid.functions.times import (
    HOUR,
    MINUTE,
    SLOT,
    TimeLike,
    elapsed,
    to_timestamp_column,
    is_recent,
    time_bucket,
)
from timegrid.operators.grid import Grid, first_step_at_or_after

# Lookback periods for the health check row counts, keyed by output column.
ACTIVITY_PERIODS = {
    "records_last_5min": SLOT,
    "records_last_10min": 10 * MINUTE,
    "records_last_hour": HOUR,
}


def compute_freshness(prices: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the latest timestamp in the history, its lag and its freshness tier."""
    latest = prices.agg(F.max("ts").alias("latest_timestamp")).withColumn(
        "check_time", to_timestamp_column(now)
    )
    return _with_freshness(latest, "latest_timestamp", now)


def summarize_recent_activity(prices: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the flow status and the 5-, 10- and 60-minute row counts. Reads only the last hour."""
    counts = [
        F.count_if(is_recent("ts", now, period)).alias(name)
        for name, period in ACTIVITY_PERIODS.items()
    ]
    return (
        prices.filter(is_recent("ts", now, max(ACTIVITY_PERIODS.values())))
        .agg(F.max("ts").alias("latest_timestamp"), *counts)
        .withColumn("data_status", flow_status(F.col("records_last_10min")))
    )


def summarize_history(prices: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the size, time span and freshness of the full history."""
    summary = prices.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("item_id").alias("unique_items"),
        F.min("ts").alias("oldest_record"),
        F.max("ts").alias("newest_record"),
        elapsed(F.min("ts"), F.max("ts"), HOUR).alias("data_span_hours"),
        F.count_if(is_recent("ts", now, HOUR)).alias("records_last_hour"),
    )
    return _with_freshness(summary, "newest_record", now)


def compute_insert_rate(
    prices: DataFrame, now: datetime, lookback: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return one row with the recent mean, maximum and minimum inserts per minute, ignoring minutes with none."""
    per_minute = prices.filter(is_recent("inserted_at", now, lookback)).groupBy(
        time_bucket("inserted_at", MINUTE)
    )
    return per_minute.count().agg(
        F.avg("count").alias("avg_records_per_minute"),
        F.max("count").alias("peak_records_per_minute"),
        F.min("count").alias("min_records_per_minute"),
        F.count("*").alias("minutes_sampled"),
    )


def get_latest_rows(prices: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` most recent rows by timestamp."""
    return prices.orderBy(F.desc("ts"), "item_id").limit(limit)


def replay_health_checks(prices: DataFrame, check_grid: Grid) -> DataFrame:
    """Compute point-in-time health checks at each time in ``check_grid``, using only the rows inserted by then.

    A row is counted from the first check after its insertion until it falls out of the lookback period. The history
    is reduced in a single pass to per-check deltas, and cumulative sums over the checks give the counts.
    """
    expiry_slots = {
        name: F.greatest(
            "seen_from",
            first_step_at_or_after("ts", check_grid.step, check_grid.start - period),
        ).alias(name)
        for name, period in ACTIVITY_PERIODS.items()
    }
    cohorts = (
        prices.withColumn(
            "seen_from", F.greatest(check_grid.first_slot_from("inserted_at"), F.lit(0))
        )
        .groupBy("seen_from", *expiry_slots.values())
        .agg(F.count("*").alias("rows"), F.max("ts").alias("newest"))
    )
    stack_args = ", ".join(
        f"'{name}', seen_from, rows, '{name}', {name}, -rows"
        for name in ACTIVITY_PERIODS
    )
    net_changes = [
        F.expr(f"sum(if(period = '{name}', change, 0)) AS {name}")
        for name in ACTIVITY_PERIODS
    ]
    # This unpartitioned window processes only one row per check, regardless of the size of the history.
    cumulative_window = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    replayed = (
        cohorts.selectExpr(
            "newest",
            f"stack({2 * len(ACTIVITY_PERIODS)}, {stack_args}) AS (period, slot, change)",
        )
        .filter(F.col("slot") < check_grid.size)
        .unionByName(check_grid.slots(prices.sparkSession), allowMissingColumns=True)
        .groupBy("slot")
        .agg(F.max("newest").alias("newest"), *net_changes)
        .select(
            check_grid.time_of("slot").alias("check_time"),
            F.max("newest").over(cumulative_window).alias("latest_timestamp"),
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in ACTIVITY_PERIODS
            ),
        )
    )
    return _with_freshness(replayed, "latest_timestamp", "check_time").select(
        "check_time",
        "latest_timestamp",
        "minutes_lag",
        "status",
        "records_last_5min",
        "records_last_hour",
        flow_status(F.col("records_last_10min")).alias("data_status"),
    )


def _with_freshness(df: DataFrame, latest_ts_col: str, now: TimeLike) -> DataFrame:
    lag = elapsed(latest_ts_col, now)
    return df.withColumns({"minutes_lag": lag, "status": freshness_tier(lag)})
