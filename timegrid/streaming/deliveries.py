"""Streaming counts of feed deliveries per five-minute window, with hourly or daily rollups from the same summaries.

Records can arrive weeks late and must still be counted. Each batch is aggregated into counts and an HLL sketch of items
per window, which ``start_window_aggregation`` merges into a table. An on-time batch rewrites one day partition of at
most 288 rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timegrid.analytics.requests import RETRY_TIMEOUT
from timegrid.analytics.shortfalls import ShortfallRule, find_shortfalls
from timegrid.analytics.sketches import item_sketch
from timegrid.functions.times import SLOT, elapsed, floor_datetime, time_bucket
from timegrid.operators.grid import Grid
from timegrid.schemas import INTERVAL_COUNTS
from timegrid.store import Store
from timegrid.streaming.windows import start_window_aggregation


def summarise_deliveries(
    feed: DataFrame, patience: timedelta = RETRY_TIMEOUT
) -> DataFrame:
    """Aggregate each window into on-time and late delivery counts and an HLL sketch of the on-time items.

    A row is late if it was received more than ``patience`` after its window ended. Rows with a null ``ts`` are ignored.
    """
    return (
        feed.filter("ts IS NOT NULL")
        .withColumn("window_start", time_bucket("ts", SLOT))
        .withColumn(
            "on_time", elapsed("window_start", "received_at", SLOT + patience) <= 1
        )
        .groupBy("window_start")
        .agg(
            F.expr("count_if(on_time) AS record_count"),
            F.expr("count_if(NOT on_time) AS late_records"),
            item_sketch(F.expr("if(on_time, item_id, NULL)")).alias("items"),
        )
    )


def merge_summaries(summaries: DataFrame, *key: Column | str) -> DataFrame:
    """Sum the counts and union the sketches by ``key``. An item that appears in several summaries is counted once."""
    return summaries.groupBy(*key).agg(
        F.sum("record_count").alias("record_count"),
        F.sum("late_records").alias("late_records"),
        F.hll_union_agg("items").alias("items"),
    )


def start_interval_counts(
    store: Store,
    feed: DataFrame,
    patience: timedelta = RETRY_TIMEOUT,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start the stream that maintains the table read by ``get_delivery_counts``. Replays and restores never double-count."""
    deliveries_df = feed.select("ts", "item_id", "received_at")
    summarise_batch = partial(summarise_deliveries, patience=patience)
    return start_window_aggregation(
        store, INTERVAL_COUNTS, deliveries_df, summarise_batch, merge_summaries, every
    )


def get_delivery_counts(
    store: Store, window_size: timedelta = SLOT, since: datetime | None = None
) -> DataFrame:
    """Return on-time and late delivery counts and the approximate distinct item count per window of ``window_size``.

    Larger windows are rolled up from the stored summaries without rereading raw records. If ``since`` is given, results
    start at the window that contains it, and earlier day partitions are not scanned.
    """
    if window_size % SLOT or window_size < SLOT:
        raise ValueError("A window must be a whole number of five-minute slots.")
    table = store.table(INTERVAL_COUNTS)
    summaries = (
        table.read_range(floor_datetime(since, window_size)) if since else table.read()
    )
    merged_df = merge_summaries(
        summaries, time_bucket("window_start", window_size).alias("window_start")
    )
    return merged_df.withColumn("unique_items", F.hll_sketch_estimate("items")).drop(
        "items"
    )


def detect_delivery_shortfalls(
    store: Store,
    since: datetime,
    now: datetime,
    rule: ShortfallRule = ShortfallRule(),
    patience: timedelta = RETRY_TIMEOUT,
) -> DataFrame:
    """Find runs of consecutive five-minute windows with far fewer on-time records than usual.

    Detection starts at the window that contains ``since``. A window is evaluated only after its allowed lateness
    (``patience``) has elapsed. Only the day partitions that the rule needs are scanned.
    """
    grid = Grid(floor_datetime(since, SLOT), now - patience - SLOT)
    summaries = store.table(INTERVAL_COUNTS).read_range(
        rule.with_days_before(grid).start, grid.end
    )
    return find_shortfalls(summaries, grid, rule)
