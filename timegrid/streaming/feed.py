"""Streaming monitors for the record feed: skipped intervals, hourly trends and inactive items.

Late-arriving records update earlier results. Where that requires one state row per record or item, the state is
stored in a table partitioned by day, and each batch touches only the affected partitions.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timegrid.analytics.requests import RETRY_TIMEOUT
from timegrid.functions.prices import is_storable, total_volume
from timegrid.functions.times import (
    HOUR,
    MICROSECOND,
    elapsed,
    to_timestamp_column,
    step_number,
    time_bucket,
)
from timegrid.jobs.history import (
    upsert_earliest_records,
    convert_feed_to_history_rows,
    get_time_range,
)
from timegrid.operators.grid import Grid
from timegrid.schemas import PRICES, TableSpec
from timegrid.session import cached
from timegrid.store import UNDATED, Footprint, MicroBatch, Store
from timegrid.streaming.runner import start_stream

SKIPPED_INTERVALS = TableSpec(
    "skipped_intervals",
    {"slot_ts": "timestamp", "first_received_at": "timestamp", "late_items": "bigint"},
    key=("slot_ts",),
)
# Invalid and off-grid deliveries are grouped under a null slot; they still advance the feed's high-water mark.
SLOT_ARRIVALS = TableSpec(
    "slot_arrivals",
    {
        "slot_ts": "timestamp",
        "first_received_at": "timestamp",
        "last_received_at": "timestamp",
    },
    key=("slot_ts",),
)
LATE_SLOT_ITEMS = TableSpec(
    "late_slot_items",
    {"slot_ts": "timestamp", "item_id": "bigint"},
    key=("slot_ts", "item_id"),
    split_by="slot_ts",
)

HOURLY_TREND = TableSpec(
    "hourly_trend",
    {
        "item_id": "bigint",
        "hour": "timestamp",
        "intervals": "bigint",
        "avg_price": "double",
        "volume": "bigint",
    },
    key=("item_id", "hour"),
    split_by="hour",
)
TREND_RECORDS = replace(PRICES, name="trend_records")

# One row per activity session (a period with no long gap). Each item's open session is in the undated partition.
ACTIVITY_SESSIONS = TableSpec(
    "active_stretches",
    {
        "item_id": "bigint",
        "active_from": "timestamp",
        "last_seen": "timestamp",
        "resumed_at": "timestamp",
    },
    key=("item_id", "last_seen"),
    split_by="resumed_at",
)


def start_skipped_intervals(
    store: Store,
    feed: DataFrame,
    grid: Grid,
    patience: timedelta = RETRY_TIMEOUT,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the table of grid slots that received no record within the ``patience`` timeout.

    Progress is measured by the feed's latest ``received_at``, not the wall clock: a slot closes once any row is
    received after its deadline. A long-running stream can therefore use a grid that ends far in the future.
    """
    arrivals_table = store.table(SLOT_ARRIVALS)
    late_items_table = store.table(LATE_SLOT_ITEMS)
    is_late = elapsed("slot_ts", "first_received_at", patience) > 1

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        deliveries = batch_df.withColumn(
            "slot_ts", F.when(is_storable() & grid.holds("ts"), F.col("ts"))
        )
        arrivals_table.rewrite(lambda existing: _merge_arrivals(existing, deliveries))
        # Safe to broadcast: the arrivals table has one row per slot, regardless of feed volume.
        late_rows = deliveries.join(
            F.broadcast(arrivals_table.read().filter(is_late)), "slot_ts", "left_semi"
        )
        with cached(late_rows.select("slot_ts", "item_id").distinct()) as late_rows:
            days = late_items_table.days_of(late_rows)
            late_items_table.insert_missing(late_rows, days)
        late_counts = (
            late_items_table.read(days)
            .groupBy("slot_ts")
            .agg(F.count("*").alias("recounted"))
        )
        store.table(SKIPPED_INTERVALS).rewrite(
            lambda existing: find_skipped_intervals(existing, late_counts)
        )

    def find_skipped_intervals(
        existing: DataFrame, late_counts: DataFrame
    ) -> DataFrame:
        arrivals = arrivals_table.read()
        _, high_water_mark = get_time_range(
            arrivals.selectExpr("last_received_at AS ts")
        )
        closed_grid = replace(
            grid,
            end=min(grid.end, (high_water_mark or grid.start) - patience - MICROSECOND),
        )
        return (
            closed_grid.times(store.spark, "slot_ts")
            .join(arrivals, "slot_ts", "left")
            .filter(F.isnull("first_received_at") | is_late)
            .join(existing.select("slot_ts", "late_items"), "slot_ts", "left")
            .join(late_counts, "slot_ts", "left")
            .withColumn("late_items", F.expr("coalesce(recounted, late_items, 0)"))
        )

    projected_feed = feed.select(
        "ts", "item_id", "avg_high_price", "avg_low_price", "received_at"
    )
    return start_stream(
        store, SKIPPED_INTERVALS.name, projected_feed, process_batch, every
    )


def start_hourly_trend(
    store: Store, feed: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain each item's hourly price and volume, using only the earliest delivered record of each interval.

    The deduplicated records are persisted, and the hours affected by a batch are recomputed from them. Those hours
    are written separately from the rest, so the next batch for the same hour replaces only them.
    """
    records_table = store.table(TREND_RECORDS)
    trend_table = store.table(HOURLY_TREND)

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        footprint = Footprint.of(batch_df)
        upsert_earliest_records(records_table, batch_df, footprint)
        recomputed = (
            footprint.widened(HOUR)
            .cut(records_table.read(footprint.days))
            .groupBy("item_id", time_bucket("ts", HOUR).alias("hour"))
            .agg(
                F.count("*").alias("intervals"),
                F.avg("avg_high_price").alias("avg_price"),
                F.sum(total_volume()).alias("volume"),
            )
        )
        affected_hours = replace(footprint.widened(HOUR), column="hour")
        trend_table.patch(
            affected_hours.cut,
            lambda existing: existing.filter(~affected_hours.holds()),
            footprint.days,
            added=recomputed,
        )

    return start_stream(
        store,
        HOURLY_TREND.name,
        convert_feed_to_history_rows(feed),
        process_batch,
        every,
    )


def start_item_inactivity_tracking(
    store: Store,
    feed: DataFrame,
    max_gap: timedelta = HOUR,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the sessions table read by ``get_inactivity_alerts``. Future-dated records are included.

    A record can only affect sessions with a later or null ``resumed_at``, so an on-time batch rewrites no older
    partitions.
    """
    sessions_table = store.table(ACTIVITY_SESSIONS)

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        batch_days = sessions_table.days_of(batch_df.selectExpr("ts AS resumed_at"))
        if not batch_days:
            return
        # No gap within a bucket can exceed ``max_gap``, so each bucket reduces to its min and max timestamp.
        spans = (
            batch_df.groupBy("item_id", step_number("ts", max_gap))
            .agg(F.min("ts").alias("active_from"), F.max("ts").alias("last_seen"))
            .select("item_id", "active_from", "last_seen")
        )
        days = {
            UNDATED,
            *batch_days,
            *(day for day in sessions_table.days() if day >= min(batch_days)),
        }
        sessions_table.rewrite(
            lambda existing: _merge_sessions(
                existing.drop("resumed_at").union(spans), max_gap
            ),
            days,
        )

    return start_stream(
        store,
        "item_silences",
        feed.filter(is_storable()).select("item_id", "ts"),
        process_batch,
        every,
    )


def get_inactivity_alerts(
    store: Store, now: datetime, max_gap: timedelta = HOUR
) -> DataFrame:
    """Return each item's inactivity periods longer than ``max_gap``, including those still ongoing at ``now``.

    A future-dated record does not end an inactivity period until ``now`` has passed its timestamp.
    """
    gap_end = F.coalesce("resumed_at", to_timestamp_column(now))
    return (
        store.table(ACTIVITY_SESSIONS)
        .read()
        .withColumn(
            "resumed_at",
            F.when(F.col("resumed_at") < to_timestamp_column(now), F.col("resumed_at")),
        )
        .filter(elapsed("last_seen", gap_end, max_gap) > 1)
        .select(
            "item_id",
            "last_seen",
            "resumed_at",
            elapsed("last_seen", gap_end).alias("silent_minutes"),
        )
    )


def _merge_arrivals(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    new_arrivals = deliveries.selectExpr(
        "slot_ts", "received_at AS first_received_at", "received_at AS last_received_at"
    )
    return (
        existing.unionByName(new_arrivals)
        .groupBy("slot_ts")
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )


def _merge_sessions(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each item's spans that overlap or are at most ``max_gap`` apart, and link each session to the next."""
    item_window = Window.partitionBy("item_id").orderBy("active_from", "last_seen")
    previous_last_seen = F.max("last_seen").over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overall_last_seen = F.max("last_seen").over(
        item_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        spans.withColumns(
            {"seen_before": previous_last_seen, "seen_last": overall_last_seen}
        )
        .filter(
            F.isnull("seen_before")
            | (elapsed("seen_before", "active_from", max_gap) > 1)
        )
        .select(
            "item_id",
            "active_from",
            F.coalesce(F.lead("seen_before").over(item_window), "seen_last").alias(
                "last_seen"
            ),
            F.lead("active_from").over(item_window).alias("resumed_at"),
        )
    )
