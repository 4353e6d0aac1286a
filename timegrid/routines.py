"""Entry points for a store's recurring batch jobs and streaming monitors, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql.streaming import StreamingQuery

from timegrid.functions.times import MAX_TIMESTAMP, SLOT, floor_datetime
from timegrid.jobs import errors, gaps, history, maintenance, snapshot, summaries
from timegrid.jobs.metrics import WriteMetricsRecorder, ResponseCounts
from timegrid.operators.grid import Grid
from timegrid.schemas import (
    BACKFILL_RECEIPTS,
    COLLECTION_ERRORS,
    COLLECTOR_EVENTS,
    INTERVAL_COUNTS,
    PRICE_FEED,
    PRICES,
    STORE_TABLES,
    WRITE_METRICS,
)
from timegrid.settings import Settings
from timegrid.sources.tables import DataFolder
from timegrid.store import Store
from timegrid.streaming import errors as error_streams
from timegrid.streaming import feed as feed_streams
from timegrid.streaming.deliveries import start_interval_counts

# The price history and the tables that only hold its ingestion metadata.
RETENTION_TABLES = (PRICES, INTERVAL_COUNTS, WRITE_METRICS, BACKFILL_RECEIPTS)


def load_feed(store: Store, data: DataFolder, settings: Settings) -> None:
    """Ingest the price feed: record batch metrics, refill open gaps, and update the history and snapshot."""
    feed_df = data.read(PRICE_FEED)
    summaries.record_batch_metrics(
        store, feed_df, store.table(PRICES).read(store.table(PRICES).days_of(feed_df))
    )
    gaps.refill_gaps(store, feed_df, settings.now())
    recorder = WriteMetricsRecorder("feed_loader", "feed_merge")
    history.merge_feed(store, feed_df, recorder)
    recorder.record(store, ResponseCounts(), recorder.counts(), settings.now())
    snapshot.upsert_from_feed(store, feed_df)


def check_store(store: Store, settings: Settings, lookback: timedelta) -> None:
    """Register gaps in the ``lookback`` window, repair the snapshot from that history, and resolve old errors."""
    now = settings.now()
    # Exclude the current slot: trading is still in progress, so its rows do not count as missing yet.
    grid = Grid(floor_datetime(now - lookback, SLOT), now - SLOT)
    recent_prices_df = store.table(PRICES).read_range(grid.start)
    gaps.register_gaps(store, recent_prices_df, grid, now)
    snapshot.repair_snapshot(store, recent_prices_df, now)
    errors.resolve_old_errors(store, now)


def maintain_store(
    store: Store, settings: Settings, retention_months: int | None = None
) -> list[str]:
    """Apply the retention policy, compact all day-partitioned tables, and return the retired directories."""
    if retention_months is not None:
        for spec in RETENTION_TABLES:
            maintenance.apply_retention(
                store.table(spec), settings.now(), retention_months
            )
    tables = [store.table(spec) for spec in STORE_TABLES]
    for table in tables:
        if table.spec.split_by:
            maintenance.compact_old_days(table, settings.now())
    return [path for table in tables for path in table.retired_folders()]


def start_feed_monitors(
    store: Store, data: DataFolder, settings: Settings, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Start the four price feed monitors. Skipped intervals are reported from the start of the stored history."""
    feed_stream = data.stream(PRICE_FEED)
    earliest_ts, _ = history.get_stored_time_range(store.table(PRICES))
    grid = Grid(floor_datetime(earliest_ts or settings.now(), SLOT), MAX_TIMESTAMP)
    return [
        start_interval_counts(store, feed_stream, every=every),
        feed_streams.start_skipped_intervals(store, feed_stream, grid, every=every),
        feed_streams.start_hourly_trend(store, feed_stream, every=every),
        feed_streams.start_item_inactivity_tracking(store, feed_stream, every=every),
    ]


def start_error_monitors(
    store: Store, data: DataFolder, _: Settings, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Start the streaming queries that ingest the error log and count errors per collector."""
    return [
        *error_streams.start_error_ingest(
            store, data.stream(COLLECTION_ERRORS), every=every
        ),
        error_streams.start_error_state(
            store, data.stream(COLLECTOR_EVENTS), every=every
        ),
    ]


MONITORS: dict[
    str, Callable[[Store, DataFolder, Settings, timedelta | None], list[StreamingQuery]]
] = {
    "feed": start_feed_monitors,
    "errors": start_error_monitors,
}
