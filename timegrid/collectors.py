"""Entry point for the three collectors, which share a store and may run concurrently.

* ``metadata`` refreshes the item catalogue.
* ``realtime`` streams live responses into the history and the snapshot.
* ``backfill`` loads history older than the oldest stored row and, optionally, late-arriving responses.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from threading import Event
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from timegrid.jobs.backfill import plan_backfill, run_backfill
from timegrid.jobs.bootstrap import initialize_store
from timegrid.jobs.state import (
    BACKFILL_COLLECTOR,
    METADATA_COLLECTOR,
    REALTIME_COLLECTOR,
    record_failure,
    record_success,
)
from timegrid.schemas import (
    CATALOG_PAYLOADS,
    INTERVAL_PAYLOADS,
    LATEST_PAYLOADS,
    STORE_TABLES,
    TableSpec,
)
from timegrid.settings import Settings
from timegrid.store import Store
from timegrid.streaming.catch_up import start_catch_up
from timegrid.streaming.live import (
    start_catalog_refresh,
    start_price_ingest,
    start_snapshot_refresh,
)
from timegrid.streaming.runner import await_all


class Inbox(Protocol):
    """A source of raw responses: a ``DataFolder`` or a ``LandingFolder``."""

    def read_requested(self, first: datetime, last: datetime) -> DataFrame:
        """Return the five-minute responses requested for a time range, pruning files where possible."""

    def stream(self, spec: TableSpec) -> DataFrame:
        """Return all responses of one type as a streaming DataFrame."""


class CollectorContext(NamedTuple):
    """The store, input source, settings, trigger interval and stop event for one collector run."""

    store: Store
    inbox: Inbox
    settings: Settings
    every: timedelta | None
    stop: Event | None


def run_collector(
    collector_type: str,
    store: Store,
    inbox: Inbox,
    settings: Settings,
    trigger_interval: timedelta | None = None,
    stop_event: Event | None = None,
) -> None:
    """Run a collector of the given type, resuming from where it last stopped and initializing the store if needed.

    Without ``trigger_interval`` it processes the available input and returns. With it, 'realtime', 'metadata' and a
    'backfill' with catch-up enabled keep polling for new responses at that interval. Once ``stop_event`` is set, the
    collector finishes its current batch or step, saves its state as stopped and returns. A failure is recorded in the
    collector state and re-raised.
    """
    if collector_type not in COLLECTORS:
        raise ValueError(
            f"Unknown collector type {collector_type!r}; choose from {', '.join(COLLECTORS)}."
        )
    if not all(store.table(spec).exists() for spec in STORE_TABLES):
        initialize_store(store, settings.now())
    collector_name, collect_fn = COLLECTORS[collector_type]
    if trigger_interval:
        record_success(store, collector_name, "running", settings.now())
    try:
        collect_fn(
            CollectorContext(store, inbox, settings, trigger_interval, stop_event)
        )
    except Exception as exc:
        record_failure(store, collector_name, str(exc), settings.now())
        raise


def _collect_metadata(shift: CollectorContext) -> None:
    store, inbox, settings, trigger_interval, stop_event = shift
    await_all(
        start_catalog_refresh(
            store, inbox.stream(CATALOG_PAYLOADS), settings, trigger_interval
        ),
        stop=stop_event,
    )
    if trigger_interval:
        record_success(store, METADATA_COLLECTOR, "stopped", settings.now())


def _collect_realtime(shift: CollectorContext) -> None:
    store, inbox, settings, trigger_interval, stop_event = shift
    interval_stream = inbox.stream(INTERVAL_PAYLOADS)
    latest_stream = inbox.stream(LATEST_PAYLOADS)
    await_all(
        start_price_ingest(store, interval_stream, settings, trigger_interval),
        start_snapshot_refresh(
            store, interval_stream, latest_stream, settings, trigger_interval
        ),
        stop=stop_event,
    )
    record_success(store, REALTIME_COLLECTOR, "stopped", settings.now())


def _collect_backfill(shift: CollectorContext) -> None:
    store, inbox, settings, trigger_interval, stop_event = shift
    plan = plan_backfill(store, settings)
    run_backfill(
        store,
        inbox.read_requested(plan.grid.start, plan.grid.end),
        settings,
        plan,
        stop_event,
    )
    if settings.backfill_catch_up and not (stop_event and stop_event.is_set()):
        if trigger_interval:
            record_success(store, BACKFILL_COLLECTOR, "running", settings.now())
        await_all(
            start_catch_up(
                store, inbox.stream(INTERVAL_PAYLOADS), settings, trigger_interval
            ),
            stop=stop_event,
        )
        if trigger_interval:
            record_success(store, BACKFILL_COLLECTOR, "stopped", settings.now())


# Maps each collector type to its name in the state table and the function that runs it.
COLLECTORS: dict[str, tuple[str, Callable[[CollectorContext], None]]] = {
    "metadata": (METADATA_COLLECTOR, _collect_metadata),
    "realtime": (REALTIME_COLLECTOR, _collect_realtime),
    "backfill": (BACKFILL_COLLECTOR, _collect_backfill),
}
