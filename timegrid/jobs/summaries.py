"""Precomputed summary tables that let downstream reports avoid scanning the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from timegrid.analytics.feed import compute_batch_metrics
from timegrid.analytics.sketches import hourly_item_sketches
from timegrid.schemas import COLLECTION_METRICS, TableSpec
from timegrid.store import Store

HOURLY_ITEM_SKETCHES = TableSpec(
    "hourly_item_sketches",
    {"hour": "timestamp", "record_count": "bigint", "items": "binary"},
    key=("hour",),
)


def record_batch_metrics(store: Store, feed: DataFrame, prices: DataFrame) -> None:
    """Insert a metrics row for each feed batch that has none yet, computed against the history in ``prices``."""
    store.table(COLLECTION_METRICS).insert_missing(compute_batch_metrics(feed, prices))


def record_item_sketches(store: Store, prices: DataFrame) -> None:
    """Upsert the sketches for the hours in ``prices``, which must contain complete hours. Other hours are unchanged."""
    store.table(HOURLY_ITEM_SKETCHES).upsert(hourly_item_sketches(prices))
