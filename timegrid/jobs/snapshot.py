"""Maintain the snapshot of current prices, with one row per catalogued item."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.analytics.feed import ARRIVAL_ORDER
from timegrid.functions.prices import is_storable
from timegrid.functions.times import to_timestamp_column
from timegrid.schemas import ITEM_CATALOG, LATEST_PRICES
from timegrid.session import cached, checkpointed
from timegrid.store import Store

log = logging.getLogger(__name__)

QUOTE_COLUMNS = ("ts", "avg_high_price", "avg_low_price")


class UpsertCounts(NamedTuple):
    """Counts of items upserted into the snapshot and of feed records skipped for having no catalogue entry."""

    upserted_items: int
    uncatalogued_records: int


def upsert_from_feed(store: Store, feed: DataFrame) -> UpsertCounts:
    """Upsert each catalogued item's last record in arrival order, even if the stored prices are newer."""
    catalog_items = (
        store.table(ITEM_CATALOG).read().selectExpr("item_id", "true AS is_catalogued")
    )
    last_records = (
        feed.filter(is_storable())
        .groupBy("item_id")
        .agg(
            F.max(F.struct(*ARRIVAL_ORDER, *QUOTE_COLUMNS)).alias("last"),
            F.count("*").alias("records"),
        )
        .join(catalog_items, "item_id", "left")
    )
    with cached(last_records):
        quotes = last_records.filter("is_catalogued").selectExpr(
            "item_id", "last.*", "last.received_at AS updated_at"
        )
        store.table(LATEST_PRICES).upsert(quotes)
        skipped_count_sql = (
            "coalesce(sum(records) FILTER (WHERE is_catalogued IS NULL), 0)"
        )
        counts = UpsertCounts(
            *last_records.selectExpr("count(is_catalogued)", skipped_count_sql).first()
        )
    log.info("Upserted the feed into the snapshot: %s", counts)
    return counts


def reconcile_snapshot(
    snapshot: DataFrame, prices: DataFrame, catalog: DataFrame, now: datetime
) -> DataFrame:
    """Return the snapshot of catalogued items, updated from each item's latest history row where that is newer.

    The ``action`` column indicates whether a row was 'kept', 'advanced' or 'added'.
    """
    latest_prices = prices.groupBy("item_id").agg(
        *(F.max_by(name, "ts").alias(name) for name in QUOTE_COLUMNS)
    )
    value_columns = [name for name in snapshot.columns if name not in ("item_id", "ts")]
    action_sql = "CASE WHEN winner.is_stored THEN 'kept' WHEN was_stored THEN 'advanced' ELSE 'added' END"
    return (
        snapshot.withColumn("is_stored", F.lit(True))
        .unionByName(
            latest_prices.withColumn("updated_at", to_timestamp_column(now)),
            allowMissingColumns=True,
        )
        .groupBy("item_id")
        .agg(
            F.max(F.struct("ts", "is_stored", *value_columns)).alias("winner"),
            F.bool_or("is_stored").alias("was_stored"),
        )
        .join(catalog, "item_id", "left_semi")
        .selectExpr("item_id", "winner.*", f"{action_sql} AS action")
        .drop("is_stored")
    )


def repair_snapshot(store: Store, prices: DataFrame, now: datetime) -> DataFrame:
    """Reconcile the stored snapshot with the history, and return its rows with the action taken on each."""
    catalog = store.table(ITEM_CATALOG).read()
    attempts = []

    def reconcile(snapshot: DataFrame) -> DataFrame:
        attempts.append(
            checkpointed(reconcile_snapshot(snapshot, prices, catalog, now))
        )
        return attempts[-1]

    store.table(LATEST_PRICES).rewrite(reconcile)
    return attempts[-1].drop(*LATEST_PRICES.provenance)
