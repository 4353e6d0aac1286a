"""Write to the price history with first-write-wins semantics on the (time, item) key.

A write reads only the stored rows within its footprint, so cost scales with the batch size, not the history size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.functions.prices import has_key, is_storable
from timegrid.functions.times import from_micros
from timegrid.jobs.metrics import WriteMetricsRecorder, key_count_aggregates
from timegrid.jobs.quarantine import quarantine_invalid_rows
from timegrid.operators.keyed import first_per_key, exclude_existing_keys
from timegrid.schemas import (
    PRICE_FEED,
    PRICE_VALUE_COLUMNS,
    PRICES,
    WRITE_AUDIT_COLUMNS,
)
from timegrid.session import run_concurrently
from timegrid.sources.price_documents import explode_interval_records
from timegrid.store import Footprint, Part, Store, Table

log = logging.getLogger(__name__)

WRITE_ORDER = ("inserted_at", "source_id")


class MergeCounts(NamedTuple):
    """Row counts by merge outcome. Refused rows have a null key; skipped rows have no price or are duplicates."""

    received: int
    inserted: int
    skipped: int
    refused: int


def convert_feed_to_history_rows(feed_df: DataFrame) -> DataFrame:
    """Convert valid feed records to the history schema."""
    return feed_df.filter(is_storable()).selectExpr(
        *PRICES.key,
        *PRICE_VALUE_COLUMNS,
        "received_at AS inserted_at",
        "'feed' AS source",
        "record_id AS source_id",
    )


def convert_documents_to_history_rows(parsed_df: DataFrame) -> DataFrame:
    """Convert parsed five-minute responses to the history schema, using each document's mode as the source."""
    return explode_interval_records(parsed_df).selectExpr(
        *PRICES.key,
        *PRICE_VALUE_COLUMNS,
        "fetched_at AS inserted_at",
        "mode AS source",
        "payload_id AS source_id",
    )


def insert_earliest_records(
    history_table: Table,
    incoming_df: DataFrame,
    footprint: Footprint,
    expected_rows: float = math.inf,
    meter: WriteMetricsRecorder | None = None,
) -> list[Part]:
    """Atomically insert the earliest record for each new key. If given, ``meter`` counts rows during the write."""
    if not footprint.days:
        return []
    earliest_df = first_per_key(
        incoming_df,
        PRICES.key,
        WRITE_ORDER,
        *(key_count_aggregates(incoming_df) if meter else ()),
    )

    def select_new_records(stored_df: DataFrame) -> DataFrame:
        stored_df = footprint.cut(stored_df)
        return (
            _exclude_stored_with_metrics(earliest_df, stored_df, meter)
            if meter
            else exclude_existing_keys(earliest_df, stored_df, PRICES.key)
        )

    return history_table.extend(select_new_records, footprint.days, expected_rows)


def upsert_earliest_records(
    history_table: Table,
    incoming_df: DataFrame,
    footprint: Footprint,
    expected_rows: float = math.inf,
    meter: WriteMetricsRecorder | None = None,
) -> list[Part]:
    """Like ``insert_earliest_records``, but for a source that delivers records out of order.

    An incoming row replaces a later stored row with the same key and source. Only the part containing the superseded
    row is rewritten, and rows from other sources are never replaced. The key keeps the ``added_in`` label of the batch
    that first inserted it.
    """
    join_keys = [*PRICES.key, "source"]
    write_order = F.struct(*WRITE_ORDER)

    def find_superseded(stored_df: DataFrame) -> DataFrame:
        candidates_df = incoming_df.select(*join_keys, write_order.alias("rival_turn"))
        return (
            footprint.cut(stored_df)
            .hint("merge")
            .join(candidates_df, join_keys)
            .filter(F.col("rival_turn") < write_order)
        )

    def replace_superseded(stored_df: DataFrame) -> DataFrame:
        audit_cols = {
            "is_rival": F.lit(True),
            "replaced_in": meter.label if meter else F.lit(None),
        }
        candidates_df = incoming_df.join(
            stored_df.hint("merge"), join_keys, "left_semi"
        ).withColumns(audit_cols)
        combined_df = stored_df.unionByName(candidates_df, allowMissingColumns=True)
        added_in = F.max("added_in").alias("key_added_in")
        earliest_df = first_per_key(
            combined_df, PRICES.key, [*WRITE_ORDER, "is_rival"], added_in
        )
        return earliest_df.withColumn("added_in", F.col("key_added_in"))

    history_table.patch(find_superseded, replace_superseded, footprint.days)
    return insert_earliest_records(
        history_table, incoming_df, footprint, expected_rows, meter
    )


def merge_feed(
    store: Store, feed_df: DataFrame, meter: WriteMetricsRecorder | None = None
) -> MergeCounts:
    """Merge parsed records into the history and quarantine those with a null key. ``meter`` collects write metrics."""
    history_table = store.table(PRICES)
    incoming_df = convert_feed_to_history_rows(feed_df)

    def insert() -> list[Part]:
        return insert_earliest_records(
            history_table, incoming_df, Footprint.of(incoming_df), meter=meter
        )

    added_parts, (received, refused), _ = run_concurrently(
        store.spark,
        lambda: meter.timed(insert) if meter else insert(),
        lambda: feed_df.agg(F.count("*"), F.count_if(~has_key())).first(),
        lambda: quarantine_invalid_rows(store, {PRICE_FEED.name: feed_df}),
    )
    inserted = (
        meter.counts().records_inserted
        if meter
        else history_table.read_parts(added_parts).count()
    )
    counts = MergeCounts(received, inserted, received - inserted - refused, refused)
    log.info("Merged the feed into the history: %s", counts)
    return counts


def read_with_lineage(
    history_table: Table, days: Collection[str] | None = None
) -> DataFrame:
    """Read the given day partitions (default: all), including each row's source and batch labels."""
    return history_table.read_parts(history_table.version().parts_of(days))


def get_time_range(prices_df: DataFrame) -> tuple[datetime | None, datetime | None]:
    """Return the minimum and maximum ``ts``, or ``(None, None)`` if there are no rows."""
    bounds = prices_df.agg(
        F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
    ).first()
    min_ts, max_ts = (None if bound is None else from_micros(bound) for bound in bounds)
    return min_ts, max_ts


def get_stored_time_range(
    history_table: Table,
) -> tuple[datetime | None, datetime | None]:
    """Return the history's minimum and maximum ``ts``, reading only the first and last day partitions."""
    days = history_table.days()
    return get_time_range(history_table.read(days[:1] + days[-1:]))


def _exclude_stored_with_metrics(
    earliest_df: DataFrame, stored_df: DataFrame, meter: WriteMetricsRecorder
) -> DataFrame:
    """Like ``exclude_existing_keys``, but ``meter`` observes every key before filtering.

    Stored keys carry their audit labels only where those match the current batch.
    """
    batch_audit_cols = (
        F.when(F.col(name) == meter.label, meter.label).alias(name)
        for name in WRITE_AUDIT_COLUMNS
    )
    stored_keys_df = stored_df.select(
        *PRICES.key, F.lit(True).alias("is_stored"), *batch_audit_cols
    ).hint("merge")
    added_in = F.when(F.isnull("is_stored"), meter.label).otherwise(F.col("added_in"))
    joined_df = earliest_df.join(stored_keys_df, list(PRICES.key), "left").withColumn(
        "added_in", added_in
    )
    return meter.counting(joined_df).filter("is_stored IS NULL")
