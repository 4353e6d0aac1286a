"""Refresh the item catalog from catalog responses. Items are upserted, never deleted."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.jobs.catalog_versions import record_versions
from timegrid.jobs.errors import log_document_errors
from timegrid.jobs.metrics import WriteMetricsRecorder, ResponseCounts
from timegrid.jobs.state import METADATA_COLLECTOR, record_success
from timegrid.operators.keyed import first_per_key
from timegrid.schemas import ITEM_ATTRIBUTES, ITEM_CATALOG
from timegrid.session import cached, checkpointed, run_concurrently
from timegrid.sources.catalog_documents import (
    DOCUMENT_ORDER,
    parse_catalog_documents,
    explode_catalog_entries,
)
from timegrid.store import MicroBatch, Store

log = logging.getLogger(__name__)


class RefreshCounts(NamedTuple):
    """Number of distinct items inserted and updated by a refresh."""

    items_added: int
    items_updated: int


def merge_entries(
    catalog_df: DataFrame, parsed_df: DataFrame, batch_label: Column
) -> DataFrame:
    """Upsert parsed documents into the catalog as if they were applied in fetch order.

    Each item takes its latest entry with a non-null name. The exception is an item that appears only in the document
    that introduced it: an insert keeps that document's first entry.

    ``catalog_df`` must include the lineage columns, which are used to reconstruct each row's first and last entry.
    This makes the merge idempotent and independent of arrival order. A row not written by a document is overwritten
    by any document. Items in the batch are tagged with ``batch_label`` and have their entry count in
    ``items_processed``.
    """
    entry = F.struct(
        *DOCUMENT_ORDER, "position", F.struct(*ITEM_ATTRIBUTES).alias("attributes")
    )
    updates_df = (
        explode_catalog_entries(parsed_df)
        .filter("name IS NOT NULL")
        .groupBy("item_id")
        .agg(
            F.min(entry).alias("first"),
            F.max(entry).alias("last"),
            F.count("*").alias("items_processed"),
        )
    )

    def build_stored_entry(
        time_col: str, payload_col: str, attributes_sql: str
    ) -> Column:
        fields = f"{time_col} AS fetched_at, {payload_col} AS payload_id, 0 AS position, {attributes_sql} AS attributes"
        return F.when(F.isnotnull(payload_col), F.expr(f"struct({fields})"))

    is_preloaded = F.expr("stored IS NOT NULL AND created_by IS NULL")
    first_entry = F.when(
        ~is_preloaded,
        F.least("first", build_stored_entry("created_at", "created_by", "stored")),
    )
    last_entry = F.greatest(
        "last",
        build_stored_entry("updated_at", "updated_by", "coalesce(passed_over, stored)"),
    )
    attributes = "if(first.payload_id = last.payload_id, first.attributes, coalesce(last.attributes, stored))"
    is_overwritten = (
        "items_processed > 0 AND stored IS NOT NULL AND NOT added_in <=> label"
    )
    return (
        catalog_df.withColumn("stored", F.struct(*ITEM_ATTRIBUTES))
        .join(updates_df, "item_id", "full")
        .withColumns({"first": first_entry, "last": last_entry, "label": batch_label})
        .withColumn("attributes", F.expr(attributes))
        .selectExpr(
            "item_id",
            "attributes.*",
            "coalesce(first.fetched_at, created_at) AS created_at",
            "coalesce(last.fetched_at, updated_at) AS updated_at",
            "first.payload_id AS created_by",
            "last.payload_id AS updated_by",
            "nullif(last.attributes, attributes) AS passed_over",
            "nvl2(stored, added_in, label) AS added_in",
            f"if({is_overwritten}, label, replaced_in) AS replaced_in",
            "items_processed",
        )
    )


def count_entries_per_document(
    catalog_df: DataFrame, parsed_df: DataFrame
) -> DataFrame:
    """Count each valid document's entries that insert an item, update one, or are dropped for a missing id or name.

    Each document must appear only once in ``parsed_df``.
    """
    entry_counts_df = checkpointed(
        parsed_df.filter("fault IS NULL")
        .selectExpr(*DOCUMENT_ORDER, "explode_outer(entries) AS entry")
        .groupBy(
            *DOCUMENT_ORDER, F.expr("nvl2(entry.name, entry.item_id, NULL) AS item_id")
        )
        .agg(F.count("entry").alias("entries"))
    )
    new_items_df = first_per_key(entry_counts_df, ["item_id"], DOCUMENT_ORDER).join(
        catalog_df, "item_id", "left_anti"
    )
    return (
        entry_counts_df.withColumn("is_new", F.lit(False))
        .unionByName(new_items_df.withColumn("is_new", F.lit(True)))
        .groupBy("payload_id")
        .agg(
            F.expr(
                "sum(if(item_id IS NOT NULL AND is_new, entries, 0)) AS items_added"
            ),
            F.expr(
                "sum(if(item_id IS NOT NULL, if(is_new, -entries, entries), 0)) AS items_updated"
            ),
            F.expr(
                "sum(if(item_id IS NULL AND NOT is_new, entries, 0)) AS entries_dropped"
            ),
        )
    )


def refresh_catalog(
    store: Store,
    documents_df: DataFrame,
    now: datetime,
    status: str = "stopped",
    batch: MicroBatch | None = None,
    keep_versions: bool = False,
) -> RefreshCounts:
    """Merge catalog responses into the store once, log invalid ones, and save the collector's state and metrics.

    With ``keep_versions``, values are recorded in the versions table before the responses overwrite them.
    """
    catalog_table = store.table(ITEM_CATALOG)
    meter = WriteMetricsRecorder(METADATA_COLLECTOR, "catalog_refresh", batch)
    fault = F.expr(
        "if(exists(entries, entry -> entry.name IS NULL), 'nameless_entries', fault)"
    )
    with cached(parse_catalog_documents(documents_df)) as parsed_df:
        # This action materializes the cache before the concurrent writes read from it.
        fault_count, *response_counts = parsed_df.agg(
            F.count(fault), *ResponseCounts.aggregates()
        ).first()
        if keep_versions:
            record_versions(store, parsed_df)

        def write_catalog() -> None:
            catalog_table.rewrite(
                lambda stored_df: meter.counting(
                    merge_entries(stored_df, parsed_df, meter.label)
                )
            )

        run_concurrently(
            store.spark,
            lambda: meter.timed(write_catalog),
            lambda: log_document_errors(
                store, parsed_df.withColumn("fault", fault), expected=fault_count
            ),
        )
        record_counts = meter.counts()
    counts = RefreshCounts(
        record_counts.records_inserted, record_counts.records_updated
    )
    run_concurrently(
        store.spark,
        lambda: meter.record(
            store, ResponseCounts(*response_counts), record_counts, now
        ),
        lambda: record_success(
            store, METADATA_COLLECTOR, status, now, now, counts._asdict(), batch
        ),
    )
    log.info("Refreshed the catalogue: %s", counts)
    return counts
