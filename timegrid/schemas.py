"""Explicit schemas for the input and store tables. Readers never use schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

COLLECTOR_STATUSES = ("running", "stopped", "error", "paused")
RUN_STATUSES = ("pending", "running", "completed", "paused", "error")
RUN_DIRECTIONS = ("backward", "forward")
GAP_STATUSES = ("open", "in_progress", "filled", "unfillable")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render column names and types as a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and partitioning of a table.

    Attributes:
        name: Name of the table's file or directory.
        columns: Ordered mapping of column name to Spark SQL type.
        key: Primary key columns.
        split_by: Timestamp column whose UTC date partitions the stored table, or None if it is unpartitioned.
        provenance: Additional lineage columns that are visible only to store writers.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    split_by: str | None = None
    provenance: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_columns(self) -> dict[str, str]:
        """All columns written to the store, including the provenance columns."""
        return {**self.columns, **self.provenance}


PRICE_VALUE_COLUMNS = {
    "avg_high_price": "bigint",
    "avg_low_price": "bigint",
    "high_price_volume": "bigint",
    "low_price_volume": "bigint",
}

# Labels of the collector batches that inserted a row and that last updated it.
WRITE_AUDIT_COLUMNS = {"added_in": "string", "replaced_in": "string"}

_REQUEST_COLUMNS = {"payload_id": "bigint", "collector_name": "string"}
_RESPONSE_COLUMNS = {
    "fetched_at": "timestamp",
    "http_status": "int",
    "response_ms": "int",
    "body": "string",
}

# Input tables produced by the collectors. Rows with the same key are exact duplicates.

PRICE_FEED = TableSpec(
    "price_feed",
    {
        "record_id": "bigint",
        "batch_id": "bigint",
        "collector_name": "string",
        "received_at": "timestamp",
        "ts": "timestamp",
        "item_id": "bigint",
        **PRICE_VALUE_COLUMNS,
    },
    key=("record_id",),
)

INTERVAL_PAYLOADS = TableSpec(
    "interval_payloads",
    {
        **_REQUEST_COLUMNS,
        "mode": "string",
        "requested_ts": "timestamp",
        **_RESPONSE_COLUMNS,
    },
    key=("payload_id",),
)

LATEST_PAYLOADS = TableSpec(
    "latest_payloads", {**_REQUEST_COLUMNS, **_RESPONSE_COLUMNS}, key=("payload_id",)
)

CATALOG_PAYLOADS = TableSpec(
    "catalog_payloads",
    {**_REQUEST_COLUMNS, "endpoint": "string", **_RESPONSE_COLUMNS},
    key=("payload_id",),
)

COLLECTOR_EVENTS = TableSpec(
    "collector_events",
    {
        "event_id": "bigint",
        "collector_name": "string",
        "occurred_at": "timestamp",
        "kind": "string",
        "position_ts": "timestamp",
        "status": "string",
        "metadata": "string",
        "message": "string",
        "run_id": "bigint",
        "target_ts": "timestamp",
        "intervals_processed": "int",
        "items_processed": "int",
        "api_calls": "int",
    },
    key=("event_id",),
)

# Store tables.

PRICES = TableSpec(
    "prices",
    {
        "ts": "timestamp",
        "item_id": "bigint",
        **PRICE_VALUE_COLUMNS,
        "inserted_at": "timestamp",
    },
    key=("ts", "item_id"),
    split_by="ts",
    provenance={"source": "string", "source_id": "bigint", **WRITE_AUDIT_COLUMNS},
)

LATEST_PRICES = TableSpec(
    "latest_prices",
    {
        "item_id": "bigint",
        "ts": "timestamp",
        "avg_high_price": "bigint",
        "avg_low_price": "bigint",
        "updated_at": "timestamp",
    },
    key=("item_id",),
    provenance={"source_rank": "int", "source_id": "bigint", **WRITE_AUDIT_COLUMNS},
)

ITEM_ATTRIBUTES = {
    "name": "string",
    "description": "string",
    "members": "boolean",
    "tradeable": "boolean",
    "tradeable_on_ge": "boolean",
    "stackable": "boolean",
    "noted": "boolean",
    "noteable": "boolean",
    "equipable": "boolean",
    "equipable_by_player": "boolean",
    "equipable_weapon": "boolean",
    "cost": "int",
    "lowalch": "int",
    "highalch": "int",
    "weight": "decimal(10,3)",
    "buy_limit": "int",
    "quest_item": "boolean",
    "release_date": "date",
    "duplicate": "boolean",
    "placeholder": "boolean",
    "wiki_name": "string",
    "wiki_url": "string",
}
_ITEM_ENTRY_TYPE = f"struct<{to_ddl(ITEM_ATTRIBUTES)}>"

ITEM_CATALOG = TableSpec(
    "item_catalog",
    {
        "item_id": "bigint",
        **ITEM_ATTRIBUTES,
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("item_id",),
    # Ids of the responses that created and last updated the row. If an earlier entry of the updating response was
    # stored, ``passed_over`` holds that response's last entry for the item.
    provenance={
        "created_by": "bigint",
        "updated_by": "bigint",
        "passed_over": _ITEM_ENTRY_TYPE,
        **WRITE_AUDIT_COLUMNS,
    },
)

# One row per item and catalog response, with the item's last entry and, if different, its first entry.
CATALOG_MENTIONS = TableSpec(
    "catalog_mentions",
    {
        "item_id": "bigint",
        "payload_id": "bigint",
        "fetched_at": "timestamp",
        "last_entry": _ITEM_ENTRY_TYPE,
        "first_entry": _ITEM_ENTRY_TYPE,
    },
    key=("item_id", "payload_id"),
    split_by="fetched_at",
)

CATALOG_VERSIONS = TableSpec(
    "catalog_versions",
    {
        "item_id": "bigint",
        "version": "int",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "payload_id": "bigint",
        **ITEM_ATTRIBUTES,
    },
    key=("item_id", "version"),
)

COLLECTOR_STATE = TableSpec(
    "collector_state",
    {
        "collector_name": "string",
        "last_processed_timestamp": "timestamp",
        "status": "string",
        "metadata": "string",
        "started_at": "timestamp",
        "updated_at": "timestamp",
        "last_error_message": "string",
        "last_error_at": "timestamp",
        "consecutive_errors": "int",
    },
    key=("collector_name",),
)

BACKFILL_PROGRESS = TableSpec(
    "backfill_progress",
    {
        "run_id": "bigint",
        "collector_name": "string",
        "target_timestamp": "timestamp",
        "position_ts": "timestamp",
        "direction": "string",
        "status": "string",
        "total_intervals_to_process": "int",
        "intervals_processed": "int",
        "started_at": "timestamp",
        "completed_at": "timestamp",
        "updated_at": "timestamp",
        "items_processed": "int",
        "api_calls_made": "int",
        "errors_encountered": "int",
        "notes": "string",
    },
    key=("run_id",),
)

# Stored schema of the run table. Running totals can overflow 32 bits, so int counters are widened to bigint on read.
BACKFILL_RUNS = replace(
    BACKFILL_PROGRESS,
    columns={
        **BACKFILL_PROGRESS.columns,
        "items_processed": "bigint",
        "api_calls_made": "bigint",
    },
)

# One row per processed backfill response; ``fault`` is null if the response was valid.
BACKFILL_RECEIPTS = TableSpec(
    "backfill_receipts",
    {
        **_REQUEST_COLUMNS,
        "requested_ts": "timestamp",
        "fetched_at": "timestamp",
        "fault": "string",
    },
    key=("payload_id",),
    split_by="requested_ts",
)

DATA_GAPS = TableSpec(
    "data_gaps",
    {
        "gap_id": "bigint",
        "item_id": "bigint",
        "gap_start": "timestamp",
        "gap_end": "timestamp",
        "detected_at": "timestamp",
        "detected_by": "string",
        "status": "string",
        "filled_at": "timestamp",
        "filled_by": "string",
        "fill_attempts": "int",
        "last_error_message": "string",
    },
    key=("gap_id",),
    split_by="gap_start",
)

COLLECTION_ERRORS = TableSpec(
    "collection_errors",
    {
        "error_id": "bigint",
        "collector_name": "string",
        "error_timestamp": "timestamp",
        "error_message": "string",
        "error_category": "string",
        "stack_trace": "string",
        "api_endpoint": "string",
        "http_status_code": "int",
        "retry_count": "int",
        "resolved_timestamp": "timestamp",
    },
    key=("error_id",),
    split_by="error_timestamp",
)

COLLECTION_METRICS = TableSpec(
    "collection_metrics",
    {
        "batch_id": "bigint",
        "received_at": "timestamp",
        "items_processed": "bigint",
        "records_inserted": "bigint",
        "records_skipped": "bigint",
        "items_with_null_prices": "bigint",
        "items_with_zero_volume": "bigint",
        "timestamp_lag_minutes": "bigint",
    },
    key=("batch_id",),
    split_by="received_at",
)

# One row per streaming micro-batch or backfill step; ``run_id`` identifies the stream or backfill.
WRITE_METRICS = TableSpec(
    "write_metrics",
    {
        "recorded_at": "timestamp",
        "collector_name": "string",
        "operation": "string",
        "run_id": "string",
        "batch_id": "bigint",
        "responses": "bigint",
        "unusable_responses": "bigint",
        "mean_response_ms": "double",
        "items_processed": "bigint",
        "records_inserted": "bigint",
        "records_updated": "bigint",
        "records_skipped": "bigint",
        "items_with_null_prices": "bigint",
        "items_with_zero_volume": "bigint",
        "newest_ts": "timestamp",
        "timestamp_lag_minutes": "bigint",
        "write_ms": "bigint",
        "total_ms": "bigint",
    },
    key=("run_id", "batch_id"),
    split_by="recorded_at",
)

# Feed record counts per five-minute window. ``items`` is a HyperLogLog sketch, so windows can be merged.
INTERVAL_COUNTS = TableSpec(
    "interval_counts",
    {
        "window_start": "timestamp",
        "record_count": "bigint",
        "late_records": "bigint",
        "items": "binary",
    },
    key=("window_start",),
    split_by="window_start",
    provenance={"counted_by": "string"},
)

INPUT_TABLES = (
    PRICE_FEED,
    INTERVAL_PAYLOADS,
    LATEST_PAYLOADS,
    CATALOG_PAYLOADS,
    COLLECTOR_EVENTS,
)

STORE_TABLES = (
    PRICES,
    LATEST_PRICES,
    ITEM_CATALOG,
    COLLECTOR_STATE,
    BACKFILL_RUNS,
    BACKFILL_RECEIPTS,
    DATA_GAPS,
    COLLECTION_ERRORS,
    COLLECTION_METRICS,
    WRITE_METRICS,
    CATALOG_MENTIONS,
    CATALOG_VERSIONS,
    INTERVAL_COUNTS,
)
