"""Streaming jobs that load live and metadata collector responses into the history, snapshot and catalogue tables.

They set no watermark because late responses must never be dropped. All state lives in the target tables.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timegrid.functions.times import MINUTE
from timegrid.jobs import catalog
from timegrid.jobs.errors import log_document_errors
from timegrid.jobs.history import (
    upsert_earliest_records,
    convert_documents_to_history_rows,
)
from timegrid.jobs.metrics import (
    WriteMetricsRecorder,
    ResponseCounts,
    key_count_aggregates,
)
from timegrid.jobs.snapshot import QUOTE_COLUMNS
from timegrid.jobs.state import REALTIME_COLLECTOR, save_positions
from timegrid.operators.keyed import last_per_key
from timegrid.operators.tally import ObservedMetrics
from timegrid.schemas import ITEM_CATALOG, LATEST_PRICES, PRICES, WRITE_AUDIT_COLUMNS
from timegrid.session import cached, run_concurrently
from timegrid.settings import Settings
from timegrid.sources.price_documents import (
    INTERVAL_ENDPOINT,
    LATEST_ENDPOINT,
    parse_interval_documents,
    parse_latest_documents,
    priced_entry_count,
    explode_interval_records,
    explode_latest_records,
)
from timegrid.store import Footprint, MicroBatch, Store
from timegrid.streaming.runner import start_stream

log = logging.getLogger(__name__)

# Tie-breaker for equal fetch times: a latest-price response takes precedence over an interval response.
_INTERVAL_RANK, _LATEST_RANK = 0, 1
_QUOTE_ORDER = ("updated_at", "source_rank", "source_id")


def start_price_ingest(
    store: Store,
    interval_documents: DataFrame,
    settings: Settings,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Stream live five-minute responses into the history, log the unusable ones, and save positions and metrics."""
    history_table = store.table(PRICES)

    def process_batch(documents: DataFrame, batch: MicroBatch) -> None:
        recorder = WriteMetricsRecorder(REALTIME_COLLECTOR, "price_ingest", batch)
        parsed = parse_interval_documents(documents, settings.strict_time_zones).drop(
            "body"
        )
        with cached(parsed.withColumn("records", priced_entry_count())) as parsed:
            observed = ObservedMetrics(
                parsed,
                F.expr("nvl(sum(records), 0) AS records"),
                *ResponseCounts.aggregates(),
            )
            footprint = Footprint.of(observed.rows.filter("records > 0"))
            expected_rows, *count_values = observed.result().values()
            response_counts = ResponseCounts(*count_values)
            history_rows = convert_documents_to_history_rows(parsed)
            run_concurrently(
                store.spark,
                lambda: recorder.timed(
                    lambda: upsert_earliest_records(
                        history_table, history_rows, footprint, expected_rows, recorder
                    )
                ),
                lambda: log_document_errors(
                    store, parsed, INTERVAL_ENDPOINT, response_counts.unusable_responses
                ),
            )
            # Save positions after the history write so they never get ahead of the stored rows.
            max_position = F.expr("max(coalesce(requested_ts, ts)) AS position_ts")
            positions = (
                parsed.filter("records > 0").groupBy("collector_name").agg(max_position)
            )
            run_concurrently(
                store.spark,
                lambda: save_positions(
                    store, positions, "running", settings.now(), forward_only=True
                ),
                lambda: recorder.record(
                    store, response_counts, recorder.counts(), settings.now()
                ),
            )
        if footprint.spans:
            _, latest_ts = footprint.extent
            log.info(
                "Stored prices up to %s, %.1f minutes behind.",
                latest_ts,
                (settings.now() - latest_ts) / MINUTE,
            )

    return start_stream(
        store,
        "price_ingest",
        interval_documents.filter("mode = 'live'"),
        process_batch,
        every,
    )


def start_snapshot_refresh(
    store: Store,
    interval_documents: DataFrame,
    latest_documents: DataFrame,
    settings: Settings,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the snapshot of each catalogued item's last fetched price, from interval and latest-price responses.

    Quote metrics cover both sources. Response metrics cover only latest-price responses, because
    ``start_price_ingest`` counts the interval responses.
    """

    def process_batch(documents: DataFrame, batch: MicroBatch) -> None:
        recorder = WriteMetricsRecorder(REALTIME_COLLECTOR, "snapshot_refresh", batch)
        source_rank = F.col("source_rank")
        parsed_intervals = parse_interval_documents(
            documents.filter(source_rank == _INTERVAL_RANK), settings.strict_time_zones
        )
        with cached(
            parse_latest_documents(documents.filter(source_rank == _LATEST_RANK)).drop(
                "body"
            )
        ) as parsed_latest:
            observed = ObservedMetrics(parsed_latest, *ResponseCounts.aggregates())
            items = store.table(ITEM_CATALOG).read()
            quotes = _to_quotes(explode_interval_records(parsed_intervals)).union(
                _to_quotes(explode_latest_records(observed.rows))
            )

            def update_snapshot(snapshot: DataFrame) -> DataFrame:
                return recorder.counting(
                    upsert_quotes(snapshot, quotes, items, recorder.label)
                ).filter("is_stored")

            run_concurrently(
                store.spark,
                lambda: recorder.timed(
                    lambda: store.table(LATEST_PRICES).rewrite(update_snapshot)
                ),
                lambda: log_document_errors(store, parsed_latest, LATEST_ENDPOINT),
            )
            recorder.record(
                store,
                ResponseCounts(**observed.result()),
                recorder.counts(),
                settings.now(),
            )

    all_documents = (
        interval_documents.filter("mode = 'live'")
        .withColumn("source_rank", F.lit(_INTERVAL_RANK))
        .unionByName(
            latest_documents.withColumn("source_rank", F.lit(_LATEST_RANK)),
            allowMissingColumns=True,
        )
    )
    return start_stream(store, "snapshot_refresh", all_documents, process_batch, every)


def upsert_quotes(
    snapshot: DataFrame, quotes: DataFrame, items: DataFrame, label: Column
) -> DataFrame:
    """Upsert the last fetched quote for each item in ``items`` into the snapshot, tagged with this write's ``label``.

    Returns one row per existing or quoted item, with its ``key_count_aggregates``; rows with ``is_stored`` form the
    new snapshot. Streamed rows record their source response, so a late-arriving quote cannot overwrite a newer one.
    Rows without a ``source_id`` are overwritten by any quote.
    """
    fields = [*QUOTE_COLUMNS, *_QUOTE_ORDER]
    latest_quotes = last_per_key(
        quotes, ["item_id"], _QUOTE_ORDER, *key_count_aggregates(quotes)
    )
    quote_version, stored_version = (
        F.struct(*(f"{alias}.{name}" for name in _QUOTE_ORDER))
        for alias in ("quote", "stored")
    )
    should_upsert = F.col("is_catalogued") & (
        F.isnull("stored.source_id") | (quote_version > stored_version)
    )
    assignments = {
        "row": F.when(should_upsert, F.col("quote")).otherwise(F.col("stored")),
        "added_in": F.when(should_upsert & F.isnull("stored"), label).otherwise(
            F.col("added_in")
        ),
        "replaced_in": F.when(should_upsert & F.isnotnull("stored"), label).otherwise(
            F.col("replaced_in")
        ),
    }
    return (
        latest_quotes.withColumn("quote", F.struct(*fields))
        .drop(*fields)
        .join(items.selectExpr("item_id", "true AS is_catalogued"), "item_id", "left")
        .join(
            snapshot.select(
                "item_id", F.struct(*fields).alias("stored"), *WRITE_AUDIT_COLUMNS
            ),
            "item_id",
            "full",
        )
        .withColumns(assignments)
        .selectExpr(
            "* EXCEPT (quote, stored, row, is_catalogued)",
            "row.*",
            "row IS NOT NULL AS is_stored",
        )
    )


def start_catalog_refresh(
    store: Store,
    catalog_documents: DataFrame,
    settings: Settings,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally refresh the catalogue from new responses, either once or at the trigger interval ``every``.

    Responses take effect in fetch order, even if they arrive late or are redelivered.
    """
    status = "running" if every else "stopped"

    def process_batch(documents: DataFrame, batch: MicroBatch) -> None:
        catalog.refresh_catalog(
            store, documents, settings.now(), status, batch, settings.keep_item_versions
        )

    return start_stream(
        store, "catalog_refresh", catalog_documents, process_batch, every
    )


def _to_quotes(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "item_id",
        *QUOTE_COLUMNS,
        "fetched_at AS updated_at",
        "source_rank",
        "payload_id AS source_id",
    )
