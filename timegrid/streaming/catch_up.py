"""Load late backfill responses, such as retries, that arrive after the backfill has processed their timestamp.

A backfill only processes timestamps before the oldest stored row, so it would never fill these gaps on its own. The
catch-up job streams the same input directory and processes each file in exactly one batch. It is limited to ranges that
runs have already processed: an earlier row would become the oldest, making the next run skip everything in between.
"""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timegrid.analytics.backfill import BackfillPlan
from timegrid.functions.times import SLOT, from_micros, to_timestamp_column, micros
from timegrid.jobs.backfill import parse_backfill_responses
from timegrid.jobs.errors import log_document_errors
from timegrid.jobs.history import (
    upsert_earliest_records,
    convert_documents_to_history_rows,
)
from timegrid.jobs.metrics import WriteMetricsRecorder, ResponseCounts
from timegrid.jobs.receipts import without_receipt, write_receipts
from timegrid.jobs.state import BACKFILL_COLLECTOR
from timegrid.operators.grid import Grid
from timegrid.operators.tally import ObservedMetrics
from timegrid.schemas import BACKFILL_RUNS, PRICES
from timegrid.session import run_concurrently
from timegrid.settings import Settings
from timegrid.sources.price_documents import INTERVAL_ENDPOINT
from timegrid.staging import StagingArea, scratch_tables
from timegrid.store import Footprint, MicroBatch, Store
from timegrid.streaming.runner import start_stream

log = logging.getLogger(__name__)

OPERATION = "backfill_catch_up"


def get_processed_grids(store: Store) -> list[Grid]:
    """Return the planned timestamps that backfill runs have processed, as one grid per distinct alignment."""
    position_micros = F.unix_micros("position_ts")
    target_micros = F.unix_micros("target_timestamp")
    alignment = F.pmod(position_micros - target_micros, F.lit(micros(SLOT)))
    run_start_micros = (
        target_micros
        + F.col("total_intervals_to_process").cast("bigint") * micros(SLOT)
        + alignment
    )
    runs_df = (
        store.table(BACKFILL_RUNS)
        .read()
        .filter(F.col("collector_name") == BACKFILL_COLLECTOR)
    )
    non_empty_runs_df = runs_df.filter(
        "total_intervals_to_process > 0 AND position_ts IS NOT NULL"
    )
    processed_ranges = (
        non_empty_runs_df.groupBy(alignment)
        .agg(F.min(position_micros), F.max(run_start_micros))
        .collect()
    )
    return [
        Grid(from_micros(start), from_micros(end))
        for _, start, end in sorted(processed_ranges)
    ]


def start_catch_up(
    store: Store,
    interval_documents_df: DataFrame,
    settings: Settings,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Stream backfill responses for already processed timestamps into the history, skipping those with a receipt.

    The result is the same as if every response had arrived before the backfill ran: the earliest fetch of each key is
    kept, even if it arrives last, and rows from other writers are preserved. Timestamps at or before the backfill target
    are ignored, so a late response cannot recreate a partition dropped by retention. Each batch with new responses
    writes one metrics row. Processed ranges are read once at startup, so no backfill may run while the stream is active.
    """
    is_in_processed_range = reduce(
        or_,
        (grid.holds("requested_ts") for grid in get_processed_grids(store)),
        F.lit(False),
    )
    is_after_target = F.col("requested_ts") > to_timestamp_column(
        BackfillPlan.behind(None, settings).target
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        recorder = WriteMetricsRecorder(BACKFILL_COLLECTOR, OPERATION, batch)
        documents_df = batch_df.filter(is_in_processed_range & is_after_target)
        with scratch_tables(store.spark) as staging_area:
            # Join only the IDs against the receipts. Materializing the new IDs gives Spark their size, so a small set
            # can be broadcast and the response bodies are not shuffled.
            requests_df = staging_area(
                documents_df.select("payload_id", "requested_ts").distinct()
            )
            late_requests_df = staging_area(without_receipt(store, requests_df))
            footprint = Footprint.of(late_requests_df.selectExpr("requested_ts AS ts"))
            if footprint.spans:
                _load(
                    store,
                    documents_df.join(late_requests_df, "payload_id", "left_semi"),
                    footprint,
                    recorder,
                    settings,
                    staging_area,
                )

    return start_stream(
        store,
        OPERATION,
        interval_documents_df.filter("mode = 'backfill'"),
        process_batch,
        trigger_interval,
    )


def _load(
    store: Store,
    late_documents_df: DataFrame,
    footprint: Footprint,
    recorder: WriteMetricsRecorder,
    settings: Settings,
    staging_area: StagingArea,
) -> None:
    metric_exprs = (
        F.expr("nvl(sum(records), 0) AS records"),
        *ResponseCounts.aggregates(),
    )
    observed_metrics = ObservedMetrics(
        parse_backfill_responses(late_documents_df), *metric_exprs
    )
    parsed_df = staging_area(observed_metrics.rows)
    history_table = store.table(PRICES)
    expected_rows, *counts = observed_metrics.result().values()
    response_counts = ResponseCounts(*counts)
    history_df = convert_documents_to_history_rows(parsed_df)
    run_concurrently(
        store.spark,
        lambda: recorder.timed(
            lambda: upsert_earliest_records(
                history_table, history_df, footprint, expected_rows, recorder
            )
        ),
        lambda: log_document_errors(
            store, parsed_df, INTERVAL_ENDPOINT, response_counts.unusable_responses
        ),
    )
    record_counts = recorder.counts()
    # Write receipts last, because a replayed batch skips responses that already have one.
    recorder.record(store, response_counts, record_counts, settings.now())
    write_receipts(store, parsed_df, footprint, response_counts.responses)
    log.info(
        "Caught up on %d late responses; %d rows added.",
        response_counts.responses,
        record_counts.records_inserted,
    )
