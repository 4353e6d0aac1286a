"""Restart the live collectors by replaying each one's requests from shortly before its last position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.analytics.collectors import restart_time
from timegrid.functions.times import from_micros, to_timestamp_column
from timegrid.jobs.errors import log_document_errors
from timegrid.jobs.history import (
    insert_earliest_records,
    convert_documents_to_history_rows,
    get_stored_time_range,
)
from timegrid.jobs.metrics import WriteMetricsRecorder, ResponseCounts
from timegrid.jobs.state import REALTIME_COLLECTOR, save_positions
from timegrid.operators.keyed import salted_join
from timegrid.operators.tally import ObservedMetrics
from timegrid.schemas import COLLECTOR_STATE, PRICES
from timegrid.session import cached, checkpointed, run_concurrently
from timegrid.settings import Settings
from timegrid.sources.price_documents import (
    INTERVAL_ENDPOINT,
    parse_interval_documents,
    priced_entry_count,
)
from timegrid.store import Footprint, Store


def replay_with_overlap(
    store: Store, interval_documents: DataFrame, settings: Settings
) -> DataFrame:
    """Replay each collector's live responses after its restart time into the history, and save its new position.

    A saved position may be ahead of the data actually stored, so the restart time is based on the earlier of the
    two. The overlap is safe because inserts into the history skip existing keys. The replay writes one metrics row.

    Returns:
        One row per live collector: ``restart_ts``, the number of replayed ``documents``, the ``inserted`` and
        ``skipped`` record counts, and the new ``position_ts``.
    """
    history = store.table(PRICES)
    recorder = WriteMetricsRecorder(REALTIME_COLLECTOR, "restart_replay")
    _, latest_ts = get_stored_time_range(history)
    saved_positions = (
        store.table(COLLECTOR_STATE)
        .read()
        .select("collector_name", "last_processed_timestamp")
    )
    restart_ts = restart_time(
        "last_processed_timestamp", latest_ts or F.lit(None), settings.restart_overlap
    )
    live_df = interval_documents.filter("mode = 'live'")
    collectors = (
        live_df.select("collector_name")
        .distinct()
        .join(saved_positions, "collector_name", "left")
    )
    restart_times = checkpointed(
        collectors.select("collector_name", restart_ts.alias("restart_ts"))
    )
    replay_df = _filter_requested_after_restart(live_df, restart_times)
    with cached(
        parse_interval_documents(replay_df, settings.strict_time_zones).drop("body")
    ) as parsed:
        observed = ObservedMetrics(parsed, *ResponseCounts.aggregates())
        rows = convert_documents_to_history_rows(parsed)
        footprint = Footprint.of(observed.rows.filter("fault IS NULL"))
        response_counts = ResponseCounts(**observed.result())
        added_parts, _ = run_concurrently(
            store.spark,
            lambda: recorder.timed(
                lambda: insert_earliest_records(
                    history, rows, footprint, meter=recorder
                )
            ),
            lambda: log_document_errors(
                store, parsed, INTERVAL_ENDPOINT, response_counts.unusable_responses
            ),
        )
        recorder.record(store, response_counts, recorder.counts(), settings.now())
        report = checkpointed(
            restart_times.join(
                _summarize_replay(parsed, history.read_parts(added_parts)),
                "collector_name",
                "left",
            )
            .fillna(0)
            .selectExpr(
                "collector_name",
                "restart_ts",
                "documents",
                "inserted",
                "records - inserted AS skipped",
                "coalesce(last_with_data, restart_ts) AS position_ts",
            )
        )
    save_positions(store, report, "stopped", settings.now())
    return report


def _filter_requested_after_restart(
    live_df: DataFrame, restart_times: DataFrame
) -> DataFrame:
    """Return the documents requested after their collector's restart time.

    The earliest restart time prunes the scan. The join on collector is salted and excludes the bodies, because all
    documents may belong to the same collector.
    """
    (min_micros,) = restart_times.selectExpr(
        "if(count(restart_ts) = count(*), unix_micros(min(restart_ts)), NULL)"
    ).first()
    requested_ts = F.col("requested_ts")
    recent_df = live_df.filter(
        requested_ts.isNotNull()
        if min_micros is None
        else requested_ts > to_timestamp_column(from_micros(min_micros))
    )
    requests = recent_df.select("payload_id", "collector_name", "requested_ts")
    joined_df = salted_join(
        requests, restart_times, ["collector_name"], spread_by="payload_id"
    )
    return recent_df.join(
        joined_df.filter("restart_ts IS NULL OR requested_ts > restart_ts"),
        "payload_id",
        "left_semi",
    )


def _summarize_replay(parsed: DataFrame, inserted_rows: DataFrame) -> DataFrame:
    """Return each collector's document, record and insert counts, and its latest interval that has a record."""
    insert_counts = inserted_rows.groupBy(F.col("source_id").alias("payload_id")).agg(
        F.count("*").alias("inserted")
    )
    return (
        parsed.select(
            "payload_id",
            "collector_name",
            "requested_ts",
            priced_entry_count().alias("records"),
        )
        .dropDuplicates(["payload_id"])
        .join(insert_counts, "payload_id", "left")
        .groupBy("collector_name")
        .agg(
            F.count("*").alias("documents"),
            F.sum("records").alias("records"),
            F.sum("inserted").alias("inserted"),
            F.expr("max(requested_ts) FILTER (WHERE records > 0) AS last_with_data"),
        )
    )
