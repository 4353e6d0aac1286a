"""Helpers to start and await streaming queries that write to a store."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from timegrid.stopping import POLL_SECONDS
from timegrid.store import MicroBatch, Store

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], object],
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of ``stream_df``, resuming from the store's checkpoint for ``name``.

    ``every`` is the trigger interval. If it is omitted, the query processes all available input and terminates.
    Spark replays the last batch after a failure, so ``process_batch`` must be idempotent.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids are only unique within a checkpoint, which the query id identifies.
        query_id = store.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        process_batch(batch_df, MicroBatch(query_id or name, batch_id))

    trigger = (
        {"processingTime": f"{every.total_seconds():.3f} seconds"}
        if every
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.checkpoint_of(name))
        .trigger(**trigger)
        .foreachBatch(on_batch)
        .start()
    )


def await_all(*queries: StreamingQuery, stop: Event | None = None) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others too.

    Setting ``stop`` triggers a graceful shutdown: each query finishes its in-flight batch and is then stopped.
    """
    try:
        running, progress_at_stop = list(queries), {}
        while running := [
            query for query in running if not query.awaitTermination(POLL_SECONDS)
        ]:
            for query in running if stop and stop.is_set() else ():
                progress_ts = query.lastProgress and query.lastProgress["timestamp"]
                if (
                    not query.status["isTriggerActive"]
                    or progress_at_stop.setdefault(query.id, progress_ts) != progress_ts
                ):
                    query.stop()
    finally:
        for query in queries:
            query.stop()
