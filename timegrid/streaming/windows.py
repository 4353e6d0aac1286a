"""Tumbling window aggregation for streams with unbounded lateness.

No watermark could close these windows, so Spark's state store would grow without bound. These queries are stateless
instead: each batch is aggregated to one summary per window, and the summaries are merged into a table partitioned by
day. An on-time batch rewrites one partition regardless of how long the stream has run, and retention can drop old
partitions as for any other table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timegrid.operators.keyed import last_per_key
from timegrid.schemas import TableSpec
from timegrid.session import cached
from timegrid.store import UNDATED, MicroBatch, Store
from timegrid.streaming.runner import start_stream


class SummaryMerger(Protocol):
    """Merges partial aggregates. Implementations must be associative and commutative."""

    def __call__(self, summaries: DataFrame, *key: Column | str) -> DataFrame:
        """Merge the summaries into one row per ``key``, with the same aggregate columns."""


def start_window_aggregation(
    store: Store,
    spec: TableSpec,
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: SummaryMerger,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally maintain the table ``spec`` as the result of ``aggregate`` over all of ``stream_df`` so far.

    The table detects and skips replayed batches. A query without a checkpoint, such as in a restored store, rereads
    its input from the start. It recomputes each window it encounters and leaves the others as an earlier query wrote
    them, which requires the provenance column ``counted_by``. An existing unpartitioned table is partitioned by the
    first batch.
    """
    table = store.table(spec)

    def merge_batch(
        existing: DataFrame, batch_summaries: DataFrame, query_id: str
    ) -> DataFrame:
        per_query = merge(
            existing.unionByName(batch_summaries), *spec.key, "counted_by"
        )
        return last_per_key(
            per_query.withColumn("is_own", F.col("counted_by") == query_id),
            spec.key,
            ["is_own"],
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(
            aggregate(batch_df).withColumn("counted_by", F.lit(batch.stream))
        ) as batch_summaries:
            if days := table.days_of(batch_summaries):
                table.rewrite(
                    lambda existing: merge_batch(
                        existing, batch_summaries, batch.stream
                    ),
                    {UNDATED, *days},
                    batch,
                )

    return start_stream(store, spec.name, stream_df, process_batch, every)
