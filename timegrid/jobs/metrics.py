"""Write metrics: one row per collector micro-batch or step, observed during the write.

A write tags the rows it inserts or updates with its batch label and counts those tags in its result. A batch replayed
after a crash finds its own tags, so it reports the counts of its first attempt rather than every record as skipped.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.functions.prices import has_missing_price, lacks_volume
from timegrid.functions.times import from_micros, rounded_elapsed
from timegrid.operators.tally import ObservedMetrics
from timegrid.schemas import WRITE_METRICS
from timegrid.sources.tables import create_literal_df
from timegrid.store import MicroBatch, Store

Result = TypeVar("Result")


class ResponseCounts(NamedTuple):
    """Total and unusable response counts for a batch, and the source's mean response time."""

    responses: int = 0
    unusable_responses: int = 0
    mean_response_ms: float | None = None

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the aggregate expressions that compute these fields from parsed responses."""
        agg_exprs = (F.count("*"), F.count("fault"), F.avg("response_ms"))
        return [
            expr.alias(name)
            for expr, name in zip(agg_exprs, ResponseCounts._fields, strict=True)
        ]


class RecordCounts(NamedTuple):
    """Record counts for a batch. A data quality metric is None if the records lack the column it needs."""

    items_processed: int = 0
    records_inserted: int = 0
    records_updated: int = 0
    items_with_null_prices: int | None = 0
    items_with_zero_volume: int | None = 0
    newest_ts: datetime | None = None

    @property
    def records_skipped(self) -> int:
        """Number of records dropped in favor of a stored row or another record, or rejected by the table."""
        return self.items_processed - self.records_inserted - self.records_updated


def key_count_aggregates(records: DataFrame) -> list[Column]:
    """Return per-key aggregates that preserve record counts and data quality metrics through deduplication."""
    aggs_by_required_column = {
        "avg_high_price": F.count_if(has_missing_price()).alias(
            "items_with_null_prices"
        ),
        "high_price_volume": F.count_if(lacks_volume()).alias("items_with_zero_volume"),
        "ts": F.max("ts").alias("newest_ts"),
    }
    applicable_aggs = [
        agg for name, agg in aggs_by_required_column.items() if name in records.columns
    ]
    return [F.count("*").alias("items_processed"), *applicable_aggs]


class WriteMetricsRecorder:
    """Collects metrics for one ``batch`` of a collector's ``operation``, from construction until ``record``.

    A write without a ``batch`` is never replayed and is treated as a separate run.
    """

    def __init__(
        self, collector: str, operation: str, batch: MicroBatch | None = None
    ) -> None:
        self.collector = collector
        self.operation = operation
        self.batch = batch or MicroBatch(uuid.uuid4().hex, 0)
        self.label = F.lit(f"{self.batch.stream}/{self.batch.number}")
        self._replayable = batch
        self._started = self._finished = time.monotonic()
        self._write_seconds = 0.0
        self._records: ObservedMetrics | None = None

    def counting(self, per_key_df: DataFrame) -> DataFrame:
        """Attach observed metrics to ``per_key_df`` and return its rows unchanged.

        Expects one row per key, with its ``key_count_aggregates`` and final ``added_in`` and ``replaced_in`` labels.
        If the write is retried after a conflict with a concurrent writer, only the last attempt is counted.
        """
        metrics = {
            "items_processed": F.expr("nvl(sum(items_processed), 0)"),
            "records_inserted": F.count(F.when(F.col("added_in") == self.label, True)),
            "records_updated": F.count(
                F.when(F.col("replaced_in") == self.label, True)
            ),
        }
        optional_metrics = {
            "items_with_null_prices": "nvl(sum(items_with_null_prices), 0)",
            "items_with_zero_volume": "nvl(sum(items_with_zero_volume), 0)",
            "newest_ts": "unix_micros(max(newest_ts))",
        }
        columns = per_key_df.columns
        metrics |= {
            name: F.expr(sql if name in columns else "bigint(NULL)")
            for name, sql in optional_metrics.items()
        }
        self._records = ObservedMetrics(
            per_key_df, *(metric.alias(name) for name, metric in metrics.items())
        )
        return self._records.rows

    def timed(self, write_fn: Callable[[], Result]) -> Result:
        """Run the batch's write to its main table and record the duration."""
        start_time = time.monotonic()
        result = write_fn()
        self._finished = time.monotonic()
        self._write_seconds = self._finished - start_time
        return result

    def counts(self) -> RecordCounts:
        """Return the counts observed during the write, or zeros if there was nothing to write."""
        if self._records is None:
            return RecordCounts()
        counts = RecordCounts(**self._records.result())
        return (
            counts
            if counts.newest_ts is None
            else counts._replace(newest_ts=from_micros(counts.newest_ts))
        )

    def record(
        self,
        store: Store,
        response_counts: ResponseCounts,
        record_counts: RecordCounts,
        now: datetime,
    ) -> None:
        """Append the batch's row to the metrics table, unless an earlier attempt already did."""
        row = {
            "recorded_at": now,
            "collector_name": self.collector,
            "operation": self.operation,
            "run_id": self.batch.stream,
            "batch_id": self.batch.number,
            **response_counts._asdict(),
            **record_counts._asdict(),
            "records_skipped": record_counts.records_skipped,
            "write_ms": round(1000 * self._write_seconds),
            "total_ms": round(1000 * (self._finished - self._started)),
        }
        metrics_df = create_literal_df(store.spark, WRITE_METRICS.columns, [row])
        lag = rounded_elapsed("newest_ts", "recorded_at")
        store.table(WRITE_METRICS).append(
            metrics_df.withColumn("timestamp_lag_minutes", lag), self._replayable
        )
