"""Streaming jobs that ingest collection errors and maintain each collector's error state."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timegrid.analytics.collectors import MAX_CONSECUTIVE_ERRORS
from timegrid.functions.errors import effective_category
from timegrid.functions.times import HOUR, to_timestamp_column, time_bucket
from timegrid.jobs.state import EVENT_ORDER, upsert_state
from timegrid.operators.keyed import exclude_existing_keys
from timegrid.operators.scans import with_nearest_non_null
from timegrid.schemas import COLLECTION_ERRORS, COLLECTOR_STATE, TableSpec
from timegrid.store import Footprint, MicroBatch, Store
from timegrid.streaming.runner import start_stream
from timegrid.streaming.windows import start_window_aggregation

HOURLY_ERROR_COUNTS = TableSpec(
    "hourly_error_counts",
    {
        "error_category": "string",
        "error_hour": "timestamp",
        "error_count": "bigint",
        "unresolved_count": "bigint",
        "last_occurrence": "timestamp",
    },
    key=("error_category", "error_hour"),
    split_by="error_hour",
    provenance={"counted_by": "string"},
)

# Snapshot of each collector's state, taken when the error state stream first saw the collector.
INITIAL_STATE = replace(COLLECTOR_STATE, name="starting_state")
OUTCOMES = TableSpec(
    "collector_outcomes",
    {
        "event_id": "bigint",
        "collector_name": "string",
        "occurred_at": "timestamp",
        "failed": "boolean",
        "message": "string",
    },
    key=("event_id",),
    split_by="occurred_at",
)
HOURLY_OUTCOMES = TableSpec(
    "hourly_outcomes",
    {
        "collector_name": "string",
        "hour": "timestamp",
        "leading_errors": "bigint",
        "longest_after_success": "bigint",
        "errors_after_last_success": "bigint",
        "last_error_message": "string",
        "last_error_at": "timestamp",
    },
    key=("collector_name", "hour"),
    split_by="hour",
)
# Cumulative rollup of each collector's hourly summaries up to the midnight cutoff in ``before`` (exclusive).
OUTCOME_ROLLUPS = TableSpec(
    "earlier_outcomes",
    {**HOURLY_OUTCOMES.columns, "before": "timestamp"},
    key=("collector_name", "before"),
    split_by="before",
)


def start_error_ingest(
    store: Store, errors: DataFrame, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Start two streams: one appends each categorised error to the errors table once, one maintains hourly counts."""
    categorised = errors.withColumn("error_category", effective_category())
    count_input = categorised.select(
        "error_category", "error_timestamp", "resolved_timestamp"
    )
    return [
        start_stream(
            store,
            "error_intake",
            categorised,
            store.table(COLLECTION_ERRORS).append,
            every,
        ),
        start_window_aggregation(
            store,
            HOURLY_ERROR_COUNTS,
            count_input,
            count_errors,
            merge_error_counts,
            every,
        ),
    ]


def count_errors(errors: DataFrame) -> DataFrame:
    """Return the error count, unresolved count and last occurrence per category and hour, ignoring null timestamps."""
    return (
        errors.filter("error_timestamp IS NOT NULL")
        .groupBy(
            "error_category", time_bucket("error_timestamp", HOUR).alias("error_hour")
        )
        .agg(
            F.count("*").alias("error_count"),
            F.expr("count_if(resolved_timestamp IS NULL) AS unresolved_count"),
            F.max("error_timestamp").alias("last_occurrence"),
        )
    )


def merge_error_counts(summaries: DataFrame, *key: Column | str) -> DataFrame:
    """Merge partial hourly error counts by ``key``."""
    return summaries.groupBy(*key).agg(
        F.sum("error_count").alias("error_count"),
        F.sum("unresolved_count").alias("unresolved_count"),
        F.max("last_occurrence").alias("last_occurrence"),
    )


def start_error_state(
    store: Store,
    events: DataFrame,
    max_errors: int = MAX_CONSECUTIVE_ERRORS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each collector's consecutive error count, last error and error status in the state table.

    A late-arriving success can split an error streak and revert an error status, which a running counter cannot
    handle. Instead, the events are persisted, the hours affected by a batch are re-aggregated, and the hourly
    summaries from the batch's first day onwards are merged with the rollup of all earlier days.
    """
    state_table = store.table(COLLECTOR_STATE)
    initial_state_table = store.table(INITIAL_STATE)
    outcomes_table = store.table(OUTCOMES)
    hourly_table = store.table(HOURLY_OUTCOMES)
    assignments = {
        "status": "if(change.is_tripped, 'error', if(status = 'error', change.starting_status, status))",
        "consecutive_errors": "change.consecutive_errors",
        "last_error_message": "change.last_error_message",
        "last_error_at": "change.last_error_at",
    }

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        footprint = Footprint.of(batch_df, "occurred_at").widened(HOUR)
        if not footprint.spans:
            return
        new_collectors = state_table.read().join(
            initial_state_table.read(), "collector_name", "left_anti"
        )
        if not new_collectors.isEmpty():
            initial_state_table.append(new_collectors)
        first_day = min(footprint.days)
        rollups = _refresh_rollups_before(store, first_day)
        outcomes_table.extend(
            lambda existing: exclude_existing_keys(
                batch_df.distinct(), footprint.cut(existing), OUTCOMES.key
            ),
            footprint.days,
        )
        hourly_table.upsert(
            aggregate_hourly_outcomes(
                footprint.cut(outcomes_table.read(footprint.days))
            ),
            footprint.days,
        )
        affected_collectors = initial_state_table.read().join(
            batch_df.select("collector_name").distinct(), "collector_name", "left_semi"
        )
        recent_summaries = hourly_table.read(
            [day for day in hourly_table.days() if day >= first_day]
        )
        changes = compute_error_state(
            rollups.unionByName(recent_summaries), affected_collectors, max_errors
        )
        state_table.rewrite(
            lambda existing: upsert_state(existing, changes, assignments)
        )

    outcome_events = events.filter("kind IN ('error', 'success')").selectExpr(
        "collector_name", *EVENT_ORDER, "kind = 'error' AS failed", "message"
    )
    return start_stream(store, "error_state", outcome_events, process_batch, every)


def aggregate_hourly_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes into error streak statistics per collector and hour.

    Each row holds the error count before the first success, the longest and the last streak after a success (both
    null if the hour has no success), and the message and timestamp of the last event if it is an error.
    """
    key = ("collector_name", "hour")
    success_marker = F.when(~F.col("failed"), F.struct(*EVENT_ORDER))
    bucketed = outcomes.withColumn("hour", time_bucket("occurred_at", HOUR))
    return (
        with_nearest_non_null(
            bucketed, "previous_success", success_marker, key, EVENT_ORDER
        )
        .groupBy(*key, F.coalesce(success_marker, "previous_success").alias("reset"))
        .agg(
            F.count_if("failed").alias("errors"),
            F.max(F.struct(*EVENT_ORDER, "failed", "message")).alias("last"),
        )
        .groupBy(*key)
        .agg(
            F.expr("sum(nvl2(reset, 0, errors)) AS leading_errors"),
            F.expr(
                "max(errors) FILTER (WHERE reset IS NOT NULL) AS longest_after_success"
            ),
            F.expr("max_by(errors, reset) AS errors_after_last_success"),
            F.expr(
                "if(max(last).failed, max(last).message, NULL) AS last_error_message"
            ),
            F.expr(
                "if(max(last).failed, max(last).occurred_at, NULL) AS last_error_at"
            ),
        )
    )


def merge_hourly_summaries(hours: DataFrame) -> DataFrame:
    """Merge each collector's hourly summaries into one row with the same schema, labelled with its latest hour."""
    preceding_window = (
        Window.partitionBy("collector_name")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    streak_window = Window.partitionBy("collector_name", "earlier_resets").orderBy(
        "hour"
    )
    # Null up to and including the hour of the collector's first success, so the derived streak is null there too.
    carried_errors = F.last("errors_after_last_success", ignorenulls=True).over(
        preceding_window
    )
    return (
        hours.withColumns(
            {
                "earlier_resets": F.count("errors_after_last_success").over(
                    preceding_window
                ),
                "carried": carried_errors,
            }
        )
        .withColumn(
            "streak", F.col("carried") + F.sum("leading_errors").over(streak_window)
        )
        .groupBy("collector_name")
        .agg(
            F.max("hour").alias("hour"),
            F.expr("sum(nvl2(streak, 0, leading_errors)) AS leading_errors"),
            F.expr(
                "max(greatest(streak, longest_after_success)) AS longest_after_success"
            ),
            F.expr(
                "max_by(coalesce(errors_after_last_success, streak), hour) AS errors_after_last_success"
            ),
            F.max_by("last_error_message", "hour").alias("last_error_message"),
            F.max_by("last_error_at", "hour").alias("last_error_at"),
        )
    )


def compute_error_state(
    hours: DataFrame, initial_state: DataFrame, max_errors: int
) -> DataFrame:
    """Return the final streak, last error and whether ``max_errors`` was ever exceeded, per collector with events."""
    baseline = initial_state.selectExpr(
        "collector_name",
        "status AS starting_status",
        "coalesce(consecutive_errors, 0) AS starting_errors",
    )
    first_streak = "starting_errors + leading_errors"
    return baseline.join(merge_hourly_summaries(hours), "collector_name").selectExpr(
        "collector_name",
        "starting_status",
        f"greatest(if(leading_errors > 0, {first_streak}, 0), longest_after_success) > {max_errors} AS is_tripped",
        f"coalesce(errors_after_last_success, {first_streak}) AS consecutive_errors",
        "last_error_message",
        "last_error_at",
    )


def _refresh_rollups_before(store: Store, day: str) -> DataFrame:
    """Return each collector's rollup of the hours before ``day``, and drop rollups invalidated by changes to ``day``."""
    rollup_table = store.table(OUTCOME_ROLLUPS)
    hourly_table = store.table(HOURLY_OUTCOMES)
    rollup_table.drop_days([cutoff for cutoff in rollup_table.days() if cutoff > day])
    latest_cutoff = max(rollup_table.days(), default="")
    if latest_cutoff != day:
        pending_summaries = hourly_table.read(
            [
                partition
                for partition in hourly_table.days()
                if latest_cutoff <= partition < day
            ]
        )
        merged = merge_hourly_summaries(
            rollup_table.read([latest_cutoff])
            .drop("before")
            .unionByName(pending_summaries)
        )
        rollup_table.append(
            merged.withColumn(
                "before", to_timestamp_column(datetime.fromisoformat(f"{day}T00:00Z"))
            )
        )
    return rollup_table.read([day]).drop("before")
