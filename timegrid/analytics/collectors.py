"""Collector reports: current status, resume positions and error streaks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.functions import json_values
from timegrid.functions.times import (
    SLOT,
    TimeLike,
    elapsed,
    to_timestamp_column,
    micros,
)
from timegrid.operators.scans import with_nearest_non_null

# Number of consecutive errors at which a collector shuts down. Exceeding it puts the collector in the error state.
MAX_CONSECUTIVE_ERRORS = 5


def summarize_collector_status(state: DataFrame, now: datetime) -> DataFrame:
    """Return each collector's status, checkpoint, error count, checkpoint and update ages, and metadata mode."""
    return state.select(
        "collector_name",
        "status",
        "last_processed_timestamp",
        elapsed("last_processed_timestamp", now).alias("minutes_since_last"),
        "consecutive_errors",
        "updated_at",
        elapsed("updated_at", now).alias("minutes_since_update"),
        json_values.as_text(
            json_values.field(json_values.parse_json("metadata"), "mode")
        ).alias("mode"),
    )


def restart_time(
    checkpoint_ts: TimeLike, latest_stored_ts: TimeLike, overlap: timedelta
) -> Column:
    """Return a safe resume time: ``overlap`` before the earlier of the two timestamps, ignoring nulls."""
    return F.timestamp_micros(
        F.unix_micros(
            F.least(
                to_timestamp_column(checkpoint_ts),
                to_timestamp_column(latest_stored_ts),
            )
        )
        - micros(overlap)
    )


def compute_resume_positions(
    state: DataFrame, prices: DataFrame, overlap: timedelta = SLOT
) -> DataFrame:
    """Compute each collector's resume time and its checkpoint's drift from the oldest and newest stored prices."""
    stored_range = prices.agg(
        F.expr("struct(min(ts) AS oldest, max(ts) AS newest)")
    ).scalar()
    return (
        state.select(
            "collector_name",
            F.expr("last_processed_timestamp AS state_ts"),
            stored_range.alias("stored"),
        )
        .selectExpr(
            "collector_name", "state_ts", "stored.newest AS data_ts", "stored.oldest"
        )
        .withColumns(
            {
                "drift_minutes": F.abs(elapsed("state_ts", "data_ts")),
                "ahead": F.expr("""CASE WHEN state_ts > data_ts THEN 'state'
                            WHEN state_ts < data_ts THEN 'data'
                            WHEN state_ts = data_ts THEN 'equal' END"""),
                "backfill_drift_minutes": F.abs(elapsed("state_ts", "oldest")),
                "restart_ts": restart_time("state_ts", "data_ts", overlap),
            }
        )
        .drop("oldest")
    )


def find_error_streaks(
    events: DataFrame, max_errors: int = MAX_CONSECUTIVE_ERRORS
) -> DataFrame:
    """Find each collector's streaks of consecutive errors by grouping errors on the next success event."""
    order_cols = ("occurred_at", "event_id")
    outcomes = (
        events.filter("kind IN ('error', 'success')")
        .selectExpr("collector_name", *order_cols, "kind = 'success' AS succeeded")
        .distinct()
    )
    success_event = F.when(F.col("succeeded"), F.struct(*order_cols))
    return (
        with_nearest_non_null(
            outcomes,
            "recovery",
            success_event,
            ["collector_name"],
            order_cols,
            backward=True,
        )
        .filter("NOT succeeded")
        .groupBy("collector_name", "recovery")
        .agg(
            F.min_by("event_id", F.struct(*order_cols)).alias("first_event_id"),
            F.min("occurred_at").alias("streak_start"),
            F.max("occurred_at").alias("streak_end"),
            F.count("*").alias("consecutive_errors"),
            (F.count("*") >= max_errors).alias("shuts_down"),
            (F.count("*") > max_errors).alias("is_error_state"),
        )
        .selectExpr("* EXCEPT (recovery)", "recovery.occurred_at AS recovered_at")
    )
