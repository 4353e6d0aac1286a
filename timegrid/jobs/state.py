"""The collector state table: one row per collector with its position, status and last error.

The event log is reduced by aggregation, with the same result as applying the events sequentially.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.analytics.collectors import MAX_CONSECUTIVE_ERRORS
from timegrid.functions.times import to_timestamp_column
from timegrid.operators.keyed import last_per_key
from timegrid.operators.scans import with_nearest_non_null
from timegrid.schemas import COLLECTOR_EVENTS, COLLECTOR_STATE, COLLECTOR_STATUSES
from timegrid.session import run_concurrently
from timegrid.sources.tables import create_literal_df
from timegrid.store import MicroBatch, Store

log = logging.getLogger(__name__)

REALTIME_COLLECTOR = "realtime_collector"
BACKFILL_COLLECTOR = "backfill_collector"
METADATA_COLLECTOR = "metadata_collector"

EVENT_ORDER = ("occurred_at", "event_id")

_IS_VALID_SAVE = f"position_ts IS NOT NULL AND status IN {COLLECTOR_STATUSES}"
# Column defaults for a new collector; all other columns default to null.
_DEFAULTS = {"status": "'stopped'", "metadata": "'{}'", "consecutive_errors": "0"}
_CLEAR_ERROR_ASSIGNMENTS = {
    "last_error_message": "NULL",
    "last_error_at": "NULL",
    "consecutive_errors": "0",
}


def upsert_state(
    state: DataFrame, changes: DataFrame, assignments: Mapping[str, str]
) -> DataFrame:
    """Apply one change per collector, inserting collectors that are missing from ``state``.

    ``assignments`` maps each updated column to a SQL expression. Expressions can reference the state columns by
    name, the columns of ``changes`` as ``change.<name>``, and ``is_known``, which is null for a new collector.
    """
    change_struct = F.struct(
        *(name for name in changes.columns if name != "collector_name")
    ).alias("change")
    return (
        state.withColumn("is_known", F.lit(True))
        .join(changes.select("collector_name", change_struct), "collector_name", "full")
        .withColumns(
            {
                name: F.expr(f"if(is_known, {name}, {value})")
                for name, value in _DEFAULTS.items()
            }
        )
        .selectExpr(
            *(
                f"nvl2(change, {assignments.get(name, name)}, {name}) AS {name}"
                for name in COLLECTOR_STATE.columns
            )
        )
    )


def apply_saves(state: DataFrame, events: DataFrame) -> DataFrame:
    """Apply the 'save' events to ``state``. The latest valid save per collector wins and overwrites the metadata."""
    valid_saves = events.filter(f"kind = 'save' AND {_IS_VALID_SAVE}").select(
        "collector_name", *EVENT_ORDER, "position_ts", "status", "metadata"
    )
    assignments = {
        "last_processed_timestamp": "change.position_ts",
        "status": "change.status",
        "metadata": "coalesce(change.metadata, '{}')",
        "updated_at": "change.occurred_at",
    }
    return upsert_state(
        state, last_per_key(valid_saves, ["collector_name"], EVENT_ORDER), assignments
    )


def apply_guarded_updates(state: DataFrame, events: DataFrame) -> DataFrame:
    """Apply the 'update' events to ``state``, allowing only 'running' to move a collector out of the error state.

    A collector is in the error state if and only if its latest 'running' or 'error' status, including the stored
    one, is 'error'. Each update can therefore be evaluated independently, and the accepted ones aggregated.
    """
    updates = events.filter(
        f"kind = 'update' AND status IN {COLLECTOR_STATUSES}"
    ).select("collector_name", *EVENT_ORDER, "position_ts", "status", "metadata")
    stored_errors = state.filter("status = 'error'").selectExpr(
        "collector_name", "true AS started_in_error"
    )
    error_flag = F.expr(
        "CASE status WHEN 'error' THEN true WHEN 'running' THEN false END"
    )
    accepted_updates = (
        with_nearest_non_null(
            updates.distinct(), "in_error", error_flag, ["collector_name"], EVENT_ORDER
        )
        .withColumn("is_blocked", F.expr("status <> 'running' AND in_error"))
        # Pre-aggregate to a few rows per collector; updates that depend on the stored status form their own group.
        .groupBy("collector_name", "is_blocked")
        .agg(
            F.expr("max((occurred_at, event_id, position_ts, status)) AS last"),
            F.expr(
                "max((occurred_at, event_id, metadata)) FILTER (WHERE metadata <> '{}') AS last_described"
            ),
            F.expr(
                "min(occurred_at) FILTER (WHERE status = 'running') AS first_running_at"
            ),
        )
        .join(stored_errors, "collector_name", "left")
        .filter("NOT coalesce(is_blocked, started_in_error, false)")
        .groupBy("collector_name")
        .agg(
            F.max("last").alias("last"),
            F.max("last_described").alias("last_described"),
            F.min("first_running_at").alias("first_running_at"),
        )
    )
    assignments = {
        "last_processed_timestamp": "change.last.position_ts",
        "status": "change.last.status",
        "metadata": "coalesce(change.last_described.metadata, metadata)",
        "started_at": "coalesce(started_at, change.first_running_at)",
        "updated_at": "change.last.occurred_at",
        **_CLEAR_ERROR_ASSIGNMENTS,
    }
    return upsert_state(state, accepted_updates, assignments)


def save_states(store: Store, events: DataFrame) -> int:
    """Apply the 'save' events to the stored state and return the number of rejected events."""
    rejected_saves = (
        events.filter(f"kind = 'save' AND ({_IS_VALID_SAVE}) IS NOT TRUE")
        .select("event_id")
        .distinct()
    )
    _, rejected_count = run_concurrently(
        store.spark,
        lambda: store.table(COLLECTOR_STATE).rewrite(
            lambda state: apply_saves(state, events)
        ),
        rejected_saves.count,
    )
    log.info(
        "Saved the collectors' states; refused %d saves without a position or a valid status.",
        rejected_count,
    )
    return rejected_count


def update_states(store: Store, events: DataFrame) -> None:
    """Apply the 'update' events to the stored state."""
    store.table(COLLECTOR_STATE).rewrite(
        lambda state: apply_guarded_updates(state, events)
    )


def save_positions(
    store: Store,
    positions: DataFrame,
    status: str,
    now: datetime,
    forward_only: bool = False,
) -> None:
    """Save each collector's ``position_ts`` and set its status. With ``forward_only``, positions never decrease."""
    merge_function = "greatest" if forward_only else "coalesce"
    assignments = {
        "last_processed_timestamp": f"{merge_function}(change.position_ts, last_processed_timestamp)",
        "status": "change.status",
        "updated_at": "change.occurred_at",
    }
    changes = positions.withColumns(
        {"status": F.lit(status), "occurred_at": to_timestamp_column(now)}
    )
    store.table(COLLECTOR_STATE).rewrite(
        lambda state: upsert_state(state, changes, assignments)
    )


def record_success(
    store: Store,
    collector: str,
    status: str,
    now: datetime,
    position: datetime | None = None,
    details: Mapping[str, Any] | None = None,
    batch: MicroBatch | None = None,
) -> None:
    """Record a successful run or cycle. Like ``record_status``, but also clears the collector's errors."""
    _apply_event(
        store,
        collector,
        now,
        _build_status_event(status, position, details),
        _build_status_assignments() | _CLEAR_ERROR_ASSIGNMENTS,
        batch,
    )


def record_status(
    store: Store,
    collector: str,
    status: str,
    now: datetime,
    position: datetime | None = None,
    details: Mapping[str, Any] | None = None,
) -> None:
    """Save a collector's status and position, and merge ``details`` into its metadata, overwriting matching keys."""
    _apply_event(
        store,
        collector,
        now,
        _build_status_event(status, position, details),
        _build_status_assignments(),
    )


def record_failure(store: Store, collector: str, message: str, now: datetime) -> None:
    """Record an error for a collector. Too many consecutive errors put it in the error state."""
    assignments = {
        "status": f"if(consecutive_errors >= {MAX_CONSECUTIVE_ERRORS} OR status = 'error', 'error', 'stopped')",
        "updated_at": "change.occurred_at",
        "last_error_message": "change.message",
        "last_error_at": "change.occurred_at",
        "consecutive_errors": "coalesce(consecutive_errors, 0) + 1",
    }
    _apply_event(store, collector, now, {"message": message}, assignments)


def _build_status_event(
    status: str, position: datetime | None, details: Mapping[str, Any] | None
) -> dict[str, Any]:
    return {
        "status": status,
        "position_ts": position,
        "metadata": json.dumps(details) if details else None,
    }


def _build_status_assignments() -> dict[str, str]:
    """Return the column assignments that apply a status event to the collector's row."""
    old_fields = (
        "coalesce(try_cast(try_parse_json(metadata) AS map<string, variant>), map())"
    )
    new_fields = "cast(parse_json(change.metadata) AS map<string, variant>)"
    retained_fields = f"map_filter({old_fields}, (name, value) -> NOT map_contains_key({new_fields}, name))"
    return {
        "last_processed_timestamp": "coalesce(change.position_ts, last_processed_timestamp)",
        "status": "change.status",
        "metadata": f"coalesce(to_json(map_concat({retained_fields}, {new_fields})), metadata)",
        "started_at": "coalesce(started_at, change.occurred_at)",
        "updated_at": "change.occurred_at",
    }


def _apply_event(
    store: Store,
    collector: str,
    now: datetime,
    event: Mapping[str, Any],
    assignments: Mapping[str, str],
    batch: MicroBatch | None = None,
) -> None:
    row = {"collector_name": collector, "occurred_at": now, **event}
    change_df = create_literal_df(store.spark, COLLECTOR_EVENTS.columns, [row])
    store.table(COLLECTOR_STATE).rewrite(
        lambda state: upsert_state(state, change_df, assignments), batch=batch
    )
