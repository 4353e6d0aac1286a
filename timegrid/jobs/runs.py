"""Maintain the backfill runs table from the collectors' start, progress and completion events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.jobs.state import EVENT_ORDER
from timegrid.operators.keyed import first_per_key, salted_join
from timegrid.schemas import BACKFILL_RUNS
from timegrid.store import Store

_COUNTERS = (
    "intervals_processed",
    "items_processed",
    "api_calls_made",
    "errors_encountered",
)
_PROGRESS_FILTER_SQL = "FILTER (WHERE kind = 'run_progress')"


def apply_run_events(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``runs`` updated with the run events in ``events``, as if they were applied sequentially.

    A run that is not already stored is created by its first start event, and any earlier events for it are ignored.
    """
    all_runs = runs.unionByName(
        _get_started_runs(events).join(runs, "run_id", "left_anti"),
        allowMissingColumns=True,
    )
    assignments = {
        "position_ts": "nvl2(progress, progress.position_ts, position_ts)",
        "intervals_processed": "nvl2(progress, progress.intervals_processed, intervals_processed)",
        "items_processed": "items_processed + nvl2(progress, more_items, 0)",
        "api_calls_made": "api_calls_made + nvl2(progress, more_calls, 0)",
        "status": "nvl2(completion, 'completed', status)",
        "completed_at": "coalesce(completion, completed_at)",
        "updated_at": "coalesce(last_report, updated_at)",
    }
    select_exprs = (
        f"{assignments.get(name, name)} AS {name}" for name in BACKFILL_RUNS.columns
    )
    return all_runs.join(
        _aggregate_run_events(events, all_runs), "run_id", "left"
    ).selectExpr(*select_exprs)


def track_runs(store: Store, events: DataFrame) -> None:
    """Apply run events to the stored runs. Not idempotent: progress is additive, so pass each event only once."""
    store.table(BACKFILL_RUNS).rewrite(lambda runs: apply_run_events(runs, events))


def _get_started_runs(events: DataFrame) -> DataFrame:
    """Build each run's initial row from its first valid start event, with that event's sort key as ``exists_from``."""
    start_events = events.filter(
        "kind = 'run_start' AND run_id IS NOT NULL AND target_ts IS NOT NULL"
    ).select("run_id", *EVENT_ORDER, "collector_name", "target_ts")
    return first_per_key(start_events, ["run_id"], EVENT_ORDER).selectExpr(
        "run_id",
        "collector_name",
        "target_ts AS target_timestamp",
        "'backward' AS direction",
        "'running' AS status",
        *(
            f"occurred_at AS {name}"
            for name in ("position_ts", "started_at", "updated_at")
        ),
        *(f"0 AS {name}" for name in _COUNTERS),
        "(occurred_at, event_id) AS exists_from",
    )


def _aggregate_run_events(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate progress and completion events per run, ignoring those that precede the run's creation."""
    run_events = (
        events.filter("kind IN ('run_progress', 'run_complete')")
        .select(
            "run_id",
            *EVENT_ORDER,
            "kind",
            "position_ts",
            "intervals_processed",
            "items_processed",
            "api_calls",
        )
        .distinct()
    )
    return (
        salted_join(
            run_events,
            runs.select("run_id", "exists_from"),
            ["run_id"],
            spread_by="event_id",
        )
        .filter("exists_from IS NULL OR (occurred_at, event_id) > exists_from")
        .groupBy("run_id")
        .agg(
            F.expr(
                f"max((occurred_at, event_id, position_ts, intervals_processed)) {_PROGRESS_FILTER_SQL} AS progress"
            ),
            F.expr(f"{_null_propagating_sum('items_processed')} AS more_items"),
            F.expr(f"{_null_propagating_sum('api_calls')} AS more_calls"),
            F.expr(
                "max(occurred_at) FILTER (WHERE kind = 'run_complete') AS completion"
            ),
            F.expr("max(occurred_at) AS last_report"),
        )
    )


def _null_propagating_sum(column: str) -> str:
    """Return a SQL aggregate that sums ``column`` over the progress events, or is null if any value is null."""
    return f"if(bool_or({column} IS NULL) {_PROGRESS_FILTER_SQL}, NULL, sum({column}) {_PROGRESS_FILTER_SQL})"
