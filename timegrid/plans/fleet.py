"""Queries for collector state and backfill runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from timegrid.analytics import backfill, collectors
from timegrid.jobs.runs import track_runs
from timegrid.jobs.state import save_states, update_states
from timegrid.plans.defaults import (
    AS_OF,
    get_earliest_timestamp,
    read_boundary_partitions,
    read_table,
    create_working_store,
)
from timegrid.schemas import (
    BACKFILL_PROGRESS,
    BACKFILL_RUNS,
    COLLECTOR_EVENTS,
    COLLECTOR_STATE,
    INTERVAL_PAYLOADS,
)
from timegrid.settings import Settings


def collector_state_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest save event for each collector and return the state table."""
    store = create_working_store(spark, data_dir, COLLECTOR_STATE)
    save_states(store, read_table(spark, data_dir, COLLECTOR_EVENTS))
    return store.table(COLLECTOR_STATE).read()


def collector_state_guarded_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply collector update events and return the state table. Only a 'running' update clears an error state."""
    store = create_working_store(spark, data_dir, COLLECTOR_STATE)
    update_states(store, read_table(spark, data_dir, COLLECTOR_EVENTS))
    return store.table(COLLECTOR_STATE).read()


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each collector's checkpoint with the stored data and compute a safe restart timestamp."""
    return collectors.compute_resume_positions(
        read_table(spark, data_dir, COLLECTOR_STATE),
        read_boundary_partitions(spark, data_dir),
    )


def collector_status(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return a status summary for each collector."""
    return collectors.summarize_collector_status(
        read_table(spark, data_dir, COLLECTOR_STATE), now
    )


def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    months: int = 6,
    overlap: timedelta = Settings.backfill_overlap,
) -> DataFrame:
    """List the intervals to backfill, newest first, flagging those not yet fetched."""
    plan = _build_backfill_plan(
        spark,
        data_dir,
        Settings(backfill_months=months, backfill_overlap=overlap, fixed_time=now),
    )
    return backfill.build_work_list(
        plan, read_table(spark, data_dir, INTERVAL_PAYLOADS)
    )


def backfill_progress_eta(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF, months: int = 6
) -> DataFrame:
    """Return the backfill's completion percentage and estimated hours remaining."""
    plan = _build_backfill_plan(
        spark, data_dir, Settings(backfill_months=months, fixed_time=now)
    )
    return backfill.progress(plan, read_table(spark, data_dir, INTERVAL_PAYLOADS))


def backfill_retention_check(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Check whether the retention policy would purge any of the data each backfill collector loads."""
    return backfill.find_retention_conflicts(
        read_table(spark, data_dir, COLLECTOR_STATE), now
    )


def backfill_run_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply start, progress and completion events to the backfill runs table and return the runs."""
    store = create_working_store(spark, data_dir, BACKFILL_RUNS)
    track_runs(store, read_table(spark, data_dir, COLLECTOR_EVENTS))
    runs = store.table(BACKFILL_RUNS).read()
    return runs.select(
        "run_id",
        "collector_name",
        "target_timestamp",
        "position_ts",
        "status",
        "intervals_processed",
        "items_processed",
        "api_calls_made",
        "started_at",
        "completed_at",
        "updated_at",
        backfill.progress_percentage().alias("progress_percentage"),
    )


def active_backfill_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's latest running or paused backfill, with its progress."""
    return backfill.get_active_runs(read_table(spark, data_dir, BACKFILL_PROGRESS))


def unfinished_backfill_progress(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return each collector's latest unfinished backfill, with elapsed time and percentage of its range remaining."""
    return backfill.get_unfinished_runs(
        read_table(spark, data_dir, BACKFILL_PROGRESS), now
    )


def _build_backfill_plan(
    spark: SparkSession, data_dir: str, settings: Settings
) -> backfill.BackfillPlan:
    return backfill.BackfillPlan.behind(
        get_earliest_timestamp(spark, data_dir), settings
    )
