"""Queries that run the collectors, each on a working store seeded from the data directory's tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce
from threading import Event

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timegrid.analytics.backfill import build_work_list
from timegrid.analytics.item_versions import compare_daily_volume_to_limit
from timegrid.analytics.writes import audit_writes, write_summary
from timegrid.collectors import run_collector
from timegrid.functions.numbers import percent
from timegrid.functions.times import DAY, from_micros, to_timestamp_column, utc_day
from timegrid.jobs import catalog
from timegrid.jobs.backfill import plan_backfill, run_backfill
from timegrid.jobs.bootstrap import initialize_store
from timegrid.jobs.history import read_with_lineage
from timegrid.jobs.receipts import retry_outcomes
from timegrid.jobs.restart import replay_with_overlap
from timegrid.jobs.state import BACKFILL_COLLECTOR
from timegrid.plans.defaults import AS_OF, read_table, create_working_store
from timegrid.schemas import (
    BACKFILL_RUNS,
    CATALOG_PAYLOADS,
    CATALOG_VERSIONS,
    COLLECTOR_STATE,
    INTERVAL_PAYLOADS,
    ITEM_CATALOG,
    LATEST_PAYLOADS,
    LATEST_PRICES,
    PRICES,
    WRITE_METRICS,
)
from timegrid.session import run_concurrently
from timegrid.settings import Settings
from timegrid.sources.tables import DataFolder, create_literal_df
from timegrid.store import Store
from timegrid.streaming.catch_up import start_catch_up
from timegrid.streaming.live import start_price_ingest, start_snapshot_refresh
from timegrid.streaming.runner import await_all

_RUN_REPORT_SCHEMA = {
    "run": "int",
    "months": "int",
    "target_ts": "timestamp",
    "start_ts": "timestamp",
    "outcome": "string",
    "total_intervals": "bigint",
    "rows_added": "bigint",
    "rows_after": "bigint",
}
_SHUTDOWN_REPORT_SCHEMA = {
    "position_at_stop": "timestamp",
    "rows_at_stop": "bigint",
    "run_status_at_stop": "string",
    "collector_status_at_stop": "string",
    "rows_at_end": "bigint",
    "run_status_at_end": "string",
    "collector_status_at_end": "string",
}


def live_price_ingest(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Stream the live five-minute responses into the price history and return the updated table."""
    store = create_working_store(spark, data_dir, PRICES)
    payload_stream = DataFolder(spark, data_dir).stream(INTERVAL_PAYLOADS)
    await_all(start_price_ingest(store, payload_stream, Settings(fixed_time=now)))
    return store.table(PRICES).read()


def live_snapshot_refresh(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Stream the five-minute and latest-price responses into the snapshot and return the updated table."""
    store = create_working_store(spark, data_dir, ITEM_CATALOG, LATEST_PRICES)
    source = DataFolder(spark, data_dir)
    interval_stream = source.stream(INTERVAL_PAYLOADS)
    latest_stream = source.stream(LATEST_PAYLOADS)
    await_all(
        start_snapshot_refresh(
            store, interval_stream, latest_stream, Settings(fixed_time=now)
        )
    )
    return store.table(LATEST_PRICES).read()


def live_ingest_restart(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Restart each live collector with an overlap and report how many records its replay inserted and skipped."""
    store = create_working_store(spark, data_dir, PRICES, COLLECTOR_STATE)
    return replay_with_overlap(
        store, read_table(spark, data_dir, INTERVAL_PAYLOADS), Settings(fixed_time=now)
    )


def historical_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    months: int = Settings.backfill_months,
    overlap: timedelta = Settings.backfill_overlap,
) -> DataFrame:
    """Backfill the months before the oldest stored row and return the inserted rows."""
    store = create_working_store(spark, data_dir, PRICES)
    settings = Settings(
        backfill_months=months, backfill_overlap=overlap, fixed_time=now
    )
    result = run_backfill(
        store, read_table(spark, data_dir, INTERVAL_PAYLOADS), settings
    )
    return result.added.select(*PRICES.columns)


def backfill_extension_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    periods: Sequence[int] = (3, 6, 6),
) -> DataFrame:
    """Run consecutive backfills on the same price history, one per month count in ``periods``, and report each run."""
    store = create_working_store(spark, data_dir, PRICES)
    payloads_df = read_table(spark, data_dir, INTERVAL_PAYLOADS)
    report_rows = []
    for run_number, months in enumerate(periods, start=1):
        result = run_backfill(
            store, payloads_df, Settings(backfill_months=months, fixed_time=now)
        )
        report_rows.append(
            {
                "run": run_number,
                "months": months,
                "target_ts": result.plan.target,
                "start_ts": result.plan.oldest,
                "outcome": result.outcome,
                "total_intervals": result.plan.total_intervals,
                "rows_added": result.rows_added,
                "rows_after": store.table(PRICES).read().count(),
            }
        )
    return create_literal_df(spark, _RUN_REPORT_SCHEMA, report_rows)


def backfill_stop_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    pause_at: datetime = datetime(2023, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Pause a backfill, resume it from persisted state only, and report daily progress and row counts."""
    store = create_working_store(spark, data_dir, PRICES)
    payloads_df = read_table(spark, data_dir, INTERVAL_PAYLOADS)

    def count_rows_per_day(output_col: str) -> DataFrame:
        return (
            store.table(PRICES)
            .read()
            .groupBy(utc_day("ts").alias("day"))
            .agg(F.count("*").alias(output_col))
        )

    plan = run_backfill(
        store, payloads_df, Settings(backfill_pause_at=pause_at, fixed_time=now)
    ).plan
    counts_at_stop_df = count_rows_per_day("rows_at_stop")
    run_backfill(store, payloads_df, Settings(fixed_time=now))
    cumulative_processed = F.sum("processed").over(Window.orderBy(F.desc("day")))
    return (
        build_work_list(plan, payloads_df)
        .groupBy(utc_day("slot_ts").alias("day"))
        .agg(
            F.when(F.min("slot_ts") >= to_timestamp_column(pause_at), 1)
            .otherwise(2)
            .alias("run"),
            F.count("*").alias("planned"),
            F.min("slot_ts").alias("position_ts"),
            F.expr("count_if(NOT to_fetch) AS processed"),
        )
        .withColumn(
            "done_pct", percent(cumulative_processed, F.lit(plan.total_intervals))
        )
        .join(counts_at_stop_df, "day", "left")
        .join(count_rows_per_day("rows_at_end"), "day", "left")
        .fillna(0)
    )


def backfill_clean_shutdown(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Signal a backfill to stop during its first step, restart it, and report the persisted state after each run."""
    store = create_working_store(spark, data_dir, PRICES)
    source = DataFolder(spark, data_dir)
    plan = plan_backfill(store, Settings(fixed_time=now))
    if not plan.has_work:
        return create_literal_df(spark, _SHUTDOWN_REPORT_SCHEMA, [])
    # Cap the step at the plan's time range so that work remains after the stop.
    settings = Settings(
        backfill_step=min(plan.step, plan.oldest - plan.target), fixed_time=now
    )
    initial_count = store.table(PRICES).read().count()
    stop_event = Event()

    def run_and_read_state(**backfill_kwargs: object) -> tuple[datetime, int, str, str]:
        reopened_store = Store(spark, store.root)
        run_id = run_backfill(
            reopened_store, source.read(INTERVAL_PAYLOADS), settings, **backfill_kwargs
        ).progress.run_id
        run_df = store.table(BACKFILL_RUNS).read().filter(F.col("run_id") == run_id)
        collector_df = (
            store.table(COLLECTOR_STATE)
            .read()
            .filter(F.col("collector_name") == BACKFILL_COLLECTOR)
        )
        position_micros, status = run_df.select(
            F.unix_micros("position_ts"), "status"
        ).first()
        return (
            from_micros(position_micros),
            store.table(PRICES).read().count() - initial_count,
            status,
            collector_df.first().status,
        )

    state_at_stop = run_and_read_state(
        stop=stop_event, on_step=lambda _: stop_event.set()
    )
    _, *state_at_end = run_and_read_state()
    return create_literal_df(
        spark,
        _SHUTDOWN_REPORT_SCHEMA,
        [
            dict(
                zip(
                    _SHUTDOWN_REPORT_SCHEMA,
                    (*state_at_stop, *state_at_end),
                    strict=True,
                )
            )
        ],
    )


def backfill_step_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    step: timedelta = 30 * DAY,
) -> DataFrame:
    """Backfill in steps (30 days by default) and return the write metrics of each step that had responses."""
    store = create_working_store(spark, data_dir, PRICES)
    run_backfill(
        store,
        read_table(spark, data_dir, INTERVAL_PAYLOADS),
        Settings(backfill_step=step, fixed_time=now),
    )
    metrics_df = store.table(WRITE_METRICS).read().withColumnRenamed("batch_id", "step")
    return metrics_df.drop(
        "recorded_at", "collector_name", "operation", "run_id", "write_ms", "total_ms"
    )


def backfill_late_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    lookback: timedelta = 5 * DAY,
) -> DataFrame:
    """Backfill from responses fetched by ``now - lookback``, then ingest late-arriving ones and return their rows."""
    store = create_working_store(spark, data_dir, PRICES)
    source = DataFolder(spark, data_dir)
    settings = Settings(backfill_catch_up=True, fixed_time=now)
    on_time_df = source.read(INTERVAL_PAYLOADS).filter(
        F.col("fetched_at") <= to_timestamp_column(now - lookback)
    )
    run_id = run_backfill(store, on_time_df, settings).progress.run_id
    await_all(start_catch_up(store, source.stream(INTERVAL_PAYLOADS), settings))
    return (
        read_with_lineage(store.table(PRICES))
        .filter(~F.col("added_in").startswith(f"{run_id}/"))
        .select(*PRICES.columns)
    )


def backfill_retry_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    months: int = Settings.backfill_months,
) -> DataFrame:
    """Run the backfill and report whether each failed request eventually succeeded or when to retry it."""
    store = create_working_store(spark, data_dir, PRICES)
    settings = Settings(backfill_months=months, backfill_catch_up=True, fixed_time=now)
    run_backfill(store, read_table(spark, data_dir, INTERVAL_PAYLOADS), settings)
    return retry_outcomes(store, settings)


def catalog_refresh(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the catalog responses and return the updated catalog."""
    store = create_working_store(spark, data_dir, ITEM_CATALOG)
    catalog.refresh_catalog(store, read_table(spark, data_dir, CATALOG_PAYLOADS), now)
    return store.table(ITEM_CATALOG).read()


def catalog_change_history(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Upsert the catalog responses with versioning (SCD Type 2) and return every version of every item."""
    store = create_working_store(spark, data_dir, ITEM_CATALOG)
    catalog.refresh_catalog(
        store, read_table(spark, data_dir, CATALOG_PAYLOADS), now, keep_versions=True
    )
    return store.table(CATALOG_VERSIONS).read()


def volume_against_past_limits(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Compare each item's daily volume with its buy limit, using the name and limit in effect on that day."""
    versions_df = catalog_change_history(spark, data_dir, now=now)
    return compare_daily_volume_to_limit(
        read_table(spark, data_dir, PRICES), versions_df
    )


def store_bootstrap(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Initialize a store that contains only the collector state table and return that table."""
    store = create_working_store(spark, data_dir, COLLECTOR_STATE)
    initialize_store(store, now)
    return store.table(COLLECTOR_STATE).read()


def collector_entry_point(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Run the metadata, realtime and backfill collectors in order on one store and summarize its three main tables."""
    table_time_cols = (
        (ITEM_CATALOG, "updated_at"),
        (LATEST_PRICES, "ts"),
        (PRICES, "ts"),
    )
    store = create_working_store(spark, data_dir, ITEM_CATALOG, LATEST_PRICES, PRICES)
    source = DataFolder(spark, data_dir)
    for collector_type in ("metadata", "realtime", "backfill"):
        run_collector(collector_type, store, source, Settings(fixed_time=now))
    summary_dfs = [
        store.table(spec)
        .read()
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("item_id").alias("unique_items"),
            F.min(time_col).alias("oldest"),
            F.max(time_col).alias("newest"),
        )
        .select(
            F.lit(spec.name).alias("table_name"),
            source.read(spec).groupBy().count().scalar().alias("rows_before"),
            "*",
        )
        for spec, time_col in table_time_cols
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def collector_write_metrics(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Run the metadata and realtime collectors and summarize their write metrics."""
    store = create_working_store(spark, data_dir, ITEM_CATALOG, LATEST_PRICES, PRICES)
    source = DataFolder(spark, data_dir)
    for collector_type in ("metadata", "realtime"):
        run_collector(collector_type, store, source, Settings(fixed_time=now))
    summary_df = write_summary(store.table(WRITE_METRICS).read()).filter(
        "responses > 0 OR items_processed > 0"
    )
    return summary_df.drop("period_start", "batches", "records_per_second")


def collector_write_audit(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Run live ingest and backfill, then reconcile their reported insert counts with the rows in the price history."""
    store = create_working_store(spark, data_dir, PRICES)
    source = DataFolder(spark, data_dir)
    await_all(
        start_price_ingest(
            store, source.stream(INTERVAL_PAYLOADS), Settings(fixed_time=now)
        )
    )
    run_backfill(store, source.read(INTERVAL_PAYLOADS), Settings(fixed_time=now))
    return (
        audit_writes(
            store.table(WRITE_METRICS).read(), read_with_lineage(store.table(PRICES))
        )
        .filter("records_inserted > 0 OR rows_stored > 0")
        .groupBy("operation", "verdict")
        .agg(
            F.sum("records_inserted").alias("records_inserted"),
            F.sum("rows_stored").alias("rows_stored"),
            F.min("oldest_ts").alias("oldest_ts"),
            F.max("newest_ts").alias("newest_ts"),
        )
    )


def concurrent_collectors(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Run live ingest and backfill concurrently on one price history and return it with each row's writer.

    Both use optimistic concurrency control instead of locks: a write commits only if the daily partitions it read are
    unchanged, and is retried otherwise.
    """
    store = create_working_store(spark, data_dir, PRICES, COLLECTOR_STATE)
    source = DataFolder(spark, data_dir)
    settings = Settings(fixed_time=now)
    plan = plan_backfill(store, settings)
    run_concurrently(
        spark,
        lambda: await_all(
            start_price_ingest(store, source.stream(INTERVAL_PAYLOADS), settings)
        ),
        lambda: run_backfill(store, source.read(INTERVAL_PAYLOADS), settings, plan),
    )
    return read_with_lineage(store.table(PRICES)).selectExpr(
        *PRICES.columns, "coalesce(source, 'stored') AS written_by"
    )
