"""Query plans for merging the feed into the store, validating the store, and running table maintenance."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timegrid.analytics import coverage, feed, integrity
from timegrid.functions.times import utc_day
from timegrid.jobs import backup, maintenance, snapshot
from timegrid.jobs.history import merge_feed
from timegrid.jobs.quarantine import quarantine_invalid_rows
from timegrid.jobs.summaries import record_batch_metrics
from timegrid.plans.defaults import AS_OF, read_table, create_working_store
from timegrid.schemas import (
    BACKFILL_PROGRESS,
    COLLECTION_METRICS,
    COLLECTOR_EVENTS,
    COLLECTOR_STATE,
    DATA_GAPS,
    ITEM_CATALOG,
    LATEST_PRICES,
    PRICE_FEED,
    PRICES,
)
from timegrid.session import work_folder
from timegrid.sources.tables import DataFolder
from timegrid.store import Table

# Default run time for the retention job: about six months after the reporting period.
RETENTION_RUN_TIME = datetime(2024, 7, 24, 12, tzinfo=UTC)


def price_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the price history (first write wins per key) and return the history."""
    store = create_working_store(spark, data_dir, PRICES)
    merge_feed(store, read_table(spark, data_dir, PRICE_FEED))
    return store.table(PRICES).read()


def latest_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the snapshot (last write wins per item) and return the snapshot."""
    store = create_working_store(spark, data_dir, ITEM_CATALOG, LATEST_PRICES)
    snapshot.upsert_from_feed(store, read_table(spark, data_dir, PRICE_FEED))
    return store.table(LATEST_PRICES).read()


def latest_price_repair(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Reconcile the snapshot with the price history and return it with the repair action for each row."""
    store = create_working_store(spark, data_dir, ITEM_CATALOG, LATEST_PRICES)
    return snapshot.repair_snapshot(store, read_table(spark, data_dir, PRICES), now)


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a metrics row for each write batch of the feed, and return the metrics table."""
    store = create_working_store(spark, data_dir)
    record_batch_metrics(
        store,
        read_table(spark, data_dir, PRICE_FEED),
        read_table(spark, data_dir, PRICES),
    )
    return store.table(COLLECTION_METRICS).read()


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections discarded by the first-write-wins merge."""
    return feed.find_ignored_corrections(
        read_table(spark, data_dir, PRICE_FEED), read_table(spark, data_dir, PRICES)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input and stored tables, quarantine invalid rows, and count violations per rule."""
    specs = (
        PRICE_FEED,
        COLLECTOR_EVENTS,
        COLLECTOR_STATE,
        BACKFILL_PROGRESS,
        DATA_GAPS,
    )
    tables = {spec.name: read_table(spark, data_dir, spec) for spec in specs}
    quarantine_invalid_rows(create_working_store(spark, data_dir), tables)
    return integrity.build_rule_report(tables)


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, duplicate keys, and rows whose item is missing from the catalog, per table."""
    tables = {
        spec.name: read_table(spark, data_dir, spec)
        for spec in (PRICE_FEED, PRICES, LATEST_PRICES, DATA_GAPS)
    }
    return integrity.build_key_report(tables, read_table(spark, data_dir, ITEM_CATALOG))


def price_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = RETENTION_RUN_TIME,
    months: int = 6,
) -> DataFrame:
    """Drop expired day partitions from the price history and return daily row counts before and after."""
    history = create_working_store(spark, data_dir, PRICES).table(PRICES)
    before_df = history.read().selectExpr("ts", "false AS is_after")
    maintenance.apply_retention(history, now, months)
    return (
        before_df.union(history.read().selectExpr("ts", "true AS is_after"))
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            F.expr("count_if(NOT is_after) AS rows_before"),
            F.expr("count_if(is_after) AS rows_after"),
            F.expr("NOT bool_or(is_after) AS dropped"),
        )
    )


def day_partition_profile(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Partition the price history by day, compact partitions older than a week, and profile each stored partition."""
    history = create_working_store(spark, data_dir, PRICES).table(PRICES)
    maintenance.compact_old_days(history, now)
    return _with_compacted_flag(coverage.compute_daily_profile(history.read()), history)


def store_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the catalog, snapshot and history, restore them into an empty store, and compare with the originals."""
    specs = (ITEM_CATALOG, LATEST_PRICES, PRICES)
    backup_folder = DataFolder(spark, work_folder(spark, "backup"))
    restored_store = create_working_store(spark, data_dir)
    backup.back_up(create_working_store(spark, data_dir, *specs), backup_folder, specs)
    backup.restore(restored_store, backup_folder, specs)
    comparison_dfs = [
        backup.fingerprint(read_table(spark, data_dir, spec))
        .withColumn("is_restored", F.lit(False))
        .union(
            backup.fingerprint(restored_store.table(spec).read()).withColumn(
                "is_restored", F.lit(True)
            )
        )
        .agg(
            F.lit(spec.name).alias("table_name"),
            F.expr("min_by(rows, is_restored) AS original_rows"),
            F.expr("max_by(rows, is_restored) AS restored_rows"),
            F.expr("min((rows, checksum)) = max((rows, checksum)) AS identical"),
        )
        for spec in specs
    ]
    return reduce(DataFrame.unionByName, comparison_dfs)


def price_change_24h_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the history to a table with spread, total volume and 24-hour change, and return the new columns."""
    migrated_table = maintenance.migrate_history(
        create_working_store(spark, data_dir), read_table(spark, data_dir, PRICES)
    )
    return migrated_table.read().select(
        "ts", "item_id", "spread", "total_volume", "price_change_24h"
    )


def _with_compacted_flag(days: DataFrame, history: Table) -> DataFrame:
    return days.withColumn(
        "compacted",
        F.col("day").cast("string").isin(maintenance.get_compacted_days(history)),
    )
