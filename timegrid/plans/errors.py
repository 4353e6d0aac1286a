"""Queries that track and analyze collector errors."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from timegrid.analytics import collectors, errors
from timegrid.jobs.errors import upgrade_error_log
from timegrid.plans.defaults import AS_OF, read_table, create_working_store
from timegrid.schemas import COLLECTION_ERRORS, COLLECTOR_EVENTS, PRICES


def error_tracking_upgrade(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Migrate the error log to the tracking table, categorize errors, resolve old ones and return the table."""
    store = create_working_store(spark, data_dir)
    upgrade_error_log(store, read_table(spark, data_dir, COLLECTION_ERRORS), now)
    tracked_errors = store.table(COLLECTION_ERRORS).read()
    return tracked_errors.select(
        "error_id",
        "collector_name",
        "error_timestamp",
        "error_category",
        "retry_count",
        "resolved_timestamp",
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unresolved errors by collector, category and hour, with their distinct messages."""
    return errors.summarize_unresolved_errors(
        read_table(spark, data_dir, COLLECTION_ERRORS)
    )


def error_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive errors and whether it reached the collector shutdown threshold."""
    return collectors.find_error_streaks(read_table(spark, data_dir, COLLECTOR_EVENTS))


def outage_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outage in the price history with the most frequent error category logged during it."""
    return errors.find_outage_causes(
        read_table(spark, data_dir, PRICES),
        read_table(spark, data_dir, COLLECTION_ERRORS),
    )
