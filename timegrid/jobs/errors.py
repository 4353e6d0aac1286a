"""Maintain the error tracking table: insert collector errors, categorize them and resolve old ones."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.analytics.errors import summarize_unresolved_errors
from timegrid.functions.errors import effective_category, keyword_category
from timegrid.functions.times import DAY, to_timestamp_column
from timegrid.schemas import COLLECTION_ERRORS, TableSpec
from timegrid.sources.responses import FAULT_MESSAGES
from timegrid.sources.tables import conform_to_schema
from timegrid.store import Store

ERROR_SUMMARY = TableSpec(
    "error_summary",
    {
        "collector_name": "string",
        "error_category": "string",
        "error_hour": "timestamp",
        "error_count": "bigint",
        "first_occurrence": "timestamp",
        "last_occurrence": "timestamp",
        "sample_messages": "array<string>",
    },
    key=("collector_name", "error_category", "error_hour"),
)


def is_abandoned(
    now: datetime, max_age: timedelta = DAY, min_retries: int = 3
) -> Column:
    """True if an error is older than ``max_age`` and was retried at least ``min_retries`` times."""
    return (F.col("error_timestamp") < to_timestamp_column(now - max_age)) & (
        F.col("retry_count") >= min_retries
    )


def categorize_and_resolve(errors_df: DataFrame, now: datetime) -> DataFrame:
    """Fill in missing categories and mark abandoned errors as resolved."""
    return errors_df.withColumns(
        {
            "error_category": effective_category(),
            "resolved_timestamp": F.coalesce(
                "resolved_timestamp",
                F.when(is_abandoned(now), to_timestamp_column(now)),
            ),
        }
    )


def upgrade_error_log(store: Store, error_log_df: DataFrame, now: datetime) -> None:
    """Merge an error log into the tracking table, categorize and resolve across the table, and publish the summary.

    The log may use an older schema without the tracking columns. It never overwrites errors already in the table.
    """
    table = store.table(COLLECTION_ERRORS)
    incoming_df = conform_to_schema(error_log_df, COLLECTION_ERRORS.columns)
    table.rewrite(
        lambda stored_df: categorize_and_resolve(
            stored_df.unionByName(incoming_df.join(stored_df, "error_id", "left_anti")),
            now,
        )
    )
    store.table(ERROR_SUMMARY).replace(summarize_unresolved_errors(table.read()))


def resolve_old_errors(store: Store, now: datetime) -> None:
    """Mark abandoned errors as resolved, rewriting only the affected day partitions."""
    table = store.table(COLLECTION_ERRORS)
    if days := table.days_of(
        table.read().filter(F.isnull("resolved_timestamp") & is_abandoned(now))
    ):
        table.rewrite(lambda stored_df: categorize_and_resolve(stored_df, now), days)


def log_document_errors(
    store: Store,
    parsed_df: DataFrame,
    endpoint: str | None = None,
    expected: float = math.inf,
) -> None:
    """Insert one error per parsed document with a fault. ``endpoint`` defaults to each document's own endpoint.

    The error id is derived from the document, so replays do not create duplicates. If the fault count is known, pass
    it as ``expected`` so that a small number of errors spread over many partitions is written using all cores.
    """
    if not expected:
        return
    message_map = F.create_map(
        *(F.lit(text) for entry in FAULT_MESSAGES.items() for text in entry)
    )
    api_endpoint = F.col("endpoint") if endpoint is None else F.lit(endpoint)
    errors_df = parsed_df.filter("fault IS NOT NULL").select(
        F.xxhash64(api_endpoint, "payload_id").alias("error_id"),
        "collector_name",
        F.col("fetched_at").alias("error_timestamp"),
        message_map[F.col("fault")].alias("error_message"),
        api_endpoint.alias("api_endpoint"),
        F.col("http_status").alias("http_status_code"),
    )
    table = store.table(COLLECTION_ERRORS)
    if days := table.days_of(errors_df):
        tracking_defaults = {
            "error_category": keyword_category(),
            "retry_count": F.lit(0),
        }
        table.insert_missing(
            errors_df.distinct().withColumns(tracking_defaults), days, expected
        )
