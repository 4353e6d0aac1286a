"""Metrics for requests to the price source: outcomes, lag, retries and response times."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.functions.tiers import cycle_mode, lag_alert
from timegrid.functions.times import HOUR, MINUTE, elapsed, time_bucket
from timegrid.sources.price_documents import (
    INTERVAL_ENDPOINT,
    LATEST_ENDPOINT,
    parse_interval_bodies,
    priced_entry_count,
)

# How long a live collector retries an interval before skipping it.
RETRY_TIMEOUT = 15 * MINUTE


def with_document_outcome(parsed_responses: DataFrame) -> DataFrame:
    """Add entry and record counts and an ``outcome`` (the fault, 'empty' or 'ok') to parsed five-minute responses."""
    return parsed_responses.withColumns(
        {
            "entries": F.expr("if(fault IS NULL, bigint(size(data)), NULL)"),
            "records": priced_entry_count(),
        }
    ).withColumn("outcome", F.expr("coalesce(fault, if(records > 0, 'ok', 'empty'))"))


def compute_collection_lag(interval_documents: DataFrame) -> DataFrame:
    """Compute each live request's lag behind its interval, with the resulting cycle mode and alert level."""
    lag = F.col("lag")
    return (
        interval_documents.filter("mode = 'live'")
        .select(
            "payload_id",
            "collector_name",
            elapsed("requested_ts", "fetched_at").alias("lag"),
        )
        .distinct()
        .select(
            "payload_id",
            "collector_name",
            F.expr("coalesce(lag, 0) AS lag_minutes"),
            cycle_mode(lag).alias("cycle_mode"),
            lag_alert(lag).alias("alert"),
        )
    )


def compute_retry_outcomes(
    interval_documents: DataFrame, now: datetime, patience: timedelta = RETRY_TIMEOUT
) -> DataFrame:
    """Compute the retry outcome per collector and live interval.

    The outcome is 'delivered' if data arrived within the ``patience`` timeout of the first attempt, 'skipped' if the
    timeout expired first, and 'waiting' otherwise.
    """
    attempts = parse_interval_bodies(
        interval_documents.filter("mode = 'live' AND requested_ts IS NOT NULL")
    )
    outcome = (
        F.when(elapsed("first_attempt_at", "first_data_at", patience) <= 1, "delivered")
        .when(elapsed("first_attempt_at", now, patience) >= 1, "skipped")
        .otherwise("waiting")
    )
    return (
        attempts.groupBy("collector_name", "requested_ts")
        .agg(
            F.count_distinct("payload_id").alias("attempts"),
            F.min("fetched_at").alias("first_attempt_at"),
            F.min(F.when(priced_entry_count() > 0, F.col("fetched_at"))).alias(
                "first_data_at"
            ),
        )
        .withColumn("outcome", outcome)
    )


def compute_endpoint_health(
    interval_documents: DataFrame,
    latest_documents: DataFrame,
    catalog_documents: DataFrame,
    bucket: timedelta = HOUR,
) -> DataFrame:
    """Aggregate requests, failures and response times per endpoint and hour, without reading response bodies."""
    request_logs = (
        interval_documents.withColumn("endpoint", F.lit(INTERVAL_ENDPOINT)),
        latest_documents.withColumn("endpoint", F.lit(LATEST_ENDPOINT)),
        catalog_documents,
    )
    # Each log assigns its own payload ids, so deduplicate within each log only.
    tagged_logs = [
        log.select(
            F.lit(log_index).alias("log"),
            "payload_id",
            "endpoint",
            "fetched_at",
            "http_status",
            "response_ms",
        )
        for log_index, log in enumerate(request_logs)
    ]
    return (
        reduce(DataFrame.unionByName, tagged_logs)
        .distinct()
        .groupBy("endpoint", time_bucket("fetched_at", bucket).alias("hour"))
        .agg(
            F.count("*").alias("requests"),
            F.expr("count_if(http_status = 200) AS succeeded"),
            F.expr("count_if(http_status = 429) AS rate_limited"),
            F.expr("count_if(http_status >= 500) AS server_errors"),
            F.expr("count_if(http_status IS NULL) AS no_response"),
            F.avg("response_ms").alias("avg_response_ms"),
            F.max("response_ms").alias("max_response_ms"),
        )
    )
