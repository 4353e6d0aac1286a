"""Fault classification and response helpers shared by all endpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.staging import staged

# Error log message for each fault code, in the order the faults are checked.
FAULT_MESSAGES = {
    "no_response": "Connection failed: the source did not answer",
    "rate_limited": "Rate limit reached at the source",
    "server_error": "HTTP server error from the source",
    "http_error": "Unexpected HTTP status from the source",
    "invalid_json": "Response body is not valid JSON",
    "no_data": "JSON response holds no data",
    "bad_entry": "JSON response holds a malformed entry",
    "bad_time": "JSON response has an unreadable time",
    "nameless_entries": "JSON response holds entries without a name, which were left out",
}


def classify_http_status() -> Column:
    """Return the fault code for ``http_status``, or null for HTTP 200."""
    return F.expr("""CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status = 429 THEN 'rate_limited'
                WHEN http_status >= 500 THEN 'server_error'
                WHEN http_status <> 200 THEN 'http_error' END""")


def successful_response_body() -> Column:
    """Return the body for HTTP 200 and null otherwise, to avoid parsing failed responses."""
    return F.expr("CASE WHEN http_status = 200 THEN body END")


def deduplicate_successful_responses(documents_df: DataFrame) -> DataFrame:
    """Return successful responses deduplicated by ``payload_id``. Only rows with duplicate ids are compared.

    The duplicate ids are materialized first, so that Spark has size statistics and can broadcast them if they are few.
    """
    successful_df = documents_df.filter("http_status = 200")
    duplicate_ids_df = staged(
        successful_df.groupBy("payload_id").count().filter("count > 1").drop("count"),
        "repeated-ids",
    )
    deduplicated_df = successful_df.join(
        duplicate_ids_df, "payload_id", "left_semi"
    ).dropDuplicates(["payload_id"])
    return successful_df.join(duplicate_ids_df, "payload_id", "left_anti").unionByName(
        deduplicated_df
    )


def with_optimizer_barrier(column: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so that it is evaluated once per row.

    The optimizer inlines a projected expression into every filter that references it, but never inlines a generator.
    """
    return F.explode(F.array(column))
