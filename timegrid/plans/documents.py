"""Queries that parse and audit raw API responses from the price source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from timegrid.analytics import coverage, requests
from timegrid.jobs.catalog import count_entries_per_document
from timegrid.jobs.quarantine import validate_documents
from timegrid.plans.defaults import AS_OF, read_table, create_working_store
from timegrid.schemas import (
    CATALOG_PAYLOADS,
    INTERVAL_PAYLOADS,
    ITEM_CATALOG,
    LATEST_PAYLOADS,
    PRICE_VALUE_COLUMNS,
    PRICES,
)
from timegrid.session import work_folder
from timegrid.sources.body_times import normalize_body_timestamps
from timegrid.sources.catalog_documents import (
    parse_catalog_documents,
    explode_catalog_entries,
)
from timegrid.sources.landing import LandingFolder
from timegrid.sources.price_documents import (
    parse_interval_bodies,
    parse_latest_documents,
    explode_interval_records,
    explode_latest_records,
)
from timegrid.sources.responses import deduplicate_successful_responses


def interval_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-minute responses to the landing zone as JSON, read them back and parse them into price records."""
    landing_zone = LandingFolder(spark, work_folder(spark, "landing"))
    landing_zone.land(INTERVAL_PAYLOADS, read_table(spark, data_dir, INTERVAL_PAYLOADS))
    documents = deduplicate_successful_responses(landing_zone.read(INTERVAL_PAYLOADS))
    records = explode_interval_records(parse_interval_bodies(documents))
    return records.select("payload_id", "item_id", "requested_ts", *PRICE_VALUE_COLUMNS)


def latest_payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse latest-price responses into price records, each with its last trade timestamp."""
    documents = deduplicate_successful_responses(
        read_table(spark, data_dir, LATEST_PAYLOADS)
    )
    records = explode_latest_records(parse_latest_documents(documents))
    return records.select(
        "payload_id", "item_id", "ts", "time_source", "avg_high_price", "avg_low_price"
    )


def interval_payload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate five-minute responses, quarantine invalid ones and return each one's outcome and record count."""
    return validate_documents(
        create_working_store(spark, data_dir),
        read_table(spark, data_dir, INTERVAL_PAYLOADS),
    )


def payload_time_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each five-minute response's body timestamp in strict and lenient modes, and format it in UTC."""
    return normalize_body_timestamps(read_table(spark, data_dir, INTERVAL_PAYLOADS))


def item_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item ID and the datasets that contain it, to identify new and uncataloged items."""
    documents = read_table(spark, data_dir, CATALOG_PAYLOADS).filter(
        "http_status = 200"
    )
    entries = explode_catalog_entries(parse_catalog_documents(documents))
    catalog = read_table(spark, data_dir, ITEM_CATALOG)
    prices = read_table(spark, data_dir, PRICES)
    return coverage.get_known_item_ids(entries, catalog, prices)


def catalog_refresh_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, existing and invalid entries in each catalog response."""
    parsed = parse_catalog_documents(
        deduplicate_successful_responses(read_table(spark, data_dir, CATALOG_PAYLOADS))
    )
    return count_entries_per_document(read_table(spark, data_dir, ITEM_CATALOG), parsed)


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag, cycle mode and alert level of each live request."""
    return requests.compute_collection_lag(
        read_table(spark, data_dir, INTERVAL_PAYLOADS)
    )


def interval_retry_outcomes(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Classify each live interval as delivered within the 15-minute retry window, skipped or still waiting."""
    return requests.compute_retry_outcomes(
        read_table(spark, data_dir, INTERVAL_PAYLOADS), now
    )


def api_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts, failures and response times by endpoint and hour."""
    request_logs = (
        read_table(spark, data_dir, spec)
        for spec in (INTERVAL_PAYLOADS, LATEST_PAYLOADS, CATALOG_PAYLOADS)
    )
    return requests.compute_endpoint_health(*request_logs)
