"""Catalog version history (SCD Type 2), for point-in-time lookups of item names and limits for historical prices.

A late-arriving response can start a version between two identical responses, which the versions table alone cannot
account for. Every response's entries are therefore kept in a mentions log partitioned by fetch date, and versions are
recomputed from the earliest day a batch affects. An on-time batch reads only one partition of that log.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.functions.times import to_timestamp_column
from timegrid.operators.keyed import first_per_key, last_per_key
from timegrid.operators.scans import collapse_runs
from timegrid.schemas import (
    CATALOG_MENTIONS,
    CATALOG_VERSIONS,
    ITEM_ATTRIBUTES,
    ITEM_CATALOG,
)
from timegrid.sources.catalog_documents import DOCUMENT_ORDER, explode_catalog_entries
from timegrid.sources.tables import conform_to_schema
from timegrid.store import Store


def extract_item_mentions(parsed_df: DataFrame) -> DataFrame:
    """Return one row per item and response, ignoring unnamed entries and deduplicating redelivered responses."""
    entry = F.struct(*ITEM_ATTRIBUTES)
    return (
        explode_catalog_entries(parsed_df)
        .filter("name IS NOT NULL")
        .groupBy("item_id", *DOCUMENT_ORDER)
        .agg(
            F.max_by(entry, "position").alias("last_entry"),
            F.min_by(entry, "position").alias("first_entry"),
        )
        .withColumn("first_entry", F.nullif("first_entry", "last_entry"))
    )


def rebuild_versions(
    versions_df: DataFrame,
    catalog_df: DataFrame,
    mentions_df: DataFrame,
    since: datetime,
) -> DataFrame:
    """Keep the versions that started before ``since`` and recompute the rest from the mentions since then.

    An unversioned item in ``catalog_df`` gets its current row as version 1, ordered before all responses regardless of
    timestamp. A response starts a new version if it changes any attribute, even back to an earlier value. If a
    response lists an item more than once, its first entry is used when it introduces the item, and its last otherwise.
    """
    unversioned_df = catalog_df.join(
        versions_df.filter("version = 1"), "item_id", "left_anti"
    )
    initial_df = conform_to_schema(
        unversioned_df.selectExpr("*", "1 AS version", "updated_at AS valid_from"),
        CATALOG_VERSIONS.columns,
    )
    retained_df = versions_df.filter(
        F.isnull("payload_id") | (F.col("valid_from") < to_timestamp_column(since))
    ).unionByName(initial_df)
    latest_df = last_per_key(retained_df, ["item_id"], ["version"])

    # For each item, only the latest retained version has a version number, and it sorts first.
    version_cols = ("item_id", "version", "valid_from", "payload_id")
    states_df = (
        latest_df.select(*version_cols, F.struct(*ITEM_ATTRIBUTES).alias("entry"))
        .unionByName(
            _resolve_effective_entries(mentions_df, retained_df),
            allowMissingColumns=True,
        )
        .withColumn("is_mention", F.isnull("version"))
    )
    runs_df = collapse_runs(
        states_df,
        ["item_id"],
        ["is_mention", "valid_from", "payload_id"],
        "entry",
        "version",
    )
    rebuilt_df = runs_df.selectExpr(
        *version_cols, "next_run.valid_from AS valid_to", "entry.*"
    )
    return retained_df.join(
        latest_df, list(CATALOG_VERSIONS.key), "left_anti"
    ).unionByName(rebuilt_df)


def record_versions(store: Store, parsed_df: DataFrame) -> None:
    """Merge parsed catalog responses into the versions table. Idempotent and independent of arrival order.

    Must run before the catalog refresh, which overwrites the rows used as initial versions.
    """
    mentions_table = store.table(CATALOG_MENTIONS)
    mentions_df = extract_item_mentions(parsed_df)
    affected_days = mentions_table.days_of(parsed_df.filter("size(entries) > 0"))
    if affected_days:
        mentions_table.insert_missing(mentions_df, affected_days)
    # With no new mentions, reprocess the last partition: this is idempotent and still picks up new catalog rows.
    first_day = min(
        affected_days or mentions_table.days()[-1:] or [datetime.max.date().isoformat()]
    )
    recent_df = mentions_table.read(
        {day for day in mentions_table.days() if day >= first_day}
    )
    catalog_df = store.table(ITEM_CATALOG).read()
    since = datetime.fromisoformat(first_day).replace(tzinfo=UTC)
    store.table(CATALOG_VERSIONS).rewrite(
        lambda versions_df: rebuild_versions(versions_df, catalog_df, recent_df, since)
    )


def _resolve_effective_entries(
    mentions_df: DataFrame, retained_df: DataFrame
) -> DataFrame:
    """Select each mention's effective ``entry``. Only the few with two entries need the first-occurrence join."""
    first_mentions_df = (
        first_per_key(
            mentions_df.select("item_id", *DOCUMENT_ORDER), ["item_id"], DOCUMENT_ORDER
        )
        .join(
            retained_df.filter("version = 1").selectExpr("item_id", "true AS is_known"),
            "item_id",
            "left",
        )
        .selectExpr("item_id", "payload_id", "is_known IS NULL AS introduces")
    )
    conflicting_df = mentions_df.filter("first_entry IS NOT NULL").join(
        first_mentions_df, ["item_id", "payload_id"], "left"
    )
    return conflicting_df.unionByName(
        mentions_df.filter("first_entry IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "item_id",
        "fetched_at AS valid_from",
        "payload_id",
        "if(introduces, first_entry, last_entry) AS entry",
    )
