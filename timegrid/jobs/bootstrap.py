"""Store initialization. Rerunning it on an initialized store only updates the marker row."""

from __future__ import annotations

import json
import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from timegrid.functions.times import ensure_utc
from timegrid.jobs.state import (
    BACKFILL_COLLECTOR,
    METADATA_COLLECTOR,
    REALTIME_COLLECTOR,
    upsert_state,
)
from timegrid.schemas import COLLECTOR_STATE, STORE_TABLES
from timegrid.sources.tables import create_literal_df
from timegrid.store import Store

log = logging.getLogger(__name__)

# Name of the state row that records when the store was initialized.
INIT_MARKER = "database_init"

# Collectors seeded into every new store, with their metadata.
DEFAULT_COLLECTORS = {
    REALTIME_COLLECTOR: {"type": "realtime", "mode": "normal"},
    BACKFILL_COLLECTOR: {"type": "backfill", "direction": "backward"},
    METADATA_COLLECTOR: {"type": "metadata", "update_interval_hours": 24},
}

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00"}


def initialize_store(store: Store, now: datetime) -> None:
    """Create any missing tables as empty tables and seed the collector state."""
    check_time_zone(store.spark)
    for spec in STORE_TABLES:
        store.table(spec).create()
    store.table(COLLECTOR_STATE).rewrite(lambda state_df: seed_state(state_df, now))


def check_time_zone(spark: SparkSession) -> bool:
    """Return whether the session time zone is UTC, and log a warning if it is not."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in _UTC_NAMES:
        log.warning(
            "The session's time zone is %s. Jobs still work in UTC, but ad hoc SQL and output will not.",
            zone,
        )
    return zone in _UTC_NAMES


def seed_state(state_df: DataFrame, now: datetime) -> DataFrame:
    """Insert any missing default collectors and upsert the initialization marker."""
    init_metadata = {
        "init_version": "1.0",
        "init_timestamp": ensure_utc(now).isoformat(),
        "timezone": "UTC",
        "init_completed": True,
    }
    seed_rows = [
        {
            "collector_name": name,
            "last_processed_timestamp": now if name == INIT_MARKER else None,
            "metadata": json.dumps(metadata, separators=(",", ":")),
            "updated_at": now,
        }
        for name, metadata in {**DEFAULT_COLLECTORS, INIT_MARKER: init_metadata}.items()
    ]
    keep_existing = f"is_known AND collector_name <> '{INIT_MARKER}'"
    assignments = {
        "last_processed_timestamp": "if(is_known, last_processed_timestamp, change.last_processed_timestamp)",
        "metadata": f"if({keep_existing}, metadata, change.metadata)",
        "updated_at": f"if({keep_existing}, updated_at, change.updated_at)",
    }
    return upsert_state(
        state_df,
        create_literal_df(state_df.sparkSession, COLLECTOR_STATE.columns, seed_rows),
        assignments,
    )
