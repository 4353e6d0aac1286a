"""Shared defaults and helpers for the predefined queries: reference time, table readers and working stores."""

from __future__ import annotations

import logging
import uuid
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from timegrid.functions.times import DAY, SLOT, floor_datetime
from timegrid.jobs.history import get_time_range
from timegrid.operators.grid import Grid
from timegrid.schemas import PRICES, TableSpec
from timegrid.session import run_concurrently, get_shared_dir
from timegrid.sources.tables import DataFolder, conform_to_schema
from timegrid.store import Store

log = logging.getLogger(__name__)

# Spark config key for the parent directory of working stores. Set it to retain their side outputs.
WORK_DIR_CONF_KEY = "spark.timegrid.workFolder"
# Default value of "now" for queries.
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
# Lookback period in which full-history reports expect data.
REPORTING_PERIOD = timedelta(days=12)


def build_reporting_grid(
    now: datetime, start: datetime | None = None, step: timedelta = SLOT
) -> Grid:
    """Return the time grid from ``start`` to ``now``, by default from midnight on the reporting period's first day."""
    return Grid(start or floor_datetime(now - REPORTING_PERIOD, DAY), now, step)


def read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, since: datetime | None = None
) -> DataFrame:
    """Read a table from ``data_dir``, which is either a store or a directory of Parquet tables.

    Pass ``since`` if earlier rows are not needed, so that a store can prune the earlier daily partitions.
    """
    table = Store(spark, data_dir).find(spec.name)
    if table is None:
        return DataFolder(spark, data_dir).read(spec)
    return conform_to_schema(
        table.read_range(since) if since else table.read(), spec.columns
    )


def read_boundary_partitions(
    spark: SparkSession, data_dir: str, min_latest_rows: int = 1
) -> DataFrame:
    """Read a subset of the price history that includes its earliest row and its latest ``min_latest_rows`` rows.

    For a store, this reads only the first daily partition and as many trailing partitions as needed.
    """
    history_table = Store(spark, data_dir).find(PRICES.name)
    if history_table is None:
        return DataFolder(spark, data_dir).read(PRICES)
    days, num_trailing_days = history_table.days(), 1
    while (
        min_latest_rows > num_trailing_days < len(days)
        and history_table.read(days[-num_trailing_days:]).count() < min_latest_rows
    ):
        num_trailing_days += 1
    return history_table.read({*days[:1], *days[-num_trailing_days:]})


def get_earliest_timestamp(spark: SparkSession, data_dir: str) -> datetime | None:
    """Return the earliest timestamp in the price history, or None if it is empty."""
    return get_time_range(read_boundary_partitions(spark, data_dir))[0]


def create_working_store(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Store:
    """Create a store with the tables in ``specs`` seeded from ``data_dir``, and log its location."""
    parent_dir = spark.conf.get(WORK_DIR_CONF_KEY, None) or get_shared_dir(spark)
    store = Store(spark, f"{parent_dir}/timegrid-store-{uuid.uuid4().hex}")
    log.info("The tables that this query writes are in the store %s.", store.root)

    def copy_table(spec: TableSpec) -> None:
        if source_table := Store(spark, data_dir).find(spec.name):
            store.table(spec).replace(source_table.read())
        else:
            store.table(spec).create(DataFolder(spark, data_dir).path_of(spec))

    run_concurrently(spark, *(partial(copy_table, spec) for spec in specs))
    return store
