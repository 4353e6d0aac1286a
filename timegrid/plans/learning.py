"""Queries that train and apply models on the price history and the error log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from timegrid.functions.times import DAY, HOUR, floor_datetime
from timegrid.models.comovement import find_comoving_groups
from timegrid.models.error_categories import learn_categories
from timegrid.models.gap_suspicion import score_gaps
from timegrid.models.price_index import price_index
from timegrid.models.trading_hours import CLUSTER_PROFILES, cluster_items
from timegrid.models.volume_forecast import forecast_volumes
from timegrid.plans.defaults import (
    AS_OF,
    get_earliest_timestamp,
    read_table,
    build_reporting_grid,
    create_working_store,
)
from timegrid.schemas import COLLECTION_ERRORS, DATA_GAPS, PRICES

# Trailing holdout periods, excluded from training and used for evaluation.
FORECAST_HOLDOUT = 2 * DAY
LABEL_HOLDOUT = 3 * DAY


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly market price index that controls for the mix of items traded in each hour."""
    return price_index(read_table(spark, data_dir, PRICES))


def comoving_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components, linking pairs whose hourly returns are strongly correlated."""
    return find_comoving_groups(read_table(spark, data_dir, PRICES))


def trading_hour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign items to up to four clusters by intraday trading profile and persist each cluster's mean profile."""
    clustering = cluster_items(read_table(spark, data_dir, PRICES))
    create_working_store(spark, data_dir).table(CLUSTER_PROFILES).replace(
        clustering.profiles
    )
    return clustering.items


def volume_forecast(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return each item's actual hourly volume and one-hour-ahead forecast for the last two days."""
    start = floor_datetime(now - FORECAST_HOLDOUT, HOUR)
    return forecast_volumes(
        read_table(spark, data_dir, PRICES), start, FORECAST_HOLDOUT
    ).volumes


def error_category_model(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Predict each error's category from its message, using a classifier trained on manually labeled errors."""
    result = learn_categories(
        read_table(spark, data_dir, COLLECTION_ERRORS), now - LABEL_HOLDOUT
    )
    return result.errors.select("error_id", "split", "predicted_category")


def suspicious_gap_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Rank item gaps since ``start`` (default: first day of data) by how unlikely they are to be due to inactivity."""
    start = start or floor_datetime(
        min(get_earliest_timestamp(spark, data_dir) or now, now), DAY
    )
    prices = read_table(spark, data_dir, PRICES)
    registered_gaps = read_table(spark, data_dir, DATA_GAPS)
    return score_gaps(prices, registered_gaps, build_reporting_grid(now, start))
