"""Ingestion reports for parsed collector records under first-write-wins deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.functions.prices import is_storable, has_missing_price, lacks_volume
from timegrid.functions.times import rounded_elapsed
from timegrid.operators.keyed import first_per_key, salted_join, exclude_existing_keys
from timegrid.schemas import PRICE_VALUE_COLUMNS, PRICES

ARRIVAL_ORDER = ("received_at", "record_id")


def compute_batch_metrics(feed: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute per-batch counts of records that would be inserted into ``prices`` or skipped, data quality and lag."""
    deduplicated = first_per_key(
        feed.filter(is_storable()).select(*PRICES.key, *ARRIVAL_ORDER, "batch_id"),
        PRICES.key,
        ARRIVAL_ORDER,
    )
    inserted = exclude_existing_keys(deduplicated, prices, PRICES.key).selectExpr(
        "batch_id", "true AS is_inserted"
    )
    quality_flags = (
        has_missing_price().alias("lacks_price"),
        lacks_volume().alias("lacks_volume"),
    )
    received = feed.select(
        "batch_id", "record_id", "received_at", "ts", *quality_flags
    ).distinct()
    return (
        received.unionByName(inserted, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.min("received_at").alias("received_at"),
            F.count("record_id").alias("items_processed"),
            F.count_if("is_inserted").alias("records_inserted"),
            F.expr("count(record_id) - count_if(is_inserted) AS records_skipped"),
            F.count_if("lacks_price").alias("items_with_null_prices"),
            F.count_if("lacks_volume").alias("items_with_zero_volume"),
            rounded_elapsed(F.max("ts"), F.min("received_at")).alias(
                "timestamp_lag_minutes"
            ),
        )
    )


def find_ignored_corrections(feed: DataFrame, prices: DataFrame) -> DataFrame:
    """Return keys whose feed values conflict with the retained values, along with the latest ignored correction.

    A single aggregation finds each key's retained values and whether any record differs. Only the few conflicting
    keys are then joined back to the feed.
    """
    values_struct = F.struct(*PRICE_VALUE_COLUMNS)
    valid_records = feed.filter(is_storable()).select(
        *PRICES.key, *ARRIVAL_ORDER, *PRICE_VALUE_COLUMNS
    )
    # Stored rows take precedence because their arrival time is null and nulls sort first.
    conflicts = (
        valid_records.unionByName(prices, allowMissingColumns=True)
        .withColumn("values", values_struct)
        .groupBy(*PRICES.key)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, "values")).alias("kept"),
            F.expr("min(values) <> max(values) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            *PRICES.key,
            "kept.values AS kept",
            "nvl2(kept.record_id, 'feed', 'store') AS kept_from",
        )
    )
    return (
        salted_join(
            valid_records.distinct(), conflicts, PRICES.key, spread_by="record_id"
        )
        .withColumn("values", values_struct)
        .filter("values <> kept")
        .groupBy("ts", "item_id", "kept_from", "kept")
        .agg(
            F.count("*").alias("corrections"),
            F.max(F.struct(*ARRIVAL_ORDER, "values")).alias("last"),
        )
        .selectExpr(
            "* EXCEPT (kept, last)",
            "kept.avg_high_price AS kept_high_price",
            "kept.avg_low_price AS kept_low_price",
            "last.record_id AS last_record_id",
            "last.values.avg_high_price AS last_high_price",
            "last.values.avg_low_price AS last_low_price",
        )
    )
