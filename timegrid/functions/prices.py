"""Derived columns and predicates for price records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from timegrid.functions.numbers import percent


def spread() -> Column:
    """Return the high price minus the low price, or null if either is null."""
    return F.expr("avg_high_price - avg_low_price")


def spread_percent(spreads: Column | str, high_prices: Column | str) -> Column:
    """Aggregate the mean spread as a percentage of the mean high price, from raw rows or pre-aggregated sums.

    Divides exact sums rather than rounded means so that equal percentages compare as equal.
    """
    return percent(F.sum(spreads), F.sum(high_prices)).alias("spread_percent")


def total_volume() -> Column:
    """Return the units traded on both sides, treating a null volume as 0."""
    return F.expr("coalesce(high_price_volume, 0) + coalesce(low_price_volume, 0)")


def has_price() -> Column:
    """True if at least one price is non-null. 0 is a valid price."""
    return F.expr("avg_high_price IS NOT NULL OR avg_low_price IS NOT NULL")


def has_missing_price() -> Column:
    """True if at least one price is null."""
    return F.expr("avg_high_price IS NULL OR avg_low_price IS NULL")


def lacks_volume() -> Column:
    """True if both volumes are 0 or null."""
    return F.expr(
        "coalesce(high_price_volume, 0) = 0 AND coalesce(low_price_volume, 0) = 0"
    )


def has_key() -> Column:
    """True if both key columns, ``ts`` and ``item_id``, are non-null."""
    return F.expr("ts IS NOT NULL AND item_id IS NOT NULL")


def is_storable() -> Column:
    """True if the record is valid for the price history: it has a complete key and at least one price."""
    return has_key() & has_price()
