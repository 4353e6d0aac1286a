"""Ratio and dispersion helpers that are safe from overflow and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two integers as a percentage with two decimals, or null if ``denominator`` is 0.

    Ties round away from zero. Uses decimal division because a double cannot represent a tie such as 1.005 exactly.
    """
    decimal_percent = F.try_divide(
        numerator.cast("decimal(19,0)") * 100, denominator.cast("decimal(19,0)")
    )
    return F.round(decimal_percent, 2).cast("double")


def sample_stddev(col_name: str) -> Column:
    """Aggregate the sample standard deviation; identical values give exactly 0 regardless of partitioning."""
    return F.when(F.min(col_name) < F.max(col_name), F.stddev_samp(col_name)).when(
        F.count(col_name) > 1, 0.0
    )
