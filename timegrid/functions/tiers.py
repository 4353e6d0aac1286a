"""Completeness, freshness and lag status labels for dashboards and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def completeness_tier(actual: Column, expected: int) -> Column:
    """Return COMPLETE for exactly the expected count, NEAR_COMPLETE from 95%, PARTIAL from 80%, else CRITICAL."""
    return (
        F.when(actual == expected, "COMPLETE")
        .when(actual * 100 >= expected * 95, "NEAR_COMPLETE")
        .when(actual * 100 >= expected * 80, "PARTIAL")
        .otherwise("CRITICAL")
    )


def freshness_tier(lag_minutes: Column) -> Column:
    """Return HEALTHY up to 5 minutes of lag, WARNING up to 15, else CRITICAL, including when there is no data."""
    return (
        F.when(lag_minutes <= 5, "HEALTHY")
        .when(lag_minutes <= 15, "WARNING")
        .otherwise("CRITICAL")
    )


def flow_status(recent_row_count: Column) -> Column:
    """Return a label indicating whether there are any recent rows."""
    return F.when(recent_row_count > 0, "YES - Data flowing").otherwise(
        "NO - No recent data"
    )


def cycle_mode(lag_minutes: Column) -> Column:
    """Return INIT for a first request (null lag), CATCH-UP above 2 minutes of lag, else LIVE."""
    return (
        F.when(lag_minutes > 2, "CATCH-UP")
        .when(lag_minutes.isNotNull(), "LIVE")
        .otherwise("INIT")
    )


def lag_alert(lag_minutes: Column) -> Column:
    """Return 'significant' above 30 minutes of lag, 'catching_up' above 10, else 'none'."""
    return (
        F.when(lag_minutes > 30, "significant")
        .when(lag_minutes > 10, "catching_up")
        .otherwise("none")
    )
