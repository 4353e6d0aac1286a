"""Point-in-time lookups against the versioned item catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.functions.prices import total_volume
from timegrid.functions.times import utc_day
from timegrid.operators.scans import with_nearest_non_null

_BEFORE_ALL_TIME = -(2**63)
_AFTER_ALL_VERSIONS = 2**31 - 1


def with_item_version(
    df: DataFrame,
    versions: DataFrame,
    time_col: str = "ts",
    fields: Sequence[str] = ("name", "buy_limit"),
) -> DataFrame:
    """Add the version number and ``fields`` of each row's item as of ``time_col``.

    Each row matches the latest version that started at or before its timestamp. The first version also applies to
    all earlier times, since no prior state is known. Rows with a null timestamp or no item versions get nulls. The
    as-of join is implemented as a union and forward fill, so the cost per item is the sum of its rows and versions
    rather than their product.
    """
    version_rows = versions.select(
        "item_id",
        F.when(F.col("version") > 1, F.unix_micros("valid_from"))
        .otherwise(_BEFORE_ALL_TIME)
        .alias("at"),
        F.col("version").alias("turn"),
        F.struct("version", *fields).alias("announced"),
    )
    input_rows = df.select(
        "item_id",
        F.coalesce(F.unix_micros(time_col), F.lit(_BEFORE_ALL_TIME)).alias("at"),
        F.when(F.isnull(time_col), 0).otherwise(_AFTER_ALL_VERSIONS).alias("turn"),
        F.struct("*").alias("row"),
    )
    combined = input_rows.unionByName(version_rows, allowMissingColumns=True)
    forward_filled = with_nearest_non_null(
        combined, "current", F.col("announced"), ["item_id"], ["at", "turn"]
    )
    return forward_filled.filter("row IS NOT NULL").select("row.*", "current.*")


def compare_daily_volume_to_limit(prices: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each catalog item's volume per UTC day, with its name and buy limit as of that day's last trade.

    ``limits_traded`` is the volume divided by the buy limit, or null unless the limit is positive.
    """
    daily_volumes = prices.groupBy("item_id", utc_day("ts").alias("day")).agg(
        F.max("ts").alias("last_trade"), F.sum(total_volume()).alias("volume")
    )
    return (
        with_item_version(daily_volumes, versions, "last_trade")
        .filter("version IS NOT NULL")
        .selectExpr(
            "* EXCEPT (last_trade)",
            "if(buy_limit > 0, volume / buy_limit, NULL) AS limits_traded",
        )
    )
