"""Per-item time series calculations with a lookback: price changes, forward fill and spike detection.

No window partition holds an item's full raw history. Rows are first aggregated to grid slots, or partitioned into time
blocks. Each block needs two kinds of earlier data, both unioned with its rows and sorted among them: an opening row
that summarizes the earlier blocks, and copies of the rows from 24 hours earlier, shifted forward by one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from timegrid.functions.prices import spread, total_volume
from timegrid.functions.times import DAY, HOUR, micros
from timegrid.operators.grid import Grid

_DAY_MICROS = micros(DAY)


def with_derived_columns(prices: DataFrame) -> DataFrame:
    """Add ``spread``, ``total_volume`` and ``price_change_24h`` to every row.

    The change is measured against the item's latest high price that is at least 24 hours old, with no maximum age.
    """
    block_rows = _with_hour_block(prices)
    shifted_rows = block_rows.filter("avg_high_price IS NOT NULL").selectExpr(
        "item_id",
        f"block + {_DAY_MICROS} AS block",
        f"at + {_DAY_MICROS} AS at",
        "avg_high_price AS earlier_price",
    )
    last_close = F.last("close", ignorenulls=True).over(
        _older_blocks_window(_DAY_MICROS)
    )
    opening_rows = (
        block_rows.groupBy("item_id", "block")
        .agg(_last_non_null("avg_high_price").alias("close"))
        .select("item_id", "block", last_close.alias("earlier_price"))
    )
    price_change = F.col("avg_high_price") - F.last(
        "earlier_price", ignorenulls=True
    ).over(_preceding_rows_window())
    return (
        block_rows.unionByName(shifted_rows, allowMissingColumns=True)
        .unionByName(opening_rows, allowMissingColumns=True)
        .withColumns(
            {
                "spread": spread(),
                "total_volume": total_volume(),
                "price_change_24h": price_change,
            }
        )
        .filter("ts IS NOT NULL")
        .drop("block", "at", "earlier_price")
    )


def detect_spikes(
    prices: DataFrame, min_rows: int = 10, threshold: float = 4.0
) -> DataFrame:
    """Return high prices more than ``threshold`` standard deviations from the item's trailing 24-hour mean.

    A sliding window would recompute the aggregates for every row. Instead, each price is added to running sums once
    and subtracted a day later. The sums are exact integers, which avoids floating-point drift and catastrophic
    cancellation even for very large prices.
    """
    block_rows = _with_hour_block(prices).filter("avg_high_price IS NOT NULL")
    # Maps each running sum to the SQL expression for one price's contribution.
    terms = {
        "n": "1L",
        "total": "avg_high_price",
        "squares": "CAST(avg_high_price AS decimal(19,0)) * avg_high_price",
    }
    opening_rows = (
        block_rows.groupBy("item_id", "block")
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()))
        .select(
            "item_id",
            "block",
            F.struct(*(_trailing_day_sum(name) for name in terms)).alias("opening"),
        )
    )
    added_rows = block_rows.select("item_id", "block", "at", "ts", "avg_high_price")
    expired_rows = block_rows.selectExpr(
        "item_id",
        f"block + {_DAY_MICROS} AS block",
        f"at + {_DAY_MICROS} AS at",
        "avg_high_price",
    )
    deltas = {
        name: f"nvl2(ts, {term}, nvl2(at, -({term}), opening.{name}))"
        for name, term in terms.items()
    }
    # Centre the sum of squares on the integer part of the mean, so it is 0 only if all prices are equal.
    centred_squares = "squares - CAST(total div n AS decimal(19,0)) * (CAST(total AS decimal(19,0)) + total % n)"
    return (
        added_rows.unionByName(expired_rows, allowMissingColumns=True)
        .unionByName(opening_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(F.expr(delta)).over(_preceding_rows_window())
                for name, delta in deltas.items()
            }
        )
        .filter(F.isnotnull("ts") & (F.col("n") >= max(min_rows, 2)))
        .selectExpr(
            "item_id",
            "ts",
            "avg_high_price",
            "n AS baseline_rows",
            "total / n AS baseline_mean",
            f"sqrt((double({centred_squares}) - pow(total % n, 2) / n) / (n - 1)) AS baseline_stddev",
            "try_divide(avg_high_price - total div n - total % n / n, baseline_stddev) AS score",
        )
        .filter(F.abs("score") > threshold)
    )


def fill_forward(prices: DataFrame, grid: Grid) -> DataFrame:
    """Forward-fill high and low prices to one row per item and grid slot, starting from the item's first row."""
    slot_window = Window.partitionBy("item_id").orderBy("slot")
    cumulative_window = slot_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        prices.withColumn("slot", F.greatest(grid.first_slot_from("ts"), F.lit(0)))
        .filter(F.col("slot") < grid.size)
        .groupBy("item_id", "slot")
        .agg(
            _last_non_null("avg_high_price").alias("high_price"),
            _last_non_null("avg_low_price").alias("low_price"),
            F.max("ts").alias("last_ts"),
        )
        .withColumns(
            {
                "high_price": F.last("high_price", ignorenulls=True).over(
                    cumulative_window
                ),
                "low_price": F.last("low_price", ignorenulls=True).over(
                    cumulative_window
                ),
                "next_slot": F.lead("slot", default=grid.size).over(slot_window),
            }
        )
        .withColumn("filled_slot", F.expr("explode(sequence(slot, next_slot - 1))"))
        .withColumn("slot_ts", grid.time_of("filled_slot"))
        .selectExpr(
            "item_id",
            "slot_ts",
            "high_price",
            "low_price",
            "last_ts = slot_ts AS observed",
        )
    )


def _with_hour_block(prices: DataFrame) -> DataFrame:
    """Add ``at``, the row's timestamp, and ``block``, the start of its hour, both in epoch microseconds."""
    return prices.selectExpr(
        "*", "unix_micros(ts) AS at", f"at - pmod(at, {micros(HOUR)}) AS block"
    )


def _preceding_rows_window() -> WindowSpec:
    """Return a window over the preceding rows of the same item and block.

    Nulls sort first, so the opening row (null ``at``) comes first and a shifted row (null ``ts``) precedes an original
    row with the same ``at``.
    """
    return (
        Window.partitionBy("item_id", "block")
        .orderBy("at", "ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _older_blocks_window(age_micros: int) -> WindowSpec:
    return (
        Window.partitionBy("item_id")
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -age_micros - 1)
    )


def _trailing_day_sum(col_name: str) -> Column:
    preceding_sum, expired_sum = (
        F.coalesce(F.sum(col_name).over(_older_blocks_window(age)), F.lit(0))
        for age in (0, _DAY_MICROS)
    )
    return (preceding_sum - expired_sum).alias(col_name)


def _last_non_null(price_col: str) -> Column:
    """Return an aggregate expression for the latest non-null price by ``ts``."""
    return F.expr(f"max_by({price_col}, nvl2({price_col}, ts, NULL))")
