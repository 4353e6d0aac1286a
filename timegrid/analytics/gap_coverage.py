"""Match registered gaps with price rows.

A gap's slots are the five-minute grid times in ``[gap_start, gap_end)``. A row covers a slot if its timestamp matches
exactly and it belongs to the gap's item. A gap with a null item is market-wide, and any item can cover it.

Gaps may be long, duplicated and overlapping, so they are never exploded into slots or joined to rows individually.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timegrid.functions.times import EPOCH, SLOT, offset_in_step, step_number
from timegrid.operators.grid import first_step_at_or_after


def with_missing_counts(
    gaps: DataFrame, stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Add each gap's ``expected_intervals`` and its missing slot counts before and after adding ``incoming``.

    The counts are returned in ``missing_before`` and ``missing_after``. Covered slots are packed into 64-bit bitmap
    words before the shuffle. A cumulative bit count over each item's words gives the number of covered slots up to
    each gap boundary, and the difference between the two boundaries is the gap's coverage.
    """

    def to_slot_bitmasks(df: DataFrame, mask_col: str) -> DataFrame:
        return _filter_on_grid(df).selectExpr(
            "explode(array(item_id, NULL)) AS scope",
            "slot >> 6 AS word",
            f"1L << (slot & 63) AS {mask_col}",
        )

    def count_missing(bitmap_col: str) -> Column:
        covered_before_slot = (
            f"{bitmap_col}_total - bit_count({bitmap_col} >>> (slot & 63))"
        )
        return F.expr(
            f"sum(sign * (slot - ({covered_before_slot}))) AS missing_{bitmap_col}"
        )

    boundaries = _with_slot_range(gaps).selectExpr(
        "gap_id", "item_id", "stack(2, first_slot, -1, end_slot, 1) AS (slot, sign)"
    )
    cumulative_window = (
        Window.partitionBy("scope")
        .orderBy("word")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bitmaps = (
        to_slot_bitmasks(stored, "stored")
        .unionByName(to_slot_bitmasks(incoming, "delivered"), allowMissingColumns=True)
        .unionByName(
            boundaries.selectExpr("item_id AS scope", "slot >> 6 AS word"),
            allowMissingColumns=True,
        )
        .fillna(0, ["stored", "delivered"])
        .groupBy("scope", "word")
        .agg(
            F.expr("bit_or(stored) AS before"),
            F.expr("bit_or(stored | delivered) AS after"),
        )
        .withColumns(
            {
                f"{name}_total": F.sum(F.bit_count(name)).over(cumulative_window)
                for name in ("before", "after")
            }
        )
    )
    counts = (
        boundaries.join(bitmaps, F.expr("item_id <=> scope AND slot >> 6 = word"))
        .groupBy("gap_id")
        .agg(
            F.expr("sum(sign * slot) AS expected_intervals"),
            count_missing("before"),
            count_missing("after"),
        )
    )
    return gaps.join(counts, "gap_id")


def filter_rows_in_gaps(
    df: DataFrame, gaps: DataFrame, min_ts: datetime, max_ts: datetime
) -> DataFrame:
    """Return the rows that cover a slot in their item's gaps, followed by those that cover a market-wide gap slot.

    Gaps are clipped to the rows' time range, ``min_ts`` to ``max_ts``, and merged into non-overlapping ranges. Rows
    are then equi-joined to those ranges on blocks of 64 slots.
    """
    item_window = Window.partitionBy("item_id").orderBy("first_slot")
    first_slot = F.greatest("first_slot", step_number(min_ts, SLOT))
    end_slot = F.least("end_slot", step_number(max_ts, SLOT) + 1)
    gap_ranges = (
        _with_slot_range(gaps)
        .withColumns({"first_slot": first_slot, "end_slot": end_slot})
        .groupBy("item_id", "first_slot")
        .agg(F.max("end_slot").alias("end_slot"))
        # Extend each range to the running maximum end, capped at the next gap's start to avoid overlaps.
        .withColumn(
            "end_slot",
            F.least(
                F.max("end_slot").over(item_window),
                F.lead("first_slot").over(item_window),
            ),
        )
        .filter("first_slot < end_slot")
        .withColumnRenamed("item_id", "gap_item")
        .withColumn(
            "block", F.expr("explode(sequence(first_slot >> 6, (end_slot - 1) >> 6))")
        )
    )
    is_in_range = F.expr("block = slot >> 6 AND slot >= first_slot AND slot < end_slot")
    candidates = _filter_on_grid(df)
    item_matches = candidates.join(
        gap_ranges, is_in_range & F.expr("gap_item = item_id"), "left_semi"
    )
    # Safe to broadcast: there is at most one market-wide range per slot, regardless of the number of gaps.
    market_matches = candidates.join(
        F.broadcast(gap_ranges.filter("gap_item IS NULL")), is_in_range, "left_semi"
    )
    return item_matches.unionByName(market_matches).drop("slot")


def _filter_on_grid(df: DataFrame) -> DataFrame:
    return df.filter(offset_in_step("ts", SLOT) == 0).withColumn(
        "slot", step_number("ts", SLOT)
    )


def _with_slot_range(gaps: DataFrame) -> DataFrame:
    first_slot, end_slot = (
        first_step_at_or_after(boundary, SLOT, EPOCH)
        for boundary in ("gap_start", "gap_end")
    )
    return gaps.withColumns(
        {"first_slot": first_slot, "end_slot": F.greatest(first_slot, end_slot)}
    )
