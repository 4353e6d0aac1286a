"""Detect per-item and market-wide gaps in the price history and compare them with the gap register.

Gaps are derived from the distances between existing rows, which avoids a cross join of items and grid times.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timegrid.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SLOT,
    MICROSECOND,
    WEEK,
    elapsed,
    is_recent,
    rounded_elapsed,
    floor_datetime,
    step_number,
)
from timegrid.operators.grid import Grid

# Slots per bitmap word. Two bits are left unused so that adding 1 to a word cannot overflow.
_SLOTS_PER_WORD = 62


def find_missing_runs(prices: DataFrame, grid: Grid) -> DataFrame:
    """Find each item's runs of consecutive missing slots, as slot number ranges ``[first_slot, end_slot)``.

    An item is included if it has any row within the grid's span, but only grid-aligned rows fill a slot. Filled slots
    are packed into bitmap words before the shuffle. Only the islands of consecutive filled slots are then sorted, and
    the missing runs are the gaps between them.
    """
    bitmaps = (
        prices.filter(grid.spans("ts"))
        .select(
            "item_id",
            grid.slot_of("ts").alias("slot"),
            grid.is_aligned("ts").alias("fills"),
        )
        .groupBy("item_id", F.expr(f"slot - slot % {_SLOTS_PER_WORD} AS word_start"))
        .agg(F.expr(f"bit_or(bigint(fills) << (slot % {_SLOTS_PER_WORD})) AS filled"))
    )
    is_island_start = "getbit(filled & ~(filled << 1), bit) = 1"
    # Adding 1 flips the trailing one bits plus the next bit, so the XOR has (island length + 1) bits set.
    island_length = "bit_count((filled >> bit) ^ ((filled >> bit) + 1)) - 1"
    # Bit -1 is a sentinel island ending just before the grid, so that an item's first run also follows an island.
    islands = (
        bitmaps.repartition("item_id")
        .withColumn("bit", F.expr(f"explode(sequence(-1, {_SLOTS_PER_WORD - 1}))"))
        .filter(f"if(bit < 0, true, {is_island_start})")
        .selectExpr(
            "item_id",
            "if(bit < 0, -1, word_start + bit) AS start",
            f"if(bit < 0, 0, word_start + bit + {island_length}) AS first_slot",
        )
    )
    next_start = F.lead("start", default=grid.size).over(
        Window.partitionBy("item_id").orderBy("start")
    )
    return islands.select("item_id", "first_slot", next_start.alias("end_slot")).filter(
        "first_slot < end_slot"
    )


def find_item_gaps(prices: DataFrame, grid: Grid) -> DataFrame:
    """Find each item's contiguous gaps, from the first missing timestamp to the end of the last missing slot."""
    return convert_runs_to_gaps(find_missing_runs(prices, grid), grid)


def convert_runs_to_gaps(runs: DataFrame, grid: Grid) -> DataFrame:
    """Replace each run's slot numbers with ``gap_start``, ``gap_end`` and ``missing_intervals``."""
    return runs.withColumns(
        {
            "gap_start": grid.time_of("first_slot"),
            "gap_end": grid.time_of("end_slot"),
            "missing_intervals": F.expr("end_slot - first_slot"),
        }
    ).drop("first_slot", "end_slot")


def find_item_missing_slots(prices: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per item and missing grid time.

    ``gap_end`` is the item's next missing timestamp, even if stored rows lie in between. For the item's last missing
    slot, it is the end of that slot.
    """
    next_run_start = F.lead("first_slot").over(
        Window.partitionBy("item_id").orderBy("first_slot")
    )
    next_missing_slot = F.expr(
        "if(slot + 1 < end_slot, slot + 1, coalesce(next_run, end_slot))"
    )
    return (
        find_missing_runs(prices, grid)
        .withColumn("next_run", next_run_start)
        .withColumn("slot", F.expr("explode(sequence(first_slot, end_slot - 1))"))
        .select(
            "item_id",
            grid.time_of("slot").alias("gap_start"),
            grid.time_of(next_missing_slot).alias("gap_end"),
            F.expr("1L AS missing_intervals"),
        )
    )


def find_unregistered_gaps(
    prices: DataFrame, gap_register: DataFrame, grid: Grid
) -> DataFrame:
    """Find item gaps that are not fully contained in any single registered gap."""
    runs = with_registered_flag(find_missing_runs(prices, grid), gap_register, grid)
    return convert_runs_to_gaps(runs.filter("NOT registered").drop("registered"), grid)


def with_registered_flag(
    runs: DataFrame, gap_register: DataFrame, grid: Grid
) -> DataFrame:
    """Add ``registered``, true if a single registered gap (for the item or market-wide) contains the missing run.

    A run is contained if a registered gap starting at or before it also ends at or after it. This is checked with a
    running maximum of gap end slots, which avoids a range join between runs and registered gaps.
    """
    gap_ends = (
        gap_register.groupBy(
            "item_id",
            F.greatest(grid.first_slot_from("gap_start"), F.lit(0)).alias("first_slot"),
        )
        .agg(grid.slot_of(F.max("gap_end")).alias("reach"))
        .filter(F.col("first_slot") < grid.size)
    )
    # Safe to broadcast: one row per grid slot, regardless of the size of the gap register.
    market_gap_ends = F.broadcast(
        grid.slots(runs.sparkSession)
        .toDF("first_slot")
        .join(gap_ends.filter("item_id IS NULL"), "first_slot", "left")
        .select(
            "first_slot",
            F.max("reach").over(Window.orderBy("first_slot")).alias("market_reach"),
        )
    )
    return (
        runs.unionByName(
            gap_ends.filter("item_id IS NOT NULL"), allowMissingColumns=True
        )
        .withColumn(
            "reach",
            F.max("reach").over(Window.partitionBy("item_id").orderBy("first_slot")),
        )
        .filter("end_slot IS NOT NULL")
        .join(market_gap_ends, "first_slot")
        .select(
            *runs.columns,
            F.expr("greatest(reach, market_reach, 0) >= end_slot AS registered"),
        )
    )


def find_empty_grid_times(prices: DataFrame, grid: Grid, output_col: str) -> DataFrame:
    """Return the grid times at which no item has a row, in the column ``output_col``."""
    observed_times = (
        prices.filter(grid.holds("ts")).select(F.col("ts").alias(output_col)).distinct()
    )
    return grid.times(prices.sparkSession, output_col).join(
        observed_times, output_col, "left_anti"
    )


def build_gap_series(prices: DataFrame, grid: Grid) -> DataFrame:
    """Build a dashboard series that marks every grid time without data."""
    return find_empty_grid_times(prices, grid, "time").selectExpr(
        "time", "1 AS gap", "'Missing Data' AS status"
    )


def build_bucket_series(prices: DataFrame, grid: Grid) -> DataFrame:
    """Count rows per grid step, including off-grid rows. Empty steps have a null count and ``gap_indicator`` 1."""
    counts = (
        prices.filter(grid.spans("ts"))
        .groupBy(grid.slot_of("ts").alias("slot"))
        .agg(F.count("*").alias("records"))
    )
    return (
        grid.slots(prices.sparkSession)
        .join(counts, "slot", "left")
        .select(
            grid.time_of("slot").alias("time"),
            "records",
            F.expr("int(records IS NULL) AS gap_indicator"),
        )
    )


def find_recent_missing_slots(
    prices: DataFrame, now: datetime, lookback: timedelta = HOUR, limit: int = 50
) -> DataFrame:
    """Return the latest empty slots before ``now``, each with the minutes since the previous empty slot.

    The search starts at ``now - lookback``, floored to the hour.
    """
    grid = Grid(floor_datetime(now - lookback, HOUR), now - MICROSECOND)
    previous_ts = F.lag("missing_timestamp").over(Window.orderBy("missing_timestamp"))
    return (
        find_empty_grid_times(prices, grid, "missing_timestamp")
        .withColumns(
            {
                "status": F.lit("GAP"),
                "minutes_since_previous": elapsed(previous_ts, "missing_timestamp"),
            }
        )
        .orderBy(F.desc("missing_timestamp"))
        .limit(limit)
    )


def find_recent_empty_slots(
    prices: DataFrame, now: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Return the empty slots between ``now - lookback`` and ``now``, with both bounds floored to the hour."""
    grid = Grid(floor_datetime(now - lookback, HOUR), floor_datetime(now, HOUR))
    return find_empty_grid_times(prices, grid, "expected_time").selectExpr(
        "expected_time", "0L AS records_found"
    )


def find_outages(prices: DataFrame, min_gap: timedelta = 10 * MINUTE) -> DataFrame:
    """Find consecutive timestamps, across all items, that are more than ``min_gap`` apart.

    An outage cannot fit inside a bucket of width ``min_gap``, so only each bucket's first and last timestamps are
    sorted. The size of the sort depends on the time span of the history rather than its row count.
    """
    return (
        prices.groupBy(step_number("ts", min_gap).alias("bucket"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("outage_start"))
        .select(
            "outage_start",
            F.lead("first_ts").over(Window.orderBy("bucket")).alias("outage_end"),
        )
        .filter(elapsed("outage_start", "outage_end", min_gap) > 1)
    )


def find_recent_outages(
    prices: DataFrame,
    now: datetime,
    lookback: timedelta = 6 * HOUR,
    min_gap: timedelta = 10 * MINUTE,
    limit: int = 10,
) -> DataFrame:
    """Return the latest outages.

    ``missing_intervals`` counts the steps an outage spans; ``missing_slots`` counts the slots strictly inside it.
    """
    return (
        find_outages(prices.filter(is_recent("ts", now, lookback)), min_gap)
        .withColumns(
            {
                "duration_minutes": elapsed("outage_start", "outage_end"),
                "missing_intervals": rounded_elapsed(
                    "outage_start", "outage_end", SLOT
                ),
            }
        )
        .selectExpr("*", "missing_intervals - 1 AS missing_slots")
        .orderBy(F.desc("outage_start"))
        .limit(limit)
    )


def with_duration(gaps: DataFrame) -> DataFrame:
    """Add each gap's duration, rounded to the nearest minute."""
    return gaps.withColumn(
        "duration_minutes", rounded_elapsed("gap_start", "gap_end").try_cast("int")
    )


def get_recently_detected_gaps(
    gap_register: DataFrame, now: datetime, lookback: timedelta = WEEK, limit: int = 50
) -> DataFrame:
    """Return the most recently detected gaps in the register, regardless of status."""
    return (
        with_duration(gap_register.filter(is_recent("detected_at", now, lookback)))
        .select(
            "gap_id",
            "item_id",
            "gap_start",
            "gap_end",
            "duration_minutes",
            "status",
            "detected_at",
            "fill_attempts",
        )
        .orderBy(F.desc("detected_at"), "gap_id")
        .limit(limit)
    )
