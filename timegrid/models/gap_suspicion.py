"""Distinguish data loss from trading inactivity, so that backfills target gaps with data to fetch.

An item has a row only when it trades, so most gaps are harmless. The model estimates each item's probability of
trading in a slot for every hour of the day. A gap is suspicious if the item is unlikely to be inactive for that
long, or if it overlaps a market-wide outage, during which any trade would have gone unrecorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timegrid.analytics.gaps import (
    find_missing_runs,
    convert_runs_to_gaps,
    with_registered_flag,
)
from timegrid.functions.times import DAY, HOUR, elapsed, micros, utc_hour_of_day
from timegrid.operators.grid import Grid

# Cap trade probabilities so that no item is assumed to trade with certainty.
MAX_PROBABILITY = 0.99


def estimate_trade_probabilities(prices: DataFrame, grid: Grid) -> DataFrame:
    """Estimate each item's per-slot trade probability by hour of day (``chances``), from its ``first_seen`` time on.

    Hourly rates are shrunk toward the item's mean unless they vary by more than sampling noise explains (James-Stein
    shrinkage). A rarely traded item thus gets a flat profile, and one with clear daily seasonality keeps it.
    """
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    return (
        prices.filter(grid.holds("ts"))
        .withColumn("hour", utc_hour_of_day("ts"))
        .groupBy("item_id")
        .agg(
            F.min("ts").alias("first_seen"),
            F.count("*").alias("total"),
            F.expr(f"array({hourly_counts_sql}) AS by_hour"),
        )
        .withColumn(
            "slots",
            F.greatest(
                elapsed("first_seen", grid.end, grid.step) + 1, F.lit(DAY / grid.step)
            ),
        )
        .selectExpr(
            "*",
            "total / slots AS mean",
            "transform(by_hour, rows -> rows * 24 / slots) AS rates",
        )
        .selectExpr(
            "*",
            "aggregate(rates, 0D, (sum, rate) -> sum + pow(rate - mean, 2)) / 23 AS observed_variance",
            "mean * (1 - mean) * 24 / slots AS chance_variance",
        )
        .selectExpr(
            "*",
            "greatest(1 - try_divide(chance_variance, observed_variance), 0) AS trust",
        )
        .selectExpr(
            "item_id",
            "first_seen",
            f"transform(rates, rate -> least(mean + trust * (rate - mean), {MAX_PROBABILITY}D)) AS chances",
        )
    )


def score_gaps(
    prices: DataFrame, register: DataFrame, grid: Grid, loss_odds: float = 1e-3
) -> DataFrame:
    """Score every gap on the grid. A gap before an item's first row scores 0, as the item may not have existed yet.

    Args:
        prices: The price history.
        register: The gap register.
        grid: The period to examine.
        loss_odds: Prior odds that a gap is caused by data loss.

    Returns:
        The gaps with ``outage_intervals``, the number of slots in a market outage; ``expected_records``, the item's
        expected row count; ``suspicion``, the negative log probability that no data was lost; ``loss_probability``,
        the probability that some was; ``item_rank``, 1 for the item's most suspicious gap; and whether the gap is
        already ``registered``.
    """
    runs = with_registered_flag(find_missing_runs(prices, grid), register, grid)
    runs = _with_outage_intervals(runs, _detect_market_outages(prices, grid, loss_odds))
    slots_per_hour = HOUR / grid.step
    hourly_profiles = estimate_trade_probabilities(prices, grid).selectExpr(
        "item_id",
        "first_seen",
        f"{_running_total_sql(f'chance * {slots_per_hour}D')} AS records_by_hour",
        f"{_running_total_sql(f'-ln(1 - chance) * {slots_per_hour}D')} AS surprise_by_hour",
    )
    outage_surprisal = "(surprise * outage_intervals / missing_intervals)"
    log_odds = f"(surprise - {outage_surprisal} + ln({loss_odds}D))"
    # The last two terms are ln(1 + odds), in a numerically stable form that does not overflow for large odds.
    suspicion = (
        f"{outage_surprisal} + greatest({log_odds}, 0) + log1p(exp(-abs({log_odds})))"
    )
    is_after_first_seen = F.expr("gap_start > first_seen")
    rank_window = Window.partitionBy("item_id").orderBy(
        F.desc("suspicion"), "gap_start"
    )
    return (
        convert_runs_to_gaps(runs, grid)
        .join(hourly_profiles, "item_id", "left")
        .withColumn(
            "expected_records",
            F.when(is_after_first_seen, _sum_over_gap("records_by_hour")).otherwise(
                0.0
            ),
        )
        .withColumn("surprise", _sum_over_gap("surprise_by_hour"))
        .withColumn(
            "suspicion", F.when(is_after_first_seen, F.expr(suspicion)).otherwise(0.0)
        )
        .select(
            "item_id",
            "gap_start",
            "gap_end",
            "missing_intervals",
            "outage_intervals",
            "expected_records",
            "suspicion",
            F.expr("-expm1(-suspicion) AS loss_probability"),
            F.row_number().over(rank_window).alias("item_rank"),
            "registered",
        )
    )


def _detect_market_outages(
    prices: DataFrame, grid: Grid, loss_odds: float
) -> DataFrame:
    """Flag grid slots with no rows for any item, where that is improbable given the mean row count for the hour."""
    row_counts = (
        prices.filter(grid.holds("ts"))
        .groupBy(grid.slot_of("ts").alias("slot"))
        .count()
    )
    expected_count = F.avg("count").over(
        Window.partitionBy(utc_hour_of_day(grid.time_of("slot")))
    )
    is_outage = (F.col("count") == 0) & (F.exp(-expected_count) < loss_odds)
    slots = grid.slots(prices.sparkSession).join(row_counts, "slot", "left").fillna(0)
    return slots.select("slot", is_outage.cast("int").alias("outage"))


def _with_outage_intervals(runs: DataFrame, outages: DataFrame) -> DataFrame:
    """Count each run's outage slots as the difference between the cumulative counts at its end and start."""
    # Safe to broadcast: one row per grid slot, regardless of the number of items.
    cumulative_counts = F.broadcast(
        outages.withColumn("so_far", F.sum("outage").over(Window.orderBy("slot")))
    )
    return (
        runs.join(
            cumulative_counts.selectExpr(
                "slot AS first_slot", "so_far - outage AS at_start"
            ),
            "first_slot",
        )
        .join(
            cumulative_counts.selectExpr("slot + 1 AS end_slot", "so_far AS at_end"),
            "end_slot",
        )
        .selectExpr(*runs.columns, "at_end - at_start AS outage_intervals")
    )


def _running_total_sql(hourly_sql: str) -> str:
    """Build SQL for the 25 prefix sums of ``hourly_sql``, an expression in ``chance``, from midnight to each hour."""
    return f"aggregate(chances, array(0D), (totals, chance) -> totals || array(element_at(totals, -1) + {hourly_sql}))"


def _sum_over_gap(totals_col: str) -> Column:
    """Sum an hourly quantity over a gap using its prefix sums, in constant time regardless of gap length."""

    def sum_since_midnight(time_col: str) -> str:
        hours = f"(pmod(unix_micros({time_col}), {micros(DAY)}) / {micros(HOUR)})"
        at_hour = f"{totals_col}[int({hours})]"
        at_next_hour = f"{totals_col}[int({hours}) + 1]"
        return f"({at_hour} + {hours} % 1 * ({at_next_hour} - {at_hour}))"

    day_diff = f"(floor(unix_micros(gap_end) / {micros(DAY)}) - floor(unix_micros(gap_start) / {micros(DAY)}))"
    return F.expr(
        f"{day_diff} * {totals_col}[24] + {sum_since_midnight('gap_end')} - {sum_since_midnight('gap_start')}"
    )
