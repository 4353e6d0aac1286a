"""Detect periods of unusually low feed volume from per-window counts, without scanning the records.

Gap detection misses partial outages, such as losing some collectors or most items, since a single record fills a slot.
Trading has daily seasonality, so each window is compared with the same window on the preceding days.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timegrid.functions.times import DAY
from timegrid.operators.grid import Grid


@dataclass(frozen=True)
class ShortfallRule:
    """Thresholds for flagging a window whose on-time record count is below ``share`` of its baseline.

    The baseline is the median count of the same window over the preceding ``days``, excluding days on which it had no
    on-time records so that an outage does not lower it. Windows with fewer than ``min_days`` baseline days are skipped.
    """

    share: float = 0.5
    days: int = 7
    min_days: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.share <= 1 and 1 <= self.min_days <= self.days):
            raise ValueError(
                "The share must be above 0 and at most 1, and min_days from 1 to days."
            )

    def with_days_before(self, grid: Grid) -> Grid:
        """Return ``grid`` extended backwards to include the baseline period."""
        return replace(grid, start=grid.start - self.days * DAY)


def find_shortfalls(
    counts: DataFrame, grid: Grid, rule: ShortfallRule = ShortfallRule()
) -> DataFrame:
    """Return one row per run of consecutive windows below the threshold; ``shortfall_end`` is exclusive.

    The ``outcome`` is 'delayed' if late records have since brought the run up to the threshold, and 'lost' otherwise.

    Args:
        counts: At most one row per ``window_start``, with its ``record_count`` and ``late_records``.
        grid: The windows to evaluate; a window missing from ``counts`` had no records. Their width must divide a day.
        rule: The shortfall threshold and baseline settings.
    """
    if DAY % grid.step:
        raise ValueError("The width of a window must divide a day.")
    extended_grid = rule.with_days_before(grid)
    slots_per_day = DAY // grid.step
    slot_counts = counts.filter(extended_grid.holds("window_start")).withColumn(
        "slot", extended_grid.slot_of("window_start")
    )
    baseline_window = (
        Window.partitionBy(F.col("slot") % slots_per_day)
        .orderBy("slot")
        .rowsBetween(-rule.days, -1)
    )
    nonzero_count = F.expr("nullif(record_count, 0)")
    has_baseline = F.count(nonzero_count).over(baseline_window) >= rule.min_days
    is_recovered = F.col("record_count") + F.col("late_records") >= rule.share * F.col(
        "usual_records"
    )
    return (
        extended_grid.slots(counts.sparkSession)
        .join(
            slot_counts.select("slot", "record_count", "late_records"), "slot", "left"
        )
        .fillna(0)
        .withColumn(
            "usual",
            F.when(
                has_baseline, F.percentile(nonzero_count, 0.5).over(baseline_window)
            ),
        )
        .filter(
            (F.col("slot") >= rule.days * slots_per_day)
            & (F.col("record_count") < rule.share * F.col("usual"))
        )
        # There is at most one row per window, so the time range bounds the size of this single-partition sort.
        .withColumn("run", F.col("slot") - F.row_number().over(Window.orderBy("slot")))
        .groupBy("run")
        .agg(
            extended_grid.time_of(F.min("slot")).alias("shortfall_start"),
            extended_grid.time_of(F.max("slot") + 1).alias("shortfall_end"),
            F.count("*").alias("windows"),
            F.expr("count_if(record_count = 0) AS empty_windows"),
            F.sum("usual").alias("usual_records"),
            F.sum("record_count").alias("record_count"),
            F.sum("late_records").alias("late_records"),
        )
        .withColumn("outcome", F.when(is_recovered, "delayed").otherwise("lost"))
        .drop("run")
    )
