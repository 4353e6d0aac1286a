"""Backfill planning and progress reports for the runs recorded by collectors."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timegrid.functions import json_values
from timegrid.functions.numbers import percent, rounded_percent
from timegrid.functions.times import (
    DAY,
    HOUR,
    SLOT,
    TimeLike,
    elapsed,
    micros,
    micros_between,
    subtract_months,
    floor_datetime,
    step_number,
    utc_day,
)
from timegrid.operators.grid import Grid
from timegrid.settings import Settings
from timegrid.sources.responses import with_optimizer_barrier

# Time needed to fetch one interval under the source's rate limit.
REQUEST_INTERVAL = timedelta(seconds=1.2)

# The Gregorian calendar repeats every 400 years.
_CYCLE_MONTHS, _CYCLE_DAYS = 4800, 146_097


class BackfillStep(NamedTuple):
    """The planned timestamps from ``first`` to ``last``, written as one batch. Steps are numbered newest first."""

    number: int
    first: datetime
    last: datetime


@dataclass(frozen=True)
class BackfillPlan:
    """The time range to backfill, from the oldest stored timestamp back to the target (exclusive)."""

    oldest: datetime | None
    target: datetime
    overlap: timedelta
    step: timedelta = Settings.backfill_step

    @classmethod
    def behind(cls, oldest: datetime | None, settings: Settings) -> BackfillPlan:
        """Create a plan targeting UTC midnight of the day ``settings.backfill_months`` calendar months ago."""
        target = floor_datetime(
            subtract_months(settings.now(), settings.backfill_months), DAY
        )
        return cls(oldest, target, settings.backfill_overlap, settings.backfill_step)

    @property
    def has_work(self) -> bool:
        """False if there is no history to start from, or if it is complete."""
        return self.oldest is not None and self.oldest > self.target + self.overlap

    @property
    def total_intervals(self) -> int:
        """The number of full slots between the target and the oldest timestamp."""
        return (self.oldest - self.target) // SLOT if self.has_work else 0

    @property
    def grid(self) -> Grid:
        """The timestamps to fetch, aligned with the oldest timestamp even if it is not on a five-minute boundary."""
        if not self.has_work:
            return Grid(self.target + SLOT, self.target)
        return Grid(
            self.target + ((self.oldest - self.target) % SLOT or SLOT), self.oldest
        )

    def steps(self, pause_at: datetime | None = None) -> list[BackfillStep]:
        """Split the planned timestamps at each multiple of ``step`` after the target and return the steps newest first.

        If ``pause_at`` is given, only timestamps at or after it are included. Step boundaries and pauses within
        ``overlap`` of the target are ignored: if a run stopped there, the history would be considered complete and
        the remaining intervals would never be loaded.
        """
        if not self.has_work:
            return []
        lower_bound = (
            pause_at
            if pause_at and pause_at > self.target + self.overlap
            else self.grid.start
        )
        boundaries = [
            self.target + i * self.step
            for i in range(self._newest_cut, self._oldest_cut, -1)
        ]
        steps, last_ts = [], self.oldest
        for number, boundary in enumerate([*boundaries, self.grid.start], start=1):
            first_ts = (
                self.oldest - (self.oldest - max(boundary, lower_bound)) // SLOT * SLOT
            )
            if first_ts <= last_ts:
                steps.append(BackfillStep(number, first_ts, last_ts))
                last_ts = first_ts - SLOT
        return steps

    def step_of(self, ts: TimeLike) -> Column:
        """Return the number of the step that contains a planned timestamp."""
        return (
            self._newest_cut
            + 1
            - F.greatest(
                step_number(ts, self.step, self.target), F.lit(self._oldest_cut)
            )
        )

    @property
    def _newest_cut(self) -> int:
        return (self.oldest - self.target) // self.step

    @property
    def _oldest_cut(self) -> int:
        return self.overlap // self.step


def build_work_list(plan: BackfillPlan, interval_payloads_df: DataFrame) -> DataFrame:
    """Return the planned timestamps, numbered newest first, and flag those without a successful response."""
    grid = plan.grid
    fetched_df = _get_fetched_slots(grid, interval_payloads_df).withColumn(
        "to_fetch", F.lit(False)
    )
    return (
        grid.slots(interval_payloads_df.sparkSession)
        .join(fetched_df, "slot", "left")
        .select(
            grid.time_of("slot").alias("slot_ts"),
            (grid.size - F.col("slot")).alias("seq"),
            "to_fetch",
        )
        .fillna(True)
    )


def progress(
    plan: BackfillPlan,
    interval_payloads_df: DataFrame,
    request_interval: timedelta = REQUEST_INTERVAL,
) -> DataFrame:
    """Return a single row with the number of planned intervals fetched and the estimated time remaining."""
    total = F.lit(plan.total_intervals).cast("bigint")
    processed = F.count("*")
    remaining = F.greatest(total - processed, F.lit(0))
    return _get_fetched_slots(plan.grid, interval_payloads_df).agg(
        total.alias("total_intervals"),
        processed.alias("processed"),
        remaining.alias("remaining"),
        F.coalesce(percent(processed, total), F.lit(0.0)).alias("done_pct"),
        (remaining * request_interval.total_seconds() / HOUR.total_seconds()).alias(
            "eta_hours"
        ),
    )


def find_retention_conflicts(
    state_df: DataFrame, now: datetime, default_months: int = Settings.backfill_months
) -> DataFrame:
    """Check whether each backfill collector loads months that the retention policy in its metadata will purge."""
    metadata = F.col("document")
    retention_policy = json_values.string_value(
        json_values.field(metadata, "drop_after")
    )
    backfill_months = json_values.integer_value(
        json_values.field(metadata, "backfill_months"), "int"
    )
    days_purged = _days_in_last_months("backfill_months", now) - _days_in_last_months(
        "retention_months", now
    )
    is_mismatch = F.expr("backfill_months > retention_months")
    is_ok = F.expr("backfill_months <= retention_months")
    return (
        state_df.withColumn(
            "document", with_optimizer_barrier(json_values.parse_json("metadata"))
        )
        .filter(
            json_values.string_value(json_values.field(metadata, "type")) == "backfill"
        )
        .select(
            "collector_name",
            F.coalesce(backfill_months, F.lit(default_months)).alias("backfill_months"),
            F.regexp_extract(retention_policy, r"(?i)([0-9]+)\s*month", 1)
            .try_cast("int")
            .alias("retention_months"),
        )
        .withColumns(
            {
                "verdict": F.when(is_mismatch, "mismatch")
                .when(is_ok, "ok")
                .otherwise("unknown"),
                "months_purged": F.when(
                    is_mismatch, F.expr("backfill_months - retention_months")
                ).when(is_ok, 0),
                "intervals_purged": F.when(
                    is_mismatch, days_purged * (DAY // SLOT)
                ).when(is_ok, 0),
            }
        )
    )


def progress_percentage() -> Column:
    """Return the percentage of a run's intervals processed, rounded to two decimals, or 0 if the total is unknown."""
    total = F.col("total_intervals_to_process")
    return F.when(
        total > 0, rounded_percent(F.col("intervals_processed"), total)
    ).otherwise(0.0)


def get_active_runs(runs_df: DataFrame) -> DataFrame:
    """Return the latest running or paused run for each collector.

    ``calculated_progress`` is the run's processed intervals as a percentage of the slots between its target and its
    current position.
    """
    processed_micros = F.col("intervals_processed").cast("bigint") * micros(SLOT)
    return _get_latest_run_per_collector(
        runs_df.filter("status IN ('running', 'paused')")
    ).select(
        "collector_name",
        "run_id",
        "position_ts",
        "target_timestamp",
        "status",
        progress_percentage().alias("pct_complete"),
        "intervals_processed",
        "api_calls_made",
        rounded_percent(
            processed_micros, micros_between("target_timestamp", "position_ts")
        ).alias("calculated_progress"),
        "updated_at",
    )


def get_unfinished_runs(runs_df: DataFrame, now: datetime) -> DataFrame:
    """Return each collector's latest run without a completion time, with the percentage of its time range remaining.

    A backfill runs backward from now to its target, so the remaining range is between the target and the current
    position.
    """
    remaining_pct = rounded_percent(
        micros_between("target_timestamp", "position_ts"),
        micros_between("target_timestamp", now),
    )
    return _get_latest_run_per_collector(runs_df.filter("completed_at IS NULL")).select(
        "collector_name",
        "run_id",
        "target_timestamp",
        "position_ts",
        "intervals_processed",
        "items_processed",
        "api_calls_made",
        "started_at",
        elapsed("started_at", now, HOUR).alias("hours_running"),
        F.nvl2("position_ts", remaining_pct, F.lit(0.0)).alias("remaining_pct"),
        F.round(100 - remaining_pct, 2).alias("done_pct"),
    )


def _get_fetched_slots(grid: Grid, interval_payloads_df: DataFrame) -> DataFrame:
    return (
        interval_payloads_df.filter("mode = 'backfill' AND http_status = 200")
        .filter(grid.holds("requested_ts"))
        .select(grid.slot_of("requested_ts").alias("slot"))
        .distinct()
    )


def _get_latest_run_per_collector(runs_df: DataFrame) -> DataFrame:
    """Return the latest run for each collector, treating a null start time as the latest.

    Each task keeps only its top-ranked run per collector before the shuffle.
    """
    latest_first_window = Window.partitionBy("collector_name").orderBy(
        F.desc_nulls_first("started_at"), "run_id"
    )
    return runs_df.withColumn("place", F.row_number().over(latest_first_window)).filter(
        "place = 1"
    )


def _days_in_last_months(months_col: str, now: datetime) -> Column:
    """Return the number of days in the given number of calendar months before today.

    Full 400-year cycles are counted separately to avoid date overflow.
    """
    today = utc_day(now)
    num_months = F.col(months_col)
    remainder_days = F.datediff(
        today, F.add_months(today, -F.pmod(num_months, _CYCLE_MONTHS))
    )
    return F.floor(num_months / _CYCLE_MONTHS) * _CYCLE_DAYS + remainder_days
