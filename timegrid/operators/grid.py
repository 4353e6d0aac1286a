"""The regular grid of timestamps at which data is expected."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from timegrid.functions.times import (
    SLOT,
    MICROSECOND,
    TimeLike,
    ensure_utc,
    to_timestamp_column,
    offset_in_step,
    step_number,
    step_start,
)


def first_step_at_or_after(time: TimeLike, step: timedelta, origin: datetime) -> Column:
    """Return the index, counted from ``origin``, of the first step that starts at or after ``time``."""
    return step_number(time, step, ensure_utc(origin) - step + MICROSECOND)


@dataclass(frozen=True)
class Grid:
    """Timestamps from ``start`` to ``end``, both inclusive, at intervals of ``step``. Slots are indexed from 0."""

    start: datetime
    end: datetime
    step: timedelta = SLOT

    def __post_init__(self) -> None:
        if self.step <= timedelta(0):
            raise ValueError("A grid's step must be positive.")

    @property
    def size(self) -> int:
        """Number of slots; 0 if the grid ends before it starts."""
        return max((ensure_utc(self.end) - ensure_utc(self.start)) // self.step + 1, 0)

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot index, in the column ``slot``."""
        return spark.range(self.size).toDF("slot")

    def times(self, spark: SparkSession, column_name: str) -> DataFrame:
        """Return one row per grid timestamp, in the column ``column_name``."""
        return self.slots(spark).select(self.time_of("slot").alias(column_name))

    def time_of(self, slot: Column | str) -> Column:
        """Return the timestamp of a slot index."""
        return step_start(slot, self.step, self.start)

    def slot_of(self, time: TimeLike) -> Column:
        """Return the index of the last slot at or before ``time``; it may lie outside the grid."""
        return step_number(time, self.step, self.start)

    def first_slot_from(self, time: TimeLike) -> Column:
        """Return the index of the first slot at or after ``time``; it may lie outside the grid."""
        return first_step_at_or_after(time, self.step, self.start)

    def spans(self, time: TimeLike) -> Column:
        """Check whether ``time`` is between ``start`` and ``end`` inclusive, regardless of alignment."""
        return to_timestamp_column(time).between(
            to_timestamp_column(self.start), to_timestamp_column(self.end)
        )

    def is_aligned(self, time: TimeLike) -> Column:
        """Check whether ``time`` is a whole number of steps away from ``start``."""
        return offset_in_step(time, self.step, self.start) == 0

    def holds(self, time: TimeLike) -> Column:
        """Check whether ``time`` is exactly one of the grid's timestamps."""
        return self.spans(time) & self.is_aligned(time)
