"""Time ranges covered by a batch, used for partition pruning and predicate pushdown."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.functions.times import (
    DAY,
    MICROSECOND,
    ensure_utc,
    from_micros,
    floor_datetime,
    step_number,
)

# Above this many ranges, evaluating each one per row costs more than the filter saves.
_MAX_PREDICATE_RANGES = 16


@dataclass(frozen=True)
class Footprint:
    """Sorted, inclusive ranges of the timestamp ``column`` that cover every row of a batch.

    Writers scan only the matching day partitions and the rows within the ranges. An on-time batch covers a single slot.
    """

    spans: tuple[tuple[datetime, datetime], ...]
    column: str = "ts"

    @classmethod
    def of(cls, df: DataFrame, column: str = "ts") -> Footprint:
        """Compute the footprint of ``df``, with one range per UTC day. ``column`` must not contain nulls."""
        daily_bounds_df = df.groupBy(step_number(column, DAY)).agg(
            F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
        )
        spans = tuple(
            (from_micros(start), from_micros(end))
            for _, start, end in sorted(daily_bounds_df.collect())
        )
        return cls(spans, column)

    @classmethod
    def between(cls, start: datetime, end: datetime) -> Footprint:
        """Create a footprint for rows known to fall between ``start`` and ``end``."""
        return cls(((ensure_utc(start), ensure_utc(end)),))

    @property
    def extent(self) -> tuple[datetime, datetime]:
        """The earliest and latest timestamps. Requires at least one range."""
        return self.spans[0][0], self.spans[-1][1]

    @cached_property
    def days(self) -> frozenset[str]:
        """The UTC days that the ranges overlap."""
        return frozenset(
            (start.date() + offset * DAY).isoformat()
            for start, end in self.spans
            for offset in range((end.date() - start.date()).days + 1)
        )

    def widened(self, step: timedelta) -> Footprint:
        """Expand the ranges to ``step`` boundaries, such as whole slots or hours."""
        spans = tuple(
            (
                floor_datetime(start, step),
                floor_datetime(end, step) + (step - MICROSECOND),
            )
            for start, end in self.spans
        )
        return Footprint(spans, self.column)

    def holds(self) -> Column:
        """Return a predicate that is true within the ranges and can be pushed down to the Parquet scan."""
        spans = (
            self.spans if len(self.spans) <= _MAX_PREDICATE_RANGES else [self.extent]
        )
        predicates = [
            f"{self.column} BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'"
            for start, end in spans
        ]
        return F.expr(" OR ".join(predicates) or "false")

    def cut(self, df: DataFrame) -> DataFrame:
        """Filter out rows that fall outside the ranges."""
        return df.filter(self.holds())
