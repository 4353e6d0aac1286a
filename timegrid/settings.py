"""Collector settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from timegrid.functions.times import SLOT, ensure_utc


@dataclass(frozen=True)
class Settings:
    """Configuration for the collectors.

    Attributes:
        backfill_months: Number of calendar months of history to backfill.
        restart_overlap: How far before its last known position a live collector resumes.
        backfill_overlap: The history counts as complete if it starts within this tolerance of the backfill target.
        backfill_step: Time range written per backfill step. A stop request waits for at most one step.
        backfill_pause_at: The backfill loads no data before this timestamp, and ends as paused if work remains.
        backfill_catch_up: Track processed backfill responses, and load late-arriving ones for ranges already covered.
        keep_item_versions: Record the full version history of every item during catalog refreshes.
        strict_time_zones: Reject documents whose timestamp has no time zone instead of assuming UTC.
        fixed_time: Overrides the current time to make runs reproducible.
    """

    backfill_months: int = 6
    restart_overlap: timedelta = timedelta(minutes=5)
    backfill_overlap: timedelta = timedelta(minutes=10)
    backfill_step: timedelta = timedelta(days=60)
    backfill_pause_at: datetime | None = None
    backfill_catch_up: bool = False
    keep_item_versions: bool = False
    strict_time_zones: bool = True
    fixed_time: datetime | None = None

    def __post_init__(self) -> None:
        if self.backfill_months < 0 or min(
            self.restart_overlap, self.backfill_overlap
        ) < timedelta(0):
            raise ValueError("Backfill months and overlaps must not be negative.")
        if self.backfill_step < SLOT:
            raise ValueError("A backfill step must span at least five minutes.")

    def now(self) -> datetime:
        """Return ``fixed_time`` if set, otherwise the current time, in UTC."""
        return ensure_utc(
            self.fixed_time or datetime.now(UTC), strict=self.strict_time_zones
        )
