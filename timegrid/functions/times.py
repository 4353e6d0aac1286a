"""Time arithmetic in UTC.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

import calendar
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
SLOT = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)

# A timestamp column, a column name, or a datetime literal.
TimeLike = Column | str | datetime


def ensure_utc(moment: datetime, strict: bool = True) -> datetime:
    """Convert ``moment`` to UTC. A naive datetime raises ValueError if ``strict``, otherwise it is assumed UTC."""
    if moment.utcoffset() is not None:
        return moment.astimezone(UTC)
    if strict:
        raise ValueError(f"{moment.isoformat()} has no time zone.")
    return moment.replace(tzinfo=UTC)


def floor_datetime(moment: datetime, step: timedelta) -> datetime:
    """Truncate ``moment`` to the start of its UTC minute, slot, hour or day."""
    return EPOCH + (ensure_utc(moment) - EPOCH) // step * step


def subtract_months(moment: datetime, months: int) -> datetime:
    """Subtract calendar months in UTC, clamping the day to the last day of the resulting month."""
    moment = ensure_utc(moment)
    year, month_index = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    _, last_day = calendar.monthrange(year, month_index + 1)
    return moment.replace(
        year=year, month=month_index + 1, day=min(moment.day, last_day)
    )


def micros(duration: timedelta) -> int:
    """Return ``duration`` in microseconds."""
    return duration // MICROSECOND


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime; collecting a timestamp directly would return local time."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def to_timestamp_column(time: TimeLike) -> Column:
    """Convert a column name or a timezone-aware datetime to a timestamp column."""
    if isinstance(time, datetime):
        return F.timestamp_micros(F.lit(micros(ensure_utc(time) - EPOCH)))
    return F.col(time) if isinstance(time, str) else time


def micros_between(start: TimeLike, end: TimeLike) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return (
        _epoch_micros(end)
        if start is EPOCH
        else _epoch_micros(end) - _epoch_micros(start)
    )


def elapsed(start: TimeLike, end: TimeLike, unit: timedelta = MINUTE) -> Column:
    """Return the fractional number of units from ``start`` to ``end``."""
    return micros_between(start, end) / micros(unit)


def rounded_elapsed(start: TimeLike, end: TimeLike, unit: timedelta = MINUTE) -> Column:
    """Return the nearest whole number of units from ``start`` to ``end``; ties round away from zero."""
    return F.round(elapsed(start, end, unit)).cast("bigint")


def offset_in_step(time: TimeLike, step: timedelta, origin: datetime = EPOCH) -> Column:
    """Return the offset of ``time`` within its step in microseconds, with steps aligned to ``origin``."""
    return F.pmod(micros_between(origin, time), micros(step))


def step_number(time: TimeLike, step: timedelta, origin: datetime = EPOCH) -> Column:
    """Return the index of the step containing ``time``: 0 at ``origin`` and negative before it."""
    elapsed_micros = micros_between(origin, time)
    step_micros = F.lit(micros(step))
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, step_micros), step_micros
    )


def step_start(
    step_index: Column | str, step: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the start timestamp of the step at ``step_index``; the inverse of ``step_number``."""
    step_index = F.col(step_index) if isinstance(step_index, str) else step_index
    return F.timestamp_micros(
        step_index.cast("bigint") * micros(step) + _epoch_micros(origin)
    )


def time_bucket(time: TimeLike, step: timedelta) -> Column:
    """Truncate ``time`` to the start of its UTC minute, slot, hour or day."""
    epoch_micros = _epoch_micros(time)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, micros(step)))


def utc_day(time: TimeLike) -> Column:
    """Return the UTC calendar date of ``time``."""
    return F.date_from_unix_date(step_number(time, DAY))


def utc_hour_of_day(time: TimeLike) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return F.pmod(step_number(time, HOUR), 24).cast("int")


def is_recent(time: TimeLike, now: datetime, lookback: timedelta) -> Column:
    """True strictly after ``now - lookback``, including future timestamps. Supports Parquet predicate pushdown."""
    return to_timestamp_column(time) > to_timestamp_column(ensure_utc(now) - lookback)


def iso_text(time: TimeLike) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS+00:00``, adding six fractional digits if the microseconds are non-zero."""
    micros_of_day = offset_in_step(time, DAY)
    hour, minute, second = (
        F.floor(micros_of_day / micros(unit)) % 60 for unit in (HOUR, MINUTE, SECOND)
    )
    time_text = F.format_string(
        "T%02d:%02d:%02d.%06d+00:00",
        hour,
        minute,
        second,
        micros_of_day % micros(SECOND),
    )
    return F.concat(
        utc_day(time).cast("string"), F.replace(time_text, F.lit(".000000"))
    )


def _epoch_micros(time: TimeLike) -> Column:
    if isinstance(time, datetime):
        return F.lit(micros(ensure_utc(time) - EPOCH))
    return F.unix_micros(time)
