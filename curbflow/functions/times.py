"""UTC time arithmetic on microseconds since the epoch."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

BEGINNING_OF_TIME, END_OF_TIME = -(2**62), 2**62


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def require_positive(duration: timedelta | None, label: str) -> None:
    """Raise ValueError if the duration is zero or negative. None is allowed."""
    if duration is not None and duration <= timedelta(0):
        raise ValueError(f"{label} must be positive, not {duration}")


def floor_to(time: str, width: int) -> str:
    """Return SQL that floors `time` to an epoch-aligned bucket of `width` microseconds."""
    return (
        f"timestamp_micros(unix_micros({time}) - pmod(unix_micros({time}), {width}L))"
    )


def add_micros(time: str, offset: int | str) -> str:
    """Return SQL that adds `offset` microseconds to `time`."""
    return f"timestamp_micros(unix_micros({time}) + ({offset}))"


def micros_between(start: str, end: str) -> str:
    """Return SQL for the microseconds elapsed from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def utc_day(time: str) -> str:
    """Return SQL for the number of whole days since the epoch."""
    return f"int(floor(unix_seconds({time}) / 86400))"


def utc_date(time: str) -> str:
    """Return SQL for the calendar date in UTC."""
    return f"date_from_unix_date({utc_day(time)})"


def utc_hour(time: str) -> str:
    """Return SQL for the hour of day in UTC, 0 to 23."""
    return f"int(pmod(unix_seconds({time}), 86400) div 3600)"


@dataclass(frozen=True)
class SlidingWindow:
    """Epoch-aligned, half-open windows of `length` that start every `slide`."""

    length: timedelta = timedelta(minutes=15)
    slide: timedelta = timedelta(minutes=5)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def length_us(self) -> int:
        return to_micros(self.length)

    @property
    def slide_us(self) -> int:
        return to_micros(self.slide)

    def pane(self, time: str) -> str:
        """Return SQL that floors `time` to its pane, a bucket that crosses no window boundary."""
        return floor_to(time, math.gcd(self.length_us, self.slide_us))

    def starts(self, time: str) -> str:
        """Return a SQL array of the starts, in microseconds, of all windows containing `time`."""
        time_us = f"unix_micros({time})"
        slide = f"{self.slide_us}L"
        cutoff = f"({time_us} - {self.length_us}L)"
        first_start = f"{cutoff} - pmod({cutoff}, {slide}) + {slide}"
        return f"sequence({first_start}, {time_us}, {slide})"

    def end(self, start: str) -> str:
        """Return SQL for the end of the window that begins at `start`."""
        return add_micros(start, self.length_us)


QUARTER_HOURS = SlidingWindow()
