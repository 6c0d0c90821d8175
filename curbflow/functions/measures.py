"""SQL expressions for durations and speeds, and thresholds for trip validation."""

from __future__ import annotations

MILLIS_PER_HOUR = 3_600_000

MIN_TRIP_MS = 60_000
MAX_TRIP_MS = 180 * 60_000
MAX_SPEED = 150


def is_finite(number: str) -> str:
    """Return a SQL predicate that is false for null, NaN and infinite values."""
    return f"((abs({number}) < double('Infinity')) IS TRUE)"


def is_usable_distance(distance: str) -> str:
    """Return a SQL predicate for a finite, positive distance. It never evaluates to null."""
    return f"({is_finite(distance)} AND {distance} > 0)"


def duration_ms(start: str, end: str) -> str:
    """Return SQL for the difference between two timestamps, each floored to milliseconds."""
    return f"(unix_millis({end}) - unix_millis({start}))"


def speed(distance: str, millis: str) -> str:
    """Return SQL for distance per hour. Zero duration gives null, so averages are unaffected."""
    return f"try_divide({distance} * {MILLIS_PER_HOUR}, {millis})"


def unguarded_speed(distance: str, millis: str) -> str:
    """Return SQL for distance per hour. Zero duration gives infinity or NaN, as in IEEE 754."""
    return (
        f"IF({millis} = 0, {distance} * double('Infinity'), {speed(distance, millis)})"
    )
