"""Detect late-arriving events, whose event time lags too far behind the rest of the feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from curbflow.functions.times import to_micros, micros_between
from curbflow.operators.ordering import with_running_aggregates
from curbflow.operators.skew import SLICE_COL, RangeSlices, build_key_filter

DEFAULT_ALLOWANCE = timedelta(minutes=10)


def allowance_us(allowed_lateness: timedelta) -> int:
    """Validate the allowed lateness and convert it to microseconds."""
    if allowed_lateness < timedelta(0):
        raise ValueError("the lateness allowance must not be negative")
    return to_micros(allowed_lateness)


def late_events(
    events: DataFrame, allowed_lateness: timedelta = DEFAULT_ALLOWANCE
) -> DataFrame:
    """Return the distinct events that lag an earlier arrival by more than `allowed_lateness`.

    Arrival order is given by `seq`. `newest_time` is the maximum event time seen before the event
    arrived, and `behind_us` is how far the event lags behind it.
    """
    deduplicated = events.filter("event_time IS NOT NULL").distinct()
    sliced = RangeSlices.of(events, ["seq"]).assign(deduplicated, ["seq"])
    with_max_time = with_running_aggregates(
        sliced, [], ["seq"], before={"newest_time": ("max", "event_time")}
    )
    lateness = f"{micros_between('event_time', 'newest_time')} AS behind_us"
    return (
        with_max_time.drop(SLICE_COL)
        .selectExpr("*", lateness)
        .filter(f"behind_us > {to_micros(allowed_lateness)}L")
    )


def split_by_lateness(
    events: DataFrame, allowed_lateness: timedelta = DEFAULT_ALLOWANCE
) -> tuple[DataFrame, DataFrame]:
    """Split the events into on-time and late rows, preserving duplicates in both."""
    late_filter = build_key_filter(
        late_events(events.select("seq", "event_time"), allowed_lateness), "seq"
    )
    return late_filter(events, "anti"), late_filter(events, "semi")
