"""Pair ride events into trips.

A trip is a START immediately followed by an END for the same ride id. The latest START is therefore
used, an END without a START is ignored, and ride ids can be reused.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from curbflow.functions import measures
from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import to_micros, add_micros
from curbflow.operators.cleansing import (
    END,
    EVENT_ORDER,
    POINT_COLUMNS,
    START,
    clean_rides,
)
from curbflow.operators.ordering import with_neighbours
from curbflow.operators.skew import HotKeys, detect_hot_keys, per_key

SPEED_COLUMNS = ("ride_id", "start_time", "end_time", "avg_speed")

# The reason a trip is implausible, or null if it passes every check.
IMPLAUSIBLE_REASON_EXPR = f"""CASE
    WHEN NOT {measures.is_usable_distance("travel_distance")} THEN 'bad_distance'
    WHEN duration_ms < {measures.MIN_TRIP_MS} THEN 'too_short'
    WHEN duration_ms > {measures.MAX_TRIP_MS} THEN 'too_long'
    WHEN avg_speed > {measures.MAX_SPEED} THEN 'too_fast' END"""


def with_adjacent_events(
    events: DataFrame,
    order: Sequence[str] = EVENT_ORDER,
    hot: HotKeys | None = None,
    merge_copies: bool = False,
) -> DataFrame:
    """Link each complete event to its ride id's adjacent events via `previous_*` and `next_*`."""
    neighbour_cols = [
        *EVENT_ORDER,
        *(name for name in POINT_COLUMNS if name in events.columns),
    ]
    return per_key(
        events,
        "ride_id",
        order,
        lambda df: with_neighbours(df, ["ride_id"], order, neighbour_cols),
        hot,
        merge_copies,
    )


def extract_trips(linked_events: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract trips from linked events, with the START's coordinates and the END's `extra_cols`."""
    duration = measures.duration_ms("previous_event_time", "event_time")
    return linked_events.filter(f"kind = {END} AND previous_kind = {START}").selectExpr(
        *extra_cols,
        "ride_id",
        "previous_event_time AS start_time",
        "previous_seq AS start_seq",
        "event_time AS end_time",
        "seq AS end_seq",
        "travel_distance",
        f"{duration} AS duration_ms",
        f"{measures.speed('travel_distance', duration)} AS avg_speed",
        *(
            f"previous_{name} AS {name}"
            for name in POINT_COLUMNS
            if name in linked_events.columns
        ),
    )


def get_pending_starts(linked_events: DataFrame) -> DataFrame:
    """Return the START events that have no subsequent event yet."""
    return linked_events.filter(f"kind = {START} AND next_kind IS NULL")


def get_unpaired_events(linked_events: DataFrame) -> DataFrame:
    """Return the distinct linked events that are not part of a trip, each with a reason."""
    reason = f"""CASE
        WHEN kind = {START} AND next_kind = {START} THEN 'superseded_start'
        WHEN kind = {START} AND next_kind IS NULL THEN 'open_start'
        WHEN kind = {END} AND previous_kind IS NULL THEN 'orphan_end'
        WHEN kind = {END} AND previous_kind = {END} THEN 'repeated_end' END AS reason"""
    return linked_events.selectExpr("seq", "ride_id", "event_time", reason).filter(
        "reason IS NOT NULL"
    )


def classify_start_outcomes(linked_events: DataFrame, max_age: timedelta) -> DataFrame:
    """Classify each distinct START as completed, superseded or expired after `max_age`."""
    deadline = add_micros("event_time", to_micros(max_age))
    return linked_events.filter(f"kind = {START}").selectExpr(
        "*",
        f"""CASE WHEN next_event_time <= {deadline}
            THEN IF(next_kind = {END}, 'completed', 'superseded') ELSE 'expired' END AS outcome""",
        f"least(next_event_time, {deadline}) AS closed_time",
    )


def filter_within_max_age(trips_df: DataFrame, max_age: timedelta | None) -> DataFrame:
    """Keep the trips that end within `max_age` of their start, or all trips if it is None."""
    if max_age is None:
        return trips_df
    return trips_df.filter(
        f"end_time <= {add_micros('start_time', to_micros(max_age))}"
    )


def trips(
    rides: DataFrame, grid: Grid = CITY, max_age: timedelta | None = None
) -> DataFrame:
    """Return all trips inside the city, with duration, distance, average speed and coordinates."""
    events = clean_rides(rides, grid).select(
        "ride_id", *EVENT_ORDER, "travel_distance", *POINT_COLUMNS
    )
    return filter_within_max_age(
        extract_trips(
            with_adjacent_events(events, hot=detect_hot_keys(rides, "ride_id"))
        ),
        max_age,
    )


def filter_plausible_trips(trips_df: DataFrame) -> DataFrame:
    """Keep the trips with a plausible distance, duration and speed."""
    return trips_df.filter(f"({IMPLAUSIBLE_REASON_EXPR}) IS NULL AND avg_speed > 0")
