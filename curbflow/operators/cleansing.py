"""Geofencing and validation that produce the clean events used by all other operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.measures import is_finite

# Event kinds, in tie-break order for equal timestamps. Opening events sort first, so periods that
# share only an endpoint still overlap.
ONSET, START, END, CLEARANCE = range(4)

EVENT_ORDER = ("event_time", "kind", "seq")
POINT_COLUMNS = ("start_x", "start_y", "end_x", "end_y")

IS_COMPLETE = (
    "(ride_id IS NOT NULL AND event_time IS NOT NULL AND is_start IS NOT NULL)"
)
HAS_POSITION = f"({' AND '.join(map(is_finite, ['start_lon', 'start_lat', 'end_lon', 'end_lat']))})"


def is_inside(grid: Grid = CITY) -> str:
    """Return a SQL predicate for ride events that both start and end in the city."""
    return f"({grid.contains('start_lon', 'start_lat')} AND {grid.contains('end_lon', 'end_lat')})"


def geofence(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Keep the events that both start and end in the city. Each event is checked independently."""
    return rides.filter(is_inside(grid))


def with_verdict(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Add `verdict`: 'kept' if the event passes `geofence`, else the first rejection reason."""
    verdict = f"""CASE WHEN NOT {HAS_POSITION} THEN 'no_position'
        WHEN NOT {grid.contains("start_lon", "start_lat")} THEN 'start_outside'
        WHEN NOT {grid.contains("end_lon", "end_lat")} THEN 'end_outside'
        ELSE 'kept' END"""
    return rides.withColumn("verdict", F.expr(verdict))


def filter_complete_events(rides: DataFrame) -> DataFrame:
    """Keep the events with non-null `ride_id`, `event_time` and `is_start`, and add `kind`."""
    return rides.filter(IS_COMPLETE).selectExpr(
        "*", f"IF(is_start, {START}, {END}) AS kind"
    )


def with_points(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Add the grid coordinates of each event's start and end."""
    return rides.selectExpr(
        "*",
        f"{grid.x('start_lon')} AS start_x",
        f"{grid.y('start_lat')} AS start_y",
        f"{grid.x('end_lon')} AS end_x",
        f"{grid.y('end_lat')} AS end_y",
    )


def clean_rides(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Return complete in-city ride events with `kind` and their start and end grid coordinates."""
    return with_points(filter_complete_events(geofence(rides, grid)), grid)


def distinct_starts(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Return deduplicated clean STARTs: `start_seq`, `ride_id`, `start_time` and grid points."""
    starts = clean_rides(rides, grid).filter("is_start")
    return starts.selectExpr(
        "seq AS start_seq", "ride_id", "event_time AS start_time", *POINT_COLUMNS
    ).distinct()


def clean_accidents(accidents: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Return complete in-city accident events with `kind`, grid coordinates and `cell_id`."""
    is_complete = (
        "accident_id IS NOT NULL AND event_time IS NOT NULL AND is_cleared IS NOT NULL"
    )
    return accidents.filter(
        f"{grid.contains('lon', 'lat')} AND {is_complete}"
    ).selectExpr(
        "accident_id",
        "event_time",
        f"IF(is_cleared, {CLEARANCE}, {ONSET}) AS kind",
        "seq",
        f"{grid.x('lon')} AS x",
        f"{grid.y('lat')} AS y",
        f"{grid.cell_at('lon', 'lat')} AS cell_id",
    )
