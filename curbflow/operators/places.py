"""Departure and arrival counts per cell over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import QUARTER_HOURS, SlidingWindow
from curbflow.operators.cells import with_center, with_event_cell
from curbflow.operators.cleansing import clean_rides

DEFAULT_THRESHOLD = 3

PLACE_KEYS = ("is_start", "cell_id")
WINDOW_PLACE_KEYS = ("window_start", *PLACE_KEYS)


def placed_events(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Clean ride events and add the `cell_id` of each event's location."""
    return with_event_cell(clean_rides(rides, grid), grid)


def count_by_window(
    events: DataFrame, window: SlidingWindow = QUARTER_HOURS
) -> DataFrame:
    """Count the output of `placed_events` per window, direction and cell.

    Events are pre-aggregated per pane, and only those counts are exploded into the overlapping
    windows. `leading_count` counts the events in a window that the next window does not cover.
    """
    pane_counts = events.groupBy(
        F.expr(f"{window.pane('event_time')} AS pane"), *PLACE_KEYS
    ).agg(F.expr("count(*) AS events"))
    is_leading_pane = f"unix_micros(pane) < start + {window.slide_us}L"
    return (
        pane_counts.selectExpr("*", f"explode({window.starts('pane')}) AS start")
        .groupBy(F.expr("timestamp_micros(start) AS window_start"), *PLACE_KEYS)
        .agg(
            F.expr("sum(events) AS ride_count"),
            F.expr(f"sum(IF({is_leading_pane}, events, 0)) AS leading_count"),
        )
        .withColumn("window_end", F.expr(window.end("window_start")))
        .select(
            "window_start", "window_end", *PLACE_KEYS, "ride_count", "leading_count"
        )
    )


def validate_threshold(threshold: int) -> None:
    """Raise ValueError unless the popularity threshold is a non-negative integer."""
    if not isinstance(threshold, int) or threshold < 0:
        raise ValueError(
            f"the threshold must be a whole number from 0, not {threshold!r}"
        )


def filter_above_threshold(
    counts: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the counts that are strictly above `threshold`."""
    validate_threshold(threshold)
    return counts.filter(f"ride_count > {threshold}")


def build_popular_places_report(
    counts: DataFrame, threshold: int, grid: Grid = CITY
) -> DataFrame:
    """Return the window counts above `threshold`, with each cell's centre coordinates."""
    return with_center(filter_above_threshold(counts, threshold), grid).select(
        "window_start", "window_end", *PLACE_KEYS, "lon", "lat", "ride_count"
    )


def popular_places(
    rides: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    grid: Grid = CITY,
    window: SlidingWindow = QUARTER_HOURS,
) -> DataFrame:
    """Return the cells whose departure or arrival count in a window exceeds `threshold`."""
    return build_popular_places_report(
        count_by_window(placed_events(rides, grid), window), threshold, grid
    )
