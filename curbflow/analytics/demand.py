"""Pickup and drop-off demand by location and time.

`counts` is the output of `places.count_by_window`, and `placed_events` of `places.placed_events`.
Events are aggregated first, so window partition sizes are bounded by the grid and the time range.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOURS,
    SlidingWindow,
    floor_to,
    to_micros,
    micros_between,
    utc_day,
)
from curbflow.operators.cells import explode_route_tiles
from curbflow.operators.cleansing import END, EVENT_ORDER, POINT_COLUMNS, START
from curbflow.operators.ordering import window_clause, with_running_aggregates
from curbflow.operators.places import (
    DEFAULT_THRESHOLD,
    PLACE_KEYS,
    filter_above_threshold,
)
from curbflow.operators.skew import RangeSlices
from curbflow.sources.scratch import materialize


def compute_threshold_curve(counts: DataFrame) -> DataFrame:
    """Count the groups and cells that would pass each observed ride count used as a threshold."""
    per_cell = counts.groupBy(*PLACE_KEYS, F.expr("ride_count AS threshold")).count()
    is_peak = (
        "threshold = max(threshold) OVER (PARTITION BY is_start, cell_id) AS is_peak"
    )
    histogram = (
        per_cell.selectExpr("*", is_peak)
        .groupBy("is_start", "threshold")
        .agg(F.expr("sum(count) AS groups_at"), F.expr("count_if(is_peak) AS peaks"))
    )
    sums_above = {"groups_above": ("sum", "groups_at"), "cells_above": ("sum", "peaks")}
    return with_running_aggregates(
        histogram, ["is_start"], ["threshold"], after=sums_above
    ).drop("peaks")


def get_top_places(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` busiest cells per window and direction, breaking ties by lowest id."""
    rank_window = window_clause(
        ["window_start", "is_start"], ["ride_count DESC", "cell_id"]
    )
    return counts.selectExpr(
        "window_start",
        "is_start",
        f"row_number() {rank_window} AS place_rank",
        "cell_id",
        "ride_count",
    ).filter(f"place_rank <= {top_n}")


def merge_popular_windows(
    counts: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    window: SlidingWindow = QUARTER_HOURS,
) -> DataFrame:
    """Merge each run of a place's consecutive popular windows into one row (gaps and islands)."""
    row_number = f"row_number() {window_clause(PLACE_KEYS, ['window_start'])}"
    runs = filter_above_threshold(counts, threshold).selectExpr(
        "*", f"unix_micros(window_start) - {row_number} * {window.slide_us}L AS run"
    )
    # Count each event once, in the last window of the run that contains it.
    event_count = "sum(leading_count) + max_by(ride_count - leading_count, window_start) AS events"
    return (
        runs.groupBy("cell_id", "is_start", "run")
        .agg(
            F.expr("min(window_start) AS episode_start"),
            F.expr("max(window_end) AS episode_end"),
            F.expr("count(*) AS windows"),
            F.expr("max(ride_count) AS peak_count"),
            F.expr(
                "min_by(window_start, struct(-ride_count, window_start)) AS peak_start"
            ),
            F.expr(event_count),
        )
        .drop("run")
    )


def detect_surges(
    placed_events: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    factor: int = 3,
    slot_duration: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Find popular slots exceeding `factor` times the place's mean for that time on other days."""
    slot_start = F.expr(
        f"{floor_to('event_time', to_micros(slot_duration))} AS slot_start"
    )
    slot_counts = materialize(
        placed_events.groupBy(slot_start, *PLACE_KEYS).agg(
            F.expr("count(*) AS ride_count")
        )
    )
    other_days = slot_counts.selectExpr(
        f"count(DISTINCT {utc_day('slot_start')}) - 1"
    ).scalar()
    time_of_day_window = (
        f"OVER (PARTITION BY is_start, cell_id, pmod(unix_micros(slot_start), {DAY}L))"
    )
    with_totals = slot_counts.selectExpr(
        "*", f"sum(ride_count) {time_of_day_window} - ride_count AS elsewhen"
    )
    return (
        filter_above_threshold(with_totals, threshold)
        .withColumn("other_days", other_days)
        .filter(f"ride_count * other_days > {factor} * elsewhen")
        .selectExpr(
            "slot_start", *PLACE_KEYS, "ride_count", "elsewhen / other_days AS baseline"
        )
    )


def compute_net_flow(placed_events: DataFrame) -> DataFrame:
    """Compute hourly arrivals minus departures per cell, with the cell's running balance."""
    hourly_counts = placed_events.groupBy(
        "cell_id", F.expr(f"{floor_to('event_time', HOUR)} AS hour_start")
    ).agg(
        F.expr("count_if(is_start) AS departures"),
        F.expr("count_if(NOT is_start) AS arrivals"),
    )
    return hourly_counts.selectExpr(
        "*",
        "arrivals - departures AS net_flow",
        f"sum(arrivals - departures) {window_clause(['cell_id'], ['hour_start'])} AS balance",
    )


def build_heatmap(
    events: DataFrame, grid: Grid = CITY, zoom_levels: int = 7
) -> DataFrame:
    """Count the departures, arrivals and route crossings of clean events per tile.

    The tile size doubles at each zoom level.
    """
    zoomed = events.selectExpr(
        "is_start",
        # An END counts only at its destination, so collapse its route to that point.
        "IF(is_start, start_x, end_x) AS start_x",
        "IF(is_start, start_y, end_y) AS start_y",
        *POINT_COLUMNS[2:],
        f"explode(sequence(0, {zoom_levels - 1})) AS zoom",
    ).selectExpr("*", f"shiftleft({grid.cell_size}L, zoom) AS size")
    with_origin_tile = zoomed.selectExpr(
        "*", "start_x div size AS home_x", "start_y div size AS home_y"
    )
    return (
        explode_route_tiles(with_origin_tile, "size")
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.expr(
                "count_if(is_start AND tile_x = home_x AND tile_y = home_y) AS departures"
            ),
            F.expr("count_if(NOT is_start) AS arrivals"),
            F.expr("count_if(is_start) AS crossings"),
        )
    )


def find_next_pickups(placed_events: DataFrame) -> DataFrame:
    """For each distinct drop-off, find its cell's next strictly later pickup and the wait time."""
    events = placed_events.select("cell_id", "ride_id", *EVENT_ORDER)
    sliced = RangeSlices.of(events, EVENT_ORDER).assign(events.distinct(), EVENT_ORDER)
    pickup_agg = ("min", f"IF(kind = {START}, struct(event_time, seq), NULL)")
    with_next_pickup = with_running_aggregates(
        sliced, ["cell_id"], EVENT_ORDER, after={"pickup": pickup_agg}
    )
    return with_next_pickup.filter(f"kind = {END}").selectExpr(
        "seq",
        "ride_id",
        "event_time",
        "cell_id",
        "pickup.seq AS next_seq",
        f"{micros_between('event_time', 'pickup.event_time')} AS wait_us",
    )
