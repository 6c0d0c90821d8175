"""Alerts for rides whose route crosses a cell with an active accident.

The two causes are not symmetric. A START raises one alert per blocked cell, regardless of how many
accidents block it, while every onset raises an alert for every ride active in its cell. Repeated
events raise repeated alerts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.columns import quoted
from curbflow.functions.grid import CITY, Grid
from curbflow.operators.accidents import AccidentLog
from curbflow.operators.activity import RideActivity
from curbflow.operators.cells import explode_route_cells
from curbflow.operators.cleansing import CLEARANCE, POINT_COLUMNS, START, clean_rides
from curbflow.operators.range_join import join_on_time_range
from curbflow.operators.skew import detect_hot_keys

_WORKING_COLUMNS = ("kind", *POINT_COLUMNS, "closed_time", "closed_seq")


def alerts(
    rides: DataFrame,
    accidents: DataFrame,
    grid: Grid = CITY,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Return all alerts for a history: `cell_id`, the START's columns, `alert_time` and `cause`."""
    accident_log = AccidentLog.of(accidents, grid, max_age)
    start_alerts = build_start_alerts(clean_rides(rides, grid), accident_log)
    return start_alerts.unionByName(
        build_onset_alerts(
            build_ride_periods(rides, accident_log), accident_log.onsets, accident_log
        )
    )


def build_ride_periods(rides: DataFrame, accident_log: AccidentLog) -> DataFrame:
    """Build activity periods from raw rides. Cells irrelevant to `accident_log` may be pruned."""
    events = clean_rides(rides, accident_log.grid)
    activity = RideActivity(
        events,
        accident_log.grid,
        detect_hot_keys(rides, "ride_id"),
        accident_log.may_be_blocked,
    )
    return activity.periods(accident_log.max_age)


def build_start_alerts(events: DataFrame, accident_log: AccidentLog) -> DataFrame:
    """Return one alert per START in the clean `events` and route cell blocked at that time."""
    # A cell's blocked intervals do not overlap, so a START matches at most one. On equal timestamps
    # a START is ordered after an onset and before a clearance.
    blocked = accident_log.levels().filter("active > 0")
    blocked_intervals = blocked.selectExpr(
        "cell_id",
        f"unix_micros(event_time) + int(kind = {CLEARANCE}) AS _from",
        f"unix_micros(following.event_time) - int(following.kind != {CLEARANCE}) AS _to",
    )
    matches = join_on_time_range(
        events.filter(f"kind = {START}"),
        "unix_micros(event_time)",
        blocked_intervals,
        "_from",
        "_to",
        "cell_id",
        smaller="periods",
        broadcast=accident_log.fits_broadcast,
        expand=accident_log.crossed_by,
    )
    return _as_alerts(matches, events, "event_time", "ride_start")


def build_onset_alerts(
    periods: DataFrame,
    onsets: DataFrame,
    accident_log: AccidentLog,
    **onset_columns: str,
) -> DataFrame:
    """Return one alert per accident onset and ride period active in its cell at that time.

    `onsets` must come from `accident_log`. `onset_columns` maps extra output column names to SQL
    expressions evaluated on the onset.
    """
    extra_exprs = [f"{expr} AS {name}" for name, expr in onset_columns.items()]
    matches = join_on_time_range(
        onsets.selectExpr("cell_id", "event_time AS _onset_time", *extra_exprs),
        "unix_micros(_onset_time)",
        periods,
        "unix_micros(event_time) + 1",
        "unix_micros(closed_time)",
        "cell_id",
        smaller="instants",
        broadcast=accident_log.fits_broadcast,
        expand=accident_log.crossed_by,
    )
    return _as_alerts(matches, periods, "_onset_time", "accident_onset", *onset_columns)


def build_all_clear_notices(periods: DataFrame, accident_log: AccidentLog) -> DataFrame:
    """Return one notice per clearance that unblocks a cell and ride period then active in it."""
    clearances = accident_log.levels().filter("active = 0")
    matches = join_on_time_range(
        clearances.selectExpr(
            "cell_id", "event_time AS cleared_time", "seq AS cleared_seq"
        ),
        "unix_micros(cleared_time)",
        periods,
        "unix_micros(event_time)",
        "unix_micros(closed_time) - 1",
        "cell_id",
        smaller="instants",
        broadcast=accident_log.fits_broadcast,
        expand=accident_log.crossed_by,
    )
    return matches.selectExpr(
        "cleared_seq", "ride_id", "cell_id", "cleared_time", "seq AS start_seq"
    )


def compute_occupancy(
    open_rides: DataFrame, open_accidents: DataFrame, grid: Grid = CITY
) -> DataFrame:
    """Return the count and earliest start time of the open ride and accident periods per cell."""
    rides = explode_route_cells(open_rides, grid).selectExpr(
        "cell_id", "event_time AS start"
    )
    accidents = open_accidents.selectExpr("cell_id", "event_time AS onset")
    return (
        rides.unionByName(accidents, allowMissingColumns=True)
        .groupBy("cell_id")
        .agg(
            F.expr("count(start) AS active_rides"),
            F.expr("count(onset) AS active_accidents"),
            F.expr("min(start) AS oldest_start"),
            F.expr("min(onset) AS oldest_onset"),
        )
    )


def _as_alerts(
    matches: DataFrame, rides: DataFrame, time_col: str, cause: str, *extra_columns: str
) -> DataFrame:
    ride_columns = [
        quoted(name) for name in rides.columns if name not in _WORKING_COLUMNS
    ]
    return matches.selectExpr(
        "cell_id",
        *ride_columns,
        f"{time_col} AS alert_time",
        f"'{cause}' AS cause",
        *extra_columns,
    )
