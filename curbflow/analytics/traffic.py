"""Traffic flow and speed analytics. `trips` arguments are the trips built by `operators.trips`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import floor_to, to_micros, utc_hour
from curbflow.operators.cells import explode_route_cells
from curbflow.operators.cleansing import POINT_COLUMNS
from curbflow.operators.ordering import with_running_aggregates
from curbflow.operators.percentiles import exact_percentiles
from curbflow.operators.skew import RangeSlices
from curbflow.sources.scratch import materialize

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_SPEED_ACCURACY = 1000


def compute_district_flows(trips: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Compute trip count, exact median and p90 duration, and mean speed per district pair."""
    district_trips = trips.selectExpr(
        f"{grid.district('start_x', 'start_y')} AS from_district",
        f"{grid.district('end_x', 'end_y')} AS to_district",
        "duration_ms",
        "avg_speed",
    )
    group_keys = ["from_district", "to_district"]
    flows = exact_percentiles(
        district_trips,
        group_keys,
        "duration_ms",
        {"median_ms": 50, "p90_ms": 90},
        sums={"speeds": "avg_speed"},
    )
    return flows.selectExpr(
        *group_keys,
        "count AS trips",
        "median_ms",
        "p90_ms",
        "speeds / count AS mean_speed",
    )


def build_speed_map(trips: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Compute mean speed per route cell and hour of day, and its ratio to the cell's all-day mean."""
    routes = trips.selectExpr(
        *POINT_COLUMNS, "avg_speed", f"{utc_hour('start_time')} AS hour_of_day"
    )
    hourly_stats = (
        explode_route_cells(routes, grid)
        .groupBy("cell_id", "hour_of_day")
        .agg(F.expr("count(*) AS trips"), F.expr("sum(avg_speed) AS speeds"))
    )
    all_day_mean = "sum(speeds) OVER (PARTITION BY cell_id) / sum(trips) OVER (PARTITION BY cell_id)"
    return hourly_stats.selectExpr(
        "* EXCEPT (speeds)",
        "speeds / trips AS mean_speed",
        f"speeds / trips / ({all_day_mean}) AS relative_speed",
    )


def estimate_speed_quantiles(trips: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Estimate p10, p50 and p90 speed per starting district and hour of day."""
    speed_stats = trips.groupBy(
        F.expr(f"{grid.district('start_x', 'start_y')} AS district"),
        F.expr(f"{utc_hour('start_time')} AS hour_of_day"),
    ).agg(
        F.expr("count(*) AS trips"),
        F.expr(
            f"percentile_approx(avg_speed, array(0.1, 0.5, 0.9), {_SPEED_ACCURACY}) AS q"
        ),
    )
    return speed_stats.selectExpr(
        "* EXCEPT (q)", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
    )


def count_trips_in_progress(
    trips: DataFrame, slot: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count started, ended and peak concurrent trips per time slot, and those active at its end."""
    events = trips.selectExpr(
        "stack(2, start_time, 1, 0, end_time, 0, 1) AS (time, started, ended)"
    )
    counts_by_time = materialize(
        events.groupBy("time").agg(
            F.expr("sum(started) AS started"), F.expr("sum(ended) AS ended")
        )
    )
    sliced = RangeSlices.of(counts_by_time, ["time"]).assign(counts_by_time, ["time"])
    concurrency = with_running_aggregates(
        sliced, [], ["time"], before={"before": ("sum", "started - ended")}
    )
    concurrency = concurrency.selectExpr(
        "*",
        "before + started - ended AS after",
        f"{floor_to('time', to_micros(slot))} AS slot_start",
    )
    return concurrency.groupBy("slot_start").agg(
        F.expr("sum(started) AS started"),
        F.expr("sum(ended) AS ended"),
        F.expr("max_by(after, time) AS under_way"),
        F.expr("max(IF(time > slot_start, greatest(before, after), after)) AS peak"),
    )


def find_shareable_trips(
    trips: DataFrame, grid: Grid = CITY, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find trips starting within `max_gap` of another from the same cell to the same district.

    A sweep line avoids a self-join. Each trip defines an interval around its start time, so one
    ordered pass counts the open intervals and finds the nearest earlier and later start.
    """
    starts = trips.selectExpr(
        "start_seq",
        "ride_id",
        "unix_micros(start_time) AS start_us",
        f"{grid.cell('start_x', 'start_y')} AS cell_id",
        f"{grid.district('end_x', 'end_y')} AS district",
    )
    max_gap_us = f"{to_micros(max_gap)}L"
    sweep_events = materialize(starts).selectExpr(
        "*", "explode(array(-1, 0, 1)) AS side"
    )
    sweep_events = sweep_events.selectExpr(
        "* EXCEPT (start_us)", f"start_us + side * {max_gap_us} AS at"
    )
    sort_keys = ["at", "side", "start_seq"]
    running_stats = with_running_aggregates(
        RangeSlices.of(sweep_events, sort_keys).assign(sweep_events, sort_keys),
        ["cell_id", "district"],
        sort_keys,
        # Bitwise NOT makes max() pick the lowest seq when timestamps tie.
        before={
            "offers": ("sum", "-side"),
            "earlier": ("max", "IF(side = 0, struct(at, ~start_seq AS inverse), NULL)"),
        },
        after={"later": ("min", "IF(side = 0, struct(at, start_seq), NULL)")},
    )
    nearest_seq = """least(
        IF(earlier IS NULL, NULL, struct(at - earlier.at AS gap, ~earlier.inverse AS seq)),
        IF(later IS NULL, NULL, struct(later.at - at AS gap, later.start_seq AS seq))).seq"""
    return running_stats.filter("side = 0 AND offers > 1").selectExpr(
        "start_seq",
        "ride_id",
        "timestamp_micros(at) AS start_time",
        "offers - 1 AS partners",
        f"{nearest_seq} AS nearest_seq",
    )
