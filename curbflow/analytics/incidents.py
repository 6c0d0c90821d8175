"""Accident impact on rides: affected rides, exposure time and delays."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import (
    BEGINNING_OF_TIME,
    END_OF_TIME,
    MINUTE,
    micros_between,
    utc_hour,
)
from curbflow.operators.accidents import AccidentLog
from curbflow.operators.activity import RideActivity
from curbflow.operators.cells import explode_route_cells, explode_route_tiles
from curbflow.operators.cleansing import EVENT_ORDER, ONSET, POINT_COLUMNS, clean_rides
from curbflow.operators.ordering import with_neighbours, with_running_aggregates
from curbflow.operators.range_join import join_on_time_range
from curbflow.operators.skew import (
    COPY_COUNT_COL,
    COPY_INDEX_COL,
    SLICE_COL,
    RangeSlices,
    detect_hot_keys,
    join_skewed,
    build_key_filter,
    per_key,
    expand_duplicates,
)
from curbflow.session import BROADCAST_ROWS, limit, overridden, estimate_task_count
from curbflow.sources.scratch import materialize

# Truncate `at` to whole minutes, clamping it so that time differences cannot overflow.
_FLOOR_TO_MINUTE = (
    f"least(greatest(at, {BEGINNING_OF_TIME}L), {END_OF_TIME}L) div {MINUTE} * {MINUTE}"
)


def build_timeline(rides: DataFrame, log: AccidentLog) -> DataFrame:
    """Build the ordered history of every cell with an accident, with active counts after each event.

    The task count scales with the event count, so a longer history does not increase task size.
    """
    num_tasks = estimate_task_count(rides.sparkSession, rides.count() + log.size)
    events = clean_rides(rides, log.grid).select(
        "ride_id", *EVENT_ORDER, *POINT_COLUMNS
    )
    hot_keys = detect_hot_keys(rides, "ride_id")
    slices = RangeSlices.of(
        events.unionByName(log.events, allowMissingColumns=True), EVENT_ORDER, num_tasks
    )
    common_cols = ["cell_id", *EVENT_ORDER, SLICE_COL, COPY_COUNT_COL]

    shuffle_conf = {
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(rides.sparkSession, shuffle_conf):
        ride_changes = RideActivity(
            events, log.grid, hot_keys, log.may_be_blocked
        ).changes()
        crossings = log.crossed_by(
            materialize(slices.assign(ride_changes, EVENT_ORDER))
        )
    accident_cells = log.events.select("cell_id").distinct()
    ride_events = join_skewed(
        crossings, accident_cells, ["cell_id"], "semi", log.fits_broadcast
    ).selectExpr(
        *common_cols, "ride_id AS entity_id", "change AS rides", "0 AS accidents"
    )
    accident_events = slices.assign(log.activity.changes(), EVENT_ORDER).selectExpr(
        *common_cols, "accident_id AS entity_id", "0 AS rides", "change AS accidents"
    )
    preceding_sums = {
        "steps": ("sum", COPY_COUNT_COL),
        "active_rides": ("sum", "rides"),
        "active_accidents": ("sum", "accidents"),
    }
    timeline = ride_events.unionByName(accident_events)
    running_totals = with_running_aggregates(
        timeline, ["cell_id"], EVENT_ORDER, preceding_sums, slices=slices
    )
    has_many_duplicates = bool(
        (hot_keys and detect_hot_keys(rides, "seq")) or log.hot("seq")
    )
    return expand_duplicates(running_totals, has_many_duplicates).selectExpr(
        "cell_id",
        f"steps + {COPY_INDEX_COL} AS step",
        "event_time",
        "array('onset', 'start', 'end', 'cleared')[kind] AS kind",
        "entity_id",
        "seq",
        "active_rides + rides AS active_rides",
        "active_accidents + accidents AS active_accidents",
    )


def find_unmatched_reports(log: AccidentLog) -> DataFrame:
    """Return distinct accident events that neither start nor end a closed period, with a `reason`.

    'never_cleared' events matter most, since they alert every later ride through their cell.
    """
    columns = ["seq", "accident_id", "event_time", "cell_id"]
    open_periods = log.periods.filter("closed_time IS NULL")
    noop_events = log.activity.changes().filter("change = 0")
    return open_periods.selectExpr(*columns, "'never_cleared' AS reason").union(
        noop_events.selectExpr(
            *columns, f"IF(kind = {ONSET}, 'repeated_onset', 'orphan_clearance')"
        )
    )


def join_overlapping_periods(ride_periods: DataFrame, log: AccidentLog) -> DataFrame:
    """Join ride periods to the accident periods that overlap them in time in the same cell.

    If two periods overlap, one starts within the other. `caught` is true if the ride started first.
    """
    rides = ride_periods.selectExpr(
        *POINT_COLUMNS,
        "ride_id",
        "seq AS start_seq",
        "event_time AS start_time",
        "closed_time AS end_time",
    )
    accidents = log.periods.selectExpr(
        "cell_id",
        "accident_id",
        "seq AS onset_seq",
        "event_time AS onset_time",
        "closed_time",
    )
    start_us = "unix_micros(start_time)"
    onset_us = "unix_micros(onset_time)"
    starts_during_accident = join_on_time_range(
        rides,
        start_us,
        accidents,
        onset_us,
        "unix_micros(closed_time)",
        "cell_id",
        smaller="periods",
        broadcast=log.fits_broadcast,
        expand=log.crossed_by,
    )
    onsets_during_ride = join_on_time_range(
        accidents,
        onset_us,
        rides,
        f"{start_us} + 1",
        "unix_micros(end_time)",
        "cell_id",
        smaller="instants",
        broadcast=log.fits_broadcast,
        expand=log.crossed_by,
    )
    return starts_during_accident.unionByName(onsets_during_ride).selectExpr(
        "cell_id",
        "start_seq",
        "onset_seq",
        "ride_id",
        "accident_id",
        "greatest(start_time, onset_time) AS overlap_start",
        "least(end_time, closed_time) AS overlap_end",
        "start_time < onset_time AS caught",
    )


def compute_accident_impact(ride_periods: DataFrame, log: AccidentLog) -> DataFrame:
    """For each accident period, count the rides active at its onset and those starting during it.

    Both counts are differences of per-cell running totals, which avoids pairing rides with
    accidents. A ride id is overcounted once for each *pause* (a gap between two of its periods)
    that the accident spans, so those are subtracted from `ride_ids`.
    """
    rides = materialize(
        ride_periods.selectExpr(
            *POINT_COLUMNS,
            "ride_id",
            "seq",
            "unix_micros(event_time) AS opened",
            "unix_micros(closed_time) AS closed",
        )
    )
    accidents = materialize(
        log.periods.selectExpr(
            "seq AS onset_seq",
            "accident_id",
            "cell_id",
            "event_time AS onset_time",
            "unix_micros(event_time) AS first",
            "unix_micros(closed_time) AS last",
        )
    )
    repeated_ids = rides.groupBy("ride_id").count().filter("count > 1")
    pause_candidates = build_key_filter(repeated_ids, "ride_id")(rides, "semi")
    pauses = materialize(
        _with_pauses(log.crossed_by(pause_candidates)).filter("paused IS NOT NULL")
    )
    totals = _running_totals_at_accidents(accidents, rides, pauses, log)
    cleared_accidents = accidents.filter("last IS NOT NULL")
    spanned_pauses = join_on_time_range(
        pauses,
        "paused",
        cleared_accidents,
        "first",
        "last",
        "cell_id",
        smaller="periods",
        broadcast=log.fits_broadcast,
    )
    spanned_pauses = (
        spanned_pauses.filter("opened <= last")
        .groupBy("onset_seq")
        .agg(F.count("*").alias("pauses"))
    )
    return totals.join(spanned_pauses, "onset_seq", "left").selectExpr(
        "onset_seq",
        "accident_id",
        "cell_id",
        "onset_time",
        "before.opened - before.closed AS caught",
        "after.opened - before.opened AS entered",
        "caught + entered - nvl2(last, nvl(pauses, 0), after.paused - before.paused) AS ride_ids",
    )


def _with_pauses(crossings: DataFrame) -> DataFrame:
    """Return each period's `opened` time and the previous close (`paused`) for its ride and cell."""
    periods = materialize(
        crossings.select("cell_id", "ride_id", "seq", "opened", "closed")
    )
    keys = ["ride_id", "cell_id"]
    order = ["opened", "seq"]
    add_lag = partial(with_neighbours, keys=keys, order=order, columns=["closed"])
    lagged = per_key(periods, "ride_id", order, add_lag)
    return lagged.selectExpr("cell_id", "opened", "previous_closed AS paused")


def _running_totals_at_accidents(
    accidents: DataFrame, rides: DataFrame, pauses: DataFrame, log: AccidentLog
) -> DataFrame:
    """Compute running opened, closed and paused period counts `before` and `after` each accident."""
    counter_cols = ("opened", "closed", "paused")
    order = ["at", "turn"]
    boundaries = f"stack(2, first, 0, nvl(last, {2**63 - 1}), 2) AS (at, turn)"
    probes = accidents.selectExpr("*", boundaries)
    pause_counts = pauses.groupBy("cell_id", F.expr("paused AS at")).agg(
        F.expr("count(*) AS paused")
    )
    deltas = _aggregate_period_deltas(probes, rides, log).unionByName(
        pause_counts, allowMissingColumns=True
    )
    timeline = materialize(
        deltas.withColumn("turn", F.lit(1)).unionByName(
            probes, allowMissingColumns=True
        )
    )
    sums = {name: ("sum", name) for name in counter_cols}
    totals = with_running_aggregates(
        RangeSlices.of(timeline, order).assign(timeline, order),
        ["cell_id"],
        order,
        sums,
    )
    state = F.struct(*counter_cols)
    return (
        totals.filter("turn != 1")
        .groupBy(accidents.columns)
        .agg(
            F.min_by(state, "turn").alias("before"),
            F.max_by(state, "turn").alias("after"),
        )
    )


def _aggregate_period_deltas(
    probes: DataFrame, rides: DataFrame, log: AccidentLog
) -> DataFrame:
    """Count ride periods `opened` and `closed` per cell, at the time resolution `probes` require.

    Events between two minutes that contain a probe are pre-aggregated into one row before the
    shuffle. Timestamps within such a minute stay exact, so a burst of accidents adds only one row
    to the join.
    """
    probe_minutes = probes.selectExpr(
        "cell_id", f"{_FLOOR_TO_MINUTE} AS minute"
    ).distinct()
    add_lag = partial(
        with_neighbours, keys=["cell_id"], order=["minute"], columns=["minute"]
    )
    binned_events = join_on_time_range(
        rides.unpivot(list(POINT_COLUMNS), ["opened", "closed"], "step", "at").dropna(
            subset="at"
        ),
        _FLOOR_TO_MINUTE,
        per_key(probe_minutes, "cell_id", ["minute"], add_lag, log.hot("cell_id")),
        f"nvl(previous_minute + 1, {BEGINNING_OF_TIME}L)",
        "minute",
        "cell_id",
        smaller="periods",
        broadcast=log.fits_broadcast,
        expand=log.crossed_by,
    )
    exact_time = F.expr(f"IF({_FLOOR_TO_MINUTE} = minute, at, NULL)")
    deltas = binned_events.groupBy("cell_id", "minute", exact_time).agg(
        F.expr("min(at) AS at"),
        F.expr("count_if(step = 'opened') AS opened"),
        F.expr("count_if(step = 'closed') AS closed"),
    )
    return deltas.select("cell_id", "at", "opened", "closed")


def summarize_accidents_by_cell(ride_periods: DataFrame, log: AccidentLog) -> DataFrame:
    """Summarize each cell's traffic, accident count and rate, and time blocked by cleared accidents."""
    route_cells = explode_route_cells(ride_periods, log.grid)
    crossings = route_cells.groupBy("cell_id").agg(F.expr("count(*) AS crossings"))
    accidents = log.periods.selectExpr("cell_id", "1 AS accidents")
    blocked_durations = (
        log.levels(log.periods.filter("closed_time IS NOT NULL"))
        .filter("active > 0")
        .selectExpr(
            "cell_id",
            f"{micros_between('event_time', 'following.event_time')} AS blocked_us",
        )
    )
    accident_metrics = accidents.unionByName(
        blocked_durations, allowMissingColumns=True
    )
    metrics = crossings.unionByName(accident_metrics, allowMissingColumns=True)
    totals = metrics.groupBy("cell_id").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics.columns[1:])
    )
    return totals.selectExpr(
        "*", "try_divide(accidents * 1000, crossings) AS accidents_per_1000"
    )


def with_alert_count(trips: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the number of `alerts` that each trip's START received."""
    counts = alerts.groupBy(F.expr("seq AS start_seq")).agg(
        F.expr("count(*) AS alerts")
    )
    return trips.join(counts, "start_seq", "left").fillna(0, ["alerts"])


def compute_alerted_delays(
    trips_with_alert_count: DataFrame, grid: Grid = CITY
) -> DataFrame:
    """Compare each alerted trip with the pace of unalerted trips from its district and hour of day.

    `trips_with_alert_count` is the output of `with_alert_count` and is read twice.
    """
    group_keys = ["district", "hour_of_day"]
    keyed_trips = trips_with_alert_count.selectExpr(
        "*",
        f"{grid.district('start_x', 'start_y')} AS district",
        f"{utc_hour('start_time')} AS hour_of_day",
    )
    baselines = (
        keyed_trips.filter("alerts = 0")
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(duration_ms) AS peer_ms"),
            F.expr("sum(travel_distance) AS peer_distance"),
        )
    )
    fits_broadcast = 24 * grid.districts <= limit(
        keyed_trips.sparkSession, BROADCAST_ROWS
    )
    return join_skewed(
        keyed_trips.filter("alerts > 0"), baselines, group_keys, "left", fits_broadcast
    ).selectExpr(
        "ride_id",
        "start_time",
        "alerts",
        "duration_ms",
        "travel_distance * peer_ms / peer_distance AS expected_ms",
        "duration_ms / expected_ms AS delay_ratio",
    )


def find_trips_near_onsets(
    trips: DataFrame, log: AccidentLog, radius: int = 300
) -> DataFrame:
    """Find trips active at an onset whose straight-line route passes within `radius` metres of it.

    Each onset is exploded to the tiles within its radius (at most four), and each trip to the tiles
    on its route. Distances are computed only for pairs that match on both tile and time.
    """
    grid = log.grid
    grid_radius = math.ceil((radius + 1) / min(grid.metres_per_x, grid.metres_per_y))
    tile_size = 2 * grid_radius

    def explode_nearby_tiles(axis: str) -> str:
        first = f"greatest({axis} - {grid_radius}, 0) div {tile_size}"
        last = f"({axis} + {grid_radius}) div {tile_size}"
        return f"explode(sequence({first}, {last})) AS tile_{axis}"

    tile_key = "shiftleft(bigint(tile_y), 32) + tile_x AS tile"
    onsets = (
        log.onsets.selectExpr(
            "seq AS onset_seq", "accident_id", "event_time AS onset_time", "x", "y"
        )
        .distinct()
        .selectExpr("*", explode_nearby_tiles("x"))
        .selectExpr("*", explode_nearby_tiles("y"))
        .selectExpr("* EXCEPT (tile_x, tile_y)", tile_key)
    )
    candidates = join_on_time_range(
        onsets,
        "unix_micros(onset_time)",
        trips.select("ride_id", "start_time", "end_time", *POINT_COLUMNS),
        "unix_micros(start_time)",
        "unix_micros(end_time)",
        "tile",
        smaller="instants",
        broadcast=log.fits_broadcast,
        expand=lambda df: explode_route_tiles(df, tile_size).selectExpr(
            "* EXCEPT (tile_x, tile_y)", tile_key
        ),
    )
    with_distance = candidates.selectExpr(
        "*",
        f"(end_x - start_x) * {grid.metres_per_x!r}D AS route_x",
        f"(end_y - start_y) * {grid.metres_per_y!r}D AS route_y",
        f"(x - start_x) * {grid.metres_per_x!r}D AS onset_x",
        f"(y - start_y) * {grid.metres_per_y!r}D AS onset_y",
        """least(1, greatest(0, try_divide(onset_x * route_x + onset_y * route_y,
            route_x * route_x + route_y * route_y))) AS along""",
        "int(hypot(onset_x - along * route_x, onset_y - along * route_y) + 0.5D) AS metres",
    )
    within_radius = with_distance.filter(f"metres <= {radius}")
    return within_radius.select(
        "onset_seq", "accident_id", "onset_time", "ride_id", "start_time", "metres"
    ).distinct()
