"""Streaming jobs that pair ride START and END events.

If `max_age` is set, a START that has waited longer than that for its END is evicted from state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.measures import MAX_TRIP_MS, unguarded_speed
from curbflow.functions.times import (
    QUARTER_HOURS,
    SlidingWindow,
    to_micros,
    require_positive,
)
from curbflow.operators.cleansing import EVENT_ORDER, POINT_COLUMNS, clean_rides
from curbflow.operators.lateness import DEFAULT_ALLOWANCE
from curbflow.operators.layouts import TRIPS
from curbflow.operators.trips import (
    SPEED_COLUMNS,
    with_adjacent_events,
    extract_trips,
    get_pending_starts,
    filter_plausible_trips,
    classify_start_outcomes,
    filter_within_max_age,
)
from curbflow.schemas import RIDE_SCHEMA, require_schema
from curbflow.sources.messages import ARRIVAL_ORDER, POSITION_COLUMNS
from curbflow.sources.sinks import Sink
from curbflow.streaming.ingest import consume_rides
from curbflow.streaming.job import Job
from curbflow.streaming.stretches import (
    OpenRides,
    EventBatch,
    process_in_arrival_order,
    process_in_event_order,
)

DEFAULT_MAX_AGE = timedelta(hours=2)

_PAIRING_COLUMNS = ("ride_id", *EVENT_ORDER, "travel_distance")
_MIN_IMPLAUSIBLE_DURATION = timedelta(milliseconds=MAX_TRIP_MS + 1)


def speed_job(
    messages: DataFrame,
    sink: Sink,
    checkpoint: str,
    quarantine: Sink | None = None,
    lateness: timedelta = DEFAULT_ALLOWANCE,
    max_age: timedelta | None = None,
) -> Job:
    """Pair a topic's events in event-time order and emit each trip's average speed."""
    require_positive(max_age, "the maximum age")

    def process_batch(batch: EventBatch) -> None:
        trips = _pair_batch_events(
            batch, max_age, order=(*EVENT_ORDER, *POSITION_COLUMNS)
        )
        batch.write(sink.append, trips.select(*SPEED_COLUMNS))

    job = Job(messages.sparkSession, checkpoint)
    events = consume_rides(messages, (*_PAIRING_COLUMNS, *POSITION_COLUMNS))
    return process_in_event_order(job, events, lateness, process_batch, quarantine)


def arrival_speed_job(
    messages: DataFrame, sink: Sink, checkpoint: str, quarantine: Sink | None = None
) -> Job:
    """Pair a topic's events in arrival order and emit each speed immediately.

    Out-of-order events are not buffered: an END that arrives before its START is dropped, and a
    duration may be zero or negative, which gives an infinite or negative speed.
    """

    def process_batch(batch: EventBatch) -> None:
        speed_expr = f"{unguarded_speed('travel_distance', 'duration_ms')} AS avg_speed"
        trips = _pair_batch_events(batch, order=ARRIVAL_ORDER, keep=POSITION_COLUMNS)
        speeds = trips.selectExpr(
            *POSITION_COLUMNS, "ride_id", "start_time", "end_time", speed_expr
        )
        batch.write(sink.append, speeds)

    events = consume_rides(messages, (*_PAIRING_COLUMNS, *ARRIVAL_ORDER))
    return process_in_arrival_order(
        Job(messages.sparkSession, checkpoint), events, process_batch, quarantine
    )


def trip_job(
    rides: DataFrame,
    sink: Sink,
    checkpoint: str,
    grid: Grid = CITY,
    lateness: timedelta = DEFAULT_ALLOWANCE,
    max_age: timedelta | None = None,
) -> Job:
    """Emit every trip inside the city, using the trip table's schema."""
    require_positive(max_age, "the maximum age")

    def process_batch(batch: EventBatch) -> None:
        batch.write(sink.append, TRIPS.rows(_pair_batch_events(batch, max_age)))

    events = _validate_and_clean_rides(rides, grid).select(*_PAIRING_COLUMNS)
    return process_in_event_order(
        Job(rides.sparkSession, checkpoint), events, lateness, process_batch
    )


def timeout_job(
    rides: DataFrame,
    sink: Sink,
    checkpoint: str,
    max_age: timedelta = DEFAULT_MAX_AGE,
    grid: Grid = CITY,
    lateness: timedelta = DEFAULT_ALLOWANCE,
) -> Job:
    """Report every START as completed, superseded or, after `max_age` of inactivity, expired."""
    require_positive(max_age, "the maximum age")

    def process_batch(batch: EventBatch) -> None:
        open_rides = OpenRides(batch, "starts", batch.events, max_age)
        events = batch.events.unionByName(open_rides.touched)
        adjacent_df = with_adjacent_events(
            events, hot=batch.hot(events, "ride_id"), merge_copies=True
        )
        outcomes = batch.share(classify_start_outcomes(adjacent_df, max_age))
        is_final = f"unix_micros(closed_time) <= {batch.horizon}L"
        finalized_df = outcomes.filter(is_final).selectExpr(
            "seq AS start_seq",
            "ride_id",
            "event_time AS start_time",
            "outcome",
            "closed_time",
        )
        batch.write(sink.append, finalized_df)
        open_rides.keep(outcomes.filter(f"NOT {is_final}").select(events.columns))

    events = _validate_and_clean_rides(rides, grid).select("ride_id", *EVENT_ORDER)
    return process_in_event_order(
        Job(rides.sparkSession, checkpoint), events, lateness, process_batch
    )


def speed_window_job(
    rides: DataFrame,
    sink: Sink,
    checkpoint: str,
    grid: Grid = CITY,
    window: SlidingWindow = QUARTER_HOURS,
    lateness: timedelta = DEFAULT_ALLOWANCE,
) -> Job:
    """Emit the mean speed of plausible trips per finalized window and drop-off district."""

    def process_batch(batch: EventBatch) -> None:
        windowed_trips = filter_plausible_trips(
            _pair_batch_events(batch, _MIN_IMPLAUSIBLE_DURATION)
        ).selectExpr(
            f"explode({window.starts('end_time')}) AS start",
            f"{grid.district('end_x', 'end_y')} AS district",
            "1L AS trips",
            "avg_speed AS speeds",
        )
        open_window_trips = windowed_trips.filter(
            f"start > {batch.since - window.length_us}L"
        )
        totals = batch.share(
            batch.resume("windows", open_window_trips)
            .groupBy("start", "district")
            .agg(F.expr("sum(trips) AS trips"), F.expr("sum(speeds) AS speeds"))
        )
        is_final = f"start <= {batch.horizon - window.length_us}L"
        finalized_df = totals.filter(is_final).selectExpr(
            "timestamp_micros(start) AS window_start",
            "district",
            "trips",
            "speeds / trips AS mean_speed",
        )
        batch.write(sink.append, finalized_df)
        batch.carry("windows", totals.filter(f"NOT {is_final}"))

    events = _validate_and_clean_rides(rides, grid).select(
        *_PAIRING_COLUMNS, *POINT_COLUMNS
    )
    return process_in_event_order(
        Job(rides.sparkSession, checkpoint), events, lateness, process_batch
    )


def _validate_and_clean_rides(rides: DataFrame, grid: Grid) -> DataFrame:
    return clean_rides(require_schema(rides, RIDE_SCHEMA, "rides"), grid)


def _pair_batch_events(
    batch: EventBatch,
    max_age: timedelta | None = None,
    order: Sequence[str] = EVENT_ORDER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the trips that end in this batch, keeping only pending STARTs in state."""
    open_rides = OpenRides(batch, "starts", batch.events, max_age)
    events = batch.events.unionByName(open_rides.touched)
    adjacent_df = batch.share(
        with_adjacent_events(events, order, batch.hot(events, "ride_id"))
    )
    pending_starts = get_pending_starts(adjacent_df).select(events.columns)
    if max_age is not None:
        pending_starts = pending_starts.filter(
            f"unix_micros(event_time) > {batch.horizon - to_micros(max_age)}L"
        )
    open_rides.keep(pending_starts)
    return filter_within_max_age(extract_trips(adjacent_df, *keep), max_age)
