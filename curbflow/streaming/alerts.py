"""Streaming jobs that correlate ride and accident events.

Only ride events advance the watermark, so the accident feed may be idle or run far ahead. If it lags
by more than the allowed lateness, its events are stored as late events, but a late clearance still
clears its cell.

If `max_age` is set, rides that never end and accidents that are never cleared expire at that age.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import to_micros, require_positive
from curbflow.operators.accidents import AccidentLog
from curbflow.operators.activity import RideActivity
from curbflow.operators.alerts import (
    build_all_clear_notices,
    compute_occupancy,
    build_onset_alerts,
    build_start_alerts,
)
from curbflow.operators.cleansing import (
    CLEARANCE,
    EVENT_ORDER,
    ONSET,
    POINT_COLUMNS,
    clean_accidents,
    clean_rides,
)
from curbflow.operators.lateness import DEFAULT_ALLOWANCE
from curbflow.operators.layouts import ALERTS
from curbflow.operators.notices import DEFAULT_GAP, as_notices, merge_notices
from curbflow.schemas import ACCIDENT_SCHEMA, RIDE_SCHEMA, require_schema
from curbflow.session import overridden
from curbflow.sources.sinks import Sink
from curbflow.sources.tables import Table
from curbflow.streaming.board import compute_occupancy_upserts
from curbflow.streaming.job import Job
from curbflow.streaming.stretches import (
    OpenRides,
    EventBatch,
    process_in_arrival_order,
    process_in_event_order,
)

_ROUTE_COLUMNS = ["ride_id", *EVENT_ORDER, *POINT_COLUMNS]
_ACCIDENT_COLUMNS = ["accident_id", *EVENT_ORDER, "cell_id"]
# Let AQE coalesce cached plans, which otherwise keep every shuffle partition, however small.
_CACHED_PLAN_AQE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class _ActivityState:
    """The rides and accidents active during a batch. Those still open are saved for the next one.

    Only rides affected by the batch are sequenced. `backdate` is applied to rows restored from state.
    """

    def __init__(
        self,
        batch: EventBatch,
        grid: Grid,
        max_age: timedelta | None = None,
        backdate: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.stretch, self._backdate = batch, backdate
        self.rides = batch.events.filter("ride_id IS NOT NULL").drop(
            "accident_id", "cell_id"
        )
        is_open = f"closed_time IS NULL OR unix_micros(closed_time) > {batch.horizon}L"

        self.carried = OpenRides(batch, "rides", self.rides, max_age)
        rides = self.rides.unionByName(backdate(self.carried.touched))
        activity = RideActivity(rides, grid, batch.hot(rides, "ride_id"))
        self._touched_periods = batch.share(activity.periods(max_age))
        self.open_rides = self._touched_periods.filter(is_open).drop(
            "closed_time", "closed_seq"
        )
        self.carried.keep(self.open_rides)

        new_accidents = batch.events.filter("accident_id IS NOT NULL").withColumn(
            "_is_new", F.lit(True)
        )
        empty_accidents = new_accidents.select(_ACCIDENT_COLUMNS).limit(0)
        self.carried_accidents = backdate(batch.resume("accidents", empty_accidents))
        accidents = batch.cache(
            new_accidents.unionByName(self.carried_accidents, allowMissingColumns=True)
        )
        self.onsets = accidents.filter(f"_is_new AND kind = {ONSET}")
        self.log = AccidentLog(accidents.select(_ACCIDENT_COLUMNS), grid, max_age)
        self.open_accidents = self.log.periods.filter(is_open).select(_ACCIDENT_COLUMNS)
        if max_age is not None or batch.may_have(ONSET, CLEARANCE):
            with overridden(accidents.sparkSession, _CACHED_PLAN_AQE_CONF):
                batch.share(self.log.periods)
            batch.carry("accidents", self.open_accidents)

    def periods_for(self, kind: int) -> DataFrame:
        """Return the ride periods to join with accident events of `kind`; empty if there are none."""
        if not self.stretch.may_have(kind):
            return self._touched_periods.limit(0)
        unchanged_rides = self._backdate(self.carried.dormant)
        return self._touched_periods.unionByName(
            unchanged_rides, allowMissingColumns=True
        )

    def alerts(self) -> DataFrame:
        """Return the alerts triggered by events in this batch."""
        onset_alerts = build_onset_alerts(
            self.periods_for(ONSET), self.onsets, self.log
        )
        return build_start_alerts(self.rides, self.log).unionByName(onset_alerts)


def alert_job(
    rides: DataFrame,
    accidents: DataFrame,
    sink: Sink,
    checkpoint: str,
    max_age: timedelta | None = None,
    grid: Grid = CITY,
    lateness: timedelta = DEFAULT_ALLOWANCE,
) -> Job:
    """Emit alerts for active rides whose route crosses a cell with an active accident."""

    def write_alerts(state: _ActivityState) -> None:
        state.stretch.write(sink.append, ALERTS.rows(state.alerts()))

    return _build_activity_job(
        rides,
        accidents,
        checkpoint,
        grid,
        lateness,
        write_alerts,
        max_age,
        whole_rides=True,
    )


def arrival_alert_job(
    rides: DataFrame,
    accidents: DataFrame,
    sink: Sink,
    checkpoint: str,
    grid: Grid = CITY,
) -> Job:
    """Emit each alert in the micro-batch of its triggering event, whose `seq` becomes `cause_seq`.

    Events are processed in arrival order rather than by event time, so none are buffered or late.
    They are ordered by batch, then by `seq` across both feeds, with accidents first on ties. An END
    or a clearance with no matching active ride or accident is dropped.
    """

    def with_arrival_time(events: DataFrame) -> DataFrame:
        # Clearances sort last on equal timestamps, so shift them to the end of the previous `seq`.
        logical_time = F.expr(f"timestamp_micros(seq - int(kind = {CLEARANCE}))")
        return events.withColumns(
            {"_stamp": F.col("event_time"), "event_time": logical_time}
        )

    def write_alerts(batch: EventBatch) -> None:
        min_time_us = min((group.first for group in batch.census), default=0)
        state_time = F.timestamp_micros(F.lit(min_time_us - 1))
        state = _ActivityState(
            batch, grid, backdate=lambda df: df.withColumn("event_time", state_time)
        )
        start_alerts = build_start_alerts(state.rides, state.log).selectExpr(
            "*", "_stamp AS _caused"
        )
        onset_alerts = build_onset_alerts(
            state.periods_for(ONSET), state.onsets, state.log, _caused="_stamp"
        )
        alerts = start_alerts.unionByName(onset_alerts)
        output_columns = {
            "event_time": F.col("_stamp"),
            "alert_time": F.col("_caused"),
            "cause_seq": F.unix_micros("alert_time"),
        }
        batch.write(
            sink.append, alerts.withColumns(output_columns).drop("_stamp", "_caused")
        )

    events = with_arrival_time(_union_feeds(rides, accidents, grid, whole_rides=True))
    return process_in_arrival_order(
        Job(rides.sparkSession, checkpoint), events, write_alerts
    )


def all_clear_job(
    rides: DataFrame,
    accidents: DataFrame,
    sink: Sink,
    checkpoint: str,
    grid: Grid = CITY,
    lateness: timedelta = DEFAULT_ALLOWANCE,
) -> Job:
    """Notify active rides when the last accident in a cell on their route is cleared."""

    def write_notices(state: _ActivityState) -> None:
        notices = build_all_clear_notices(state.periods_for(CLEARANCE), state.log)
        state.stretch.write(sink.append, notices)

    return _build_activity_job(
        rides, accidents, checkpoint, grid, lateness, write_notices
    )


def digest_job(
    rides: DataFrame,
    accidents: DataFrame,
    sink: Sink,
    checkpoint: str,
    gap: timedelta = DEFAULT_GAP,
    max_age: timedelta | None = None,
    grid: Grid = CITY,
    lateness: timedelta = DEFAULT_ALLOWANCE,
) -> Job:
    """Sessionize each ride's alerts into notices, emitted once `gap` passes with no new alert."""
    require_positive(gap, "the gap")

    def write_notices(state: _ActivityState) -> None:
        batch = state.stretch
        partial_notices = batch.resume("notices", as_notices(state.alerts(), gap))
        notices = batch.share(merge_notices(partial_notices, gap))
        is_final = f"unix_micros(last_time) <= {batch.horizon - to_micros(gap)}L"
        final_notices = notices.filter(is_final).selectExpr(
            "* EXCEPT (cells)", "bigint(size(cells)) AS cells"
        )
        batch.write(sink.append, final_notices)
        batch.carry("notices", notices.filter(f"NOT {is_final}"))

    return _build_activity_job(
        rides, accidents, checkpoint, grid, lateness, write_notices, max_age
    )


def occupancy_job(
    rides: DataFrame,
    accidents: DataFrame,
    output: str,
    checkpoint: str,
    max_age: timedelta | None = None,
    grid: Grid = CITY,
    lateness: timedelta = DEFAULT_ALLOWANCE,
) -> Job:
    """Upsert active ride and accident counts per cell into `output`, deleting idle cells."""
    table = Table(rides.sparkSession, output, ["cell_id"])

    def upsert_occupancy(state: _ActivityState) -> None:
        batch = state.stretch
        cells = compute_occupancy(state.open_rides, state.open_accidents, grid)
        if (existing := table.read_before(batch.tag)) is not None:
            before = compute_occupancy(
                state.carried.touched, state.carried_accidents, grid
            )
            cells = compute_occupancy_upserts(
                existing, before, cells, state.carried.dormant, grid, batch.cache
            )
        batch.write(table.upsert, cells)

    return _build_activity_job(
        rides, accidents, checkpoint, grid, lateness, upsert_occupancy, max_age
    )


def _build_activity_job(
    rides: DataFrame,
    accidents: DataFrame,
    checkpoint: str,
    grid: Grid,
    lateness: timedelta,
    process: Callable[[_ActivityState], None],
    max_age: timedelta | None = None,
    whole_rides: bool = False,
) -> Job:
    require_positive(max_age, "the maximum age")
    return process_in_event_order(
        Job(rides.sparkSession, checkpoint),
        _union_feeds(rides, accidents, grid, whole_rides),
        lateness,
        lambda batch: process(_ActivityState(batch, grid, max_age)),
    )


def _union_feeds(
    rides: DataFrame, accidents: DataFrame, grid: Grid, whole_rides: bool
) -> DataFrame:
    rides = clean_rides(require_schema(rides, RIDE_SCHEMA, "rides"), grid)
    accidents = clean_accidents(
        require_schema(accidents, ACCIDENT_SCHEMA, "accidents"), grid
    )
    rides = rides if whole_rides else rides.select(_ROUTE_COLUMNS)
    return rides.unionByName(
        accidents.select(_ACCIDENT_COLUMNS), allowMissingColumns=True
    )
