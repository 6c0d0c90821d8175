"""Sessionize opening and closing events into the periods during which an id is active in a cell.

An opening event starts a period unless one is already open, and a closing event ends it. A period
is represented by its opening event plus `closed_time` and `closed_seq`, both null while it is open.
With a maximum age a period can also expire, which sets only `closed_time`. A later opening event
then starts a new period.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.columns import quoted
from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import to_micros, add_micros
from curbflow.operators.cells import explode_route_cells
from curbflow.operators.cleansing import EVENT_ORDER, POINT_COLUMNS, START
from curbflow.operators.hot_rides import scan_legs
from curbflow.operators.ordering import (
    window_partition_keys,
    window_clause,
    with_neighbours,
    with_running_aggregates,
)
from curbflow.operators.skew import (
    COPY_COUNT_COL,
    SLICE_COL,
    HotKeys,
    RangeSlices,
    per_key,
)
from curbflow.sources.scratch import materialize

_OPENS = f"(kind <= {START})"
_CLOSING = f"IF({_OPENS}, NULL, struct(event_time, seq))"
_BEGINS = f"({_OPENS} AND _was_open IS NOT TRUE)"


class Activity:
    """Computes activity periods for the ids in column `key`, separately per value of `cell_col`.

    Pass `hot` if the hot keys have already been detected.
    """

    def __init__(
        self, events: DataFrame, key: str, cell_col: str, hot: HotKeys | None = None
    ) -> None:
        self._events = events
        self._key = key
        self._track = [key, cell_col]
        self._per_key = partial(per_key, events, key, EVENT_ORDER, hot=hot)

    def periods(self, max_age: timedelta | None = None) -> DataFrame:
        """Return one row per activity period."""
        if max_age is None:
            periods = self._per_key(self._until_closed)
        else:
            periods = self._per_key(partial(self._until_lapsed, to_micros(max_age)))
        return periods.select(
            *map(quoted, self._events.columns),
            F.expr("_close.event_time AS closed_time"),
            F.expr("_close.seq AS closed_seq"),
        )

    def changes(self) -> DataFrame:
        """Return deduplicated events with `_copies` and their active count `change` (+1, 0, -1)."""
        with_previous = self._per_key(
            lambda df: with_neighbours(
                self._in_lanes(df), self._track, EVENT_ORDER, ["kind"]
            ),
            merge_copies=True,
        )
        change = f"int({_OPENS}) - int((previous_kind <= {START}) IS TRUE) AS change"
        return with_previous.select(
            *map(quoted, self._events.columns), COPY_COUNT_COL, F.expr(change)
        )

    def _in_lanes(self, events: DataFrame) -> DataFrame:
        """Return one row per event and tracked cell."""
        return events

    def _look_around(self, events: DataFrame) -> DataFrame:
        """Add `_was_open` (the previous event was an opening) and `_close` (the next closing)."""
        slice_window = window_clause(
            window_partition_keys(events, self._track), EVENT_ORDER
        )
        return self._in_lanes(events).selectExpr(
            "*",
            f"lag({_OPENS}) {slice_window} AS _was_open",
            f"lead({_CLOSING}) IGNORE NULLS {slice_window} AS _close",
            f"lead(kind) {slice_window} IS NULL AS _is_last",
        )

    def _settled_and_edges(self, sliced: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those resolved within their slice and the boundary rows.

        A slice has up to three boundary rows per id and cell: the first event, the last event and
        the start of a period that is still open.
        """
        annotated = self._look_around(sliced)
        is_boundary = f"(_was_open IS NULL OR _is_last OR {_BEGINS} AND _close IS NULL)"
        return annotated.filter(f"NOT {is_boundary}"), annotated.filter(is_boundary)

    def _until_closed(self, events: DataFrame) -> DataFrame:
        """Return the openings that do not follow another opening, each with the next closing."""
        if SLICE_COL in events.columns:
            resolved, boundary_rows = self._settled_and_edges(events)
            key_window = window_clause(self._track, EVENT_ORDER)
            next_close = f"lead(coalesce({_CLOSING}, _close)) IGNORE NULLS {key_window}"
            cross_slice_columns = {
                "_was_open": F.expr(f"coalesce(_was_open, lag({_OPENS}) {key_window})"),
                "_close": F.expr(f"coalesce(_close, {next_close})"),
            }
            annotated = resolved.unionByName(
                boundary_rows.withColumns(cross_slice_columns)
            )
        else:
            annotated = self._look_around(events)
        return annotated.filter(_BEGINS).drop("_was_open", "_is_last")

    def _until_lapsed(self, max_age_us: int, events: DataFrame) -> DataFrame:
        """Return periods that end at the next closing event or expire after `max_age_us`.

        Among the openings before a closing, the first starts a period, as does the first after each
        expiry.
        """
        next_close_agg = {"_close": ("min", _CLOSING)}
        with_close = with_running_aggregates(
            self._in_lanes(events), self._track, EVENT_ORDER, after=next_close_agg
        )
        throttle = (
            _throttle_by_pointer_doubling
            if SLICE_COL in events.columns
            else _throttle_in_array
        )
        period_starts = throttle(with_close.filter(_OPENS), self._track, max_age_us)
        expiry_time = add_micros("event_time", max_age_us)
        close = f"""IF(_close.event_time <= {expiry_time}, _close,
            struct({expiry_time} AS event_time, bigint(NULL) AS seq))"""
        return period_starts.withColumn("_close", F.expr(close))


class RideActivity(Activity):
    """Computes the activity of clean ride events in the cells of their routes.

    Use `explode_route_cells` to expand the result to one row per cell.

    Nearly all rides report the same route in every event, so all of their cells share the same
    periods. Such a ride is tracked once and keeps its route. Only a ride with conflicting routes is
    tracked per cell, and its rows then have a route that starts and ends in that cell. In both
    cases only the events are shuffled, not the dozens of route cells per event.

    `cell_filter` is a SQL predicate on `cell_id`. Cells that fail it may be pruned to save work.
    """

    def __init__(
        self,
        events: DataFrame,
        grid: Grid = CITY,
        hot: HotKeys | None = None,
        cell_filter: str | None = None,
    ) -> None:
        super().__init__(events, "ride_id", "_leg", hot)
        self._grid = grid
        self._wanted = cell_filter

    def _in_lanes(self, events: DataFrame) -> DataFrame:
        if SLICE_COL in events.columns:
            has_single_route = "false"
        else:
            endpoints = (
                f"shiftleft(bigint({prefix}_x), 32) | {prefix}_y"
                for prefix in ("start", "end")
            )
            window = "OVER (PARTITION BY ride_id)"
            has_single_route = " AND ".join(
                f"min({point}) {window} = max({point}) {window}" for point in endpoints
            )
        # Explode single-route rides over a zero-length route at the origin, which yields one row.
        crossings = explode_route_cells(
            events.selectExpr("*", f"{has_single_route} AS _one_route"),
            self._grid,
            [f"IF(_one_route, 0, {name})" for name in POINT_COLUMNS],
        )
        if self._wanted:
            crossings = crossings.filter(f"_one_route OR {self._wanted}")
        legs = crossings.withColumnRenamed("cell_id", "_leg")
        return self._pinned(legs, unless="_one_route").drop("_one_route")

    def _settled_and_edges(self, sliced: DataFrame) -> tuple[DataFrame, DataFrame]:
        if self._wanted:
            return super()._settled_and_edges(sliced)
        legs = self._pinned(materialize(scan_legs(sliced, self._grid)))
        return legs.filter("NOT _is_edge").drop("_is_edge"), legs.filter(
            "_is_edge"
        ).drop("_is_edge")

    def _pinned(self, legs: DataFrame, unless: str = "false") -> DataFrame:
        """Snap both route endpoints to the corner of cell `_leg`, except where `unless` is true."""
        x = f"_leg % {self._grid.columns} * {self._grid.cell_size}D"
        y = f"_leg div {self._grid.columns} * {self._grid.cell_size}D"
        corner = zip(POINT_COLUMNS, (x, y, x, y))
        return legs.withColumns(
            {
                name: F.expr(f"IF({unless}, {name}, int({coord}))")
                for name, coord in corner
            }
        )


def _throttle_in_array(openings: DataFrame, track: list[str], gap_us: int) -> DataFrame:
    """Keep each opening that is more than `gap_us` after the last one kept in its group.

    Openings are grouped by the `track` columns and `_close`. Each group is collected into a single
    row by the task that sorted its key, so this is not suitable for hot keys.
    """
    sorted_openings = """array_sort(_openings, (a, b) ->
        IF((a.event_time, a.seq) < (b.event_time, b.seq), -1,
            int((a.event_time, a.seq) > (b.event_time, b.seq))))"""
    is_within_gap = (
        f"it.event_time <= {add_micros('try_element_at(kept, -1).event_time', gap_us)}"
    )
    reducer = f"(kept, it) -> IF({is_within_gap}, kept, concat(kept, array(it)))"
    groups = openings.groupBy(*track, "_close").agg(
        F.collect_list(F.struct("*")).alias("_openings")
    )
    return groups.selectExpr(
        f"inline(aggregate({sorted_openings}, slice(_openings, 1, 0), {reducer}))"
    )


def _throttle_by_pointer_doubling(
    openings: DataFrame, track: list[str], gap_us: int
) -> DataFrame:
    """Throttle like `_throttle_in_array`, but for groups of any size, in O(log n) passes.

    For each opening timestamp, `_to` points to the first one after its expiry. The openings to keep
    are those reachable from the first in the group. Each pass marks the targets of the timestamps
    kept so far, then doubles the distance that every pointer covers.
    """
    group_keys = [track[0], "_run"]
    order = ["_when", "_lapses"]
    openings = openings.withColumn("_run", F.struct(*track, "_close"))
    openings = materialize(openings.selectExpr("*", "unix_micros(event_time) AS _at"))
    timestamps = openings.groupBy(*group_keys, "_at").agg(F.min("seq").alias("seq"))
    timeline = timestamps.selectExpr(
        "*", f"stack(2, _at, 0, _at + {gap_us}L, 1) AS (_when, _lapses)"
    )
    annotated = with_running_aggregates(
        RangeSlices.of(timeline, order).assign(timeline, order),
        group_keys,
        order,
        before={"_first": ("min", "_at")},
        after={"_to": ("min", "IF(_lapses = 0, _at, NULL)")},
    )
    opening_keys = [*group_keys, "_at", "seq"]
    pointers = materialize(
        annotated.filter("_lapses = 1").selectExpr(
            *opening_keys, "_to", "_first = _at AS _kept"
        )
    )
    while not pointers.filter("_kept AND _to IS NOT NULL").isEmpty():
        reached = pointers.filter("_kept").selectExpr(
            *group_keys, "_to AS _at", "true AS _reached"
        )
        next_hops = pointers.selectExpr(*group_keys, "_at AS _via", "_to")
        pointers = materialize(
            pointers.join(reached, [*group_keys, "_at"], "left")
            .selectExpr(
                *opening_keys,
                "coalesce(_to, _at) AS _via",
                "_kept OR _reached IS TRUE AS _kept",
            )
            .join(next_hops, [*group_keys, "_via"], "left")
            .drop("_via")
        )
    return openings.join(pointers.filter("_kept"), opening_keys, "semi").drop(
        "_at", "_run"
    )
