"""Repairs of stored tables. Each repair diffs against the stored rows, so it is idempotent.

A repair takes a table written by a streaming job or backfill, the full history, and the late events
in that history, such as those from `Job.late_events`. Use the settings the table was written with,
and make sure there are no concurrent writers. It returns the changes it applied (see `diff_by_key`).

If a streaming job will resume writing, pass `Job.horizon` as `until` to leave later results to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.columns import quoted
from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import END_OF_TIME, QUARTER_HOURS, SlidingWindow
from curbflow.operators.alerts import alerts
from curbflow.operators.cells import with_accident_cell
from curbflow.operators.cleansing import (
    EVENT_ORDER,
    POINT_COLUMNS,
    filter_complete_events,
)
from curbflow.operators.layouts import ALERTS, PLACES, TRIPS
from curbflow.operators.places import (
    DEFAULT_THRESHOLD,
    build_popular_places_report,
    count_by_window,
)
from curbflow.operators.skew import build_key_filter
from curbflow.operators.trips import (
    SPEED_COLUMNS,
    with_adjacent_events,
    extract_trips,
    trips,
    filter_within_max_age,
)
from curbflow.schemas import RIDE_SCHEMA, require_schema
from curbflow.sources.lines import select_valid_events
from curbflow.sources.messages import POSITION_COLUMNS, decode_messages
from curbflow.sources.scratch import materialize
from curbflow.sources.tables import DELETED_COL, Table

# Classifies each `diff_by_key` row as an insert, delete or update of the stored row.
OUTCOME = (
    "IF(old IS NULL, 'inserted', IF(new IS NULL, 'deleted', 'updated')) AS outcome"
)


def diff_by_key(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Return the keys whose non-key columns differ, with those columns as structs `old` and `new`.

    A struct is null if the key is missing on that side. `how` is the join type: 'right' compares
    only the keys in `incoming`, and 'full' also detects deleted keys. The comparison is null-safe,
    and NaN equals NaN.
    """
    value_columns = [quoted(name) for name in incoming.columns if name not in keys]
    old = stored.select(*keys, F.struct(*value_columns).alias("old"))
    new = incoming.select(*keys, F.struct(*value_columns).alias("new"))
    return old.join(new, list(keys), how).filter("old IS DISTINCT FROM new")


def as_upserts(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert the output of `diff_by_key` to the format that `Table.upsert` expects."""
    return changes.selectExpr(*keys, "new.*", f"new IS NULL AS {DELETED_COL}")


def initialize_history(history: Table, rides: DataFrame) -> None:
    """Overwrite a history table, keyed by `seq`, with the deduplicated events."""
    history.replace(
        rides.select(*RIDE_SCHEMA.names)
        .distinct()
        .withColumn("outcome", F.lit("unchanged"))
    )


def merge_into_history(history: Table, incoming: DataFrame) -> None:
    """Upsert the latest incoming event for each `seq`, ordered by `file_id` and `line_no`.

    A row's `outcome` records whether a merge inserted or updated it.
    """
    latest = incoming.groupBy("seq").agg(
        F.max_by(F.struct(*RIDE_SCHEMA.names), F.struct("file_id", "line_no")).alias(
            "event"
        )
    )
    changes = diff_by_key(history.read(), latest.select("event.*"), ["seq"], "right")
    history.upsert(changes.selectExpr("new.*", "seq", OUTCOME))


def build_trip_rows(
    rides: DataFrame, grid: Grid = CITY, max_age: timedelta | None = None
) -> DataFrame:
    """Build trips in the schema of the trip table."""
    return TRIPS.rows(trips(rides, grid, max_age).drop(*POINT_COLUMNS))


def repair_trips(
    table: Table,
    rides: DataFrame,
    late: DataFrame,
    grid: Grid = CITY,
    max_age: timedelta | None = None,
    until: int = END_OF_TIME,
) -> DataFrame:
    """Repair a trip table, recomputing trips only for the ride ids in the `late` events."""
    ride_filter = build_key_filter(late, "ride_id")
    repaired = build_trip_rows(materialize(ride_filter(rides, "semi")), grid, max_age)
    within_cutoff = _filter_until(repaired, TRIPS.time, until)
    return _apply_repairs(
        table, TRIPS.keys, ride_filter(table.read(), "semi"), within_cutoff
    )


def repair_speeds(
    table: Table,
    messages: DataFrame,
    late: DataFrame,
    max_age: timedelta | None = None,
    until: int = END_OF_TIME,
) -> DataFrame:
    """Repair the speed job's table for the ride ids in `late`, from all `messages` of its topic."""
    ride_filter = build_key_filter(late, "ride_id")
    events = filter_complete_events(
        select_valid_events(decode_messages(messages), RIDE_SCHEMA, *POSITION_COLUMNS)
    )
    with_adjacent = with_adjacent_events(
        materialize(ride_filter(events, "semi")), (*EVENT_ORDER, *POSITION_COLUMNS)
    )
    repaired = filter_within_max_age(extract_trips(with_adjacent), max_age).select(
        *SPEED_COLUMNS
    )
    within_cutoff = _filter_until(repaired, TRIPS.time, until)
    return _apply_repairs(
        table, TRIPS.keys, ride_filter(table.read(), "semi"), within_cutoff
    )


def repair_alerts(
    table: Table,
    rides: DataFrame,
    late_rides: DataFrame,
    accidents: DataFrame,
    late_accidents: DataFrame,
    grid: Grid = CITY,
    max_age: timedelta | None = None,
    until: int = END_OF_TIME,
) -> DataFrame:
    """Repair an alert table. The returned diff holds the `alerts` count for each changed key.

    A late ride event can change only that ride's alerts, and a late accident event only the alerts
    in that accident's cells, so no other alerts are recomputed.
    """
    accident_cells = with_accident_cell(accidents, grid)
    ride_filter = build_key_filter(late_rides, "ride_id")
    cell_filter = build_key_filter(
        build_key_filter(late_accidents, "accident_id")(accident_cells, "semi"),
        "cell_id",
    )
    repaired = alerts(materialize(ride_filter(rides, "semi")), accidents, grid, max_age)
    if not (
        affected_accidents := materialize(cell_filter(accident_cells, "semi"))
    ).isEmpty():
        repaired = repaired.unionByName(
            alerts(ride_filter(rides, "anti"), affected_accidents, grid, max_age)
        )
    repaired, stored = (
        materialize(ALERTS.rows(_filter_until(repaired, ALERTS.time, until))),
        table.read(),
    )
    affected = ride_filter(stored, "semi").unionByName(
        cell_filter(ride_filter(stored, "anti"), "semi")
    )

    keys = list(ALERTS.keys)
    old_counts, new_counts = (
        df.groupBy(keys).agg(F.count("*").alias("alerts"))
        for df in (affected, repaired)
    )
    changes = materialize(diff_by_key(old_counts, new_counts, keys, "full"))
    if not changes.isEmpty():
        deletes = changes.select(*keys, F.lit(True).alias(DELETED_COL))
        inserts = repaired.join(changes, keys, "semi")
        table.upsert(inserts.unionByName(deletes, allowMissingColumns=True), keys=keys)
    return changes


def repair_popular_places(
    table: Table,
    placed: DataFrame,
    late: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    window: SlidingWindow = QUARTER_HOURS,
    grid: Grid = CITY,
    until: int = END_OF_TIME,
) -> DataFrame:
    """Repair a popular places table from `placed` (events with a cell) and its `late` subset.

    Late events may push a place over the threshold, so affected places are recounted from the
    events. History outside the time range of the affected windows is not read.
    """
    keys = list(PLACES.keys)
    late_counts = materialize(
        _filter_until(count_by_window(late, window), "window_end", until)
    )
    start_us, end_us = late_counts.selectExpr(
        "coalesce(unix_micros(min(window_start)), 0)",
        "coalesce(unix_micros(max(window_end)), 0)",
    ).first()
    time_range = (
        f"BETWEEN timestamp_micros({start_us}L) AND timestamp_micros({end_us}L)"
    )
    counts = count_by_window(placed.filter(f"event_time {time_range}"), window).join(
        late_counts, keys, "semi"
    )
    affected = (
        table.read()
        .filter(f"window_start {time_range}")
        .join(late_counts, keys, "semi")
    )
    return _apply_repairs(
        table,
        keys,
        affected,
        PLACES.rows(build_popular_places_report(counts, threshold, grid)),
    )


def _filter_until(df: DataFrame, time_col: str, until: int) -> DataFrame:
    return df.filter(f"unix_micros({time_col}) <= {until}L")


def _apply_repairs(
    table: Table, keys: Sequence[str], affected: DataFrame, repaired: DataFrame
) -> DataFrame:
    require_schema(affected, repaired.schema, table.path)
    changes = materialize(diff_by_key(affected, repaired, keys, "full"))
    if not changes.isEmpty():
        table.upsert(as_upserts(changes, keys), keys=keys)
    return changes
