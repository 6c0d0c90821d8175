"""Shortest paths across the grid that avoid active accidents."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator, Set
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbflow.operators.accidents import AccidentLog
from curbflow.operators.alerts import build_start_alerts
from curbflow.operators.cleansing import CLEARANCE, EVENT_ORDER, ONSET, START
from curbflow.operators.skew import SLICE_COL, RangeSlices
from curbflow.sources.scratch import materialize

_PATH = pa.list_(pa.int32())


def find_detours(events: DataFrame, log: AccidentLog) -> DataFrame:
    """Find a shortest path avoiding all blocked cells for each distinct clean START with an alert.

    A path moves between cells that share an edge, and its endpoints never count as blocked. `moves`
    and `path` are null if no path exists. Each task scans one time slice, with STARTs interleaved
    with the accident periods that overlap it, and keeps only the currently blocked cells as state.
    """
    grid = log.grid
    starts = materialize(
        build_start_alerts(events, log)
        .selectExpr(
            "ride_id",
            "event_time",
            f"{START} AS kind",
            "seq",
            f"{grid.cell_at('start_lon', 'start_lat')} AS cell_id",
            f"{grid.cell_at('end_lon', 'end_lat')} AS goal",
        )
        .distinct()
    )
    slices = RangeSlices.of(starts, EVENT_ORDER)
    periods = log.periods.selectExpr("*", f"{CLEARANCE} AS closed_kind")
    first_slice = slices.number(periods, EVENT_ORDER)
    last_slice = slices.number(periods, ["closed_time", "closed_kind", "seq"])
    boundary_events = (
        periods.selectExpr(
            "*",
            f"explode(sequence({first_slice}, nvl2(closed_time, {last_slice}, {len(slices) - 1}))) AS {SLICE_COL}",
        )
        .selectExpr(
            SLICE_COL,
            "cell_id",
            "stack(2, event_time, kind, closed_time, closed_kind) AS (event_time, kind)",
        )
        .filter("event_time IS NOT NULL")
    )
    timeline = slices.assign(starts, EVENT_ORDER).unionByName(
        boundary_events, allowMissingColumns=True
    )
    detours = (
        slices.distribute(timeline)
        .sortWithinPartitions("event_time", "kind")
        .mapInArrow(
            partial(_find_partition_detours, grid.columns, grid.rows),
            "start_seq bigint, ride_id bigint, start_time timestamp, path array<int>",
        )
    )
    return detours.selectExpr(
        "* EXCEPT (path)", "array_size(path) - 1 AS moves", "path"
    )


def _find_partition_detours(
    columns: int, rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    active_accidents: Counter[int] = Counter()
    for batch in batches:
        kinds = batch["kind"].to_numpy()
        cells = batch["cell_id"].to_numpy()
        goals = batch["goal"].fill_null(0).to_numpy()
        paths, run_start = [], 0
        for boundary in [*np.flatnonzero(kinds != START), len(batch)]:
            if boundary > run_start:
                endpoints = cells[run_start:boundary], goals[run_start:boundary]
                paths.append(
                    find_shortest_paths(
                        *endpoints, set(active_accidents), columns, rows
                    )
                )
            if boundary < len(batch):
                cell = int(cells[boundary])
                run_start = boundary + 1
                active_accidents[cell] += 1 if kinds[boundary] == ONSET else -1
                if not active_accidents[cell]:
                    del active_accidents[cell]
        starts = batch.filter(batch["goal"].is_valid())
        yield pa.record_batch(
            {
                "start_seq": starts["seq"],
                "ride_id": starts["ride_id"],
                "start_time": starts["event_time"],
                "path": pa.chunked_array(paths, _PATH).combine_chunks(),
            }
        )


def find_shortest_paths(
    starts: np.ndarray, goals: np.ndarray, blocked: Set[int], columns: int, rows: int
) -> pa.Array:
    """Return a shortest path, or null, for each (start, goal) pair given the same `blocked` cells.

    Both L-shaped paths of every distinct pair are checked in one vectorized pass. Only pairs with
    both paths blocked fall back to a search.
    """
    pairs, pair_index = np.unique(
        starts.astype(np.int64) << 32 | goals, return_inverse=True
    )
    starts, goals = (np.tile(cells, 2) for cells in np.divmod(pairs, 2**32))
    dx = goals % columns - starts % columns
    dy = goals // columns - starts // columns
    lengths = abs(dx) + abs(dy) + 1
    offsets = np.append(0, np.cumsum(lengths))
    path_index = np.repeat(np.arange(len(lengths)), lengths)
    step = np.arange(len(path_index)) - offsets[path_index]
    # The first copy of each pair moves horizontally and then vertically; the second is the reverse.
    horizontal_steps = np.clip(
        step - (path_index >= len(pairs)) * abs(dy[path_index]), 0, abs(dx[path_index])
    )
    vertical_offset = (step - horizontal_steps) * np.sign(dy[path_index]) * columns
    cells = (
        starts[path_index]
        + horizontal_steps * np.sign(dx[path_index])
        + vertical_offset
    )
    is_cell_blocked = (
        np.isin(cells, list(blocked)) & (step > 0) & (step < lengths[path_index] - 1)
    )
    is_path_blocked = np.logical_or.reduceat(is_cell_blocked, offsets[:-1]).reshape(
        2, -1
    )

    selected_index = np.arange(len(pairs)) + len(pairs) * is_path_blocked[0]
    unresolved = np.flatnonzero(is_path_blocked.all(axis=0))
    selected_index[unresolved] = len(lengths) + np.arange(len(unresolved))
    endpoints = zip(starts[unresolved].tolist(), goals[unresolved].tolist())
    fallback_paths = [
        find_shortest_path(start, goal, blocked, columns, rows)
        for start, goal in endpoints
    ]
    l_shaped_paths = pa.ListArray.from_arrays(
        offsets.astype(np.int32), cells.astype(np.int32)
    )
    return pa.concat_arrays([l_shaped_paths, pa.array(fallback_paths, _PATH)]).take(
        selected_index[pair_index]
    )


def find_shortest_path(
    start: int, goal: int, blocked: Set[int], columns: int, rows: int
) -> list[int] | None:
    """Return the cells of a shortest path from `start` to `goal`, or None if no path exists."""
    # Search from both ends in lockstep to exit early when either is enclosed by blocked cells.
    forward = _a_star_search(start, goal, blocked, columns, rows)
    backward = _a_star_search(goal, start, blocked, columns, rows)
    for forward_path, backward_path in zip(forward, backward):
        if forward_path or backward_path:
            return forward_path or backward_path[::-1]
    return None


def _a_star_search(
    start: int, goal: int, blocked: Set[int], columns: int, rows: int
) -> Iterator[list[int] | None]:
    """Run an A* search, yielding None for each visited cell and then the path, if one exists.

    Moves towards the goal have zero reduced cost and all others cost the same, so a deque can
    replace the priority queue, as in 0-1 BFS.
    """
    goal_row, goal_column = divmod(goal, columns)
    came_from: dict[int, int] = {}
    queue = deque([(start, start)])
    while queue:
        cell, previous = queue.popleft()
        if cell in came_from:
            continue
        came_from[cell] = previous
        if cell == goal:
            path = [goal]
            while path[-1] != start:
                path.append(came_from[path[-1]])
            yield path[::-1]
            return
        row, column = divmod(cell, columns)
        for neighbor, in_bounds, is_closer in (
            (cell + 1, column + 1 < columns, column < goal_column),
            (cell - 1, column > 0, column > goal_column),
            (cell + columns, row + 1 < rows, row < goal_row),
            (cell - columns, row > 0, row > goal_row),
        ):
            if in_bounds and (neighbor == goal or neighbor not in blocked):
                (queue.appendleft if is_closer else queue.append)((neighbor, cell))
        yield None
