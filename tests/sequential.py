"""Brute-force reference implementations that process events in sequence without library code."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import timedelta
from fractions import Fraction
from functools import cache
from itertools import pairwise

from tests.events import Accident, Ride

CELL, COLUMNS, ROWS = 1250, 440, 360


def point(lon: float | None, lat: float | None) -> tuple[int, int] | None:
    if lon is None or lat is None or not (abs(lon) < 180 and abs(lat) < 90):
        return None
    x = math.floor(lon * 1e6 + 0.5) + 74_250_000
    y = math.floor(lat * 1e6 + 0.5) - 40_500_000
    return (x, y) if 0 <= x < CELL * COLUMNS and 0 <= y < CELL * ROWS else None


def point_to_cell(coords: tuple) -> int:
    return coords[1] // CELL * COLUMNS + coords[0] // CELL


@cache
def route(origin: tuple[int, int], goal: tuple[int, int]) -> frozenset[int]:
    """Return the cells at a segment's endpoints, grid crossings and the midpoints between them."""
    samples = {Fraction(0), Fraction(1)}
    for a, b in zip(origin, goal):
        grid_lines = range(min(a, b) // CELL + 1, max(a, b) // CELL + 1)
        samples.update(Fraction(line * CELL - a, b - a) for line in grid_lines)
    samples.update([(t0 + t1) / 2 for t0, t1 in pairwise(sorted(samples))])
    return frozenset(
        point_to_cell([a + t * (b - a) for a, b in zip(origin, goal)]) for t in samples
    )


def ride_endpoints(ride: Ride) -> tuple:
    return point(ride.start_lon, ride.start_lat), point(ride.end_lon, ride.end_lat)


def clean_and_sort_rides(rides: Iterable[Ride]) -> list[Ride]:
    valid_rides = (
        ride for ride in rides if None not in (*ride[:3], *ride_endpoints(ride))
    )
    return sorted(
        valid_rides, key=lambda ride: (ride.event_time, not ride.is_start, ride.seq)
    )


def trips(rides: Iterable[Ride]) -> list[tuple[Ride, Ride]]:
    pending_starts, pairs = {}, []
    for event in clean_and_sort_rides(rides):
        if event.is_start:
            pending_starts[event.ride_id] = event
        elif event.ride_id in pending_starts:
            pairs.append((pending_starts.pop(event.ride_id), event))
    return pairs


def alerts(
    rides: Iterable[Ride],
    accidents: Iterable[Accident],
    max_age: timedelta = timedelta.max,
) -> list[tuple]:
    """Return (cell, START seq, alert time, cause) for every alert."""
    events_by_cell = defaultdict(list)
    for ride in clean_and_sort_rides(rides):
        for cell in route(*ride_endpoints(ride)):
            events_by_cell[cell].append(
                (ride.event_time, 1 if ride.is_start else 2, ride.seq, ride.ride_id)
            )
    for accident in accidents:
        if None not in (*accident[:3], location := point(accident.lon, accident.lat)):
            events_by_cell[point_to_cell(location)].append(
                (
                    accident.event_time,
                    3 * accident.is_cleared,
                    accident.seq,
                    accident.accident_id,
                )
            )

    alert_rows = []
    for cell, cell_events in events_by_cell.items():
        open_rides, open_accidents = {}, {}
        for time, type_order, seq, entity_id in sorted(cell_events):
            open_rides, open_accidents = (
                {
                    key: first
                    for key, first in state.items()
                    if time - first[0] <= max_age
                }
                for state in (open_rides, open_accidents)
            )
            state = open_rides if type_order in (1, 2) else open_accidents
            if type_order >= 2:
                state.pop(entity_id, None)
                continue
            state.setdefault(entity_id, (time, seq))
            if type_order == 0:
                alert_rows += [
                    (cell, first[1], time, "accident_onset")
                    for first in open_rides.values()
                ]
            elif open_accidents:
                alert_rows.append((cell, seq, time, "ride_start"))
    return alert_rows


def alerts_by_arrival(events: Iterable[Ride | Accident]) -> list[tuple]:
    """Return (cell, START seq, START time, alert time, cause, cause seq) in arrival order."""
    open_rides = defaultdict(dict)
    open_accidents = defaultdict(set)
    alert_rows = []
    for event in events:
        if isinstance(event, Accident):
            if None in (*event[:3], location := point(event.lon, event.lat)):
                continue
            cell, cause = point_to_cell(location), (
                event.event_time,
                "accident_onset",
                event.seq,
            )
            if event.is_cleared:
                open_accidents[cell].discard(event.accident_id)
            else:
                open_accidents[cell].add(event.accident_id)
                alert_rows += [
                    (cell, ride.seq, ride.event_time, *cause)
                    for ride in open_rides[cell].values()
                ]
        elif clean_and_sort_rides([event]):
            cause = (event.event_time, "ride_start", event.seq)
            for cell in route(*ride_endpoints(event)):
                if not event.is_start:
                    open_rides[cell].pop(event.ride_id, None)
                    continue
                open_rides[cell].setdefault(event.ride_id, event)
                if open_accidents[cell]:
                    alert_rows.append((cell, event.seq, event.event_time, *cause))
    return alert_rows
