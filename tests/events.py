"""Builders for synthetic ride and accident events used in tests."""

from __future__ import annotations

import itertools
import json
import math
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbflow.schemas import ACCIDENT_SCHEMA, RIDE_SCHEMA
from curbflow.sources.datasets import TABLE_SCHEMAS

MIDNIGHT = datetime(2024, 4, 4, tzinfo=UTC)
DEFAULT_CELL = (100, 100)

_next_seq = itertools.count(1).__next__


class Ride(NamedTuple):
    ride_id: int | None
    event_time: datetime | None
    is_start: bool | None
    start_lon: float | None
    start_lat: float | None
    end_lon: float | None
    end_lat: float | None
    travel_distance: float | None
    seq: int


class Accident(NamedTuple):
    accident_id: int | None
    event_time: datetime | None
    is_cleared: bool | None
    lon: float | None
    lat: float | None
    seq: int


def at_minute(minute: float) -> datetime:
    return MIDNIGHT + timedelta(minutes=minute)


def to_degrees(point: tuple[int, int]) -> tuple[float, float]:
    return (point[0] - 74_250_000) / 1e6, (point[1] + 40_500_000) / 1e6


def start(ride_id: int, minute: float, origin=DEFAULT_CELL, goal=DEFAULT_CELL) -> Ride:
    return Ride(
        ride_id,
        at_minute(minute),
        True,
        *to_degrees(origin),
        *to_degrees(goal),
        None,
        _next_seq(),
    )


def end(
    ride_id: int,
    minute: float,
    distance: float | None = 1.0,
    origin=DEFAULT_CELL,
    goal=DEFAULT_CELL,
) -> Ride:
    return Ride(
        ride_id,
        at_minute(minute),
        False,
        *to_degrees(origin),
        *to_degrees(goal),
        distance,
        _next_seq(),
    )


def make_trip(
    ride_id: int, minute: float, duration_minutes: float, origin, goal, distance=1.0
) -> list[Ride]:
    return [
        start(ride_id, minute, origin, goal),
        end(ride_id, minute + duration_minutes, distance, origin, goal),
    ]


def onset(accident_id: int, minute: float, point=DEFAULT_CELL) -> Accident:
    return Accident(
        accident_id, at_minute(minute), False, *to_degrees(point), _next_seq()
    )


def clearance(accident_id: int, minute: float, point=DEFAULT_CELL) -> Accident:
    return Accident(
        accident_id, at_minute(minute), True, *to_degrees(point), _next_seq()
    )


def with_dirty_rows(events: Sequence[Ride]) -> list[Ride]:
    """Add duplicates and invalid rows that produce no extra trips or distinct clean events."""
    corruptions = [
        {"ride_id": None},
        {"event_time": None},
        {"is_start": None},
        {"start_lon": math.nan},
        {"start_lat": None},
        {"end_lon": math.inf},
        {"end_lat": 0.0},
    ]
    pairs = zip(events[::3], itertools.cycle(corruptions))
    return [
        *events,
        *events[::5],
        *(event._replace(seq=_next_seq(), **overrides) for event, overrides in pairs),
    ]


def make_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType = RIDE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_tuples(rows: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    return [tuple(row.values()) for row in rows.toArrow().to_pylist()]


def _serialize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.isoformat()
    return (
        json.dumps(value)
        if isinstance(value, float) and not math.isfinite(value)
        else value
    )


def as_line(event: tuple) -> str:
    return ",".join(
        "" if value is None else str(_serialize_value(value)) for value in event
    )


def as_json(event: Ride) -> bytes:
    return json.dumps(
        {name: _serialize_value(value) for name, value in event._asdict().items()}
    ).encode()


def generate_edge_case_events(
    seed: int = 0, size: int = 900
) -> tuple[list[Ride], list[Accident]]:
    """Generate edge-case events concentrated in a few cells and timestamps around the Unix epoch.

    A third of the rides share id 0, one event has dozens of duplicates, points lie on cell edges
    and corners, most timestamps tie, arrival is out of order, and any field but `seq` may be null.
    """
    rng = random.Random(seed)
    epoch_minute = (datetime(1970, 1, 1, tzinfo=UTC) - MIDNIGHT) / timedelta(minutes=1)

    def sample_point() -> tuple[int, int]:
        return 7500 + 625 * rng.randrange(8), 7500 + 625 * rng.randrange(8)

    def sample_minute(fraction: float) -> float:
        slot = int(fraction * 100) - rng.choice([0] * 7 + [1, 3, 40])
        return (
            epoch_minute
            + 5 * (slot - 50)
            + rng.choice([0] * 8 + [1, 1 / 60e6])
            + 1440 * (slot > 90)
        )

    def maybe_corrupt(event: Ride | Accident) -> Ride | Accident:
        field = rng.choice(event._fields[:-1])
        is_float = isinstance(getattr(event, field), float)
        bad_value = (
            rng.choice([None, 0.0, -1.0, math.nan, math.inf, -1e300])
            if is_float
            else None
        )
        return event._replace(**{field: bad_value}) if rng.random() < 0.08 else event

    routes = [(sample_point(), sample_point()) for _ in range(size)]
    rides, accidents = [], []
    for index in range(size):
        ride_id = 0 if rng.random() < 1 / 3 else 1 + (index + rng.randrange(40)) // 6
        route = rng.choice(routes[:12]) if ride_id % 5 == 0 else routes[ride_id]
        event_minute = sample_minute(index / size)
        distance = rng.randrange(1, 60) / 4
        event = (
            start(ride_id, event_minute, *route)
            if rng.random() < 0.55
            else end(ride_id, event_minute, distance, *route)
        )
        rides += [maybe_corrupt(event)._replace(seq=7 * index - 1000)] * rng.choice(
            [1] * 12 + [2]
        )
    rides += [start(-5, sample_minute(0.5), *routes[0])._replace(seq=7 * size)] * 60

    locations = [sample_point() for _ in range(5)]
    for index in range(size // 6):
        accident_id = rng.choice([1, 1, 2, 3, 4, 5 + index // 20])
        make_event = rng.choice([onset, clearance, clearance])
        event = make_event(
            accident_id,
            sample_minute(index * 6 / size),
            rng.choice(locations[: 1 + accident_id % 5]),
        )
        accidents += [maybe_corrupt(event)._replace(seq=7 * index - 1000)] * rng.choice(
            [1] * 12 + [2]
        )
    return rides, accidents


def write_data_folder(
    data_dir: Path, rides: Sequence[Ride], accidents: Sequence[Accident]
) -> str:
    """Write all five tables to `data_dir`.

    The line and message tables repeat the events, with some modified or truncated.
    """
    rng = random.Random(1)
    resent_rides = [
        ride._replace(travel_distance=9.0) if rng.random() < 0.1 else ride
        for ride in rides
    ]
    resent_rides += [ride._replace(seq=ride.seq + 1) for ride in rides[::20]]

    def build_line_rows(events: Sequence[tuple], schema: StructType) -> list[tuple]:
        lines = [
            as_line(event)[: rng.choice([None] * 30 + [0, 20])] for event in events
        ]
        lines += [",".join(schema.names)] * bool(events)
        return [(rng.randrange(3), line_no, line) for line_no, line in enumerate(lines)]

    offsets = [
        itertools.accumulate(iter(lambda: rng.choice([1] * 20 + [2, 70]), 0))
        for _ in range(2)
    ]
    messages = []
    for index, event in enumerate(resent_rides):
        value = as_json(event)[: rng.choice([None] * 30 + [0, 20])]
        partition = rng.randrange(2)
        key = rng.choice([b"1", b"1", None])
        messages.append(
            (
                next(offsets[partition]) - 200,
                partition,
                at_minute(index // 4),
                key,
                value,
            )
        )

    tables = {
        "rides": rides,
        "accidents": accidents,
        "ride_lines": build_line_rows(resent_rides, RIDE_SCHEMA),
        "accident_lines": build_line_rows(accidents, ACCIDENT_SCHEMA),
        "ride_messages": messages,
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
