"""Tests for ride event pairing and sliding window counts."""

from collections import Counter
from datetime import timedelta

import pytest

from curbflow import SlidingWindow
from curbflow.operators.places import popular_places
from curbflow.operators.trips import trips
from tests import sequential
from tests.events import (
    at_minute,
    end,
    frame,
    start,
    generate_edge_case_events,
    collect_tuples,
)

# Maps the events of one ride ID (kind:minute:distance, in arrival order) to the expected speeds.
PAIRING_CASES = {
    "start:0 end:10:2.5": [15.0],
    "end:10:2.5": [],
    "start:0": [],
    "start:0 start:2 end:10:2.0": [15.0],
    "start:0 end:10:2.5 end:12:9.0": [15.0],
    "start:0 start:2 end:10:2.0 end:12:9.0": [15.0],
    "start:0 end:10:2.5 start:20 end:50:5.0": [15.0, 10.0],
    "end:5:1.0 start:5": [None],
    "end:10:2.5 start:0": [15.0],
    "start:10 end:0:2.5": [],
    "start:0 end:30:-1.0": [-2.0],
}


def test_pairing_cases(spark):
    events = [
        (start if kind == "start" else end)(ride_id, *map(float, args))
        for ride_id, case in enumerate(PAIRING_CASES)
        for kind, *args in (token.split(":") for token in case.split())
    ]
    actual = trips(frame(spark, events)).orderBy("start_time").collect()
    for ride_id, (case, expected_speeds) in enumerate(PAIRING_CASES.items()):
        assert [
            row.avg_speed for row in actual if row.ride_id == ride_id
        ] == expected_speeds, case


@pytest.mark.parametrize("seed", [1, 2])
def test_pairing_matches_sequential_model(spark, crowded, seed):
    rides, _ = generate_edge_case_events(seed)
    actual = collect_tuples(trips(frame(spark, rides)).select("start_seq", "end_seq"))
    assert sorted(actual) == sorted(
        (start_event.seq, end_event.seq)
        for start_event, end_event in sequential.trips(rides)
    )


def test_windows_are_half_open_and_threshold_is_exclusive(spark):
    rides_df = frame(spark, [start(1, 1), start(2, 5), end(3, 5)])
    places_df = popular_places(rides_df, threshold=1).drop("lon", "lat")
    assert sorted(collect_tuples(places_df)) == [
        (at_minute(-5), at_minute(10), True, 0, 2),
        (at_minute(0), at_minute(15), True, 0, 2),
    ]
    assert popular_places(rides_df, threshold=2).isEmpty()


def test_window_length_need_not_be_multiple_of_slide(spark):
    minutes = [0, 1.5, 3, 4, 9.99, 10, 17]
    window = SlidingWindow(timedelta(minutes=10), timedelta(minutes=4))
    places_df = popular_places(
        frame(spark, [start(1, minute) for minute in minutes]), 0, window=window
    )
    expected = Counter(
        at_minute(s)
        for s in range(-12, 20, 4)
        for minute in minutes
        if s <= minute < s + 10
    )
    assert (
        dict(collect_tuples(places_df.select("window_start", "ride_count"))) == expected
    )


def test_invalid_parameters_are_rejected(spark):
    with pytest.raises(ValueError):
        SlidingWindow(slide=timedelta(hours=1))
    with pytest.raises(ValueError):
        popular_places(frame(spark, []), threshold=-1)
