"""Test accident alert rules with explicit cases and against the sequential reference."""

from collections import Counter
from datetime import timedelta

import pytest

from curbflow.operators.alerts import alerts
from curbflow.schemas import ACCIDENT_SCHEMA
from tests import sequential
from tests.events import (
    clearance,
    end,
    frame,
    onset,
    start,
    generate_edge_case_events,
    collect_tuples,
)

# Maps a sequence of "type:id" events, one minute apart in a single cell, to the expected
# (ride_start, accident_onset) alert counts.
CASES = {
    "onset:1 start:1": (1, 0),
    "start:1 onset:1": (0, 1),
    "onset:1 onset:2 start:1": (1, 0),
    "start:1 onset:1 onset:2": (0, 2),
    "start:1 start:2 onset:1": (0, 2),
    "onset:1 clearance:1 start:1": (0, 0),
    "start:1 end:1 onset:1": (0, 0),
    "onset:1 onset:2 clearance:1 start:1": (1, 0),
    "start:1 start:1 onset:1": (0, 1),
    "onset:1 start:1 start:1": (2, 0),
    "start:1 onset:1 onset:1": (0, 2),
    "onset:1 onset:1 clearance:1 start:1": (0, 0),
    "end:1 clearance:1 onset:1 start:1": (1, 0),
}


def collect_alerts(spark, rides, accidents, max_age=None):
    alerts_df = alerts(
        frame(spark, rides), frame(spark, accidents, ACCIDENT_SCHEMA), max_age=max_age
    )
    return collect_tuples(alerts_df.select("cell_id", "seq", "alert_time", "cause"))


def test_alert_counts_per_event_sequence(spark):
    rides, accidents = [], []
    for cell, case in enumerate(CASES):
        location = (1250 * cell, 0)
        for minute, token in enumerate(case.split()):
            kind, entity_id = token.split(":")
            make_event = {
                "start": start,
                "end": end,
                "onset": onset,
                "clearance": clearance,
            }[kind]
            if make_event in (start, end):
                rides.append(
                    make_event(int(entity_id), minute, origin=location, goal=location)
                )
            else:
                accidents.append(make_event(int(entity_id), minute, location))
    counts = Counter(
        (cell, cause) for cell, _, _, cause in collect_alerts(spark, rides, accidents)
    )
    for cell, (case, expected) in enumerate(CASES.items()):
        assert (
            counts[cell, "ride_start"],
            counts[cell, "accident_onset"],
        ) == expected, case


def test_simultaneous_events_emit_one_alert(spark):
    actual = collect_alerts(
        spark, [end(1, 0), start(1, 0)], [clearance(1, 0), onset(1, 0)]
    )
    assert [cause for *_, cause in actual] == ["ride_start"]


def test_end_event_with_shorter_route_leaves_other_cells_active(spark):
    far_point = (3000, 100)
    actual = collect_alerts(
        spark,
        [start(1, 0, goal=far_point), end(1, 1)],
        [onset(1, 2), onset(2, 2, far_point)],
    )
    assert [cell for cell, *_ in actual] == [2]


@pytest.mark.parametrize(
    "max_age", [None, timedelta(minutes=30)], ids=["forever", "lapsing"]
)
@pytest.mark.parametrize("limits", ["spark", "crowded"])
def test_alerts_match_sequential_reference(spark, request, limits, max_age):
    request.getfixturevalue(limits)
    rides, accidents = generate_edge_case_events(seed=3)
    expected = sequential.alerts(rides, accidents, max_age or timedelta.max)
    assert Counter(collect_alerts(spark, rides, accidents, max_age)) == Counter(
        expected
    )
