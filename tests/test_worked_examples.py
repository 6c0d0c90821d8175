"""Boundary tests for report queries, using small inputs and hand-computed expected rows."""

import math
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from curbflow.plans import accidents as accident_queries
from curbflow.plans import ingest, places, trips
from curbflow.sources.datasets import TABLE_SCHEMAS
from tests.events import (
    DEFAULT_CELL,
    MIDNIGHT,
    make_arrow_table,
    at_minute,
    clearance,
    end,
    onset,
    start,
    make_trip,
    collect_tuples,
)

MICROSECOND = 1 / 60e6
NEXT_CELL = (1300, 100)
NEXT_DISTRICT = (10_100, 100)


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner that numbers events from 0 in input order and reports times in minutes."""

    def normalize_value(value):
        if isinstance(value, datetime):
            value = (value - MIDNIGHT) / timedelta(minutes=1)
        return round(value, 6) if isinstance(value, float) else value

    def run_query(query, rides=(), accidents=(), ride_messages=()):
        tables = {"ride_messages": ride_messages}
        for name, events in {"rides": rides, "accidents": accidents}.items():
            tables[name] = [event._replace(seq=events.index(event)) for event in events]
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(rows, TABLE_SCHEMAS[name]),
                tmp_path / f"{name}.parquet",
            )
        rows = [
            tuple(map(normalize_value, row))
            for row in collect_tuples(query(spark, str(tmp_path)))
        ]
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    return run_query


def test_feed_quality(report):
    first_event = start(1, 0)
    rides = [
        first_event,
        first_event,
        end(2, 60 - MICROSECOND, 0.0),
        start(None, 60, goal=(-1, 0)),
    ]
    rides += [end(3, 60, math.nan)._replace(end_lat=math.inf)]
    rides += [start(4, 0)._replace(event_time=None)]
    assert report(ingest.ride_feed_quality, rides) == [
        (0, 3, 1, 0, 0, 0, 1, 3),
        (60, 2, 0, 1, 1, 1, 1, 0),
        (None, 1, 0, 1, 0, 0, 0, 0),
    ]


def test_event_delayed_exactly_ten_minutes_is_not_late(report):
    late_event = end(3, 10 - MICROSECOND)
    rides = [start(1, 20), start(2, 10), late_event, late_event]
    assert report(ingest.late_ride_events, rides) == [
        (2, 3, False, 10, 20, 600_000_001)
    ]


def test_partition_audit(report):
    # These messages, including the truncated one, are synthetic test data.
    payload = b'{"seq":1}'
    messages = [
        (3, 0, at_minute(1), b"k", payload),
        (4, 0, at_minute(1), None, b""),
        (7, 0, at_minute(2), b"k", b"{"),
    ]
    messages += [
        (9, 0, at_minute(3), b"k", b'{"seq":1,"ride_id":2}'),
        (0, 1, at_minute(0), b"k", payload),
    ]
    assert report(ingest.topic_partition_audit, ride_messages=messages) == [
        (0, 4, 3, 9, 3, 2, 1, 2, 1),
        (1, 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_unpaired_events(report):
    rides = [end(1, 0), start(1, 1), end(1, 2), start(1, 2), end(1, 3), start(1, 4)]
    assert report(trips.unpaired_ride_events, rides * 2) == [
        (0, 1, 0, "orphan_end"),
        (1, 1, 1, "superseded_start"),
        (4, 1, 3, "repeated_end"),
        (5, 1, 4, "open_start"),
    ]


def test_trip_plausibility_limits_are_inclusive(report):
    cases = [
        (1, 2.5),
        (180, 1.0),
        (1, 2.501),
        (1 - MICROSECOND, 1.0),
        (180.001, 1.0),
        (0, 0.0),
    ]
    rides = [
        event
        for ride_id, (duration, km) in enumerate(cases)
        for event in make_trip(ride_id, 0, duration, DEFAULT_CELL, DEFAULT_CELL, km)
    ]
    assert [(row[0], *row[4:]) for row in report(trips.implausible_trips, rides)] == [
        (2, 60_000, "too_fast"),
        (3, 59_999, "too_short"),
        (4, 10_800_060, "too_long"),
        (5, 0, "bad_distance"),
    ]


def test_flow_percentiles_are_not_interpolated(report):
    rides = [
        event
        for n in (2, 3, 6, 10)
        for event in make_trip(n, 0, n, DEFAULT_CELL, NEXT_DISTRICT)
    ]
    assert report(
        trips.origin_destination_flows,
        rides + make_trip(1, 0, 4, NEXT_DISTRICT, DEFAULT_CELL),
    ) == [
        (0, 1, 4, 180_000, 600_000, 16.5),
        (1, 0, 1, 240_000, 240_000, 15),
    ]


def test_speed_map(report):
    rides = make_trip(1, 59, 6, DEFAULT_CELL, NEXT_CELL) + make_trip(
        2, 60, 2, DEFAULT_CELL, DEFAULT_CELL
    )
    assert report(trips.route_speed_map, rides) == [
        (0, 0, 1, 10, 0.5),
        (0, 1, 1, 30, 1.5),
        (1, 0, 1, 10, 1),
    ]


def test_back_to_back_trips_do_not_overlap(report):
    spans = [(1, 4), (5, 7), (6, 0), (7, 3)]
    rides = [
        event
        for ride_id, span in enumerate(spans)
        for event in make_trip(ride_id, *span, DEFAULT_CELL, DEFAULT_CELL)
    ]
    assert report(trips.rides_in_progress, rides) == [
        (0, 1, 0, 1, 1),
        (5, 3, 2, 2, 2),
        (10, 0, 2, 0, 1),
    ]
    assert report(trips.cell_peak_load, rides) == [(0, 3, 2, 7)]


def test_trips_exactly_five_minutes_apart_are_shareable(report):
    starts = [
        (0, DEFAULT_CELL),
        (5, NEXT_CELL),
        (10, DEFAULT_CELL),
        (15 + MICROSECOND, DEFAULT_CELL),
        (5, NEXT_DISTRICT),
    ]
    rides = [
        event
        for ride_id, (minute, destination) in enumerate(starts)
        for event in make_trip(ride_id, minute, 1, DEFAULT_CELL, destination)
    ]
    assert report(trips.shareable_rides, rides) == [
        (0, 0, 0, 1, 2),
        (2, 1, 5, 2, 0),
        (4, 2, 10, 1, 2),
    ]


def test_threshold_curve(report):
    rides = [start(1, 0), start(2, 5), start(3, 0, NEXT_CELL), end(4, 0)]
    assert report(places.popularity_threshold_curve, rides) == [
        (False, 1, 3, 0, 0),
        (True, 1, 5, 2, 1),
        (True, 2, 2, 0, 0),
    ]


def test_top_places_are_limited_to_ten_per_window(report):
    rides = [start(cell, 0, (1250 * cell, 0)) for cell in [*range(11), 7]]
    ranking = [(7, 2), *((cell, 1) for cell in (0, 1, 2, 3, 4, 5, 6, 8, 9))]
    assert report(places.top_places_per_window, rides) == [
        (window_start, True, rank, *place)
        for window_start in (-10, -5, 0)
        for rank, place in enumerate(ranking, start=1)
    ]


def test_episodes_may_overlap(report):
    rides = [start(1, minute) for minute in (0, 0, 0, 0, 5, 20, 20, 20, 20)]
    assert report(places.popular_episodes, rides) == [
        (0, True, -10, 15, 3, 5, -5, 5),
        (0, True, 10, 35, 3, 4, 10, 4),
    ]


def test_surge_requires_two_dates_and_more_than_three_times_baseline(report):
    day1_rides = [start(1, 0)] * 6 + [start(2, 15)] * 7 + [start(3, 30)] * 3
    assert report(places.demand_surges, day1_rides) == []
    day2_rides = [start(4, 1440), start(5, 1455)] * 2
    assert report(places.demand_surges, day1_rides + day2_rides) == [
        (15, True, 0, 7, 2)
    ]


def test_net_flow(report):
    rides = [
        start(1, 0),
        start(2, 60 - MICROSECOND),
        end(3, 60),
        end(4, 180),
        end(5, 181),
    ]
    assert report(places.cell_net_flow, rides) == [
        (0, 0, 2, 0, -2, -2),
        (0, 60, 0, 1, 1, -1),
        (0, 180, 0, 2, 2, 1),
    ]


def test_heatmap_levels(report):
    assert report(
        places.place_heatmap_levels, make_trip(1, 0, 5, DEFAULT_CELL, (2500, 100))
    ) == [
        (0, 0, 0, 1, 0, 1),
        (0, 1, 0, 0, 0, 1),
        (0, 2, 0, 0, 1, 1),
        (1, 0, 0, 1, 0, 1),
        (1, 1, 0, 0, 1, 1),
        *((zoom, 0, 0, 1, 1, 1) for zoom in range(2, 7)),
    ]


def test_next_pickup_is_strictly_after_dropoff(report):
    rides = [
        end(1, 0),
        start(2, 0),
        start(3, 1),
        start(4, 1),
        end(5, 1),
        start(6, 2, NEXT_CELL),
    ]
    assert report(places.next_pickup_wait, rides) == [
        (0, 1, 0, 0, 2, 60_000_000),
        (4, 5, 1, 0, None, None),
    ]


def test_timeline_orders_events_with_equal_timestamps(report):
    start_event = start(1, 0)
    rides = [end(1, 0), start_event, start_event]
    accidents = [clearance(7, 0), onset(7, 0)]
    assert report(accident_queries.cell_timeline, rides, accidents) == [
        (0, 1, 0, "onset", 7, 1, 0, 1),
        (0, 2, 0, "start", 1, 1, 1, 1),
        (0, 3, 0, "start", 1, 1, 1, 1),
        (0, 4, 0, "end", 1, 0, 0, 1),
        (0, 5, 0, "cleared", 7, 0, 0, 0),
    ]


def test_ride_accident_overlap_includes_interval_endpoints(report):
    spans = [(1, 0, 10), (1, 20, 5), (2, 0, 10 - MICROSECOND)]
    rides = [
        event
        for span in spans
        for event in make_trip(*span, DEFAULT_CELL, DEFAULT_CELL)
    ] + [start(1, 30)]
    accidents = [onset(7, 10), clearance(7, 20), onset(8, 25), onset(9, 0, NEXT_CELL)]
    assert report(accident_queries.ride_accident_overlaps, rides, accidents) == [
        (0, 0, 0, 1, 7, 10, 10),
        (0, 2, 0, 1, 7, 20, 20),
        (0, 2, 2, 1, 8, 25, 25),
        (0, 6, 2, 1, 8, 30, None),
    ]
    assert report(accident_queries.accident_impact, rides, accidents) == [
        (0, 7, 0, 10, 1, 1, 1),
        (2, 8, 0, 25, 1, 1, 1),
        (3, 9, 1, 0, 0, 0, 0),
    ]


def test_overlapping_accidents_do_not_double_count_blocked_time(report):
    accidents = [
        onset(1, 0),
        onset(2, 1),
        clearance(1, 2),
        clearance(2, 3),
        onset(3, 0, NEXT_CELL),
    ]
    rides = [start(ride_id, 0) for ride_id in range(4)]
    assert report(accident_queries.accident_rate_by_cell, rides, accidents) == [
        (0, 4, 2, 180_000_000, 500),
        (1, 0, 1, 0, None),
    ]


def test_alerted_trip_delay_uses_unalerted_trips_as_baseline(report):
    baseline_rides = make_trip(1, 0, 2, DEFAULT_CELL, DEFAULT_CELL) + make_trip(
        2, 1440, 10, DEFAULT_CELL, DEFAULT_CELL, 3.0
    )
    alerted_rides = make_trip(3, 55, 12, DEFAULT_CELL, DEFAULT_CELL, 2.0) + make_trip(
        4, 60, 5, DEFAULT_CELL, DEFAULT_CELL
    )
    accidents = [onset(1, 50), onset(2, 56), clearance(1, 60), clearance(2, 60)]
    assert report(
        accident_queries.alerted_trip_delay, baseline_rides + alerted_rides, accidents
    ) == [
        (3, 55, 2, 720_000, 360_000, 2),
        (4, 60, 1, 300_000, None, None),
    ]


def test_300_metre_proximity_radius_is_inclusive(report):
    # A northward offset of 2,702 units is 300.46 metres; 2,703 units is 300.57 metres.
    cases = [(0, 2702), (10, 0), (0, 2703), (10 + MICROSECOND, 0)]
    rides = [
        event
        for ride_id, (minute, y) in enumerate(cases)
        for event in make_trip(ride_id, minute, 10, (0, y), (9000, y))
    ]
    assert report(
        accident_queries.rides_near_accidents, rides, [onset(7, 10, (5000, 0))]
    ) == [
        (0, 7, 10, 0, 0, 300),
        (0, 7, 10, 1, 10, 0),
    ]


def test_unmatched_accident_events(report):
    accidents = [
        onset(1, 0),
        onset(1, 1),
        clearance(1, 2, NEXT_CELL),
        onset(2, 3),
        clearance(2, 3),
    ]
    assert report(
        accident_queries.unmatched_accident_events, accidents=accidents * 2
    ) == [
        (0, 1, 0, 0, "never_cleared"),
        (1, 1, 1, 0, "repeated_onset"),
        (2, 1, 2, 1, "orphan_clearance"),
    ]


def test_late_events_insert_update_and_delete_alerts(report):
    rides = [start(1, 0), start(2, 0), end(9, 60), end(2, 5), start(3, 20)]
    accidents = [onset(7, 10), clearance(6, 60), onset(8, 10)]
    assert report(accident_queries.alert_late_merge, rides, accidents) == [
        (0, 1, 0, 10, "accident_onset", "updated", 1, 2),
        (0, 2, 1, 10, "accident_onset", "deleted", 1, None),
        (0, 3, 4, 20, "ride_start", "inserted", None, 1),
    ]


def test_trip_ending_on_window_boundary_counts_in_later_window(report):
    rides = make_trip(1, 1, 3, DEFAULT_CELL, NEXT_DISTRICT) + make_trip(
        2, -175, 180, DEFAULT_CELL, NEXT_DISTRICT, 30.0
    )
    assert report(trips.stream_speed_windows, rides) == [
        (-10, 1, 1, 20),
        (-5, 1, 2, 15),
        (0, 1, 2, 15),
        (5, 1, 1, 10),
    ]


def test_late_event_does_not_overwrite_newer_status(report):
    rides = [end(1, 50, goal=NEXT_CELL), start(2, 50), start(1, 50), end(2, 0)]
    assert report(places.stream_ride_status, rides) == [
        (1, "ended", 50, 50, 0, 1),
        (2, "ongoing", 0, 50, 1, 0),
    ]


def test_all_clear_is_emitted_only_on_last_clearance(report):
    rides = [start(1, 0), start(1, 1), start(2, 0), end(2, 9), start(3, 9)]
    accidents = [
        onset(7, 0),
        onset(8, 0),
        clearance(7, 5),
        last_clearance := clearance(8, 9),
        last_clearance,
    ]
    assert report(accident_queries.stream_all_clear, rides, accidents) == [
        (3, 1, 0, 9, 0),
        (3, 3, 0, 9, 4),
    ]


def test_alerts_exactly_five_minutes_apart_are_grouped_in_one_digest(report):
    rides = [start(1, 0, goal=NEXT_CELL), end(2, 3), end(3, 7), end(4, 30)]
    accidents = [
        onset(7, 0),
        onset(8, 5, NEXT_CELL),
        onset(7, 5),
        onset(7, 10 + MICROSECOND),
    ]
    assert report(accident_queries.stream_ride_alert_digest, rides, accidents) == [
        (1, 0, 5, 3, 2),
        (1, 10, 10, 1, 1),
    ]
