"""Test grid cell assignment, routes and the geofence filter."""

import math
import random
from collections import Counter

import pytest

from curbflow import Grid
from curbflow.operators.cells import (
    explode_route_cells,
    with_accident_cell,
    with_center,
)
from curbflow.operators.cleansing import geofence, with_verdict
from curbflow.operators.route_arrays import with_route
from tests import sequential
from tests.events import frame, start, collect_tuples

SEGMENT_SCHEMA = "start_x int, start_y int, end_x int, end_y int"


def collect_cell_ids(spark, positions, **grid_kwargs):
    cells_df = with_accident_cell(
        spark.createDataFrame(positions, "lon double, lat double"), Grid(**grid_kwargs)
    )
    return [row.cell_id for row in cells_df.collect()]


def test_cell_ids_for_corners_and_invalid_coordinates(spark):
    inside = {
        (-74.25, 40.5): 0,
        (-73.985, 40.758): 90852,
        (-73.700001, 40.949999): 158399,
    }
    outside = [
        (lon, 40.7)
        for lon in (-73.7, -74.250001, 0.0, None, math.nan, math.inf, -1e308)
    ]
    assert collect_cell_ids(spark, [*inside, *outside]) == [*inside.values()] + [
        None
    ] * len(outside)


def test_bounds_check_matches_reference_at_rounding_boundaries(spark):
    def get_boundary_values(edge):
        return [edge - 0.5e-6 + step * math.ulp(edge) for step in range(-6, 7)]

    positions = [
        (lon, 40.7) for edge in (-74.25, -73.7) for lon in get_boundary_values(edge)
    ]
    positions += [
        (-74.0, lat) for edge in (40.5, 40.95) for lat in get_boundary_values(edge)
    ]
    points = [sequential.point(*position) for position in positions]
    assert collect_cell_ids(spark, positions) == [
        point and sequential.point_to_cell(point) for point in points
    ]


def test_custom_grid_with_partial_last_column(spark):
    london = dict(west=-0.5, south=51.0, east=0.25, north=52.0, cell_size=100_000)
    assert collect_cell_ids(
        spark, [(0.0, 51.0), (0.24, 51.1), (0.25, 51.1)], **london
    ) == [5, 15, None]


def test_every_center_maps_back_to_its_cell(spark):
    centers_df = with_center(spark.range(Grid().cells).selectExpr("int(id) AS cell_id"))
    cells_df = with_accident_cell(centers_df.withColumnRenamed("cell_id", "own"))
    assert cells_df.filter("own IS DISTINCT FROM cell_id").isEmpty()


@pytest.mark.parametrize(
    "settings",
    [
        dict(west=-73.0),
        dict(north=math.nan),
        dict(cell_size=0),
        dict(cell_size=1),
        dict(east=100.0),
    ],
)
def test_invalid_grid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Grid(**settings)


def test_routes_match_exact_geometry_in_both_directions(spark):
    assert sequential.route((625, 625), (3125, 3125)) == {0, 441, 882}
    assert sequential.route((625, 1875), (1875, 625)) == {1, 440, 441}
    rng = random.Random(0)
    segments = {(0, 0, 0, 0), (0, 0, 549_999, 449_999), (0, 448_750, 448_750, 0)}
    for _ in range(1500):
        segments.add(
            tuple(
                625 * rng.randrange(1, 12) + rng.choice([0, 0, 0, 1, -1])
                for _ in range(4)
            )
        )
    segments.update(tuple(rng.randrange(450_000) for _ in range(4)) for _ in range(30))
    segments.update([seg[2:] + seg[:2] for seg in segments])

    expected = Counter(
        (*seg, cell) for seg in segments for cell in sequential.route(seg[:2], seg[2:])
    )
    df = spark.createDataFrame(list(segments), SEGMENT_SCHEMA)
    assert Counter(collect_tuples(explode_route_cells(df))) == expected
    assert (
        Counter(
            collect_tuples(with_route(df).selectExpr(*df.columns, "explode(route)"))
        )
        == expected
    )


def test_verdicts_are_consistent_with_geofence_filter(spark):
    event = start(1, 0)
    rides = frame(
        spark,
        [
            event._replace(ride_id=None, event_time=None),
            event._replace(start_lon=0.0, end_lat=math.nan),
            event._replace(start_lon=0.0, end_lat=0.0),
            event._replace(end_lat=0.0),
        ],
    )
    verdicts = [row.verdict for row in with_verdict(rides).collect()]
    assert verdicts == ["kept", "no_position", "start_outside", "end_outside"]
    assert collect_tuples(geofence(rides)) == collect_tuples(rides)[:1]
