"""Test graph metrics, communities, rebalancing, detours and stands against small exact solvers."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from statistics import median_low

import numpy as np
import pytest

from curbflow.analytics.detours import find_shortest_path
from curbflow.analytics.network import (
    detect_communities,
    compute_pagerank,
    compute_shortest_times,
)
from curbflow.analytics.rebalancing import plan_rebalancing_moves
from curbflow.models.kmeans import find_stand_sites
from curbflow.operators.cleansing import distinct_starts
from curbflow.operators.trips import trips
from curbflow.plans import dispatch
from curbflow.plans.definitions_sql import SHARED_CTES
from curbflow.session import overridden
from tests.comparing import sql_tuples
from tests.events import frame, start, make_trip, collect_tuples, with_dirty_rows
from tests.sequential import point_to_cell

METRES_PER_MICRODEGREE = np.array([0.0843, 0.1112])


@pytest.fixture
def several_blocks(spark):
    with overridden(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 3}
    ):
        yield


def random_legs(num_points, num_legs):
    """Generate (origin, destination, minutes) trips, with self-loops, dangling nodes and a hub."""
    rng = random.Random(0)
    points = [
        (rng.randrange(100_000), rng.randrange(100_000)) for _ in range(num_points)
    ]
    origins = points[:1] * 5 + points[: num_points * 4 // 5]
    return [
        (rng.choice(origins), rng.choice(points), rng.randint(1, 4))
        for _ in range(num_legs)
    ]


def make_trips_from_legs(spark, legs, start_minute=lambda i: 0):
    events = [
        event
        for i, (a, b, minutes) in enumerate(legs)
        for event in make_trip(i, start_minute(i), minutes, a, b)
    ]
    return trips(frame(spark, with_dirty_rows(events)))


def test_pagerank_matches_stationary_distribution(spark, several_blocks):
    legs = random_legs(60, 150)
    cells = sorted({point_to_cell(point) for leg in legs for point in leg[:2]})
    counts = np.zeros((len(cells), len(cells)))
    for origin, destination, _ in legs:
        counts[
            cells.index(point_to_cell(origin)), cells.index(point_to_cell(destination))
        ] += 1
    edge_probs = 0.85 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    transition = edge_probs + (1 - edge_probs.sum(axis=1, keepdims=True)) / len(cells)
    expected = [
        cells,
        counts.sum(axis=1),
        counts.sum(axis=0),
        np.linalg.matrix_power(transition, 512)[0],
    ]
    actual = sorted(collect_tuples(compute_pagerank(make_trips_from_legs(spark, legs))))
    np.testing.assert_allclose(np.transpose(actual), expected, rtol=1e-7)


def test_shortest_times_match_dijkstra(spark, several_blocks):
    legs = random_legs(60, 170)
    durations = defaultdict(list)
    for origin, destination, minutes in legs:
        durations[point_to_cell(origin), point_to_cell(destination)].append(
            minutes * 60_000
        )
    departures = Counter(point_to_cell(origin) for origin, _, _ in legs)
    queue = [(0, 0, max(sorted(departures), key=departures.get))]
    shortest = {}
    while queue:
        time, hops, cell = heapq.heappop(queue)
        if cell not in shortest:
            shortest[cell] = (cell, time, hops)
            for (origin, destination), samples in durations.items():
                if origin == cell:
                    heapq.heappush(
                        queue, (time + median_low(samples), hops + 1, destination)
                    )
    assert sorted(
        collect_tuples(compute_shortest_times(make_trips_from_legs(spark, legs)))
    ) == sorted(shortest.values())


def test_community_modularity_is_near_local_optimum(spark, week_dir):
    districts, degrees, zone_ids = np.transpose(
        sorted(collect_tuples(dispatch.mobility_communities(spark, week_dir)))
    )
    sql = "SELECT start_district, end_district FROM trips WHERE start_district != end_district"
    weights = np.zeros((len(districts), len(districts)))
    np.add.at(
        weights,
        tuple(np.searchsorted(districts, sql_tuples(week_dir, SHARED_CTES + sql)).T),
        1,
    )
    weights += weights.T
    assert np.array_equal(degrees, weights.sum(axis=1))
    assert all(
        districts[zone_ids == zone_id].min() == zone_id for zone_id in set(zone_ids)
    )

    modularity_matrix = (
        weights / degrees.sum() - np.outer(degrees, degrees) / degrees.sum() ** 2
    )
    np.fill_diagonal(modularity_matrix, 0)
    tile_ids = districts // 55 // 4 * 100 + districts % 55 // 4
    zone_score, tile_score = (
        modularity_matrix[np.equal.outer(ids, ids)].sum()
        for ids in (zone_ids, tile_ids)
    )
    assert zone_score > tile_score
    membership = np.equal.outer(zone_ids, np.unique(zone_ids))
    gains = modularity_matrix @ membership
    assert 2 * (gains.max(axis=1) - gains[membership]).max() < 0.001
    assert 2 * np.triu(membership.T @ gains, 1).max() < 0.001


def test_detects_spatially_interleaved_communities(spark, several_blocks):
    cliques = [[(10_000 * n, 0) for n in range(offset, 12, 2)] for offset in (0, 1)]
    legs = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    zones = collect_tuples(
        detect_communities(make_trips_from_legs(spark, legs)).select(
            "district", "zone_id"
        )
    )
    assert sorted(zones) == [(district, district % 2) for district in range(12)]


def test_rebalancing_meets_hourly_demand_at_minimum_cost(spark):
    def point_to_district(point):
        return point[1] // 10_000 * 55 + point[0] // 10_000

    def manhattan_distance(a, b):
        return abs(a % 55 - b % 55) + abs(a // 55 - b // 55)

    legs = random_legs(14, 7 * 24)
    moves = collect_tuples(
        plan_rebalancing_moves(make_trips_from_legs(spark, legs, lambda i: i // 7 * 60))
    )
    for hour in range(24):
        demand, supply = (
            [point_to_district(leg[endpoint]) for leg in legs[7 * hour : 7 * hour + 7]]
            for endpoint in (0, 1)
        )
        taxi_moves = [
            (a, b)
            for time, a, b, count in moves
            if time.hour == hour
            for _ in range(count)
        ]
        assert Counter(a for a, _ in taxi_moves) == Counter(supply) - Counter(demand)
        assert Counter(b for _, b in taxi_moves) == Counter(demand) - Counter(supply)
        min_cost = min(
            sum(map(manhattan_distance, supply, order))
            for order in permutations(demand)
        )
        assert sum(manhattan_distance(*move) for move in taxi_moves) == min_cost


def assert_shortest_path(path, source, target, blocked, columns, rows):
    def get_neighbors(cell):
        row, column = divmod(cell, columns)
        candidates = [
            (row, column + 1),
            (row, column - 1),
            (row + 1, column),
            (row - 1, column),
        ]
        return {
            r * columns + c for r, c in candidates if 0 <= r < rows and 0 <= c < columns
        }

    frontier = {source}
    closed = set(blocked) - {target} | {source}
    moves = 0
    while frontier and target not in frontier:
        frontier = set().union(*map(get_neighbors, frontier)) - closed
        closed |= frontier
        moves += 1
    if not frontier:
        assert path is None
    else:
        assert (path[0], path[-1], len(path)) == (source, target, moves + 1)
        assert all(b in get_neighbors(a) for a, b in pairwise(path)) and not set(
            blocked
        ) & set(path[1:-1])


def test_finds_shortest_paths_in_random_mazes():
    rng = random.Random(0)
    for _ in range(2000):
        blocked = set(rng.sample(range(63), rng.randrange(30)))
        maze = rng.randrange(63), rng.randrange(63), blocked, 9, 7
        assert_shortest_path(find_shortest_path(*maze), *maze)


def test_detours_avoid_accidents_active_at_ride_start(spark, tangled_dir):
    sql = """SELECT s.seq, start_cell, end_cell, list(a.cell_id)
        FROM clean s JOIN accident_periods a
            ON s.event_time BETWEEN a.event_time AND coalesce(a.closed_time, 'infinity')
        WHERE s.seq IN (SELECT seq FROM alerts WHERE cause = 'ride_start')
        GROUP BY ALL ORDER BY 1"""
    actual = sorted(
        collect_tuples(
            dispatch.accident_detours(spark, tangled_dir).select(
                "start_seq", "moves", "path"
            )
        )
    )
    for (seq, moves, path), expected in zip(
        actual, sql_tuples(tangled_dir, SHARED_CTES + sql), strict=True
    ):
        assert (seq, moves) == (expected[0], path and len(path) - 1)
        assert_shortest_path(path, *expected[1:], 440, 360)


def test_stand_sites_converge_and_beat_busiest_district_baseline(spark, week_dir):
    sql = "SELECT DISTINCT ON (seq) sx, sy FROM clean WHERE is_start"
    points = np.array(sql_tuples(week_dir, SHARED_CTES + sql))

    def squared_distances(sites):
        return (((points[:, np.newaxis] - sites) * METRES_PER_MICRODEGREE) ** 2).sum(
            axis=2
        )

    stands = np.array(
        sorted(
            collect_tuples(dispatch.taxi_stand_sites(spark, week_dir)),
            key=lambda row: row[1:],
        )
    )
    nearest = squared_distances(stands[:, 1:3]).argmin(axis=1)
    cost = squared_distances(stands[:, 1:3]).min(axis=1).sum()
    assert stands[:, 0].tolist() == list(range(1, 51))
    assert np.array_equal(stands[:, 3], np.bincount(nearest)) and stands[:, 3].all()
    centroids = np.array([points[nearest == stand].mean(axis=0) for stand in range(50)])
    assert squared_distances(centroids).min(axis=1).sum() > 0.99 * cost
    busiest = [
        district
        for district, _ in Counter(map(tuple, points // 10_000)).most_common(50)
    ]
    assert cost < squared_distances(np.array(busiest) * 10_000 + 5000).min(axis=1).sum()


@pytest.mark.parametrize("distinct", [1, 7, 52])
def test_single_district_gets_one_stand_per_distinct_point_up_to_limit(
    spark, several_blocks, distinct
):
    points = [(10 * n, n * n) for n in range(distinct)] * 2
    rides = frame(spark, with_dirty_rows([start(1, 0, point) for point in points]))
    pickups = [
        row.pickups for row in find_stand_sites(distinct_starts(rides)).collect()
    ]
    assert (
        len(pickups) == min(distinct, 50)
        and min(pickups) > 0
        and sum(pickups) == len(points)
    )
