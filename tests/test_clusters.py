"""Test crowd and pickup density clustering against a flood-fill reference."""

import random
from collections import Counter
from datetime import timedelta

from curbflow.analytics.clusters import cluster_popular_places
from curbflow.plans.definitions_sql import SHARED_CTES
from curbflow.plans.places import crowd_events, pickup_density_clusters
from tests.comparing import sql_tuples
from tests.events import (
    MIDNIGHT,
    start,
    collect_tuples,
    with_dirty_rows,
    write_data_folder,
)


def groups(nodes, is_adjacent):
    """Map each node to its connected component."""
    components = {}
    for seed in nodes:
        if seed not in components:
            component = components[seed] = [seed]
            for node in component:
                for candidate in nodes:
                    if candidate not in components and is_adjacent(node, candidate):
                        components[candidate] = component
                        component.append(candidate)
    return components


def spot_to_row(hotspot):
    """Convert (is_start, window index, grid row, column) to (window_start, is_start, cell_id)."""
    is_start, window_index, row, column = hotspot
    return (
        MIDNIGHT.replace(1970, 1, 1) + timedelta(minutes=5 * window_index),
        is_start,
        row * 440 + column,
    )


def assert_clusters(actual_df, hotspots):
    def is_adjacent(left, right):
        return left[0] == right[0] and all(abs(a - b) <= 1 for a, b in zip(left, right))

    expected = [
        (*spot_to_row(hotspot), *spot_to_row(min(cluster))[::2], len(cluster))
        for hotspot, cluster in groups(hotspots, is_adjacent).items()
    ]
    assert (
        sorted(collect_tuples(actual_df.drop("ride_count"))) == sorted(expected) != []
    )


def test_crowd_clusters_match_reference_on_edge_case_data(spark, tangled_dir):
    sql = """SELECT is_start, epoch_ms(window_start) // 300000, cell_id // 440, cell_id % 440
        FROM counts WHERE ride_count > 3"""
    assert_clusters(
        crowd_events(spark, tangled_dir), sql_tuples(tangled_dir, SHARED_CTES + sql)
    )


def test_crowd_clusters_do_not_wrap_around_grid_edges(spark, crowded):
    rng = random.Random(0)
    hotspots = {
        (
            rng.random() < 0.5,
            rng.randrange(-20, 20),
            rng.choice([0, 1, 2, 359]),
            rng.choice([0, 1, 2, 439]),
        )
        for _ in range(260)
    }
    schema = "window_start timestamp, is_start boolean, cell_id int, ride_count long"
    popular_df = spark.createDataFrame(
        [(*spot_to_row(hotspot), 4) for hotspot in hotspots], schema
    )
    assert_clusters(cluster_popular_places(popular_df), hotspots)


def test_density_clusters_match_brute_force(spark, crowded, tmp_path):
    rng = random.Random(0)
    points = [
        (rng.randrange(-3000, 3000) % 550_000, rng.randrange(4000)) for _ in range(330)
    ]
    points += [(20_000, 20_000)] * 150
    site_counts = Counter((y // 100, x // 100) for x, y in points)

    def is_neighbor(a, b):
        return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= 9

    core_clusters = groups(
        [
            a
            for a in site_counts
            if sum(n for b, n in site_counts.items() if is_neighbor(a, b)) >= 5
        ],
        is_neighbor,
    )
    expected = []
    for site, pickups in site_counts.items():
        min_core = min(
            (
                min(cluster)
                for core, cluster in core_clusters.items()
                if is_neighbor(site, core)
            ),
            default=None,
        )
        kind = "core" if site in core_clusters else "border" if min_core else "noise"
        expected.append(
            (
                site[0] * 5500 + site[1],
                pickups,
                kind,
                min_core and min_core[0] * 5500 + min_core[1],
            )
        )

    assert {kind for _, _, kind, _ in expected} == {"core", "border", "noise"}
    rides = with_dirty_rows([start(1, 0, point) for point in points])
    actual_df = pickup_density_clusters(spark, write_data_folder(tmp_path, rides, []))
    assert sorted(collect_tuples(actual_df)) == sorted(expected)
