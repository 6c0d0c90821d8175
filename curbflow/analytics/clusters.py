"""Spatiotemporal clustering of popular places and density-based clustering of pickups."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import QUARTER_HOURS, SlidingWindow
from curbflow.operators.components import with_component
from curbflow.operators.places import WINDOW_PLACE_KEYS
from curbflow.operators.skew import join_skewed
from curbflow.session import BROADCAST_ROWS, limit
from curbflow.sources.scratch import materialize

# Offset added to arrival node ids so that they are never adjacent to departure nodes.
_DIRECTION_GAP = 2**61


def cluster_popular_places(
    popular_places: DataFrame, grid: Grid = CITY, window: SlidingWindow = QUARTER_HOURS
) -> DataFrame:
    """Cluster popular places adjacent in space and time, adding each cluster's first node and size.

    Node ids are ordered by time and then by cell, so a cluster's minimum id is its first node.
    """
    direction_offset = f"IF(is_start, 0, {_DIRECTION_GAP}L)"
    window_index = f"unix_micros(window_start) div {window.slide_us}L"
    nodes = materialize(
        popular_places.selectExpr(
            *WINDOW_PLACE_KEYS,
            "ride_count",
            f"{direction_offset} + {window_index} * {grid.cells} + cell_id AS node",
        )
    )
    deltas = (-1, 0, 1)
    offsets = [
        (dx, dy, dt)
        for dt, dy, dx in product(deltas, repeat=3)
        if (dt, dy, dx) > (0, 0, 0)
    ]
    neighbors = _explode_neighbors(nodes, "cell_id", grid.columns, grid.rows, offsets)
    edges = neighbors.selectExpr("node AS a", "node + offset AS b").join(
        nodes.selectExpr("node AS b"), "b", "semi"
    )

    labelled = materialize(with_component(nodes, edges))
    cluster_sizes = materialize(
        labelled.groupBy("component").agg(F.expr("count(*) AS crowd_spots"))
    )
    fits_broadcast = cluster_sizes.count() <= limit(nodes.sparkSession, BROADCAST_ROWS)
    first_node = f"(component - {direction_offset})"
    first_cell = f"pmod({first_node}, {grid.cells})"
    first_window_index = f"({first_node} - {first_cell}) div {grid.cells}"
    return join_skewed(
        labelled, cluster_sizes, ["component"], "inner", fits_broadcast
    ).selectExpr(
        *WINDOW_PLACE_KEYS,
        "ride_count",
        f"timestamp_micros({first_window_index} * {window.slide_us}L) AS crowd_start",
        f"int({first_cell}) AS crowd_cell_id",
        "crowd_spots",
    )


def find_density_clusters(
    pickups: DataFrame,
    grid: Grid = CITY,
    site_size: int = 100,
    radius: int = 3,
    min_pickups: int = 5,
) -> DataFrame:
    """Run DBSCAN over start points snapped to small square sites.

    A site is 'core' if the sites within `radius` total at least `min_pickups`, 'border' if a core
    site is within `radius`, and 'noise' otherwise. Each site has a fixed number of neighbors,
    regardless of how many points it contains.
    """
    columns = grid.tiles_across(site_size)
    rows = grid.tiles_up(site_size)
    site_id = F.expr(f"{grid.tile('start_x', 'start_y', site_size)} AS site_id")
    sites = materialize(pickups.groupBy(site_id).agg(F.expr("count(*) AS pickups")))
    deltas = range(-radius, radius + 1)
    offsets = [
        (dx, dy, 0)
        for dy, dx in product(deltas, deltas)
        if dx * dx + dy * dy <= radius * radius
    ]

    def aggregate_neighbors(df: DataFrame, agg_expr: str) -> DataFrame:
        neighbors = _explode_neighbors(df, "site_id", columns, rows, offsets)
        return neighbors.groupBy(F.expr("int(site_id + offset) AS site_id")).agg(
            F.expr(agg_expr)
        )

    dense_sites = aggregate_neighbors(sites, "sum(pickups) AS nearby").filter(
        f"nearby >= {min_pickups}"
    )
    core_sites = materialize(
        sites.join(dense_sites, "site_id", "semi").selectExpr(
            "site_id", "site_id AS node"
        )
    )
    forward_neighbors = _explode_neighbors(
        core_sites, "site_id", columns, rows, offsets[len(offsets) // 2 + 1 :]
    )
    edges = forward_neighbors.selectExpr("node AS a", "int(node + offset) AS b").join(
        core_sites.selectExpr("node AS b"), "b", "semi"
    )
    clustered = aggregate_neighbors(
        with_component(core_sites, edges),
        "struct(min(component) AS id, bool_or(offset = 0) AS own) AS found",
    )
    return sites.join(clustered, "site_id", "left").selectExpr(
        "site_id",
        "pickups",
        "CASE WHEN found IS NULL THEN 'noise' WHEN found.own THEN 'core' ELSE 'border' END AS kind",
        "int(found.id) AS cluster_id",
    )


def _explode_neighbors(
    tiles: DataFrame,
    tile_col: str,
    columns: int,
    rows: int,
    offsets: list[tuple[int, int, int]],
) -> DataFrame:
    """Explode each row over the in-bounds (east, north, layer) offsets, adding the id `offset`."""
    offset_structs = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy, {(layer * rows + dy) * columns + dx}L AS offset)"
        for dx, dy, layer in offsets
    )
    in_bounds = (
        f"{tile_col} % {columns} + dx BETWEEN 0 AND {columns - 1} "
        f"AND {tile_col} div {columns} + dy BETWEEN 0 AND {rows - 1}"
    )
    return (
        tiles.selectExpr("*", f"inline(array({offset_structs}))")
        .filter(in_bounds)
        .drop("dx", "dy")
    )
