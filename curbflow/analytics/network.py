"""Graph algorithms over the trip network of cells or districts.

Trips are first aggregated per edge. The edges stay distributed, and each iteration of an algorithm
is one pass over them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.columns import integer_array
from curbflow.functions.grid import CITY, Grid
from curbflow.operators.blocks import Block, Blocks
from curbflow.operators.percentiles import exact_percentiles
from curbflow.sources.scratch import materialize

_EDGE_COLUMNS = ("source", "target")
_UNREACHED = 2**62


def compute_pagerank(
    trips: DataFrame, grid: Grid = CITY, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute weighted PageRank of the cells where trips start or end, to a relative `tolerance`.

    The scores are proportional to the solution of `ranks = 1 + damping * inflow(ranks)`. Solving
    that system with GMRES takes a fraction of the passes that fixed-point iteration would.
    """
    with Blocks(
        _build_edges(trips, grid.cell).groupBy(*_EDGE_COLUMNS).count(), _EDGE_COLUMNS
    ) as edges:
        out_degree, in_degree = _degrees(edges)

        def matvec(ranks: np.ndarray) -> np.ndarray:
            return ranks - damping * edges.sweep(
                partial(_inflow, ranks / np.maximum(out_degree, 1))
            )

        ranks = _solve_gmres(matvec, np.ones(len(edges.tiles)), tolerance)
    scores = {
        "cell_id": edges.tiles,
        "trips_out": out_degree,
        "trips_in": in_degree,
        "score": ranks / ranks.sum(),
    }
    return trips.sparkSession.createDataFrame(pa.table(scores))


def compute_shortest_times(trips: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Compute the shortest travel time from the busiest pick-up cell to each reachable cell.

    Edges are weighted by median trip duration. Time and hop count are packed into one integer, so
    ties on time go to the path with the fewest hops.
    """
    durations = _build_edges(trips, grid.cell, "duration_ms")
    with Blocks(
        exact_percentiles(durations, _EDGE_COLUMNS, "duration_ms", {"median_ms": 50}),
        _EDGE_COLUMNS,
    ) as edges:
        costs = np.full(len(edges.tiles), _UNREACHED)
        if len(costs):
            costs[_degrees(edges)[0].argmax()] = 0
            while (
                (new_costs := edges.sweep(partial(_relax_edges, costs), np.minimum))
                < costs
            ).any():
                costs = new_costs
    reached = costs < _UNREACHED
    travel_ms, hops = np.divmod(costs[reached], len(costs))
    times = {
        "cell_id": edges.tiles[reached],
        "travel_ms": travel_ms,
        "links": hops.astype(np.int32),
    }
    return trips.sparkSession.createDataFrame(pa.table(times))


def detect_communities(
    trips: DataFrame,
    grid: Grid = CITY,
    initial_zone_width: int = 4,
    tolerance: float = 2e-4,
) -> DataFrame:
    """Cluster districts into zones by greedily maximizing the modularity of the trip graph.

    Zones start as squares of `initial_zone_width` districts per side. Districts are then reassigned
    and zones merged while that raises modularity by more than `tolerance`. No step ever lowers it.
    In each pass the executors sum the sparse edge weights and find the best move per district or
    zone; only those moves are collected to the driver.
    """
    directed_edges = (
        _build_edges(trips, grid.district)
        .filter("source != target")
        .groupBy(*_EDGE_COLUMNS)
        .count()
    )
    symmetrize_expr = "stack(2, source, target, target, source) AS (source, target)"
    edges = materialize(directed_edges.selectExpr(symmetrize_expr, "count"))
    degrees = edges.groupBy("source").sum("count").toArrow().sort_by("source")
    districts, totals = (column.to_numpy() for column in degrees.columns)
    weights = np.bincount(districts, totals, grid.districts).astype(np.int64)

    node_ids = np.arange(grid.districts)
    grid_width = grid.tiles_across(grid.district_size)
    zones = (
        node_ids // grid_width // initial_zone_width * grid_width
        + node_ids % grid_width // initial_zone_width
    )
    while weights.any():
        new_zones = _reassign_units(edges, node_ids, zones, weights, tolerance)
        if (
            new_zones is None
            and (new_zones := _reassign_units(edges, zones, zones, weights, tolerance))
            is None
        ):
            break
        zones = new_zones

    _, first_indices, zones = np.unique(
        zones[districts], return_index=True, return_inverse=True
    )
    assignments = {
        "district": districts,
        "trips": totals,
        "zone_id": districts[first_indices][zones],
    }
    return trips.sparkSession.createDataFrame(pa.table(assignments))


def _build_edges(
    trips: DataFrame, node_expr: Callable[[str, str], str], *extra_columns: str
) -> DataFrame:
    source = node_expr("start_x", "start_y")
    target = node_expr("end_x", "end_y")
    return trips.selectExpr(
        f"{source} AS source", f"{target} AS target", *extra_columns
    )


def _degrees(edges: Blocks) -> np.ndarray:
    """Return each node's out-degree and in-degree, weighted by trip count."""
    num_nodes = len(edges.tiles)

    def count_degrees(block: Block) -> np.ndarray:
        return np.stack(
            [
                np.bincount(block[column], block["count"], num_nodes)
                for column in _EDGE_COLUMNS
            ]
        )

    counts = edges.sweep(count_degrees)
    return (
        np.zeros((2, num_nodes), np.int64)
        if counts is None
        else counts.astype(np.int64)
    )


def _inflow(per_trip: np.ndarray, block: Block) -> np.ndarray:
    return np.bincount(
        block["target"], block["count"] * per_trip[block["source"]], len(per_trip)
    )


def _solve_gmres(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve `matvec(x) = rhs` with GMRES until every residual component is within `tolerance`."""
    rhs_norm = np.linalg.norm(rhs)
    if rhs_norm <= tolerance:
        return np.zeros_like(rhs)
    basis = rhs[np.newaxis] / rhs_norm
    hessenberg = np.zeros((1, 0))
    while True:
        vector = matvec(basis[-1])
        coeffs = np.zeros(len(basis))
        # Orthogonalize twice to remove the floating-point error left by the first pass.
        for _ in range(2):
            projection = basis @ vector
            vector = vector - projection @ basis
            coeffs = coeffs + projection
        vector_norm = np.linalg.norm(vector)
        hessenberg = np.column_stack(
            [np.pad(hessenberg, [(0, 1), (0, 0)]), np.append(coeffs, vector_norm)]
        )
        reduced_rhs = np.append(rhs_norm, np.zeros(len(basis)))
        reduced_solution = np.linalg.lstsq(hessenberg, reduced_rhs)[0]
        basis = np.vstack([basis, vector / (vector_norm or 1)])
        if (
            abs((reduced_rhs - hessenberg @ reduced_solution) @ basis).max()
            <= tolerance
        ):
            return reduced_solution @ basis[:-1]


def _relax_edges(best: np.ndarray, block: Block) -> np.ndarray:
    """Relax this block's edges until no path cost improves, and return the updated costs."""
    source = block["source"]
    target = block["target"]
    cost = block["median_ms"] * len(best) + 1
    changed = best < _UNREACHED
    while (active := changed[source]).any():
        previous, best = best, best.copy()
        np.minimum.at(best, target[active], previous[source[active]] + cost[active])
        changed = best < previous
    return best


def _reassign_units(
    edges: DataFrame,
    units: np.ndarray,
    zones: np.ndarray,
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray | None:
    """Reassign units (districts or whole zones) to the zones that increase modularity.

    Return the new zone of each district, or None if the total gain does not exceed `tolerance`.

    Moves are applied in descending order of gain, without updating unit-to-zone edge weights in
    between. To avoid overestimating a gain, no unit may join a zone that has just shrunk or leave
    one that has just grown.
    """
    total_weight = float(weights.sum())
    sizes, volumes = (
        np.bincount(labels, weights, len(weights)).astype(np.int64)
        for labels in (units, zones)
    )
    zone_by_unit = np.zeros_like(zones)
    zone_by_unit[units] = zones
    shrunk, grown = np.zeros((2, len(volumes)), bool)
    total_gain = 0.0
    for unit, dst, weight_delta in _find_best_moves(
        edges, units, zones, sizes, volumes
    ):
        src = zone_by_unit[unit]
        gain = (
            2
            * (
                weight_delta
                - sizes[unit]
                / total_weight
                * (volumes[dst] - volumes[src] + sizes[unit])
            )
            / total_weight
        )
        if gain > 0 and not grown[src] and not shrunk[dst]:
            zone_by_unit[unit], total_gain = dst, total_gain + gain
            volumes[[src, dst]] += -sizes[unit], sizes[unit]
            shrunk[src] = grown[dst] = True
    return zone_by_unit[units] if total_gain > tolerance else None


def _find_best_moves(
    edges: DataFrame,
    units: np.ndarray,
    zones: np.ndarray,
    sizes: np.ndarray,
    volumes: np.ndarray,
) -> list[tuple[int, int, int]]:
    """Return (unit, best zone, edge weight delta) for units with a positive gain, highest first."""
    units_sql, zones_sql, sizes_sql, volumes_sql = (
        integer_array(arr.tolist()) for arr in (units, zones, sizes, volumes)
    )
    zone_weights = (
        edges.filter(f"{units_sql}[source] != {units_sql}[target]")
        .selectExpr(
            f"{units_sql}[source] AS unit",
            f"{zones_sql}[source] AS own",
            f"{zones_sql}[target] AS zone",
            "count",
        )
        .groupBy("unit", "own", "zone")
        .agg(F.sum("count").alias("tie"))
    )
    volume_penalty = f"double({sizes_sql}[unit]) * ({volumes_sql}[zone] - {volumes_sql}[own] + {sizes_sql}[unit])"
    candidates = zone_weights.selectExpr(
        "*", "tie - sum(IF(zone = own, tie, 0)) OVER (PARTITION BY unit) AS pull"
    ).selectExpr(
        "unit", "zone", "pull", f"pull - {volume_penalty} / {volumes.sum()}L AS gain"
    )
    best_moves = (
        candidates.filter("gain > 0")
        .groupBy("unit")
        .agg(F.max(F.struct("gain", "zone", "pull")))
    )
    ranked = sorted(best_moves.collect(), key=lambda row: (-row[1].gain, row.unit))
    return [(unit, move.zone, move.pull) for unit, move in ranked]
