"""Weighted k-means for choosing taxi stand sites and clustering cells by hourly profile.

MLlib's k-means is unsuitable here: it does not accept initial centres and may leave clusters empty.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import utc_hour
from curbflow.operators.blocks import Block, Blocks

_PROFILE_SIZE = 48
_EPSILON = 1e-24


class _ClusterStats(NamedTuple):
    """Per-cluster weights and weighted sums, plus the total cost and the highest-cost points."""

    weights: np.ndarray
    sums: np.ndarray
    cost: float
    worst_points: np.ndarray
    worst_costs: np.ndarray


def find_stand_sites(
    starts: DataFrame, grid: Grid = CITY, num_stands: int = 50
) -> DataFrame:
    """Cluster pick-up points into stand sites, numbered west to east, with their pick-up counts.

    K-means is seeded with the centres of the busiest districts and never does worse than those.
    """
    points = starts.groupBy("start_x", "start_y").agg(F.expr("count(*) AS weight"))
    points = points.selectExpr(
        "array(double(start_x), double(start_y)) AS point", "weight"
    )
    size = grid.district_size
    district_centre = (
        f"transform(point, at -> (floor(at / {size}) + 0.5D) * {size}) AS point"
    )
    with Blocks(points) as blocks:
        busiest_districts = (
            blocks.rows.groupBy(F.expr(district_centre))
            .agg(F.expr("sum(weight) AS weight"))
            .orderBy(F.desc("weight"), F.expr("point[1]"), F.expr("point[0]"))
        )
        seeds = np.array(
            [row.point for row in busiest_districts.take(num_stands)]
        ).reshape(-1, 2)
        scale = np.array([grid.metres_per_x, grid.metres_per_y])
        sites, pickups = _fit_kmeans(blocks, seeds, num_stands, scale)
    columns = {
        "stand_id": np.arange(1, len(sites) + 1, dtype=np.int32),
        "x": sites[:, 0],
        "y": sites[:, 1],
        "pickups": pickups.astype(np.int64),
    }
    return starts.sparkSession.createDataFrame(pa.table(columns))


def cluster_hourly_profiles(
    cell_events: DataFrame, num_clusters: int = 4, min_events: int = 10
) -> DataFrame:
    """Cluster cells by the distribution of their departures and arrivals over the hours of the day.

    A cluster's ID is its minimum `cell_id`. K-means is seeded with the busiest cells, whose
    profiles are the least noisy.
    """
    slot = F.expr(f"{utc_hour('event_time')} + IF(is_start, 0, 24) AS slot")
    shares = f"transform(sequence(0, {_PROFILE_SIZE - 1}), at -> coalesce(counts[at], 0) / events)"
    profiles = (
        cell_events.groupBy("cell_id", slot)
        .count()
        .groupBy("cell_id")
        .agg(
            F.expr("sum(count) AS events"),
            F.expr("map_from_entries(collect_list(struct(slot, count))) AS counts"),
        )
        .filter(f"events >= {min_events}")
        .selectExpr("cell_id", "events", f"{shares} AS point", "1 AS weight")
    )
    scale = np.ones(_PROFILE_SIZE)
    with Blocks(profiles) as blocks:
        busiest_cells = blocks.rows.orderBy(F.desc("events"), "cell_id").take(
            num_clusters
        )
        seeds = np.array([row.point for row in busiest_cells]).reshape(
            -1, _PROFILE_SIZE
        )
        centres, _ = _fit_kmeans(blocks, seeds, num_clusters, scale)

    @F.arrow_udf("bigint")
    def assign_cluster(points: pa.Array) -> pa.Array:
        values = points.flatten().to_numpy().reshape(-1, _PROFILE_SIZE)
        return pa.array(_find_nearest_centres(values, centres, scale)[0])

    return blocks.rows.withColumn("cluster", assign_cluster("point")).selectExpr(
        "cell_id", "events", "min(cell_id) OVER (PARTITION BY cluster) AS cluster_id"
    )


def _fit_kmeans(
    blocks: Blocks,
    centres: np.ndarray,
    count: int,
    scale: np.ndarray,
    tolerance: float = 0.003,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until the relative cost improvement is at most `tolerance`.

    Return `count` sorted centres, or one per distinct point if there are fewer, and their weights.
    """
    if not len(centres):
        return centres, np.empty(0)
    previous = None
    while True:
        centres = np.unique(centres, axis=0)
        stats = blocks.sweep(
            partial(_assign_points, centres, count, scale),
            partial(_merge_cluster_stats, count),
        )
        nonempty_centres = centres[stats.weights > 0]
        new_seeds = stats.worst_points[: count - len(nonempty_centres)]
        if len(nonempty_centres) < len(centres) or len(new_seeds):
            centres = np.vstack([nonempty_centres, new_seeds])
            previous = None
        elif previous and previous[1].cost - stats.cost <= tolerance * stats.cost:
            return previous[0], previous[1].weights
        else:
            centres, previous = stats.sums / stats.weights[:, np.newaxis], (
                centres,
                stats,
            )


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index (the lowest on ties) and its squared distance."""
    axes = np.ascontiguousarray(points.T)
    labels = np.zeros(len(points), np.int64)
    min_sq_dist = np.full(len(points), np.inf)
    for idx, centre in enumerate(centres):
        sq_dist = sum(
            ((axis - coord) * factor) ** 2
            for axis, coord, factor in zip(axes, centre, scale)
        )
        labels[sq_dist < min_sq_dist] = idx
        np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
    return labels, min_sq_dist


def _assign_points(
    centres: np.ndarray, count: int, scale: np.ndarray, block: Block
) -> _ClusterStats:
    weight = block["weight"]
    points = block["point"].reshape(len(weight), -1)
    labels, sq_dist = _find_nearest_centres(points, centres, scale)
    sums = [np.bincount(labels, weight * axis, len(centres)) for axis in points.T]
    return _ClusterStats(
        np.bincount(labels, weight, len(centres)),
        np.column_stack(sums),
        (weight * sq_dist).sum(),
        *_top_points_by_cost(points, weight * sq_dist, count),
    )


def _merge_cluster_stats(
    count: int, one: _ClusterStats, other: _ClusterStats
) -> _ClusterStats:
    points = np.vstack([one.worst_points, other.worst_points])
    worst = _top_points_by_cost(
        points, np.append(one.worst_costs, other.worst_costs), count
    )
    return _ClusterStats(
        one.weights + other.weights,
        one.sums + other.sums,
        one.cost + other.cost,
        *worst,
    )


def _top_points_by_cost(
    points: np.ndarray, costs: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    top_idx = np.argsort(-costs)[:count]
    top_idx = top_idx[costs[top_idx] > _EPSILON]
    return points[top_idx], costs[top_idx]
