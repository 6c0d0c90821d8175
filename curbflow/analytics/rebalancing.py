"""Rebalancing of empty taxis from districts with a surplus to districts with a deficit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import HOUR, floor_to
from curbflow.session import get_target_parallelism


def plan_rebalancing_moves(trips: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Compute the minimum-cost taxi moves that offset each hour's net trip flow.

    The cost of a move is the Manhattan distance between the districts. Spark aggregates the trips
    to a net surplus per hour and district, then solves the hours in parallel.
    """
    grid_width = grid.tiles_across(grid.district_size)
    start = grid.district("start_x", "start_y")
    end = grid.district("end_x", "end_y")
    surpluses = (
        trips.selectExpr(
            f"unix_micros({floor_to('start_time', HOUR)}) AS hour_start",
            f"stack(2, {start}, -1, {end}, 1) AS (district, change)",
        )
        .groupBy("hour_start", "district")
        .agg(F.expr("sum(change) AS surplus"))
        .filter("surplus != 0")
    )

    def plan_hour(group: pa.Table) -> pa.Table:
        group = group.sort_by("district")
        district = group["district"].to_numpy()
        surplus = group["surplus"].to_numpy()
        sources = district[surplus > 0]
        sinks = district[surplus < 0]
        cost = sum(
            abs(np.subtract.outer(origin, destination))
            for origin, destination in zip(
                np.divmod(sources, grid_width), np.divmod(sinks, grid_width)
            )
        )
        solver = _TransportationSolver(
            surplus[surplus > 0].tolist(), (-surplus[surplus < 0]).tolist()
        )
        source_indices, sink_indices, taxis = np.array(solver.solve(cost)).T
        return pa.table(
            {
                "hour_start": pa.repeat(group["hour_start"][0], len(taxis)),
                "from_district": sources[source_indices],
                "to_district": sinks[sink_indices],
                "taxis": taxis,
            }
        )

    # Repartition explicitly so AQE does not coalesce these small but compute-heavy partitions.
    repartitioned = surpluses.repartition(
        get_target_parallelism(trips.sparkSession), "hour_start"
    )
    moves = repartitioned.groupBy("hour_start").applyInArrow(
        plan_hour, "hour_start bigint, from_district int, to_district int, taxis bigint"
    )
    return moves.withColumn("hour_start", F.timestamp_micros("hour_start"))


class _TransportationSolver:
    """Exact primal-dual solver for the transportation problem.

    Flow is sent only along edges with zero reduced cost (cost minus the source and sink
    potentials). When no augmenting path remains, the potentials are adjusted until another edge
    becomes admissible. Sets of sinks are stored as bitmasks.
    """

    def __init__(self, supply: list[int], demand: list[int]) -> None:
        self._supply, self._demand = supply, demand
        self._received: list[dict[int, int]] = [{} for _ in demand]
        self._all_takers = self._wanting = (1 << len(demand)) - 1

    def solve(self, cost: np.ndarray) -> list[tuple[int, int, int]]:
        """Return the minimum-cost solution as (source, sink, flow) tuples."""
        slack = cost - cost.min(axis=0)
        while True:
            packed = np.packbits(slack == 0, axis=1, bitorder="little")
            self._open_links = [int.from_bytes(row, "little") for row in packed]
            self._stuck_givers, self._live_takers = set(), self._all_takers
            for source in range(len(self._supply)):
                while self._supply[source] and source not in self._stuck_givers:
                    self._send_from(source)
            if not self._wanting:
                break
            blocked_sources = list(self._stuck_givers)
            active_sinks = list(_iter_set_bits(self._live_takers))
            delta = slack[np.ix_(blocked_sources, active_sinks)].min()
            slack[blocked_sources] -= delta
            slack[
                :, list(_iter_set_bits(self._all_takers ^ self._live_takers))
            ] += delta
        return [
            (source, sink, flow)
            for sink, inflows in enumerate(self._received)
            for source, flow in inflows.items()
        ]

    def _send_from(self, root: int) -> None:
        """Augment along a BFS path from `root` to unmet demand, or mark visited nodes as blocked."""
        predecessors: dict[int, tuple[int, int] | None] = {root: None}
        queue, unvisited = [root], self._live_takers
        for source in queue:
            reachable = self._open_links[source] & unvisited
            if reachable & self._wanting:
                path = [(source, next(_iter_set_bits(reachable & self._wanting)))]
                while edge := predecessors[path[-1][0]]:
                    path.append(edge)
                self._send_along(path[::-1])
                return
            unvisited ^= reachable
            for sink in _iter_set_bits(reachable):
                for neighbor in self._received[sink]:
                    if (
                        neighbor not in predecessors
                        and neighbor not in self._stuck_givers
                    ):
                        predecessors[neighbor] = (source, sink)
                        queue.append(neighbor)
        self._stuck_givers.update(queue)
        self._live_takers = unvisited

    def _send_along(self, path: list[tuple[int, int]]) -> None:
        first_source, last_sink = path[0][0], path[-1][1]
        reverse_edges = [
            (source, sink) for (_, sink), (source, _) in zip(path, path[1:])
        ]
        capacities = [self._received[sink][source] for source, sink in reverse_edges]
        flow = min(self._supply[first_source], self._demand[last_sink], *capacities)
        for source, sink in path:
            self._received[sink][source] = self._received[sink].get(source, 0) + flow
        for source, sink in reverse_edges:
            self._received[sink][source] -= flow
            if not self._received[sink][source]:
                del self._received[sink][source]
        self._supply[first_source] -= flow
        self._demand[last_sink] -= flow
        if not self._demand[last_sink]:
            self._wanting ^= 1 << last_sink


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        lowest_bit = mask & -mask
        yield lowest_bit.bit_length() - 1
        mask ^= lowest_bit
