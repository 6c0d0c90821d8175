"""Incremental updates to the occupancy table of active rides and accidents per cell."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import Grid
from curbflow.operators.cells import explode_route_cells
from curbflow.sources.tables import DELETED_COL


def compute_occupancy_upserts(
    existing: DataFrame,
    before: DataFrame,
    after: DataFrame,
    unchanged_rides: DataFrame,
    grid: Grid,
    cache: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the upserts that apply one batch's changes to the `existing` occupancy table.

    `before` and `after` hold the occupancy from all accidents and the rides affected by the batch.
    `unchanged_rides` is used only for cells whose oldest ride may have been removed, and is
    filtered to rides that started no earlier than that ride.
    """
    join_inputs = {"old": before, "new": after, "board": existing.select(after.columns)}
    old, new, stored = (
        df.select("cell_id", F.struct(*df.columns[1:]).alias(name))
        for name, df in join_inputs.items()
    )
    unchanged_count = "coalesce(board.active_rides, 0) - coalesce(old.active_rides, 0)"
    cells = old.join(new, "cell_id", "full").join(stored, "cell_id", "left")
    cells = cache(
        cells.selectExpr(
            "*",
            f"{unchanged_count} AS others",
            "others > 0 AND board.oldest_start <=> old.oldest_start AS is_unsure",
        )
    )
    oldest_unchanged_start = "IF(others > 0, board.oldest_start, NULL)"
    min_start_us = (
        cells.filter("is_unsure")
        .selectExpr("unix_micros(min(board.oldest_start))")
        .first()[0]
    )
    if min_start_us is not None:
        route_cells = explode_route_cells(
            unchanged_rides.filter(f"event_time >= timestamp_micros({min_start_us}L)"),
            grid,
        )
        oldest_starts = route_cells.groupBy("cell_id").agg(
            F.expr("min(event_time) AS oldest_dormant")
        )
        cells = cells.join(oldest_starts, "cell_id", "left")
        oldest_unchanged_start = (
            f"IF(is_unsure, oldest_dormant, {oldest_unchanged_start})"
        )

    occupancy_expr = f"""struct(
        others + coalesce(new.active_rides, 0) AS active_rides,
        coalesce(new.active_accidents, 0) AS active_accidents,
        least({oldest_unchanged_start}, new.oldest_start) AS oldest_start,
        new.oldest_onset) AS now"""
    changed = cells.selectExpr("cell_id", "board", occupancy_expr).filter(
        "now IS DISTINCT FROM board"
    )
    is_idle = f"now.active_rides + now.active_accidents = 0 AS {DELETED_COL}"
    return changed.selectExpr("cell_id", "now.*", is_idle)
