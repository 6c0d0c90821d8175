"""Map events to grid cells: the cell containing a point, and every cell along a route."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbflow.functions.columns import with_columns_computed_once
from curbflow.functions.grid import CITY, Grid
from curbflow.operators.cleansing import POINT_COLUMNS

# Grid traversal starts at a route's western endpoint, and each step moves one tile east or one tile
# north or south. `_CROSSING` is where the segment intersects the diagonal of tiles reachable at a
# given step. Its integer part is the number of eastward steps so far.
_TRAVERSAL_COLUMNS = (
    "_column",
    "_row",
    "_vertical",
    "_steps",
    "_lead",
    "_gain",
    "_stride",
)
_CROSSING = "((_lead + _step * _gain) / _stride)"
_EAST_STEPS = f"double(floor({_CROSSING}))"
# A corner belongs to the tile north-east of it, so a route going north-east through one skips a step.
_IS_VISITED = f"_vertical < 0 OR _gain = 0 OR {_CROSSING} > {_EAST_STEPS}"


def with_event_cell(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Add `cell_id`: the start cell for a START, the end cell for an END, or null if unknown."""
    start = grid.cell_at("start_lon", "start_lat")
    end = grid.cell_at("end_lon", "end_lat")
    cell = f"CASE WHEN is_start THEN {start} WHEN NOT is_start THEN {end} END"
    return rides.selectExpr("*", f"{cell} AS cell_id")


def with_accident_cell(accidents: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Add `cell_id`, which is null for accidents outside the city."""
    return accidents.selectExpr("*", f"{grid.cell_at('lon', 'lat')} AS cell_id")


def with_center(cells: DataFrame, grid: Grid = CITY, prefix: str = "") -> DataFrame:
    """Add the `lon` and `lat` of the centre of `cell_id`."""
    return cells.selectExpr(
        "*",
        f"{grid.center_lon('cell_id')} AS {prefix}lon",
        f"{grid.center_lat('cell_id')} AS {prefix}lat",
    )


def explode_route_cells(
    df: DataFrame, grid: Grid = CITY, points: Sequence[str] = POINT_COLUMNS
) -> DataFrame:
    """Explode each row into one row per `cell_id` that its straight-line route intersects."""
    tiles = explode_route_tiles(df, grid.cell_size, points)
    cell = f"int(tile_y * {grid.columns}D + tile_x) AS cell_id"
    return tiles.selectExpr("* EXCEPT (tile_x, tile_y)", cell)


def explode_route_tiles(
    df: DataFrame, tile_size: int | str, points: Sequence[str] = POINT_COLUMNS
) -> DataFrame:
    """Explode each row into one row per tile (`tile_x`, `tile_y`) that its route intersects."""
    return (
        _with_traversal_columns(df, tile_size, points)
        .selectExpr("*", "explode(sequence(0, _steps)) AS _step")
        .filter(_IS_VISITED)
        .selectExpr(
            f"* EXCEPT (_step, {', '.join(_TRAVERSAL_COLUMNS)})",
            f"int(_column + {_EAST_STEPS}) AS tile_x",
            f"int(_row + _vertical * (_step - {_EAST_STEPS})) AS tile_y",
        )
    )


def _with_traversal_columns(
    df: DataFrame, tile_size: int | str, points: Sequence[str]
) -> DataFrame:
    x0, y0, x1, y1 = points
    with_endpoints = df.selectExpr(
        "*",
        f"least({x0}, {x1}) AS _x0",
        f"IF({x0} <= {x1}, {y0}, {y1}) AS _y0",
        f"greatest({x0}, {x1}) AS _x1",
        f"IF({x0} <= {x1}, {y1}, {y0}) AS _y1",
    )
    dx = "(double(_x1) - _x0)"
    dy = "abs(double(_y1) - _y0)"
    start_column = f"double(_x0 div {tile_size})"
    start_row = f"double(_y0 div {tile_size})"
    dy_to_next_row = (
        f"IF(_y1 > _y0, double({tile_size}) - _y0 % {tile_size}, _y0 % {tile_size})"
    )
    return with_columns_computed_once(
        with_endpoints,
        _column=start_column,
        _row=start_row,
        _vertical="IF(_y1 > _y0, 1D, -1D)",
        _steps=f"int(_x1 div {tile_size} - {start_column} + abs(_y1 div {tile_size} - {start_row}))",
        _lead=f"{dy_to_next_row} * {dx} + _x0 % {tile_size} * {dy}",
        _gain=f"{tile_size} * {dx}",
        _stride=f"{tile_size} * greatest({dx} + {dy}, 1)",
    ).drop("_x0", "_y0", "_x1", "_y1")
