"""Routes as arrays, for vectorized NumPy processing on executors.

These are the same cells that `cells.explode_route_cells` returns as rows. Expanding routes in the
Python worker transfers only four coordinates per ride from the JVM instead of dozens of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.operators.cleansing import POINT_COLUMNS


def with_route(df: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Add `route`, the array of cells that each row's straight-line route intersects."""
    cell_size, columns = grid.cell_size, grid.columns

    @F.arrow_udf("array<int>")
    def route(x0: pa.Array, y0: pa.Array, x1: pa.Array, y1: pa.Array) -> pa.Array:
        row_indices, cell_ids = _expand_routes(
            np.array([x0, y0, x1, y1], np.int64), cell_size, columns
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(x0) + 1)), cell_ids
        )

    return df.withColumn("route", route(*POINT_COLUMNS))


def crossings_by_cell(
    batch: pa.RecordBatch, cell_size: int, columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell ids and row indices of a batch's route crossings, sorted by cell and row."""
    row_indices, cell_ids = _expand_routes(
        np.array([batch[name] for name in POINT_COLUMNS], np.int64), cell_size, columns
    )
    return np.divmod(np.sort(cell_ids * np.int64(len(batch)) + row_indices), len(batch))


def _expand_routes(
    points: np.ndarray, cell_size: int, columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand int64 rows x0, y0, x1 and y1 into arrays of ascending route indices and cell ids."""
    x0, y0, x1, y1 = np.where(points[0] <= points[2], points, points[[2, 3, 0, 1]])
    dx = x1 - x0
    dy = abs(y1 - y0)
    is_ascending = y1 > y0
    lengths = (
        x1 // cell_size - x0 // cell_size + abs(y1 // cell_size - y0 // cell_size) + 1
    )

    def repeat_per_step(values: np.ndarray) -> np.ndarray:
        return np.repeat(values, lengths)

    step = np.arange(lengths.sum()) - repeat_per_step(np.cumsum(lengths) - lengths)
    start_offset = (
        np.where(is_ascending, cell_size - y0 % cell_size, y0 % cell_size) * dx
        + x0 % cell_size * dy
    )
    x_steps, remainder = np.divmod(
        repeat_per_step(start_offset) + step * repeat_per_step(cell_size * dx),
        repeat_per_step(cell_size * np.maximum(dx + dy, 1)),
    )
    y_stride = repeat_per_step(np.where(is_ascending, columns, -columns))
    cell_ids = (
        repeat_per_step(y0 // cell_size * columns + x0 // cell_size)
        + x_steps
        + (step - x_steps) * y_stride
    )
    is_visited = (remainder > 0) | ~repeat_per_step(is_ascending & (dx > 0))
    return repeat_per_step(np.arange(len(lengths)))[is_visited], cell_ids[
        is_visited
    ].astype(np.int32)
