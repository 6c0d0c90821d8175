"""Peak number of concurrent trips routed through each cell."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.operators.cleansing import POINT_COLUMNS
from curbflow.operators.ordering import window_clause
from curbflow.operators.route_arrays import crossings_by_cell
from curbflow.operators.skew import SLICE_COL, RangeSlices
from curbflow.sources.scratch import materialize


def compute_peak_loads(trips: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Compute each cell's total `trips`, `peak` concurrent trips and earliest `peak_time`.

    Start and end events are shuffled by time slice and sorted before their routes are expanded. The
    far more numerous route cells are then already ordered and only update a per-cell counter,
    whereas a window function would have to sort them all.
    """
    intervals = trips.select("start_time", "end_time", "start_seq", *POINT_COLUMNS)
    deltas = materialize(intervals.filter("start_time < end_time")).selectExpr(
        "start_seq",
        *POINT_COLUMNS,
        "stack(2, unix_micros(start_time), 1, unix_micros(end_time), -1) AS (time, change)",
    )
    # Sort ends before starts so that tied timestamps never inflate the running count.
    order = ["time", "change", "start_seq"]
    slices = RangeSlices.of(deltas, order)
    sorted_deltas = slices.distribute(
        slices.assign(deltas, order)
    ).sortWithinPartitions(order)
    slice_loads = sorted_deltas.mapInArrow(
        partial(_compute_slice_loads, grid.cell_size, grid.columns, grid.cells),
        "cell_id int, slice int, trips bigint, net bigint, rise bigint, time bigint",
    )
    return (
        slice_loads.selectExpr(
            "*",
            f"sum(net) {window_clause(['cell_id'], ['slice'])} - net + rise AS peak",
        )
        .groupBy("cell_id")
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr("max(peak) AS peak"),
            F.expr("timestamp_micros(min_by(time, struct(-peak, slice))) AS peak_time"),
        )
    )


def _compute_slice_loads(
    cell_size: int, columns: int, cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each cell's start count, net change, peak load and peak time within one slice.

    Loads are relative to the start of the slice.
    """
    trip_counts, net_change, peak, peak_time = np.zeros((4, cells), np.int64)
    slice_id = 0
    for batch in batches:
        slice_id = batch[SLICE_COL][0].as_py()
        cell_ids, row_index = crossings_by_cell(batch, cell_size, columns)
        deltas = batch["change"].to_numpy()[row_index]
        group_starts = np.flatnonzero(np.diff(cell_ids, prepend=-1))
        batch_cells = cell_ids[group_starts]

        running_sum = np.cumsum(deltas)
        offsets = (
            net_change[batch_cells] - running_sum[group_starts] + deltas[group_starts]
        )
        load = running_sum + np.repeat(
            offsets, np.diff(group_starts, append=len(cell_ids))
        )
        neg_peak, peak_row = np.divmod(
            np.minimum.reduceat(row_index - load * len(batch), group_starts), len(batch)
        )
        is_new_peak = -neg_peak > peak[batch_cells]
        peak[batch_cells[is_new_peak]] = -neg_peak[is_new_peak]
        peak_time[batch_cells[is_new_peak]] = batch["time"].to_numpy()[
            peak_row[is_new_peak]
        ]
        net_change[batch_cells] += np.add.reduceat(deltas, group_starts)
        trip_counts[batch_cells] += np.add.reduceat(np.maximum(deltas, 0), group_starts)

    used_cells = np.flatnonzero(trip_counts | net_change).astype(np.int32)
    totals = {
        "trips": trip_counts[used_cells],
        "net": net_change[used_cells],
        "rise": peak[used_cells],
        "time": peak_time[used_cells],
    }
    yield pa.record_batch(
        {"cell_id": used_cells, "slice": np.full_like(used_cells, slice_id), **totals}
    )
