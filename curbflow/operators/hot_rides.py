"""Track hot ride ids through every cell of their routes without sorting the exploded rows.

The events of a slice are sorted once. Their route cells then exist only as integer arrays inside a
task. Only the few that start a period, or that another task needs, are converted back to rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbflow.functions.grid import Grid
from curbflow.operators.blocks import rebatch
from curbflow.operators.cleansing import EVENT_ORDER, START
from curbflow.operators.route_arrays import crossings_by_cell
from curbflow.session import HOT_KEY_ROWS, limit


def scan_legs(sliced: DataFrame, grid: Grid) -> DataFrame:
    """Return events per route cell (`_leg`), with `_was_open` and `_close` computed per chunk.

    `_is_edge` marks boundary rows: each leg's first and last event in a chunk, and the start of a
    period still open at the end of the chunk. The other rows are periods contained in one chunk.
    """
    schema = sliced.selectExpr(
        "*",
        "0 AS _leg",
        "boolean(NULL) AS _was_open",
        "struct(event_time, seq) AS _close",
        "true AS _is_edge",
    ).schema.toNullable()
    scan_chunk = partial(_scan_chunk, grid.cell_size, grid.columns)
    chunk_size = limit(sliced.sparkSession, HOT_KEY_ROWS)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(scan_chunk, rebatch(batches, chunk_size))

    return sliced.sortWithinPartitions("ride_id", *EVENT_ORDER).mapInArrow(
        scan_partition, schema
    )


def _scan_chunk(size: int, columns: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    cell_ids, row_idx = crossings_by_cell(chunk, size, columns)
    ride_ids = chunk["ride_id"].to_numpy()[row_idx]
    is_opening = (chunk["kind"].to_numpy() == START)[row_idx]
    is_first = np.append(
        True, (cell_ids[1:] != cell_ids[:-1]) | (ride_ids[1:] != ride_ids[:-1])
    )
    is_last = np.roll(is_first, -1)
    was_open = np.roll(is_opening, 1)

    # A period ends at the next closing event, or is still open at its leg's last event.
    is_stop = ~is_opening | is_last
    next_stop_idx = np.flatnonzero(is_stop)[np.cumsum(is_stop) - is_stop]
    is_still_open = is_opening[next_stop_idx]
    is_period_start = is_opening & ~was_open
    is_boundary = is_first | is_last | (is_period_start & is_still_open)
    selected = np.flatnonzero(is_boundary | is_period_start)

    order_keys = chunk.select(["event_time", "seq"]).to_struct_array()
    return (
        chunk.take(row_idx[selected])
        .append_column("_leg", pa.array(cell_ids[selected], pa.int32()))
        .append_column(
            "_was_open", pa.array(was_open[selected], mask=is_first[selected])
        )
        .append_column(
            "_close",
            order_keys.take(
                pa.array(row_idx[next_stop_idx[selected]], mask=is_still_open[selected])
            ),
        )
        .append_column("_is_edge", pa.array(is_boundary[selected]))
    )
