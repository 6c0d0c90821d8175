"""Approximate aggregations that use mergeable sketches to avoid shuffling every row."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import utc_date
from curbflow.operators.cells import explode_route_cells
from curbflow.operators.cleansing import POINT_COLUMNS
from curbflow.session import get_target_parallelism
from curbflow.sources.scratch import materialize

# 2**13 registers: at most 8 KiB per sketch and a standard error near 1.2%.
_SKETCH_BITS = 13
_ROW_COUNT_KEY = -1


def build_daily_ride_sketches(events: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Build a HyperLogLog `sketch` of ride ids per route cell and `event_date` from clean events."""
    routes = events.selectExpr(
        "ride_id", f"{utc_date('event_time')} AS event_date", *POINT_COLUMNS
    )
    # A ride's START and END usually have the same route, so deduplication halves the rows. Range
    # partitioning by date and location leaves each task few sketches to build and shuffle.
    num_partitions = get_target_parallelism(events.sparkSession)
    repartitioned = routes.distinct().repartitionByRange(
        num_partitions, "event_date", *POINT_COLUMNS, "ride_id"
    )
    return (
        explode_route_cells(repartitioned, grid)
        .groupBy("cell_id", "event_date")
        .agg(F.hll_sketch_agg("ride_id", _SKETCH_BITS).alias("sketch"))
    )


def estimate_rides_per_cell(sketches: DataFrame) -> DataFrame:
    """Count days with traffic and estimate distinct rides per cell from any set of daily sketches."""
    return sketches.groupBy("cell_id").agg(
        F.expr("count(*) AS days"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS rides"),
    )


def find_frequent_connections(
    events: DataFrame, grid: Grid = CITY, one_in: int = 10_000
) -> DataFrame:
    """Find origin-destination cell pairs that account for at least `1 / one_in` of clean STARTs.

    Each task builds a Misra-Gries summary and only the summaries are shuffled. Counts are never
    overestimated, and are underestimated by less than a quarter of the threshold. Every pair that
    meets the threshold is therefore reported, and none below three quarters of it.
    """
    start = grid.cell("start_x", "start_y")
    end = grid.cell("end_x", "end_y")
    items = events.filter("is_start").selectExpr(
        f"bigint({start}) * {grid.cells} + {end} AS item"
    )
    summaries = items.mapInArrow(
        partial(_build_misra_gries_summary, 4 * one_in), "item bigint, rides bigint"
    )
    merged = materialize(summaries.groupBy("item").agg(F.expr("sum(rides) AS rides")))
    total = merged.filter(f"item = {_ROW_COUNT_KEY}").select("rides").scalar()
    return (
        merged.filter(f"item != {_ROW_COUNT_KEY}")
        .filter(F.col("rides") * (4 * one_in) >= total * 3)
        .selectExpr(
            f"int(item div {grid.cells}) AS from_cell",
            f"int(item % {grid.cells}) AS to_cell",
            "rides",
        )
    )


def _build_misra_gries_summary(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield lower-bound counts for at most `counters` items, plus the total row count."""
    items = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    row_count = 0
    for batch in batches:
        row_count += len(batch)
        items, indices = np.unique(
            np.append(items, batch["item"].to_numpy()), return_inverse=True
        )
        counts = np.bincount(indices, np.append(counts, np.ones(len(batch)))).astype(
            np.int64
        )
        if len(items) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
            items = items[counts > 0]
            counts = counts[counts > 0]
    yield pa.record_batch(
        {
            "item": np.append(items, _ROW_COUNT_KEY),
            "rides": np.append(counts, row_count),
        }
    )
