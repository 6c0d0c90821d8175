"""Iterative map-reduce over a large table, for algorithms with a small model.

The rows are cached on the executors as NumPy blocks. Each pass sends the current model to the
executors and aggregates the per-block results, so only model-sized arrays are transferred. A model
has at most a few values per grid cell, regardless of the number of rides.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from curbflow.session import TASK_ROWS, limit
from curbflow.sources.scratch import materialize

Block = dict[str, np.ndarray]

_MAX_TILES = 2**22
_FAN_IN = 32
_PICKLED_SCHEMA = "pickled binary"


class Blocks:
    """Context manager that caches non-null numeric columns as NumPy blocks.

    An array column is flattened, with its per-row lengths stored as `<name>_sizes`. The columns
    named in `tiles` hold cell or district ids and are dictionary-encoded: `self.tiles` lists the
    distinct ids, and the blocks hold indices into that list.
    """

    def __init__(self, df: DataFrame, tiles: Sequence[str] = ()) -> None:
        self.rows = materialize(df)
        self.tiles = (
            _distinct_values(self.rows, tiles) if tiles else np.empty(0, np.int32)
        )
        to_block = partial(_as_block, dict.fromkeys(tiles, self.tiles))
        block_size = limit(df.sparkSession, TASK_ROWS)
        self._blocks = self.rows.mapInArrow(
            lambda batches: map(to_block, rebatch(batches, block_size)), _PICKLED_SCHEMA
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(1, min(self.rows.rdd.getNumPartitions(), parallelism))
        # Results with values for every tile are too large to collect one per task on the driver.
        self._most_collected = 1 if tiles else _FAN_IN

    def __enter__(self) -> Self:
        self._blocks.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def sweep[T](
        self, visit: Callable[[Block], T], merge: Callable[[T, T], T] = np.add
    ) -> T | None:
        """Apply `visit` to every block and tree-reduce with `merge`. Return None for no rows."""
        num_partitions = self._tasks
        map_reduce = partial(_map_reduce_blocks, visit, merge)
        partials = self._blocks.coalesce(num_partitions).mapInArrow(
            map_reduce, _PICKLED_SCHEMA
        )
        while num_partitions > self._most_collected:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            merge_only = partial(_map_reduce_blocks, lambda result: result, merge)
            partials = partials.repartition(num_partitions).mapInArrow(
                merge_only, _PICKLED_SCHEMA
            )
        results = [pickle.loads(row.pickled) for row in partials.collect()]
        return reduce(merge, results) if results else None


def _distinct_values(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    types = dict(df.dtypes)
    arrays = [
        name if types[name].startswith("array") else f"array({name})"
        for name in columns
    ]
    values = df.selectExpr(f"explode(concat({', '.join(arrays)})) AS tile").distinct()
    tile_ids = values.limit(_MAX_TILES + 1).toArrow()["tile"].to_numpy()
    if len(tile_ids) > _MAX_TILES:
        raise ValueError(
            f"a model of over {_MAX_TILES} tiles is too large; use a coarser grid"
        )
    return np.sort(tile_ids)


def rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches of `batch_size`. The last batch may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= batch_size:
            combined = pa.concat_batches(buffer)
            yield combined.slice(0, batch_size)
            buffer = [combined.slice(batch_size)]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _as_block(tiles: dict[str, np.ndarray], chunk: pa.RecordBatch) -> pa.RecordBatch:
    block = {}
    for name, column in zip(chunk.column_names, chunk.columns):
        if pa.types.is_list(column.type):
            block[f"{name}_sizes"] = column.value_lengths().to_numpy()
            column = column.flatten()
        block[name] = column.to_numpy()
        if name in tiles:
            index_by_tile = np.zeros(tiles[name][-1] + 1, np.int32)
            index_by_tile[tiles[name]] = np.arange(len(tiles[name]))
            block[name] = index_by_tile[block[name]]
    return _to_pickled_batch(block)


def _map_reduce_blocks(
    visit: Callable, merge: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = (
        visit(pickle.loads(item.as_buffer())) for batch in batches for item in batch[0]
    )
    for first in results:
        yield _to_pickled_batch(reduce(merge, results, first))


def _to_pickled_batch(value: object) -> pa.RecordBatch:
    return pa.record_batch({"pickled": [cloudpickle.dumps(value)]})
