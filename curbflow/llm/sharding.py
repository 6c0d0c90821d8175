"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

A row's key hashes to a point on the ring, and the next virtual node clockwise determines its
candidate shard. Once a shard is full, overflow rows move clockwise to the next shard with spare
capacity (Mirrokni, Thorup and Zadimoghaddam, 2018). Adding a shard leaves existing nodes in place,
so apart from the rows assigned to the new shard, only some overflow rows are reassigned.

Rows are assigned in parallel passes. Each pass fills at least one shard and leaves only overflow
rows for the next. A shard's candidate rows are ranked across many slices, never in a single task.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.columns import with_columns_computed_once, integer_array
from curbflow.llm.rows import restore_input_columns, prefix_input_columns
from curbflow.operators.ordering import with_running_aggregates
from curbflow.operators.skew import SLICE_COL, RangeSlices
from curbflow.session import get_target_parallelism
from curbflow.sources.scratch import stored

_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class HashRing:
    """Virtual nodes in clockwise order, as 64-bit positions (`points`) and shards (`owners`)."""

    points: list[int]
    owners: list[int]

    @classmethod
    def of(cls, num_shards: int, virtual_nodes: int) -> HashRing:
        def hash_node(shard: int, node: int) -> int:
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            return int.from_bytes(digest, signed=True)

        nodes = sorted(
            (hash_node(shard, node), shard)
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        return cls([point for point, _ in nodes], [shard for _, shard in nodes])

    def next_open(self, open_shards: Collection[int]) -> list[int]:
        """Return the first open shard at or clockwise from each node."""
        next_shards = [next(owner for owner in self.owners if owner in open_shards)]
        for owner in reversed(self.owners):
            next_shards.append(owner if owner in open_shards else next_shards[-1])
        return next_shards[:0:-1]


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", virtual_nodes: int = 512
) -> DataFrame:
    """Add `shard` and `slot`, a gapless zero-based index within the shard in pseudorandom order.

    Shard row counts differ by at most one. The result depends only on the input rows.

    All rows are returned, regardless of their other columns. Null is treated as a regular key. Rows
    with equal keys, including duplicate rows, hash to the same point but overflow individually, so
    shards stay balanced even under heavy key skew. Other columns pass through unless an output
    column has the same name.
    """
    if min(num_shards, virtual_nodes) < 1:
        raise ValueError("shards and virtual_nodes must be positive")
    ring = HashRing.of(num_shards, virtual_nodes)
    pending_df = _with_ring_node(df, key, ring)
    total_rows = df.count()
    base_capacity, remainder = divmod(total_rows, num_shards)
    capacities = [base_capacity + (shard < remainder) for shard in range(num_shards)]
    num_tasks = get_target_parallelism(df.sparkSession)

    loads, open_shards, assigned_dfs = [0] * num_shards, set(range(num_shards)), []
    while open_shards:
        slice_bits = math.ceil(
            _SLICES_PER_TASK * num_tasks / len(open_shards)
        ).bit_length()
        candidates_df = pending_df.selectExpr(
            "*",
            f"int({integer_array(ring.next_open(open_shards))}[node]) AS shard",
            f"priority >> {64 - slice_bits} AS {SLICE_COL}",
        )
        ranked_df = with_running_aggregates(
            candidates_df, ["shard"], ["priority"], before={"slot": ("sum", "1L")}
        )
        ranked_df = ranked_df.withColumn(
            "slot", F.expr(f"slot + {integer_array(loads)}[shard]")
        )
        ranked_df = stored(
            ranked_df.coalesce(
                math.ceil(num_tasks * (1 - sum(loads) / max(total_rows, 1)))
            )
        )
        within_capacity = F.expr(f"slot < {base_capacity} + int(shard < {remainder})")
        assigned_dfs.append(ranked_df.filter(within_capacity))
        pending_df = ranked_df.filter(~within_capacity).select(pending_df.columns)
        for shard, count in ranked_df.groupBy("shard").count().collect():
            loads[shard] = min(loads[shard] + count, capacities[shard])
        open_shards = {
            shard for shard in open_shards if loads[shard] < capacities[shard]
        }
    return restore_input_columns(reduce(DataFrame.union, assigned_dfs), "shard", "slot")


def _with_ring_node(df: DataFrame, key: str, ring: HashRing) -> DataFrame:
    """Prefix the input columns, then add the key's next ring `node` and an admission `priority`."""
    prefixed_df = prefix_input_columns(df, key)
    hashable_cols = [
        name
        for name, dtype in prefixed_df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    hashed_df = with_columns_computed_once(
        prefixed_df,
        point=f"xxhash64({prefixed_df.columns[df.columns.index(key)]})",
        priority=f"xxhash64('priority', {', '.join(hashable_cols)})",
    )
    node_index_sql = RangeSlices([[point] for point in ring.points]).number(
        hashed_df, ["point"]
    )
    return hashed_df.selectExpr(
        "*", f"{node_index_sql} % {len(ring.points)} AS node"
    ).drop("point")
