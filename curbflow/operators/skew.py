"""Data skew handling for hot keys, hot timestamps and heavily duplicated rows."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.columns import quoted
from curbflow.session import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    TASK_ROWS,
    limit,
    get_target_parallelism,
)
from curbflow.sources.scratch import materialize

SLICE_COL = "_slice"
COPY_COUNT_COL = "_copies"
COPY_INDEX_COL = "_copy"

# Up to this many keys are inlined in a filter for predicate pushdown. Larger sets use a join.
_MAX_INLINE_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 100
_SLICES_PER_TASK = 2
_SAMPLES_PER_SLICE = 32
_NUM_SALTS = 16
# Number of 64-bit words per Bloom filter block (one row). A value sets one bit in each word.
_BLOOM_FILTER_WORDS = 4
_VALUES_PER_FILTER_ROW = 16


@dataclass(frozen=True)
class HotKeys:
    """The hot values of an integer column, stored inline if few and as a DataFrame otherwise."""

    listed: tuple[int, ...] = ()
    table: DataFrame | None = None
    size: int = 0

    def __len__(self) -> int:
        return self.size

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into those with a non-hot or null `key` and those with a hot `key`."""
        if self.table is None:
            is_hot = F.col(key).isin(*self.listed)
            return rows.filter(F.col(key).isNull() | ~is_hot), rows.filter(is_hot)
        columns = list(map(quoted, rows.columns))
        can_broadcast = self.size <= limit(rows.sparkSession, BROADCAST_ROWS)
        return tuple(
            join_skewed(rows, self.table.toDF(key), [key], how, can_broadcast).select(
                columns
            )
            for how in ("anti", "semi")
        )


def detect_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Sample an integer column to find the values that are too frequent for a single task.

    This only affects partitioning, never query results.
    """
    threshold = limit(rows.sparkSession, HOT_KEY_ROWS)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample_df = rows.select(key).sample(fraction=fraction, seed=0).dropna()
    frequent_df = (
        sample_df.groupBy(key)
        .count()
        .filter(f"count >= {threshold * fraction}")
        .select(key)
    )
    inline_keys = sorted(row[key] for row in frequent_df.take(_MAX_INLINE_KEYS + 1))
    if len(inline_keys) <= _MAX_INLINE_KEYS:
        return HotKeys(tuple(inline_keys), size=len(inline_keys))
    hot_keys_df = materialize(frequent_df)
    return HotKeys(table=hot_keys_df, size=hot_keys_df.count())


@dataclass(frozen=True)
class RangeSlices:
    """Range partition boundaries that give each slice a similar number of distinct rows.

    Grouping by key and slice bounds the size of every group, regardless of key or timestamp skew.
    """

    cuts: list[list[int]]

    @classmethod
    def of(
        cls, rows: DataFrame, order: Sequence[str], num_tasks: int | None = None
    ) -> RangeSlices:
        """Compute boundaries from a fixed-size sample of non-null integer or timestamp columns.

        Slices are sized for `num_tasks` tasks, by default the target parallelism of a wide stage.
        """
        spark = rows.sparkSession
        max_slices = _SLICES_PER_TASK * (num_tasks or get_target_parallelism(spark))
        order_exprs = _to_integer_exprs(rows, order)
        hash_expr = f"xxhash64({', '.join(order_exprs)})"
        sample_df = rows.groupBy(
            F.expr(f"pmod({hash_expr}, {max_slices * _SAMPLES_PER_SLICE})")
        ).agg(
            F.count("*"),
            *(F.expr(f"min_by({expr}, {hash_expr})") for expr in order_exprs),
        )
        samples = sample_df.collect()
        # Sampled boundaries are uneven, so target a slice size well below the per-task row limit.
        target_rows = min(
            limit(spark, HOT_KEY_ROWS), limit(spark, TASK_ROWS) / _SLICES_PER_TASK
        )
        estimated_slices = int(sum(row[1] for row in samples) // target_rows)
        num_slices = min(
            max(estimated_slices, spark.sparkContext.defaultParallelism),
            max_slices,
            len(samples),
        )
        sort_keys = sorted(list(row[2:]) for row in samples)
        return cls(
            [sort_keys[len(samples) * i // num_slices] for i in range(1, num_slices)]
        )

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def number(self, rows: DataFrame, order: Sequence[str]) -> str:
        """Return a SQL expression that finds a row's slice id by binary search over boundaries."""
        if not self.cuts:
            return "0"
        boundaries = (
            f"from_json('{json.dumps([[], *self.cuts])}', 'array<array<bigint>>')"
        )
        sort_key = f"array({', '.join(_to_integer_exprs(rows, order))})"
        steps = ", ".join(
            str(2**bit) for bit in reversed(range(len(self.cuts).bit_length()))
        )
        step_expr = f"IF(get({boundaries}, _passed | _step) <= {sort_key}, _passed | _step, _passed)"
        return f"aggregate(array({steps}), 0, (_passed, _step) -> {step_expr})"

    def assign(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add the slice column used by the operators in `ordering`."""
        return rows.withColumn(SLICE_COL, F.expr(self.number(rows, order)))

    def distribute(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition to one partition per slice, which later groupings by slice can reuse."""
        return sliced_df.repartitionById(len(self), SLICE_COL)


def _to_integer_exprs(rows: DataFrame, order: Sequence[str]) -> list[str]:
    timestamp_cols = {name for name, dtype in rows.dtypes if dtype == "timestamp"}
    return [
        f"unix_micros({name})" if name in timestamp_cols else f"bigint({name})"
        for name in order
    ]


def per_key(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    hot: HotKeys | None = None,
    merge_copies: bool = False,
) -> DataFrame:
    """Apply an order-dependent `transform` without requiring any key to fit in a single task.

    Non-hot keys are passed in unchanged and cost a single shuffle. Hot keys, detected by sampling
    unless provided, are read once, deduplicated and transformed separately with a slice column.
    `merge_copies` deduplicates rows for all keys and stores the counts in `_copies`; without it,
    the transform must be insensitive to duplicates. The key and order columns must not be null.
    """
    hot = detect_hot_keys(rows, key) if hot is None else hot
    regular_df, hot_df = hot.split(rows, key) if hot else (rows, None)
    result = transform(
        collapse_duplicates(regular_df.repartition(key)) if merge_copies else regular_df
    )
    if not hot:
        return result

    hot_df = materialize(collapse_duplicates(hot_df))
    slices = RangeSlices.of(hot_df, order)
    sliced_df = slices.assign(
        hot_df if merge_copies else hot_df.drop(COPY_COUNT_COL), order
    )
    return result.unionByName(transform(slices.distribute(sliced_df)).drop(SLICE_COL))


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, storing each row's occurrence count in `_copies`."""
    return rows.groupBy(*map(quoted, rows.columns)).agg(
        F.expr(f"count(*) AS {COPY_COUNT_COL}")
    )


def expand_duplicates(rows: DataFrame, may_be_many: bool) -> DataFrame:
    """Reverse `collapse_duplicates`, adding a 1-based duplicate index in `_copy`.

    With `may_be_many`, a row's duplicates are generated across tasks at the cost of a shuffle.
    """
    batch_size = limit(rows.sparkSession, HOT_KEY_ROWS)
    batches = rows.selectExpr(
        "*", f"explode(sequence(1L, {COPY_COUNT_COL}, {batch_size}L)) AS _first"
    )
    if may_be_many:
        batches = batches.repartition(get_target_parallelism(rows.sparkSession))
    index_expr = f"explode(sequence(_first, least(_first + {batch_size - 1}, {COPY_COUNT_COL}))) AS {COPY_INDEX_COL}"
    return batches.selectExpr("*", index_expr).drop("_first", COPY_COUNT_COL)


def join_skewed(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    how: str,
    broadcast: bool,
) -> DataFrame:
    """Join a skewed DataFrame to a smaller one with a broadcast or salted join.

    Set `broadcast` only after checking the smaller side's row count. Otherwise the join is salted,
    and adaptive query execution splits any partitions that are still too large.
    """
    if broadcast:
        return large_df.join(F.broadcast(small_df), list(keys), how)
    hash_cols = [
        f"`{name}`"
        for name, dtype in large_df.dtypes
        if dtype in ("int", "bigint", "timestamp")
    ]
    salted_df = large_df.selectExpr(
        "*", f"pmod(hash({', '.join(hash_cols)}), {_NUM_SALTS}) AS _salt"
    )
    replicated_df = small_df.selectExpr(
        "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def build_key_filter(
    source_df: DataFrame, key: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that runs a 'semi' or 'anti' join against the `key` values in `source_df`.

    The distinct keys are computed once. If there are too many to broadcast, a Bloom filter is
    broadcast instead, and only the rows that pass it are shuffled for the join. Keys that are hot
    in the input rows are joined separately.
    """
    broadcast_limit = limit(source_df.sparkSession, BROADCAST_ROWS)
    keys_df = materialize(source_df.select(key).distinct())
    num_keys = keys_df.count()
    num_blocks = min(num_keys // _VALUES_PER_FILTER_ROW, broadcast_limit)
    bloom_filter = (
        _build_bloom_filter(keys_df, num_blocks) if num_keys > broadcast_limit else None
    )

    def shuffle_join(rows: DataFrame, hot: HotKeys, how: str) -> DataFrame:
        if not hot:
            return rows.join(keys_df, key, how)
        regular_df, hot_df = hot.split(rows, key)
        hot_joined_df = join_skewed(
            hot_df, hot.split(keys_df, key)[1], [key], how, len(hot) <= broadcast_limit
        )
        return regular_df.join(keys_df, key, how).unionByName(hot_joined_df)

    def filter_by_key(rows: DataFrame, how: str) -> DataFrame:
        columns = list(map(quoted, rows.columns))
        if bloom_filter is None:
            return rows.join(F.broadcast(keys_df), key, how).select(columns)
        candidates_df, unmatched_df = bloom_filter(rows)
        joined_df = shuffle_join(candidates_df, detect_hot_keys(rows, key), how).select(
            columns
        )
        return joined_df.unionByName(unmatched_df) if how == "anti" else joined_df

    return filter_by_key


def _build_bloom_filter(
    keys_df: DataFrame, num_blocks: int
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Build a blocked Bloom filter over the integer keys in `keys_df`.

    Return a function that splits rows into possible matches and definite non-matches.
    """
    (key,) = keys_df.columns
    hash_expr = f"xxhash64(bigint({quoted(key)}))"
    block_index = F.expr(
        f"pmod(shiftright({hash_expr}, {6 * _BLOOM_FILTER_WORDS}), {max(num_blocks, 1)})"
    )
    bit_masks = {
        f"_word{i}": f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(_BLOOM_FILTER_WORDS)
    }
    word_aggs = [
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
    ]
    blocks_df = materialize(
        keys_df.groupBy(block_index.alias("_place")).agg(*word_aggs)
    )
    might_contain = " AND ".join(
        f"(nvl({word}, 0L) & {mask}) != 0" for word, mask in bit_masks.items()
    )

    def probe(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        probed_df = rows.join(
            F.broadcast(blocks_df), block_index == F.col("_place"), "left"
        )
        return tuple(
            probed_df.filter(condition).drop(*blocks_df.columns)
            for condition in (might_contain, f"NOT ({might_contain})")
        )

    return probe


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits before expensive work. Large inputs are unchanged."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
