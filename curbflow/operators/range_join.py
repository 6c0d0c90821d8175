"""Point-in-interval range join, implemented as an equi-join on time buckets."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame

from curbflow.functions.columns import with_columns_computed_once, quoted
from curbflow.operators.skew import RangeSlices, join_skewed
from curbflow.session import BROADCAST_ROWS, limit, estimate_task_count
from curbflow.sources.scratch import materialize

# Time is bucketed at widths of 2**bits microseconds: 72 minutes, 38 hours and 51 days.
_LEVEL_BITS = (32, 37, 42)
_UNBOUNDED_LEVEL = len(_LEVEL_BITS)
# Number of salted partitions per time slice, in case the larger side is skewed towards one slice.
_LANES = 4


def join_on_time_range(
    instants: DataFrame,
    time_expr: str,
    periods: DataFrame,
    start_expr: str,
    end_expr: str,
    join_key: str,
    *,
    smaller: Literal["instants", "periods"],
    broadcast: bool,
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Inner join on `join_key` and `start_expr <= time_expr <= end_expr`; a null end is unbounded.

    All three expressions are in microseconds. Each period is assigned to one or two buckets at the
    finest level that fits it, and each instant probes its bucket at every level. A pair is thus
    compared at most once, and only if it is close in time, regardless of period length.

    `broadcast` applies to the `smaller` side, as in `join_skewed`. `expand` explodes the other side
    into one row per `join_key` value, such as a route's cells. The exploded rows are not shuffled.
    """
    instants = instants.selectExpr("*", f"{time_expr} AS _at")
    periods = periods.selectExpr(
        "*", f"{start_expr} AS _first", f"{end_expr} AS _last"
    ).filter("_last IS NULL OR _first <= _last")
    small_df, large_df = (
        (instants, periods) if smaller == "instants" else (periods, instants)
    )
    if expand and not broadcast:
        joined_df = _join_by_slice(large_df, small_df, join_key, expand)
    else:
        large_df = _explode_buckets(expand(large_df) if expand else large_df)
        joined_df = join_skewed(
            large_df,
            _explode_buckets(small_df),
            [join_key, "_bucket"],
            "inner",
            broadcast,
        )
    in_range = "_first <= _at AND (_last IS NULL OR _at <= _last)"
    return joined_df.filter(in_range).drop("_at", "_first", "_last", "_bucket")


def _join_by_slice(
    large_df: DataFrame,
    small_df: DataFrame,
    join_key: str,
    expand: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Co-partition both sides by time slice and join, expanding the larger side after the shuffle.

    An instant belongs to one slice and a period is replicated to every slice it overlaps, so no
    pair is duplicated.
    """
    spark = small_df.sparkSession
    small_df = materialize(small_df)
    time_col = "_at" if "_at" in small_df.columns else "_first"
    slices = RangeSlices.of(
        small_df.dropna(subset=time_col),
        [time_col],
        estimate_task_count(spark, small_df.count() * _LANES),
    )

    small_df = _explode_slices(small_df, slices)
    max_slice_rows = (
        small_df.groupBy("_span").count().selectExpr("nvl(max(count), 0)").first()[0]
    )
    # A hash table cannot spill, so use a hash join only if every slice fits the broadcast limit.
    join_hint = (
        "shuffle_hash" if max_slice_rows <= limit(spark, BROADCAST_ROWS) else "merge"
    )

    hash_cols = [
        quoted(name)
        for name, dtype in large_df.dtypes
        if dtype in ("int", "bigint", "timestamp")
    ]
    salted_id_expr = f"_span * {_LANES} + pmod(hash({', '.join(hash_cols)}), {_LANES})"
    replicated_ids_expr = (
        f"explode(sequence(_span * {_LANES}, _span * {_LANES} + {_LANES - 1}))"
    )

    def repartition_by_task(df: DataFrame, task_expr: str) -> DataFrame:
        assigned_df = df.selectExpr("* EXCEPT (_span)", f"{task_expr} AS _task")
        return assigned_df.repartitionById(len(slices) * _LANES, "_task")

    large_df = _explode_buckets(
        expand(repartition_by_task(_explode_slices(large_df, slices), salted_id_expr))
    )
    small_df = _explode_buckets(repartition_by_task(small_df, replicated_ids_expr))
    return large_df.join(small_df.hint(join_hint), [join_key, "_bucket", "_task"]).drop(
        "_task"
    )


def _explode_slices(df: DataFrame, slices: RangeSlices) -> DataFrame:
    """Explode instants or periods into one row per overlapping slice, with its id in `_span`."""
    if "_at" in df.columns:
        return with_columns_computed_once(df, _span=slices.number(df, ["_at"]))
    first_slice, last_slice = (
        slices.number(df, [bound]) for bound in ("_first", "_last")
    )
    slice_ids = f"sequence({first_slice}, nvl2(_last, {last_slice}, {len(slices) - 1}))"
    return df.selectExpr("*", f"explode({slice_ids}) AS _span")


def _explode_buckets(df: DataFrame) -> DataFrame:
    """Explode instants or periods into one row per candidate `_bucket` join key."""
    if "_at" in df.columns:
        probes = [
            _bucket_id_expr("_at", level) for level in range(_UNBOUNDED_LEVEL)
        ] + [f"{_UNBOUNDED_LEVEL}L"]
        return df.selectExpr("*", f"explode(array({', '.join(probes)})) AS _bucket")
    when_clauses = " ".join(
        f"WHEN _last - _first < {2**bits}L THEN "
        f"sequence({_bucket_id_expr('_first', level)}, {_bucket_id_expr('_last', level)}, 4L)"
        for level, bits in enumerate(_LEVEL_BITS)
    )
    return df.selectExpr(
        "*",
        f"explode(CASE {when_clauses} ELSE array({_UNBOUNDED_LEVEL}L) END) AS _bucket",
    )


def _bucket_id_expr(time_expr: str, level: int) -> str:
    """Return a SQL expression for the bucket id, with the level encoded in the two lowest bits."""
    return f"(shiftleft(shiftright({time_expr}, {_LEVEL_BITS[level]}), 2) | {level})"
