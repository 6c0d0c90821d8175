"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.ordering import with_running_aggregates
from curbflow.operators.skew import SLICE_COL

_VALUES_PER_SLICE = 2**20


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the row `count`, the named `sums` and percentiles of an integer column per key.

    Uses the nearest-rank method: the p-th percentile of n values has ascending rank
    ceil(p * n / 100). Equal values are counted before the shuffle and ranked in bounded ranges, so
    no group is held in memory.
    """
    sums = {"count": "1", **(sums or {})}
    histogram = df.groupBy(*keys, value_col).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items())
    )
    ranked_df = with_running_aggregates(
        histogram.withColumn(SLICE_COL, F.expr(f"{value_col} div {_VALUES_PER_SLICE}")),
        keys,
        [value_col],
        before={"_below": ("sum", "count")},
        after={"_above": ("sum", "count")},
    )
    rank_condition = "100 * (_below + count) >= {} * (_below + count + _above)"
    return ranked_df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in sums),
        *(
            F.expr(
                f"min({value_col}) FILTER (WHERE {rank_condition.format(percentile)}) AS {name}"
            )
            for name, percentile in percentiles.items()
        ),
    )
