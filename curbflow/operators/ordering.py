"""Lag, lead and running aggregates that stay exact when a key spans many tasks.

Rows with a slice column (see `skew.RangeSlices`) are sorted within each slice, and only one or two
rows per slice are shuffled across slices. Rows without one use a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.skew import SLICE_COL, RangeSlices

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

AggregateSpecs = Mapping[str, tuple[str, str]]


def window_clause(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build a SQL OVER clause."""
    partition = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition}ORDER BY {', '.join(order)} {frame})"


def window_partition_keys(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the window partition columns: `keys`, plus the slice column if present.

    Keys are reversed for sliced rows because Spark sorts fastest when the leading column has high
    cardinality, which a hot key column does not.
    """
    return [*reversed(keys), SLICE_COL] if SLICE_COL in rows.columns else list(keys)


def with_neighbours(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous_<column>` and `next_<column>` from the adjacent rows of the same key."""
    offset_funcs = {"previous": "lag", "next": "lead"}
    local_window = window_clause(window_partition_keys(rows, keys), order)
    linked_df = rows.selectExpr(
        "*",
        *(
            f"{func}({name}) {local_window} AS {prefix}_{name}"
            for prefix, func in offset_funcs.items()
            for name in columns
        ),
        *(
            f"{func}({order[0]}) {local_window} IS NULL AS _no_{prefix}"
            for prefix, func in offset_funcs.items()
        ),
    )
    if SLICE_COL in rows.columns:
        # A slice's boundary row gets its missing neighbour from the nearest slice's boundary row.
        key_window = window_clause(keys, order)
        boundary_columns = {
            f"{prefix}_{name}": F.expr(
                f"IF(_no_{prefix}, {func}({name}) {key_window}, {prefix}_{name})"
            )
            for prefix, func in offset_funcs.items()
            for name in columns
        }
        boundary_df = linked_df.filter("_no_previous OR _no_next").withColumns(
            boundary_columns
        )
        linked_df = linked_df.filter("NOT (_no_previous OR _no_next)").unionByName(
            boundary_df
        )
    return linked_df.drop("_no_previous", "_no_next")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: AggregateSpecs | None = None,
    after: AggregateSpecs | None = None,
    slices: RangeSlices | None = None,
) -> DataFrame:
    """Add aggregates over all strictly earlier (`before`) or later (`after`) rows of the key.

    Each new column is specified as `name: (function, expression)`, where the function is 'sum',
    'min' or 'max'. A sum over no rows is 0. Sliced input is read twice, so materialize it if it is
    expensive to compute. If `slices` is given, each slice is sorted in its own task.
    """
    agg_specs = [(name, *spec, "ASC") for name, spec in (before or {}).items()]
    agg_specs += [(name, *spec, "DESC") for name, spec in (after or {}).items()]

    def apply_windows(
        df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        columns = {}
        for name, func, _, direction in agg_specs:
            sort_exprs = [f"{column} {direction} NULLS FIRST" for column in order_cols]
            agg_expr = f"{func}({name}) {window_clause(partition_cols, sort_exprs, _PRECEDING_ROWS_FRAME)}"
            columns[name] = F.expr(
                f"coalesce({agg_expr}, 0)" if func == "sum" else agg_expr
            )
        return df.withColumns(columns)

    values_df = rows.withColumns({name: F.expr(expr) for name, _, expr, _ in agg_specs})
    if SLICE_COL not in rows.columns:
        return apply_windows(values_df, keys, order)

    # Add one seed row per slice with the aggregate of the preceding slices. Its order columns are
    # null, so it sorts first and provides the initial value for the slice's window.
    slice_totals = values_df.groupBy(*keys, SLICE_COL).agg(
        *(F.expr(f"{func}({name}) AS {name}") for name, func, _, _ in agg_specs)
    )
    seeded_df = values_df.unionByName(
        apply_windows(slice_totals, keys, [SLICE_COL]), allowMissingColumns=True
    )
    seeded_df = seeded_df if slices is None else slices.distribute(seeded_df)
    return apply_windows(seeded_df, window_partition_keys(rows, keys), order).filter(
        f"{order[0]} IS NOT NULL"
    )
