"""Small helpers for writing SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name so it can contain dots, spaces and backticks."""
    return f"`{name.replace('`', '``')}`"


def integer_array(values: Sequence[int]) -> str:
    """Build a constant array expression that stays a single plan node regardless of its length."""
    return f"from_json('{json.dumps(list(values), separators=(',', ':'))}', 'array<bigint>')"


def with_columns_computed_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns through a single-row generator so they are evaluated once per row.

    A plain projection is re-evaluated in every filter pushed down through it, and for every row
    of a later `explode`. A generator's output is not.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")
