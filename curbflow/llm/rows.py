"""Shared helpers for handling the operators' input DataFrames.

Each operator renames its input columns to `in_<name>` so they cannot collide with intermediate
columns. Output columns replace input columns of the same name; all others pass through.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# SQL regex literals. A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
WORD_AND_WHITESPACE_PATTERN = r"r'[^\x20\x09-\x0D]+[\x20\x09-\x0D]*'"

# Documents with a null id sort last.
MAX_DOC_ID = 2**63 - 1

_INPUT_PREFIX = "in_"


def prefix_input_columns(df: DataFrame, *required: str) -> DataFrame:
    """Check that the `required` columns exist, then escape all names and prefix them with `in_`."""
    if missing := [name for name in required if name not in df.columns]:
        raise ValueError(f"the input lacks the columns {missing}")
    unsafe_pattern = re.compile(r"\W|_(?=x)", re.ASCII)
    escaped_names = (
        unsafe_pattern.sub(lambda match: f"_x{ord(match[0]):x}_", name)
        for name in df.columns
    )
    return df.toDF(*(_INPUT_PREFIX + name for name in escaped_names))


def restore_input_columns(df: DataFrame, *kept: str, **computed: Column) -> DataFrame:
    """Select the input columns under their original names, plus `kept` and `computed` columns."""
    escape_pattern = re.compile("_x([0-9a-f]+)_")
    columns = {
        escape_pattern.sub(
            lambda match: chr(int(match[1], 16)), name.removeprefix(_INPUT_PREFIX)
        ): F.col(name)
        for name in get_input_columns(df)
    }
    columns |= {name: F.col(name) for name in kept} | computed
    return df.select(
        *{name.lower(): column.alias(name) for name, column in columns.items()}.values()
    )


def get_input_columns(df: DataFrame) -> list[str]:
    """Return the names of the prefixed input columns."""
    return [name for name in df.columns if name.startswith(_INPUT_PREFIX)]


def extend_input_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Return the schema of the input columns with the fields in `fields_ddl` appended."""
    return StructType(
        [*df.select(get_input_columns(df)).schema, *StructType.fromDDL(fields_ddl)]
    )


def words_sql(text_sql: str) -> str:
    """Build SQL that splits text into words. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text_sql}, ''), {WORD_PATTERN}, 0)"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def join_totals(
    df: DataFrame, totals_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping key while letting Spark split skewed partitions.

    Adaptive query execution splits a skewed join only if neither side is already partitioned.
    """
    return df.join(totals_df.hint("rebalance"), join_key, how)
