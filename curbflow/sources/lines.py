"""Parsing of raw text files with one unquoted, comma-separated event per line.

Spark's CSV reader is too permissive for a feed that must account for every line, so each line is
validated against a regex built from its schema before its fields are cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.functions.columns import with_columns_computed_once

# Regex for the accepted text format of each column type.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "boolean": r"(?i:true|false)",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity",
    "timestamp": (
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
        r"(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})"
    ),
}

_PADDING_PATTERN = r"[ \t\r]*+"


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the `line_text` column of a batch or stream, adding `status` and the `schema` columns.

    The status is 'blank', 'header', 'ok' or 'malformed'. A line is 'ok' if it has exactly the
    schema's fields, each empty or valid, and a non-null `seq`. Otherwise the typed columns are null.
    """
    dtypes = [field.dataType.simpleString() for field in schema]
    line_pattern = ",".join(
        f"{_PADDING_PATTERN}(?:{TYPE_PATTERNS[dtype]})?{_PADDING_PATTERN}"
        for dtype in dtypes
    )
    trim_exprs = [rf"btrim(_fields[{index}], ' \t\r')" for index in range(len(dtypes))]
    cast_exprs = [
        f"try_cast(nullif({expr}, '') AS {dtype}) AS {name}"
        for expr, dtype, name in zip(trim_exprs, dtypes, schema.names)
    ]
    # Check the casts too: the regex accepts integers that overflow 64 bits and invalid dates.
    all_casts_valid = " AND ".join(
        f"(_event.{name} IS NOT NULL OR {expr} = '')"
        for expr, name in zip(trim_exprs, schema.names)
    )
    status_expr = rf"""CASE
        WHEN _event.seq IS NOT NULL AND {all_casts_valid} THEN 'ok'
        WHEN line_text RLIKE r'\A{_PADDING_PATTERN}\z' THEN 'blank'
        WHEN line_text RLIKE r'\A{_PADDING_PATTERN}{schema.names[0]}{_PADDING_PATTERN}(?:,|\z)' THEN 'header'
        ELSE 'malformed' END"""

    fields_expr = (
        rf"IF(line_text RLIKE r'\A{line_pattern}\z', split(line_text, ','), NULL)"
    )
    split_df = with_columns_computed_once(lines, _fields=fields_expr)
    typed_df = with_columns_computed_once(
        split_df, _event=f"struct({', '.join(cast_exprs)})"
    )
    return typed_df.withColumn("status", F.expr(status_expr)).selectExpr(
        *lines.columns, "status", *values_if_ok("_event", schema)
    )


def values_if_ok(struct_col: str, schema: StructType) -> list[str]:
    """Build expressions that flatten a parsed struct, yielding null unless the status is 'ok'."""
    return [
        f"IF(status = 'ok', {struct_col}.{name}, NULL) AS {name}"
        for name in schema.names
    ]


def select_valid_events(
    parsed_df: DataFrame, schema: StructType, *extra_cols: str
) -> DataFrame:
    """Select the valid events from parsed lines or decoded messages, along with `extra_cols`."""
    return parsed_df.filter("status = 'ok'").selectExpr(*schema.names, *extra_cols)


def malformed(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Select the malformed rows from parsed lines or decoded messages, in their raw form."""
    return parsed_df.filter("status = 'malformed'").drop("status", *schema.names)


def read_text(
    spark: SparkSession, path: str, streaming: bool = False, **options: str | int
) -> DataFrame:
    """Read the lines of the text files under `path`, with their file path and split offset."""
    reader = spark.readStream if streaming else spark.read
    lines = reader.options(**options).text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add a read-order `_rank` to unshuffled `read_text` output, or to one micro-batch of it."""
    return lines.withColumn("_rank", F.monotonically_increasing_id())


def with_line_numbers(selected_lines: DataFrame, ranked_lines: DataFrame) -> DataFrame:
    """Add a per-file `line_no` to `selected_lines`, a subset of `ranked_lines`.

    Lines are numbered within each file split and offset by the line counts of the preceding
    splits, so even a single large file is read in parallel.
    """
    split_keys = ["file_path", "split_start"]
    split_stats = ranked_lines.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.max("_rank").alias("last")
    )
    offsets = split_stats.selectExpr(
        *split_keys,
        "sum(size) OVER (PARTITION BY file_path ORDER BY split_start) - last AS _offset",
    )
    return (
        selected_lines.join(offsets, split_keys)
        .withColumn("line_no", F.expr("_rank + _offset"))
        .drop("split_start", "_rank", "_offset")
    )


def find_malformed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the file path, line number and text of each malformed line in `read_text` output."""
    ranked_lines = with_line_order(lines)
    return with_line_numbers(
        malformed(parse_lines(ranked_lines, schema), schema), ranked_lines
    )
