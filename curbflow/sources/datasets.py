"""Readers for a data directory containing one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.schemas import (
    ACCIDENT_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    RIDE_SCHEMA,
    require_schema,
)

TABLE_SCHEMAS = {
    "rides": RIDE_SCHEMA,
    "accidents": ACCIDENT_SCHEMA,
    "ride_lines": LINE_SCHEMA,
    "accident_lines": LINE_SCHEMA,
    "ride_messages": MESSAGE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_full_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, including any extra columns, and validate it against its declared schema."""
    return require_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_SCHEMAS[name], name
    )
