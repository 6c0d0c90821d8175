"""File-based event sources that support both batch and streaming reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbflow.schemas import require_schema
from curbflow.sources.folders import Folder
from curbflow.sources.lines import (
    find_malformed_lines,
    parse_lines,
    read_text,
    select_valid_events,
)
from curbflow.sources.tables import Table

FORMATS = ("parquet", "text")


@dataclass(frozen=True)
class Feed:
    """An event source for the Parquet or text files under `path`. Text files may be compressed."""

    spark: SparkSession
    path: str
    schema: StructType
    format: str = "parquet"
    max_files_per_trigger: int | None = None

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"the format must be one of {FORMATS}, not {self.format!r}"
            )
        if self.max_files_per_trigger is not None and self.max_files_per_trigger < 1:
            raise ValueError("the files per trigger must be positive")
        if not Folder(self.spark, self.path).exists():
            raise FileNotFoundError(f"there is no input at {self.path}")

    def read(self, quarantine: Table | None = None) -> DataFrame:
        """Read all available events as a batch.

        Extra Parquet columns are preserved. For text files, `quarantine` is overwritten with the
        malformed lines, including their file path and line number.
        """
        if self.format == "text":
            lines = read_text(self.spark, self.path)
            if quarantine is not None:
                quarantine.replace(find_malformed_lines(lines, self.schema))
            return self._events(lines)
        df = self.spark.read.parquet(self.path, recursiveFileLookup=True)
        return require_schema(df, self.schema, self.path)

    def stream(self) -> DataFrame:
        """Stream events as files arrive.

        Extra Parquet columns are preserved if they appear in `schema` or in an existing file.
        """
        if self.format == "text":
            return self._events(self.line_stream())
        reader = self.spark.readStream.schema(self._stored_schema()).options(
            **self._pace()
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def line_stream(self) -> DataFrame:
        """Stream the raw lines of a text feed as files arrive."""
        return read_text(self.spark, self.path, streaming=True, **self._pace())

    def _stored_schema(self) -> StructType:
        return (
            self.read().schema
            if Folder(self.spark, self.path).has_data()
            else self.schema
        )

    def _events(self, lines: DataFrame) -> DataFrame:
        return select_valid_events(parse_lines(lines, self.schema), self.schema)

    def _pace(self) -> dict[str, int]:
        max_files = self.max_files_per_trigger
        return {"maxFilesPerTrigger": max_files} if max_files else {}
