"""Output sinks for streaming jobs."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Sink(Protocol):
    """A destination for micro-batch output. `Table` is an idempotent sink that ignores retries."""

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Write `df` to the sink. Retries of a micro-batch use the same `tag`."""


class ConsoleSink:
    """A sink that prints each row as a line of JSON for manual inspection.

    A retried micro-batch is printed again. Use a `Table` for durable output.
    """

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        lines = df.selectExpr("to_json(struct(*), map('ignoreNullFields', 'false'))")
        for (line,) in lines.toLocalIterator():
            print(line)
