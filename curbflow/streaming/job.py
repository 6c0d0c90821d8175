"""A streaming job: a group of queries that share a checkpoint directory and run together."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from curbflow.functions.times import BEGINNING_OF_TIME, END_OF_TIME, to_micros
from curbflow.session import overridden, get_streaming_defaults
from curbflow.sources.folders import Folder
from curbflow.sources.tables import Table
from curbflow.streaming.progress import EventTimeProgress

HEARTBEAT_COL = "_tick"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_MICRO_BATCH_CONF = {
    # Spark disables AQE for stateful streams, but queries inside foreachBatch are batch queries.
    "spark.sql.adaptive.enabled": "true",
    # Skip compression: a batch's cached data is read only two or three times before it is dropped.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


class Job:
    """A job that resumes from `checkpoint`, which must be on shared storage and exclusive to it.

    Events that arrive too late to be processed are stored in the `late_events` table for repairs.
    """

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, checkpoint)
        self.late_events = Table(spark, f"{self.folder.path}/late")
        self._side_tables: dict[str, Table] = {}
        self._writers: list[DataStreamWriter] = []
        self._has_ticks = False

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        process: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> Job:
        """Add a query that calls `process` with each micro-batch and a tag stable across retries."""

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with overridden(batch.sparkSession, _MICRO_BATCH_CONF):
                process(batch, f"{query_id}.{batch_id}")
            for table in self._side_tables.values():
                table.forget_superseded()

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
        self._writers.append(
            writer.option("checkpointLocation", f"{self.folder.path}/{name}")
        )
        return self

    def side_table(self, name: str, keys: Sequence[str] = ()) -> Table:
        """Return a table in the checkpoint directory that holds state between micro-batches."""
        if name not in self._side_tables:
            self._side_tables[name] = Table(
                self.spark, f"{self.folder.path}/carried/{name}", keys
            )
        return self._side_tables[name]

    @property
    def horizon(self) -> int:
        """The watermark: the event time, in microseconds, up to which results have been written."""
        batch_ids = [
            int(name) for name in self.folder.names("progress") if name.isdigit()
        ]
        return (
            self._progress(max(batch_ids)).horizon if batch_ids else BEGINNING_OF_TIME
        )

    def progress_before(self, tag: str) -> EventTimeProgress:
        """Return the progress recorded by the micro-batch before the one identified by `tag`."""
        return (
            self._progress(batch_id - 1)
            if (batch_id := _parse_batch_id(tag))
            else EventTimeProgress()
        )

    def record_progress(self, tag: str, progress: EventTimeProgress) -> None:
        """Save `progress` for the next micro-batch. A retry produces the same value."""
        batch_id = _parse_batch_id(tag)
        self.folder.publish_text("progress", json.dumps(progress), str(batch_id))
        self.folder.withdraw(f"progress/{batch_id - 2}")

    def ticks(self, *null_fields: StructField) -> DataFrame:
        """Return a stream of heartbeat times, in microseconds, from `advance_to` and `end_input`."""
        self._has_ticks = True
        # Spark omits sources with no files yet from a micro-batch plan, which would let it simplify
        # state keys. Seed the heartbeat source with a blank file and keep its nulls non-constant.
        if not self.folder.names("ticks"):
            self.folder.publish_text("ticks", "\n")
        reader = self.spark.readStream.schema(
            StructType([*null_fields]).add(HEARTBEAT_COL, "long")
        )
        return reader.json(f"{self.folder.path}/ticks")

    def advance_to(self, time: datetime) -> None:
        """Advance an idle feed's watermark: input up to `time` is complete after the next batch."""
        self._tick(to_micros(time - _EPOCH))

    def end_input(self) -> None:
        """Signal the end of input. Events arriving after the next micro-batch are rejected."""
        self._tick(END_OF_TIME)

    def start(self, interval: str = "0 seconds") -> list[StreamingQuery]:
        """Start the queries in the background, with at most one micro-batch per `interval`."""
        return self._start(processingTime=interval)

    def run(self, interval: str = "0 seconds") -> None:
        """Process input as it arrives until a query fails or is stopped."""
        queries = self.start(interval)
        try:
            while not any(query.awaitTermination(1) for query in queries):
                pass
        finally:
            _stop_queries(queries)

    def catch_up(self) -> None:
        """Process all available input and stop. Pending results stay in state for the next run."""
        queries = self._start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            _stop_queries(queries)

    def drain(self) -> None:
        """Process the rest of a permanently ended feed and flush all pending results."""
        self.catch_up()
        self.end_input()
        self.catch_up()

    def _progress(self, batch_id: int) -> EventTimeProgress:
        return EventTimeProgress(
            *json.loads(self.folder.read_text(f"progress/{batch_id}"))
        )

    def _tick(self, time_us: int) -> None:
        if self._has_ticks:
            self.folder.publish_text("ticks", json.dumps({HEARTBEAT_COL: time_us}))

    def _start(self, **trigger: object) -> list[StreamingQuery]:
        queries: list[StreamingQuery] = []
        try:
            with overridden(self.spark, get_streaming_defaults(self.spark)):
                for writer in self._writers:
                    queries.append(writer.trigger(**trigger).start())
        except BaseException:
            _stop_queries(queries)
            raise
        return queries


def _parse_batch_id(tag: str) -> int:
    return int(tag.rpartition(".")[2])


def _stop_queries(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.stop()
