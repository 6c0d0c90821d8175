"""Helpers for manually feeding events to streaming jobs and inspecting their output."""

import pyarrow.parquet as pq

from curbflow.schemas import ACCIDENT_SCHEMA, MESSAGE_SCHEMA, RIDE_SCHEMA
from curbflow.sources.feeds import Feed
from curbflow.sources.tables import Table
from tests.events import make_arrow_table, as_json, at_minute, collect_tuples


class JobWorkspace:
    """The input, checkpoint and output directories of a single job."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.checkpoint = str(folder / "checkpoint")
        self.output = str(folder / "output")
        self._schemas = {
            "rides": RIDE_SCHEMA,
            "accidents": ACCIDENT_SCHEMA,
            "messages": MESSAGE_SCHEMA,
        }
        self._deliveries = 0
        for name in self._schemas:
            (folder / name).mkdir()

    def stream(self, name, **options):
        return Feed(
            self.spark, str(self.folder / name), self._schemas[name], **options
        ).stream()

    def deliver(self, name, *rows):
        self._deliveries += 1
        pq.write_table(
            make_arrow_table(rows, self._schemas[name]),
            self.folder / name / str(self._deliveries),
        )

    def send(self, *events):
        values = [
            event if isinstance(event, bytes) else as_json(event) for event in events
        ]
        messages = enumerate(values, start=100 * self._deliveries)
        self.deliver(
            "messages",
            *((offset, 0, at_minute(offset), None, value) for offset, value in messages)
        )

    def table(self, name="output"):
        return Table(self.spark, str(self.folder / name))

    def rows(self, *columns, name="output"):
        df = self.table(name).read_before(None)
        return [] if df is None else sorted(collect_tuples(df.select(*columns)))


class FailingSink:
    """A sink that raises on every append, after first writing to `sink` if one is given."""

    def __init__(self, sink=None):
        self._sink = sink

    def append(self, df, tag=None):
        if self._sink is not None:
            self._sink.append(df, tag)
        raise RuntimeError("power cut")
