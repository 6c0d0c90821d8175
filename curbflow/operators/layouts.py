"""The layout of each result table, shared by its streaming job, backfill and repair."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.times import utc_date
from curbflow.operators.places import WINDOW_PLACE_KEYS


@dataclass(frozen=True)
class TableLayout:
    """A table of result columns plus a UTC `date` derived from `time`. Repairs upsert on `keys`."""

    keys: tuple[str, ...]
    time: str
    date: str

    def rows(self, result: DataFrame) -> DataFrame:
        """Add the UTC date partition column to `result`."""
        return result.withColumn(self.date, F.expr(utc_date(self.time)))


EVENTS = TableLayout(("seq",), "event_time", "event_date")
TRIPS = TableLayout(("ride_id", "start_time"), "end_time", "end_date")
PLACES = TableLayout(WINDOW_PLACE_KEYS, "window_start", "window_date")
# Repeated events raise repeated alerts, so the keys of this table are not unique.
ALERTS = TableLayout(
    ("cell_id", "ride_id", "seq", "alert_time", "cause"), "alert_time", "alert_date"
)
