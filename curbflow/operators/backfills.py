"""Batch jobs that rebuild tables from stored history. Rerunning a job overwrites its tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import QUARTER_HOURS, SlidingWindow
from curbflow.operators.alerts import alerts
from curbflow.operators.cleansing import geofence, with_verdict
from curbflow.operators.layouts import ALERTS, EVENTS, PLACES, TRIPS
from curbflow.operators.merges import build_trip_rows
from curbflow.operators.places import DEFAULT_THRESHOLD, popular_places
from curbflow.schemas import (
    ACCIDENT_SCHEMA,
    MESSAGE_SCHEMA,
    RIDE_SCHEMA,
    require_schema,
)
from curbflow.sources.lines import malformed, parse_lines
from curbflow.sources.messages import decode_messages
from curbflow.sources.tables import Table


def load_lines(
    lines: DataFrame, schema: StructType, parsed_table: Table, quarantine: Table
) -> None:
    """Write each numbered line's status and event, and quarantine malformed lines with raw text."""
    _load(parse_lines(lines, schema), ["line_text"], schema, parsed_table, quarantine)


def load_messages(messages: DataFrame, parsed_table: Table, quarantine: Table) -> None:
    """Write each message's status and event, and quarantine malformed messages with raw bytes."""
    decoded = decode_messages(require_schema(messages, MESSAGE_SCHEMA, "messages"))
    _load(decoded, ["msg_key", "msg_value"], RIDE_SCHEMA, parsed_table, quarantine)


def backfill_cleansing(
    rides: DataFrame, valid_table: Table, rejected_table: Table, grid: Grid = CITY
) -> None:
    """Write in-city events and rejected events (with the reason) to two date-partitioned tables."""
    require_schema(rides, RIDE_SCHEMA, "rides")
    classified = with_verdict(EVENTS.rows(rides), grid)
    valid_table.replace(geofence(classified, grid), partition_by=EVENTS.date)
    rejected_table.replace(
        classified.filter("verdict != 'kept'"), partition_by=EVENTS.date
    )


def backfill_trips(
    rides: DataFrame, output: Table, grid: Grid = CITY, max_age: timedelta | None = None
) -> None:
    """Write all trips with their average speed, partitioned by end date."""
    require_schema(rides, RIDE_SCHEMA, "rides")
    replace_by_date(output, build_trip_rows(rides, grid, max_age), TRIPS.date)


def backfill_popular_places(
    rides: DataFrame,
    output: Table,
    threshold: int = DEFAULT_THRESHOLD,
    grid: Grid = CITY,
    window: SlidingWindow = QUARTER_HOURS,
) -> None:
    """Write the popular places of every window, partitioned by window start date."""
    places = popular_places(
        require_schema(rides, RIDE_SCHEMA, "rides"), threshold, grid, window
    )
    replace_by_date(output, PLACES.rows(places), PLACES.date)


def backfill_alerts(
    rides: DataFrame,
    accidents: DataFrame,
    output: Table,
    grid: Grid = CITY,
    max_age: timedelta | None = None,
) -> None:
    """Write all accident alerts, partitioned by alert date."""
    require_schema(rides, RIDE_SCHEMA, "rides")
    require_schema(accidents, ACCIDENT_SCHEMA, "accidents")
    replace_by_date(
        output, ALERTS.rows(alerts(rides, accidents, grid, max_age)), ALERTS.date
    )


def replace_by_date(output: Table, df: DataFrame, date_col: str) -> None:
    """Overwrite a date-partitioned table, rebalancing to avoid a small file per task and date."""
    output.replace(df.hint("rebalance", date_col), partition_by=date_col)


def _load(
    parsed: DataFrame,
    raw_columns: list[str],
    schema: StructType,
    parsed_table: Table,
    quarantine: Table,
) -> None:
    """Write the parsed rows and quarantine the malformed ones.

    Only malformed rows retain `raw_columns`, so the quarantine is built without parsing again.
    """
    raw_if_malformed = {
        name: F.expr(f"IF(status = 'malformed', {name}, NULL)") for name in raw_columns
    }
    parsed_table.replace(parsed.withColumns(raw_if_malformed))
    quarantine.replace(malformed(parsed_table.read(), schema))
