"""Jobs that track ride locations using Spark's built-in streaming aggregations."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import DAY, QUARTER_HOURS, SlidingWindow, add_micros
from curbflow.operators.cleansing import EVENT_ORDER, START
from curbflow.operators.lateness import DEFAULT_ALLOWANCE, allowance_us
from curbflow.operators.layouts import PLACES
from curbflow.operators.places import (
    DEFAULT_THRESHOLD,
    PLACE_KEYS,
    WINDOW_PLACE_KEYS,
    filter_above_threshold,
    build_popular_places_report,
    placed_events,
)
from curbflow.schemas import RIDE_SCHEMA, require_schema
from curbflow.sources.scratch import cached
from curbflow.sources.sinks import Sink
from curbflow.sources.tables import Table
from curbflow.streaming.job import HEARTBEAT_COL, Job

# Spark's watermark starts at the Unix epoch and treats anything at or before it as late. To support
# pre-1970 events, the watermark column is event time shifted forward by more than 1,970 years.
_CLOCK, _CLOCK_LEAD = "_clock", 720_000 * DAY

_BatchWriter = Callable[[DataFrame, str], None]


def popular_places_job(
    rides: DataFrame,
    sink: Sink,
    checkpoint: str,
    threshold: int = DEFAULT_THRESHOLD,
    grid: Grid = CITY,
    window: SlidingWindow = QUARTER_HOURS,
    lateness: timedelta = DEFAULT_ALLOWANCE,
) -> Job:
    """Emit the places with more than `threshold` events, once per finalized window.

    Events behind the watermark may have missed a window and are stored in the job's `late_events`.
    Future-dated events are stored there too, since they would advance the watermark prematurely.
    """
    job = Job(rides.sparkSession, checkpoint)
    events = _validate_and_place_events(rides, grid)

    def write_report(counts: DataFrame, tag: str) -> None:
        sink.append(
            PLACES.rows(build_popular_places_report(counts, threshold, grid)), tag
        )

    stream, write_batch = _count_with_late_event_capture(
        job, events, window, lateness, write_report, threshold
    )
    return job.each_batch("places", stream, write_batch)


def cell_counts_job(
    rides: DataFrame,
    output: str,
    checkpoint: str,
    grid: Grid = CITY,
    window: SlidingWindow = QUARTER_HOURS,
    lateness: timedelta | None = None,
) -> Job:
    """Upsert the running count for each window and place into the table at `output`.

    By default, events are counted however late they arrive. Setting `lateness` evicts old windows
    from state and stores events that may have missed one as late, as in `popular_places_job`.
    """
    job = Job(rides.sparkSession, checkpoint)
    events = _validate_and_place_events(rides, grid)
    upsert = Table(job.spark, output, WINDOW_PLACE_KEYS).upsert
    if lateness is None:
        place_events = events.select("event_time", *PLACE_KEYS)
        stream = _window_counts(place_events, window, "event_time", 0)
        write_batch = upsert
    else:
        stream, write_batch = _count_with_late_event_capture(
            job, events, window, lateness, upsert
        )
    return job.each_batch("counts", stream, write_batch, "update")


def ride_status_job(
    rides: DataFrame, output: str, checkpoint: str, grid: Grid = CITY
) -> Job:
    """Upsert each ride's latest status and cell into the table at `output`."""
    ride_summaries = (
        _validate_and_place_events(rides, grid)
        .groupBy("ride_id")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max(F.struct(*EVENT_ORDER, "cell_id")).alias("last"),
        )
    )
    statuses = ride_summaries.selectExpr(
        "ride_id",
        f"IF(last.kind = {START}, 'ongoing', 'ended') AS status",
        "first_time",
        "last.event_time AS last_time",
        "last.seq AS last_seq",
        "last.cell_id",
    )
    table = Table(rides.sparkSession, output, ["ride_id"])
    return Job(table.spark, checkpoint).each_batch(
        "statuses", statuses, table.upsert, "update"
    )


def _validate_and_place_events(rides: DataFrame, grid: Grid) -> DataFrame:
    return placed_events(require_schema(rides, RIDE_SCHEMA, "rides"), grid)


def _count_with_late_event_capture(
    job: Job,
    events: DataFrame,
    window: SlidingWindow,
    lateness: timedelta,
    write_counts: _BatchWriter,
    threshold: int = 0,
) -> tuple[DataFrame, _BatchWriter]:
    """Return a stream and a batch function that writes counts above `threshold` and late events."""
    columns = ["event_time", *PLACE_KEYS, "seq"]
    lateness_us = allowance_us(lateness)
    events = events.select(columns)
    # The array keeps the current timestamp out of the generated code, so every batch can reuse it.
    is_valid_time = (
        f"array(event_time) <= array({add_micros('current_timestamp()', lateness_us)})"
    )
    events = events.unionByName(
        job.ticks(*events.schema), allowMissingColumns=True
    ).selectExpr(
        "*",
        f"""CASE WHEN {HEARTBEAT_COL} IS NOT NULL THEN {HEARTBEAT_COL}
            WHEN {is_valid_time} THEN unix_micros(event_time) - {lateness_us}L END AS watermark""",
    )
    valid_events = events.filter("watermark IS NOT NULL").selectExpr(
        f"timestamp_micros(watermark + {lateness_us}L) AS event_time", *PLACE_KEYS
    )
    counts = filter_above_threshold(
        _watermarked_counts(valid_events, window, lateness_us), threshold
    )

    def write_batch(batch: DataFrame, tag: str) -> None:
        previous_progress = job.progress_before(tag)
        is_behind_watermark = f"unix_micros(event_time) <= {previous_progress.horizon}L"
        is_late = (
            f"event_time IS NOT NULL AND (watermark IS NULL OR {is_behind_watermark})"
        )
        with cached(batch):
            event_count, late_count, watermark = batch.selectExpr(
                "count(event_time)", f"count_if({is_late})", "max(watermark)"
            ).first()
            if event_count:
                previous_progress.require_open()
            if late_count:
                job.late_events.append(batch.filter(is_late).select(columns), tag)
            write_counts(batch.filter("ride_count > 0").select(counts.columns), tag)
        job.record_progress(tag, previous_progress.until(watermark))

    # Union the events with the counts, since the aggregation does not expose which ones it dropped.
    return counts.unionByName(events, allowMissingColumns=True), write_batch


def _watermarked_counts(
    events: DataFrame, window: SlidingWindow, lateness_us: int
) -> DataFrame:
    shifted = events.selectExpr(
        "*", f"{add_micros('event_time', _CLOCK_LEAD)} AS {_CLOCK}"
    )
    shifted = shifted.withWatermark(
        _CLOCK, f"{math.ceil(lateness_us / 1000)} milliseconds"
    )
    return _window_counts(shifted, window, _CLOCK, _CLOCK_LEAD)


def _window_counts(
    events: DataFrame, window: SlidingWindow, time_col: str, offset_us: int
) -> DataFrame:
    """Count events per window and place using `time_col`, which is event time plus `offset_us`.

    Heartbeats have a null `cell_id` and are not counted.
    """
    durations_us = (window.length_us, window.slide_us, offset_us % window.slide_us)
    window_col = F.window(
        time_col, *(f"{duration} microseconds" for duration in durations_us)
    )
    counts = events.groupBy(window_col, *PLACE_KEYS).agg(
        F.expr("count(cell_id) AS ride_count")
    )
    return counts.filter("ride_count > 0").selectExpr(
        f"{add_micros('window.start', -offset_us)} AS window_start",
        f"{add_micros('window.end', -offset_us)} AS window_end",
        *PLACE_KEYS,
        "ride_count",
    )
