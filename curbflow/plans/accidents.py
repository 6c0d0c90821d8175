"""Queries for accidents, the alerts they trigger and their impact on rides."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbflow.analytics import incidents
from curbflow.operators.accidents import AccidentLog
from curbflow.operators.activity import RideActivity
from curbflow.operators.alerts import (
    alerts,
    build_onset_alerts,
    build_ride_periods,
    build_start_alerts,
)
from curbflow.operators.backfills import backfill_alerts
from curbflow.operators.cells import explode_route_cells, with_accident_cell
from curbflow.operators.cleansing import clean_rides
from curbflow.operators.lateness import split_by_lateness
from curbflow.operators.layouts import ALERTS
from curbflow.operators.merges import OUTCOME, repair_alerts
from curbflow.operators.skew import detect_hot_keys, ensure_min_parallelism
from curbflow.plans.trips import load_all_trips, load_plausible_trips
from curbflow.schemas import ACCIDENT_SCHEMA, RIDE_SCHEMA
from curbflow.sources.datasets import read_full_table, read_table
from curbflow.sources.lines import parse_lines
from curbflow.sources.scratch import materialize, new_scratch_path
from curbflow.sources.tables import Table
from curbflow.streaming import alerts as jobs
from curbflow.streaming.replay import Replay, replay_into_table
from curbflow.streaming.trips import DEFAULT_MAX_AGE


def _read_rides_and_accidents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "rides"), read_table(
        spark, data_dir, "accidents"
    )


def _load_accident_log(spark: SparkSession, data_dir: str) -> AccidentLog:
    return AccidentLog.of(read_table(spark, data_dir, "accidents"))


def _load_ride_periods_and_accident_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, AccidentLog]:
    accident_log = _load_accident_log(spark, data_dir)
    return (
        build_ride_periods(read_table(spark, data_dir, "rides"), accident_log),
        accident_log,
    )


def _load_citywide_ride_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = read_table(spark, data_dir, "rides")
    return RideActivity(
        clean_rides(rides), hot=detect_hot_keys(rides, "ride_id")
    ).periods()


def _select_alert_summary(alerts_df: DataFrame) -> DataFrame:
    return alerts_df.selectExpr(
        "cell_id",
        "ride_id",
        "event_time AS start_time",
        "seq AS start_seq",
        "alert_time",
        "cause",
    )


def accident_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every accident event with its cell, which is null outside the city."""
    return with_accident_cell(read_table(spark, data_dir, "accidents"))


def active_accident_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each accident blocks its cell."""
    return _load_accident_log(spark, data_dir).periods.selectExpr(
        "cell_id",
        "accident_id",
        "event_time AS onset_time",
        "seq AS onset_seq",
        "closed_time AS cleared_time",
        "closed_seq AS cleared_seq",
    )


def unmatched_accident_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accident reports that are never cleared or have no effect, each with a reason."""
    return incidents.find_unmatched_reports(_load_accident_log(spark, data_dir))


def active_ride_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each ride is active in each cell of its route."""
    return explode_route_cells(_load_citywide_ride_periods(spark, data_dir)).selectExpr(
        "cell_id",
        "ride_id",
        "event_time AS start_time",
        "seq AS start_seq",
        "closed_time AS end_time",
        "closed_seq AS end_seq",
    )


def cell_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident cell's merged timeline, showing why alerts did or did not fire."""
    return incidents.build_timeline(
        read_table(spark, data_dir, "rides"), _load_accident_log(spark, data_dir)
    )


def alerts_on_ride_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for rides that start while a cell on their route is blocked."""
    events = clean_rides(ensure_min_parallelism(read_table(spark, data_dir, "rides")))
    return build_start_alerts(events, _load_accident_log(spark, data_dir))


def alerts_on_accident_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for rides that are in progress when an accident begins on their route."""
    ride_periods, accident_log = _load_ride_periods_and_accident_log(spark, data_dir)
    return build_onset_alerts(ride_periods, accident_log.onsets, accident_log)


def alert_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both ride-start and accident-onset alerts in a single batch."""
    return alerts(*_read_rides_and_accidents(spark, data_dir))


def accident_delays_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the date-partitioned alert table from the full ride and accident history."""
    rides, accidents = (
        read_full_table(spark, data_dir, name) for name in ("rides", "accidents")
    )
    output = Table.scratch(spark, "alerts")
    backfill_alerts(rides, accidents, output)
    return output.read().drop(ALERTS.date)


def alert_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts inserted, updated or deleted by merging late ride and accident events."""
    rides, accidents = _read_rides_and_accidents(spark, data_dir)
    on_time_rides, late_rides = split_by_lateness(rides)
    on_time_accidents, late_accidents = split_by_lateness(accidents)
    table = Table.scratch(spark, "alerts")
    backfill_alerts(materialize(on_time_rides), materialize(on_time_accidents), table)
    changes = repair_alerts(table, rides, late_rides, accidents, late_accidents)
    report = changes.selectExpr(
        *ALERTS.keys, OUTCOME, "old.alerts AS old_alerts", "new.alerts"
    )
    return report.withColumnRenamed("seq", "start_seq")


def accident_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rides and accidents through the streaming alert job and return its output."""
    return replay_into_table(
        jobs.alert_job, *_read_rides_and_accidents(spark, data_dir)
    ).drop(ALERTS.date)


def accident_delays_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rides and accidents in arrival order and return the alerts emitted immediately."""
    rides, accidents = (
        read_full_table(spark, data_dir, name) for name in ("rides", "accidents")
    )
    return replay_into_table(jobs.arrival_alert_job, rides, accidents, position="seq")


def stream_accident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming alert job on the raw ride and accident text files and return its alerts.

    Files may resend a START with different values, so alerts include only the START's identifiers.
    """
    rides = parse_lines(
        ensure_min_parallelism(read_table(spark, data_dir, "ride_lines")), RIDE_SCHEMA
    )
    accidents = parse_lines(
        read_table(spark, data_dir, "accident_lines"), ACCIDENT_SCHEMA
    )
    replay = Replay(rides)
    sink = Table.scratch(spark, "alerts")
    feeds = replay.text_feed(rides, RIDE_SCHEMA), replay.text_feed(
        accidents, ACCIDENT_SCHEMA
    )
    replay.run(
        jobs.alert_job(*(feed.stream() for feed in feeds), sink, replay.checkpoint())
    )
    return _select_alert_summary(sink.read())


def stream_alerts_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming alerts with rides and accidents expiring two hours after they start."""
    job_with_expiry = partial(jobs.alert_job, max_age=DEFAULT_MAX_AGE)
    return _select_alert_summary(
        replay_into_table(job_with_expiry, *_read_rides_and_accidents(spark, data_dir))
    )


def stream_all_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-clear notices sent to active rides when a cell on their route is unblocked."""
    return replay_into_table(
        jobs.all_clear_job, *_read_rides_and_accidents(spark, data_dir)
    )


def stream_ride_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notice per ride for each burst of alerts."""
    return replay_into_table(
        jobs.digest_job, *_read_rides_and_accidents(spark, data_dir)
    )


def stream_cell_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the active rides and accidents in each cell after the last event."""
    rides, accidents = _read_rides_and_accidents(spark, data_dir)
    replay = Replay(rides)
    output_path = new_scratch_path(spark, "board")
    streams = replay.feed(rides).stream(), replay.feed(accidents).stream()
    replay.run(jobs.occupancy_job(*streams, output_path, replay.checkpoint()))
    return Table(spark, output_path).read()


def ride_accident_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to the accidents on its route, with the period when both were active."""
    return incidents.join_overlapping_periods(
        *_load_ride_periods_and_accident_log(spark, data_dir)
    ).drop("caught")


def accident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each accident's affected rides: in progress at onset, or started while it lasted."""
    return incidents.compute_accident_impact(
        *_load_ride_periods_and_accident_log(spark, data_dir)
    )


def accident_rate_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accidents and blocked time per cell, relative to the rides that cross it."""
    return incidents.summarize_accidents_by_cell(
        _load_citywide_ride_periods(spark, data_dir),
        _load_accident_log(spark, data_dir),
    )


def alerted_trip_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each alerted trip's duration with that of similar trips without alerts."""
    trips_with_alert_count = incidents.with_alert_count(
        load_plausible_trips(spark, data_dir), alert_union(spark, data_dir)
    )
    return incidents.compute_alerted_delays(materialize(trips_with_alert_count))


def rides_near_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-progress trips whose route passes within 300 metres of a new accident."""
    return incidents.find_trips_near_onsets(
        load_all_trips(spark, data_dir), _load_accident_log(spark, data_dir)
    )
