"""Queries for trips, trip speeds and traffic metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.analytics import traffic
from curbflow.analytics.load import compute_peak_loads
from curbflow.operators.backfills import backfill_trips
from curbflow.operators.cleansing import EVENT_ORDER, clean_rides
from curbflow.operators.lateness import split_by_lateness
from curbflow.operators.layouts import TRIPS
from curbflow.operators.merges import OUTCOME, repair_trips
from curbflow.operators.skew import detect_hot_keys, ensure_min_parallelism
from curbflow.operators.trips import (
    IMPLAUSIBLE_REASON_EXPR,
    with_adjacent_events,
    filter_plausible_trips,
    trips,
    get_unpaired_events,
)
from curbflow.sources.datasets import read_full_table, read_table
from curbflow.sources.messages import decode_messages
from curbflow.sources.scratch import new_scratch_path
from curbflow.sources.tables import Table
from curbflow.sources.topics import FolderTopic
from curbflow.streaming import trips as jobs
from curbflow.streaming.ingest import cleansing_job
from curbflow.streaming.replay import (
    BY_EVENT_TIME,
    BY_MESSAGE_TIME,
    Replay,
    replay_into_table,
)


def load_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all trips from the ride history, including their start and end locations."""
    return trips(read_table(spark, data_dir, "rides"))


def load_plausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips that pass the plausibility checks, for use in statistics."""
    return filter_plausible_trips(load_all_trips(spark, data_dir))


def trip_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time and distance of each trip."""
    return load_all_trips(spark, data_dir).select(
        "ride_id", "start_time", "end_time", "travel_distance"
    )


def trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average speed of each trip."""
    return load_all_trips(spark, data_dir).select("ride_id", "avg_speed")


def ride_speed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the date-partitioned trip table from the full ride history."""
    output = Table.scratch(spark, "trips")
    backfill_trips(read_full_table(spark, data_dir, "rides"), output)
    return output.read().drop(TRIPS.date)


def trip_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late events into a trip table and return the inserted, updated and deleted trips."""
    rides = read_table(spark, data_dir, "rides")
    on_time, late = split_by_lateness(rides)
    table = Table.scratch(spark, "trips")
    backfill_trips(on_time, table)
    changes = repair_trips(table, rides, late)
    return changes.filter("old.end_seq IS DISTINCT FROM new.end_seq").selectExpr(
        *TRIPS.keys,
        OUTCOME,
        "old.end_time AS old_end_time",
        "old.end_seq AS old_end_seq",
        "new.end_time",
        "new.end_seq",
    )


def unpaired_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that pairing drops or leaves open, with the reason for each."""
    rides = read_table(spark, data_dir, "rides")
    events = clean_rides(rides).select("ride_id", *EVENT_ORDER)
    return get_unpaired_events(
        with_adjacent_events(
            events, hot=detect_hot_keys(rides, "ride_id"), merge_copies=True
        )
    )


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with an implausible distance, duration or speed, with the reason for each."""
    flagged_trips = load_all_trips(spark, data_dir).selectExpr(
        *TRIPS.keys,
        "end_time",
        "travel_distance",
        "duration_ms",
        f"{IMPLAUSIBLE_REASON_EXPR} AS reason",
    )
    return flagged_trips.filter("reason IS NOT NULL")


def avg_ride_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in event-time order and return the output of the speed job."""
    messages = read_table(spark, data_dir, "ride_messages")
    replay = Replay(messages, BY_MESSAGE_TIME)
    sink = Table.scratch(spark, "speeds")
    topic = replay.feed(
        decode_messages(ensure_min_parallelism(messages)),
        BY_EVENT_TIME,
        messages.columns,
    )
    quarantine = Table.scratch(spark, "quarantine")
    replay.run(jobs.speed_job(topic.stream(), sink, replay.checkpoint(), quarantine))
    return sink.read()


def avg_ride_speed_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip speeds by pairing the topic's events strictly in arrival order."""
    messages = read_table(spark, data_dir, "ride_messages")
    replay = Replay(messages, BY_MESSAGE_TIME)
    sink = Table.scratch(spark, "speeds")
    topic = replay.feed(ensure_min_parallelism(messages))
    replay.run(jobs.arrival_speed_job(topic.stream(), sink, replay.checkpoint()))
    return sink.read()


def cleansed_ride_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip speeds by chaining the cleansing and speed jobs through a topic."""
    rides = read_table(spark, data_dir, "rides")
    replay = Replay(rides)
    sink = Table.scratch(spark, "speeds")
    topic = FolderTopic.create(spark, new_scratch_path(spark, "topic"))
    replay.run(
        cleansing_job(
            replay.feed(ensure_min_parallelism(rides)),
            topic,
            replay.checkpoint("cleansing"),
        ),
        jobs.speed_job(topic.subscribe(), sink, replay.checkpoint("speed")),
    )
    return sink.read()


def stream_trip_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip table by replaying the ride feed through the streaming job."""
    return replay_into_table(jobs.trip_job, read_table(spark, data_dir, "rides")).drop(
        TRIPS.date
    )


def stream_trip_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each START event as completed, superseded or expired (two-hour timeout)."""
    return replay_into_table(jobs.timeout_job, read_table(spark, data_dir, "rides"))


def stream_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed of the trips ending in each district and sliding window."""
    return replay_into_table(
        jobs.speed_window_job, read_table(spark, data_dir, "rides")
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts, travel times and speeds by origin and destination district."""
    return traffic.compute_district_flows(load_plausible_trips(spark, data_dir))


def route_speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion as the mean speed of the trips crossing each cell, by hour of day."""
    return traffic.build_speed_map(load_plausible_trips(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed quantiles per district and hour of day."""
    return traffic.estimate_speed_quantiles(load_plausible_trips(spark, data_dir))


def rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in progress citywide, including the peak in each five-minute interval."""
    return traffic.count_trips_in_progress(load_all_trips(spark, data_dir))


def cell_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips routed through each cell."""
    return compute_peak_loads(load_all_trips(spark, data_dir))


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that could have shared a taxi, with the match count and nearest match in time."""
    return traffic.find_shareable_trips(load_all_trips(spark, data_dir))
