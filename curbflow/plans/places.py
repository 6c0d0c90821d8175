"""Queries for grid cells, routes and demand hotspots."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.analytics import clusters, demand, sketches
from curbflow.operators import places
from curbflow.operators.backfills import backfill_popular_places, replace_by_date
from curbflow.operators.cells import explode_route_cells, with_center, with_event_cell
from curbflow.operators.cleansing import (
    clean_rides,
    distinct_starts,
    geofence,
    with_points,
)
from curbflow.operators.lateness import split_by_lateness
from curbflow.operators.layouts import PLACES
from curbflow.operators.merges import repair_popular_places
from curbflow.operators.places import (
    WINDOW_PLACE_KEYS,
    filter_above_threshold,
    placed_events,
    count_by_window,
)
from curbflow.operators.skew import ensure_min_parallelism
from curbflow.plans.ingest import load_text_table
from curbflow.schemas import RIDE_SCHEMA
from curbflow.sources.datasets import read_table
from curbflow.sources.lines import select_valid_events
from curbflow.sources.scratch import materialize, new_scratch_path
from curbflow.sources.tables import Table
from curbflow.streaming import places as jobs
from curbflow.streaming.job import Job
from curbflow.streaming.replay import Replay, replay_into_table

# The archive of ride files is much sparser than the live feed.
_ARCHIVE_THRESHOLD = 1


def _load_placed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return placed_events(read_table(spark, data_dir, "rides"))


def _load_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_window(_load_placed_events(spark, data_dir))


def ride_event_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride event with its cell ID and cell centre, or nulls if it has no cell."""
    cells = with_event_cell(read_table(spark, data_dir, "rides"))
    events = cells.select("ride_id", "event_time", "is_start", "seq", "cell_id")
    return with_center(events, prefix="center_")


def cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and centre of each cell where a ride starts or ends."""
    cell_counts = (
        _load_placed_events(spark, data_dir)
        .groupBy("cell_id")
        .agg(F.expr("count(*) AS events"))
    )
    return with_center(cell_counts)


def route_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each in-city ride event into one row per cell on its straight-line route."""
    events = with_points(
        geofence(ensure_min_parallelism(read_table(spark, data_dir, "rides")))
    )
    return explode_route_cells(events).select(
        "ride_id", "event_time", "is_start", "seq", "cell_id"
    )


def cell_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per cell and sliding window."""
    return _load_window_counts(spark, data_dir).drop("leading_count")


def popularity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popular places from the ride history in a single batch."""
    return places.popular_places(read_table(spark, data_dir, "rides"))


def popular_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the popular-places job emits when the ride history is replayed through it."""
    rides = read_table(spark, data_dir, "rides")
    return replay_into_table(jobs.popular_places_job, rides).drop(PLACES.date)


def stream_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming counts for all finalized windows, with no popularity threshold."""
    build_unfiltered_job = partial(jobs.popular_places_job, threshold=0)
    counts = replay_into_table(
        build_unfiltered_job, read_table(spark, data_dir, "rides")
    )
    return counts.drop("lon", "lat", PLACES.date)


def popular_places_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the date-partitioned popular-places table from the archived ride files."""
    rides = select_valid_events(
        load_text_table(spark, data_dir, "ride_lines", RIDE_SCHEMA), RIDE_SCHEMA
    )
    output = Table.scratch(spark, "places")
    backfill_popular_places(rides, output, _ARCHIVE_THRESHOLD)
    return output.read().drop(PLACES.date)


def popular_places_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The popular-places table after late events have corrected it, with what each row was."""
    rides = read_table(spark, data_dir, "rides")
    on_time_rides, late_rides = split_by_lateness(rides)
    table = Table.scratch(spark, "places")
    backfill_popular_places(on_time_rides, table)

    late_events = materialize(
        placed_events(late_rides).select("event_time", *places.PLACE_KEYS)
    )
    repair_popular_places(table, placed_events(rides), late_events)
    late_counts = count_by_window(late_events).selectExpr(
        *WINDOW_PLACE_KEYS, "ride_count AS late_count"
    )
    return (
        table.read()
        .join(late_counts, list(WINDOW_PLACE_KEYS), "left")
        .selectExpr(
            *WINDOW_PLACE_KEYS,
            "ride_count",
            "ride_count - coalesce(late_count, 0) AS on_time_count",
            f"""CASE WHEN on_time_count <= {places.DEFAULT_THRESHOLD} THEN 'inserted'
            WHEN late_count > 0 THEN 'updated' ELSE 'unchanged' END AS outcome""",
        )
    )


def stream_cell_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of window counts after replaying all events, including late ones."""
    return _replay_upserts_by_arrival(spark, data_dir, jobs.cell_counts_job)


def stream_ride_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's latest status and cell after replaying all events."""
    return _replay_upserts_by_arrival(spark, data_dir, jobs.ride_status_job)


def _replay_upserts_by_arrival(
    spark: SparkSession, data_dir: str, build_job: Callable[[DataFrame, str, str], Job]
) -> DataFrame:
    rides = read_table(spark, data_dir, "rides")
    replay = Replay(rides, "seq")
    output_path = new_scratch_path(spark, "serving")
    replay.run(build_job(replay.feed(rides).stream(), output_path, replay.checkpoint()))
    return Table(spark, output_path).read()


def popularity_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the output rows and distinct cells for each candidate popularity threshold."""
    return demand.compute_threshold_curve(_load_window_counts(spark, data_dir))


def top_places_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest departure cells and ten busiest arrival cells per window."""
    return demand.get_top_places(_load_window_counts(spark, data_dir))


def popular_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each place's consecutive popular windows into episodes with a start, end and peak."""
    return demand.merge_popular_windows(_load_window_counts(spark, data_dir))


def demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 15-minute slots where a place far exceeds its time-of-day baseline from other days."""
    return demand.detect_surges(_load_placed_events(spark, data_dir))


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly net flow (arrivals minus departures) for each cell."""
    return demand.compute_net_flow(_load_placed_events(spark, data_dir))


def place_heatmap_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of departures, arrivals and route crossings at seven zoom levels."""
    return demand.build_heatmap(
        clean_rides(ensure_min_parallelism(read_table(spark, data_dir, "rides")))
    )


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait time from each drop-off to the next pick-up in the same cell."""
    return demand.find_next_pickups(_load_placed_events(spark, data_dir))


def crowd_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster popular places that are adjacent in space and time into crowd events."""
    return clusters.cluster_popular_places(
        filter_above_threshold(_load_window_counts(spark, data_dir))
    )


def pickup_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based pick-up clusters of arbitrary shape at roughly 10 m resolution."""
    return clusters.find_density_clusters(
        distinct_starts(read_table(spark, data_dir, "rides"))
    )


def approx_rides_per_route_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rides through each cell from stored daily sketches."""
    events = clean_rides(read_table(spark, data_dir, "rides"))
    sketch_table = Table.scratch(spark, "sketches")
    replace_by_date(
        sketch_table, sketches.build_daily_ride_sketches(events), "event_date"
    )
    return sketches.estimate_rides_per_cell(sketch_table.read())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origin-destination cell pairs that account for at least 0.01% of rides."""
    return sketches.find_frequent_connections(
        clean_rides(read_table(spark, data_dir, "rides"))
    )
