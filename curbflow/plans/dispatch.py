"""Fleet planning queries: dispatch zones, taxi stands, travel times, detours and rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.analytics import network
from curbflow.analytics.detours import find_detours
from curbflow.analytics.rebalancing import plan_rebalancing_moves
from curbflow.models.kmeans import find_stand_sites
from curbflow.operators.accidents import AccidentLog
from curbflow.operators.cleansing import clean_rides, distinct_starts
from curbflow.operators.skew import ensure_min_parallelism
from curbflow.plans.trips import load_all_trips, load_plausible_trips
from curbflow.sources.datasets import read_table


def place_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted PageRank of each cell in the trip graph."""
    return network.compute_pagerank(load_all_trips(spark, data_dir))


def quickest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times from the busiest pick-up cell to each reachable cell."""
    return network.compute_shortest_times(load_plausible_trips(spark, data_dir))


def mobility_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group districts into dispatch zones using community detection on the trip graph."""
    return network.detect_communities(load_all_trips(spark, data_dir))


def fleet_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan minimum-cost hourly moves of empty taxis from drop-off areas to pick-up areas."""
    return plan_rebalancing_moves(load_all_trips(spark, data_dir))


def accident_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest path avoiding all active accidents for each ride alerted at its start."""
    events = clean_rides(ensure_min_parallelism(read_table(spark, data_dir, "rides")))
    return find_detours(
        events, AccidentLog.of(read_table(spark, data_dir, "accidents"))
    )


def taxi_stand_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 50 taxi stand sites by clustering pick-up locations."""
    return find_stand_sites(distinct_starts(read_table(spark, data_dir, "rides")))
