"""Shuffle volume, data collected to the driver and partition sizes stay small as input grows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbflow.analytics.incidents import build_timeline
from curbflow.operators.accidents import AccidentLog
from curbflow.operators.alerts import alerts
from curbflow.operators.blocks import Blocks
from curbflow.operators.skew import build_key_filter
from curbflow.schemas import ACCIDENT_SCHEMA
from curbflow.session import BROADCAST_ROWS, TASK_ROWS, overridden
from tests.events import clearance, frame, onset, start, make_trip, collect_tuples

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def run_counting_shuffles(df):
    """Collect a DataFrame and return a Counter of its rows and the shuffle write record count."""

    def count_shuffle_records(plan):
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return Counter(df.collect()), count_shuffle_records(
        df._jdf.queryExecution().executedPlan()
    )


@pytest.mark.parametrize("most", [0, 25])
def test_join_with_large_accident_log_does_not_shuffle_route_cells(spark, most):
    west = (100_000, 200_000)
    east = (500_000, 200_000)
    ride_events = [
        event
        for ride_id in range(100)
        for event in make_trip(ride_id, ride_id, 7, west, east)
    ]
    rides_df = frame(spark, [*ride_events, start(100, 0, west, east)])
    locations = {i: (100_000 + i % 12 * 9000, 200_000) for i in range(20)}
    accident_events = [onset(i, i * 5, location) for i, location in locations.items()]
    accident_events += [clearance(i, i * 5 + 11, locations[i]) for i in range(2, 20)]
    accidents_df = frame(spark, accident_events, ACCIDENT_SCHEMA)

    with overridden(spark, STATIC_PLAN_CONF | {BROADCAST_ROWS: most}):
        actual, shuffle_records = run_counting_shuffles(alerts(rides_df, accidents_df))
    assert actual == Counter(alerts(rides_df, accidents_df).collect())
    assert {alert.cause for alert in actual} == {"ride_start", "accident_onset"}
    assert shuffle_records < 5 * (len(ride_events) + len(accident_events))


def test_sweep_merges_tile_results_on_executors(spark):
    def merge(left, right):
        return left[0] + right[0], left[1] | right[1] | {os.getpid()}

    with Blocks(
        spark.range(0, 900, 1, 9).selectExpr("int(id % 7) AS cell"), ["cell"]
    ) as blocks:
        row_count, merge_pids = blocks.sweep(
            lambda block: (len(block["cell"]), set()), merge
        )
    assert row_count == 900 and merge_pids and os.getpid() not in merge_pids


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_large_key_filter_shuffles_only_candidate_matches(spark, how):
    df = spark.range(20_000).selectExpr("int(IF(id < 19990, id div 2, NULL)) AS id")
    keys = [i // 2 for i in range(19_990)] + [None] * 10
    filter_keys = set(range(0, 10_000, 50))
    with overridden(spark, STATIC_PLAN_CONF | {BROADCAST_ROWS: 50}):
        key_filter = build_key_filter(spark.range(0, 10_000, 50), "id")
        actual, shuffle_records = run_counting_shuffles(key_filter(df, how))
    assert actual == Counter(
        (key,) for key in keys if (key in filter_keys) == (how == "semi")
    )
    assert shuffle_records < len(keys) / 10


@pytest.mark.parametrize("size", [1000, 4000])
def test_timeline_partition_size_stays_bounded(spark, size):
    rides_df = frame(spark, [start(ride_id, ride_id) for ride_id in range(1, size + 1)])
    accident_log = AccidentLog.of(frame(spark, [onset(1, 0)], ACCIDENT_SCHEMA))
    with overridden(spark, {TASK_ROWS: 250}):
        rows = collect_tuples(
            build_timeline(rides_df, accident_log).select(
                "step", "active_rides", F.spark_partition_id()
            )
        )
    assert sorted(row[:2] for row in rows) == [(i + 1, i) for i in range(size + 1)]
    assert max(Counter(row[2] for row in rows).values()) <= 250
