"""Accident impact is exact for edge-case events and is computed without shuffling route cells."""

import pytest
from pyspark.sql import functions as F

from curbflow.analytics.incidents import compute_accident_impact
from curbflow.operators.accidents import AccidentLog
from curbflow.operators.alerts import build_ride_periods
from curbflow.plans.accidents import accident_impact
from curbflow.plans.accidents_sql import ACCIDENT_IMPACT
from curbflow.schemas import ACCIDENT_SCHEMA
from curbflow.session import BROADCAST_ROWS, overridden
from tests.comparing import assert_same_rows, run_sql
from tests.events import (
    DEFAULT_CELL,
    clearance,
    frame,
    onset,
    start,
    make_trip,
    collect_tuples,
    with_dirty_rows,
    write_data_folder,
)
from tests.work import recorded_stages

parametrize_join_strategy = pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_ROWS: 0}], ids=["broadcast", "shuffled"]
)


def collect_accident_impact(rides_df, accidents_df):
    accident_log = AccidentLog.of(accidents_df)
    impact_df = compute_accident_impact(
        build_ride_periods(rides_df, accident_log), accident_log
    )
    return sorted(
        collect_tuples(impact_df.select("accident_id", "caught", "entered", "ride_ids"))
    )


@parametrize_join_strategy
def test_route_cells_are_aggregated_before_shuffle(spark, tmp_path, limits):
    west = (100_000, 200_000)
    east = (200_000, 200_000)
    ride_events = [
        event
        for ride_id in range(2000)
        for event in make_trip(ride_id, ride_id, 7.5, west, east)
    ]
    locations = {i: (100_000 + i * 1250, 200_000) for i in range(40)}
    accident_events = [onset(i, 1500, location) for i, location in locations.items()]
    accident_events += [
        clearance(i, 1990, location) for i, location in locations.items()
    ]

    with overridden(spark, limits), recorded_stages(spark, tmp_path) as stages:
        actual = collect_accident_impact(
            frame(spark, ride_events), frame(spark, accident_events, ACCIDENT_SCHEMA)
        )
    assert actual == [(i, 7, 491, 498) for i in locations]
    assert sum(stage.shuffled for stage in stages) < 5 * len(ride_events)


@parametrize_join_strategy
def test_accident_burst_matches_sql_with_reused_ids_duplicates_and_nulls(
    spark, tmp_path, limits
):
    ride_events = [
        event
        for n in range(90)
        for event in make_trip(n % 40, n / 12, n % 7 / 4, DEFAULT_CELL, DEFAULT_CELL)
    ]
    accident_events = [onset(n, 2 + n / 12) for n in range(9)] + [
        onset(9, 6),
        onset(None, 1),
    ]
    accident_events += [clearance(n, 2 + n / 2) for n in range(8)]
    dirty_rides = with_dirty_rows([*ride_events, start(50, 0), start(1, 9)])
    data_dir = write_data_folder(
        tmp_path, dirty_rides, accident_events + accident_events[::3]
    )
    with overridden(spark, limits):
        assert_same_rows(
            accident_impact(spark, data_dir), run_sql(data_dir, ACCIDENT_IMPACT)
        )


def test_counts_rides_with_extreme_timestamps(spark):
    # Synthetic minimum and maximum timestamps simulate a faulty clock.
    extreme_timestamp = F.expr(
        f"timestamp_micros(IF(ride_id = 1, {-(2**63) + 1}L, {2**63 - 1}L))"
    )
    rides_df = frame(spark, [start(1, 0), start(2, 0)]).withColumn(
        "event_time", extreme_timestamp
    )
    accidents_df = frame(
        spark, [onset(1, 0), onset(2, 0), clearance(2, 5)], ACCIDENT_SCHEMA
    )
    assert collect_accident_impact(rides_df, accidents_df) == [
        (1, 1, 1, 2),
        (2, 1, 0, 1),
    ]
    assert collect_accident_impact(rides_df.limit(0), accidents_df) == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
    ]
