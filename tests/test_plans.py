"""Tests for the physical plans of core operators and for queries on empty tables."""

import re

import pytest

from curbflow.plans import accidents, dispatch, ingest, places, trips


@pytest.fixture
def plan_of(spark, week_dir, capsys):
    def explain(query):
        query(spark, week_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_city_filter_is_pushed_down_and_unused_columns_are_pruned(plan_of):
    plan = plan_of(places.popularity_threshold)
    pushed_filters, read_schema = (
        re.search(f"{label}: .*", plan)[0] for label in ("PushedFilters", "ReadSchema")
    )
    for column in ("start_lon", "start_lat", "end_lon", "end_lat"):
        assert (
            f"GreaterThanOrEqual({column}" in pushed_filters
            and f"LessThan({column}" in pushed_filters
        )
    assert "travel_distance" not in read_schema and "seq" not in read_schema


@pytest.mark.parametrize(
    "query",
    [trips.trip_speed, trips.unpaired_ride_events, accidents.active_ride_intervals],
)
def test_ride_sequencing_uses_one_shuffle(plan_of, query):
    assert parse_plan_operators(plan_of(query)).count("Exchange") == 1


def test_routes_are_exploded_after_shuffle(plan_of):
    operators = parse_plan_operators(plan_of(accidents.active_ride_intervals))
    assert operators.index("Exchange") < operators.index("Generate")


@pytest.mark.parametrize(
    "query",
    [
        accidents.alert_union,
        accidents.ride_accident_overlaps,
        accidents.rides_near_accidents,
    ],
)
@pytest.mark.parametrize(
    "limits, join", [("spark", "BroadcastHashJoin"), ("crowded", "SortMergeJoin")]
)
def test_ride_accident_equi_join_strategy_depends_on_size(
    request, plan_of, query, limits, join
):
    request.getfixturevalue(limits)
    operators = parse_plan_operators(plan_of(query))
    assert {op for op in operators if re.search("Join|Cartesian|Python|Arrow", op)} == {
        join
    }


@pytest.mark.parametrize(
    "query",
    [
        ingest.ride_cleansing,
        ingest.ride_topic_relay,
        trips.avg_ride_speed_by_arrival,
        trips.cleansed_ride_speeds,
        trips.cell_peak_load,
        places.crowd_events,
        places.approx_heavy_routes,
        accidents.stream_alerts_with_expiry,
        accidents.accident_delays_by_arrival,
        accidents.accident_impact,
        dispatch.place_importance,
        dispatch.quickest_times_from_hub,
        dispatch.mobility_communities,
        dispatch.accident_detours,
        dispatch.taxi_stand_sites,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
