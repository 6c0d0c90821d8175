"""Test that approximate queries match exact results within their stated error bounds."""

from collections import Counter

import numpy as np

from curbflow.analytics.sketches import find_frequent_connections
from curbflow.plans.definitions_sql import SHARED_CTES
from curbflow.plans.ingest import approx_delivery_lag
from curbflow.plans.places import approx_rides_per_route_cell
from curbflow.plans.trips import approx_speed_quantiles
from tests.comparing import sql_tuples
from tests.events import collect_tuples


def assert_quantiles(values, estimates, probabilities, relative_error):
    values = np.sort(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        ranks = np.flatnonzero(values == estimate) + 1
        assert (
            abs(ranks - probability * len(values)).min()
            <= relative_error * len(values) + 1
        )


def test_distinct_rides_per_cell(spark, any_dir):
    sql = "SELECT cell_id, count(DISTINCT event_time::DATE), count(DISTINCT ride_id) FROM crossings"
    exact = np.array(sql_tuples(any_dir, f"{SHARED_CTES} {sql} GROUP BY 1 ORDER BY 1"))
    approx = np.array(
        sorted(collect_tuples(approx_rides_per_route_cell(spark, any_dir)))
    )
    assert np.array_equal(approx[:, :2], exact[:, :2])
    errors = abs(approx[:, 2] - exact[:, 2])
    assert (errors <= np.maximum(2, 0.05 * exact[:, 2])).all()


def test_speed_quantiles(spark, any_dir):
    sql = "SELECT start_district, hour(start_time), list(avg_speed) FROM plausible GROUP BY 1, 2"
    exact = sorted(sql_tuples(any_dir, f"{SHARED_CTES} {sql}"))
    approx = sorted(collect_tuples(approx_speed_quantiles(spark, any_dir)))
    for row, (district, hour, speeds) in zip(approx, exact, strict=True):
        assert row[:3] == (district, hour, len(speeds))
        assert_quantiles(speeds, row[3:], [0.1, 0.5, 0.9], 0.01)


def test_delivery_lag(spark, any_dir):
    sql = """SELECT date_trunc('hour', msg_time), list(epoch_us(msg_time) - epoch_us(event_time))
        FROM decoded WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY 1"""
    approx = sorted(collect_tuples(approx_delivery_lag(spark, any_dir)))
    for row, (hour, lags) in zip(
        approx, sql_tuples(any_dir, f"{SHARED_CTES} {sql}"), strict=True
    ):
        assert row[0].replace(tzinfo=None) == hour
        assert row[1:4] == (len(lags), sum(lag > 600e6 for lag in lags), max(lags))
        assert_quantiles(lags, row[4:], [0.5, 0.95, 0.99], 0.001)


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    num_events, one_in = 200_000, 200
    events = spark.range(num_events).selectExpr(
        "true AS is_start",
        "int(pow(pmod(hash(id), 1000) / 1000, 6) * 550000) AS start_x",
        "0 AS start_y",
        "0 AS end_x",
        "int(pow(pmod(hash(id, 1), 1000) / 1000, 6) * 450000) AS end_y",
    )
    exact = Counter(
        collect_tuples(events.selectExpr("start_x div 1250", "end_y div 1250 * 440"))
    )
    approx = {
        (a, b): count
        for a, b, count in collect_tuples(
            find_frequent_connections(events, one_in=one_in)
        )
    }
    threshold = num_events / one_in
    assert len(exact) > 20 * one_in
    assert (
        approx.keys()
        >= {pair for pair, count in exact.items() if count >= threshold}
        != set()
    )
    assert all(
        exact[pair] >= threshold * 0.75
        and 0 <= exact[pair] - approx[pair] <= threshold / 4
        for pair in approx
    )
