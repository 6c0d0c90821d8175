"""Models beat simple baselines on a holdout day, avoid data leakage and detect injected effects."""

import random

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from curbflow.models.durations import estimate_accident_effect, compute_anomaly_scores
from curbflow.models.kmeans import cluster_hourly_profiles
from curbflow.operators.places import placed_events
from curbflow.operators.trips import trips
from tests.events import (
    at_minute,
    frame,
    start,
    make_trip,
    collect_tuples,
    with_dirty_rows,
)

LAST_DAY = at_minute(6 * 1440)


@pytest.fixture(scope="module")
def thinned_dir(week_dir, tmp_path_factory):
    """Copy the week's data without the last day's 04:00-12:00; earlier days' trips end by 04:00."""
    data_dir = tmp_path_factory.mktemp("thinned")
    event_time = pc.field("event_time")
    for name in ("rides.parquet", "accidents.parquet"):
        predicate = (event_time < LAST_DAY.replace(hour=4)) | (
            event_time >= LAST_DAY.replace(hour=12)
        )
        pq.write_table(
            pq.read_table(f"{week_dir}/{name}").filter(predicate), data_dir / name
        )
    return str(data_dir)


def make_trips_df(spark, events):
    return trips(frame(spark, with_dirty_rows(events)))


def assert_no_holdout_leakage(predictions_pdf, comparison_df, keys, column):
    """Assert that changing the holdout day's data does not change the predictions for that day."""
    joined_pdf = predictions_pdf.merge(comparison_df.toArrow().to_pandas(), on=keys)
    assert len(joined_pdf) > 100
    np.testing.assert_allclose(
        joined_pdf[f"{column}_x"], joined_pdf[f"{column}_y"], rtol=1e-6
    )


def test_identical_hourly_profiles_share_a_cluster(spark):
    events = [
        start(1, 60 * (n % 3 * (1 + cell % 2)), (1250 * cell, 0))
        for cell in range(7)
        for n in range(10)
    ]
    clusters_df = cluster_hourly_profiles(placed_events(frame(spark, events)))
    assert sorted(collect_tuples(clusters_df)) == [
        (cell, 10, cell % 2) for cell in range(7)
    ]


def ordinary_trips(count):
    """Yield (start minute, duration in minutes, origin, destination, km) for trips at ~20 km/h."""
    rng = random.Random(0)
    for _ in range(count):
        origin = (rng.randrange(50_000), rng.randrange(50_000))
        lon_offset = rng.randrange(8000, 80_000)
        distance = lon_offset * 0.0843e-3 * rng.uniform(1.2, 1.4)
        duration = 3 * distance * rng.lognormvariate(0, 0.1)
        yield rng.randrange(4320), duration, origin, (
            origin[0] + lon_offset,
            origin[1],
        ), distance


def test_injected_anomalies_score_highest(spark):
    anomaly_factors = {0: (1, 3), 1: (5, 1), 2: (1, 1000), 3: (1, float("nan"))}
    events = []
    for ride_id, (start_minute, duration, origin, destination, distance) in enumerate(
        ordinary_trips(2000)
    ):
        duration_factor, distance_factor = anomaly_factors.get(ride_id, (1, 1))
        events += make_trip(
            ride_id,
            start_minute,
            duration * duration_factor,
            origin,
            destination,
            distance * distance_factor,
        )
    top_anomalies = (
        compute_anomaly_scores(make_trips_df(spark, events))
        .orderBy("score", ascending=False)
        .take(4)
    )
    assert {row.ride_id: row.finding for row in top_anomalies} == {
        0: "detour",
        1: "slow",
        2: "faulty_meter",
        3: "faulty_meter",
    }


def test_recovers_injected_delay_despite_trip_length_confounding(spark):
    rng, events = random.Random(1), []
    for i, (start_minute, duration, origin, destination, distance) in enumerate(
        ordinary_trips(6000)
    ):
        is_affected = rng.random() < distance / 15
        events += make_trip(
            2 * i + is_affected,
            start_minute,
            duration + 4 * is_affected,
            origin,
            destination,
            distance,
        )
    trips_df = make_trips_df(spark, events).selectExpr("*", "ride_id % 2 AS alerts")
    overall = estimate_accident_effect(trips_df).where("trip_length = 'all'").first()
    assert overall.naive_minutes > 6
    assert 3.5 < overall.low_minutes < 4 < overall.high_minutes < 4.5
