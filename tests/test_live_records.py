"""Micro-batches read and write incrementally, emit results immediately and preserve all fields."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from curbflow.operators.accidents import AccidentLog
from curbflow.operators.activity import RideActivity
from curbflow.operators.alerts import compute_occupancy
from curbflow.operators.cleansing import clean_rides
from curbflow.plans.accidents import accident_delays_by_arrival
from curbflow.plans.definitions_sql import SHARED_CTES
from curbflow.plans.ingest import ride_topic_relay
from curbflow.schemas import ACCIDENT_SCHEMA, RIDE_SCHEMA
from curbflow.sources.feeds import Feed
from curbflow.sources.topics import FolderTopic
from curbflow.streaming.alerts import alert_job, arrival_alert_job, occupancy_job
from curbflow.streaming.ingest import cleansing_job, relay_job
from curbflow.streaming.replay import Replay
from curbflow.streaming.trips import speed_job, trip_job
from tests import sequential
from tests.comparing import assert_same_rows, sql_tuples
from tests.events import (
    Accident,
    Ride,
    as_json,
    at_minute,
    clearance,
    end,
    frame,
    onset,
    start,
    generate_edge_case_events,
    collect_tuples,
)
from tests.sites import FailingSink


@pytest.mark.parametrize(
    "build, feeds, state", [(trip_job, 1, "starts"), (alert_job, 2, "rides")]
)
def test_small_batch_with_large_state_writes_only_changed_rows(
    spark, site, build, feeds, state
):
    ride_ids = F.expr("explode(sequence(1L, 1000000))")
    open_rides_df = frame(spark, [start(0, 0)]).withColumn("ride_id", ride_ids)
    open_rides_df.withColumn("seq", -F.col("ride_id")).write.parquet(
        str(site.folder / "rides" / "old")
    )
    streams = [site.stream(name) for name in ("rides", "accidents")[:feeds]]
    job = build(*streams, site.table(), site.checkpoint)
    job.advance_to(at_minute(1))
    job.catch_up()

    site.deliver(
        "rides", *(event for n in range(1, 51) for event in (end(n, 5), start(-n, 5)))
    )
    job.advance_to(at_minute(6))
    job.catch_up()
    state_table = site.table(f"checkpoint/carried/{state}")
    assert [pq.read_table(path).num_rows for path in state_table.current_paths] == [
        1_000_000,
        100,
    ]
    assert state_table.read().selectExpr(
        "count(*)", "count_if(ride_id <= 50)"
    ).first() == (10**6, 50)


def test_incremental_occupancy_matches_batch_result(spark, site):
    rides, accidents = generate_edge_case_events(seed=5, size=300)
    rides = frame(spark, rides)
    accidents = frame(spark, accidents, ACCIDENT_SCHEMA)
    replay = Replay(rides, deliveries=6)
    streams = replay.feed(rides).stream(), replay.feed(accidents).stream()
    replay.run(occupancy_job(*streams, site.output, replay.checkpoint()))
    periods = (
        RideActivity(clean_rides(rides)).periods(),
        AccidentLog.of(accidents).periods,
    )
    open_periods = (df.filter("closed_time IS NULL") for df in periods)
    assert_same_rows(site.table().read(), compute_occupancy(*open_periods))


def test_speed_job_reads_topic_once(site):
    # The truncated message is synthetic test data.
    site.send(start(1, 0), b'{"ride_id":', end(1, 5))
    job = speed_job(
        site.stream("messages"), site.table(), site.checkpoint, site.table("bad")
    )
    (query,) = job.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert site.rows("msg_offset", name="bad") == [(1,)]


def test_arrival_alerts_are_emitted_immediately_and_survive_sink_failure(site):
    def run_job(sink):
        streams = site.stream("rides"), site.stream("accidents")
        arrival_alert_job(*streams, sink, site.checkpoint).catch_up()
        return site.rows("ride_id", "cause", "alert_time")

    onset_event = onset(1, 0)
    site.deliver("rides", end(1, 60), start(1, 50), start(2, 50), end(2, 0))
    assert run_job(site.table()) == []
    site.deliver("accidents", onset_event)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job(FailingSink(site.table()))
    assert run_job(site.table()) == [(1, "accident_onset", at_minute(0))]
    site.deliver("rides", start(3, -90))
    site.deliver("accidents", clearance(1, -500))
    site.deliver("rides", start(4, 70))
    assert run_job(site.table()) == [
        (1, "accident_onset", at_minute(0)),
        (3, "ride_start", at_minute(-90)),
    ]


@pytest.mark.parametrize(
    "folder, limits", [("tangled_dir", "crowded"), ("week_dir", "spark")]
)
def test_arrival_alerts_match_sequential_reference(spark, request, folder, limits):
    request.getfixturevalue(limits)
    data_dir = request.getfixturevalue(folder)
    events = [
        event_cls(**row)
        for event_cls, name in [(Accident, "accidents"), (Ride, "rides")]
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]
    expected = sequential.alerts_by_arrival(sorted(events, key=lambda event: event.seq))
    columns = "cell_id", "seq", "event_time", "alert_time", "cause", "cause_seq"
    actual = collect_tuples(
        accident_delays_by_arrival(spark, data_dir).select(*columns)
    )
    assert sorted(actual) == sorted(expected) != []


def test_extra_columns_propagate_to_topic_and_alerts(spark, site):
    rides_df = frame(spark, [start(1, 0)._replace(seq=-1), start(2, 2)._replace(seq=1)])
    rides_df = rides_df.selectExpr("*", "map('ride', ride_id) AS `fare.zones`")
    rides_df.write.parquet(str(site.folder / "rides" / "first"))
    site.deliver("accidents", onset(1, 1)._replace(seq=0))

    topic = FolderTopic(spark, site.output)
    cleansing_job(
        Feed(spark, str(site.folder / "rides"), RIDE_SCHEMA), topic, site.checkpoint
    ).catch_up()
    expected = [{"ride": 1}, {"ride": 2}]
    assert [
        json.loads(value)["fare.zones"] for (value,) in site.rows("msg_value")
    ] == expected
    for build_job in (alert_job, arrival_alert_job):
        sink, streams = site.table(build_job.__name__), map(
            site.stream, ("rides", "accidents")
        )
        build_job(*streams, sink, f"{sink.path}-checkpoint").drain()
        assert [
            row["fare.zones"] for row in sink.read().orderBy("cause").collect()
        ] == expected


def test_relay_forwards_unmodified_records_exactly_once(spark, site):
    def run_job(quarantine):
        topic = FolderTopic(spark, site.output)
        relay_job(
            site.stream("messages"), topic, site.checkpoint, quarantine
        ).catch_up()

    # The record with a tip field and the truncated message are synthetic test data.
    record = as_json(start(None, 0))[:-1] + ',"tip":{"€":[1e400]}}'.encode()
    site.send(record, b"{", start(2, 0, goal=(-1, 0)))
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job(FailingSink())
    run_job(site.table("bad"))
    assert site.rows("msg_key", "msg_value") == [(None, record)]
    assert site.rows("msg_value", name="bad") == [(b"{",)]


def test_topic_relay_lists_extra_field_names(spark, week_dir):
    sql = f"""SELECT {", ".join(RIDE_SCHEMA.names)}, msg_value
        FROM decoded JOIN ride_messages USING (msg_partition, msg_offset) WHERE status = 'ok'"""
    expected = []
    for *fields, payload in sql_tuples(week_dir, SHARED_CTES + sql):
        if None not in sequential.ride_endpoints(ride := Ride(*fields)):
            field_names = {
                name for name, value in json.loads(payload).items() if value is not None
            }
            key = "" if ride.ride_id is None else str(ride.ride_id)
            expected.append(
                (
                    key,
                    ride.seq,
                    sorted(field_names - set(RIDE_SCHEMA.names)),
                    payload.decode(),
                )
            )
    actual_df = ride_topic_relay(spark, week_dir).select(
        "msg_key", "seq", "extra_names", "msg_value"
    )
    assert sorted(collect_tuples(actual_df.fillna(""))) == sorted(expected)
    assert any(extra_names for _, _, extra_names, _ in expected)
