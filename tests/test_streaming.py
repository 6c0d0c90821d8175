"""Tests for streaming jobs across micro-batches: late data, state eviction and failure recovery."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbflow.operators.alerts import alerts
from curbflow.operators.layouts import ALERTS
from curbflow.operators.trips import trips
from curbflow.schemas import ACCIDENT_SCHEMA, RIDE_SCHEMA
from curbflow.session import overridden
from curbflow.sources.feeds import Feed
from curbflow.sources.folders import Folder
from curbflow.sources.messages import decode_messages
from curbflow.sources.topics import FolderTopic
from curbflow.streaming.alerts import alert_job, occupancy_job
from curbflow.streaming.ingest import archive_job, cleansing_job
from curbflow.streaming.places import cell_counts_job, popular_places_job
from curbflow.streaming.replay import Replay
from curbflow.streaming.trips import arrival_speed_job, speed_job, timeout_job, trip_job
from tests.comparing import assert_same_rows
from tests.events import (
    make_arrow_table,
    as_line,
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

ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def test_speed_job_buffers_out_of_order_events_and_retains_only_pending_starts(site):
    def make_job():
        return speed_job(
            site.stream("messages"), site.table(), site.checkpoint, site.table("bad")
        )

    # The truncated message is synthetic test data.
    site.send(start(1, 0), start(2, 1), b'{"ride_id":', end(3, 6, 2.0))
    make_job().catch_up()
    assert site.rows("ride_id") == []

    site.send(start(3, 2), end(1, 10, 2.5), start(4, 30))
    make_job().catch_up()
    assert site.rows("ride_id", "avg_speed") == [(1, 15.0), (3, 30.0)]
    assert site.rows("ride_id", name="checkpoint/carried/starts") == [(2,)]

    late_event = end(2, 5, 3.0)
    site.send(late_event, end(2, 31, 5.0))
    make_job().drain()
    assert site.rows("ride_id", "avg_speed") == [(1, 15.0), (2, 45.0), (3, 30.0)]
    assert site.rows("seq", name="checkpoint/late") == [(late_event.seq,)]
    assert site.rows("msg_offset", "msg_value", name="bad") == [(2, b'{"ride_id":')]


def test_arrival_order_pairing_emits_immediately(site):
    for events in [
        (start(1, 10), end(2, 5), start(3, 5)),
        (start(2, 0), end(1, 0, 2.5), end(3, 5)),
    ]:
        site.send(*events)
        arrival_speed_job(
            site.stream("messages"), site.table(), site.checkpoint
        ).catch_up()
    assert site.rows("ride_id", "avg_speed") == [(1, -15.0), (3, float("inf"))]


@pytest.mark.parametrize("after_writing", [False, True])
def test_output_is_exactly_once_after_mid_batch_failure(site, after_writing):
    def make_job(sink):
        return trip_job(site.stream("rides"), sink, site.checkpoint)

    site.deliver("rides", start(1, 0), start(2, 20))
    make_job(site.table()).catch_up()
    site.deliver("rides", end(1, 25), end(2, 50))
    with pytest.raises(StreamingQueryException, match="power cut"):
        make_job(FailingSink(site.table() if after_writing else None)).catch_up()
    make_job(site.table()).drain()
    assert site.rows("ride_id", "end_time") == [(1, at_minute(25)), (2, at_minute(50))]


def test_inactive_ride_expires_when_time_advances(site):
    job = timeout_job(
        site.stream("rides"), site.table(), site.checkpoint, timedelta(minutes=30)
    )
    site.deliver("rides", start(1, 0), start(2, 1))
    job.advance_to(at_minute(30))
    job.catch_up()
    assert site.rows("ride_id", "outcome", "closed_time") == [
        (1, "expired", at_minute(30))
    ]
    assert site.rows("ride_id", name="checkpoint/carried/starts") == [(2,)]


def test_max_age_evicts_pending_starts_and_matches_batch(spark, site):
    max_age = timedelta(minutes=30)
    job = trip_job(site.stream("rides"), site.table(), site.checkpoint, max_age=max_age)
    earlier_events = [start(1, 0), start(2, 20), start(3, 0), end(3, 31)]
    later_events = [end(1, 50), end(2, 50)]
    site.deliver("rides", *earlier_events)
    job.advance_to(at_minute(40))
    job.catch_up()
    assert site.rows("ride_id", name="checkpoint/carried/starts") == [(2,)]
    site.deliver("rides", *later_events)
    job.drain()
    batch_df = trips(frame(spark, earlier_events + later_events), max_age=max_age)
    assert site.rows("ride_id") == collect_tuples(batch_df.select("ride_id")) == [(2,)]


def test_alerts_continue_while_accident_feed_is_idle(site):
    def make_job():
        return alert_job(
            site.stream("rides"),
            site.stream("accidents"),
            site.table(),
            site.checkpoint,
        )

    site.deliver("accidents", onset(1, 0), onset(2, 1), clearance(2, 2))
    make_job().catch_up()
    site.deliver("rides", start(1, 5), start(2, 6), end(2, 7), end(9, 30))
    make_job().catch_up()
    assert site.rows("ride_id", "cause") == [(1, "ride_start"), (2, "ride_start")]
    assert site.rows("ride_id", name="checkpoint/carried/rides") == [(1,)]
    assert site.rows("accident_id", name="checkpoint/carried/accidents") == [(1,)]

    site.deliver("accidents", onset(3, 40))
    make_job().catch_up()
    make_job().drain()
    assert site.rows("alert_time", "ride_id") == [
        (at_minute(5), 1),
        (at_minute(6), 2),
        (at_minute(40), 1),
    ]


def test_rides_are_not_marked_late_when_accident_feed_is_ahead(site):
    job = alert_job(
        site.stream("rides"), site.stream("accidents"), site.table(), site.checkpoint
    )
    site.deliver("rides", start(1, 0))
    job.catch_up()
    site.deliver("accidents", onset(1, 5), clearance(1, 600))
    job.catch_up()
    site.deliver("rides", start(2, 20))
    job.drain()
    assert site.rows("ride_id", "cause") == [(1, "accident_onset"), (2, "ride_start")]


def test_drain_processes_rate_limited_backlog_first(site):
    for ride_id in range(4):
        site.deliver("rides", start(ride_id, 0), end(ride_id, 5))
    trip_job(
        site.stream("rides", max_files_per_trigger=1), site.table(), site.checkpoint
    ).drain()
    assert site.rows("ride_id") == [(0,), (1,), (2,), (3,)]


def test_idle_cells_are_removed_from_occupancy_table(site):
    streams = site.stream("rides"), site.stream("accidents")
    job = occupancy_job(
        *streams, site.output, site.checkpoint, max_age=timedelta(hours=1)
    )
    site.deliver("rides", start(1, 0, goal=(1300, 100)))
    site.deliver("accidents", onset(1, 0))
    job.advance_to(at_minute(1))
    job.catch_up()
    assert site.rows("cell_id", "active_rides", "active_accidents") == [
        (0, 1, 1),
        (1, 1, 0),
    ]
    site.deliver("rides", end(1, 20, goal=(1300, 100)))
    job.advance_to(at_minute(59))
    job.catch_up()
    assert site.rows("cell_id", "active_rides", "active_accidents") == [(0, 0, 1)]
    job.drain()
    assert site.rows("cell_id") == []


def test_each_window_is_emitted_once_when_finalized(spark, site):
    def make_job():
        return popular_places_job(
            site.stream("rides"), site.table(), site.checkpoint, threshold=1
        )

    site.deliver("rides", start(1, 1), start(2, 5), end(9, 21))
    with overridden(spark, ROCKSDB_CONF):
        make_job().catch_up()
    assert site.rows("window_start", "ride_count") == [(at_minute(-5), 2)]
    site.deliver("rides", start(3, 14))
    make_job().catch_up()
    make_job().drain()
    assert site.rows("window_start", "ride_count") == [
        (at_minute(-5), 2),
        (at_minute(0), 3),
        (at_minute(5), 2),
    ]


@pytest.mark.parametrize("lateness, count", [(None, 2), (timedelta(hours=1), 1)])
def test_running_counts_emit_immediately_and_respect_allowed_lateness(
    site, lateness, count
):
    job = cell_counts_job(
        site.stream("rides"), site.output, site.checkpoint, lateness=lateness
    )
    site.deliver("rides", start(1, 0), start(2, 600))
    job.catch_up()
    assert site.rows("ride_count") == [(1,)] * 6
    site.deliver("rides", start(3, 1))
    job.catch_up()
    assert site.rows("window_start", "ride_count")[:3] == [
        (at_minute(minute), count) for minute in (-10, -5, 0)
    ]
    assert site.rows("event_time", name="checkpoint/late") == [(at_minute(1),)] * (
        2 - count
    )


def test_cleansing_publishes_exactly_once_on_batch_retry(spark, site):
    def make_job(quarantine):
        feed = Feed(spark, str(site.folder / "rides"), RIDE_SCHEMA, "text")
        return cleansing_job(
            feed, FolderTopic(spark, site.output), site.checkpoint, quarantine
        )

    # The truncated line is synthetic test data.
    lines = [as_line(start(1, 0)), "2,2024-04", as_line(start(3, 0, goal=(-1, 0)))]
    (site.folder / "rides" / "first.txt").write_text("\n".join(lines))
    with pytest.raises(StreamingQueryException, match="power cut"):
        make_job(FailingSink()).catch_up()
    (site.folder / "rides" / "second.txt").write_text(as_line(start(4, 0)))
    make_job(site.table("bad")).catch_up()

    published_df = decode_messages(site.table().read())
    assert sorted(collect_tuples(published_df.select("msg_key", "ride_id"))) == [
        (b"1", 1),
        (b"4", 4),
    ]
    assert site.rows("line_no", "line_text", name="bad") == [(2, "2,2024-04")]


def test_archive_is_idempotent_when_topic_is_reprocessed(site):
    first_event = end(None, 0, 1.0)
    site.send(first_event, start(2, 0), first_event._replace(travel_distance=2.0))
    for attempt in ("one", "two"):
        archive_job(
            site.stream("messages"), site.table(), f"{site.checkpoint}/{attempt}"
        ).catch_up()
    assert [distance for _, distance in site.rows("seq", "travel_distance")] == [
        1.0,
        None,
    ]


def test_incremental_replay_matches_batch_and_removes_checkpoint(spark, site):
    rides_df, accidents_df = map(
        partial(frame, spark),
        generate_edge_case_events(seed=4),
        (RIDE_SCHEMA, ACCIDENT_SCHEMA),
    )
    replay = Replay(rides_df, deliveries=5)
    sink = site.table()
    streams = replay.feed(rides_df).stream(), replay.feed(accidents_df).stream()
    replay.run(alert_job(*streams, sink, replay.checkpoint()))
    assert sink.version == 5
    assert_same_rows(sink.read(), ALERTS.rows(alerts(rides_df, accidents_df)))
    assert not Folder(spark, replay.checkpoint()).exists()


def test_running_job_processes_new_files(site):
    (query,) = trip_job(site.stream("rides"), site.table(), site.checkpoint).start()
    try:
        staging_path = site.folder / "staged"
        pq.write_table(
            make_arrow_table([start(1, 0), end(1, 5), start(2, 20)], RIDE_SCHEMA),
            staging_path,
        )
        staging_path.rename(site.folder / "rides" / "delivered")
        query.processAllAvailable()
    finally:
        query.stop()
    assert site.rows("ride_id") == [(1,)]
