"""Test that large alert job micro-batches avoid recomputation and match backfill results."""

from collections import Counter
from datetime import timedelta

from curbflow.operators.accidents import AccidentLog
from curbflow.operators.alerts import alerts
from curbflow.operators.layouts import ALERTS
from curbflow.schemas import ACCIDENT_SCHEMA
from curbflow.session import BROADCAST_ROWS, HOT_KEY_ROWS, overridden
from curbflow.streaming.alerts import alert_job
from curbflow.streaming.replay import Replay
from tests import sequential
from tests.comparing import assert_same_rows
from tests.events import (
    at_minute,
    clearance,
    end,
    frame,
    onset,
    start,
    collect_tuples,
    with_dirty_rows,
)
from tests.work import recorded_stages

OPEN_RIDES = 211
NEW_RIDES = 300
ACCIDENTS = 17


def profile_second_batch(spark, workspace, most, ended=20, max_age=None):
    """Run two micro-batches, verify the alerts and return the second batch's stage metrics.

    The first batch leaves open rides in state. The second includes dirty rows and has more
    events than `most`, the broadcast row limit.
    """
    first_batch = [start(ride_id, ride_id % 2) for ride_id in range(OPEN_RIDES)]
    second_batch = [start(ride_id, 12) for ride_id in range(-NEW_RIDES, 0)]
    second_batch = with_dirty_rows(
        second_batch + [end(ride_id, 20) for ride_id in range(ended)]
    )
    open_accident = onset(-1, 0)
    accident_events = [onset(i, 10 + i) for i in range(ACCIDENTS)]
    accident_events += [clearance(i, 11 + i) for i in range(ACCIDENTS)]

    streams = workspace.stream("rides"), workspace.stream("accidents")
    job = alert_job(*streams, workspace.table(), workspace.checkpoint, max_age)
    with overridden(spark, {BROADCAST_ROWS: most, HOT_KEY_ROWS: 100}):
        workspace.deliver("rides", *first_batch)
        workspace.deliver("accidents", open_accident)
        job.advance_to(at_minute(2))
        job.catch_up()
        workspace.deliver("rides", *second_batch)
        workspace.deliver("accidents", *accident_events, onset(None, 15))
        job.advance_to(at_minute(30))
        with recorded_stages(spark, workspace.folder) as stages:
            job.catch_up()

    expected = sequential.alerts(
        first_batch + second_batch,
        [open_accident, *accident_events],
        max_age or timedelta.max,
    )
    assert Counter(workspace.rows("cell_id", "seq", "alert_time", "cause")) == Counter(
        expected
    )
    return stages


def test_open_rides_are_joined_and_accidents_are_shuffled_once(spark, site):
    stages = profile_second_batch(spark, site, most=100)
    assert sum(stage.read == OPEN_RIDES for stage in stages) <= 2
    assert (
        sum(stage.shuffled == 2 * ACCIDENTS + 1 for stage in stages if stage.read > 1)
        == 1
    )


def test_batch_can_update_more_open_rides_than_broadcast_limit(spark, site):
    profile_second_batch(spark, site, most=100, ended=150)
    state_rows = site.rows("ride_id", name="checkpoint/carried/rides")
    assert [ride_id for (ride_id,) in state_rows if ride_id >= 0] == list(
        range(150, OPEN_RIDES)
    )


def test_small_expiring_ride_state_is_read_once_and_only_ids_are_shuffled(spark, site):
    stages = profile_second_batch(
        spark, site, most=250, max_age=timedelta(minutes=29.5)
    )
    # One stage gets the row count from the file footers, and one scans the rows.
    assert sum(OPEN_RIDES <= stage.read < NEW_RIDES for stage in stages) == 2
    # One stage repartitions the batch across the cores, and one shuffles events by ride.
    assert sum(stage.shuffled >= NEW_RIDES for stage in stages) <= 2
    state_rows = site.rows("ride_id", name="checkpoint/carried/rides")
    assert [ride_id for (ride_id,) in state_rows if ride_id >= 0] == list(
        range(21, OPEN_RIDES, 2)
    )


def test_expiring_rides_are_tracked_across_large_batches(spark, site):
    ride_events = [start(i % 170, i / 4) for i in range(600)]
    ride_events += [end(i % 170, i / 4 + 2) for i in range(600) if i % 4]
    accident_events = [onset(i % 4, i * 3) for i in range(50)] + [clearance(1, 70)]
    rides = frame(spark, with_dirty_rows(ride_events))
    accidents = frame(spark, accident_events * 2, ACCIDENT_SCHEMA)
    max_age = timedelta(minutes=40)
    replay = Replay(rides, deliveries=4)
    sink = site.table()
    streams = replay.feed(rides).stream(), replay.feed(accidents).stream()
    with overridden(spark, {BROADCAST_ROWS: 250}):
        replay.run(alert_job(*streams, sink, replay.checkpoint(), max_age))
    assert_same_rows(
        sink.read(), ALERTS.rows(alerts(rides, accidents, max_age=max_age))
    )


def test_expiring_accidents_are_shuffled_once(spark, tmp_path):
    accident_events = [onset(1, minute) for minute in (0, 20, 31)] * 2 + [
        clearance(1, 40),
        onset(None, 0),
    ]
    periods = AccidentLog.of(
        frame(spark, accident_events, ACCIDENT_SCHEMA), max_age=timedelta(minutes=30)
    ).periods
    with recorded_stages(spark, tmp_path) as stages:
        actual = collect_tuples(periods.select("event_time", "closed_time"))
    assert sorted(actual) == [
        (at_minute(0), at_minute(30)),
        (at_minute(31), at_minute(40)),
    ]
    assert sum(stage.shuffled > 0 for stage in stages) == 1
