"""Late events are always retained, and a repaired output table matches a full backfill."""

from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from curbflow.cli import main
from curbflow.operators.backfills import (
    backfill_alerts,
    backfill_popular_places,
    backfill_trips,
)
from curbflow.operators.merges import repair_alerts, repair_popular_places, repair_trips
from curbflow.operators.places import placed_events
from curbflow.schemas import ACCIDENT_SCHEMA, RIDE_SCHEMA, SchemaError
from curbflow.sources.tables import Table
from curbflow.streaming.alerts import alert_job
from curbflow.streaming.places import popular_places_job
from curbflow.streaming.progress import ArrivalStats, EventTimeProgress
from curbflow.streaming.trips import trip_job
from tests.comparing import assert_same_rows
from tests.events import clearance, end, frame, onset, start, generate_edge_case_events

MINUTES_PER_YEAR = 365 * 1440


def command(site, command_line):
    main(command_line.replace("@", f"{site.folder}/").split())


@pytest.mark.parametrize(
    "live, result, options",
    [
        ("trips", "trips", "--max-age 20"),
        ("popular-places", "places", "--threshold 1"),
        ("alerts", "alerts", "--accidents @accidents --max-age 90"),
    ],
)
def test_repaired_streaming_output_matches_backfill(site, live, result, options):
    common_args = f"--rides @rides {options} --output @output --checkpoint @checkpoint"
    for rides, accidents in zip(
        *(
            batched(events, len(events) // 3 + 1)
            for events in generate_edge_case_events(seed=2)
        )
    ):
        site.deliver("rides", *rides)
        site.deliver("accidents", *accidents)
        command(site, f"{live} {common_args} --mode catch-up")
    command(site, f"{live} {common_args} --mode drain")
    command(site, f"backfill-{result} --rides @rides {options} --output @rebuilt")

    version_before_repair = site.table().version
    for _ in range(2):
        command(site, f"repair-{result} {common_args}")
        assert site.table().version == version_before_repair + 1
    assert_same_rows(site.table().read(), site.table("rebuilt").read())


def test_repair_leaves_pending_results_to_streaming_job(site):
    common_args = "--topic @messages --output @output --checkpoint @checkpoint"
    on_time_events = start(1, 0), end(1, 10), end(2, 10), start(1, 38), end(1, 40)
    for events in [on_time_events, (start(1, 5), start(2, 4))]:
        site.send(*events)
        command(site, f"speeds {common_args} --mode catch-up")
    assert site.rows("ride_id", "avg_speed") == [(1, 6.0)]
    command(site, f"repair-speeds {common_args}")
    assert site.rows("ride_id", "avg_speed") == [(1, 12.0), (2, 10.0)]
    command(site, f"speeds {common_args} --mode drain")
    assert site.rows("ride_id", "avg_speed") == [(1, 12.0), (1, 30.0), (2, 10.0)]


def test_repair_updates_backfilled_tables_and_rejects_schema_mismatch(spark):
    rides_df, accidents_df = map(
        partial(frame, spark),
        generate_edge_case_events(),
        (RIDE_SCHEMA, ACCIDENT_SCHEMA),
    )
    late_rides_df = rides_df.filter("seq % 5 = 0")
    late_accidents_df = accidents_df.filter("seq % 25 = 0")
    alert_args = [rides_df, late_rides_df, accidents_df, late_accidents_df]
    place_args = map(placed_events, (rides_df, late_rides_df))
    for backfill, inputs, repair, repair_args in [
        (backfill_trips, [rides_df], repair_trips, [rides_df, late_rides_df]),
        (backfill_popular_places, [rides_df], repair_popular_places, place_args),
        (backfill_alerts, [rides_df, accidents_df], repair_alerts, alert_args),
    ]:
        table = Table.scratch(spark, "table")
        rebuilt_table = Table.scratch(spark, "rebuilt")
        backfill(
            *(
                df.exceptAll(late_df)
                for df, late_df in zip(inputs, (late_rides_df, late_accidents_df))
            ),
            table,
        )
        backfill(*inputs, rebuilt_table)
        assert not repair(table, *repair_args).isEmpty()
        assert_same_rows(table.read(), rebuilt_table.read())
    with pytest.raises(SchemaError, match="start_time is missing"):
        repair_trips(table, rides_df, late_rides_df)


def test_late_clearance_still_clears_its_cell(site):
    job = alert_job(
        site.stream("rides"), site.stream("accidents"), site.table(), site.checkpoint
    )
    site.deliver("accidents", onset(1, 0))
    site.deliver("rides", start(1, 2), end(1, 20))
    job.catch_up()
    site.deliver("accidents", late_clearance := clearance(1, 5))
    site.deliver("rides", start(2, 25), start(3, 50))
    job.drain()
    assert site.rows("ride_id") == [(1,)]
    assert site.rows("seq", name="checkpoint/late") == [(late_clearance.seq,)]


def test_outlier_timestamp_does_not_mark_other_rides_late(site):
    job = trip_job(site.stream("rides"), site.table(), site.checkpoint)
    for events in [
        (start(1, 0), end(1, 5), start(8, MINUTES_PER_YEAR)),
        (end(8, MINUTES_PER_YEAR + 5),),
        (start(2, 10), end(2, 15), start(3, 20), end(3, 30)),
    ]:
        site.deliver("rides", *events)
        job.catch_up()
    assert site.rows("ride_id") == [(1,), (2,)]
    job.drain()
    assert site.rows("ride_id") == [(1,), (2,), (3,), (8,)]
    assert site.rows("seq", name="checkpoint/late") == []


def test_event_time_jumps_only_when_entire_feed_advances():
    progress = EventTimeProgress(0, -1)
    far_future = 10**12
    normal_stats = ArrivalStats(0, 50, 100, 100)
    future_stats = ArrivalStats(far_future, far_future + 50, 30, 30)
    assert progress.after([normal_stats, future_stats], 10) == EventTimeProgress(50, 39)
    assert progress.after([future_stats._replace(size=3, fresh=3)], 10) == progress
    assert progress.after([future_stats._replace(fresh=3)], 10) == EventTimeProgress(
        far_future + 50, far_future + 39
    )


def test_future_dated_event_does_not_close_windows(site):
    job = popular_places_job(
        site.stream("rides"), site.table(), site.checkpoint, threshold=1
    )
    future_event = start(9, 0)._replace(
        event_time=datetime.now(UTC) + timedelta(days=365)
    )
    site.deliver("rides", start(1, 0), future_event)
    job.catch_up()
    site.deliver("rides", start(2, 1))
    job.drain()
    assert site.rows("ride_count") == [(2,)] * 3
    assert site.rows("seq", name="checkpoint/late") == [(future_event.seq,)]


@pytest.mark.parametrize("build", [trip_job, popular_places_job])
def test_drained_checkpoint_rejects_new_input(site, build):
    job = build(site.stream("rides"), site.table(), site.checkpoint)
    site.deliver("rides", start(1, 0), end(1, 5))
    job.drain()
    job.drain()
    site.deliver("rides", start(2, 60))
    with pytest.raises(StreamingQueryException, match="has been drained"):
        job.drain()
