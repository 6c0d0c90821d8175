"""Test the batch jobs that write and repair tables."""

import pytest

from curbflow.operators.backfills import (
    backfill_alerts,
    backfill_cleansing,
    backfill_trips,
)
from curbflow.operators.merges import merge_into_history, initialize_history
from curbflow.schemas import ACCIDENT_SCHEMA, SchemaError
from curbflow.sources.tables import Table
from tests.comparing import assert_same_rows
from tests.events import (
    end,
    frame,
    onset,
    start,
    generate_edge_case_events,
    collect_tuples,
)


def test_rerun_overwrites_date_partitioned_table(spark, tmp_path):
    for ride_id, minute in [(1, 10), (2, 1450)]:
        backfill_trips(
            frame(spark, [start(ride_id, 0), end(ride_id, minute)]),
            Table(spark, str(tmp_path)),
        )
    assert collect_tuples(Table(spark, str(tmp_path)).read().select("ride_id")) == [
        (2,)
    ]
    assert (max(tmp_path.iterdir()) / "end_date=2024-04-05").is_dir()


def test_extra_columns_pass_through(spark):
    rides = frame(spark, [start(1, 0), start(2, 2), start(3, 0, goal=(-1, 0))])
    rides = rides.selectExpr("*", "map('ride', ride_id) AS `fare zones`")
    cleansed, rejects, alerts = (
        Table.scratch(spark, name) for name in ("kept", "rejects", "alerts")
    )
    backfill_cleansing(rides, cleansed, rejects)
    backfill_alerts(rides, frame(spark, [onset(1, 1)], ACCIDENT_SCHEMA), alerts)
    for table, ride_ids in [(cleansed, [1, 2]), (rejects, [3]), (alerts, [1, 2])]:
        assert (
            sorted(row["fare zones"]["ride"] for row in table.read().collect())
            == ride_ids
        )


def test_cleansing_is_idempotent(spark):
    cleansed, recleansed, rejects = (
        Table.scratch(spark, name) for name in ("kept", "again", "rejects")
    )
    backfill_cleansing(frame(spark, generate_edge_case_events()[0]), cleansed, rejects)
    backfill_cleansing(cleansed.read(), recleansed, rejects)
    assert rejects.read().isEmpty()
    assert_same_rows(recleansed.read(), cleansed.read())


def test_schema_error_lists_mistyped_and_missing_columns(spark):
    rides = frame(spark, []).selectExpr(
        "* EXCEPT (seq, ride_id)", "string(ride_id) AS ride_id"
    )
    with pytest.raises(
        SchemaError, match="ride_id is string, not bigint; seq is missing"
    ):
        backfill_trips(rides, Table.scratch(spark, "trips"))


def test_merge_into_history_is_idempotent(spark):
    unchanged = end(1, 0, float("nan"))
    corrected = end(2, 0)
    new = end(3, 0)
    history = Table.scratch(spark, "history", ["seq"])
    initialize_history(history, frame(spark, [unchanged, unchanged, corrected]))
    updates_df = frame(
        spark, [unchanged, corrected._replace(travel_distance=None), new]
    )
    for _ in range(2):
        merge_into_history(
            history, updates_df.selectExpr("*", "1 AS file_id", "seq AS line_no")
        )
        outcomes = sorted(collect_tuples(history.read().select("ride_id", "outcome")))
        assert outcomes == [(1, "unchanged"), (2, "updated"), (3, "inserted")]
