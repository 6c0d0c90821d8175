"""Tests for tables, topics and the shared scratch workspace."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from curbflow.schemas import MESSAGE_SCHEMA, SchemaError
from curbflow.sources.scratch import get_checkpoint_dir, workspace
from curbflow.sources.tables import Table
from curbflow.sources.topics import KafkaTopic, from_kafka_records
from tests.events import collect_tuples


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "k int, v int")


def read_sorted_rows(spark, path):
    return sorted(collect_tuples(Table(spark, str(path)).read()), key=str)


def test_retried_append_is_idempotent_across_writers(spark, tmp_path):
    for tag, value in [("a", 1), ("a", 1), ("b", 2)]:
        Table(spark, str(tmp_path)).append(make_key_value_df(spark, (1, value)), tag)
    assert read_sorted_rows(spark, tmp_path) == [(1, 1), (1, 2)]


def test_failed_write_preserves_table_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = Table(spark, str(tmp_path))
    table.replace(make_key_value_df(spark, (1, 1)))
    with pytest.raises(Exception, match="out of order"):
        table.replace(
            spark.range(4).selectExpr("IF(id = 3, raise_error('out of order'), 1) AS k")
        )
    assert read_sorted_rows(spark, tmp_path) == [(1, 1)]
    table.replace(make_key_value_df(spark), partition_by="v")
    assert read_sorted_rows(spark, tmp_path) == []
    assert (tmp_path / "notes.txt").read_text() == "kept"


@pytest.mark.parametrize("compact_every", [2, 32])
def test_upsert_inserts_updates_and_deletes_keys(spark, tmp_path, compact_every):
    table = Table(spark, str(tmp_path), ["k"])
    table.replace(make_key_value_df(spark, (1, 0), (2, 0), (3, 0), (None, 0)))
    for changes in [
        [(1, 1), (2, None)],
        [(1, 2), (4, 4), (None, 5)],
        [(4, None), (2, 6)],
    ]:
        changes_df = make_key_value_df(spark, *changes).selectExpr(
            "*", "v IS NULL AS _deleted"
        )
        table.upsert(changes_df, compact_every=compact_every)
    assert read_sorted_rows(spark, tmp_path) == [(1, 2), (2, 6), (3, 0), (None, 5)]


def test_compacts_only_when_changes_exceed_snapshot_size(spark, tmp_path):
    def make_df(row_count):
        return spark.range(0, row_count, 1, 1).selectExpr("id AS k", "hash(id) AS v")

    table = Table(spark, str(tmp_path), ["k"])
    table.replace(make_df(10_000))
    for row_count, expected_snapshots in [(10, 1), (10, 1), (20_000, 2)]:
        table.upsert(make_df(row_count), compact_every=1)
        assert len(list(tmp_path.glob("*-snapshot-*"))) == expected_snapshots
    assert table.read().count() == 20_000


def test_writer_removes_only_its_own_superseded_snapshots(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(make_key_value_df(spark, (0, 0)), "earlier")
    table = Table(spark, str(tmp_path))
    for value in (1, 2, 3):
        table.replace(make_key_value_df(spark, (0, value)), f"run{value}")
        table.forget_superseded()
    assert [path.name.split("-")[2] for path in sorted(tmp_path.iterdir())] == [
        "earlier",
        "run2",
        "run3",
    ]
    assert collect_tuples(table.read_before("run3")) == [(0, 2)]


def test_rejects_write_with_mismatched_schema_or_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(make_key_value_df(spark, (1, 1), (1, 1), (2, 2)))
    table.upsert(make_key_value_df(spark, (1, 3), (1, 4), (1, 4)), keys=["k"])
    for invalid_write in (
        lambda: table.append(make_key_value_df(spark, (5, 5)).drop("v")),
        lambda: table.upsert(
            make_key_value_df(spark, (5, 5)).selectExpr("k", "string(v) AS v"),
            keys=["k"],
        ),
        lambda: Table(spark, str(tmp_path), ["v"]).upsert(
            make_key_value_df(spark, (5, 5))
        ),
    ):
        with pytest.raises(SchemaError):
            invalid_write()
    assert read_sorted_rows(spark, tmp_path) == [(1, 3), (1, 4), (1, 4), (2, 2)]
    assert len(list(tmp_path.iterdir())) == 2


def test_current_snapshot_is_readable_as_plain_parquet(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_key_value_df(spark, (1, 1)), partition_by="v")
    previous_paths = table.current_paths
    table.replace(make_key_value_df(spark, (2, 2)), partition_by="v")
    assert collect_tuples(spark.read.parquet(*table.current_paths)) == [(2, 2)]
    assert table.superseded_paths == previous_paths


def test_workspace_removes_its_tables_on_exit(spark):
    with workspace(spark, "trial") as store:
        data_file = Path(store(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert data_file.exists()
    assert not data_file.parents[1].exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"


def test_kafka_options_and_schema(spark):
    topic = KafkaTopic(
        spark, "a:9092,b:9093", "rides", "speeds", max_offsets_per_trigger=10
    )
    assert topic.producer_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9093",
        "topic": "rides",
    }
    assert topic.consumer_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9093",
        "subscribe": "rides",
        "startingOffsets": "earliest",
        "kafka.group.id": "speeds",
        "maxOffsetsPerTrigger": "10",
    }
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    assert (
        from_kafka_records(spark.createDataFrame([], kafka_schema)).schema
        == MESSAGE_SCHEMA
    )


@pytest.mark.parametrize(
    "settings",
    [
        ("a", "rides"),
        ("a:99999", "rides"),
        ("a:1", "two words"),
        ("a:1", ".."),
        ("a:1", "rides", " "),
    ],
)
def test_rejects_invalid_kafka_settings(spark, settings):
    with pytest.raises(ValueError):
        KafkaTopic(spark, *settings)
