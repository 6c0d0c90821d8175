"""Skew-handling operators match brute-force results while keeping group sizes bounded."""

import math
import random
from collections import Counter
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from curbflow.operators import activity
from curbflow.operators.blocks import Blocks
from curbflow.operators.cleansing import clean_rides
from curbflow.operators.components import with_component
from curbflow.operators.ordering import with_neighbours, with_running_aggregates
from curbflow.operators.percentiles import exact_percentiles
from curbflow.operators.range_join import join_on_time_range
from curbflow.operators.skew import (
    COPY_INDEX_COL,
    SLICE_COL,
    RangeSlices,
    collapse_duplicates,
    detect_hot_keys,
    build_key_filter,
    per_key,
    expand_duplicates,
)
from tests.comparing import assert_same_rows
from tests.events import at_minute, frame, start, collect_tuples


def test_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(600_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -7 WHEN 1 THEN id END AS key"
    )
    assert detect_hot_keys(df, "key").listed == (-7,)


def test_splits_any_number_of_hot_keys(spark, crowded):
    df = spark.range(40_000).selectExpr("IF(id < 36000, id % 1200, id) AS key", "id")
    flagged_df = per_key(
        df,
        "key",
        ["id"],
        lambda subset_df: subset_df.withColumn(
            "cut", F.lit(SLICE_COL in subset_df.columns)
        ),
    )
    summary_df = flagged_df.groupBy("cut").agg(F.countDistinct("key"), F.count("*"))
    assert sorted(collect_tuples(summary_df)) == [
        (False, 4000, 4000),
        (True, 1200, 36_000),
    ]


def test_large_key_filter_replicates_only_hot_keys(spark, crowded, capsys):
    key_filter = build_key_filter(spark.range(0, 900, 3), "id")
    key_filter(spark.range(900), "semi").explain()
    assert "Generate" not in capsys.readouterr().out

    df = spark.range(1100).selectExpr(
        "IF(id < 900, id, IF(id < 1090, id % 2, NULL)) AS id"
    )
    assert (key_filter(df, "semi").count(), key_filter(df, "anti").count()) == (
        300 + 95,
        600 + 95 + 10,
    )


def test_ride_expiry_on_hot_key_takes_logarithmic_passes(spark, crowded):
    events_df = clean_rides(
        frame(spark, [start(0, 10 * step) for step in range(7 * 144)])
    )
    with patch.object(
        activity, "materialize", wraps=activity.materialize
    ) as materialize_spy:
        periods_df = activity.RideActivity(events_df).periods(timedelta(hours=2))
    expected_starts = [(at_minute(minute),) for minute in range(0, 7 * 1440, 130)]
    assert sorted(collect_tuples(periods_df.select("event_time"))) == expected_starts
    assert materialize_spy.call_count <= 2 + math.ceil(math.log2(len(expected_starts)))


def test_range_slices_are_balanced_with_skewed_timestamps(spark):
    df = spark.range(100_000).selectExpr(
        "IF(id % 4 = 0, id * id, 5000) AS time", "id AS seq"
    )
    slices = RangeSlices.of(df, ["time", "seq"])
    sliced_df = slices.assign(df, ["time", "seq"]).selectExpr(
        SLICE_COL, "struct(time, seq) AS at"
    )
    slice_ids = [
        row[0] for row in collect_tuples(sliced_df.orderBy("at").select(SLICE_COL))
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 2 * 100_000 / len(slices)


def test_slicing_preserves_neighbours_and_running_aggregates(spark):
    df = spark.range(500).selectExpr(
        "IF(id % 3 = 0, 0, id % 90) AS key",
        "id % 7 AS time",
        "id",
        "nullif(hash(id) % 5, 0) AS value",
    )
    order_cols = ["time", "id"]

    def add_window_columns(input_df):
        aggregates = {"total": ("sum", "value"), "high": ("max", "value")}
        aggregated_df = with_running_aggregates(
            input_df,
            ["key"],
            order_cols,
            before=aggregates,
            after={"low": ("min", "value")},
        )
        return with_neighbours(aggregated_df, ["key"], order_cols, ["value"]).drop(
            SLICE_COL
        )

    assert_same_rows(
        add_window_columns(RangeSlices.of(df, order_cols).assign(df, order_cols)),
        add_window_columns(df),
    )


def test_expand_duplicates_distributes_rows_across_partitions(spark, crowded):
    expanded_df = expand_duplicates(
        collapse_duplicates(spark.range(1000).selectExpr("1 AS key")), may_be_many=True
    )
    rows = collect_tuples(
        expanded_df.selectExpr(COPY_INDEX_COL, "spark_partition_id()")
    )
    assert sorted(copy_index for copy_index, _ in rows) == list(range(1, 1001))
    assert max(Counter(partition_id for _, partition_id in rows).values()) <= 300


@pytest.mark.parametrize("smaller, broadcast", [("instants", False), ("periods", True)])
def test_range_join_emits_each_match_once_for_any_period_length(
    spark, smaller, broadcast
):
    rng = random.Random(0)

    def random_timestamp():
        boundary = 2 ** rng.choice([0, 31, 32, 33, 37, 42, 50])
        return rng.choice([-boundary, boundary]) + rng.randint(-1, 1)

    instants = [(rng.randrange(2), random_timestamp()) for _ in range(150)]
    periods = [
        (
            rng.randrange(2),
            random_timestamp(),
            rng.choice([random_timestamp(), random_timestamp(), None]),
        )
        for _ in range(400)
    ]
    joined_df = join_on_time_range(
        spark.createDataFrame(instants, "key int, t long"),
        "t",
        spark.createDataFrame(periods, "key int, a long, b long"),
        "a",
        "b",
        "key",
        smaller=smaller,
        broadcast=broadcast,
    )
    assert Counter(collect_tuples(joined_df.select("key", "t", "a", "b"))) == Counter(
        (key, timestamp, start_time, end_time)
        for key, timestamp in instants
        for period_key, start_time, end_time in periods
        if key == period_key
        and start_time <= timestamp
        and (end_time is None or timestamp <= end_time)
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randrange(-20, 40) * 300_000 for _ in range(size))
        for size in (1, 2, 10, 301)
    }
    df = spark.createDataFrame(
        [(k, v) for k, values in groups.items() for v in values], "k int, v long"
    )
    assert sorted(
        collect_tuples(exact_percentiles(df, ["k"], "v", {"p50": 50, "p90": 90}))
    ) == [
        (n, n, values[math.ceil(n / 2) - 1], values[math.ceil(9 * n / 10) - 1])
        for n, values in groups.items()
    ]


def test_finds_connected_components_in_long_chains_and_star_graph(spark, crowded):
    nodes = random.Random(0).sample(range(-500, 1000), 1500)
    chains = [nodes[:700], nodes[700:1000]]
    star = nodes[1000:1499]
    isolated = nodes[1499:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(max(star), node) for node in star]
    components_df = with_component(
        spark.createDataFrame([(node,) for node in nodes], "node long"),
        spark.createDataFrame(edges, "a long, b long"),
    )
    expected = {
        node: min(component)
        for component in (*chains, star, isolated)
        for node in component
    }
    assert sorted(collect_tuples(components_df.select("node", "component"))) == sorted(
        expected.items()
    )


def test_sweep_processes_each_row_once_across_partitions(spark):
    with Blocks(
        spark.range(0, 1000, 1, 40).selectExpr("id", "int(id % 3 * 10) AS cell"),
        ["cell"],
    ) as blocks:
        assert blocks.tiles.tolist() == [0, 10, 20]
        last_cell_sum = blocks.sweep(
            lambda block: block["id"][block["cell"] == 2].sum()
        )
        assert last_cell_sum == sum(range(2, 1000, 3))
