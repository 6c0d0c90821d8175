"""Tests for consistent-hash sharding: load balance, overflow routing and data movement on resharding."""

from bisect import bisect_right
from collections import Counter
from zlib import crc32

import pytest

from curbflow.llm.queries import ring_shards
from curbflow.llm.sharding import HashRing, assign_shards
from tests.llm.samples import (
    check_and_collect,
    documents,
    to_multiset,
    edge_case_documents,
)

SAME_KEY_DOCS = [(7, f"text {i}", "a") for i in range(40)]


def assert_balanced_and_contiguous(assignments, num_shards):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert all(
        abs(counts[shard] - len(assignments) / num_shards) < 1
        for shard in range(num_shards)
    )


def test_full_shard_overflows_to_next_open_shard_clockwise():
    ring = HashRing([10, 20, 30, 40, 50], [0, 1, 2, 1, 0])
    assert ring.next_open({0, 1, 2}) == ring.owners
    assert ring.next_open({1, 2}) == [1, 1, 2, 1, 1]
    assert ring.next_open({0, 2}) == [0, 2, 2, 0, 0]


@pytest.mark.parametrize(
    "docs", [edge_case_documents() + SAME_KEY_DOCS, [(1, "", "")], []], ids=len
)
def test_edge_cases_and_hot_key(spark, docs):
    result_df = assign_shards(documents(spark, docs, "shard"), 4)
    rows = list(
        check_and_collect(
            result_df, "shard", "slot", "doc_id", "text", "source"
        ).elements()
    )
    assert to_multiset(row[2:] for row in rows) == to_multiset(docs)
    assert_balanced_and_contiguous([row[:2] for row in rows], 4)


def test_only_overflow_is_reassigned_and_adding_a_shard_moves_few_rows(spark):
    keys_df = spark.range(20_000).selectExpr("id AS doc_id", "xxhash64(id) AS point")
    before, after = (
        sorted(assign_shards(keys_df, num_shards).collect()) for num_shards in (8, 9)
    )
    ring = HashRing.of(8, 512)
    owners = [
        ring.owners[bisect_right(ring.points, row.point) % len(ring.points)]
        for row in before
    ]
    overflow = sum(max(count - 2500, 0) for count in Counter(owners).values())
    assert sum(row.shard != owner for row, owner in zip(before, owners)) == overflow > 0
    assert (
        sum(old.shard != new.shard for old, new in zip(before, after))
        < 1.3 * 20_000 / 9
    )
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in after], 9)


def test_report(spark, corpus_dir, corpus):
    report = sorted(ring_shards(spark, corpus_dir).collect())
    encoded_docs = sorted((doc_id, text.encode()) for doc_id, text, _ in corpus)
    assert [row[:4] for row in report] == [
        (doc_id, len(payload) + 1, crc32(payload), "rows")
        for doc_id, payload in encoded_docs
    ]
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in report], 16)
