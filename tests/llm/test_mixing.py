"""Tests for source mixing: targets and consistency across the usage report, documents and blocks."""

from collections import Counter, defaultdict
from statistics import pvariance

import pytest

from curbflow.llm.mixing import allocate_capped_shares, mix_sources, permutation_sql
from curbflow.llm.queries import cycling_weights, source_mix
from tests.llm.brute_force import words
from tests.llm.samples import (
    check_and_collect,
    documents,
    to_multiset,
    edge_case_documents,
    random_text,
)


def check_usage_by_source(usage):
    """Assert that the repetition cap holds, then return (size, target, sampled words) per source."""
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    sampled_words = Counter()
    for row in usage:
        sampled_words[row.source] += row.taken
    return {
        row.source: (row.source_size, row.target, sampled_words[row.source])
        for row in usage
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert allocate_capped_shares(120, [1, 2, 3], [999, 999, 999]) == [20, 40, 60]
    assert allocate_capped_shares(120, [1, 2, 3, 0], [999, 50, 30, 999]) == [
        40,
        50,
        30,
        0,
    ]
    assert allocate_capped_shares(120, [1, 1], [10, 0]) == [10, 0]


def test_each_key_produces_a_different_permutation(spark):
    cases = [
        (size, key, index)
        for size in (1, 2, 7, 100)
        for key in (1, 2)
        for index in range(size)
    ]
    indexes_df = spark.createDataFrame(cases, "size bigint, key int, index bigint")
    permuted_rows = indexes_df.selectExpr(
        "*", permutation_sql("index", "size", "key")
    ).collect()
    permutations = defaultdict(list)
    for size, key, _, permuted_index in sorted(permuted_rows):
        permutations[size, key].append(permuted_index)
    assert all(
        sorted(permutation) == list(range(size))
        for (size, _), permutation in permutations.items()
    )
    assert sorted(permutations[100, 1]) != permutations[100, 1] != permutations[100, 2]


def test_usage_documents_and_blocks_are_consistent_for_edge_cases(spark):
    docs = [*edge_case_documents(), (1, "", "wordless")]
    docs_df = documents(spark, docs, "epoch")
    mix = mix_sources(docs_df, cycling_weights, block_words=16, shard_blocks=64)
    usage = mix.usage().collect()
    assert to_multiset(row[:2] for row in usage) == to_multiset(
        (doc[0], len(words(doc[1]))) for doc in docs
    )
    source_size = sum(len(words(text)) for _, text, source in docs if source == "c")
    assert check_usage_by_source(usage) == {
        "a": (140, 420, 420),
        "b": (192, 576, 576),
        "c": (
            source_size,
            source_size - 2 * (140 + 192 + 90),
            source_size - 2 * (140 + 192 + 90),
        ),
        "wordless": (0, 0, 0),
        None: (90, 270, 270),
    }

    doc_counts = check_and_collect(mix.documents(), "doc_id", "source", "text")
    assert doc_counts[905, "a", random_text(7, 70)] == 6
    blocks = mix.blocks().collect()
    token_counts = Counter(
        (block.source, word) for block in blocks for word in block.tokens
    )
    assert token_counts == Counter(
        (row[1], word) for row in doc_counts.elements() for word in words(row[2])
    )
    assert token_counts.total() == sum(row.taken for row in usage)
    assert sorted(64 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    partial_block_counts = Counter(
        (block.source, block.epoch) for block in blocks if len(block.tokens) != 16
    )
    assert set(partial_block_counts.values()) == {1}


def test_shards_have_multinomial_variance_and_are_deterministic(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, random_text(doc_id, 40), "aab-"[doc_id % 4])
            for doc_id in range(800)
        ],
    )
    options = {"total_words": 16_000, "block_words": 4, "shard_blocks": 40}
    mixes = (
        mix_sources(df, {"a": 3, "b": 1}, **options)
        for df in (docs_df, docs_df.repartition(7))
    )
    first_run, second_run = (sorted(mix.blocks().collect()) for mix in mixes)
    assert first_run == second_run
    assert Counter(block.source for block in first_run) == {"a": 3000, "b": 1000}
    assert len({tuple(block.tokens) for block in first_run}) == 4000
    counts_by_shard = Counter(block.shard for block in first_run if block.source == "a")
    assert pvariance(counts_by_shard.values()) == pytest.approx(
        40 * 0.75 * 0.25, rel=0.4
    )


def test_empty_input(spark):
    mix = mix_sources(documents(spark, []), cycling_weights)
    assert (
        mix.usage().isEmpty() and mix.documents().isEmpty() and mix.blocks().isEmpty()
    )


def test_report(spark, corpus_dir, corpus):
    usage = source_mix(spark, corpus_dir).collect()
    assert sorted(row[:2] for row in usage) == [
        (doc[0], len(words(doc[1]))) for doc in sorted(corpus)
    ]
    usage_by_source = check_usage_by_source(usage)
    total_words = sum(row.size for row in usage)
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(usage_by_source))}
    for source, (_, target, sampled_words) in usage_by_source.items():
        assert target == pytest.approx(
            total_words * weights[source] / sum(weights.values())
        )
        assert sampled_words == round(target)
