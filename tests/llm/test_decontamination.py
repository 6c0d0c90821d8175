"""Tests for benchmark decontamination against a brute-force lookup of every sliding window."""

import numpy as np
import pytest

from curbflow.llm.decontamination import find_benchmark_passages
from curbflow.llm.queries import benchmark_contamination, read_corpus_table
from curbflow.llm.wu_manber import Patterns
from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.llm.samples import (
    check_and_collect,
    documents,
    to_multiset,
    edge_case_documents,
    random_text,
    with_colliding_columns,
)


def check_decontamination(spark, docs, items, window=13, **options):
    benchmark_df = with_colliding_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )
    result_df = find_benchmark_passages(
        documents(spark, docs, "hits"), benchmark_df, window, **options
    )
    actual = check_and_collect(
        result_df, "doc_id", "n_words", "hits", "item_ids", "contaminated"
    )
    assert actual == to_multiset(brute_force.find_benchmark_hits(docs, items, window))
    return {
        doc_id: (item_ids, contaminated)
        for doc_id, _, _, item_ids, contaminated in actual
    }


@pytest.mark.parametrize("length", [1, 2, 3, 9])
def test_search_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    words = rng.integers(3, size=60)
    text = rng.integers(4, size=20_000)
    patterns, pattern_ids = Patterns.of(words, np.arange(50), length)
    id_by_window = dict(zip(brute_force.sliding_windows(words, length), pattern_ids))
    indexed_windows = enumerate(brute_force.sliding_windows(text, length))
    expected = [
        (pos, id_by_window[window])
        for pos, window in indexed_windows
        if window in id_by_window
    ]
    assert sorted(zip(*patterns.search(text))) == expected


def test_shift_table_skips_nearly_all_positions():
    rng = np.random.default_rng(0)
    patterns, _ = Patterns.of(rng.integers(500, size=5000), np.arange(4000), 13)
    assert len(patterns.stops(rng.integers(500, size=100_000))) < 1000


def test_contamination_thresholds_and_edge_cases(spark):
    item_text = random_text(50, 13)
    items = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (3, "Short, one!"),
        (4, "..."),
        (5, None),
    ]
    items += [(None, random_text(7, 20)), (3, random_text(2, 15))]
    docs = [
        (
            1,
            f"{random_text(51, 247)} {item_text.replace('a', 'A').replace(' ', '_-')}",
            "a",
        ),
        (2, f"{random_text(51, 248)} {item_text}", "a"),
        (3, random_text(50, 12), "a"),
        (4, f"{item_text.split()[-1]} short", "a"),
        (5, "one SHORT one", "a"),
    ]
    actual = check_decontamination(spark, docs + edge_case_documents(), items)
    assert [actual[doc_id] for doc_id in (1, 2, 3, 4, 5, 905)] == [
        (("10", "9"), True),
        (("10", "9"), False),
        ((), False),
        ((), False),
        (("3",), True),
        (("",), True),
    ]


def test_empty_tables(spark):
    check_decontamination(spark, [], [(1, "item")])
    check_decontamination(spark, edge_case_documents(), [])


def test_large_benchmark_is_processed_in_multiple_passes(spark):
    items = [(i % 25, random_text(i, 3 + i % 9, vocabulary=4)) for i in range(40)]
    docs = [
        (doc_id, random_text(100 + doc_id, 300, vocabulary=5), "a")
        for doc_id in range(40)
    ]
    check_decontamination(spark, docs, items, window=6, pass_bytes=250)


def test_report(spark, corpus_dir, corpus):
    items = read_corpus_table(spark, corpus_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            num_words,
            sum(end - start for start, end in hits),
            len(item_ids),
            digest(",".join(item_ids)),
            contaminated,
        )
        for doc_id, num_words, hits, item_ids, contaminated in brute_force.find_benchmark_hits(
            corpus, items, 13
        )
    ]
    assert to_multiset(
        benchmark_contamination(spark, corpus_dir).collect()
    ) == to_multiset(expected)
