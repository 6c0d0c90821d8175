"""Tests for suffix-array deduplication against a brute-force dictionary of all substrings."""

import random

import numpy as np
import pytest

from curbflow.llm.queries import suffix_array_dedup
from curbflow.llm.suffix_dedup import remove_earlier_strings
from curbflow.llm.suffix_levels import SuffixFamily
from tests.llm import brute_force
from tests.llm.samples import (
    check_and_collect,
    documents,
    to_multiset,
    edge_case_documents,
    random_text,
)


def check_suffix_dedup(spark, docs, length=50, **options):
    result_df = remove_earlier_strings(
        documents(spark, docs, "removed"), length, **options
    )
    actual = check_and_collect(result_df, "doc_id", "removed", "kept_bytes")
    assert actual == to_multiset(brute_force.dedup_substrings(docs, length))
    return {doc_id: removed for doc_id, removed, _ in actual}


def test_levels_merge_like_a_binary_counter_and_stay_sorted():
    text = np.frombuffer(random.Random(0).randbytes(1200) * 2, np.uint8)
    suffix_index = SuffixFamily(text, depth=8)
    for batch in np.arange(1100).reshape(11, 100):
        assert suffix_index.add(batch).tolist() == batch.tolist()
    assert [level.batches for level in suffix_index.levels] == [8, 2, 1]
    for level in suffix_index.levels:
        suffixes = [text[start:].tobytes() for start in level.suffixes]
        assert suffixes == sorted(suffixes)
    assert suffix_index.add(np.arange(1200, 2300)).tolist() == list(range(1100))


def test_match_boundary_conditions(spark):
    text = random.Random(1).randbytes(100).hex()
    docs = [
        (1, text[:100], "a"),
        (2, text[100:], "a"),
        (3, f"<{text[:49]}>", "a"),
        (4, f"({text[:50]})", "a"),
        (5, text[70:130], "a"),
        (6, f"{'é' * 30}-{'é' * 30}", "a"),
        (7, f"©{'é' * 24}è", "a"),
    ]
    removed = check_suffix_dedup(spark, docs)
    assert removed == {1: (), 2: (), 3: (), 4: ((1, 51),), 5: (), 6: (), 7: ((1, 51),)}


@pytest.mark.parametrize(
    "docs", [edge_case_documents(), [], [(1, None, None)]], ids=len
)
def test_edge_cases(spark, docs):
    check_suffix_dedup(spark, docs)


@pytest.mark.parametrize("length", [1, 12, 50])
def test_many_chunks_batches_and_hot_anchors(spark, crowded, length):
    shared_text = random_text(0, 40, vocabulary=30)
    docs = [
        (
            doc_id,
            f"{random_text(doc_id, 60, vocabulary=3)} {shared_text[doc_id % 7 :] * (doc_id % 3)}",
            "a",
        )
        for doc_id in random.Random(2).sample(range(1, 999), 150)
    ]
    check_suffix_dedup(spark, docs, length, batch_suffixes=64, chunk_bytes=3000)


def test_report(spark, corpus_dir, corpus):
    byte_sizes = {doc_id: len(text.encode()) for doc_id, text, _ in corpus}
    expected = [
        (
            doc_id,
            byte_sizes[doc_id],
            byte_sizes[doc_id] - len(kept_bytes),
            len(removed),
            brute_force.digest(kept_bytes),
        )
        for doc_id, removed, kept_bytes in brute_force.dedup_substrings(corpus, 50)
    ]
    assert to_multiset(suffix_array_dedup(spark, corpus_dir).collect()) == to_multiset(
        expected
    )
