"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import pytest

from curbflow.llm.queries import substring_dedup
from curbflow.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.samples import (
    check_and_collect,
    documents,
    to_multiset,
    edge_case_documents,
    random_text,
)


def check_substring_dedup(spark, docs, window=35, **options):
    result_df = remove_repeated_passages(
        documents(spark, docs, "N_Words"), window, **options
    )
    actual = check_and_collect(result_df, "doc_id", "n_words", "removed", "kept_text")
    assert actual == to_multiset(brute_force.dedup_passages(docs, window))
    return {doc_id: removed for doc_id, _, removed, _ in actual}


def test_matches_full_windows_at_any_offset_and_ignores_shorter_passages(spark):
    docs = []
    for offset in range(20):
        for length in (34, 35):
            passage, doc_id = random_text(100 * length + offset, length), len(docs)
            docs.append((doc_id, f"{random_text(doc_id, offset)} {passage} end", "a"))
            docs.append((doc_id + 1, f"one two\n{passage.replace(' ', ' \t')}", "a"))
    removed = check_substring_dedup(spark, docs, chunk_bytes=2000)
    assert [removed[doc_id] for doc_id in range(28, 32)] == [
        (),
        (),
        ((7, 42),),
        ((2, 37),),
    ]


def test_removes_repeats_within_a_document_even_if_they_overlap(spark):
    repeated_text = f"{random_text(1, 40)} x {random_text(1, 40)}"
    docs = [(1, "la " * 35, "a"), (2, "lo " * 36, "a"), (3, repeated_text, "a")]
    assert check_substring_dedup(spark, docs) == {
        1: (),
        2: ((0, 36),),
        3: ((0, 40), (41, 81)),
    }


@pytest.mark.parametrize(
    "docs", [edge_case_documents(), [], [(1, None, None)]], ids=len
)
def test_edge_cases(spark, docs):
    check_substring_dedup(spark, docs)


@pytest.mark.parametrize("window", [1, 8, 35])
def test_many_chunks_and_hot_blocks(spark, crowded, window):
    shared_text = random_text(0, 50)
    docs = [
        (
            doc_id,
            f"{random_text(doc_id, 50, 3)} {shared_text * (doc_id % 2)} {random_text(doc_id + 500, 30, 2)}",
            "a",
        )
        for doc_id in range(1, 150)
    ]
    check_substring_dedup(spark, docs, window, chunk_bytes=3000)


def test_report(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            num_words,
            num_words - len(brute_force.words(kept_text)),
            brute_force.digest(kept_text),
        )
        for doc_id, num_words, _, kept_text in brute_force.dedup_passages(corpus, 35)
    ]
    assert to_multiset(substring_dedup(spark, corpus_dir).collect()) == to_multiset(
        expected
    )
