"""Tests for weighted MinHash deduplication against exact weighted Jaccard similarity."""

from collections import Counter

import numpy as np
import pytest

from curbflow.llm.near_dedup import SimilarityConfig, near_copy_classes
from curbflow.llm.queries import near_copies
from curbflow.llm.weighted_minhash import consistent_samples
from tests.llm import brute_force
from tests.llm.samples import (
    check_and_collect,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)


def check_near_dedup(spark, docs, similarity=SimilarityConfig(), **options):
    result_df = near_copy_classes(documents(spark, docs, "kept"), similarity, **options)
    actual = list(
        check_and_collect(result_df, "doc_id", "text", "class_id", "kept").elements()
    )
    cluster_ids = brute_force.cluster_near_duplicates(
        docs, similarity.threshold, similarity.idf_power
    )
    expected = [
        (doc_id, text, cluster_id)
        for (doc_id, text, _), cluster_id in zip(docs, cluster_ids)
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert all(
        doc_id == cluster_id for doc_id, _, cluster_id, is_kept in actual if is_kept
    )
    return Counter(doc_id for doc_id, _, _, is_kept in actual if is_kept), cluster_ids


@pytest.mark.parametrize("size, factor", [(3, 1.5), (700, 1.25), (700, 4)])
def test_signature_match_rate_approximates_weighted_jaccard(size, factor):
    rng = np.random.default_rng(size)
    shingles = rng.integers(2**64, size=size, dtype=np.uint64)
    weights = rng.uniform(0.2, 30, size)
    scaled_weights = weights * rng.choice([1 / factor, factor], size)
    similarity = (
        np.minimum(weights, scaled_weights).sum()
        / np.maximum(weights, scaled_weights).sum()
    )
    signatures = [
        consistent_samples(shingles, vector, 4000)
        for vector in (weights, scaled_weights)
    ]
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.025
    )


def test_edge_cases(spark):
    retained_ids, _ = check_near_dedup(
        spark, [*edge_case_documents(), (1, "Two words", "a"), (2, "two  WORDS", "a")]
    )
    assert retained_ids == Counter(
        [1, 900, None, 903, 904, 904, 905, -906, 907, 908, 909]
    )


@pytest.mark.parametrize("docs", [[], [(1, "alone", None)]], ids=len)
def test_empty_or_single_document_input(spark, docs):
    check_near_dedup(spark, docs)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(idf_power=1, band_rows=1)]
)
def test_no_matches_are_missed_in_skewed_buckets(spark, crowded, similarity):
    texts = [random_text(1, 80)] * 60 + [
        replace_random_words(random_text(2, 400), seed, seed % 8) for seed in range(90)
    ]
    for step in range(25):
        texts.append(replace_random_words(texts[-1], 100 + step, 4))
    texts += [
        f"{random_text(3, 100)} {random_text(10 + i // 2, 30)} {i}" for i in range(20)
    ]
    docs = [(i * 7 % 199, text, "a") for i, text in enumerate(texts)]
    retained_ids, cluster_ids = check_near_dedup(
        spark, docs, similarity, chunk_bytes=30_000
    )
    assert retained_ids == Counter(set(cluster_ids)) and 10 < len(retained_ids) < 100


def test_report(spark, corpus_dir, corpus):
    cluster_ids = brute_force.cluster_near_duplicates(corpus)
    expected = [
        (doc[0], cluster_id, doc[0] == cluster_id)
        for doc, cluster_id in zip(corpus, cluster_ids)
    ]
    assert sorted(near_copies(spark, corpus_dir).collect()) == sorted(expected)
