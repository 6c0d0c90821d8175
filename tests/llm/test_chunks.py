"""Tests for chunk partitioning under skew, where one row's duplicates exceed the chunk size."""

from collections import Counter

import pytest

from curbflow.llm.chunks import Chunks
from curbflow.llm.near_dedup import near_copy_classes
from curbflow.llm.substring_dedup import remove_repeated_passages
from curbflow.llm.suffix_dedup import remove_earlier_strings
from tests.llm.samples import (
    check_and_collect,
    documents,
    edge_case_documents,
    random_text,
)

DUPLICATE_DOCS = [(None, random_text(7, 70), "a")] * 300
SMALL_CHUNK = 30_000


def test_duplicate_rows_are_distributed_evenly(spark):
    chunks = Chunks.of(documents(spark, DUPLICATE_DOCS), SMALL_CHUNK)
    sizes = Counter(row.chunk for row in chunks.rows.collect())
    assert sizes.total() == chunks.documents == len(DUPLICATE_DOCS)
    assert (
        len(sizes) == chunks.count > 1
        and max(sizes.values()) < 2 * len(DUPLICATE_DOCS) / chunks.count
    )


@pytest.mark.parametrize(
    "operator, outputs",
    [
        (remove_earlier_strings, ["removed"]),
        (remove_repeated_passages, ["removed", "kept_text"]),
        (near_copy_classes, ["class_id", "kept"]),
    ],
)
def test_results_are_independent_of_chunk_size(spark, operator, outputs):
    docs_df = documents(spark, edge_case_documents() + DUPLICATE_DOCS)
    small_chunks_df = operator(docs_df, chunk_bytes=SMALL_CHUNK)
    baseline_df = operator(docs_df)
    assert check_and_collect(small_chunks_df, "doc_id", *outputs) == check_and_collect(
        baseline_df, "doc_id", *outputs
    )
