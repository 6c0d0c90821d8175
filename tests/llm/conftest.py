"""Fixtures for the corpus operators."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(week_dir: str) -> str:
    """A data directory with 1,000 documents, plus pages, benchmark items and conversations."""
    return week_dir


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> list[tuple]:
    """The documents in `corpus_dir` as (doc_id, text, source) tuples."""
    table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*table.to_pydict().values()))
