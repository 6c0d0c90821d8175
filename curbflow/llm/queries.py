"""Predefined reports that run each operator on a data directory, often returning text digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbflow.llm.chat_template import Template
from curbflow.llm.chat_trees import format_trees, read_conversations
from curbflow.llm.decontamination import find_benchmark_passages
from curbflow.llm.html_extraction import (
    extract_main_text,
    load_starter_labels,
    train_block_tree,
)
from curbflow.llm.line_dedup import remove_similar_lines
from curbflow.llm.mixing import Source, mix_sources
from curbflow.llm.near_dedup import near_copy_classes
from curbflow.llm.quality import apply_quality_rules
from curbflow.llm.sharding import assign_shards
from curbflow.llm.substring_dedup import remove_repeated_passages
from curbflow.llm.suffix_dedup import remove_earlier_strings

SHARDS = 16

_REMOVED_COUNT_SQL = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `conversations` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def cycling_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [i % 3 + 1 for i in range(len(sources))]


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document as 50-byte matches with an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_earlier_strings(docs, length=50).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        _REMOVED_COUNT_SQL,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words used per document in a corpus-sized mix of at most three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, cycling_weights, max_epochs=3).usage()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document as part of a duplicated 35-word passage."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, window=35).selectExpr(
        "doc_id", "n_words", _REMOVED_COUNT_SQL, "sha2(kept_text, 256) AS kept_sha256"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a decision tree trained on the starter labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(
        pages, train_block_tree(load_starter_labels(spark))
    ).selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that match an earlier line at a similarity threshold of 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_similar_lines(docs, threshold=0.8).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        "kept_text AS text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap, flagging contamination at 5% of words."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(
        docs, benchmark, window=13, hit_percent=5
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report five quality metrics, a too-short-or-repetitive flag and `kept` for each document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, report=metrics).selectExpr(
        "doc_id",
        *metrics,
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        "kept",
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, checksum and assignment among 16 shards balanced by row count.

    With bounded loads, the key alone does not determine the shard, so `grown_shard` is always null.
    """
    manifest = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(manifest, SHARDS).selectExpr(
        *manifest.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (5-word shingles, 0.8 similarity) and flag each representative."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_copy_classes(docs).select("doc_id", "class_id", "kept")


def chat_digests(turns: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Hash each conversation's turns and loss text after a round trip through prefix trees."""
    tokenizer = Template().tokenizer(ranks_path)
    lines_sql = r"transform(turns, it -> concat(it.role, '\n', it.text, '\n'))"
    trees = format_trees(turns, tokenizer, learn_end=False)
    return read_conversations(trees, tokenizer).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({lines_sql}, ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )
