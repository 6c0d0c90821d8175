"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the data directory. All stages
but the last preserve the input columns, including extra columns of any name. Every stage accepts
an empty table and operates on the full document text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.decontamination import find_benchmark_passages
from curbflow.llm.mixing import mix_sources
from curbflow.llm.near_dedup import near_copy_classes
from curbflow.llm.quality import apply_quality_rules
from curbflow.llm.queries import SHARDS, cycling_weights, read_corpus_table
from curbflow.llm.sharding import assign_shards
from curbflow.sources.scratch import stored, workspace

_READ_BY_OPERATORS = ("doc_id", "text", "source")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass all quality rules, dropping null and empty texts. Reads no other data."""
    return _apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near or exact duplicates: the lowest `doc_id`, nulls last."""
    return _apply_preserving_columns(
        docs, lambda df: near_copy_classes(df).filter("kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with 5% or more of their words in benchmark passages. Keep texts with no words."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs,
        lambda df: find_benchmark_passages(df, benchmark).filter("NOT contaminated"),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample sources so their word counts follow the weights 1, 2, 3, 1, ...

    Null counts as a source. A row appears up to three times and keeps its id. A partially sampled
    row has its `text` truncated and its `n_chars` updated. Texts with no words are dropped, and
    duplicate rows are sampled separately.
    """
    mixed = _apply_preserving_columns(
        docs, lambda df: mix_sources(df, cycling_weights).documents()
    )
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (`shard`, `slot`) to every row, even with a null id, replacing those columns.

    Copies of a document get distinct keys so that they are not read consecutively.
    """
    copy_number = "row_number() OVER (PARTITION BY doc_id, xxhash64(text) ORDER BY 0)"
    key = f"struct(doc_id, {copy_number}) AS key"
    return _apply_preserving_columns(
        docs,
        lambda df: assign_shards(df.selectExpr("*", key), SHARDS, "key"),
        "shard",
        "slot",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, each reading the previous stage's Parquet output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus") as store:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *added_cols: str
) -> DataFrame:
    """Apply an operator, aliasing pass-through columns to avoid name collisions with its output."""
    docs = docs.drop(*added_cols)
    aliases = [
        col if col in _READ_BY_OPERATORS else f"other_{i}"
        for i, col in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*aliases))
        .select(*aliases, *added_cols)
        .toDF(*docs.columns, *added_cols)
    )
