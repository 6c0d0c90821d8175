"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Compute each shingle's document frequency across the corpus.
2. Compute a signature per document by consistent weighted sampling, and band it into LSH buckets.
   Documents with too much weight in unique shingles cannot match anything and are skipped.
3. Verify each bucket member against the bucket's pivot, so a cluster of near duplicates costs one
   comparison per member rather than one per pair.
4. Resolve buckets that still span several clusters exactly, using prefix filtering: compare
   documents from different clusters that share a shingle early enough (rarest first) to be similar.
5. Take the connected components of the verified pairs as the final clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.chunks import CHUNK_BYTES, Chunk, Chunks, FingerprintCounter
from curbflow.llm.rows import (
    MAX_DOC_ID,
    join_totals,
    restore_input_columns,
    prefix_input_columns,
)
from curbflow.llm.text_arrays import to_list_array
from curbflow.llm.weighted_minhash import band_keys, intersection_weight, shingle_counts
from curbflow.operators.components import with_component
from curbflow.sources.scratch import (
    Materializer,
    with_file_coalescing,
    stored,
    workspace,
)

_BYTES_PER_SHINGLE = 6
# Floating-point tolerance, so that a similarity equal to the threshold is not rejected.
_EPSILON = 1e-9

# `shingles` holds the shingles shared with another document, rarest first. `total` is the weight of
# all shingles, shared or not. `rests` holds the suffix sums of `weights` large enough for a match.
_SKETCH_SCHEMA = (
    "doc_id bigint, text string, total double, shingles array<bigint>, weights array<double>,"
    " rests array<double>, buckets array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default bands miss 1 in 20,000 pairs at the threshold.

    A large cluster of duplicates makes its own shingles frequent, so with an `idf_power` of 1 a few
    edits would outweigh everything its members share.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 25
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1] and all sizes must be positive"
            )


def near_copy_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents transitively, adding `class_id` and `kept` columns.

    `class_id` is the smallest `doc_id` in the cluster. `kept` is true for exactly one row per
    cluster, which has that id. A shingle's weight is its count in the text times a power of
    1 + ln((1 + documents) / (1 + documents with the shingle)). Texts are near duplicates if their
    weighted Jaccard similarity meets the threshold.

    All rows are returned. A text shorter than a shingle counts as one shingle, so null, empty and
    blank texts form one cluster. A null `doc_id` sorts last. Rows with the same id are compared by
    text only, and at most one copy of a duplicate row is marked `kept`. Texts are never truncated.
    Other columns pass through unless they share a name with an output column.
    """
    threshold = similarity.threshold - _EPSILON
    with workspace(docs.sparkSession, "near-copies") as materialize:
        sketches = materialize(_build_sketches(docs, similarity, chunk_bytes))
        num_sketches = sketches.count()
        materialize = with_file_coalescing(materialize, num_sketches * similarity.bands)
        nodes = materialize(sketches.groupBy("digest").agg(F.min("node").alias("node")))
        distinct_sketches = sketches.join(nodes.select("node"), "node", "semi")
        bucket_members = materialize(
            distinct_sketches.selectExpr(
                "node", "rests[0] / total AS typical", "explode(buckets) AS bucket"
            )
        )
        edges = materialize(
            _verify_pairs(_pivot_pairs(bucket_members), sketches, threshold)
        )
        clusters = materialize(with_component(nodes, edges))
        remaining_pairs = materialize(
            _remaining_pairs(bucket_members, clusters, sketches, threshold, materialize)
        )
        if not remaining_pairs.isEmpty():
            clusters = with_component(
                nodes, edges.union(_verify_pairs(remaining_pairs, sketches, threshold))
            )
        clustered_docs = materialize(
            join_totals(sketches.select("doc_id", "digest"), clusters, "digest")
        )
        representatives = clustered_docs.groupBy("component").agg(
            F.expr("min(struct(doc_id, digest)) AS head")
        )
        labels = join_totals(clustered_docs, representatives, "component").select(
            "doc_id", "digest", "head"
        )
        labels = with_file_coalescing(stored, num_sketches)(labels.distinct())

    keyed_docs = prefix_input_columns(docs).selectExpr(
        "*", f"coalesce(bigint(in_doc_id), {MAX_DOC_ID}) AS doc_id", _digest("in_text")
    )
    is_first = "row_number() OVER (PARTITION BY doc_id, digest ORDER BY doc_id) = 1"
    return restore_input_columns(
        keyed_docs.join(labels, ["doc_id", "digest"], "left"),
        class_id=F.expr(f"nullif(coalesce(head.doc_id, doc_id), {MAX_DOC_ID})"),
        kept=F.expr(f"(head IS NULL OR head = struct(doc_id, digest)) AND {is_first}"),
    )


def _digest(text_col: str) -> str:
    return f"unhex(sha2(coalesce({text_col}, ''), 256)) AS digest"


def _build_sketches(
    docs: DataFrame, similarity: SimilarityConfig, chunk_bytes: int
) -> DataFrame:
    """Compute shingle weights and LSH buckets for documents with enough shared weight to match."""
    chunks = Chunks.of(docs.select("doc_id", "text"), chunk_bytes)
    counter = FingerprintCounter.of(chunks, _BYTES_PER_SHINGLE)
    num_docs = chunks.documents
    doc_freqs = counter.repeats(
        chunks,
        lambda chunk: (shingle_counts(chunk.texts, similarity.shingle_words)[1], None),
    )
    sketches = chunks.apply_with(
        doc_freqs,
        lambda chunk, freq_table: _sketch_chunk(
            chunk, counter, freq_table, num_docs, similarity
        ),
        _SKETCH_SCHEMA,
    )
    keyed_sketches = sketches.selectExpr(
        "*", _digest("text"), "monotonically_increasing_id() AS node"
    )
    return keyed_sketches.drop("text")


def _sketch_chunk(
    chunk: Chunk,
    counter: FingerprintCounter,
    freq_table: pa.Table,
    num_docs: int,
    similarity: SimilarityConfig,
) -> pa.Table:
    doc_indices, shingles, counts = shingle_counts(
        chunk.texts, similarity.shingle_words
    )
    doc_freqs = np.maximum(counter.totals(freq_table, shingles), 1)
    weights = (
        counts * (1 + np.log((1 + num_docs) / (1 + doc_freqs))) ** similarity.idf_power
    )
    total_weights = np.bincount(doc_indices, weights)
    min_overlap = total_weights * (similarity.threshold - _EPSILON)
    is_candidate = np.bincount(doc_indices, weights * (doc_freqs > 1)) >= min_overlap

    positions = np.flatnonzero(is_candidate[doc_indices])
    positions = positions[
        np.lexsort((shingles[positions], doc_freqs[positions], doc_indices[positions]))
    ]
    candidate_docs = np.flatnonzero(is_candidate)
    offsets = np.searchsorted(
        doc_indices[positions], np.append(candidate_docs, len(total_weights))
    )
    buckets, suffix_weights = [], []
    for doc_index, start, end in zip(candidate_docs, offsets, offsets[1:]):
        doc_positions = positions[start:end]
        buckets.append(
            band_keys(
                shingles[doc_positions],
                weights[doc_positions],
                similarity.bands,
                similarity.band_rows,
            )
        )
        suffix_sums = np.cumsum(
            weights[doc_positions[doc_freqs[doc_positions] > 1]][::-1]
        )[::-1]
        suffix_weights.append(
            suffix_sums[
                : max(np.count_nonzero(suffix_sums >= min_overlap[doc_index]), 1)
            ]
        )

    positions = positions[doc_freqs[positions] > 1]
    offsets = np.searchsorted(
        doc_indices[positions], np.append(candidate_docs, len(total_weights))
    )
    return pa.table(
        {
            "doc_id": chunk.ids[candidate_docs],
            "text": chunk.rows["in_text"].take(candidate_docs),
            "total": total_weights[candidate_docs],
            "shingles": to_list_array(shingles[positions].view(np.int64), offsets),
            "weights": to_list_array(weights[positions], offsets),
            "rests": pa.array(suffix_weights, pa.list_(pa.float64())),
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
        }
    )


def _pivot_pairs(bucket_members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's pivot, the one with the highest shared-weight fraction."""
    bucket_size = F.count("*").alias("size")
    pivots = bucket_members.groupBy("bucket").agg(
        F.expr("max_by(node, typical) AS b"), bucket_size
    )
    pairs = join_totals(bucket_members, pivots.filter("size > 1"), "bucket")
    return pairs.filter("node != b").selectExpr("node AS a", "b").distinct()


def _remaining_pairs(
    bucket_members: DataFrame,
    clusters: DataFrame,
    sketches: DataFrame,
    threshold: float,
    materialize: Materializer,
) -> DataFrame:
    """Return the candidate pairs from multi-cluster buckets that could still merge two clusters.

    The overlap of two texts is bounded by each one's suffix weight at their first common shingle.
    For each shingle, only texts outside its largest cluster probe for matches, so a cluster is
    never paired with itself.
    """
    clustered_members = bucket_members.join(
        clusters.select("node", "component"), "node"
    )
    bucket_flags = clustered_members.groupBy("bucket").agg(
        F.expr("min(component) != max(component) AS mixed")
    )
    unresolved_members = join_totals(
        clustered_members, bucket_flags.filter("mixed"), "bucket", "semi"
    )
    postings = materialize(
        sketches.join(
            unresolved_members.select("node", "component").distinct(), "node"
        ).selectExpr(
            "node",
            "component",
            "total",
            "inline(arrays_zip(slice(shingles, 1, size(rests)), rests)) AS (shingle, rest)",
        )
    )
    cluster_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("size"), F.min("total").alias("total")
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        F.expr("max_by(component, struct(size, component)) AS largest"),
        F.min("total").alias("lightest"),
    )
    min_overlap_ratio = threshold / (1 + threshold)
    probes = join_totals(postings, shingle_stats, "shingle").filter(
        f"component != largest AND rest >= {min_overlap_ratio}D * (total + lightest)"
    )
    return (
        probes.hint("rebalance")
        .alias("x")
        .join(postings.alias("y"), "shingle")
        .filter("x.component != y.component")
        .filter(f"least(x.rest, y.rest) >= {min_overlap_ratio}D * (x.total + y.total)")
        .selectExpr("greatest(x.node, y.node) AS a", "least(x.node, y.node) AS b")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs (`a`, `b`) whose weighted Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch["a_vector"], batch["b_vector"]
            arrays = zip(
                *(
                    side.field(name)
                    for side in (x, y)
                    for name in ("shingles", "weights")
                )
            )
            intersection = np.array(
                [
                    intersection_weight(*(array.values.to_numpy() for array in pair))
                    for pair in arrays
                ]
            )
            union = (
                x.field("total").to_numpy() + y.field("total").to_numpy() - intersection
            )
            yield batch.select(["a", "b"]).filter(intersection >= threshold * union)

    vectors = sketches.selectExpr("node", "struct(shingles, weights, total)")
    for side in "ab":
        pairs = pairs.join(vectors.toDF(side, f"{side}_vector").hint("merge"), side)
    return pairs.mapInArrow(verify_batches, "a bigint, b bigint")
