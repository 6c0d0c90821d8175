"""Partition a corpus into evenly sized chunks and count fingerprints across them.

The dedup operators need the corpus-wide count of the fingerprint at every word or byte position. A
Spark row per position would be many times the size of the corpus, and a common passage would skew
all its documents onto one task. Instead, each chunk emits its distinct fingerprints and their
partial counts as arrays, and receives totals only for duplicates. The text is shuffled once,
regardless of how often a query reuses it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbflow.llm.rows import MAX_DOC_ID, extend_input_schema, prefix_input_columns
from curbflow.llm.text_arrays import Texts, to_list_array, to_contiguous_array
from curbflow.sources.scratch import stored

# Bytes of text a task processes at once. Its working arrays use about fifty times as much memory.
CHUNK_BYTES = 2 << 20

_BUCKET_FINGERPRINTS = 1 << 20
_TAG_BYTES = 5
_TAG_BITS = 8 * _TAG_BYTES


@dataclass(frozen=True)
class Chunk:
    """One chunk within a task, sorted by `doc_id` and text so that positions are deterministic."""

    number: int
    rows: pa.Table
    ids: np.ndarray
    texts: Texts

    @classmethod
    def of(cls, group: pa.Table) -> Chunk:
        sort_keys = [("in_doc_id", "ascending"), ("in_text", "ascending")]
        rows = group.drop_columns("chunk").sort_by(sort_keys)
        ids = rows["in_doc_id"].cast(pa.int64()).fill_null(MAX_DOC_ID).to_numpy()
        return cls(group["chunk"][0].as_py(), rows, ids, Texts.of(rows["in_text"]))

    def addresses(self, positions: np.ndarray) -> np.ndarray:
        """Convert positions in this chunk to corpus-wide addresses."""
        return positions + (self.number << 32)

    def positions(self, addresses: pa.ChunkedArray) -> np.ndarray:
        """Convert corpus-wide addresses to positions in this chunk."""
        return addresses.to_numpy() - (self.number << 32)


@dataclass(frozen=True)
class Chunks:
    """Documents with a chunk number that is stable across reads. Duplicates spread across chunks.

    Rows are hash-partitioned by ID and text, unless duplicates on both would overflow a chunk. In
    that case they are partitioned by input position and materialized to keep the assignment stable.
    """

    rows: DataFrame
    count: int
    documents: int
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, chunk_bytes: int) -> Chunks:
        df = prefix_input_columns(docs, "doc_id", "text")
        row_hash = "xxhash64(in_doc_id, in_text)"
        row_bytes = "nvl(octet_length(in_text), 0) + 1L"
        hash_stats = df.groupBy(F.expr(row_hash)).agg(
            F.expr("count(*) AS copies"), F.expr(f"sum({row_bytes}) AS size")
        )
        totals = hash_stats.selectExpr(
            "sum(copies)", "sum(size)", "max(size - size DIV copies)"
        )
        num_docs, total_bytes, max_duplicate_bytes = (
            total or 0 for total in totals.first()
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_chunks = max(math.ceil(total_bytes / chunk_bytes), parallelism)
        is_skewed = max_duplicate_bytes > chunk_bytes
        partition_key = (
            "xxhash64(monotonically_increasing_id())" if is_skewed else row_hash
        )
        df = df.withColumn("chunk", F.expr(f"pmod({partition_key}, {num_chunks})"))
        return cls(stored(df) if is_skewed else df, num_chunks, num_docs, total_bytes)

    def apply(self, func: Callable[[Chunk], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each chunk."""
        return self.rows.groupBy("chunk").applyInArrow(
            lambda group: func(Chunk.of(group)), schema
        )

    def apply_with(
        self,
        messages: DataFrame,
        func: Callable[[Chunk, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup each chunk with the `messages` whose `address` falls in it and apply `func`."""
        grouped = messages.withColumn("recipient", F.expr("address >> 32")).groupBy(
            "recipient"
        )
        cogrouped = self.rows.groupBy("chunk").cogroup(grouped)
        return cogrouped.applyInArrow(
            lambda left, right: func(Chunk.of(left), right), schema
        )

    def annotate(
        self, messages: DataFrame, func: Callable[[Chunk, pa.Table], dict], columns: str
    ) -> DataFrame:
        """Like `apply_with`, but `func` returns new columns to add to the chunk's rows."""
        schema = extend_input_schema(self.rows, columns)

        def annotate_chunk(chunk: Chunk, chunk_messages: pa.Table) -> pa.Table:
            input_cols = dict(zip(chunk.rows.column_names, chunk.rows.columns))
            # Timestamps arrive in the session time zone but must be returned in UTC.
            return pa.table(input_cols | func(chunk, chunk_messages)).cast(
                to_arrow_schema(schema)
            )

        return self.apply_with(messages, annotate_chunk, schema)


@dataclass(frozen=True)
class FingerprintCounter:
    """Counts 64-bit fingerprints in buckets of about a million, scaling with the corpus size.

    Fingerprints within a bucket are compared on 40 bits, so about one in a million collides with
    another. Counts may be overestimated but are never underestimated.
    """

    buckets: int

    @classmethod
    def of(cls, chunks: Chunks, bytes_per_fingerprint: float) -> FingerprintCounter:
        num_buckets = math.ceil(
            chunks.text_bytes / bytes_per_fingerprint / _BUCKET_FINGERPRINTS
        )
        parallelism = chunks.rows.sparkSession.sparkContext.defaultParallelism
        return cls(min(max(num_buckets, parallelism), 2 ** (64 - _TAG_BITS) - 1))

    def repeats(
        self,
        chunks: Chunks,
        fingerprint_func: Callable[[Chunk], tuple[np.ndarray, np.ndarray | None]],
    ) -> DataFrame:
        """Return messages listing each chunk's fingerprints that are both indexed and duplicated.

        `fingerprint_func` returns a chunk's fingerprints and the subset to index, where None means
        all of them.
        """
        partial_counts = chunks.apply(
            lambda chunk: self._ask(chunk, *fingerprint_func(chunk)),
            "bucket bigint, address bigint, tags binary, counts array<int>, indexed array<boolean>",
        )
        return partial_counts.groupBy("bucket").applyInArrow(
            _count_bucket_duplicates,
            "address bigint, slots array<bigint>, totals array<bigint>",
        )

    def totals(self, messages: pa.Table, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's corpus-wide count, or 0 if `repeats` did not report it."""
        slots = self._slots(fingerprints).view(np.int64)
        indices = pc.index_in(slots, to_contiguous_array(messages["slots"]).flatten())
        return (
            to_contiguous_array(messages["totals"])
            .flatten()
            .take(indices)
            .fill_null(0)
            .to_numpy()
        )

    def _slots(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints % (self.buckets << _TAG_BITS)

    def _ask(
        self, chunk: Chunk, fingerprints: np.ndarray, index: np.ndarray | None
    ) -> pa.Table:
        slots, counts = np.unique(self._slots(fingerprints), return_counts=True)
        indexed = np.full(len(slots), index is None)
        if index is not None:
            indexed[np.searchsorted(slots, self._slots(index))] = True
        bucket_ids = (slots >> _TAG_BITS).astype(np.int64)
        bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        offsets = np.append(bucket_starts, len(slots))
        tags = slots.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_TAG_BYTES].ravel()
        return pa.table(
            {
                "bucket": bucket_ids[bucket_starts],
                "address": chunk.addresses(np.zeros_like(bucket_starts)),
                "tags": Texts(tags, offsets * _TAG_BYTES).to_arrow(),
                "counts": to_list_array(counts.astype(np.int32), offsets),
                "indexed": to_list_array(indexed, offsets),
            }
        )


def _count_bucket_duplicates(questions: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return the totals of each chunk's indexed duplicates."""
    tags = Texts.of(questions["tags"])
    padded = np.pad(tags.data.reshape(-1, _TAG_BYTES), ((0, 0), (0, 8 - _TAG_BYTES)))
    slots = padded.view("<u8").ravel() + (questions["bucket"][0].as_py() << _TAG_BITS)
    _, group_ids = np.unique(slots, return_inverse=True)
    totals, indexed = (
        np.bincount(
            group_ids,
            to_contiguous_array(questions[name])
            .flatten()
            .to_numpy(zero_copy_only=False),
        )
        for name in ("counts", "indexed")
    )
    duplicate_idx = np.flatnonzero(((totals > 1) & (indexed > 0))[group_ids])
    offsets = np.searchsorted(duplicate_idx, tags.offsets // _TAG_BYTES)
    output_cols = {
        "address": questions["address"],
        "slots": to_list_array(slots[duplicate_idx].view(np.int64), offsets),
        "totals": to_list_array(
            totals[group_ids[duplicate_idx]].astype(np.int64), offsets
        ),
    }
    return pa.table(output_cols).filter(np.diff(offsets) > 0)
