"""Deduplicate byte substrings against earlier documents, using sharded suffix arrays.

1. Partition suffixes by *anchor* (minimizer): the smallest hash of the short substrings in their
   first `length` bytes. Suffixes that match on those bytes share an anchor, as do most adjacent
   ones, so text is shuffled in fragments. Suffixes with a hot anchor use their own hash instead.
2. Skip shuffling suffixes whose anchor occurs in no other document, since they cannot match.
3. In each shard, add the suffixes to a `SuffixFamily` in batches, in document order. It compares
   the actual bytes, so hashes affect only partitioning and the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from curbflow.llm.chunks import CHUNK_BYTES, Chunk, Chunks, FingerprintCounter
from curbflow.llm.rows import restore_input_columns
from curbflow.llm.suffix_levels import SuffixFamily
from curbflow.llm.text_arrays import (
    SPANS_TYPE,
    Spans,
    Texts,
    expand_segments,
    mix,
    lengths_to_offsets,
    find_segment_indices,
    find_runs,
    window_hashes,
    window_mask,
    window_minima,
)
from curbflow.session import HOT_KEY_ROWS, limit
from curbflow.sources.scratch import stored

_SHARDS_PER_CHUNK = 2
# Shorter anchors give longer fragments with less overlap, but match by chance more often.
_ANCHOR_SHARE = 0.4


def remove_earlier_strings(
    docs: DataFrame,
    length: int = 50,
    batch_suffixes: int = 32_768,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller id.

    Adds `removed` (the maximal removed byte ranges) and `kept_bytes` (the remaining UTF-8 bytes).
    `kept_bytes` is binary because a removal may split a multibyte character. Substrings are matched
    against the original input and never cross document boundaries.

    All rows are returned. Null text is treated as empty, and a null `doc_id` sorts last. Rows with
    equal ids, including duplicate rows, are not deduplicated against each other. Texts are never
    truncated. Other columns pass through unless an output column has the same name.
    """
    if length < 1:
        raise ValueError("length must be positive")
    chunks = Chunks.of(docs, chunk_bytes)
    counter = FingerprintCounter.of(chunks, bytes_per_fingerprint=max(length / 4, 1))
    num_shards = _SHARDS_PER_CHUNK * chunks.count
    hot_threshold = limit(docs.sparkSession, HOT_KEY_ROWS)

    def build_fragments(chunk: Chunk, counts: pa.Table) -> pa.Table:
        run_starts, run_ends, anchors = _anchored_runs(chunk.texts, length)
        totals = counter.totals(counts, anchors)
        run_ids, run_offsets = expand_segments(
            np.where(totals > hot_threshold, run_ends - run_starts + 1, totals > 0)
        )
        is_hot = totals[run_ids] > hot_threshold
        starts = run_starts[run_ids] + run_offsets
        shard_keys = anchors[run_ids]
        if is_hot.any():
            shard_keys[is_hot] = window_hashes(chunk.texts.data, length)[starts[is_hot]]
        ends = np.where(is_hot, starts, run_ends[run_ids]) + length
        return _route_fragments(chunk, starts, ends, shard_keys, num_shards)

    counts_df = stored(
        counter.repeats(chunks, lambda chunk: (_anchors(chunk.texts, length), None))
    )
    fragments_df = chunks.apply_with(
        counts_df,
        build_fragments,
        "shard bigint, doc_id bigint, address bigint, size bigint, text binary",
    )
    matches_df = fragments_df.groupBy("shard").applyInArrow(
        lambda shard: _scan_shard(shard, length, batch_suffixes),
        "address bigint, size bigint",
    )
    deduped_df = chunks.annotate(
        matches_df, _remove_spans, f"removed {SPANS_TYPE}, kept_bytes binary"
    )
    return restore_input_columns(deduped_df, "removed", "kept_bytes")


def _anchored_runs(
    texts: Texts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, inclusive end and anchor of each run of suffixes that share an anchor."""
    anchor_length = math.ceil(_ANCHOR_SHARE * length)
    anchors = window_minima(
        window_hashes(texts.data, anchor_length), length - anchor_length + 1
    )
    run_starts, run_ends = find_runs(anchors, window_mask(texts.offsets, length))
    return run_starts, run_ends, mix(anchors[run_starts])


def _anchors(texts: Texts, length: int) -> np.ndarray:
    """Return the anchors of all texts, deduplicated within each text."""
    run_starts, _, anchors = _anchored_runs(texts, length)
    pairs = pa.table(
        {"text": find_segment_indices(run_starts, texts.offsets), "anchor": anchors}
    )
    return (
        pairs.group_by(pairs.column_names, use_threads=False)
        .aggregate([])["anchor"]
        .to_numpy()
    )


def _route_fragments(
    chunk: Chunk,
    starts: np.ndarray,
    ends: np.ndarray,
    shard_keys: np.ndarray,
    num_shards: int,
) -> pa.Table:
    """Assign fragments to shards.

    A fragment identical to one from an earlier document in the chunk is a confirmed match. It goes
    to an arbitrary shard without its text, so a common passage reaches its shard once per chunk.
    """
    texts = chunk.texts.slices(starts, ends)
    doc_ids = chunk.ids[find_segment_indices(starts, chunk.texts.offsets)]
    text_codes = texts.dictionary_encode().indices.to_numpy()
    is_confirmed = (
        doc_ids[np.unique(text_codes, return_index=True)[1]][text_codes] < doc_ids
    )
    addresses = chunk.addresses(starts)
    shard_keys = np.where(is_confirmed, mix(addresses.view(np.uint64)), shard_keys)
    return pa.table(
        {
            "shard": (shard_keys % num_shards).astype(np.int64),
            "doc_id": doc_ids,
            "address": addresses,
            "size": pa.array(ends - starts, mask=~is_confirmed),
            "text": pc.if_else(is_confirmed, None, texts),
        }
    )


def _scan_shard(shard: pa.Table, length: int, batch_suffixes: int) -> pa.Table:
    """Return the byte ranges in a shard's fragments that match a document with a smaller id."""
    confirmed = shard.filter(shard["text"].is_null()).select(["address", "size"])
    fragments = shard.filter(shard["text"].is_valid()).sort_by("doc_id")
    texts = Texts.of(fragments["text"])
    doc_ids = np.repeat(fragments["doc_id"].to_numpy(), np.diff(texts.offsets))
    suffixes = np.flatnonzero(window_mask(texts.offsets, length))

    suffix_index = SuffixFamily(texts.data, length)
    batches = np.split(suffixes, range(batch_suffixes, len(suffixes), batch_suffixes))
    starts = np.concatenate(
        [batch[doc_ids[suffix_index.add(batch)] < doc_ids[batch]] for batch in batches]
    )

    spans = Spans.union(starts, starts + length, texts.offsets)
    address_offsets = (fragments["address"].to_numpy() - texts.offsets[:-1])[
        spans.owners
    ]
    matches = pa.table(
        {"address": spans.starts + address_offsets, "size": spans.ends - spans.starts}
    )
    return pa.concat_tables([confirmed, matches])


def _remove_spans(chunk: Chunk, matches: pa.Table) -> dict[str, pa.Array]:
    texts = chunk.texts
    starts = chunk.positions(matches["address"])
    spans = Spans.union(starts, starts + matches["size"].to_numpy(), texts.offsets)
    kept_texts = Texts(
        texts.data[~spans.mask()], texts.offsets - lengths_to_offsets(spans.sizes())
    )
    return {"removed": spans.to_arrow(), "kept_bytes": kept_texts.to_arrow()}
