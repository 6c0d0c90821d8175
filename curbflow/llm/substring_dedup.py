"""Exact substring deduplication of long passages, using fixed-size blocks as anchors.

1. Split each text into non-overlapping blocks of half a window, so every window contains a full
   block. Index these blocks and probe the index with the block-sized n-gram at every word.
2. Anchor each window that has a hit to the hit with the smallest fingerprint. Identical windows
   pick the same anchor and are shuffled to the same shard. Windows with a hot anchor are
   partitioned by their own hash instead.
3. Extend all hits in a shard left and right, word by word, for as long as at least two match. This
   compares the actual words, so the result is exact, and it never enumerates pairs.
4. Merge each text's extended hits into maximal duplicate spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from curbflow.llm.chunks import CHUNK_BYTES, Chunk, Chunks, FingerprintCounter
from curbflow.llm.rows import restore_input_columns
from curbflow.llm.text_arrays import (
    SPANS_TYPE,
    Spans,
    Texts,
    expand_segments,
    to_list_array,
    mix,
    lengths_to_offsets,
    find_runs,
    window_hashes,
    window_mask,
    window_minima,
)
from curbflow.session import HOT_KEY_ROWS, limit

_BYTES_PER_WORD = 6
_NO_HIT = np.uint64(2**64 - 1)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every word covered by a `window`-word sequence that occurs more than once.

    All occurrences are removed, including repeats within a document. Words are split on ASCII
    whitespace and compared without normalization. Adds `n_words`, `removed` (the maximal ranges of
    removed word positions) and `kept_text` (the remaining words, joined by single spaces).

    All rows are returned. Null text has no words, `doc_id` may be null or non-unique, and duplicate
    rows count as repeats of each other. Texts are never truncated. Other columns pass through
    unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("window must be positive")
    block_size = (window + 1) // 2
    chunks = Chunks.of(docs, chunk_bytes)
    counter = FingerprintCounter.of(chunks, _BYTES_PER_WORD)
    num_shards = chunks.count
    hot_threshold = limit(docs.sparkSession, HOT_KEY_ROWS)

    counts_df = counter.repeats(
        chunks, lambda chunk: _fingerprint_probes_and_blocks(chunk, block_size)
    )
    hits_df = chunks.apply_with(
        counts_df,
        lambda chunk, counts: _find_hits(
            chunk, counter, counts, window, block_size, hot_threshold, num_shards
        ),
        "shard bigint, address bigint, size bigint, lead bigint, settled boolean, text binary",
    )
    repeats_df = hits_df.groupBy("shard").applyInArrow(
        lambda shard: _extend_hits(shard, window, block_size),
        "address bigint, size bigint",
    )
    deduped_df = chunks.annotate(
        repeats_df,
        _remove_spans,
        f"n_words bigint, removed {SPANS_TYPE}, kept_text string",
    )
    return restore_input_columns(deduped_df, "n_words", "removed", "kept_text")


def _fingerprint_probes_and_blocks(
    chunk: Chunk, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = chunk.texts.words()
    fingerprints = window_hashes(words.letters.hashes(), block_size)
    in_bounds = window_mask(words.offsets, block_size)
    is_aligned = expand_segments(np.diff(words.offsets))[1] % block_size == 0
    return fingerprints[in_bounds], fingerprints[in_bounds & is_aligned]


def _find_hits(
    chunk: Chunk,
    counter: FingerprintCounter,
    counts: pa.Table,
    window: int,
    block_size: int,
    hot: int,
    num_shards: int,
) -> pa.Table:
    """Return each hit with the text of the windows it anchors and its word offset there (`lead`).

    Hits whose text repeats within the chunk are confirmed duplicates (`settled`). Only the first
    keeps its text and target shard, so a common passage is sent to that shard once per chunk.
    """
    words = chunk.texts.words()
    hashes = words.letters.hashes()
    fingerprints = window_hashes(hashes, block_size)
    totals = counter.totals(counts, fingerprints)
    sort_keys = fingerprints >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    min_keys = window_minima(
        np.where(totals > 0, sort_keys, _NO_HIT), window - block_size + 1
    )
    run_starts, run_ends = find_runs(
        min_keys, window_mask(words.offsets, window) & (min_keys != _NO_HIT)
    )
    anchors = (min_keys[run_starts] % 2**32).astype(np.int64)

    run_ids, run_offsets = expand_segments(
        np.where(totals[anchors] > hot, run_ends - run_starts + 1, 1)
    )
    anchors = anchors[run_ids]
    starts = run_starts[run_ids] + run_offsets
    is_hot = totals[anchors] > hot
    shard_keys = fingerprints[anchors]
    if is_hot.any():
        shard_keys[is_hot] = window_hashes(hashes, window)[starts[is_hot]]
    ends = np.where(is_hot, starts, run_ends[run_ids]) + window

    texts = chunk.texts.slices(words.starts[starts], words.ends[ends - 1])
    text_codes = _factorize(texts)
    _, first_indices, occurrences = np.unique(
        text_codes, return_index=True, return_counts=True
    )
    is_first = first_indices[text_codes] == np.arange(len(text_codes))
    addresses = chunk.addresses(starts)
    shard_keys = np.where(is_first, shard_keys, mix(addresses.view(np.uint64)))
    return pa.table(
        {
            "shard": (shard_keys % num_shards).astype(np.int64),
            "address": addresses,
            "size": ends - starts,
            "lead": anchors - starts,
            "settled": occurrences[text_codes] > 1,
            "text": pc.if_else(is_first, texts, None),
        }
    )


def _extend_hits(shard: pa.Table, window: int, block_size: int) -> pa.Table:
    """Extend each hit in a shard to cover all surrounding windows shared with another hit."""
    confirmed = shard.filter(shard["settled"]).select(["address", "size"])
    hits = shard.filter(shard["text"].is_valid())
    words = Texts.of(hits["text"]).words()
    word_codes = _factorize(words.letters.to_arrow())
    anchor_offsets = hits["lead"].to_numpy()
    sizes = hits["size"].to_numpy()
    unique_sentinels = len(word_codes) + np.arange(len(hits))

    def refine_groups(group_ids: np.ndarray, offset: int) -> np.ndarray:
        """Split groups by the word at `offset` from the anchor, isolating out-of-bounds hits."""
        codes = word_codes.take(
            words.offsets[:-1] + anchor_offsets + offset, mode="clip"
        )
        in_bounds = (anchor_offsets + offset >= 0) & (anchor_offsets + offset < sizes)
        return _factorize(
            group_ids << 32 | np.where(in_bounds, codes, unique_sentinels)
        )

    margin = window - block_size
    left_groups = [np.zeros_like(anchor_offsets)]
    right_groups = [np.zeros_like(anchor_offsets)]
    for offset in range(margin):
        left_groups.append(refine_groups(left_groups[-1], -offset - 1))
    for offset in range(window):
        right_groups.append(refine_groups(right_groups[-1], offset))

    left = np.zeros_like(anchor_offsets)
    right = np.zeros_like(anchor_offsets)
    for words_before in range(margin + 1):
        group_ids = _factorize(
            left_groups[words_before] << 32 | right_groups[window - words_before]
        )
        is_shared = np.bincount(group_ids)[group_ids] > 1
        left[is_shared], right[is_shared] = words_before, np.maximum(
            right[is_shared], window - words_before
        )

    extended = pa.table(
        {
            "address": hits["address"].to_numpy() + anchor_offsets - left,
            "size": left + right,
        }
    )
    return pa.concat_tables([confirmed, extended.filter(right > 0)])


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _remove_spans(chunk: Chunk, repeats: pa.Table) -> dict[str, pa.Array]:
    words = chunk.texts.words()
    starts = chunk.positions(repeats["address"])
    spans = Spans.union(starts, starts + repeats["size"].to_numpy(), words.offsets)
    kept_words = words.letters.to_arrow().filter(~spans.mask())
    kept_text = pc.binary_join(
        to_list_array(kept_words, words.offsets - lengths_to_offsets(spans.sizes())),
        b" ",
    )
    return {
        "n_words": pa.array(np.diff(words.offsets)),
        "removed": spans.to_arrow(),
        "kept_text": kept_text.view(pa.string()),
    }
