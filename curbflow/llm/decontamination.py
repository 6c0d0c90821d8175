"""Detect benchmark contamination with a Wu-Manber search, without shuffling the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.rows import (
    restore_input_columns,
    extend_input_schema,
    prefix_input_columns,
)
from curbflow.llm.text_arrays import (
    SPANS_TYPE,
    Spans,
    Texts,
    Words,
    expand_segments,
    to_list_array,
    find_segment_indices,
    slice_by_bytes,
    to_contiguous_array,
)
from curbflow.llm.wu_manber import Patterns
from curbflow.sources.scratch import materialize

# Words are runs of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BATCH_BYTES = 4 << 20
_MATCH_SCHEMA = f"hits {SPANS_TYPE}, item_ids array<string>, n_words bigint"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    hit_percent: int = 5,
    pass_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the spans in `docs` that match `window` consecutive words of a `benchmark` item.

    Shorter, non-empty items (`item_id`, `text`) must match in full. ASCII case and punctuation are
    ignored. Adds `n_words`, `hits` (the merged ranges of matched word positions), `n_hit`,
    `item_ids` (distinct, as sorted strings) and `contaminated`, which is true if there is a match
    and at least `hit_percent` percent of the words are matched.

    The search tables are broadcast for about `pass_bytes` of benchmark text at a time. A larger
    benchmark takes more passes over the corpus and gives the same result.

    Every row is returned and scored only on its full text, so IDs, ties and duplicate rows have no
    effect. Null text in either input has no words. Items with the same ID count as one, and a null
    `item_id` becomes the empty string. Other columns pass through unless an output overwrites them.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items = prefix_input_columns(benchmark, "item_id", "text").selectExpr(
        "coalesce(string(in_item_id), '') AS item_id", "in_text AS text"
    )
    items = items.distinct()
    num_bytes = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)) + 1)"
    ).first()[0]
    num_passes = math.ceil((num_bytes or 1) / pass_bytes)

    df = prefix_input_columns(docs, "text").selectExpr(
        "*",
        f"cast(array() AS {SPANS_TYPE}) AS hits",
        "cast(array() AS array<string>) AS item_ids",
    )
    for pass_idx in range(num_passes):
        shard = items.filter(
            f"pmod(xxhash64(item_id, text), {num_passes}) = {pass_idx}"
        ).toArrow()
        df = _scan_corpus(materialize(df) if pass_idx else df, shard, window)

    n_hit = F.expr(
        "aggregate(hits, 0L, (total, span) -> total + span.end - span.start)"
    )
    return restore_input_columns(
        df.withColumn("n_hit", n_hit),
        "n_words",
        "hits",
        "n_hit",
        "item_ids",
        contaminated=F.expr(f"n_hit > 0 AND 100 * n_hit >= {hit_percent} * n_words"),
    )


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    return Texts.of(texts).lower().words(_SEPARATORS)


def _scan_corpus(df: DataFrame, items: pa.Table, window: int) -> DataFrame:
    """Scan the corpus once for `items` and merge the matches with those of earlier passes."""
    tables_bc = df.sparkSession.sparkContext.broadcast(
        _build_search_tables(items, window)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["in_text"], _BATCH_BYTES):
                yield _add_matches(batch[row_slice], *tables_bc.value)

    return df.mapInArrow(search, extend_input_schema(df, _MATCH_SCHEMA))


def _build_search_tables(items: pa.Table, window: int) -> tuple[pa.Array, list[tuple]]:
    """Build the items' vocabulary and, per pattern length, the `Patterns` and their item IDs.

    Short items get separate tables, since the shortest pattern limits the maximum shift.
    """
    words = _tokenize(items["text"])
    encoded = words.letters.to_arrow().dictionary_encode()
    counts = np.diff(words.offsets)
    lengths = np.minimum(counts, window)
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_idx, word_idx = expand_segments(
            np.where(lengths == length, counts - length + 1, 0)
        )
        starts = words.offsets[item_idx] + word_idx
        patterns, pattern_ids = Patterns.of(encoded.indices.to_numpy(), starts, length)
        pattern_idx, item_idx = np.divmod(
            np.unique(pattern_ids * len(items) + item_idx), len(items)
        )
        offsets = np.searchsorted(pattern_idx, np.arange(len(patterns.keys) + 1))
        tables.append(
            (
                tuple(patterns),
                to_list_array(
                    to_contiguous_array(items["item_id"]).take(item_idx), offsets
                ),
            )
        )
    return encoded.dictionary, tables


def _add_matches(
    batch: pa.RecordBatch, vocabulary: pa.Array, tables: list
) -> pa.RecordBatch:
    words = _tokenize(batch["in_text"])
    word_ids = (
        pc.index_in(words.letters.to_arrow(), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
    )

    doc_starts = words.offsets[batch["hits"].value_parent_indices().to_numpy()]
    starts, ends = (
        [doc_starts + bound.to_numpy()] for bound in batch["hits"].flatten().flatten()
    )
    doc_indices = [batch["item_ids"].value_parent_indices().to_numpy()]
    item_ids = [batch["item_ids"].flatten()]
    for fields, items_by_pattern in tables:
        patterns = Patterns(*fields)
        positions, pattern_ids = patterns.search(word_ids)
        doc_idx = find_segment_indices(positions, words.offsets)
        within_doc = positions + patterns.length <= words.offsets[doc_idx + 1]
        starts.append(positions[within_doc])
        ends.append(positions[within_doc] + patterns.length)
        doc_idx, pattern_ids = np.divmod(
            np.unique((doc_idx << 32 | pattern_ids)[within_doc]), 2**32
        )
        matched_items = items_by_pattern.take(pattern_ids)
        doc_indices.append(doc_idx[matched_items.value_parent_indices().to_numpy()])
        item_ids.append(matched_items.flatten())

    pairs = pa.table(
        {"owner": np.concatenate(doc_indices), "id": pa.concat_arrays(item_ids)}
    )
    pairs = pairs.group_by(["owner", "id"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("owner", "ascending"), ("id", "ascending")])
    offsets = np.searchsorted(pairs["owner"].to_numpy(), np.arange(len(batch) + 1))
    hits = Spans.union(np.concatenate(starts), np.concatenate(ends), words.offsets)
    match_cols = {
        "hits": hits.to_arrow(),
        "item_ids": to_list_array(to_contiguous_array(pairs["id"]), offsets),
        "n_words": np.diff(words.offsets),
    }
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | match_cols)
