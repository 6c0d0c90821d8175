"""Mix data sources to target weights by sampling fixed-length blocks in Spark SQL.

1. Concatenate each source's documents in pseudorandom order and split them into blocks of
   `block_words` tokens. A token is a word delimited by ASCII whitespace.
2. Split the output, a sequence of slots, into shards. Each shard's slot counts per source are drawn
   from the multinomial distribution conditioned on the source totals. Shards therefore vary like
   random samples, while the overall mix meets its targets exactly.
3. Map each source's k-th slot to a block through a pseudorandom permutation of its block indexes,
   reshuffled every epoch, so no block repeats until all the others have been used.
4. Join slots to blocks on source and index. Text is shuffled only when it is requested.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.columns import with_columns_computed_once
from curbflow.llm.rows import (
    WORD_AND_WHITESPACE_PATTERN,
    restore_input_columns,
    words_sql,
    prefix_input_columns,
)
from curbflow.operators.ordering import with_running_aggregates
from curbflow.operators.skew import SLICE_COL, RangeSlices
from curbflow.session import BROADCAST_ROWS, limit, get_target_parallelism
from curbflow.sources.scratch import stored

Source = str | None
# A mapping from source to weight, or a function that takes all sources (sorted by code point, nulls
# last) and returns their weights.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

_PERMUTATION_ROUNDS = 64
_DOCUMENT_KEY = (
    "struct(in_source AS source, in_doc_id AS doc_id, xxhash64(in_text) AS text)"
)


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: each document's offset in its source, and the block assigned to each slot."""

    docs: DataFrame
    sources: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` per input row.

        `taken` is the number of the row's words in the mix, including repeats.
        """
        doc_usage = self._pieces().groupBy("document", "copy", "number", "size")
        doc_usage = doc_usage.agg(F.expr("sum(greatest(end - first, 0)) AS taken"))
        return doc_usage.join(F.broadcast(self.sources), "number").select(
            "document.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each input row once per `epoch` that samples it, with only the sampled `text`."""
        slice_sql = "slice(tokens, int(piece.first) + 1, int(piece.end - piece.first))"
        sampled_text_sql = (
            f"rtrim(concat_ws('', flatten(transform(own, piece -> {slice_sql}))))"
        )
        tokens_sql = f"regexp_extract_all(in_text, {WORD_AND_WHITESPACE_PATTERN}, 0)"
        is_fully_sampled = "aggregate(own, 0L, (total, piece) -> total + piece.end - piece.first) = size"
        doc_epochs = self._with_texts().withColumn(
            "epoch", F.explode(F.array_distinct("pieces.epoch"))
        )
        return restore_input_columns(
            with_columns_computed_once(
                doc_epochs, own="filter(pieces, piece -> piece.epoch = epoch)"
            ),
            "epoch",
            text=F.expr(
                f"IF({is_fully_sampled}, in_text, transform(array({tokens_sql}), tokens -> {sampled_text_sql})[0])"
            ),
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks as `shard`, `slot`, `source`, `epoch` and `tokens`.

        Slots are numbered consecutively from 0 within each shard. Only the last block of a source's
        epoch, or of its total quota, may be shorter than `block_words`.
        """
        pieces = with_columns_computed_once(
            self._with_texts(), words=words_sql("in_text")
        ).selectExpr(
            "in_source AS source",
            "offset",
            "inline(transform(pieces, it -> struct(it.shard, it.slot, it.epoch,"
            " slice(words, int(it.first) + 1, int(it.end - it.first)) AS tokens)))",
        )
        return pieces.groupBy("shard", "slot", "source", "epoch").agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(offset, tokens))).tokens) AS tokens"
            )
        )

    def _pieces(self) -> DataFrame:
        """Return each document's word range [`first`, `end`) per slot, empty if `end <= first`."""
        block_words = self.block_words
        blocks_sql = f"sequence(offset DIV {block_words}, (offset + greatest(size - 1, 0)) DIV {block_words})"
        doc_blocks = self.placed.selectExpr("*", f"explode({blocks_sql}) AS block")
        return doc_blocks.join(self.slots, ["number", "block"], "left").selectExpr(
            "*",
            f"greatest(block * {block_words} - offset, 0) AS first",
            f"least(block * {block_words} + coalesce(filled, 0) - offset, size) AS end",
        )

    def _with_texts(self) -> DataFrame:
        pieces = (
            self._pieces()
            .filter("end > first")
            .groupBy("document", "copy", "size", "offset")
        )
        pieces = pieces.agg(
            F.expr(
                "sort_array(collect_list(struct(epoch, first, end, shard, slot))) AS pieces"
            )
        )
        keyed_docs = prefix_input_columns(self.docs).withColumn(
            "document", F.expr(_DOCUMENT_KEY)
        )
        keyed_docs = keyed_docs.selectExpr(
            "*", "row_number() OVER (PARTITION BY document ORDER BY 0) AS nth"
        )
        # Keep the copy number out of the join key to avoid shuffling the text a second time.
        return keyed_docs.join(pieces, "document").filter("nth - copy = 0")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `total_words` (default: the word count of `docs`), allocated by source weight.

    Each source is capped at `max_epochs` times its size, and the excess is redistributed to the
    others by weight. Each source's word count in the mix equals its rounded target. The result is
    deterministic for the same rows and `seed`. The source table is broadcast, so a `ValueError` is
    raised if the number of sources exceeds the session's broadcast limit.

    A null text has no words and is never sampled. A null source is treated as a separate source,
    and sources missing from `weights` get zero weight. `doc_id` may be null or non-unique, duplicate
    rows are mixed as separate documents, and a text can span any number of blocks. Empty input
    yields an empty mix. Other columns pass through unless they share a name with an output column.
    """
    if min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError("max_epochs, block_words and shard_blocks must be positive")
    spark = docs.sparkSession
    prefixed_docs = prefix_input_columns(docs, "doc_id", "text", "source")
    size_sql = f"bigint(size({words_sql('in_text')})) AS size"
    doc_sizes = stored(
        prefixed_docs.selectExpr(f"{_DOCUMENT_KEY} AS document", size_sql)
    )

    names, sizes = _source_sizes(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    word_budget = sum(sizes) if total_words is None else total_words
    targets = allocate_capped_shares(
        word_budget, source_weights, [max_epochs * size for size in sizes]
    )
    columns = {
        "number": pa.array(range(len(names)), pa.int32()),
        "source": pa.array(names, pa.string()),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "quota": pa.array(map(round, targets), pa.int64()),
    }
    sources = spark.createDataFrame(pa.table(columns))

    block_counts = [
        _block_count(round(target), size, block_words)
        for target, size in zip(targets, sizes)
    ]
    slots = _slots(sources, block_counts, block_words, shard_blocks, seed)
    return MixPlan(
        docs, sources, _with_word_offsets(doc_sizes, sources, seed), slots, block_words
    )


def allocate_capped_shares(
    total: int, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing the excess until no share exceeds its cap."""
    if len(weights) != len(caps) or min(weights, default=0) < 0:
        raise ValueError("every source needs a weight that is not negative")
    active_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    shares = [Fraction(0)] * len(caps)
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for index in sorted(
        active_weights, key=lambda index: caps[index] / active_weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), remaining * active_weights[index] / remaining_weight
        )
        remaining = remaining - shares[index]
        remaining_weight = remaining_weight - active_weights[index]
    return shares


def permutation_sql(index: str, size: str, key: str) -> str:
    """Build SQL that maps `index` through a pseudorandom permutation of [0, `size`), set by `key`.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which requires no sort.
    """
    partner_sql = f"pmod(pmod(xxhash64({key}, turn), {size}) - place, {size})"
    swap_sql = f"IF(xxhash64({key}, turn, greatest(place, {partner_sql})) < 0, {partner_sql}, place)"
    rounds_sql = f"sequence(1, {_PERMUTATION_ROUNDS})"
    return f"aggregate({rounds_sql}, bigint({index}), (place, turn) -> {swap_sql})"


def _source_sizes(doc_sizes: DataFrame) -> tuple[list[Source], list[int]]:
    max_sources = max(limit(doc_sizes.sparkSession, BROADCAST_ROWS), 1000)
    totals = (
        doc_sizes.groupBy(F.expr("string(document.source)"))
        .sum("size")
        .limit(max_sources + 1)
        .collect()
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them, or raise {BROADCAST_ROWS}"
        )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    return [name for name, _ in totals], [size for _, size in totals]


def _block_count(quota: int, source_size: int, block_words: int) -> int:
    full_epochs, remainder = divmod(quota, max(source_size, 1))
    return full_epochs * math.ceil(source_size / block_words) + math.ceil(
        remainder / block_words
    )


def _with_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's word `offset` in its source, using a running sum split across slices."""
    slice_bits = get_target_parallelism(doc_sizes.sparkSession).bit_length()
    source_docs = doc_sizes.join(
        F.broadcast(sources), F.expr("string(document.source) <=> source")
    )
    hashed_docs = source_docs.selectExpr(
        "document", "size", "number", f"xxhash64({seed}, document) AS draw"
    )
    doc_offsets = with_running_aggregates(
        hashed_docs.withColumn(SLICE_COL, F.expr(f"draw >> {64 - slice_bits}")),
        ["number"],
        ["draw", "document"],
        before={"offset": ("sum", "size")},
    )
    copy_number_sql = f"row_number() OVER (PARTITION BY number, {SLICE_COL}, document ORDER BY offset) AS copy"
    return doc_offsets.selectExpr(
        "document", copy_number_sql, "number", "size", "offset"
    )


def _slots(
    sources: DataFrame,
    block_counts: Sequence[int],
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign each output slot a source `number`, `epoch`, `block` and word count (`filled`)."""
    spark = sources.sparkSession
    num_slots = sum(block_counts)
    num_partitions = get_target_parallelism(spark)
    # Sample a source for each slot without replacement, so the totals match `block_counts`.
    samples = spark.range(0, num_slots, 1, num_partitions).selectExpr(
        f"id DIV {shard_blocks} AS shard",
        f"{permutation_sql('id', f'{num_slots}L', str(seed))} AS drawn",
    )
    samples = with_columns_computed_once(samples, ticket="drawn")
    source_number_sql = RangeSlices(
        [[end] for end in accumulate(block_counts[:-1])]
    ).number(samples, ["ticket"])
    shard_counts = (
        samples.selectExpr("shard", f"{source_number_sql} AS number")
        .groupBy("shard", "number")
        .count()
    )
    shard_counts = with_running_aggregates(
        shard_counts.withColumn(
            SLICE_COL,
            F.expr(f"shard DIV {num_slots // shard_blocks // num_partitions + 1}"),
        ),
        ["number"],
        ["shard"],
        before={"earlier": ("sum", "count")},
    )

    full_blocks_sql = f"(source_size DIV {block_words})"
    epoch_blocks_sql = f"ceil(source_size / {block_words})"
    # The counts table is small, so without a partition count Spark would explode it in one task.
    slots = (
        shard_counts.repartition(num_partitions, "shard")
        .join(F.broadcast(sources), "number")
        .selectExpr("*", "explode(sequence(earlier, earlier + count - 1)) AS draw")
        .selectExpr(
            "*",
            f"draw DIV {epoch_blocks_sql} AS epoch",
            f"draw % {epoch_blocks_sql} AS position",
        )
    )
    keyed_slots = with_columns_computed_once(
        slots, full=full_blocks_sql, key=f"xxhash64({seed}, source, epoch)"
    )
    block_sql = (
        f"IF(position < full, {permutation_sql('position', 'full', 'key')}, position)"
    )
    window_sql = (
        f"PARTITION BY shard ORDER BY xxhash64({seed}, number, draw), number, draw"
    )
    remaining_words_sql = (
        f"least(source_size, quota - epoch * source_size) - position * {block_words}"
    )
    return with_columns_computed_once(keyed_slots, block=block_sql).selectExpr(
        "shard",
        f"bigint(row_number() OVER ({window_sql})) - 1 AS slot",
        "number",
        "epoch",
        "block",
        f"least({block_words}, {remaining_words_sql}) AS filled",
    )
