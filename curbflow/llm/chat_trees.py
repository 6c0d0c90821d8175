"""Format conversations as prefix trees, so that shared leading turns are trained on once.

Sorting conversations by their turn hashes gives the depth-first order of their prefix tree. Each
conversation then reuses the prefix it shares with the previous one and appends its remaining turns.
A tree is emitted at the token limit and at the end of a task, so a hot prefix (say, a third of all
conversations) is split into many trees across executors. A conversation with a unique first turn
forms its own tree and skips the sort, so its text is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbflow.functions.columns import with_columns_computed_once
from curbflow.llm.chat_template import Template
from curbflow.llm.rows import MAX_DOC_ID, join_totals, prefix_input_columns

# A node is one turn. Its tokens attend causally to the `attends` intervals, which cover exactly its
# ancestors and itself. `uses` counts the conversations that include it, for loss weighting.
TREE_SCHEMA = (
    "input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,"
    " nodes array<struct<start: int, end: int, parent: int, uses: int,"
    " attends: array<struct<start: int, end: int>>>>,"
    " conversations array<struct<conv_id: bigint, node: int>>"
)
_DECODED_SCHEMA = (
    "conv_id bigint, formatted string, turns array<struct<role: string, text: string>>,"
    " loss_text string"
)

_ROWS_PER_BATCH = 64
# Tokenizer runtime and stack usage grow steeply with the length of a single word.
_PIECE_CHARS = 10_000


def format_trees(
    turns: DataFrame,
    tokenizer: tiktoken.Encoding,
    template: Template = Template(),
    max_tokens: int = 8192,
    max_conversations: int = 1024,
    learn_end: bool = True,
) -> DataFrame:
    """Merge conversations (`conv_id`, `turn`, `role`, `text`) into `TREE_SCHEMA` training rows.

    Position IDs increase along each conversation's path. The loss mask covers the text of the
    template's `learned_role` and, with `learn_end`, its end markers. Trees are limited to
    `max_conversations` and `max_tokens`, but a single longer conversation is never truncated. The
    split points of a large tree may vary between runs; the overall content does not.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces no trees. Each conversation is
    one training sequence, so it must fit in the memory of a single task.
    """
    tokenizer_bc = turns.sparkSession.sparkContext.broadcast(tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = None
        for conversation in _iter_records(batches):
            path = [(turn["role"], turn["text"]) for turn in conversation["turns"]]
            has_capacity = (
                tree is not None and len(tree.conversations) < max_conversations
            )
            if not (has_capacity and tree.add(conversation["id"], path, max_tokens)):
                if tree is not None:
                    yield tree.record()
                tree = _PrefixTree(tokenizer_bc.value, template, learn_end)
                tree.add(conversation["id"], path, max_tokens)
        if tree is not None:
            yield tree.record()

    sorted_df = _sort_depth_first(turns, template)
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(build_trees(batches), schema), TREE_SCHEMA
    )


def read_conversations(
    trees: DataFrame, tokenizer: tiktoken.Encoding, template: Template = Template()
) -> DataFrame:
    """Decode each conversation from the tokens that its last turn attends to.

    Returns `conv_id`, the `formatted` string, the unescaped `turns`, and `loss_text`: all unescaped
    text selected by the loss mask, excluding markers.
    """
    tokenizer_bc = trees.sparkSession.sparkContext.broadcast(tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))
    marker_ids = [tokenizer.encode_single_token(marker) for marker in template.markers]

    def decode(tokens: np.ndarray) -> str:
        return tokenizer_bc.value.decode(tokens.tolist())

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for ids, mask, nodes, conversations in zip(*batch.columns):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                for conversation in conversations.as_py():
                    spans = nodes[conversation["node"]]["attends"].as_py()
                    path = np.concatenate(
                        [np.arange(span["start"], span["end"]) for span in spans]
                    )
                    tokens = ids[path]
                    is_marker = np.isin(tokens, marker_ids)
                    yield {
                        "conv_id": conversation["conv_id"],
                        "formatted": decode(tokens),
                        "turns": [
                            (
                                decode(tokens[start + 1 : body]),
                                decode(tokens[body + 1 : end]),
                            )
                            for start, body, end in np.flatnonzero(is_marker).reshape(
                                -1, 3
                            )
                        ],
                        "loss_text": decode(tokens[mask[path] & ~is_marker]),
                    }

    input_df = trees.select("input_ids", "loss_mask", "nodes", "conversations")
    escaped_df = input_df.mapInArrow(
        lambda batches: _to_record_batches(decode_trees(batches), schema),
        _DECODED_SCHEMA,
    )
    unescaped_turns = F.transform(
        "turns",
        lambda turn: F.struct(
            *(template.unescape(turn[name]).alias(name) for name in ("role", "text"))
        ),
    )
    return escaped_df.withColumns(
        {"turns": unescaped_turns, "loss_text": template.unescape(F.col("loss_text"))}
    )


class _PrefixTree:
    """A prefix tree built in depth-first order by branching from the last inserted path."""

    def __init__(
        self, tokenizer: tiktoken.Encoding, template: Template, learn_end: bool
    ) -> None:
        self.conversations: list[tuple[int | None, int]] = []
        self._tokenizer = tokenizer
        self._template = template
        self._learn_end = learn_end
        self._ids: list[int] = []
        self._positions: list[int] = []
        self._mask: list[bool] = []
        self._nodes: list[dict] = []
        self._path: list[tuple[tuple[str, str], int]] = []

    def add(
        self, conv_id: int | None, turns: Sequence[tuple[str, str]], max_tokens: int
    ) -> bool:
        """Add a conversation if it is the first, or shares the root and fits; else return False."""
        depth = 0
        while (
            depth < min(len(turns), len(self._path))
            and self._path[depth][0] == turns[depth]
        ):
            depth += 1
        if self._path and not depth:
            return False
        encoded = [self._encode(*turn) for turn in turns[depth:]]
        num_new_tokens = sum(len(ids) for ids, _ in encoded)
        if (
            self._path
            and num_new_tokens
            and len(self._ids) + num_new_tokens > max_tokens
        ):
            return False

        del self._path[depth:]
        for turn, (ids, mask) in zip(turns[depth:], encoded):
            self._path.append((turn, self._append_node(ids, mask)))
        for _, node in self._path:
            self._nodes[node]["uses"] += 1
        self.conversations.append((conv_id, self._path[-1][1]))
        return True

    def record(self) -> dict:
        return {
            "input_ids": self._ids,
            "position_ids": self._positions,
            "loss_mask": self._mask,
            "nodes": self._nodes,
            "conversations": self.conversations,
        }

    def _encode(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        start, body, end = map(
            self._tokenizer.encode_single_token, self._template.markers
        )
        header = [start, *self._tokens(role), body]
        content = self._tokens(text)
        is_target = role == self._template.learned_role
        mask = (
            [False] * len(header)
            + [is_target] * len(content)
            + [is_target and self._learn_end]
        )
        return [*header, *content, end], mask

    def _tokens(self, text: str) -> list[int]:
        tokens = []
        for offset in range(0, len(text), _PIECE_CHARS):
            tokens += self._tokenizer.encode_ordinary(
                text[offset : offset + _PIECE_CHARS]
            )
        return tokens

    def _append_node(self, ids: list[int], mask: list[bool]) -> int:
        parent = self._path[-1][1] if self._path else None
        parent_spans = [] if parent is None else self._nodes[parent]["attends"]
        start = len(self._ids)
        end = len(self._ids) + len(ids)
        prefix_length = sum(
            span_end - span_start for span_start, span_end in parent_spans
        )
        is_contiguous = parent_spans and parent_spans[-1][1] == start
        spans = (
            [*parent_spans[:-1], (parent_spans[-1][0], end)]
            if is_contiguous
            else [*parent_spans, (start, end)]
        )
        self._ids += ids
        self._positions += range(prefix_length, prefix_length + len(ids))
        self._mask += mask
        self._nodes.append(
            {"start": start, "end": end, "parent": parent, "uses": 0, "attends": spans}
        )
        return len(self._nodes) - 1


def _sort_depth_first(turns: DataFrame, template: Template) -> DataFrame:
    """Group escaped `turns` by conversation and sort the conversations that share a first turn."""
    # Aliasing a column to its own name is optimized away in only one branch, which prevents reuse.
    turns_df = prefix_input_columns(
        turns, "conv_id", "turn", "role", "text"
    ).selectExpr(
        "bigint(in_conv_id) AS id",
        "in_turn AS turn",
        *(
            f"make_valid_utf8(coalesce(in_{name}, '')) AS {name}"
            for name in ("role", "text")
        ),
    )
    escaped_df = turns_df.withColumns(
        {name: template.escape(F.col(name)) for name in ("role", "text")}
    )
    conversations = (
        escaped_df.repartition("id")
        .groupBy("id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(turn IS NULL AS last, turn, role, text))) AS turns"
            )
        )
    )
    # This flag stops the filters being pushed below the shuffle, so both branches reuse it.
    flagged_df = with_columns_computed_once(
        conversations.join(
            _find_shared_first_turns(turns_df).hint("shuffle_hash"), "id", "left"
        ),
        is_alone="id IS NOT NULL AND shared IS NULL",
    )
    path_expr = "transform(turns, it -> xxhash64(it.role, it.text))"
    sorted_df = (
        flagged_df.where("NOT is_alone")
        .selectExpr("id", "turns", f"{path_expr} AS path")
        .repartitionByRange("path", "id")
        .sortWithinPartitions("path", "id")
        .drop("path")
    )
    return sorted_df.union(flagged_df.where("is_alone").select(sorted_df.columns))


def _find_shared_first_turns(turns_df: DataFrame) -> DataFrame:
    """Find conversations with a `shared` first turn by comparing hashes only.

    All turns tied for first are included. Ties and hash collisions only cause extra sorting.
    """
    first_turns = (
        turns_df.selectExpr("id", "turn", "xxhash64(role, text) AS opening")
        .selectExpr(
            "*", "rank() OVER (PARTITION BY id ORDER BY turn NULLS LAST) AS place"
        )
        .where("place = 1")
    )
    duplicate_hashes = first_turns.groupBy("opening").count().where("count > 1")
    shared_turns = join_totals(first_turns, duplicate_hashes, "opening", "semi")
    # A non-nullable join key avoids pushing a null filter into one of the two readers of the hashes.
    join_key = F.expr(f"coalesce(id, {MAX_DOC_ID}) AS id")
    return shared_turns.groupBy(join_key).agg(F.count("*").alias("shared"))


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    records: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batched(records, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), schema)
