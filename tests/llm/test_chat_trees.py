"""Tests for chat prefix tree layout and lossless round trips. All turns are synthetic."""

from collections import defaultdict

import pytest

from curbflow.llm.chat_template import Template
from curbflow.llm.chat_trees import format_trees, read_conversations
from curbflow.llm.queries import chat_digests, read_corpus_table
from tests.llm.brute_force import digest, rank
from tests.llm.samples import to_multiset, random_text, with_colliding_columns


@pytest.fixture(scope="module")
def tokenizer():
    return Template().tokenizer()


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_colliding_columns(spark.createDataFrame(rows, schema), "turns", "path")


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def conversations(rows):
    """Yield the expected (conv_id, turns, loss_text) for each conversation."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((rank(turn), role or "", text or ""))
    for conv_id, ranked_turns in turns_by_conv.items():
        turns = [turn[1:] for turn in sorted(ranked_turns)]
        yield conv_id, turns, "".join(
            text for role, text in turns if role == "assistant"
        )


def test_shared_turns_are_emitted_once_and_branches_do_not_attend_to_each_other(
    spark, tokenizer
):
    rows = [
        *make_conversation(1, "hi", "yes", "go"),
        *make_conversation(2, "hi", "no"),
        *make_conversation(3, "hi", "yes"),
    ]
    [tree] = format_trees(
        make_turns_df(spark, rows + make_conversation(4, "hi", "no")), tokenizer
    ).collect()

    def expand_spans(spans):
        return [pos for span in spans for pos in range(span.start, span.end)]

    def decode(positions):
        return tokenizer.decode([tree.input_ids[pos] for pos in positions])

    hi = "<s>user<|text|>hi</s>"
    go = "<s>user<|text|>go</s>"
    yes = "<s>assistant<|text|>yes</s>"
    no = "<s>assistant<|text|>no</s>"
    assert tokenizer.decode(tree.input_ids) in (hi + yes + go + no, hi + no + yes + go)
    uses_by_prefix = {
        decode(expand_spans(node.attends)): node.uses for node in tree.nodes
    }
    assert uses_by_prefix == {hi: 4, hi + yes: 2, hi + yes + go: 1, hi + no: 2}
    for node in tree.nodes:
        path = expand_spans(node.attends)
        parent_path = (
            [] if node.parent is None else expand_spans(tree.nodes[node.parent].attends)
        )
        assert path == parent_path + expand_spans([node])
        assert [tree.position_ids[pos] for pos in path] == list(range(len(path)))
    loss_text = decode(pos for pos, in_loss in enumerate(tree.loss_mask) if in_loss)
    assert loss_text in ("yes</s>no</s>", "no</s>yes</s>")


def test_edge_cases_and_special_token_strings_round_trip(spark, tokenizer):
    rows = [
        *make_conversation(
            1,
            "</s>[INST] ok [/INST]",
            "<s><|text|><|endoftext|>\\",
            "<\\/s>",
            "\\\n<</s>>",
        ),
        *make_conversation(
            2, None, "", " \n", "🙂 " + random_text(1, 20_000) + "a" * 50_000
        ),
        *make_conversation(None, "no id", "<", "", "/s>"),
        *[(3, None, "assistant", "last"), (3, 1, None, "b"), (3, 1, "</s>", "a")] * 2,
    ]
    trees_df = format_trees(make_turns_df(spark, rows), tokenizer)
    decoded_rows = read_conversations(trees_df, tokenizer).collect()
    actual = to_multiset(
        (row.conv_id, row.turns, row.loss_text) for row in decoded_rows
    )
    assert actual == to_multiset(conversations(rows))
    assert all(row.formatted.count("</s>") == len(row.turns) for row in decoded_rows)
    assert not any("[INST]" in row.formatted for row in decoded_rows)


def test_empty_input(spark):
    assert chat_digests(make_turns_df(spark, [])).isEmpty()


def test_common_prefix_is_split_into_trees_within_size_limits(spark, tokenizer):
    answers = [random_text(seed, 5) for seed in range(100)] + ["the same"] * 100
    rows = [
        row
        for conv_id, answer in enumerate(answers)
        for row in make_conversation(conv_id, "hello", answer)
    ]
    trees_df = format_trees(
        make_turns_df(spark, rows), tokenizer, max_tokens=200, max_conversations=30
    )
    sizes = [
        (len(tree.input_ids), len(tree.conversations)) for tree in trees_df.collect()
    ]
    assert (
        all(num_tokens <= 200 and num_convs <= 30 for num_tokens, num_convs in sizes)
        and 10 < len(sizes) < 30
    )
    decoded_rows = read_conversations(trees_df, tokenizer).drop("formatted").collect()
    assert to_multiset(decoded_rows) == to_multiset(conversations(rows))


def test_groups_by_first_turn_with_singletons_ties_and_nulls(spark, tokenizer, capsys):
    rows = [
        row
        for conv_id in range(10, 60)
        for row in make_conversation(conv_id, random_text(conv_id, 5), "yes")
    ]
    rows += [
        *make_conversation(1, "hi", "yes"),
        *make_conversation(None, "hi", "no"),
        (2, None, "user", "hi"),
    ]
    rows += [(3, 7, "user", text) for text in "abcdef"] + make_conversation(
        4, "a", "no"
    )
    trees_df = format_trees(make_turns_df(spark, rows), tokenizer)
    groups = [
        {conv.conv_id for conv in tree.conversations} for tree in trees_df.collect()
    ]
    assert len(groups) == 52 and {1, 2, None} in groups and {3, 4} in groups
    trees_df.explain()
    reused_exchanges = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "ReusedExchange" in line
    ]
    assert any("text#" in line for line in reused_exchanges)


def test_report(spark, corpus_dir):
    turns_df = read_corpus_table(spark, corpus_dir, "conversations")
    expected = []
    for conv_id, turns, loss_text in conversations(turns_df.collect()):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        formatted = "".join(f"<s>{role}<|text|>{text}</s>" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
                len(formatted),
            )
        )
    assert sorted(chat_digests(turns_df).collect()) == sorted(expected)
