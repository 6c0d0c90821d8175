"""Quality rules as a short-circuit cascade in Spark SQL.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Ordering
the rules by rejections per unit of cost minimizes the expected work, so both are measured on a
sample first. The order affects only performance, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.columns import with_columns_computed_once
from curbflow.llm.rows import (
    WORD_PATTERN,
    let,
    restore_input_columns,
    words_sql,
    prefix_input_columns,
)
from curbflow.sources.scratch import cached

_WINDOW = 5
# Shorter timings are indistinguishable from noise in the job overhead.
_MIN_SECONDS = 0.001


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the words covered by an n-gram occurring more than once in the text.

    If all n-gram hashes are distinct, nothing repeats. Otherwise, the n-grams that share a hash are
    sorted by their text so that exact duplicates become adjacent.
    """
    ngram = ", ".join(f"words[i + {offset}]" for offset in range(_WINDOW))
    hashes = f"transform(sequence(0, size(words) - {_WINDOW}), i -> hash({ngram}))"

    def filter_duplicates_sql(entries: str, key: str) -> str:
        """Build SQL that keeps the entries with a duplicate `key`. Entries must sort by `key`."""
        current_key, prev_key, next_key = map(
            key.format, ("it", "get(ranked, n - 1)", "get(ranked, n + 1)")
        )
        duplicates = f"filter(ranked, (it, n) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
        return let("ranked", f"sort_array({entries})", duplicates)

    packed_hashes = "transform(hashes, (code, i) -> shiftleft(bigint(code), 32) + i)"
    candidates = f"transform({filter_duplicates_sql(packed_hashes, 'shiftright({}, 32)')}, it -> int(it & {2**31 - 1}))"
    phrases = f"transform({candidates}, i -> struct(concat_ws(' ', {ngram}) AS phrase, i AS start))"
    gaps = (
        f"transform(found, (start, n) -> least({_WINDOW}, start - get(found, n - 1)))"
    )
    covered_count = let(
        "found",
        f"sort_array({filter_duplicates_sql(phrases, '{}.phrase')}.start)",
        f"aggregate({gaps}, 0L, (total, gap) -> total + gap)",
    )
    repeated_count = (
        f"IF(size(array_distinct(hashes)) = size(hashes), 0, {covered_count})"
    )
    return f"IF(size(words) <= {_WINDOW}, 0, {let('hashes', hashes, repeated_count)})"


# SQL metrics over a document's `text` and `words`. Rules reference them by name.
METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_lines": r"regexp_count(text, '\n') + 1",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_nonletters": r"regexp_count(text, r'[^\p{L}\p{M}\x20\x09-\x0D]')",
    "n_stutters": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
    "n_dup_lines": let(
        "lines",
        rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})",
        "size(lines) - size(array_distinct(lines))",
    ),
    "n_repeat_words": _repeated_word_count_sql(),
}


@dataclass(frozen=True)
class Rule:
    """A SQL predicate that rejects a document. It may reference `text`, `words` and `{metric}`."""

    name: str
    rejects: str


RULES = (
    Rule("too_short", "{n_words} < 10"),
    Rule("repeated_phrases", "100 * {n_repeat_words} > 20 * {n_words}"),
    Rule("repeated_lines", "2 * {n_dup_lines} > {n_lines}"),
    Rule("repeated_words", "5 * {n_stutters} > 2 * {n_words}"),
    Rule("symbols", "4 * {n_symbols} > {n_words}"),
    Rule("capitals", "2 * {n_capitals} > {word_chars}"),
    Rule("few_letters", "5 * {n_nonletters} > 3 * {word_chars}"),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and run time, measured on a sample."""

    rule: Rule
    rejected: float
    seconds: float


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Evaluate the rules and add `kept`, `rejected_by` and the `METRICS` named in `report`.

    `rejected_by` is the first rule the document fails in this run's rule order. Reported metrics
    are computed for every document and reused by the rules at no extra cost. About `sample_rows`
    documents are sampled to order the rules.

    All rows are returned. Each is evaluated independently on its full text, so ids, ties and
    duplicate rows have no effect. Null text is treated as empty, and a rule that evaluates to null
    does not reject. Other columns pass through unless an output column has the same name.
    """
    ordered_rules = order_rules_by_efficiency(
        estimate_rules(docs, rules, report, sample_rows)
    )
    rejected_by = F.lit(None).cast("string")
    for rule in reversed(ordered_rules):
        rejected_by = F.when(F.expr(_condition(rule, report)), rule.name).otherwise(
            rejected_by
        )
    evaluated_df = _with_metrics(prefix_input_columns(docs, "text"), report).withColumn(
        "rejected_by", rejected_by
    )
    return restore_input_columns(
        evaluated_df, *report, "rejected_by", kept=F.col("rejected_by").isNull()
    )


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Measure each rule's rejection rate and run time on a sample, relative to a no-op baseline."""
    text_df = prefix_input_columns(docs, "text").select("in_text")
    sample_df = text_df.sample(
        fraction=min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    repartitioned_df = sample_df.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    with cached(_with_metrics(repartitioned_df, report).drop("in_text")) as metrics_df:
        sample_size = max(metrics_df.count(), 1)

        def profile_condition(condition: str) -> tuple[int, float]:
            start_time = time.perf_counter()
            rejected_count = metrics_df.selectExpr(f"count_if({condition})").first()[0]
            return rejected_count, time.perf_counter() - start_time

        _, baseline_seconds = profile_condition("text IS NULL")
        measurements = [profile_condition(_condition(rule, report)) for rule in rules]
    return [
        RuleEstimate(
            rule,
            rejected_count / sample_size,
            max(seconds - baseline_seconds, _MIN_SECONDS),
        )
        for rule, (rejected_count, seconds) in zip(rules, measurements)
    ]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort the rules by descending rejections per unit of cost, breaking ties by lowest cost."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (-estimate.rejected / estimate.seconds, estimate.seconds),
    )
    return [estimate.rule for estimate in ranked]


def _with_metrics(df: DataFrame, report: Sequence[str]) -> DataFrame:
    df = with_columns_computed_once(df, words=words_sql("in_text"))
    df = df.withColumn("text", F.expr("coalesce(in_text, '')"))
    metrics = _metric_sql(())
    return (
        with_columns_computed_once(df, **{name: metrics[name] for name in report})
        if report
        else df
    )


def _metric_sql(precomputed: Sequence[str]) -> Mapping[str, str]:
    return {
        name: name if name in precomputed else f"bigint({sql})"
        for name, sql in METRICS.items()
    }


def _condition(rule: Rule, precomputed: Sequence[str]) -> str:
    return rule.rejects.format_map(_metric_sql(precomputed))
