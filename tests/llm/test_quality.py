"""Tests for the quality filter cascade: metrics, verdicts and rule ordering."""

from curbflow.llm.quality import (
    RULES,
    RuleEstimate,
    Rule,
    order_rules_by_efficiency,
    estimate_rules,
    apply_quality_rules,
)
from curbflow.llm.queries import quality_verdicts, read_corpus_table
from tests.llm import brute_force
from tests.llm.samples import (
    check_and_collect,
    documents,
    to_multiset,
    edge_case_documents,
    random_text,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 9),
    "repeated_phrases": f"{random_text(2, 5)} {random_text(3, 39)} {random_text(2, 5)}",
    "repeated_lines": f"{random_text(4, 60)}\nmenu\nmenu\nmenu\nmenu",
    "repeated_words": " ".join(f"{word} {word}" for word in random_text(5, 20).split()),
    "symbols": random_text(6, 30).replace(" ", " | "),
    "capitals": random_text(7, 30).upper(),
    "few_letters": " ".join(map(str, range(1000, 1030))),
}


def test_metrics_for_edge_cases(spark):
    docs = edge_case_documents() + [
        (doc_id, random_text(doc_id, 4 * doc_id, 2), "a") for doc_id in range(40)
    ]
    docs += [(50, "a a a a a a", "a"), (51, "<b>\n\n\n \n \n<b>\n<b> \nx\n<b>", "a")]
    actual = check_and_collect(
        apply_quality_rules(
            documents(spark, docs, "n_words"), report=BASE_METRIC_COLUMNS
        ),
        "doc_id",
        *BASE_METRIC_COLUMNS,
    )
    assert actual == to_multiset(
        (doc[0], *brute_force.compute_quality_metrics(doc[1])) for doc in docs
    )


def test_rules_reject_violations_and_accept_texts_at_the_threshold(spark):
    clean_texts = [
        random_text(1, 10),
        f"{random_text(2, 5)} {random_text(3, 40)} {random_text(2, 5)}",
    ]
    expected = [
        (text, rule_name, False) for rule_name, text in LOW_QUALITY_TEXTS.items()
    ]
    expected += [(text, None, True) for text in clean_texts] + [
        (None, "too_short", False)
    ]
    docs_df = documents(spark, [(1, text, None) for text, _, _ in expected], "kept")
    assert check_and_collect(
        apply_quality_rules(docs_df), "text", "rejected_by", "kept"
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_rules_are_ordered_by_rejections_per_cost():
    rates_and_costs = [(0.5, 10), (0.1, 1), (0, 2), (0, 1), (0.9, 3)]
    ordered_rules = order_rules_by_efficiency(
        [RuleEstimate(rule, *stats) for rule, stats in zip(RULES, rates_and_costs)]
    )
    assert ordered_rules == [RULES[i] for i in (4, 1, 0, 3, 2)]


def test_rejection_short_circuits_later_rules(spark):
    texts_df = spark.range(3000).selectExpr("IF(id = 1234, 'trap', 'short') AS text")
    rules = [
        Rule("trap", "IF(text = 'trap', raise_error('evaluated'), false)"),
        RULES[0],
    ]
    assert [
        estimate.rejected
        for estimate in estimate_rules(texts_df, rules, sample_rows=30)
    ] == [0, 1]
    assert apply_quality_rules(texts_df, rules, sample_rows=30).filter("kept").isEmpty()


def test_report(spark, corpus_dir, corpus):
    report = {row.doc_id: row for row in quality_verdicts(spark, corpus_dir).collect()}
    for doc_id, text, _ in corpus:
        num_words, *_, num_repeat_words = metrics = brute_force.compute_quality_metrics(
            text
        )
        assert report[doc_id][1:7] == (
            *metrics,
            num_words < 10 or 5 * num_repeat_words > num_words,
        )
        assert not (report[doc_id].base_failed and report[doc_id].kept)
    labels = read_corpus_table(spark, corpus_dir, "labels").collect()
    assert sum(
        report[label.doc_id].kept == label.quality for label in labels
    ) > 0.96 * len(labels)
