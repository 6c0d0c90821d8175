"""Tests for line deduplication against a brute-force comparison of each line with all earlier ones."""

from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbflow.llm.line_dedup import (
    _find_near_duplicate_lines,
    _filter_candidate_postings,
    _build_prefix_postings,
    remove_similar_lines,
)
from curbflow.llm.queries import line_dedup
from curbflow.session import TASK_ROWS, overridden
from curbflow.sources.scratch import stored
from tests.llm import brute_force
from tests.llm.samples import (
    check_and_collect,
    documents,
    replace_random_words,
    to_multiset,
    edge_case_documents,
    random_text,
)


def check_line_dedup(spark, docs, threshold=0.8):
    docs_df = documents(spark, docs, "kept_text")
    result_df = remove_similar_lines(docs_df, threshold)
    actual = check_and_collect(result_df, "doc_id", "removed_lines", "kept_text")
    sorted_docs = docs_df.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    ).collect()
    assert actual == to_multiset(
        brute_force.dedup_similar_lines(sorted_docs, threshold)
    )
    return {doc_id: removed for doc_id, removed, _ in actual}


@pytest.fixture
def written(monkeypatch):
    """Record the Parquet footers of each materialized table, in write order."""
    table_footers = []

    def store_and_record(*args):
        df = stored(*args)
        table_footers.append([pq.read_metadata(path) for path in df.inputFiles()])
        return df

    for module in ("sources.scratch", "llm.line_dedup"):
        monkeypatch.setattr(f"curbflow.{module}.stored", store_and_record)
    return table_footers


def test_similarity_threshold_and_edge_cases(spark):
    docs = [
        (1, "a b c d\n\nd  c b a a\n \na b c d", "a"),
        (2, "a b c d e\na b c", "a"),
        (3, "a b c d e f\nA B C D", "a"),
    ]
    removed = check_line_dedup(spark, docs + edge_case_documents())
    assert [removed[doc_id] for doc_id in (1, 2, 3, 905)] == [(2, 4), (0,), (0,), ()]


def test_empty_input(spark):
    check_line_dedup(spark, [])


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_large_near_duplicate_cluster_with_frequent_words(spark, crowded, threshold):
    def make_text(seed):
        variant = replace_random_words(random_text(0, 30), seed, seed % 6)
        return f"{random_text(seed, seed % 14, vocabulary=15)}\n{variant}"

    check_line_dedup(
        spark, [(i * 37 % 201, make_text(i), "a") for i in range(200)], threshold
    )


def test_words_with_colliding_hashes_stay_distinct(spark):
    words_df = spark.range(400_000).selectExpr("md5(string(id)) AS word")
    hash_groups_df = words_df.groupBy(F.hash("word")).agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b = hash_groups_df.filter("size(words) = 2").first().words
    texts = [
        f"a b c {word_a}",
        f"a b c {word_b}",
        f"d e {word_a} {word_b}",
        f"d e f {word_a} {word_b}",
    ]
    removed = check_line_dedup(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )
    assert removed == {0: (), 1: (), 2: (), 3: (0,)}


def test_postings_are_built_once_without_copying_the_frequency_table(spark, capsys):
    lines_df = stored(spark.range(9).selectExpr("id", "concat('a b c d ', id) AS line"))
    frequency_grades = stored(
        spark.sql(f"SELECT array_repeat(0L, {2**18}) AS slots")
    ).scalar()
    candidates_df = _filter_candidate_postings(
        _build_prefix_postings(lines_df, frequency_grades, Fraction(1, 2)),
        Fraction(1, 2),
        hot_grade=99,
    )
    assert candidates_df.collect()
    candidates_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ReusedExchange") == 2 and "AS grades" not in plan


def test_lines_with_identical_prefixes_are_matched_on_one_word(spark):
    words = [f"w{i}" for i in range(40)]
    rotations = [
        (" ".join(words[offset:] + words[:offset]), offset, offset)
        for offset in range(20)
    ]
    lines_df = stored(
        spark.createDataFrame(rotations, "line string, place bigint, id bigint")
    )
    stored_dfs = []

    def store_and_record(df):
        stored_dfs.append(stored(df))
        return stored_dfs[-1]

    matches_df = _find_near_duplicate_lines(lines_df, Fraction(4, 5), store_and_record)
    assert {row.id for row in matches_df.collect()} == set(range(1, 20))
    assert [df.count() for df in stored_dfs if "turn" in df.columns] == [20]


def test_whitespace_delimits_words_without_producing_tokens(spark):
    texts = [separator.join("abcdé") for separator in " \t\v\f\r"] + [
        " p  q r s t ",
        " p  q r s u ",
    ]
    removed = check_line_dedup(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )
    assert sorted(doc_id for doc_id, lines in removed.items() if lines) == [1, 2, 3, 4]


def test_intermediate_tables_use_lz4_without_changing_session_config(spark):
    result_df = remove_similar_lines(documents(spark, [(1, "a b\nb a", "a")]))
    assert any(".lz4" in path for path in result_df.inputFiles())
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"
    assert spark.conf.get("parquet.enable.dictionary", None) is None


def test_file_count_stays_low_with_many_shuffle_partitions(spark, written):
    docs = [
        (doc_id, replace_random_words(random_text(doc_id // 2, 30), doc_id, 1), "a")
        for doc_id in range(200)
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(spark, shuffle_conf):
        result_df = remove_similar_lines(documents(spark, docs))
        assert result_df.rdd.getNumPartitions() == 4
    assert (
        max(map(len, written)) == 4
        and sum(len(footers) > 1 for footers in written) == 2
    )
    actual = check_and_collect(result_df, "doc_id", "removed_lines", "kept_text")
    assert actual == to_multiset(brute_force.dedup_similar_lines(docs, 0.8))


def test_row_groups_stay_small_and_task_count_scales_with_line_count(spark, written):
    digests_expr = "transform(sequence(1, 100), it -> sha2(concat(id, '-', it), 512))"
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", f"array_join({digests_expr}, '') AS text"
    )
    with overridden(spark, {TASK_ROWS: 500, "spark.sql.shuffle.partitions": 8}):
        assert remove_similar_lines(docs_df).filter("kept_text = text").count() == 4000
    line_footers, *_, retained_footers = written
    row_groups = [
        footer.row_group(i)
        for footer in line_footers
        for i in range(footer.num_row_groups)
    ]
    assert max(group.total_byte_size for group in row_groups) < 10 * 2**20
    assert len(retained_footers) == 8


def test_report(spark, corpus, tmp_path):
    docs = corpus[:150]
    documents(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, text.count("\n") + 1, len(removed), removed, kept_text)
        for (_, text, _), (doc_id, removed, kept_text) in zip(
            docs, brute_force.dedup_similar_lines(docs, 0.8)
        )
    ]
    assert to_multiset(line_dedup(spark, str(tmp_path)).collect()) == to_multiset(
        expected
    )
