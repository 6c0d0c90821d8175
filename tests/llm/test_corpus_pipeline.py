"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.samples import (
    check_and_collect,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)

EMPTY_DOC_IDS = Counter([900, 901, 902, None])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("corpus")
    items = [(1, random_text(7, 20)), (None, None)]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{temp_dir}/benchmark.parquet")
    return str(temp_dir)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", EMPTY_DOC_IDS + Counter([908, 909])),
        ("near_dedup", Counter([901, 902, None, 905])),
        ("decontamination", Counter([905, 905])),
        ("sharding", Counter()),
    ],
)
def test_stage_handles_edge_cases_and_preserves_columns(spark, data_dir, name, dropped):
    docs_df = documents(spark, edge_case_documents(), "kept", "contaminated", "other_3")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert result_df.drop("shard", "slot").dtypes == docs_df.dtypes
    retained_ids = Counter(doc_id for doc_id, _, _ in edge_case_documents()) - dropped
    expected = {
        (doc_id, "kept", "contaminated"): count
        for doc_id, count in retained_ids.items()
    }
    assert check_and_collect(result_df, "doc_id", "kept", "contaminated") == expected


def test_mixing_handles_edge_cases_and_preserves_columns(spark, data_dir):
    docs_df = documents(spark, edge_case_documents(), "epoch")
    result_df = corpus_pipeline.mix(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    actual = check_and_collect(
        result_df.filter("NOT source <=> 'c'"), "doc_id", "epoch"
    )
    assert actual == {
        (None, "epoch"): 3,
        (903, "epoch"): 3,
        (904, "epoch"): 6,
        (905, "epoch"): 6,
    }


def test_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), data_dir).isEmpty()


def test_pipeline_applies_every_stage(spark, data_dir):
    clean_docs = [
        (doc_id, random_text(100 + doc_id, 200), "ab"[doc_id >= 30])
        for doc_id in range(45)
    ]
    # Synthetic texts to be dropped: low quality, exact duplicate, near duplicate and benchmark overlap.
    dirty_texts = [
        "$$$ " * 50,
        clean_docs[31][1],
        replace_random_words(clean_docs[32][1], 0, 1),
        random_text(7, 200),
    ]
    docs = clean_docs + [(100 + i, text, "b") for i, text in enumerate(dirty_texts)]
    docs_df = documents(spark, docs).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(row.doc_id for row in rows if row.source == "b") == dict.fromkeys(
        range(30, 45), 2
    )
    assert (
        sum(len(brute_force.words(row.text)) for row in rows if row.source == "a")
        == 3000
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {row.shard for row in rows} == set(range(16))
