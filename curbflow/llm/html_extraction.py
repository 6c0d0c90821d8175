"""Extract the main text of web pages using shallow text features and a decision tree.

Each page is parsed into text blocks. A block is classified by the word counts and link densities of
itself and its two neighbours (Kohlschütter, Fankhauser and Nejdl, 2010), and by its markup zone.
The tree is compiled to a SQL filter over each page's array of blocks, so pages are never shuffled.
"""

from __future__ import annotations

from importlib import resources

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from curbflow.functions.columns import with_columns_computed_once
from curbflow.llm.decision_tree import Split, Tree, fit_tree, tree_sql
from curbflow.llm.html_blocks import (
    ARTICLE,
    BLOCKS_TYPE,
    FURNITURE,
    UNMARKED,
    extract_text_blocks,
)
from curbflow.llm.rows import restore_input_columns, prefix_input_columns
from curbflow.llm.text_arrays import slice_by_bytes

_BATCH_BYTES = 1 << 20

# SQL expressions for the features of `block`, the element at index `i` of the page's `blocks`.
FEATURES = {
    # 0 = marked as boilerplate, 1 = outside the article, 2 = page has no article, 3 = in the article.
    "standing": (
        f"CASE WHEN block.zone = '{FURNITURE}' THEN 0 WHEN block.zone = '{ARTICLE}' THEN 3"
        " WHEN has_article THEN 1 ELSE 2 END"
    ),
    "link_density": "block.link_density",
    "words": "block.words",
    "is_heading": "int(block.is_heading)",
    "previous_words": "coalesce(get(blocks, i - 1).words, 0)",
    "previous_link_density": "coalesce(get(blocks, i - 1).link_density, 0)",
    "next_words": "coalesce(get(blocks, i + 1).words, 0)",
    "next_link_density": "coalesce(get(blocks, i + 1).link_density, 0)",
}
_ARTICLE_THRESHOLD = 2.5


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add a `text` column with the blocks of `html` that `tree` classifies as content.

    Blocks appear one per line, in page order. Character references are decoded, and whitespace
    within a block is collapsed to a single space.

    All rows are returned. Each page is processed whole and independently, so ids, ties and
    duplicate rows do not affect the result. A null or empty page yields empty text, and malformed
    HTML is parsed on a best-effort basis. Other columns pass through unless they are named `text`.
    """
    content_sql = (
        f"filter(blocks, (block, i) -> {tree_sql(tree, list(FEATURES.values()))})"
    )
    parsed_pages = _with_article_flag(_with_blocks(pages))
    return restore_input_columns(
        parsed_pages, text=F.expr(rf"array_join({content_sql}.text, '\n')")
    )


def blocks_to_label(pages: DataFrame) -> DataFrame:
    """Return one row per block of `pages`. Add `is_content` to use it with `train_block_tree`."""
    blocks = _with_blocks(pages).selectExpr(
        "in_page_id", "posexplode(blocks) AS (position, it)"
    )
    return blocks.selectExpr("in_page_id AS page_id", "position", "it.*")


def train_block_tree(
    labelled_blocks: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 8,
    min_leaf: int = 4,
) -> Tree:
    """Fit a decision tree on a pseudorandom sample of at most `max_blocks` labelled blocks.

    The root always splits off the blocks inside a marked article, so that rules learned on unmarked
    pages are not applied to them.

    `labelled_blocks` must have `page_id`, `position`, `words`, `link_density`, `is_heading`, `zone`
    and `is_content`. A block with a null label or feature is used only as a neighbour. If no block
    is labelled, the tree classifies everything as content.
    """
    fields = "position, words, link_density, is_heading, zone, is_content"
    pages = labelled_blocks.groupBy("page_id").agg(
        F.expr(f"sort_array(collect_list(struct({fields}))) AS blocks")
    )
    blocks = _with_article_flag(pages).selectExpr(
        "*", "posexplode(blocks) AS (i, block)"
    )
    examples = blocks.selectExpr(
        "xxhash64(page_id, i) AS draw",
        "double(block.is_content) AS label",
        *(f"double({sql}) AS {name}" for name, sql in FEATURES.items()),
    )
    sample = examples.dropna().orderBy("draw").limit(max_blocks).drop("draw").collect()
    matrix = np.array(sample).reshape(-1, 1 + len(FEATURES))
    non_article_tree, article_tree = (
        fit_tree(subset[:, 1:], subset[:, 0] > 0, max_depth - 1, min_leaf)
        for subset in (
            matrix[matrix[:, 1] <= _ARTICLE_THRESHOLD],
            matrix[matrix[:, 1] > _ARTICLE_THRESHOLD],
        )
    )
    return (
        non_article_tree
        if non_article_tree == article_tree
        else Split(0, _ARTICLE_THRESHOLD, non_article_tree, article_tree)
    )


def load_starter_labels(spark: SparkSession) -> DataFrame:
    """Load a small hand-labelled training set of blocks from common page layouts.

    Each layout appears twice, with and without its zones, so that the tree also learns to classify
    pages that have no semantic markup.
    """
    with (resources.files(__package__) / "labelled_blocks.csv").open("rb") as file:
        table = csv.read_csv(file)
    labelled_blocks = spark.createDataFrame(
        table.append_column("position", pa.array(range(len(table))))
    )
    unmarked_columns = {
        "page_id": F.concat("page_id", F.lit(" without zones")),
        "zone": F.lit(UNMARKED),
    }
    return labelled_blocks.union(labelled_blocks.withColumns(unmarked_columns))


def _with_blocks(pages: DataFrame) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(BLOCKS_TYPE))

    @F.arrow_udf(BLOCKS_TYPE)
    def parse_blocks(html: pa.Array) -> pa.Array:
        batches = (
            html[batch_slice].to_pylist()
            for batch_slice in slice_by_bytes(html, _BATCH_BYTES)
        )
        return pa.chunked_array(
            (
                pa.array([extract_text_blocks(page) for page in batch], arrow_type)
                for batch in batches
            ),
            arrow_type,
        ).combine_chunks()

    return prefix_input_columns(pages, "html").withColumn(
        "blocks", parse_blocks(F.make_valid_utf8("in_html"))
    )


def _with_article_flag(pages: DataFrame) -> DataFrame:
    return with_columns_computed_once(
        pages, has_article=f"exists(blocks, it -> it.zone = '{ARTICLE}')"
    )
