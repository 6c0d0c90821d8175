"""Synthetic test documents as (doc_id, text, source) rows."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Added to every test table: the operators' internal column names, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "in_text chunk words lines size digest document node key _slice a.b`_x41_".split()
)


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate seeded random words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join("abcdéfgh界j"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace randomly chosen words in `text` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"new{seed}x{edit}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate IDs and rows."""
    passage = random_text(1, 60)
    long_text = random_text(2, 30_000)
    return [
        (900, None, "a"),
        (901, "", "a"),
        (902, " \t\r\n\v\f ", None),
        (None, f"{random_text(3, 20)} {passage}", "b"),
        (None, None, None),
        (903, f"{passage}\n{random_text(4, 30)}", None),
        (904, random_text(5, 50), "b"),
        (904, f"{random_text(6, 12)}\n{random_text(5, 50)}", "b"),
        (905, random_text(7, 70), "a"),
        (905, random_text(7, 70), "a"),
        (-906, long_text, "c"),
        (907, f"{random_text(8, 9)} {long_text[70_000:71_000]}", "c"),
        (908, "\0" * 120, "c"),
        (909, "x" + "\0" * 60 + " no break here", "c"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], *output_columns: str
) -> DataFrame:
    """Create a DataFrame from `rows`, adding the colliding columns and stale `output_columns`."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string, source string")
    return with_colliding_columns(df, *output_columns)


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add the colliding columns, each set to its own name, plus map, timestamp and decimal columns."""
    literal_columns = (
        F.lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *output_columns)
    )
    typed_exprs = {
        "labels": "map('key', 1)",
        "seen": "timestamp_micros(1)",
        "price": "1.50BD",
    }
    return df.select(
        "*",
        *literal_columns,
        *(F.expr(f"{sql} AS {name}") for name, sql in typed_exprs.items()),
    )


def check_and_collect(result_df: DataFrame, *columns: str) -> Counter:
    """Assert that the colliding columns are preserved, then return `columns` as a multiset of rows."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return to_multiset([row[name] for name in columns] for row in rows)


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row, converting lists to tuples to make rows hashable."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, rows))
