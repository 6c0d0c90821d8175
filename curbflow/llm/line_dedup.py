"""Remove near-duplicate lines using an exact set-similarity join in Spark SQL.

1. Deduplicate identical lines and sort each line's words by corpus frequency, rarest first.
2. Build an inverted index over each line's *prefix*, its few rarest words, since similar lines must
   share a prefix word. Two postings of a word form a candidate pair only if they pass the length,
   positional and bitmap filters. None of these filters produces false negatives.
3. Use semi joins to find the few postings that have a candidate, then prune the posting lists whose
   lines are all already paired under a rarer word.
4. Compare each line with its posting lists in rounds of increasing size, stopping after its first
   verified match, since one earlier match is enough to remove it. A large cluster of similar lines
   costs a few comparisons per line, while a retained line is checked against every candidate.

The filters come from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), and Sandes et al., "Bitmap Filter" (2020).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.columns import with_columns_computed_once
from curbflow.llm.rows import (
    MAX_DOC_ID,
    WORD_PATTERN,
    join_totals,
    let,
    restore_input_columns,
    prefix_input_columns,
)
from curbflow.operators.skew import build_key_filter
from curbflow.session import (
    HOT_KEY_ROWS,
    TASK_ROWS,
    limit,
    overridden,
    get_target_parallelism,
    estimate_task_count,
)
from curbflow.sources.scratch import (
    Materializer,
    with_file_coalescing,
    stored,
    workspace,
)

# Hash bits used to bucket words for counting. Any fixed word order gives the same result.
_SLOT_BITS = 18
# Postings are joined on the full hash. A collision only adds candidates.
_HASH_BITS = 32
_LIST_MASK = 2**_HASH_BITS - 1
_GRADES_PER_DOUBLING = 4
# Above this many distinct words, a 64-bit bitmap yields too many false positives.
_LONG_LINE = 88
# Approximate number of postings compared per word in the first round, and the growth per round.
_FIRST_WAVE, _WAVE_GROWTH = 4, 16

# By default, Spark falls back to sort-based aggregation when collecting lists for over 128 groups.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 100_000
}
# Intermediate tables have few repeated values and are read several times right after being written.
_FAST_PARQUET_CONF = {
    "spark.sql.parquet.compression.codec": "lz4",
    "parquet.enable.dictionary": "false",
}
# Without Hadoop's native library, an executor spawns three processes for each local file it writes.
# To keep the file count low, each task writes the lines of this many shuffle partitions.
_PARTITIONS_PER_FILE = 8
# A writer buffers one row group in memory, and readers can split a file only between row groups.
_SMALL_ROW_GROUP_CONF = {"parquet.block.size": 8 * 2**20}

_DOCUMENT_KEY = (
    f"struct(coalesce(bigint(in_doc_id), {MAX_DOC_ID}) AS id, xxhash64(in_text) AS tie)"
)


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity >= `threshold` with an earlier line's.

    Lines are split on line feeds and ordered by `doc_id`, then by position. Words are split on
    ASCII whitespace and are not normalized. An earlier line counts as a match even if it is itself
    removed. Adds `n_lines`, `removed_lines` (zero-based positions) and `kept_text`.

    All rows are returned, and blank lines are always retained. A null text has no lines and stays
    null, and a null `doc_id` sorts last. Different texts with the same id are ordered by hash, and
    duplicate rows count as one document. Texts and lines are never truncated. Other columns pass
    through unless they share a name with an output column.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    keyed_docs = prefix_input_columns(docs, "doc_id", "text").selectExpr(
        "*", f"{_DOCUMENT_KEY} AS document"
    )

    spark = docs.sparkSession
    num_writers = max(
        spark.sparkContext.defaultParallelism,
        get_target_parallelism(spark) // _PARTITIONS_PER_FILE,
    )
    with workspace(spark, "lines") as materialize, overridden(
        spark, _FAST_PARQUET_CONF | _SMALL_ROW_GROUP_CONF
    ):
        lines = materialize(_distinct_lines(keyed_docs).coalesce(num_writers))
        num_lines = lines.count()
        duplicates = _find_near_duplicate_lines(lines, min_similarity, materialize)
        with overridden(spark, _HASH_AGGREGATE_CONF):
            retained_lines = stored(
                _get_retained_lines(lines, duplicates).coalesce(
                    _target_file_count(spark, num_lines)
                )
            )

    line_numbers_sql = "slice(sequence(0, size(lines)), 1, size(lines))"
    removable_sql = f"array_except({line_numbers_sql}, coalesce(staying, array()))"
    retained_sql = f"transform(array_except({line_numbers_sql}, removed_lines), number -> lines[number])"
    annotated_docs = (
        keyed_docs.join(retained_lines, "document", "left")
        .withColumn("lines", F.expr(r"coalesce(split(in_text, '\n'), array())"))
        .withColumn(
            "removed_lines",
            F.expr(f"filter({removable_sql}, it -> lines[it] RLIKE {WORD_PATTERN})"),
        )
    )
    return restore_input_columns(
        annotated_docs,
        n_lines=F.expr("bigint(size(lines))"),
        removed_lines=F.col("removed_lines"),
        kept_text=F.expr(
            rf"IF(size(removed_lines) = 0, in_text, array_join({retained_sql}, '\n'))"
        ),
    ).coalesce(estimate_task_count(spark, num_lines))


def _target_file_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of task-sized files needed for `num_rows`, regardless of the core count."""
    return max(math.ceil(num_rows / limit(spark, TASK_ROWS)), 1)


def _distinct_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank `line` with its first occurrence (`place`) and a unique `id`.

    Other ASCII whitespace characters within a line are replaced with spaces.
    """
    # Searching bytes is faster than searching strings.
    has_control_whitespace = " OR ".join(
        f"contains(binary(in_text), X'{byte:02X}')" for byte in b"\t\v\f\r"
    )
    text_sql = rf"IF({has_control_whitespace}, regexp_replace(in_text, r'[\t\x0B\f\r]', ' '), in_text)"
    return (
        with_columns_computed_once(keyed_docs, owner="document")
        .selectExpr(
            "owner AS document",
            rf"posexplode(split({text_sql}, '\n')) AS (number, line)",
        )
        .filter("trim(line) != ''")
        .groupBy(F.xxhash64("line").alias("sort_key"), "line")
        .agg(F.expr("min(struct(document, number)) AS place"))
        .selectExpr("line", "place", "monotonically_increasing_id() AS id")
    )


def _get_retained_lines(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the line numbers of the first occurrences in each document, excluding `duplicates`."""
    combined = lines.select("place.document.*", "place.number").unionByName(
        duplicates.selectExpr("place.document.*", "place.number AS matched"),
        allowMissingColumns=True,
    )
    retained_numbers = F.expr(
        "array_except(collect_list(number), collect_list(matched)) AS staying"
    )
    num_partitions = get_target_parallelism(lines.sparkSession)
    grouped = (
        combined.repartition(num_partitions, "id", "tie")
        .groupBy("id", "tie")
        .agg(retained_numbers)
    )
    return grouped.selectExpr("struct(id, tie) AS document", "staying")


def _find_near_duplicate_lines(
    lines: DataFrame, min_similarity: Fraction, materialize: Materializer
) -> DataFrame:
    """Return the `id` and `place` of the distinct lines that are similar to an earlier line."""
    spark = lines.sparkSession
    grades, hot_grade = _compute_frequency_grades(lines, materialize)
    candidates = _filter_candidate_postings(
        _build_prefix_postings(lines, grades, min_similarity), min_similarity, hot_grade
    )
    candidates = candidates.selectExpr(
        "*", "min_by(token, position) OVER (PARTITION BY id) AS rarest"
    )
    candidates = materialize(
        candidates.coalesce(_target_file_count(spark, lines.count()))
    )
    num_postings = candidates.count()
    num_files = _target_file_count(spark, num_postings)
    candidate_lines = materialize(
        build_key_filter(candidates, "id")(lines, "semi").repartition(num_files)
    )
    postings = _prune_redundant_postings(candidates).join(
        candidate_lines.select("id", "place"), "id"
    )
    probe_order = F.expr(f"floor(pmod(xxhash64(place), {2**40}) / {2**40} * listed)")
    postings = with_file_coalescing(materialize, num_postings, shuffle=False)(
        postings.withColumn("turn", probe_order)
    )

    max_list_size = postings.agg(F.max("listed")).first()[0] or 0
    duplicates = lines.select("id", "place").limit(0)
    round_start = 0
    round_end = _FIRST_WAVE
    while round_start < max_list_size:
        probes = postings.filter(f"listed > {round_start}").join(
            duplicates, "id", "anti"
        )
        targets = postings.filter(f"turn >= {round_start} AND turn < {round_end}")
        pairs = (
            probes.alias("x")
            .join(targets.alias("y"), "token")
            .filter(f"{_candidate_condition(min_similarity)} AND y.place < x.place")
            .selectExpr(
                "x.id AS later",
                "x.place",
                "y.id AS earlier",
                "x.size + y.size AS sizes",
            )
            .distinct()
        )
        duplicates = duplicates.union(
            materialize(
                _verify_pairs(pairs, candidate_lines, min_similarity).repartition(
                    num_files
                )
            )
        )
        round_start = round_end
        round_end = round_end * _WAVE_GROWTH
    return duplicates


def _compute_frequency_grades(
    lines: DataFrame, materialize: Materializer
) -> tuple[Column, int]:
    """Return an array with the log-frequency grade of each hash slot, and the hot-key grade.

    Each entry is the midpoint of its grade's token range, so that a signed hash can be added to it.
    Words at or above the hot-key grade could exceed one task's share of the postings.
    """
    spark = lines.sparkSession
    # Every task emits counts for nearly all slots, so fewer, larger tasks shuffle less data.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_target_parallelism(spark) // 4
    )
    words = lines.coalesce(num_partitions).selectExpr(
        "explode(split(line, ' ')) AS word"
    )
    slots = words.selectExpr(f"hash(word) & {2**_SLOT_BITS - 1}L AS slot")
    slot_counts = (
        slots.groupBy("slot")
        .count()
        .join(spark.range(2**_SLOT_BITS).toDF("slot"), "slot", "right")
    )
    packed_grade_sql = (
        f"slot * 256 + floor({_GRADES_PER_DOUBLING} * log2(nvl(count, 1)))"
    )
    midpoint_sql = f"shiftleft(2 * (it % 256) + 1, {_HASH_BITS - 1})"
    grades_sql = (
        f"transform(sort_array(collect_list({packed_grade_sql})), it -> {midpoint_sql})"
    )
    with overridden(
        spark, {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": _SLOT_BITS}
    ):
        word_stats = materialize(
            slot_counts.selectExpr(f"{grades_sql} AS grades", "sum(count) AS words")
        )
    postings_per_task = (
        (word_stats.select("words").first()[0] or 0)
        / 10
        / get_target_parallelism(spark)
    )
    hot_grade = _GRADES_PER_DOUBLING * math.log2(
        max(limit(spark, HOT_KEY_ROWS), postings_per_task)
    )
    return word_stats.select("grades").scalar(), math.floor(hot_grade)


def _build_prefix_postings(
    lines: DataFrame, grades: Column, min_similarity: Fraction
) -> DataFrame:
    """Return one row per prefix `token`, with its `position` and the line's `size` and bitmaps.

    A token packs a word's frequency grade above its hash, so tokens sort rarest first. Words with
    colliding hashes are still counted separately. Each word toggles one of the 64 bits in `bits`,
    since shift amounts wrap around. For long lines, `upper` records the toggles from one half of
    the hash space, which extends the bitmap to 128 bits.
    """
    hashes_sql = (
        "transform(array_except(split(line, ' '), array('')), word -> hash(word))"
    )
    tokens_sql = (
        f"transform(codes, code -> nvl(grades[code & {2**_SLOT_BITS - 1}], 0) + code)"
    )
    bitmap_template = "aggregate(codes, 0L, (bits, code) -> {})"
    toggle_sql = "bits ^ shiftleft(1L, code)"
    upper_sql = bitmap_template.format(f"IF(code < 0, {toggle_sql}, bits)")
    prefix_length_sql = f"int(size * {min_similarity.denominator - min_similarity.numerator} DIV {min_similarity.denominator}) + 1"
    summary_sql = (
        f"array(struct({tokens_sql} AS tokens, {bitmap_template.format(toggle_sql)} AS bits, "
        f"IF(size(codes) > {_LONG_LINE}, {upper_sql}, NULL) AS upper))"
    )
    return (
        # The array is used once, directly above a scan, so Spark indexes it without a per-row copy.
        lines.withColumn("grades", grades)
        # A single expression reuses the hashes across passes without serializing them into a row.
        .selectExpr("id", f"{let('codes', hashes_sql, summary_sql)} AS summary")
        .selectExpr("id", "inline_outer(summary)")
        .selectExpr("id", "tokens", "bigint(size(tokens)) AS size", "bits", "upper")
        .selectExpr(
            "*",
            f"posexplode(slice(sort_array(tokens), 1, {prefix_length_sql})) AS (position, token)",
        )
        .drop("tokens")
    )


def _filter_candidate_postings(
    postings: DataFrame, min_similarity: Fraction, hot_grade: int
) -> DataFrame:
    """Return the postings that belong to at least one candidate pair.

    The first common word of two similar lines falls within an even shorter prefix of the shorter
    line. Those postings are probed first, and the few that match are then used to select both sides
    of each pair. Postings of hot keys (words too frequent for one task) are salted into negative
    tokens and bypass the filters.
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    is_cold_key = f"token < {hot_grade << _HASH_BITS}"
    salt_sql = f"IF({is_cold_key}, 0, xxhash64(id) & {~_LIST_MASK} | {-(2**63)})"
    salted = postings.withColumn("token", F.expr(f"token & {_LIST_MASK} | {salt_sql}"))
    # Referencing the partition id in the flag prevents filters and joins from being pushed below
    # the shuffle, so all three consumers reuse the same exchange.
    salted = salted.repartition(
        get_target_parallelism(postings.sparkSession), "token"
    ).selectExpr(
        "*",
        "token < 0 AND spark_partition_id() >= 0 AS is_hot",
        f"{denominator + numerator}L * position <= {denominator - numerator} * size AS leads",
    )

    def semi_join_candidates(
        probes: DataFrame, targets: DataFrame, extra_condition: str = "true"
    ) -> DataFrame:
        condition = f"x.token = y.token AND (x.is_hot OR {_candidate_condition(min_similarity)} AND {extra_condition})"
        return probes.alias("x").join(targets.alias("y"), F.expr(condition), "semi")

    prefix_matches = semi_join_candidates(
        salted.filter("is_hot OR leads"), salted.hint("merge"), "x.id != y.id"
    )
    candidates = semi_join_candidates(
        salted, prefix_matches.hint("shuffle_hash")
    ).select(postings.columns)
    return candidates.withColumn("token", F.expr(f"token & {_LIST_MASK}")).repartition(
        "id"
    )


def _prune_redundant_postings(postings: DataFrame) -> DataFrame:
    """Drop redundant posting lists and add the size of each remaining list as `listed`.

    A list is redundant if all of its lines have the same other token as their `rarest`. They are
    then also paired under that token, at lower positions, where no filter is stricter. That token's
    list is never dropped.
    """
    list_stats = postings.groupBy("token").agg(
        F.expr("count(*) AS listed"),
        F.expr("min(rarest) != max(rarest) OR min(rarest) = token AS is_needed"),
    )
    return join_totals(
        postings.drop("rarest"),
        list_stats.filter("is_needed").drop("is_needed"),
        "token",
    )


def _candidate_condition(min_similarity: Fraction) -> str:
    """Build the SQL predicate that filters candidate pairs of postings `x` and `y`.

    Similar lines always satisfy it at their first common word.
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    total_size = "(x.size + y.size)"
    bits_xor = "x.bits ^ y.bits"
    upper_xor = "x.upper ^ y.upper"
    bitmap_filter, wide_bitmap_filter = (
        f"{denominator + numerator} * {hamming_distance} <= {denominator - numerator} * {total_size}"
        for hamming_distance in (
            f"bit_count({bits_xor})",
            f"nvl(bit_count({upper_xor}) + bit_count({bits_xor} ^ {upper_xor}), 0)",
        )
    )
    length_filter = f"{denominator} * x.size >= {numerator} * y.size AND {denominator} * y.size >= {numerator} * x.size"
    max_overlap = "least(x.size - x.position, y.size - y.position)"
    positional_filter = (
        f"{denominator + numerator} * {max_overlap} >= {numerator} * {total_size}"
    )
    # This is implied by the bitmap and length filters, but rejects most pairs more cheaply.
    prefilter = (
        f"{numerator}D * bit_count({bits_xor}) <= {denominator - numerator}D * x.size"
    )
    return f"{prefilter} AND {bitmap_filter} AND {length_filter} AND {positional_filter} AND {wide_bitmap_filter}"


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the later line of each pair whose exact Jaccard similarity meets `min_similarity`."""
    texts = lines.select("id", "line").filter("line IS NOT NULL").hint("merge")
    text_pairs = pairs.join(texts.alias("x"), F.expr("x.id = later"))
    text_pairs = text_pairs.join(texts.alias("y"), F.expr("y.id = earlier"))
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    overlap_sql = "size(array_remove(array_intersect(split(x.line, ' '), split(y.line, ' ')), ''))"
    return text_pairs.filter(
        f"{denominator + numerator}L * {overlap_sql} >= {numerator} * sizes"
    ).select("x.id", "place")
