"""Brute-force reference implementations of the corpus operators, over (doc_id, text, source)."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import combinations, groupby

Documents = Sequence[tuple]


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, width: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def covered_positions(starts: Iterator[int], width: int) -> set[int]:
    return {start + offset for start in starts for offset in range(width)}


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def dedup_substrings(docs: Documents, length: int) -> Iterator[tuple]:
    """Remove substrings of `length` bytes that also occur in a document with a smaller id.

    Yields (doc_id, removed spans, remaining bytes).
    """
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, _ in docs]
    min_rank: dict[bytes, float] = {}
    for doc_id, text in sorted(encoded_docs, key=lambda doc: -rank(doc[0])):
        min_rank |= dict.fromkeys(sliding_windows(text, length), rank(doc_id))
    for doc_id, text in encoded_docs:
        starts = (
            pos
            for pos, ngram in enumerate(sliding_windows(text, length))
            if min_rank[ngram] < rank(doc_id)
        )
        removed = covered_positions(starts, length)
        yield doc_id, positions_to_spans(removed), bytes(
            byte for pos, byte in enumerate(text) if pos not in removed
        )


def dedup_passages(docs: Documents, width: int) -> Iterator[tuple]:
    """Remove every word n-gram that occurs more than once in the corpus.

    Yields (doc_id, word count, removed spans, remaining text).
    """
    counts = Counter(
        ngram for _, text, _ in docs for ngram in sliding_windows(words(text), width)
    )
    for doc_id, text, _ in docs:
        tokens = words(text)
        removed = covered_positions(
            (
                pos
                for pos, ngram in enumerate(sliding_windows(tokens, width))
                if counts[ngram] > 1
            ),
            width,
        )
        deduped_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        )
        yield doc_id, len(tokens), positions_to_spans(removed), deduped_text


def dedup_similar_lines(docs: Documents, threshold: float) -> Iterator[tuple]:
    """Remove lines whose Jaccard similarity to an earlier line is at least `threshold`.

    `docs` must already be sorted. Yields (doc_id, removed line numbers, remaining text).
    """
    inverted_index: dict[str, set[frozenset]] = defaultdict(set)
    results = {}
    for doc_id, text in dict.fromkeys(doc[:2] for doc in docs):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            tokens = frozenset(words(line))
            candidates = set().union(*(inverted_index[word] for word in tokens))
            if any(
                len(tokens & other) / len(tokens | other) >= threshold
                for other in candidates
            ):
                removed.append(line_no)
            for word in tokens:
                inverted_index[word].add(tokens)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = doc_id, removed, text and deduped_text
    return (results[doc[:2]] for doc in docs)


def find_benchmark_hits(
    docs: Documents, benchmark_items: Sequence[tuple], width: int
) -> Iterator[tuple]:
    """Find n-gram overlaps between documents and benchmark items.

    Yields (doc_id, token count, matched spans, matched item ids, contamination flag).
    """

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if tokens := tokenize(text):
            for ngram in sliding_windows(tokens, min(width, len(tokens))):
                item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text, _ in docs:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), positions_to_spans(hit_positions), sorted(
            item_ids
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)


def compute_quality_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 5))
    repeated = covered_positions(
        (
            pos
            for pos, ngram in enumerate(sliding_windows(tokens, 5))
            if counts[ngram] > 1
        ),
        5,
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def cluster_near_duplicates(
    docs: Documents, threshold: float = 0.8, idf_power: float = 0.5
) -> list:
    """Return the smallest doc_id in each document's connected component.

    Two documents are linked if their weighted Jaccard similarity is at least `threshold`.
    """
    tokenized_docs = [
        words((text or "").encode().lower().decode()) for _, text, _ in docs
    ]
    counts = [
        Counter(sliding_windows(tokens, min(5, len(tokens))))
        for tokens in tokenized_docs
    ]
    inverted_index = defaultdict(list)
    for doc_index, shingles in enumerate(counts):
        for shingle in shingles:
            inverted_index[shingle].append(doc_index)
    idf = {
        shingle: 1 + math.log((1 + len(docs)) / (1 + len(postings)))
        for shingle, postings in inverted_index.items()
    }

    def sum_weights(shingles: Counter) -> float:
        return sum(
            count * idf[shingle] ** idf_power for shingle, count in shingles.items()
        )

    totals = list(map(sum_weights, counts))
    clusters = [{doc_index} for doc_index in range(len(docs))]
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for postings in posting_lists for pair in combinations(postings, 2)
    }:
        overlap = sum_weights(counts[a] & counts[b])
        if (
            overlap / (totals[a] + totals[b] - overlap) >= threshold
            and a not in clusters[b]
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return [
        min((docs[member][0] for member in cluster), key=rank) for cluster in clusters
    ]
