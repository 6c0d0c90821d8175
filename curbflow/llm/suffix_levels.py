"""A log-structured index of suffix arrays over one shard's text.

Suffixes are added in batches. Each batch is sorted into its own suffix array, looked up in every
existing level in sorted order, and added as a new level. Levels built from the same number of
batches are merged, like carries in a binary counter, so n batches produce at most log2(n) + 1
levels and each suffix is moved at most log2(n) times.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Level:
    """A suffix array and the unique fixed-length prefixes it is sorted by."""

    suffixes: np.ndarray
    prefixes: np.ndarray
    batches: int = 1

    def scan(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted `prefixes` and return a match mask and the matching suffixes."""
        indices = np.minimum(
            np.searchsorted(self.prefixes, prefixes), len(self.prefixes) - 1
        )
        is_match = self.prefixes[indices] == prefixes
        return is_match, self.suffixes[indices[is_match]]

    def merge(self, other: Level) -> Level:
        """Merge two levels. A stable sort of two sorted runs takes a single merge pass."""
        prefixes = np.concatenate([self.prefixes, other.prefixes])
        order = np.argsort(prefixes, kind="stable")
        suffixes = np.concatenate([self.suffixes, other.suffixes])
        return Level(suffixes[order], prefixes[order], self.batches + other.batches)


class SuffixFamily:
    """An index that maps each suffix to the earliest suffix with the same first `depth` bytes."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._prefixes = np.ndarray(
            max(len(text) - depth + 1, 0), f"S{depth}", text, strides=1
        )
        self.levels: list[Level] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and return each one's earliest match, or itself if none."""
        prefixes, first_indices, inverse_indices = np.unique(
            self._prefixes[suffixes], return_index=True, return_inverse=True
        )
        earliest = suffixes[first_indices]
        is_new = np.ones(len(prefixes), bool)
        for level in self.levels:
            is_match, matched_suffixes = level.scan(prefixes)
            earliest[is_match], is_new[is_match] = matched_suffixes, False
        if is_new.any():
            self._push(Level(earliest[is_new], prefixes[is_new]))
        return earliest[inverse_indices]

    def _push(self, level: Level) -> None:
        while self.levels and self.levels[-1].batches == level.batches:
            level = self.levels.pop().merge(level)
        self.levels.append(level)
