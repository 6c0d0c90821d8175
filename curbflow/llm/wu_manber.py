"""Wu-Manber multi-pattern search (1994), with word IDs as the alphabet.

A window slides over the text, and its last block of words is looked up in a shift table that gives
how far the window can advance without skipping a match. When the shift is zero, the block's hash
selects a bucket of candidate patterns, which are compared directly. The scan is vectorized: the
text is split into lanes that advance together, so the loop iterates over steps, not positions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from curbflow.llm.text_arrays import GOLDEN_RATIO_64, expand_segments, mix

_BLOCK_WORDS = 2
_LANE_WORDS = 256


class Patterns(NamedTuple):
    """Distinct equal-length patterns, `words[starts[i]:starts[i] + length]`, sorted by `keys`.

    A key's high bits are the hash of the pattern's last block, which identifies its bucket. The
    low bits hash the whole pattern, so large buckets can be binary searched instead of scanned.
    """

    words: np.ndarray
    starts: np.ndarray
    length: int
    keys: np.ndarray
    shifts: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, starts: np.ndarray, length: int
    ) -> tuple[Patterns, np.ndarray]:
        """Index the windows of `words` at `starts`; return the tables and their pattern IDs."""
        bits = max(16, (8 * len(starts)).bit_length())
        windows = words[starts[:, None] + np.arange(length)]
        _, unique_idx, pattern_ids = np.unique(
            windows, axis=0, return_index=True, return_inverse=True
        )
        keys = _pattern_keys(words, starts[unique_idx], length, bits)
        order = np.argsort(keys)

        max_shift = length - min(_BLOCK_WORDS, length) + 1
        shifts = np.full(1 << bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            shifts[_hash_last_block(words, starts + length - shift, length, bits)] = (
                shift
            )
        patterns = cls(words, starts[unique_idx][order], length, keys[order], shifts)
        return patterns, np.argsort(order)[pattern_ids]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches in `text` as (position, pattern ID)."""
        positions = self.stops(text)
        keys = _pattern_keys(text, positions, self.length, self._bits())
        lower, upper = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        candidate_idx, offset = expand_segments(upper - lower)
        positions = positions[candidate_idx]
        pattern_ids = lower[candidate_idx] + offset
        for offset in range(self.length):
            is_match = (
                text[positions + offset]
                == self.words[self.starts[pattern_ids] + offset]
            )
            positions = positions[is_match]
            pattern_ids = pattern_ids[is_match]
        return positions, pattern_ids

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match positions, which the shift table cannot rule out."""
        ends = np.arange(self.length, len(text) + 1, _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, len(text) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self.shifts[
                _hash_last_block(text, ends, self.length, self._bits())
            ]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends) - self.length

    def _bits(self) -> int:
        return len(self.shifts).bit_length() - 1


def _hash(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = hashes * GOLDEN_RATIO_64 + words[starts + offset].astype(np.uint64)
    return mix(hashes)


def _hash_last_block(
    words: np.ndarray, ends: np.ndarray, length: int, bits: int
) -> np.ndarray:
    block_size = min(_BLOCK_WORDS, length)
    return _hash(words, ends - block_size, block_size) >> (64 - bits)


def _pattern_keys(
    words: np.ndarray, starts: np.ndarray, length: int, bits: int
) -> np.ndarray:
    bucket = _hash_last_block(words, starts + length, length, bits)
    return bucket << (64 - bits) | _hash(words, starts, length) >> bits
