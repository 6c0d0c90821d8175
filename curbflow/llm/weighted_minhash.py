"""Word shingling, consistent weighted sampling (weighted MinHash) and weighted Jaccard similarity.

The sampling follows Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching"
(2010): two weighted sets draw the same sample with a probability equal to their weighted Jaccard
similarity.
"""

from __future__ import annotations

import numpy as np

from curbflow.llm.text_arrays import (
    GOLDEN_RATIO_64,
    Texts,
    expand_segments,
    mix,
    lengths_to_offsets,
    window_hashes,
    window_mask,
)

# Sample shingles in batches of this size so that their random numbers fit in the CPU cache.
_BATCH_SIZE = 256


def shingle_counts(
    texts: Texts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of `width` words as (text index, fingerprint, count).

    ASCII letters are lowercased. A shorter or empty text is padded to a single shingle.
    """
    words = texts.lower().words()
    lengths = np.diff(words.offsets)
    padding = np.maximum(width - lengths, 0)
    padded = np.insert(words.letters.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingles = window_hashes(padded, width)[
        window_mask(lengths_to_offsets(lengths + padding), width)
    ]
    text_ids, _ = expand_segments(lengths + padding - width + 1)
    pair_keys = shingles + text_ids.astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(pair_keys)
    run_starts = np.flatnonzero(np.append(True, np.diff(pair_keys[order]) != 0))
    return (
        text_ids[order[run_starts]],
        shingles[order[run_starts]],
        np.diff(run_starts, append=len(order)),
    )


def consistent_samples(
    shingles: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Draw `count` independent samples of a weighted set, each a hash of (shingle, level)."""
    streams = np.arange(1, 6, dtype=np.uint64)[:, None, None] * GOLDEN_RATIO_64
    factors = (
        mix(streams + np.arange(count, dtype=np.uint64)[:, None]).astype(np.uint32) | 1
    )
    min_scores = np.full(count, np.inf)
    samples = np.zeros(count, np.uint64)
    sample_idx = np.arange(count)
    for offset in range(0, len(shingles), _BATCH_SIZE):
        batch = shingles[offset : offset + _BATCH_SIZE]
        # Five uniform values in (0, 1), determined only by the sample index and the shingle.
        uniform = (mix(streams + batch).astype(np.uint32) * factors >> 8 | 1).astype(
            np.float32
        )
        uniform *= 2**-24
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        log_weights = np.log(weights[offset : offset + _BATCH_SIZE]).astype(np.float32)
        levels = np.floor(log_weights / step + uniform[4])
        scores = np.log(scale) - step * (levels - uniform[4] + 1)
        min_idx = scores.argmin(axis=1)
        candidates = batch[min_idx] + mix(
            levels[sample_idx, min_idx].astype(np.int64).view(np.uint64)
        )
        samples = np.where(
            scores[sample_idx, min_idx] < min_scores, candidates, samples
        )
        min_scores = np.minimum(scores[sample_idx, min_idx], min_scores)
    return samples


def band_keys(
    shingles: np.ndarray, weights: np.ndarray, num_bands: int, band_size: int
) -> np.ndarray:
    """Return one LSH key per band of `band_size` samples, salted with the band index."""
    samples = consistent_samples(shingles, weights, num_bands * band_size)
    keys = window_hashes(samples, band_size)[::band_size] + np.arange(
        num_bands, dtype=np.uint64
    )
    return keys.view(np.int64)


def intersection_weight(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the weighted Jaccard numerator: the sum of each shared shingle's minimum weight."""
    _, idx, other_idx = np.intersect1d(
        shingles, other_shingles, assume_unique=True, return_indices=True
    )
    return float(np.minimum(weights[idx], other_weights[other_idx]).sum())
