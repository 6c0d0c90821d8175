"""Vectorized splitting, hashing and slicing of texts packed into a single NumPy array."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

WHITE_SPACE = b" \t\n\v\f\r"

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Positions per batch in sliding-window operations, sized to fit in the CPU cache.
_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Texts:
    """The concatenated UTF-8 bytes of texts. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of an Arrow string or binary column, treating nulls as empty."""
        array = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def words(self, separators: bytes = WHITE_SPACE) -> Words:
        """Split each text into words: maximal runs of bytes not in `separators`."""
        lookup_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(lookup_table), bool)
        is_boundary = np.diff(in_word, prepend=False, append=False)
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        word_texts = Texts(self.data[in_word], lengths_to_offsets(ends - starts))
        return Words(word_texts, starts, ends, np.searchsorted(starts, self.offsets))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract possibly overlapping byte ranges as an Arrow binary array."""
        views = pa.LargeListViewArray.from_arrays(
            starts, ends - starts, pa.array(self.data)
        )
        return Texts(
            views.flatten().to_numpy(), lengths_to_offsets(ends - starts)
        ).to_arrow()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each text, reading eight bytes at a time."""
        lengths = np.diff(self.offsets)
        text_indices, block_indices = expand_segments((lengths + 7) // 8)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        unaligned = np.ndarray(len(self.data), "<u8", padded, strides=1)
        excess_bytes = np.maximum(
            8 * block_indices + 8 - lengths[text_indices], 0
        ).astype(np.uint64)
        blocks = unaligned[self.offsets[text_indices] + 8 * block_indices] << (
            8 * excess_bytes
        )
        hashes = lengths.astype(np.uint64)
        np.add.at(
            hashes,
            text_indices,
            mix(blocks + (block_indices + 1).astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        array = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return array.cast(pa.binary())


@dataclass(frozen=True)
class Words:
    """Tokenized `Texts`: the words, their source byte ranges and each text's word `offsets`."""

    letters: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint byte or word ranges over texts that start at `offsets`."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def union(cls, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> Spans:
        """Merge overlapping or adjacent ranges within each text."""
        starts, ends = np.sort(starts), np.sort(ends)
        text_indices = find_segment_indices(starts, offsets)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return cls(
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
            text_indices[is_span_start],
            offsets,
        )

    def mask(self) -> np.ndarray:
        """Return a boolean mask of the positions covered by a span."""
        return _range_mask(self.starts, self.ends, self.offsets[-1])

    def sizes(self) -> np.ndarray:
        """Count the positions covered by spans in each text."""
        sums = np.bincount(self.owners, self.ends - self.starts, len(self.offsets) - 1)
        return sums.astype(np.int64)

    def to_arrow(self) -> pa.Array:
        """Convert to a `SPANS_TYPE` column with positions relative to the start of each text."""
        text_starts = self.offsets[self.owners]
        spans = pc.make_struct(
            self.starts - text_starts,
            self.ends - text_starts,
            field_names=["start", "end"],
        )
        return to_list_array(
            spans, np.searchsorted(self.owners, np.arange(len(self.offsets)))
        )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each element's segment index and offset within that segment."""
    segment_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - lengths_to_offsets(lengths)[segment_indices],
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices of about `target_bytes` each, keeping longer texts whole."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of `width` fits within one text."""
    starts = offsets[:-1]
    return _range_mask(starts, np.maximum(offsets[1:] - width + 1, starts), offsets[-1])


def find_runs(labels: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive bounds of each maximal run of equal labels where `mask` is true."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1] & (labels[1:] == labels[:-1])
    return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
        mask & ~continues_run[1:]
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit rolling hash of the window starting at each position, or 0 if incomplete."""

    def combine_hashes(
        left: np.ndarray, right: np.ndarray, right_width: int
    ) -> np.ndarray:
        return left * pow(GOLDEN_RATIO_64, right_width, 2**64) + right

    return _reduce_windows(values, width, combine_hashes, mix)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the window starting at each position, or 0 if incomplete."""
    return _reduce_windows(
        values, width, lambda left, right, _: np.minimum(left, right), np.asarray
    )


def _reduce_windows(
    values: np.ndarray, width: int, combine: Callable, finalize: Callable
) -> np.ndarray:
    """Reduce each sliding window with an associative `combine`, doubling the width at each step."""
    result = np.zeros(len(values), np.uint64)
    for start in range(0, len(values) - width + 1, _BATCH_SIZE):
        acc = batch = values[start : start + _BATCH_SIZE + width - 1].astype(np.uint64)
        acc_width = 1
        for bit in f"{width:b}"[1:]:
            acc = combine(acc[:-acc_width], acc[acc_width:], acc_width)
            acc_width = 2 * acc_width
            if bit == "1":
                acc = combine(acc[:-1], batch[acc_width:], 1)
                acc_width = acc_width + 1
        result[start : start + len(acc)] = finalize(acc)
    return result


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    lengths = np.diff(np.stack([starts, ends], axis=1).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
