"""NumPy helpers for ragged arrays, stored as a flat array plus the start `offsets` of its items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def chunk_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items with at most `max_size` elements in total.

    An item larger than `max_size` gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_runs(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of equal non-zero values within each item."""
    is_boundary = np.append(change_mask(values), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(values[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    words = sliding_uint64(data)
    lengths = ends - starts

    def hash_word(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        word = words[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(mix64(word) + remaining_bytes.view(np.uint64))

    hashes = hash_word(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_words = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_words)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), extra_words)
    np.add.at(
        hashes,
        span_idx,
        hash_word(starts[span_idx] + offsets, lengths[span_idx] - offsets),
    )
    return hashes
