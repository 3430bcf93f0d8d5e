"""Minimizer-based suffix sampling for finding duplicate substrings of a fixed length.

A *window* is a substring of the target length. Its *anchor* is the start position of its k-gram
with the lowest hash, a minimizer (Roberts et al., 2004). Identical windows have their anchors at
the same relative offset, and adjacent windows usually share an anchor. Sorting only the suffixes at
anchors, about one in 185 for 400-byte windows, is therefore enough to group all duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ledgerlens.llm.arrays import (
    ODD_MULTIPLIER,
    change_mask,
    sliding_uint64,
    lengths_to_offsets,
    find_runs,
    mix64,
)
from ledgerlens.llm.batches import byte_view

MAX_PREFIX_BYTES = 32
TIE_BREAKER_BYTES = 8
CHUNK_BYTES = 2**22

_POSITION_MASK = np.uint64(2**32 - 1)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor selection and record layout for windows of `length` bytes.

    A record holds the text `before` its `anchor` and a sort `key`: the suffix starting at the
    anchor, followed by a hash that breaks ties between equal suffixes. It represents the windows
    that start `near` to `far` bytes before the anchor. Bytes outside those windows are zeroed.
    """

    length: int

    def __post_init__(self) -> None:
        if self.length < 16:
            raise ValueError("Repeats must be at least 16 bytes long")

    @property
    def lead(self) -> int:
        """The k-gram size: the minimum number of bytes from an anchor to the end of its window."""
        return min(MAX_PREFIX_BYTES, self.length // 16 * 8)

    @property
    def reach(self) -> int:
        """The maximum number of bytes in a window before its anchor."""
        return self.length - self.lead

    @property
    def key_bytes(self) -> int:
        return self.length + TIE_BREAKER_BYTES

    @property
    def record(self) -> np.dtype:
        int_fields = [(name, "<i4") for name in ("anchor", "near", "far", "echo_end")]
        context_fields = [("before", "u1", self.reach), ("key", "u1", self.key_bytes)]
        return np.dtype([("row_key", "<u8", 2), *int_fields, *context_fields])

    def records(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield anchor records in bounded-size chunks for a batch with `row_key` and `text`."""
        data, offsets = byte_view(batch["text"])
        if len(data) < self.length:
            return
        row_keys = byte_view(batch["row_key"])[0].view("<u8").reshape(-1, 2)
        padding = np.zeros(self.length, np.uint8)
        windows = sliding_window_view(
            np.concatenate([padding, data, padding]), self.length
        )
        masks = sliding_window_view(np.concatenate([~padding, padding]), self.length)

        anchors = self._without_echoes(data, *self._anchors(data, offsets))
        chunk_size = max(1, CHUNK_BYTES // self.record.itemsize)
        for start in range(0, anchors.shape[1], chunk_size):
            doc_idx, anchor, first, last, repeat_end = anchors[
                :, start : start + chunk_size
            ]
            near = anchor - last
            far = anchor - first
            position = anchor - offsets[doc_idx]
            chunk = np.empty(len(doc_idx), self.record)
            chunk["row_key"], chunk["anchor"] = row_keys[doc_idx], position
            chunk["near"], chunk["far"] = near, far
            chunk["echo_end"] = np.maximum(repeat_end - offsets[doc_idx], 0)
            chunk["before"] = (windows[anchor] & ~masks[far])[:, self.lead :]
            chunk["key"][:, : self.length] = windows[anchor + self.length] & masks[near]
            tie_breaker = mix64(row_keys[doc_idx, 0] + position.view(np.uint64))
            chunk["key"][:, self.length :] = tie_breaker[:, None].view(np.uint8)
            yield chunk

    def _anchors(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each anchor's document index, position, and first and last window starts."""
        words = mix64(sliding_uint64(data))
        num_kgrams = len(data) - self.lead + 1
        hashes = words[:num_kgrams].copy()
        for byte_offset in range(8, self.lead, 8):
            hashes *= ODD_MULTIPLIER
            hashes += words[byte_offset : byte_offset + num_kgrams]
        # Pack the position into the low bits so the minimum also gives the leftmost argmin.
        hashes &= ~_POSITION_MASK
        hashes |= np.arange(num_kgrams, dtype=np.uint64)
        minima = _sliding_minima(hashes, self.reach + 1)

        window_limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_boundary = np.append(change_mask(minima), True)
        is_boundary[np.minimum(np.append(offsets, window_limits), len(minima))] = True
        boundaries = np.flatnonzero(is_boundary)
        doc_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        valid_runs = np.flatnonzero(boundaries[:-1] < window_limits[doc_idx])
        first = boundaries[valid_runs]
        last = boundaries[valid_runs + 1] - 1
        return (
            doc_idx[valid_runs],
            (minima[first] & _POSITION_MASK).view(np.int64),
            first,
            last,
        )

    def _without_echoes(self, data: np.ndarray, *anchors: np.ndarray) -> np.ndarray:
        """Deduplicate anchors in periodic text, which has one per period, keeping the first.

        A repeated anchor has the same windows as the previous anchor, so those windows are already
        known duplicates. Each retained anchor gets a fifth value: the end of its last repeat, or 0.
        """
        doc_idx, anchor, first, last = anchors
        period, end = last - first + 1, last + self.length
        is_repeat = ~change_mask(doc_idx, period, anchor - first)
        full_range = np.array([0, len(doc_idx)])
        for lo, hi in zip(*find_runs(is_repeat, full_range)):
            start = first[lo]
            stop = end[hi - 1]
            shift = period[lo]
            mismatches = lengths_to_offsets(
                data[start:stop] != data[start - shift : stop - shift]
            )
            is_repeat[lo:hi] = (
                mismatches[end[lo:hi] - start] == mismatches[first[lo:hi] - start]
            )
        run_starts, run_ends = find_runs(is_repeat, full_range)
        repeat_end = np.zeros_like(end)
        repeat_end[run_starts - 1] = end[run_ends - 1]
        return np.stack([*anchors, repeat_end])[:, ~is_repeat]
