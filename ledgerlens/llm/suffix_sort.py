"""Multikey quicksort for the rows of a byte matrix (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.arrays import lengths_to_offsets, concat_ranges


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically as byte strings.

    Each partition is split three ways on an 8-byte token, and only rows equal to the pivot advance
    to their next token. All unsorted partitions are split in the same vectorized step.
    """
    tokens = np.zeros((len(rows), -(-rows.shape[1] // 8)), ">u8")
    tokens.view(np.uint8)[:, : rows.shape[1]] = rows
    rng = np.random.default_rng(0)
    order = np.arange(len(rows))
    start, size, depth = np.array([[0], [len(rows)], [0]])
    while (unsorted := (size > 1) & (depth < tokens.shape[1])).any():
        start = start[unsorted]
        size = size[unsorted]
        depth = depth[unsorted]
        row_idx = order[concat_ranges(start, size)]
        offsets = lengths_to_offsets(size)[:-1]
        token = tokens[row_idx, np.repeat(depth, size)].astype(np.uint64)
        pivot = np.repeat(token[offsets + rng.integers(size)], size)
        partitions = []
        for mask, depth_step in (
            (token < pivot, 0),
            (token == pivot, 1),
            (token > pivot, 0),
        ):
            count = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[concat_ranges(start, count)] = row_idx[mask]
            partitions.append((start, count, depth + depth_step))
            start = start + count
        start, size, depth = map(np.concatenate, zip(*partitions))
    return order


def common_prefix_lengths(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with `others`, pairwise or against a single row."""
    mismatches = rows != others
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        mismatches[np.arange(len(rows)), first_mismatch], first_mismatch, rows.shape[1]
    )


def sort_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and each sorted row's common prefix length with the previous row."""
    order = multikey_quicksort(rows)
    rows, lcp = rows[order], np.zeros(len(rows), np.int64)
    lcp[1:] = common_prefix_lengths(rows[1:], rows[:-1])
    return order, lcp
