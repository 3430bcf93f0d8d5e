"""Similarity self-join over a bounded number of shingle sets, using a bitmap signature tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from ledgerlens.llm.arrays import parent_indices
from ledgerlens.llm.shingles import ShingleSets

FAN_OUT = 4
BITS_PER_SHINGLE = 8
WORDS_PER_STEP = 2**15

Pairs = tuple[np.ndarray, np.ndarray]

_CHILD_PAIRS = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)


@dataclass(frozen=True)
class _TreeLevel:
    """One tree level, stored as parallel arrays. Each node summarises the sets in its subtree.

    `bitmaps` has a bit set for every shingle that one of those sets shares with any other set.
    `hidden` is the maximum number of shared shingles that any of them loses to bit collisions.
    """

    bitmaps: np.ndarray
    hidden: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _TreeLevel:
        child_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return _TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.maximum.reduceat(self.hidden, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return whether each node pair's upper bound on Jaccard similarity meets the threshold."""
        shared_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            1, dtype=np.int64
        )
        max_overlap = shared_bits + np.minimum(self.hidden[left], self.hidden[right])
        max_overlap = np.minimum(
            max_overlap, np.minimum(self.largest[left], self.largest[right])
        )
        return _meets_threshold(
            max_overlap, self.smallest[left] + self.smallest[right], threshold
        )


def _meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _are_similar(one: np.ndarray, other: np.ndarray, threshold: Fraction) -> bool:
    overlap = len(np.intersect1d(one, other, assume_unique=True))
    return _meets_threshold(overlap, len(one) + len(other), threshold)


def _build_leaves(sets: ShingleSets) -> tuple[_TreeLevel, bool]:
    """Return the leaf level (one node per set) and whether its bitmaps are collision-free.

    Bits are assigned in descending order of shingle frequency, wrapping around the bitmap width.
    """
    _, shingle_ids, counts = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    shared_ids = np.flatnonzero(counts > 1)
    width = 64 * (
        min(len(shared_ids), BITS_PER_SHINGLE * len(sets.hashes) // len(sets)) // 64 + 1
    )
    shingle_to_bit = np.full(len(counts), -1)
    shingle_to_bit[shared_ids[np.argsort(-counts[shared_ids])]] = (
        np.arange(len(shared_ids)) % width
    )
    shared_positions = np.flatnonzero(shingle_to_bit[shingle_ids] >= 0)
    set_indices = parent_indices(sets.offsets)[shared_positions]
    flags = np.zeros((len(sets), width), bool)
    flags[set_indices, shingle_to_bit[shingle_ids[shared_positions]]] = True
    collisions = np.bincount(set_indices, minlength=len(sets)) - np.count_nonzero(
        flags, axis=1
    )
    bitmaps = np.packbits(flags, axis=1).view(np.uint64)
    return (
        _TreeLevel(bitmaps, collisions, sets.sizes, sets.sizes),
        len(shared_ids) <= width,
    )


def _shared_label_ids(labels: np.ndarray) -> np.ndarray:
    """Map labels shared by multiple sets to integer ids, and all other labels to -1."""
    _, label_ids, counts = np.unique(labels, return_inverse=True, return_counts=True)
    return np.where(counts[label_ids] > 1, label_ids, -1)


class _SignatureTree:
    """A tree whose leaves are the non-empty sets in `order`, with one label per `labels` array.

    Two sets that share a label in any of the arrays are never paired.
    """

    def __init__(self, sets: ShingleSets, *labels: np.ndarray):
        # Sets with the same min-hash tend to be similar, so grouping them keeps parent bounds tight.
        self.order = np.lexsort(
            (
                sets.sizes,
                sets.hashes[sets.offsets[:-1]],
                *map(_shared_label_ids, labels),
            )
        )
        self.sets, self.labels = sets.take(self.order), [
            label_array[self.order] for label_array in labels
        ]
        leaves, self.is_exact = _build_leaves(self.sets)
        self.levels = [leaves]
        while len(self.levels[-1].bitmaps) > 1:
            self.levels.append(self.levels[-1].parents())

    def candidates(self, threshold: Fraction) -> Iterator[Pairs]:
        """Yield candidate leaf pairs in bounded batches.

        The tree is traversed against itself. A node pair is pruned if its maximum overlap is too
        small, or if all its sets share a label. Callers may merge labels during iteration.
        """
        batch_size = WORDS_PER_STEP // self.levels[0].bitmaps.shape[1] + 1
        stack = [(len(self.levels) - 1, np.array([0]), np.array([0]))]
        while stack:
            height, left, right = stack.pop()
            left, right = self._apart(height, left, right)
            is_candidate = self.levels[height].may_link(left, right, threshold)
            left = left[is_candidate]
            right = right[is_candidate]
            if height == 0:
                yield left, right
                continue
            left = (FAN_OUT * left[:, None] + _CHILD_PAIRS[0]).ravel()
            right = (FAN_OUT * right[:, None] + _CHILD_PAIRS[1]).ravel()
            n_children = len(self.levels[height - 1].bitmaps)
            valid_indices = np.flatnonzero((left <= right) & (right < n_children))
            for start in range(0, len(valid_indices), batch_size):
                batch_indices = valid_indices[start : start + batch_size]
                stack.append((height - 1, left[batch_indices], right[batch_indices]))

    def _apart(self, height: int, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Keep the node pairs whose subtrees span more than one label in every label array."""
        leaf_starts = np.arange(0, len(self.sets), FAN_OUT**height)
        for labels in self.labels:
            min_label = np.minimum.reduceat(labels, leaf_starts)
            max_label = np.maximum.reduceat(labels, leaf_starts)
            labels_differ = np.minimum(min_label[left], min_label[right]) < np.maximum(
                max_label[left], max_label[right]
            )
            left = left[labels_differ]
            right = right[labels_differ]
        return left, right


def merge_similar(
    sets: ShingleSets, cluster_ids: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge clusters linked by similar sets, returning each non-empty set's lowest connected id.

    Sets already in the same cluster are not compared, so a large group of near-duplicates costs
    about one exact comparison per member.
    """
    tree = _SignatureTree(sets, cluster_ids)
    sets, (cluster_ids,) = tree.sets, tree.labels
    for left, right in tree.candidates(threshold):
        for i, j in zip(left.tolist(), right.tolist()):
            pair = cluster_ids[i], cluster_ids[j]
            if pair[0] != pair[1] and _are_similar(sets[i], sets[j], threshold):
                cluster_ids[cluster_ids == max(pair)] = min(pair)
    return cluster_ids[np.argsort(tree.order)]


def find_similar_pairs(
    sets: ShingleSets, threshold: Fraction, *labels: np.ndarray
) -> Iterator[Pairs]:
    """Yield each pair of similar sets that differ in all `labels` once, in bounded batches."""
    tree = _SignatureTree(sets, np.arange(len(sets)), *labels)
    for left, right in tree.candidates(threshold):
        left, right = tree.order[left], tree.order[right]
        if not tree.is_exact:
            exact_checks = (
                _are_similar(sets[i], sets[j], threshold) for i, j in zip(left, right)
            )
            is_similar = np.fromiter(exact_checks, bool)
            left, right = left[is_similar], right[is_similar]
        yield left, right
