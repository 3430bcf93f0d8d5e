"""Word shingle sets for documents, and signatures that similar sets are guaranteed to share."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerlens.llm import arrays
from ledgerlens.llm.batches import byte_view

COUNTER_BITS = 22
PARTS_PER_DIFFERENCE = 3
# Weight of a rare shingle within a part. The weight halves each time the frequency doubles.
RARE_WEIGHT = 64
# A bucket is frequent once its count exceeds the median by RARE_COUNT + RARE_DEVIATIONS * MAD.
RARE_COUNT, RARE_DEVIATIONS = 8, 8


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes. Set i is `hashes[offsets[i]:offsets[i + 1]]`, ascending."""

    hashes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def counters(self) -> np.ndarray:
        """The bucket index of each shingle in a fixed-size frequency table."""
        return (self.hashes & 2**COUNTER_BITS - 1).view(np.int64)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set, as two int64 columns."""
        digests = b"".join(
            xxhash.xxh3_128_digest(self[index]) for index in range(len(self))
        )
        return np.frombuffer(digests, "<i8").reshape(-1, 2)

    def take(self, indices: np.ndarray) -> ShingleSets:
        sizes = self.sizes[indices]
        hashes = self.hashes[arrays.concat_ranges(self.offsets[indices], sizes)]
        return ShingleSets(hashes, arrays.lengths_to_offsets(sizes))


def shingle_sets(texts: pa.Array, ngram_size: int) -> ShingleSets:
    """Return the distinct hashed word n-grams of each text.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than `ngram_size`
    words produces one shingle, and a blank text produces none.
    """
    data, offsets = byte_view(pc.ascii_lower(texts))
    starts, ends = arrays.find_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    padding = ngram_size - 1
    # Zero-pad each text so that a short one still fills a shingle.
    padded = np.insert(
        arrays.hash_spans(data, starts, ends), np.repeat(word_offsets[1:], padding), 0
    )
    rolling_hashes = padded[: len(padded) - padding].copy()
    for shift in range(1, ngram_size):
        rolling_hashes *= arrays.ODD_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    sizes = np.maximum(word_counts - padding, word_counts > 0)
    text_starts = word_offsets[:-1] + padding * np.arange(len(texts))
    hashes = arrays.mix64(rolling_hashes[arrays.concat_ranges(text_starts, sizes)])
    bounds = arrays.lengths_to_offsets(sizes)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = arrays.change_mask(hashes)
    is_first[bounds[:-1][sizes > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return ShingleSets(hashes[unique_indices], np.searchsorted(unique_indices, bounds))


def shingle_weights(counts: np.ndarray) -> np.ndarray:
    """Return a weight per bucket: `RARE_WEIGHT`, reduced for buckets with unusually high counts.

    In a large corpus, rare shingles fill all buckets to a roughly uniform baseline. Boilerplate
    only has to exceed the noise around that baseline, which grows far slower than the baseline.
    """
    excess = counts - int(np.median(counts))
    cutoff = RARE_COUNT + RARE_DEVIATIONS * np.median(
        np.abs(excess), overwrite_input=True
    )
    weights = np.full(len(counts), RARE_WEIGHT, np.uint8)
    for exponent in range(RARE_WEIGHT.bit_length() - 1):
        weights >>= excess > cutoff * 2**exponent
    return weights


def signatures(
    sets: ShingleSets, weights: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of set indices, signatures, and whether each signature covers a rare shingle.

    Any two sets that meet the Jaccard threshold share a signature. They differ in at most d
    shingles, where d is derived from the size of either set. With the hash space split into parts,
    they differ in at most d parts, so their top d + 1 parts by weight have one in common.
    High-weight parts contain several rare shingles, which avoids chance and boilerplate matches.

    The number of parts depends on the smaller set of a pair, so each set is partitioned once per
    part count that a match could require. A set with at most d non-empty parts also emits its
    individual shingles as signatures.
    """

    def get_max_differences(size: np.ndarray) -> np.ndarray:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    def get_part_bits(size: np.ndarray) -> np.ndarray:
        return np.frexp(PARTS_PER_DIFFERENCE * get_max_differences(size) + 1)[1].astype(
            np.int64
        )

    min_match_size = -(-sets.sizes * threshold.numerator // threshold.denominator)
    bits = get_part_bits(sets.sizes)
    min_bits = get_part_bits(min_match_size)
    while len(set_indices := np.flatnonzero((bits >= min_bits) & (sets.sizes > 0))):
        active_sets = sets.take(set_indices)
        shingle_to_set, shingle_weight = (
            arrays.parent_indices(active_sets.offsets),
            weights[active_sets.counters],
        )
        shift = (64 - bits[set_indices]).view(np.uint64)[shingle_to_set]
        starts = np.flatnonzero(
            arrays.change_mask(shingle_to_set, active_sets.hashes >> shift)
        )
        ends = np.append(starts[1:], len(shingle_to_set))
        part_to_set = shingle_to_set[starts]
        hash_cumsum, weight_cumsum, rare_cumsum = (
            arrays.lengths_to_offsets(values)
            for values in (
                active_sets.hashes.view(np.int64),
                shingle_weight,
                shingle_weight == RARE_WEIGHT,
            )
        )

        part_weight = weight_cumsum[ends] - weight_cumsum[starts]
        weight_order = np.argsort(
            part_to_set * (part_weight.max() + 1) - part_weight, kind="stable"
        )
        n_parts = np.bincount(part_to_set)
        n_required = get_max_differences(active_sets.sizes) + 1
        top_parts = weight_order[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(n_parts)[:-1], np.minimum(n_parts, n_required)
            )
        ]
        starts, ends = starts[top_parts], ends[top_parts]
        is_rare = rare_cumsum[ends] > rare_cumsum[starts]
        yield set_indices[shingle_to_set[starts]], hash_cumsum[ends] - hash_cumsum[
            starts
        ], is_rare

        fallback_sets = np.flatnonzero(n_parts < n_required)
        shingle_indices = arrays.concat_ranges(
            active_sets.offsets[fallback_sets], active_sets.sizes[fallback_sets]
        )
        is_rare = shingle_weight[shingle_indices] == RARE_WEIGHT
        yield set_indices[shingle_to_set[shingle_indices]], active_sets.hashes[
            shingle_indices
        ].view(np.int64), is_rare
        bits = bits - 1
