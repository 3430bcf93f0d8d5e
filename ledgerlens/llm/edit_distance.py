"""Approximate string search with Myers' bit-parallel algorithm (JACM, 1999)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def search_distances(
    match_masks: Iterable[Bits], pattern_length: Bits, all_ones: Bits
) -> Iterator[Bits]:
    """Yield the minimum edit distance of a pattern match ending at each text position.

    `match_masks` holds a bitmask of matching pattern positions for each text character. `all_ones`
    must have at least `pattern_length` low bits set. Pass ints to search for one pattern of any
    length, or uint64 arrays to search for many patterns of up to 64 characters at once.
    """
    high_bit = pattern_length - 1
    distance = pattern_length
    # Myers' notation: pv/mv flag vertical deltas of +1/-1, and ph/mh flag horizontal ones.
    pv, mv = all_ones, all_ones ^ all_ones
    for eq in match_masks:
        xv = eq | mv
        xh = (((eq & pv) + pv) ^ pv) | eq
        ph, mh = mv | ~(xh | pv), pv & xh
        distance = distance + (ph >> high_bit & 1) - (mh >> high_bit & 1)
        ph, mh = ph << 1, mh << 1
        pv, mv = (mh | ~(xv | ph)) & all_ones, ph & xv
        yield distance


def best_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    position_masks: dict[str, int] = defaultdict(int)
    for pos, char in enumerate(pattern):
        position_masks[char] |= 1 << pos
    match_masks = (position_masks[char] for char in text)
    return min(
        search_distances(match_masks, len(pattern), 2 ** len(pattern) - 1),
        default=len(pattern),
    )
