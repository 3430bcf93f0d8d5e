"""A double-array trie over bytes, with vectorized matching from every position of a text."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np

_ROOT = 0
_NONE = -1


def _allocate_slots(occupied: bytearray, labels: Sequence[int]) -> int:
    """Return the lowest base with a free slot for every label, and mark those slots occupied."""
    if occupied.find(1, -512) >= 0:
        occupied.extend(bytes(4096))
    slot = occupied.find(0)
    while any(occupied[slot - labels[0] + label] for label in labels):
        slot = occupied.find(0, slot + 1)
    for label in labels:
        occupied[slot - labels[0] + label] = 1
    return slot - labels[0]


class DoubleArrayTrie:
    """A trie where byte `b` transitions from state `s` to `t = base[s] + b` if `check[t] == s`."""

    def __init__(self, entries: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        # Reserving the first 256 slots for the root keeps every base positive.
        occupied = bytearray(b"\1" * 256)
        queue = deque([(_ROOT, 0, sorted(entries))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state] = entries[keys.pop(0)]
            branches = {
                label: list(group) for label, group in groupby(keys, itemgetter(depth))
            }
            if branches:
                base[state] = _allocate_slots(occupied, list(branches))
            for label, group in branches.items():
                check[base[state] + label] = state
                queue.append((base[state] + label, depth + 1, group))

        def to_array(slots: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int64)
            array[list(slots)] = list(slots.values())
            return array

        self.base = to_array(base, 0)
        self.check = to_array(check, _NONE)
        self.value = to_array(value, _NONE)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and value of every key match that lies within a single text."""
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        pos = np.arange(len(data))
        state = np.full(len(data), _ROOT)
        results, length = [(pos[:0], pos[:0], pos[:0])], 0
        while len(pos):
            child = self.base[state] + data[pos]
            valid = np.flatnonzero(self.check[child] == state)
            pos = pos[valid] + 1
            state = child[valid]
            length = length + 1
            terminal = np.flatnonzero(self.value[state] != _NONE)
            results.append(
                (pos[terminal] - length, pos[terminal], self.value[state[terminal]])
            )
            in_bounds = np.flatnonzero(is_interior[pos])
            pos, state = pos[in_bounds], state[in_bounds]
        return tuple(map(np.concatenate, zip(*results)))
