"""Subword segmentation lattice with Viterbi decoding and forward-backward inference."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerlens.llm.arrays import lengths_to_offsets, parent_indices
from ledgerlens.llm.batches import byte_view
from ledgerlens.llm.vocabulary import Vocabulary


def _uncovered_positions(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return the positions in [0, `size`) that are not covered by any span."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.flatnonzero(np.cumsum(coverage_deltas[:size]) == 0)


def _group_by_depth(depths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the indices that sort by depth and the start offset of each depth in that order."""
    downcast_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
    return (
        np.argsort(downcast_depths, kind="stable"),
        lengths_to_offsets(np.bincount(depths)).tolist(),
    )


class Lattice:
    """A DAG with one edge for every occurrence of a vocabulary piece in the input words.

    Out-of-vocabulary characters fall back to one edge per byte. Words are split into segments at
    positions that no edge crosses, and all segments are traversed in lockstep, one byte per step.
    Edges within a step have distinct target nodes, so each step is a single array assignment.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = byte_view(words)
        starts, ends, piece_ids = vocabulary.trie.matches(data, offsets)
        char_edges = np.flatnonzero(vocabulary.is_character[piece_ids])
        oov_positions = _uncovered_positions(
            starts[char_edges], ends[char_edges], len(data)
        )
        starts = np.append(starts, oov_positions)
        ends = np.append(ends, oov_positions + 1)
        piece_ids = np.append(piece_ids, vocabulary.byte_ids[data[oov_positions]])

        boundaries = np.append(
            _uncovered_positions(starts + 1, ends, len(data)), len(data)
        )
        edge_segments = parent_indices(boundaries)[starts]
        order, self._steps = _group_by_depth(starts - boundaries[edge_segments])
        self.piece = piece_ids[order]
        self._stretch = edge_segments[order]
        # Offset each position by its segment id so that segments do not share nodes.
        self._source, self._target = (
            starts[order] + self._stretch,
            ends[order] + self._stretch,
        )
        segment_ids = np.arange(len(boundaries) - 1)
        self._entries = boundaries[:-1] + segment_ids
        self._exits = boundaries[1:] + segment_ids
        self._node_count = len(data) + len(segment_ids)
        self._word_count = len(words)
        self._word_of_stretch = parent_indices(offsets)[boundaries[:-1]]

    @property
    def word(self) -> np.ndarray:
        """The index of the word that each edge belongs to."""
        return self._word_of_stretch[self._stretch]

    def best_paths(self, scores: np.ndarray) -> pa.ListArray:
        """Return each word's highest-scoring segmentation (Viterbi). Ties go to the longer last piece."""
        weights = scores[self.piece]
        best_scores = self._forward(weights, np.maximum)
        best_edges = np.flatnonzero(
            best_scores[self._source] + weights == best_scores[self._target]
        )
        backpointers = np.full(self._node_count, len(weights))
        np.minimum.at(backpointers, self._target[best_edges], best_edges)

        on_path = np.zeros(self._node_count, bool)
        nodes = self._exits
        while len(nodes):
            on_path[nodes] = True
            nodes = self._source[backpointers[nodes]]
            nodes = nodes[backpointers[nodes] < len(weights)]
        edges = backpointers[on_path]
        lengths = np.bincount(
            self._word_of_stretch[self._stretch[edges]], None, self._word_count
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), self.piece[edges].astype(np.int32)
        )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all segmentations (forward algorithm)."""
        segment_scores = self._forward(log_probabilities[self.piece], np.logaddexp)[
            self._exits
        ]
        return np.bincount(self._word_of_stretch, segment_scores, self._word_count)

    def edge_probabilities(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge given its word (forward-backward)."""
        weights = log_probabilities[self.piece]
        log_alpha = self._forward(weights, np.logaddexp)
        order, step_offsets = _group_by_depth(self._exits[self._stretch] - self._target)
        reversed_edges = self._target[order], self._source[order], weights[order]
        log_beta = self._sweep(self._exits, step_offsets, *reversed_edges, np.logaddexp)
        log_normalizers = log_alpha[self._exits][self._stretch]
        return np.exp(
            log_alpha[self._source] + weights + log_beta[self._target] - log_normalizers
        )

    def _forward(self, weights: np.ndarray, combine: np.ufunc) -> np.ndarray:
        return self._sweep(
            self._entries, self._steps, self._source, self._target, weights, combine
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        step_offsets: list[int],
        source: np.ndarray,
        target: np.ndarray,
        weights: np.ndarray,
        combine: np.ufunc,
    ) -> np.ndarray:
        """For each node, reduce the weights of all paths from its start node with `combine`."""
        node_scores = np.full(self._node_count, -np.inf)
        node_scores[start_nodes] = 0
        for start, end in pairwise(step_offsets):
            step_targets = target[start:end]
            node_scores[step_targets] = combine(
                node_scores[step_targets],
                node_scores[source[start:end]] + weights[start:end],
            )
        return node_scores
