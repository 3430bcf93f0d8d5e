"""Detect benchmark contamination in documents using approximate string matching.

An item allowed k edits is split into k + 1 pieces, so every match contains at least one exact piece.
Short pieces also match by chance, so hits are verified in two stages (Navarro and Baeza-Yates,
1999): a vectorized prefilter on a group of adjacent pieces, then the full item. There are no false
negatives: some group of g pieces must have fewer than g edits, so one of its pieces has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
)
from ledgerlens.llm.batches import code_points, fold, map_column_batches, sanitize_utf8
from ledgerlens.llm.edit_distance import best_distance, search_distances
from ledgerlens.llm.rows import select_keyed_rows
from ledgerlens.operators.frames import empty, union_all
from ledgerlens.session import materialize

PIECES_PER_GROUP = 3
WORD_BITS = 64
# The prefilter compares code points modulo this prime. Collisions can only add false positives.
SYMBOLS = 61
HITS_PER_STEP = 2**13
BATCH_BYTES = 2**20

_MATCH = pa.struct({"item_id": pa.int64(), "distance": pa.int32()})
_PIECE_POSTING = np.dtype(
    [(name, np.int64) for name in ("piece", "item", "group", "end", "end_in_group")]
)
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    r"\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
)
_INSIDE_WORD = re.compile(rf"(?<=[^\W_{_UNSPACED_SCRIPTS}])[^\W_{_UNSPACED_SCRIPTS}]")


def _matches_whole_words(item: str, text: str, start: int, end: int) -> bool:
    """Return whether `item` occurs on word boundaries between `start` and `end`."""
    while (pos := text.find(item, start, end)) >= 0:
        if not (
            _INSIDE_WORD.match(text, pos) or _INSIDE_WORD.match(text, pos + len(item))
        ):
            return True
        start = pos + 1
    return False


def _even_split_offsets(length: int, num_parts: int) -> list[int]:
    return [length * i // num_parts for i in range(num_parts + 1)]


def _position_masks(patterns: Sequence[str]) -> np.ndarray:
    """Build a bitmask of the positions where each symbol occurs in each pattern."""
    points, offsets = code_points(patterns)
    pattern_idx = parent_indices(offsets)
    positions = (np.arange(len(points)) - offsets[pattern_idx]).view(np.uint64)
    masks = np.zeros(len(patterns) * SYMBOLS, np.uint64)
    np.bitwise_or.at(masks, pattern_idx * SYMBOLS + points % SYMBOLS, 1 << positions)
    return masks


class ItemIndex:
    """Inverted index of the pieces and piece groups of (id, normalized text) benchmark items.

    Items shorter than `exact_below` are a single piece and must match exactly on word boundaries.
    """

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        error_rate: float,
        exact_below: int = 0,
    ):
        self.ids, self.texts = zip(*items)
        self.lengths = np.array([len(text) for text in self.texts])
        rate = Fraction(str(error_rate))
        self.budgets = np.array([int(len(text) * rate) for text in self.texts])
        self.is_short = self.lengths < exact_below
        self.budgets[self.is_short] = 0

        piece_ids: dict[str, int] = {}
        postings, groups, group_budgets = [], [], []
        for item_idx, (text, max_edits) in enumerate(
            zip(self.texts, self.budgets.tolist())
        ):
            offsets = _even_split_offsets(len(text), max_edits + 1)
            group_count = max(1, (max_edits + 1) // PIECES_PER_GROUP)
            for first, last in pairwise(
                _even_split_offsets(max_edits + 1, group_count)
            ):
                for start, end in pairwise(offsets[first : last + 1]):
                    piece_id = piece_ids.setdefault(text[start:end], len(piece_ids))
                    postings.append(
                        (piece_id, item_idx, len(groups), end, end - offsets[first])
                    )
                groups.append(text[offsets[first] : offsets[last]][:WORD_BITS])
                group_budgets.append(last - first - 1)

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, value in piece_ids.items():
            self.automaton.add_word(piece_id, value)
        self.automaton.make_automaton()
        self.uses = np.array(sorted(postings), _PIECE_POSTING)
        self.use_counts = np.bincount(self.uses["piece"])
        self.first_uses = lengths_to_offsets(self.use_counts)
        self.group_budgets = np.array(group_budgets)
        self.group_lengths = np.array([len(group) for group in groups])
        self.group_bits = _position_masks(groups)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the `item_id` and minimum edit `distance` of every item found in each text."""
        normalized = [fold(text) for text in texts.to_pylist()]
        best_distances: list[dict[int, int]] = [{} for _ in normalized]
        for row_idx, item_idx, start, end in self._regions(normalized):
            start = max(start, 0)
            if self.is_short[item_idx]:
                if _matches_whole_words(
                    self.texts[item_idx], normalized[row_idx], start, end
                ):
                    best_distances[row_idx][item_idx] = 0
                continue
            distance = best_distance(
                self.texts[item_idx], normalized[row_idx][start:end]
            )
            if distance <= best_distances[row_idx].get(
                item_idx, self.budgets[item_idx]
            ):
                best_distances[row_idx][item_idx] = distance
        matches = [
            [(self.ids[item_idx], distance) for item_idx, distance in row.items()]
            for row in best_distances
        ]
        return pa.array(matches, pa.list_(_MATCH))

    def _regions(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """Return candidate regions as (row index, item index, start, end), merging overlaps."""
        points, offsets = code_points(texts)
        symbols = (points % SYMBOLS).astype(np.uint8)
        candidates = [np.empty((0, 3), np.int64)]
        for ends, postings in self._piece_hits("".join(texts)):
            passed = self._group_matches(symbols, ends, postings)
            ends, postings = ends[passed], postings[passed]
            row_idx = np.searchsorted(offsets, ends) - 1
            alignments = np.column_stack(
                [row_idx, postings["item"], ends - offsets[row_idx] - postings["end"]]
            )
            candidates.append(np.unique(alignments, axis=0))
        row_idx, item_idx, alignments = np.unique(np.concatenate(candidates), axis=0).T
        start = alignments - self.budgets[item_idx]
        end = alignments + self.lengths[item_idx] + self.budgets[item_idx]
        is_new_region = change_mask(row_idx, item_idx) | (start > np.roll(end, 1))
        return zip(
            row_idx[is_new_region],
            item_idx[is_new_region].tolist(),
            start[is_new_region],
            end[np.roll(is_new_region, -1)],
        )

    def _piece_hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (end offsets, postings) of piece hits in bounded chunks, one entry per posting."""
        hits = chain.from_iterable(self.automaton.iter(text))
        while len(pairs := np.fromiter(islice(hits, 2 * HITS_PER_STEP), np.int64)):
            ends, piece_ids = pairs[::2] + 1, pairs[1::2]
            counts = self.use_counts[piece_ids]
            for chunk in chunk_slices(lengths_to_offsets(counts), 2 * HITS_PER_STEP):
                postings = self.uses[
                    concat_ranges(self.first_uses[piece_ids[chunk]], counts[chunk])
                ]
                yield np.repeat(ends[chunk], counts[chunk]), postings

    def _group_matches(
        self, symbols: np.ndarray, ends: np.ndarray, postings: np.ndarray
    ) -> np.ndarray:
        """Return a mask of hits whose piece group matches the nearby text within its edit budget."""
        lengths = self.group_lengths[postings["group"]]
        budgets = self.group_budgets[postings["group"]]
        starts = ends - postings["end_in_group"] - budgets
        mask_offsets = postings["group"] * SYMBOLS
        match_masks = (
            self.group_bits.take(
                mask_offsets + symbols.take(starts + step, mode="clip")
            )
            for step in range((lengths + 2 * budgets).max())
        )
        all_ones = ~np.zeros(len(ends), np.uint64)
        distances = search_distances(match_masks, lengths.view(np.uint64), all_ones)
        return reduce(np.minimum, distances) <= budgets


def _blocks(
    benchmark_df: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield non-blank items in blocks of about `block_chars`, fetching one partition at a time."""
    block, num_chars = [], 0
    for item_id, text in benchmark_df.select(
        "item_id", sanitize_utf8()
    ).toLocalIterator():
        if normalized := fold(text):
            block.append((item_id, normalized))
            num_chars += len(normalized)
        if num_chars >= block_chars:
            yield block
            block, num_chars = [], 0
    if block:
        yield block


def find_benchmark_items(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = 0.1,
    exact_below: int = 30,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `item_id` and `distance` for each item found in a document.

    Texts are lowercased and whitespace-normalized. An item of `benchmark_df` (`item_id`, `text`)
    matches if its edit distance to some substring of the document is at most `error_rate` times
    the item's length. Items shorter than `exact_below` characters would fuzzy-match by chance, so
    they must match exactly and on word boundaries. Even a single common word counts as a match.
    Null and blank texts match nothing. Null and duplicate ids are passed through, and every row
    of either input produces its own matches.

    Documents are never shuffled. They are scanned once per `block_chars` of benchmark text, which
    bounds the size of the index sent to the executors.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1")
    keyed_df = select_keyed_rows(documents_df)
    schema = "doc_id bigint, row_key binary, item_id bigint, distance int"
    match_dfs = [empty(keyed_df.sparkSession, schema)]
    for items in _blocks(benchmark_df, block_chars):
        return_type = "array<struct<item_id: bigint, distance: int>>"
        index = ItemIndex(items, error_rate, exact_below)
        matches = map_column_batches(
            sanitize_utf8(), index.search, return_type, BATCH_BYTES
        )
        match_dfs.append(
            materialize(keyed_df.select("doc_id", "row_key", F.inline(matches)))
        )
    return union_all(match_dfs)
