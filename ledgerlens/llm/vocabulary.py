"""Load the pieces and log scores of a SentencePiece model."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece

from ledgerlens.llm.arrays import lengths_to_offsets
from ledgerlens.llm.batches import byte_view
from ledgerlens.llm.trie import DoubleArrayTrie

DEFAULT_MODEL = "piece_bpe_32k.model"
WHITESPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
# A character that needs byte fallback scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0

_SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `numbers` indexes `distinct`, and text i starts at `offsets[i]`."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary stored as arrays indexed by piece id.

    `surfaces` and `trie` store the whitespace marker as a plain space, so a literal marker in the
    input matches no piece and is preserved through byte fallback.
    """

    surfaces: pa.Array
    scores: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    trie: DoubleArrayTrie
    adds_leading_space: bool
    has_phrases: bool

    def split(self, texts: pa.Array) -> Words:
        """Split texts before each run of spaces so that repeated words are processed only once.

        No piece spans a split point. If the model has multi-word pieces, texts are not split.
        """
        data, offsets = byte_view(texts)
        if self.adds_leading_space:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], _SPACE)
            offsets = offsets + lengths_to_offsets(has_text)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.has_phrases:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        return Words(
            words.dictionary, words.indices.to_numpy(), np.searchsorted(bounds, offsets)
        )


def _log_scores(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or estimate log scores for a BPE model using Zipf's law.

    BPE models store only integer ranks, with pieces in descending order of frequency.
    """
    if np.any(scores != np.round(scores)):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum()).astype(np.float32)


@lru_cache(maxsize=4)
def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a model that supports byte fallback. Defaults to `DEFAULT_MODEL` in $TOKENIZER_DIR."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte pieces to fall back on")

    reserved_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = {
        piece_id: model.id_to_piece(piece_id).replace(WHITESPACE_MARKER, " ")
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    }
    surfaces = [pieces.get(piece_id, "").encode() for piece_id in range(len(model))]
    surfaces[model.unk_id()] = UNKNOWN_SURFACE.encode()
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])

    scores = np.zeros(len(model))
    scores[list(pieces)] = _log_scores(
        np.array([model.get_score(piece_id) for piece_id in pieces])
    )
    # Apply the penalty once per character, on its first UTF-8 byte.
    scores[byte_ids[:0x80] + byte_ids[0xC0:]] = scores.min() - FALLBACK_PENALTY
    return Vocabulary(
        surfaces=pa.array(surfaces, pa.large_binary()),
        scores=scores,
        is_character=np.array([len(pieces.get(i, "")) == 1 for i in range(len(model))]),
        byte_ids=np.array(byte_ids),
        unknown_id=model.unk_id(),
        trie=DoubleArrayTrie(
            {piece.encode(): piece_id for piece_id, piece in pieces.items()}
        ),
        adds_leading_space=model.normalize("a").startswith(WHITESPACE_MARKER),
        has_phrases=any(" " in piece.lstrip(" ") for piece in pieces.values()),
    )
