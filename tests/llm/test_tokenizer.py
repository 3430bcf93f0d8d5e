"""Test the trie and lattice against brute force, and the tokenizer against SentencePiece."""

from __future__ import annotations

import os
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.llm.batches import byte_view
from ledgerlens.llm.lattice import Lattice
from ledgerlens.llm.tokenizer import (
    decode,
    decode_batch,
    encode,
    encode_batch,
    tokenize,
)
from ledgerlens.llm.trie import DoubleArrayTrie
from ledgerlens.llm.vocabulary import DEFAULT_MODEL, load_vocabulary
from tests.comparing import collect_rows
from tests.llm.corpora import make_documents, generate_text


def _enumerate_segmentations(vocabulary, word: str) -> list[list[int]]:
    piece_ids = {piece: n for n, piece in enumerate(vocabulary.surfaces.to_pylist())}

    def segment(suffix: str) -> list[list[int]]:
        splits = [
            (piece_ids.get(suffix[:n].encode()), suffix[n:])
            for n in range(1, len(suffix) + 1)
        ]
        return [
            [head_id, *tail_ids]
            for head_id, tail in splits
            if head_id
            for tail_ids in segment(tail)
        ] or [[]]

    return segment(word)


def test_trie_finds_all_key_occurrences():
    rng = Random(1)
    keys = {bytes(rng.choices(b"\0a\x80\xff", k=rng.randint(1, 5))) for _ in range(300)}
    values = {key: index for index, key in enumerate(sorted(keys))}
    texts = [bytes(rng.choices(b"\0ab\x80\xff", k=size)) for size in (40, 0, 1, 90)]
    data, offsets = byte_view(pa.array(texts))
    expected = [
        (offset + start, offset + end, values[text[start:end]])
        for text, offset in zip(texts, offsets)
        for start in range(len(text))
        for end in range(start + 1, len(text) + 1)
        if text[start:end] in values
    ]
    assert sorted(zip(*DoubleArrayTrie(values).matches(data, offsets))) == expected


def test_lattice_matches_brute_force_segmentation(vocabulary):
    words = [" unbelievable", "a", " größer", "    x", " привет!"]
    lattice = Lattice(vocabulary, pa.array(words))
    scores = vocabulary.scores
    edge_probs = lattice.edge_probabilities(scores)
    for index, word in enumerate(words):
        segmentations = _enumerate_segmentations(vocabulary, word)
        path_scores = np.array(
            [scores[segmentation].sum() for segmentation in segmentations]
        )
        best_path = lattice.best_paths(scores)[index].as_py()
        assert (
            best_path in segmentations and scores[best_path].sum() == path_scores.max()
        )
        log_likelihood = np.logaddexp.reduce(path_scores)
        assert lattice.log_likelihoods(scores)[index] == pytest.approx(log_likelihood)

        expected = Counter()
        for segmentation, path_score in zip(segmentations, path_scores):
            for piece in segmentation:
                expected[piece] += np.exp(path_score - log_likelihood)
        word_mask = lattice.word == index
        actual = np.bincount(lattice.piece[word_mask], edge_probs[word_mask])
        assert {piece: actual[piece] for piece in expected} == pytest.approx(
            dict(expected)
        )


@pytest.mark.parametrize("phrases", [[], ["▁of▁the", "e▁a"]])
def test_unigram_encoding_matches_sentencepiece(vocabulary, tmp_path, phrases):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score if piece.type == piece.NORMAL else 0
    for phrase in phrases:
        model.pieces.add(piece=phrase, score=-3.5)
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    texts = [
        generate_text(seed, 60, language)
        for seed in range(5)
        for language in ("aa", "bb", "cc")
    ]
    texts += ["The state of the art,\tonce again:\n𝔘 and 梦 ᚠᚢ", "x"]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    actual = encode_batch(load_vocabulary(str(path)), pa.array(texts)).to_pylist()
    # Ignore order: permutations of the same pieces have the same score and are equally valid.
    assert list(map(sorted, actual)) == list(map(sorted, expected))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text() | st.text(" ▁a\n<s>0xA"), min_size=1, max_size=6))
def test_encode_decode_round_trips_any_text(vocabulary, texts):
    token_ids = encode_batch(vocabulary, pa.array(texts, pa.string()))
    assert decode_batch(vocabulary, token_ids).to_pylist() == texts


def test_unknown_character_uses_byte_fallback(vocabulary):
    (ids,) = encode_batch(vocabulary, pa.array(["ᚠ"])).to_pylist()
    assert ids[1:] == [vocabulary.byte_ids[byte] for byte in "ᚠ".encode()]


def test_tokenizes_edge_case_rows(spark, vocabulary):
    long_text = generate_text(1, 400_000)
    long_word = "a" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, "the"),
        (3, "the"),
        (3, "the"),
        (4, long_text),
        (5, long_word),
    ]
    actual = collect_rows(
        tokenize(make_documents(spark, rows), vocabulary).drop("token_ids")
    )
    assert [row[0] for row in actual] == [1, 2, 3, 3, 4, 5, None]
    assert [n for doc_id, n, _ in actual if doc_id not in (4, 5)] == [0, 0, 1, 1, 1]
    assert all(round_trip for *_, round_trip in actual)


def test_encode_and_decode_columns_handle_null_and_invalid_values(spark, vocabulary):
    invalid_byte_id = int(vocabulary.byte_ids[0xFF])
    rows = [
        (1, None),
        (2, []),
        (3, [1, 2]),
        (4, [invalid_byte_id]),
        (5, [invalid_byte_id, None, -1, 10**9]),
    ]
    decoded_df = spark.createDataFrame(rows, "n int, ids array<int>")
    decoded_df = decoded_df.select("n", decode("ids", vocabulary))
    assert collect_rows(decoded_df) == [
        (1, None),
        (2, ""),
        (3, ""),
        (4, "�"),
        (5, "�" + " ⁇ " * 3),
    ]

    # The 0xFF byte is deliberately invalid UTF-8, to simulate corrupted text.
    texts_df = spark.range(2).select(
        "id", F.when(F.col("id") == 1, F.unhex(F.lit("61FF"))).alias("t")
    )
    round_trip = decode(encode(F.col("t").cast("string"), vocabulary), vocabulary)
    assert collect_rows(texts_df.select("id", round_trip)) == [(0, None), (1, "a�")]
