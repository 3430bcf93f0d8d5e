"""Tests for the quality, toxicity and language models, using synthetic texts and insults."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import quality, queries, toxicity
from ledgerlens.llm.language import train_language_model
from ledgerlens.llm.training import labelled_sample, sigmoid
from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    insulting,
    generate_text,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def _make_low_quality(text: str, seed: int) -> str:
    words = text.split()
    return ["### ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)][
        seed % 3
    ]


def _examples(corrupt, ids: range) -> list[tuple[int, str, bool]]:
    texts = ((n, generate_text(n, 30 + n % 70)) for n in ids)
    return [
        (n, corrupt(text, n) if n % 4 == 0 else text, n % 4 == 0) for n, text in texts
    ]


CLASSIFIERS = pytest.mark.parametrize(
    ("train", "spoil", "spoiled_label"),
    [
        (quality.train_quality_model, _make_low_quality, 0),
        (toxicity.train_toxicity_model, insulting, 1),
    ],
)


@CLASSIFIERS
def test_scores_unseen_and_edge_case_rows(spark, train, spoil, spoiled_label):
    def get_label(is_corrupted: bool) -> int:
        return spoiled_label if is_corrupted else 1 - spoiled_label

    train_rows = _examples(spoil, range(300))
    test_rows = _examples(spoil, range(300, 400))
    edge_cases = [
        (None, "the"),
        (-1, None),
        (-2, ""),
        (-3, generate_text(0, 200_000)),
        (-4, "x y"),
        (-4, "x y"),
    ]
    labels = [(n, get_label(is_corrupted)) for n, _, is_corrupted in train_rows] + [
        (None, 1),
        (-1, None),
    ]
    train_df = make_documents(spark, [row[:2] for row in train_rows] + edge_cases)
    model = train(train_df, spark.createDataFrame(labels, LABELS_SCHEMA))

    test_df = make_documents(spark, [row[:2] for row in test_rows] + edge_cases)
    actual = collect_rows(test_df.select("doc_id", model.score("text")))
    assert len(actual) == len(test_rows) + len(edge_cases) and all(
        0 <= score <= 1 for _, score in actual
    )
    scores = dict(actual)
    assert (
        sum(
            (scores[n] >= 0.7) == get_label(is_corrupted)
            for n, _, is_corrupted in test_rows
        )
        >= 97
    )
    assert scores[-1] == pytest.approx(scores[-2]) and actual[0][1] == pytest.approx(
        actual[1][1]
    )


@CLASSIFIERS
def test_training_handles_empty_and_single_class_labels(
    spark, train, spoil, spoiled_label
):
    documents = make_documents(spark, [(1, "one text"), (2, "another")])

    def train_and_score(labels: list[tuple]) -> list[float]:
        model = train(documents, spark.createDataFrame(labels, LABELS_SCHEMA))
        return collect_values(documents.select(model.score("text").alias("p")), "p")

    assert train_and_score([]) == [0.5, 0.5]
    assert max(train_and_score([(1, 0), (2, 0)])) < 0.5


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [
        (queries.quality_scores, 2, 4),
        (queries.toxicity_scores, 1, 3),
        (queries.language_id, 0, 5),
    ],
)
def test_held_out_labels_do_not_affect_any_result(spark, tmp_path, query, fold, folds):
    def run_query(flip_held_out: bool) -> list[tuple]:
        true_labels = {n: n % 2 for n in range(60)}
        input_labels = {
            n: t ^ (flip_held_out and zlib.crc32(b"%d" % n) % folds == fold)
            for n, t in true_labels.items()
        }
        (corpus_dir := tmp_path / str(flip_held_out)).mkdir()
        documents = [
            (n, generate_text(n, 20, ["aa", "bb"][t]), f"l{input_labels[n]}")
            for n, t in true_labels.items()
        ]
        labels = [(n, label, label) for n, label in input_labels.items()]
        return collect_rows(
            query(spark, write_corpus(corpus_dir, documents=documents, labels=labels))
        )

    assert run_query(flip_held_out=True) == [
        pytest.approx(row) for row in run_query(flip_held_out=False)
    ]


def test_labelled_sample_is_bounded_and_deduplicated_by_id(spark):
    texts = [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d"), (5, "e")]
    documents = make_documents(spark, texts)
    labels = [(1, 0), (1, 1), (2, 0), (3, 7), (None, 1), (4, 1), (5, None)]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    assert collect_rows(labelled_sample(documents, labels, 9), "text", "label") == [
        ("", 0),
        ("b", 1),
    ]
    assert labelled_sample(documents, labels, 1).count() == 1


def test_word_vectors_include_all_documents_regardless_of_partitioning(spark):
    texts = [generate_text(n, 50) for n in range(40)]
    context_sums = np.zeros((quality.EMBEDDING_ROWS, quality.EMBEDDING_DIM), np.int64)
    for text in texts:
        quality.add_contexts(context_sums, pa.record_batch({"text": [text]}))
    vectors = quality.learn_word_vectors(
        make_documents(spark, list(enumerate(texts))).repartition(7)
    )
    assert np.allclose(
        vectors * np.linalg.norm(context_sums, axis=1, keepdims=True),
        context_sums,
        atol=1e-3,
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert quality.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_ngrams_do_not_cross_word_or_text_boundaries():
    texts = ["Größe  größe\nab", None, "a", "abcdefgh abc"]
    text_indices, _, values = toxicity.ngram_counts(pa.array(texts))
    for index, words in enumerate((text or "").lower().split() for text in texts):
        ngrams = Counter(
            f" {word} "[start : start + size]
            for word in words
            for size in range(3, 7)
            for start in range(len(word) + 3 - size)
        )
        n_passages = 1 + (len(" ".join(words)) + 2) / toxicity.PASSAGE_CHARS
        expected = sorted(math.log1p(count / n_passages) for count in ngrams.values())
        assert sorted(values[text_indices == index]) == pytest.approx(expected)


def test_toxicity_model_learns_rare_insults_in_large_lexicon(spark):
    # The insults are synthetic strings of random letters.
    insults = ["".join(Random(n).choices(ascii_lowercase, k=8)) for n in range(600)]
    train_insults = insults[:200] * 8 + insults[200:] * 4
    texts = [
        f"{generate_text(n, 20)} {word}"
        for n, word in enumerate(train_insults + [""] * len(train_insults))
    ]
    labels = spark.createDataFrame(
        [(n, int(n < len(train_insults))) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = toxicity.train_toxicity_model(
        make_documents(spark, list(enumerate(texts))), labels
    )

    def count_flagged(words: list[str]) -> int:
        test_texts = [
            f"{generate_text(-n, 20)} {word}" for n, word in enumerate(words, 1)
        ]
        return (model.score_batch(pa.array(test_texts)).to_numpy() >= 0.7).sum()

    assert (count_flagged(insults[200:]), count_flagged([""] * 400)) == (400, 0)


def test_word_seen_only_in_clean_texts_lowers_toxicity_score(spark):
    texts = [(n, generate_text(n, 20) + ["", " xoxoxo"][n % 2]) for n in range(200)]
    labels = spark.createDataFrame([(n, 1 - n % 2) for n, _ in texts], LABELS_SCHEMA)
    model = toxicity.train_toxicity_model(make_documents(spark, texts), labels)
    clean_score, unseen_score = model.score_batch(
        pa.array(["xoxoxo", "quququ"])
    ).to_pylist()
    assert clean_score < unseen_score / 2


def test_language_model_identifies_common_and_rare_languages(spark, vocabulary):
    train_rows = [
        (n, generate_text(n, 40, "aa" if n % 3 else "bb"), "aa" if n % 3 else "bb")
        for n in range(90)
    ]
    train_rows += [(90, generate_text(90, 80, "cc"), "cc")]
    train_rows += [(None, "the", "aa"), (91, None, "xx"), (92, "y", None)]
    train_df = spark.createDataFrame(
        train_rows, "doc_id bigint, text string, lang string"
    )
    model = train_language_model(
        train_df.withColumn("language", F.lit(7)), vocabulary, 20
    )
    assert model.languages == ["aa", "bb", "cc"]

    cases = [
        (generate_text(-n, 12, lang).upper(), lang)
        for n in range(1, 6)
        for lang in SYLLABLES
    ]
    cases += [(None, "und"), ("", "und"), ("12 + ٣ …", "und"), ("12 + ٣ …", "und")]
    cases += [
        (generate_text(1, 50, "aa") + " " + generate_text(1, 100_000, "bb"), "bb")
    ]
    test_df = make_documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    predictions = [
        row[1]
        for row in sorted(test_df.select("doc_id", model.predict("text")).collect())
    ]
    assert [pred.lang_pred for pred in predictions] == [lang for _, lang in cases]
    assert all(
        pred.score == 0 if pred.lang_pred == "und" else 0.9 < pred.score <= 1
        for pred in predictions
    )

    empty_model = train_language_model(train_df.limit(0), vocabulary)
    assert collect_rows(test_df.select(empty_model.predict("text")).distinct()) == [
        (("und", 0),)
    ]
