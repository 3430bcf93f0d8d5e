"""Test the Jaccard similarity join and its filters against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import signature_tree
from ledgerlens.llm.jaccard_join import cluster_near_duplicates
from ledgerlens.llm.shingles import (
    COUNTER_BITS,
    shingle_sets,
    shingle_weights,
    signatures,
)
from tests.comparing import collect_rows
from tests.llm.brute_force import jaccard_classes, shingles, similar_pairs
from tests.llm.corpora import make_documents, replace_words, generate_text


def _generate_near_duplicates(seed: int, min_count: int) -> list[str]:
    """Generate chains of edited texts of varied length, so some pairs fall near any threshold."""
    rng, texts = Random(seed), []
    while len(texts) < min_count:
        variants = [
            generate_text(rng.random(), rng.choice((1, 2, 4, 7, 12, 25, 60, 150)))
        ]
        for _ in range(rng.randrange(12)):
            text = rng.choice(variants)
            edit_seed = rng.random()
            shorter = " ".join(text.split()[: -rng.randint(1, 4)]) or text
            longer = f"{text} {generate_text(edit_seed, 1)}"
            variants.append(
                rng.choice([replace_words(text, 1, edit_seed), longer, shorter])
            )
        texts += variants
    return texts


def _compute_signatures(
    texts: list[str], shingle_size: int, threshold: float, rest: int = 0
) -> dict[int, set]:
    """Return signatures by text index.

    `rest` is the mean number of shingles that the rest of the corpus adds to each counter.
    """
    sets = shingle_sets(pa.array(texts), shingle_size)
    signatures_by_text = defaultdict(set)
    background_counts = np.random.default_rng(0).poisson(rest, 2**COUNTER_BITS)
    weights = shingle_weights(
        background_counts + np.bincount(sets.counters, minlength=2**COUNTER_BITS)
    )
    for text_indices, values, _ in signatures(sets, weights, Fraction(str(threshold))):
        for index, value in zip(text_indices, values):
            signatures_by_text[index].add(value)
    return signatures_by_text


@pytest.mark.parametrize("words", [1, 3, 5])
def test_shingles_normalize_ascii_case_and_whitespace(words):
    texts = [
        "A b\tC\v d\r\n",
        "a b c d",
        None,
        " \f",
        "É b",
        "é b",
        "a\u00a0b\x1fc",
        "a " * 9,
        "a",
    ]
    texts += ["x" * 40 + "1", "x" * 40 + "2", "a\0", "b a c d"]
    sets = shingle_sets(pa.array(texts), words)
    expected = [shingles(t, words) for t in texts]
    for i, expected_set in enumerate(expected):
        overlaps = [len(np.intersect1d(sets[i], sets[j])) for j in range(len(texts))]
        assert overlaps == [len(expected_set & other) for other in expected]


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 0.9, 1])
@pytest.mark.parametrize("words", [1, 3])
def test_similar_sets_share_a_signature(words, threshold):
    texts = _generate_near_duplicates(words, 600)
    signatures_by_text = _compute_signatures(texts, words, threshold)
    pairs = similar_pairs([shingles(text, words) for text in texts], threshold)
    assert pairs and all(
        signatures_by_text[i] & signatures_by_text[j] for i, j in pairs
    )


def test_boilerplate_rarely_produces_shared_signatures_with_high_background_counts():
    footer = generate_text("footer", 100)
    texts = [f"{footer} {generate_text(n, 100)}" for n in range(3_000)]
    signature_sets = _compute_signatures(texts, 3, 0.9, rest=3_000).values()
    assert len(set().union(*signature_sets)) > 0.999 * sum(map(len, signature_sets))


def test_boilerplate_produces_no_shared_signatures():
    texts = [
        f"{generate_text('footer', 100)} {generate_text(n, 100)}" for n in range(300)
    ]
    signature_sets = _compute_signatures(texts, 3, 0.9).values()
    assert len(set().union(*signature_sets)) == sum(map(len, signature_sets))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_signature_tree_clusters_match_brute_force(threshold):
    texts = _generate_near_duplicates(7, 500)
    sets = shingle_sets(pa.array(texts), 3)
    min_similarity = Fraction(str(threshold))
    actual = signature_tree.merge_similar(sets, np.arange(len(texts)), min_similarity)
    assert list(actual) == [
        row[2] for row in jaccard_classes(list(enumerate(texts)), 3, threshold)
    ]


@pytest.mark.parametrize(
    "texts",
    [
        _generate_near_duplicates(5, 400),
        [replace_words(generate_text(0, 100), 1 + n % 4, n) for n in range(200)],
    ],
    ids=["shingles share bits", "each shingle has its own bit"],
)
def test_signature_tree_yields_each_cross_label_pair_once(texts):
    sets = shingle_sets(pa.array(texts), 3)
    labels = np.arange(len(texts)) % 3
    pair_batches = signature_tree.find_similar_pairs(sets, Fraction(4, 5), labels)
    pairs = sorted(
        tuple(sorted(pair)) for left, right in pair_batches for pair in zip(left, right)
    )
    expected = similar_pairs([shingles(text, 3) for text in texts], 0.8)
    assert pairs == [(i, j) for i, j in expected if labels[i] != labels[j]] != []


def test_dense_cluster_needs_one_comparison_per_member(monkeypatch):
    calls = []
    are_similar = signature_tree._are_similar
    monkeypatch.setattr(
        signature_tree,
        "_are_similar",
        lambda *args: calls.append(1) or are_similar(*args),
    )
    sets = shingle_sets(
        pa.array([replace_words(generate_text(0, 300), 1, n) for n in range(1_000)]), 3
    )
    assert set(
        signature_tree.merge_similar(sets, np.arange(1_000), Fraction(9, 10))
    ) == {0}
    assert len(calls) == 999


@pytest.mark.parametrize(("words", "threshold"), [(3, 0.9), (5, 0.8)])
def test_clusters_near_duplicates_across_tiles(spark, words, threshold):
    original = generate_text("crowd", 200)
    cluster = [replace_words(original, 1 + n % 4, n) for n in range(150)]
    # Each of these meets the similarity threshold with only one member of the cluster.
    border_texts = [replace_words(text, 3, "further") for text in cluster[::3]]
    texts = (
        cluster + border_texts + [cluster[0]] * 100 + _generate_near_duplicates(3, 150)
    )
    rows = list(zip(Random(0).sample(range(-500, 500), len(texts)), texts))
    result_df = cluster_near_duplicates(
        make_documents(spark, rows), words, threshold, tile_shingles=5_000
    )
    expected = jaccard_classes(rows, words, threshold)
    assert collect_rows(result_df, "doc_id", "n_shingles", "component_id") == expected


def test_counts_each_link_once_across_bundles_and_tiles(spark):
    cluster = [
        replace_words(generate_text("crowd", 200), 1 + n % 4, n) for n in range(150)
    ]
    texts = (
        cluster
        + [cluster[0]] * 40
        + [cluster[1].upper(), None, "", ""]
        + _generate_near_duplicates(3, 150)
    )
    rows = list(enumerate(texts)) + [(None, cluster[2]), (5, cluster[5])]
    result_df = cluster_near_duplicates(
        make_documents(spark, rows), 3, 0.9, 5_000, count_links=True
    )
    pairs = similar_pairs([shingles(text, 3) for _, text in rows], 0.9)
    link_counts = Counter(index for pair in pairs for index in pair)
    expected = Counter(
        (doc_id, link_counts[index]) for index, (doc_id, _) in enumerate(rows)
    )
    assert Counter(collect_rows(result_df, "doc_id", "n_links")) == expected


def test_count_links_handles_empty_input(spark):
    result_df = cluster_near_duplicates(make_documents(spark, []), count_links=True)
    assert result_df.dtypes[-1] == ("n_links", "bigint") and result_df.collect() == []


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    nine_shingle_text = " ".join("abcdefghijk")
    long_text = " ".join(f"w{n}" for n in range(150_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\twords"),
        (5, "two\twords"),
    ]
    rows += [
        (None, "two words"),
        (None, "alone"),
        (6, nine_shingle_text),
        (7, f"{nine_shingle_text} l"),
        (6, f"y z {nine_shingle_text}"),
    ]
    rows += [(8, long_text), (9, replace_words(long_text, 500, 0))]
    result_df = cluster_near_duplicates(
        make_documents(spark, rows), words=3, threshold=0.9
    )
    assert collect_rows(result_df.drop("row_key")) == [
        *[(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)],
        *[(4, 1, 4, True), (5, 1, 4, False), (5, 1, 4, False)],
        *[(6, 9, 6, True), (6, 11, 6, True), (7, 10, 6, False)],
        *[(8, 149_998, 8, True), (9, 149_998, 8, False)],
        *[(None, 1, 4, False), (None, 1, None, True)],
    ]
