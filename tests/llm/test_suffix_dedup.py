"""Test suffix-array deduplication against brute-force sliding-window counts."""

from __future__ import annotations

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import suffix_dedup
from ledgerlens.llm.anchors import AnchorScheme
from ledgerlens.llm.rows import select_keyed_rows
from ledgerlens.llm.suffix_dedup import remove_repeated_strings
from ledgerlens.llm.suffix_sort import sort_with_lcp
from tests.llm.brute_force import without_repeated_strings
from tests.llm.corpora import make_documents, generate_text


def _assert_matches_brute_force(
    spark, rows: list[tuple], min_length: int, **options
) -> None:
    expected = without_repeated_strings([text for _, text in rows], min_length)
    actual = remove_repeated_strings(
        make_documents(spark, rows), min_length, **options
    ).collect()
    assert sorted(
        (str(r.doc_id), list(map(tuple, r.removed)), bytes(r.kept)) for r in actual
    ) == (sorted((str(doc_id), *result) for (doc_id, _), result in zip(rows, expected)))


def _generate_overlapping_texts(seed: int, length: int) -> list[tuple[int, str]]:
    """Generate texts from arbitrary slices of shared passages and random or periodic strings."""
    rng = Random(seed)
    passages = ["".join(rng.choices("ab\0é", k=3 * length)) for _ in range(3)]

    def generate_segment() -> str:
        start = rng.randrange(2 * length)
        size = rng.randrange(2 * length)
        random_text = "".join(rng.choices("ab\0é", k=size))
        periodic_text = (random_text[: rng.choice((1, 2, 7, length // 2))] * size)[
            :size
        ]
        return rng.choice(
            [random_text, periodic_text, *(p[start : start + size] for p in passages)]
        )

    return [
        (n, "".join(generate_segment() for _ in range(rng.randrange(5))))
        for n in range(120)
    ]


def test_multikey_quicksort_returns_sort_order_and_lcp_lengths():
    rows = np.random.default_rng(0).choice(
        np.uint8([0, 1, 255]), (3_000, 19), p=[0.9, 0.05, 0.05]
    )
    order, lcp_lengths = sort_with_lcp(rows)
    expected = sorted(map(bytes, rows))
    assert list(map(bytes, rows[order])) == expected and sorted(order) == list(
        range(len(rows))
    )
    assert list(lcp_lengths[1:]) == [
        len(os.path.commonprefix(p)) for p in zip(expected, expected[1:])
    ]


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(16, 2_000), (45, 5_000), (400, 20_000)]
)
def test_finds_duplicate_substrings_across_many_small_buckets(
    spark, length, bucket_bytes
):
    _assert_matches_brute_force(
        spark,
        _generate_overlapping_texts(length, length),
        length,
        bucket_bytes=bucket_bytes,
    )


def test_oversized_buckets_are_sorted_in_shards(spark):
    _assert_matches_brute_force(
        spark, _generate_overlapping_texts(1, 45), 45, bucket_bytes=3_000, max_buckets=4
    )

    texts = [generate_text(n, 500) for n in range(100)]
    batch = pa.record_batch({"row_key": [bytes(16)] * len(texts), "text": texts})
    (packets,) = suffix_dedup._Buckets(
        AnchorScheme(400), np.empty(0, "S408"), shards=8
    ).deal([batch])
    sizes = list(map(len, packets["packet"].to_pylist()))
    assert len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)


def test_matches_respect_min_length_and_document_boundaries(spark):
    a, b, c = (generate_text(seed, 100)[:400] for seed in "abc")
    texts = [
        f"1{a}2",
        f"3{a}4",
        f"5{b[:399]}6",
        f"7{b[:399]}8",
        c,
        c[:200],
        c[200:],
        "z" * 401,
    ]
    actual = sorted(
        remove_repeated_strings(make_documents(spark, list(enumerate(texts)))).collect()
    )
    assert [row.kept.decode() for row in actual] == ["12", "34", *texts[2:7], ""]


def test_handles_edge_case_rows(spark):
    texts = [generate_text(seed, 90) for seed in range(5)]
    long_text = generate_text("long", 30_000)
    rows = [
        (1, None),
        (2, ""),
        (None, texts[0]),
        (None, texts[1]),
        (3, texts[2]),
        (3, texts[2]),
    ]
    rows += [
        (4, texts[3]),
        (4, texts[4] + texts[0]),
        (5, long_text + long_text[9_000:9_500]),
        (6, "ab" * 100_000),
    ]
    _assert_matches_brute_force(spark, rows, 400)


def test_frequent_passage_is_distributed_across_buckets(spark):
    passage = generate_text("shared", 75)
    rows = [
        (n, f"{generate_text(n, 3)} {passage} {generate_text(-n, 3)}")
        for n in range(450)
    ]
    rows += [(n, passage) for n in range(450, 900)]
    _assert_matches_brute_force(spark, rows, 400, bucket_bytes=60_000)

    keyed_df = select_keyed_rows(make_documents(spark, rows))
    anchor_scheme = AnchorScheme(400)
    splitters = suffix_dedup._sample_splitters(
        keyed_df, anchor_scheme, buckets=30, suffixes=1
    )
    buckets = suffix_dedup._Buckets(anchor_scheme, splitters)
    (packets,) = buckets.deal(keyed_df.toArrow().to_batches())
    assert len(packets) >= 28


def test_frequent_passage_materializes_few_intermediate_rows(spark, monkeypatch):
    materialized_dfs = []
    materialize = suffix_dedup.materialize

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(suffix_dedup, "materialize", materialize_spy)
    passage = generate_text("shared", 100)[:395]
    rows = [
        (n, f"{generate_text(n, 80)} {passage} {generate_text(-n - 1, 3)}")
        for n in range(400)
    ]
    _assert_matches_brute_force(spark, rows, 400, bucket_bytes=30_000)
    assert materialized_dfs[-1].count() < 25 * len(rows)


def test_periodic_text_produces_few_anchor_records():
    batch = pa.record_batch({"row_key": [bytes(16)], "text": ["again " * 50_000]})
    assert sum(map(len, AnchorScheme(400).records(batch))) <= 3
