"""Test pigeonhole search against dynamic-programming edit distance, using synthetic items."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.decontamination import ItemIndex, find_benchmark_items
from ledgerlens.llm.edit_distance import best_distance
from tests.comparing import collect_rows
from tests.llm.brute_force import substring_distance
from tests.llm.corpora import make_documents, generate_text, with_conflicting_columns


def _apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        inserted, n_deleted = rng.choice([("q", 1), ("q", 0), ("", 1)])
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé😀", max_size=120))
def test_myers_distance_matches_dynamic_programming(pattern, text):
    assert best_distance(pattern, text) == substring_distance(pattern, text)


@pytest.mark.parametrize("percent", [0, 1, 10, 25])
def test_finds_all_matches_and_distances_within_edit_threshold(percent):
    rng = Random(percent)
    items = [generate_text(n, size, "bb") for n, size in enumerate((5, 8, 14, 22))] + [
        "ab" * 20
    ]
    texts = [
        generate_text(n, n % 4)
        + _apply_random_edits(item, rng.randint(0, len(item) * percent // 80 + 1), rng)
        for n, item in enumerate(items * 12)
    ]
    texts += [items[3][:60], items[3][60:], ""]
    distances = [[substring_distance(item, text) for item in items] for text in texts]
    expected = [
        [
            (n, distance)
            for n, distance in enumerate(row)
            if 100 * distance <= percent * len(items[n])
        ]
        for row in distances
    ]
    actual = (
        ItemIndex(list(enumerate(items)), percent / 100)
        .search(pa.array(texts))
        .to_pylist()
    )
    normalized_indices = [
        n for n, text in enumerate(texts) if text == " ".join(text.split())
    ]
    assert [[tuple(m.values()) for m in actual[n]] for n in normalized_indices] == [
        expected[n] for n in normalized_indices
    ]
    assert 10 < sum(map(len, expected)) < len(texts)


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_handles_edge_case_rows_in_documents_and_benchmark(spark, block_chars):
    a, b, c = (generate_text(seed, 20) for seed in "abc")
    items = [(1, a), (1, a), (None, b), (3, c), (4, None), (5, ""), (6, "the")]
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )
    rows = [
        (1, None),
        (2, ""),
        (None, a.upper().replace(" ", "\n ")),
        (3, b),
        (3, b),
        (3, "the"),
    ]
    rows += [
        (4, f"{generate_text('long', 200_000, 'bb')} {c[:50]}Q{c[51:]}"),
        (5, generate_text("clean", 500)),
    ]
    result_df = find_benchmark_items(
        make_documents(spark, rows), benchmark, block_chars=block_chars
    )
    assert collect_rows(result_df, "doc_id", "item_id", "distance") == [
        *[(3, 6, 0), (3, 6, 0), (3, 6, 0), (3, None, 0), (3, None, 0)],
        *[(4, 3, 1), (4, 6, 0), (5, 6, 0)],
        *[(None, 1, 0), (None, 1, 0)],
    ]


def test_short_items_require_exact_match_on_word_boundaries(spark):
    # The questions and the documents that quote them are synthetic.
    items = [
        (1, "Who built the bridge of Zor?"),
        (2, "na na"),
        (3, "谁建了这座桥"),
        (4, " \n"),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = [
        (1, 'Asked: "WHO built the\n bridge of Zor?"'),
        (2, "Who built the bridge of Zur?"),
    ]
    rows += [
        (3, "banana na na"),
        (4, "banana na, na nap"),
        (5, "na n"),
        (6, "a"),
        (7, "na na"),
    ]
    rows += [(8, "请问谁建了这座桥呢")]
    result_df = find_benchmark_items(make_documents(spark, rows).coalesce(1), benchmark)
    expected = [(1, 1, 0), (3, 2, 0), (7, 2, 0), (8, 3, 0)]
    assert collect_rows(result_df, "doc_id", "item_id", "distance") == expected
