"""Test exact and line-level deduplication against hand-computed results."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import find_exact_duplicates, without_whitespace
from ledgerlens.llm.line_dedup import LINES, PARAGRAPHS, remove_repeated_units
from ledgerlens.llm.rows import with_group_totals
from tests.comparing import collect_rows
from tests.llm.corpora import make_documents, generate_text

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(text, 1, 1)])
def test_keeps_longest_text_then_smallest_id_despite_hash_collisions(
    spark, content_hash
):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\vb"),
        (4, "a\u00a0b"),
        (5, "Ab"),
        (6, None),
        (7, ""),
    ]
    rows += [
        (8, " \t\n\f\r"),
        (9, f"{long_text}1"),
        (10, f"{long_text}2"),
        (11, f"{long_text} 2"),
    ]
    result_df = find_exact_duplicates(
        make_documents(spark, rows), without_whitespace, F.length, content_hash
    )
    assert collect_rows(result_df, *RESULT_COLUMNS) == [
        *[
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
        *[(6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)],
        *[(9, 9, 1, True), (10, 11, 2, False), (11, 11, 2, True)],
    ]


def test_matches_exact_bytes_and_keeps_smallest_id_by_default(spark):
    rows = [(2, "x"), (1, "x"), (1, "x"), (None, "x"), (None, "y"), (1, "x ")]
    assert collect_rows(
        find_exact_duplicates(make_documents(spark, rows)), *RESULT_COLUMNS
    ) == [
        *[(1, 1, 1, True), (1, 1, 4, True), (1, 1, 4, True), (2, 1, 4, False)],
        *[(None, 1, 4, False), (None, None, 1, True)],
    ]


def test_splits_skewed_group_across_partitions_without_python_udfs(
    spark, large_dimensions, setting, capsys
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text = F.when(F.col("id") % 10 > 0, "same").otherwise(F.col("id").cast("string"))
    result_df = find_exact_duplicates(
        spark.range(4_000).select("id", text).toDF("doc_id", "text")
    )
    assert result_df.where("kept").count() == 401
    assert (
        max(n for _, n in result_df.groupBy(F.spark_partition_id()).count().collect())
        < 2_000
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_group_totals_spread_skewed_key_across_partitions(
    spark, large_dimensions, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "16")
    skewed_df = spark.range(4_000).withColumn("key", F.col("id") < 10)
    result_df = with_group_totals(
        skewed_df, ["key"], ["id"], size=(F.sum, F.lit(1)), low=(F.min, "id")
    )
    assert collect_rows(result_df.drop("id").distinct()) == [
        (False, 3_990, 10),
        (True, 10, 0),
    ]
    assert (
        max(n for _, n in result_df.groupBy(F.spark_partition_id()).count().collect())
        < 1_400
    )


def _collect_removals(df) -> list[tuple]:
    return sorted(
        (str(r.doc_id), r.text, list(map(tuple, r.removed))) for r in df.collect()
    )


def test_removes_later_duplicate_lines_and_reports_byte_offsets(spark):
    rows = [
        (2, "é\nSame  LINE\nok\nsame line"),
        (1, "ok\nsame line\r\nother one\nother one\nsame line\nend"),
    ]
    result_df = remove_repeated_units(
        make_documents(spark, rows), [replace(LINES, min_chars=5)]
    )
    assert _collect_removals(result_df) == [
        ("1", "ok\nsame line\r\nother one\nend", [(24, 44)]),
        ("2", "é\nok\n", [(3, 14), (17, 26)]),
    ]


def test_keeps_duplicate_paragraph_in_best_ranked_document(spark):
    rows = [(1, "a b\nc\n\nfirst"), (2, "second\n \na\nb c"), (3, "a b c")]
    paragraphs = replace(PARAGRAPHS, min_chars=1)
    rank = F.when(F.col("doc_id") < 3, -F.col("doc_id"))
    result_df = remove_repeated_units(make_documents(spark, rows), [paragraphs], rank)
    assert [text for _, text, _ in _collect_removals(result_df)] == [
        "first",
        "second\n \na\nb c",
        "",
    ]


def test_removes_inline_quotation_but_keeps_its_short_clauses(spark):
    quotation = f"{generate_text(1, 12)}, in short, {generate_text(2, 12)}. "
    rows = [(1, f"First. {quotation}End"), (2, f"Second: {quotation.upper()}Other end")]
    actual = _collect_removals(remove_repeated_units(make_documents(spark, rows)))
    assert [text for _, text, _ in actual] == [
        rows[0][1],
        "Second: IN SHORT, Other end",
    ]


def _deduplicate_texts(spark, rows: list[tuple]) -> list[str]:
    return [
        row.text
        for row in sorted(remove_repeated_units(make_documents(spark, rows)).collect())
    ]


def test_deduplicates_frequent_short_lines(spark):
    rows = [
        (n, f"{generate_text(n, 12)}\nTop\n{generate_text(-n, 12)}")
        for n in range(1, 31)
    ]
    expected = [
        rows[0][1],
        *(text.replace("Top\n", "") for _, text in rows[1:]),
        "again\n",
    ]
    assert _deduplicate_texts(spark, [*rows, (31, "again\n" * 180)]) == expected


@pytest.mark.parametrize("gap", ["", "\n \r\n"])
def test_removes_passage_of_short_lines_on_second_occurrence(spark, gap):
    passage = "".join(f"item {n}\n{gap}" for n in range(30))
    rows = [(1, f"First\n{passage}End"), (2, f"Second\n{passage}Other end")]
    assert _deduplicate_texts(spark, rows) == [
        rows[0][1],
        f"Second\n{gap * 30}Other end",
    ]


def test_keeps_rare_short_line_in_unique_context_despite_duplicate_rows(spark):
    rows = [
        (n, f"{generate_text(n, 12)}\nYes.\n{generate_text(-n, 12)}")
        for n in [1, 2] + [3] * 10
    ]
    assert _deduplicate_texts(spark, rows) == [text for _, text in rows]


def test_line_dedup_handles_edge_case_rows(spark):
    line = generate_text(1, 10) + "\n"
    long_text = generate_text(2, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, line),
        (3, line),
        (3, line),
        (4, line * 20_000),
        (4, long_text),
    ]
    assert _collect_removals(remove_repeated_units(make_documents(spark, rows))) == [
        *[("1", "", []), ("2", "", []), ("3", line, []), ("3", line, [])],
        *[
            ("4", "", [(0, 20_000 * len(line))]),
            ("4", long_text, []),
            ("None", "", [(0, len(line))]),
        ],
    ]
