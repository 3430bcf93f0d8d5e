"""Test the queries on the sample corpus against reference SQL, brute force or held-out labels."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import pytest

from ledgerlens.llm import queries, queries_sql
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import generate_text, read_rows, write_corpus

EXPECTED_SCHEMAS = {
    queries.sentencepiece_tokens: "token_ids array<int>, n_tokens bigint, round_trip boolean",
    queries.quality_scores: "held_out boolean, score double, predicted int",
    queries.suffix_array_dedup: (
        "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
    queries.ngram_jaccard_join: "n_shingles bigint, component_id bigint",
    queries.toxicity_scores: "held_out boolean, score double, predicted int",
    queries.benchmark_decontamination: "contaminated boolean, n_matches int",
    queries.line_dedup: "n_bytes bigint, n_removed bigint, n_spans bigint",
    queries.url_verdicts: "host string, path string, rule string, verdict string",
    queries.exact_dedup: "keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.language_id: "held_out boolean, lang_pred string, score double",
}


def _assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("name", ["exact_dedup", "url_verdicts", "ngram_jaccard_join"])
def test_query_matches_reference_sql(spark, sample_corpus, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_corpus}/{table}.parquet'"
            )
        expected = sorted(connection.sql(getattr(queries_sql, name.upper())).fetchall())
    assert collect_rows(getattr(queries, name)(spark, sample_corpus)) == expected


def test_suffix_array_dedup_matches_brute_force(spark, sample_corpus):
    ids, texts = zip(*read_rows(sample_corpus, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        + (spans, kept_bytes.decode(errors="replace"))
        for doc_id, n_bytes, (spans, kept_bytes) in zip(
            ids,
            (len(t.encode()) for t in texts),
            brute_force.without_repeated_strings(texts, 400),
        )
    ]
    assert collect_rows(queries.suffix_array_dedup(spark, sample_corpus)) == expected
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)


def test_suffix_array_dedup_returns_removed_spans_and_remaining_text(spark, tmp_path):
    passage = generate_text("shared", 100)[:400]
    unique_text = generate_text("clean", 100)
    # Synthetic case: "é" and "è" share their first UTF-8 byte, so the removed span splits a character.
    texts = [
        f"a{passage}b",
        f"cd{passage}é",
        f"{passage}è!",
        passage,
        unique_text,
        None,
    ]
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    actual = sorted(queries.suffix_array_dedup(spark, corpus_dir).collect())
    assert [(list(map(tuple, row.removed)), row.text) for row in actual] == [
        ([(1, 401)], "ab"),
        ([(2, 403)], "cd\ufffd"),
        ([(0, 401)], "\ufffd!"),
        ([(0, 400)], ""),
        ([], unique_text),
        ([], ""),
    ]
    assert actual[1].kept_sha256 == hashlib.sha256(b"cd\xa9").hexdigest()


def test_line_dedup_matches_sequential_reference(spark, sample_corpus):
    ids, texts = zip(*read_rows(sample_corpus, "documents", "doc_id", "text"))
    actual = sorted(queries.line_dedup(spark, sample_corpus).collect())
    assert [row.doc_id for row in actual] == list(ids)
    removals = [(list(map(tuple, row.removed)), row.text.encode()) for row in actual]
    assert removals == brute_force.remove_repeated_lines(texts)
    assert all(row.n_bytes - row.n_removed == len(row.text.encode()) for row in actual)


def test_decontamination_flags_documents_containing_benchmark_items(
    spark, sample_corpus
):
    def read_normalized(table: str, id_column: str) -> list[tuple[int, str]]:
        rows = read_rows(sample_corpus, table, id_column, "text")
        return [(row_id, " ".join(text.lower().split())) for row_id, text in rows]

    items = read_normalized("benchmark", "item_id")
    expected = [
        (doc_id, sum(item in text for _, item in items))
        for doc_id, text in read_normalized("documents", "doc_id")
    ]
    result_df = queries.benchmark_decontamination(spark, sample_corpus)
    assert collect_rows(result_df, "doc_id", "n_matches") == expected
    assert (
        result_df.filter("contaminated").count()
        == sum(count > 0 for _, count in expected)
        > 0
    )


def test_tokenization_round_trips_every_document(spark, sample_corpus):
    actual = collect_rows(
        queries.sentencepiece_tokens(spark, sample_corpus), "doc_id", "round_trip"
    )
    assert actual == [
        (*row, True) for row in read_rows(sample_corpus, "documents", "doc_id")
    ]


@pytest.mark.parametrize(
    ("query", "column", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 1, 3),
    ],
)
def test_scores_are_accurate_on_held_out_labels(
    spark, sample_corpus, query, column, fold, folds
):
    rows = query(spark, sample_corpus).collect()
    assert len(rows) == len(read_rows(sample_corpus, "documents", "doc_id"))
    assert all(
        row.held_out == (_assign_fold(row.doc_id, folds) == fold) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    labels = dict(read_rows(sample_corpus, "labels", "doc_id", column))
    for label in (0, 1):
        is_correct = [
            r.predicted == label
            for r in rows
            if r.held_out and labels.get(r.doc_id) == label
        ]
        assert sum(is_correct) >= (0.95 if len(is_correct) > 50 else 0.7) * len(
            is_correct
        )


def test_language_id_is_accurate_on_held_out_documents(spark, sample_corpus):
    languages = dict(read_rows(sample_corpus, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, sample_corpus).collect()
    assert len(rows) == len(languages)
    assert all(row.held_out == (_assign_fold(row.doc_id, 5) == 0) for row in rows)
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path))
    assert ", ".join(" ".join(column) for column in result_df.dtypes[1:]).startswith(
        EXPECTED_SCHEMAS[query]
    )
    assert result_df.collect() == []
