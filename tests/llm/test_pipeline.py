"""Test the pipeline on a corpus with known defects. All texts and insults are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from ledgerlens.sources.outputs import OutputTable
from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import (
    make_documents,
    replace_words,
    insulting,
    generate_text,
    write_corpus,
)

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN = list(range(100))
TOXIC = list(range(100, 140))


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    texts = {n: generate_text(n, 80) for n in CLEAN} | {
        n: insulting(generate_text(n, 80), n) for n in TOXIC
    }
    texts |= {
        200: texts[1],
        201: replace_words(texts[2], 1, 0),
        202: f"{generate_text(202, 80)} {BENCHMARK_ITEM}",
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[(n, text, "aa") for n, text in texts.items()],
        labels=[(n, 1, int(n in TOXIC)) for n in CLEAN[:80] + TOXIC[:30]],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_drops_expected_rows_and_interrupted_run_resumes(
    spark, corpus, output, stopping_at
):
    with stopping_at("benchmark_decontamination"):
        corpus_pipeline.run(spark, corpus, output)
    tokens_df = corpus_pipeline.run(spark, corpus, output)
    assert collect_rows(tokens_df, "doc_id", "round_trip") == [(n, True) for n in CLEAN]
    assert len(list(Path(output, "toxicity").iterdir())) == 1

    for (stage_name, _), remaining_bad_ids in zip(
        corpus_pipeline.STAGES, ([200, 201, 202], [201, 202], [202], [])
    ):
        stage_df = OutputTable(spark, f"{output}/{stage_name}").read()
        assert stage_df.columns == ["doc_id", "text", "lang"]
        assert collect_values(stage_df, "doc_id") == CLEAN + remaining_bad_ids


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.drop_toxic, [1, 2, 3, 3, 4, 5, 6, None, None]),
        (corpus_pipeline.drop_exact_copies, [1, 3, 4, 4, 5, 6, None]),
        (corpus_pipeline.drop_near_copies, [1, 2, 3, 4, 4, 5, None]),
        (corpus_pipeline.drop_contaminated, [1, 2, 3, 3, 4, 5, 6, None, None]),
    ],
)
def test_filter_stage_preserves_schema_and_handles_edge_case_rows(
    spark, corpus, stage, expected
):
    duplicate_text = generate_text("same", 80)
    long_text = generate_text("long", 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, duplicate_text),
        (None, generate_text("other", 80)),
    ]
    rows += [
        (4, insulting(generate_text("rude", 80), 0)),
        (4, BENCHMARK_ITEM),
        (5, long_text),
        (6, replace_words(long_text, 9, 0)),
    ]
    documents = make_documents(spark, rows)
    result_df = stage(spark, documents, corpus)
    assert result_df.dtypes == documents.dtypes
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
