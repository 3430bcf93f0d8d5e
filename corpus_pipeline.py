"""Clean, deduplicate and tokenize raw documents for model training.

    spark-submit corpus_pipeline.py <corpus folder> <output folder>

The corpus folder contains the `documents`, `labels` and `benchmark` tables. Each stage consumes the
full output of the previous one. The first four only filter rows and preserve the input schema. In
every stage, null text is treated as empty, null ids sort last, and empty input produces empty
output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import find_benchmark_items
from ledgerlens.llm.exact_dedup import find_exact_duplicates, without_whitespace
from ledgerlens.llm.jaccard_join import cluster_near_duplicates
from ledgerlens.llm.queries import DECISION_SCORE
from ledgerlens.llm.rows import drop_rows, keep_rows
from ledgerlens.llm.tables import read_corpus_table, read_labels
from ledgerlens.llm.tokenizer import tokenize
from ledgerlens.llm.toxicity import train_toxicity_model
from ledgerlens.llm.vocabulary import load_vocabulary
from ledgerlens.session import build_session, new_temp_path
from ledgerlens.sources.outputs import OutputTable


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus's labelled documents and keep rows scoring below 0.7.

    Each row is scored independently. If there are no labels, all rows are kept.
    """
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    model = train_toxicity_model(training_docs, read_labels(spark, sf_dir, "toxic"))
    return docs.filter(model.score("text") < DECISION_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    groups = find_exact_duplicates(docs, normalise=without_whitespace, prefer=F.length)
    return keep_rows(docs, groups.filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Texts match at a Jaccard threshold of 0.8 over five-word shingles. Blank texts never match.
    """
    return keep_rows(
        docs, cluster_near_duplicates(docs, words=5, threshold=0.8).filter("kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item, including matches with up to 10% of it edited."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_rows(docs, find_benchmark_items(docs, benchmark))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `token_ids`, `n_tokens` and a `round_trip` flag."""
    return tokenize(docs, load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output.

    Each stage is checkpointed as Parquet under `output`, which defaults to a new path in the shared
    folder. Rerunning with the same `output` resumes after the last completed stage.
    """
    output = output or new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = OutputTable(spark, f"{output}/{name}")
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder to write to; reuse it to resume")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output).show(truncate=60)
