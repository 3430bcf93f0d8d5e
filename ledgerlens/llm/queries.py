"""Queries that run each operator with production settings on a full table in a corpus folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import sanitize_utf8
from ledgerlens.llm.decontamination import find_benchmark_items
from ledgerlens.llm.exact_dedup import find_exact_duplicates, without_whitespace
from ledgerlens.llm.jaccard_join import cluster_near_duplicates
from ledgerlens.llm.language import train_language_model
from ledgerlens.llm.line_dedup import remove_repeated_units
from ledgerlens.llm.quality import train_quality_model
from ledgerlens.llm.rows import select_keyed_rows
from ledgerlens.llm.suffix_dedup import remove_repeated_strings
from ledgerlens.llm.tables import read_corpus_table, read_labels
from ledgerlens.llm.tokenizer import tokenize
from ledgerlens.llm.toxicity import train_toxicity_model
from ledgerlens.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from ledgerlens.llm.vocabulary import load_vocabulary

DECISION_SCORE = 0.7

# URL allow/block rules, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row is in the given holdout fold. Rows with a null id always are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))


def _train_and_predict(
    spark: SparkSession, folder: str, train: Callable, label: str, held_out: Column
) -> DataFrame:
    documents = read_corpus_table(spark, folder, "documents")
    model = train(documents, read_labels(spark, folder, label).filter(~held_out))
    score = model.score("text").alias("score")
    return documents.select("doc_id", held_out.alias("held_out"), score).withColumn(
        "predicted", (F.col("score") >= DECISION_SCORE).cast("int")
    )


def _removal_counts() -> list[Column]:
    zero = F.lit(0).cast("bigint")
    n_removed = F.aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    n_spans = F.size("removed").cast("bigint")
    return [F.col("n_bytes"), n_removed.alias("n_removed"), n_spans.alias("n_spans")]


def sentencepiece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    return tokenize(read_corpus_table(spark, folder, "documents"), load_vocabulary())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a quarter of labels."""
    return _train_and_predict(
        spark, folder, train_quality_model, "quality", _in_fold(2, of=4)
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report the removals per document.

    `n_bytes` and the `removed` spans refer to the input. `text` is the remaining text, with U+FFFD
    where a removal split a character. `kept_sha256` hashes the bytes before that replacement.
    """
    deduped = remove_repeated_strings(
        read_corpus_table(spark, folder, "documents"), min_length=400
    )
    digest = F.sha2("kept", 256).alias("kept_sha256")
    text = F.col("kept").cast("string")
    return deduped.select(
        "doc_id", *_removal_counts(), digest, "removed", sanitize_utf8(text)
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    documents = read_corpus_table(spark, folder, "documents")
    clusters = cluster_near_duplicates(documents, words=3, threshold=0.9)
    return clusters.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out a third of labels."""
    return _train_and_predict(
        spark, folder, train_toxicity_model, "toxic", _in_fold(1, of=3)
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `contaminated` flag and the benchmark items it matches."""
    documents = read_corpus_table(spark, folder, "documents")
    matches_by_doc = (
        find_benchmark_items(documents, read_corpus_table(spark, folder, "benchmark"))
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("item_id", "distance"))).alias(
                "matches"
            )
        )
    )
    matches = F.coalesce("matches", F.array())
    return (
        select_keyed_rows(documents)
        .join(matches_by_doc, "row_key", "left")
        .select(
            "doc_id",
            (F.size(matches) > 0).alias("contaminated"),
            F.size(matches).alias("n_matches"),
            matches.alias("matches"),
        )
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and long clauses, returning each document's text and removed spans."""
    deduped = remove_repeated_units(read_corpus_table(spark, folder, "documents"))
    return deduped.select("doc_id", *_removal_counts(), "removed", "text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES`. Pages that match no rule are allowed."""
    return filter_urls(
        read_corpus_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that differ only in whitespace, marking the longest in each group as kept."""
    documents = read_corpus_table(spark, folder, "documents")
    groups = find_exact_duplicates(
        documents, normalise=without_whitespace, prefer=F.length
    )
    digest = F.col("content_sha256").alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's most likely language, holding out a fifth of the `lang` labels."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = train_language_model(documents.filter(~held_out), load_vocabulary())
    prediction = model.predict("text").alias("guess")
    predictions = documents.select("doc_id", held_out.alias("held_out"), prediction)
    return predictions.select("doc_id", "held_out", "guess.*")
