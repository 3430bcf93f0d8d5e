"""Language identification with one unigram model per language over a fixed public vocabulary.

A text's likelihood is summed over all segmentations, so language scores do not depend on how a
particular tokenizer splits it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.literals import literal_array
from ledgerlens.llm.arrays import parent_indices
from ledgerlens.llm.batches import map_column_batches, sum_over_texts, sanitize_utf8
from ledgerlens.llm.lattice import Lattice
from ledgerlens.llm.vocabulary import Vocabulary
from ledgerlens.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500
BATCH_BYTES = 2**21
# Fraction of each language's probability mass spread uniformly to cover unseen pieces.
SMOOTHING = 0.01
# Expected counts are accumulated in fixed point, as integer multiples of this unit.
COUNT_UNIT = 2**-20


@dataclass(frozen=True)
class LanguageModel:
    """Unigram classifier. `log_priors` and `log_probabilities` rows follow the order of `languages`."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language (`lang_pred`) and its probability (`score`).

        Prediction is case-insensitive, and ties are broken alphabetically. Returns `und` with a
        score of 0 if the text is null or has no letters, or if the model has no languages.
        """
        return_type = "struct<lang_pred: string, score: double>"
        return map_column_batches(
            sanitize_utf8(text), self.predict_batch, return_type, BATCH_BYTES
        )

    def predict_batch(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            valid_idx = pc.indices_nonzero(
                pc.match_substring_regex(texts, r"\pL")
            ).to_numpy()
            log_joint = (self.log_likelihoods(texts) + self.log_priors)[valid_idx]
            labels[valid_idx] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[valid_idx] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        words = self.vocabulary.split(pc.utf8_lower(texts))
        lattice = Lattice(self.vocabulary, words.distinct)
        word_to_text = parent_indices(words.offsets)
        word_scores = (
            lattice.log_likelihoods(row)[words.numbers]
            for row in self.log_probabilities
        )
        return np.column_stack(
            [np.bincount(word_to_text, row, len(texts)) for row in word_scores]
        )


def _add_expected_counts(
    vocabulary: Vocabulary,
    log_probabilities: np.ndarray,
    counts: np.ndarray,
    batch: pa.RecordBatch,
) -> None:
    language_ids = batch["language"].to_numpy()
    for language_id in np.unique(language_ids):
        words = vocabulary.split(
            pc.utf8_lower(batch["text"].filter(language_ids == language_id))
        )
        lattice = Lattice(vocabulary, words.distinct)
        posteriors = lattice.edge_probabilities(log_probabilities[language_id])
        scaled_counts = np.rint(posteriors / COUNT_UNIT).astype(np.int64)
        np.add.at(
            counts[language_id],
            lattice.piece,
            scaled_counts * np.bincount(words.numbers)[lattice.word],
        )


def train_language_model(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    rows_per_language: int = 3_000,
    iterations: int = 3,
) -> LanguageModel:
    """Train on the `lang` labels with expectation-maximization, one Spark job per iteration.

    Priors are estimated from all rows, and piece probabilities from a stratified random sample
    averaging at most `rows_per_language` per language. Rows with null `lang` or `text` are ignored.
    """
    labeled_df = documents_df.select("doc_id", "lang", "text").dropna(
        subset=["lang", "text"]
    )
    doc_counts = dict(
        sorted(labeled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    shape = len(doc_counts), len(vocabulary.scores)
    log_probabilities = np.full(shape, -np.log(shape[1]))

    language_id = (
        F.array_position(literal_array(doc_counts, "string"), F.col("lang")).cast("int")
        - 1
    )
    sample_bucket = F.pmod(
        F.xxhash64("doc_id", "text"),
        literal_array(doc_counts.values(), "bigint")[language_id],
    )
    sample_df = materialize(
        labeled_df.filter(sample_bucket < rows_per_language)
        .select(language_id.alias("language"), sanitize_utf8())
        .repartition(documents_df.sparkSession.sparkContext.defaultParallelism)
        .sortWithinPartitions("language")
    )
    for _ in range(iterations):
        accumulate = partial(_add_expected_counts, vocabulary, log_probabilities)
        counts = sum_over_texts(sample_df, accumulate, shape, BATCH_BYTES)
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_probabilities = np.log((1 - SMOOTHING) * frequencies + SMOOTHING / shape[1])
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    return LanguageModel(vocabulary, list(doc_counts), log_priors, log_probabilities)
