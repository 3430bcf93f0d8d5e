"""A toxicity classifier: logistic regression on character n-grams with naive Bayes scaling.

Each feature is scaled by its log-count ratio between toxic and clean texts before the weights are
fitted (Wang and Manning, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ledgerlens.llm.arrays import ODD_MULTIPLIER, parent_indices
from ledgerlens.llm.batches import (
    code_points,
    fold,
    map_column_batches,
    sum_over_texts,
    sanitize_utf8,
)
from ledgerlens.llm.training import labelled_sample, minimise, sigmoid

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 6
HASH_BITS = 22
# Length normalization: in texts longer than this, n-gram counts effectively become rates.
PASSAGE_CHARS = 1_000
# Log-scaled counts are summed in fixed point, as integer multiples of this unit.
COUNT_UNIT = 2**-10
# Bin width on the log1p(evidence) scale for n-grams that share a weight.
BAND_WIDTH = 2**-5

TRAINING_STEPS = 800
MINIBATCH_SIZE = 2_000
WEIGHT_DECAY = 0.1


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the text index, hash and log-scaled count of each distinct n-gram in each text.

    N-grams are extracted within lowercased words, each padded with a space on both sides.
    """
    chars, offsets = code_points([f" {fold(text)} " for text in texts.to_pylist()])
    rolling_hash = chars * ODD_MULTIPLIER
    in_word = np.ones(len(chars), bool)
    non_space = chars != 32
    keys = []
    for size in range(2, LONGEST_NGRAM + 1):
        rolling_hash = rolling_hash[:-1]
        in_word = in_word[:-1]
        rolling_hash += chars[size - 1 :]
        rolling_hash *= ODD_MULTIPLIER
        if size >= SHORTEST_NGRAM:
            hashes = (rolling_hash >> 64 - HASH_BITS).view(np.int64)
            pos = np.flatnonzero(in_word)
            keys.append(
                parent_indices(np.searchsorted(pos, offsets)) << HASH_BITS | hashes[pos]
            )
        in_word &= non_space[size - 1 :]
    pairs, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_idx = pairs >> HASH_BITS
    length_norm = 1 + np.diff(offsets) / PASSAGE_CHARS
    return text_idx, pairs & 2**HASH_BITS - 1, np.log1p(counts / length_norm[text_idx])


def add_class_counts(totals: np.ndarray, batch: pa.RecordBatch) -> None:
    text_idx, hashes, counts = ngram_counts(batch["text"])
    flat_idx = batch["label"].to_numpy()[text_idx] << HASH_BITS | hashes
    np.add.at(totals.ravel(), flat_idx, np.rint(counts / COUNT_UNIT).astype(np.int64))


@dataclass(frozen=True)
class Features:
    """Lookup tables from n-gram hash to feature index (`numbers`) and log-count ratio (`ratios`).

    For each feature, `sizes` is the number of n-grams it sums and `evidence` is their mean
    G statistic.
    """

    numbers: np.ndarray
    ratios: np.ndarray
    evidence: np.ndarray
    sizes: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, feature index and scaled value of each distinct n-gram."""
        text_idx, hashes, counts = ngram_counts(texts)
        return text_idx, self.numbers.take(hashes), counts * self.ratios.take(hashes)

    def as_lists(self, texts: pa.Array) -> pa.Array:
        text_idx, feature, value = self.of(texts)
        pairs, inverse = np.unique(
            text_idx * len(self.evidence) + feature, return_inverse=True
        )
        text_idx, feature = np.divmod(pairs, len(self.evidence))
        columns = [
            feature.astype(np.int32),
            np.bincount(inverse, value).astype(np.float32),
        ]
        items = pa.StructArray.from_arrays(columns, ["feature", "value"])
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), items
        )


def build_features(totals: np.ndarray, own_weights: int) -> Features:
    """Build features for all n-grams seen in either class. If a class is empty, all ratios are 0.

    The `own_weights` most informative n-grams each get their own feature. The rest are binned by
    sign and evidence and summed per bin, each still scaled by its own log-count ratio.
    """
    prior = (totals[1].sum() + 1) / (totals.sum() + 2)
    hashes = np.flatnonzero(totals.any(axis=0) & totals.any(axis=1).all())
    clean, toxic = totals[:, hashes] * COUNT_UNIT
    ratios = np.log1p(toxic / prior) - np.log1p(clean / (1 - prior))
    evidence = sum(
        count * np.log(np.maximum(count, COUNT_UNIT) / (expected * (clean + toxic)))
        for count, expected in ((toxic, prior), (clean, 1 - prior))
    )
    bins = 2 * (np.log1p(evidence) / BAND_WIDTH).astype(np.int32) + (ratios > 0)
    top_ngrams = np.argsort(-evidence, kind="stable")[:own_weights]
    bins[top_ngrams] = -1 - np.arange(len(top_ngrams))
    feature = np.searchsorted(np.unique(bins), bins)
    sizes = np.maximum(np.bincount(feature, minlength=1), 1)
    feature_by_hash = np.zeros(2**HASH_BITS, np.min_scalar_type(len(sizes)))
    ratio_by_hash = np.zeros(2**HASH_BITS, np.float32)
    feature_by_hash[hashes], ratio_by_hash[hashes] = feature, ratios
    return Features(
        feature_by_hash, ratio_by_hash, np.bincount(feature, evidence, 1) / sizes, sizes
    )


def fit_weights(
    rows: pa.ListArray, labels: np.ndarray, evidence: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on rows from `Features.as_lists` and return its weights and bias.

    Features with more evidence are regularized less. Otherwise, the many n-grams that occur in a
    few toxic texts by chance would together outweigh the real signal. Weight decay on a shared
    weight is multiplied by its number of n-grams (`sizes`).
    """
    if not len(labels):
        return np.zeros(len(evidence)), 0.0
    scale = evidence * np.sqrt(len(evidence) / max(evidence @ evidence, 1e-12))
    batch_bounds = np.linspace(
        0, len(labels), len(labels) // MINIBATCH_SIZE + 2
    ).astype(int)
    batches = cycle(pairwise(batch_bounds))

    def compute_gradients(weights: np.ndarray, bias: np.ndarray) -> list[np.ndarray]:
        start, end = next(batches)
        text_idx = rows[start:end].value_parent_indices().to_numpy()
        feature, value = (
            column.to_numpy() for column in rows[start:end].flatten().flatten()
        )
        logits = (
            np.bincount(text_idx, value * (weights * scale)[feature], end - start)
            + bias
        )
        error = (sigmoid(logits) - labels[start:end]) / (end - start)
        grad = np.bincount(feature, value * error[text_idx], len(weights)) * scale
        return [grad + WEIGHT_DECAY * sizes * weights / len(labels), error.sum()]

    log_odds = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    initial_params = [np.zeros(len(evidence)), np.array([log_odds])]
    weights, bias = minimise(
        compute_gradients, initial_params, TRAINING_STEPS, rate=0.1
    )
    return weights * scale, float(bias[0])


@dataclass(frozen=True)
class ToxicityModel:
    features: Features
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Predict the probability of label 1 from the full text alone. Null is treated as empty."""
        return map_column_batches(sanitize_utf8(text), self.score_batch, "double")

    def score_batch(self, texts: pa.Array) -> pa.Array:
        text_idx, feature, value = self.features.of(texts)
        logits = (
            np.bincount(text_idx, value * self.weights[feature], len(texts)) + self.bias
        )
        return pa.array(sigmoid(logits))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    own_weights: int = 2_048,
) -> ToxicityModel:
    """Train on a `labelled_sample` of at most `max_training_rows`; `labels` is (doc_id, label).

    N-grams are counted per class in Spark, and all of them contribute to the score. Those outside
    the `own_weights` most informative share one weight per bin, which keeps the training rows
    collected to the driver small. If there are no valid labels, every text scores 0.5.
    """
    sample = labelled_sample(documents, labels, max_training_rows)
    shape = (2, 2**HASH_BITS)
    features = build_features(
        sum_over_texts(sample, add_class_counts, shape), own_weights
    )
    vectors = map_column_batches(
        "text", features.as_lists, "array<struct<feature: int, value: float>>"
    )
    rows = (
        sample.select("draw", "label", vectors.alias("cells")).toArrow().sort_by("draw")
    )
    inputs = rows["cells"].combine_chunks()
    targets = rows["label"].to_numpy()
    return ToxicityModel(
        features, *fit_weights(inputs, targets, features.evidence, features.sizes)
    )
