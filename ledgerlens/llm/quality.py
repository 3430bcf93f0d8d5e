"""Quality classifier: pooled random-indexing vectors, a two-layer MLP and temperature scaling.

Each word has a sparse random index vector derived from its hash. Its word vector is the sum of
its neighbours' index vectors across the corpus (Kanerva, Kristoferson and Holst, 2000).
Punctuation runs count as words and case is preserved, since both help separate junk from prose.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ledgerlens.llm.arrays import hash_spans, parent_indices, find_runs
from ledgerlens.llm.batches import byte_view, map_column_batches, sum_over_texts
from ledgerlens.llm.training import labelled_sample, minimise, sigmoid

# Words are hashed into a fixed number of rows, so model size is independent of the corpus.
EMBEDDING_ROWS = 2**16
EMBEDDING_DIM = 32
INDEX_SIGNS = (1, -1, 1, -1)
FEATURES = 2 * EMBEDDING_DIM + 2

HIDDEN_UNITS = 32
TRAINING_STEPS = 3_000
MINIBATCH_SIZE = 256
WEIGHT_DECAY = 1e-3
CALIBRATION_FRACTION = 0.2

_BLANK, _LETTER, _SIGN = range(3)
_BYTE_KINDS = np.full(256, _LETTER, np.uint8)
_BYTE_KINDS[: ord(" ") + 1] = _BLANK
_BYTE_KINDS[list(punctuation.encode())] = _SIGN


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of non-negative word hashes and each text's offsets into it."""
    data, offsets = byte_view(texts)
    starts, ends = find_runs(_BYTE_KINDS.take(data), offsets)
    return (hash_spans(data, starts, ends) >> 1).view(np.int64), np.searchsorted(
        starts, offsets
    )


def add_contexts(table: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add the index vectors of each word's left and right neighbours to its row in `table`."""
    word_hashes, offsets = _hash_words(batch["text"])
    text_indices = parent_indices(offsets)
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    left = word_hashes[bigram_starts]
    right = word_hashes[bigram_starts + 1]
    for word, neighbour in ((left, right), (right, left)):
        row_offset = (word & EMBEDDING_ROWS - 1) * EMBEDDING_DIM
        for i, sign in enumerate(INDEX_SIGNS):
            np.add.at(
                table.ravel(),
                row_offset + (neighbour >> 24 + 8 * i & EMBEDDING_DIM - 1),
                sign,
            )


def learn_word_vectors(documents: DataFrame) -> np.ndarray:
    """Learn L2-normalised word vectors from the contexts in all documents. Unused rows are zero."""
    contexts = sum_over_texts(
        documents.select("text"), add_contexts, (EMBEDDING_ROWS, EMBEDDING_DIM)
    )
    norms = np.linalg.norm(contexts, axis=1, keepdims=True)
    return (contexts / np.maximum(norms, 1)).astype(np.float32)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return per-text features: word vector mean and std, log word count and log token/type ratio."""
    word_hashes, offsets = _hash_words(texts)
    pooled = np.zeros((len(texts), FEATURES), np.float32)
    means, stds, count_features = np.split(
        pooled, [EMBEDDING_DIM, 2 * EMBEDDING_DIM], axis=1
    )
    for i, (start, end) in enumerate(pairwise(offsets.tolist())):
        rows, counts = np.unique(
            word_hashes[start:end] & EMBEDDING_ROWS - 1, return_counts=True
        )
        weights = counts.astype(np.float32) / (end - start)
        embeddings = vectors.take(rows, axis=0)
        means[i], stds[i] = weights @ embeddings, weights @ (embeddings * embeddings)
        count_features[i] = end - start + 1, (end - start + 1) / (len(rows) + 1)
    stds[:] = np.sqrt(np.maximum(stds - means**2, 0))
    count_features[:] = np.log(count_features)
    return pooled


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray]

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward_pass((features - self.centre) / self.scale, *self.parameters)[1]


def _forward_pass(
    inputs: np.ndarray, *parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = parameters
    hidden = np.maximum(inputs @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Minimise cross-entropy over random minibatches. With no training rows, every logit is 0."""
    rng = np.random.default_rng(0)
    w1 = rng.normal(0, FEATURES**-0.5, (FEATURES, HIDDEN_UNITS))
    initial_params = [w1, np.zeros(HIDDEN_UNITS), np.zeros(HIDDEN_UNITS), np.zeros(1)]
    if not len(labels):
        return Network(np.zeros(FEATURES), np.ones(FEATURES), initial_params)
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = (features - centre) / scale

    def compute_gradients(*parameters: np.ndarray) -> list[np.ndarray]:
        w1, _, w2, _ = parameters
        batch_indices = rng.integers(len(labels), size=MINIBATCH_SIZE)
        hidden, logits = _forward_pass(inputs[batch_indices], *parameters)
        grad_logits = (sigmoid(logits) - labels[batch_indices]) / MINIBATCH_SIZE
        grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
        return [
            inputs[batch_indices].T @ grad_hidden + WEIGHT_DECAY * w1,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + WEIGHT_DECAY * w2,
            grad_logits.sum(),
        ]

    return Network(
        centre,
        scale,
        minimise(compute_gradients, initial_params, TRAINING_STEPS, rate=0.01),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy. Return 1 for empty input.

    Uses Platt's label smoothing to avoid overconfidence on a small, separable sample.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 241), key=loss))


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network
    temperature: float

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the full text. Null counts as empty."""
        return map_column_batches(text, self.score_batch, "double")

    def score_batch(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                self.network.logits(pool_word_vectors(self.vectors, texts))
                / self.temperature
            )
        )


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 30_000
) -> QualityModel:
    """Train word vectors on all `documents` and the network on `labels` (`doc_id`, `label`).

    The network and its temperature are fitted on disjoint splits of a `labelled_sample` of at most
    `max_training_rows` rows. Pooled features are collected to the driver, but the texts are not.
    If there are no usable labels, every text scores 0.5.
    """
    vectors = learn_word_vectors(documents)
    pooled = map_column_batches(
        "text",
        lambda texts: pa.array(list(pool_word_vectors(vectors, texts))),
        "array<float>",
    )
    sample = labelled_sample(documents, labels, max_training_rows)
    rows = (
        sample.select("draw", "label", pooled.alias("pooled")).toArrow().sort_by("draw")
    )
    features = (
        rows["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    )
    targets = rows["label"].to_numpy()
    n_calibration = int(CALIBRATION_FRACTION * len(rows))
    network = fit_network(features[n_calibration:], targets[n_calibration:])
    temperature = fit_temperature(
        network.logits(features[:n_calibration]), targets[:n_calibration]
    )
    return QualityModel(vectors, network, temperature)
