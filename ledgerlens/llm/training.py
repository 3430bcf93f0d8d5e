"""Shared training utilities for the text classifiers: bounded sampling and an Adam optimizer."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import sanitize_utf8
from ledgerlens.session import materialize


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows of `text` and `label`, with a pseudorandom sort key `draw`.

    `labels` has columns `doc_id` and `label`. Rows with a null id or a label other than 0 or 1 are
    ignored. Duplicate ids are reduced to their maximum label and maximum text, with null text
    treated as empty. Ids are sampled first, so only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    return materialize(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max(F.coalesce(sanitize_utf8(), F.lit(""))).alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise(
    grad_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    steps: int,
    rate: float,
) -> list[np.ndarray]:
    """Run Adam using `grad_fn(*params)`, with a learning `rate` that decays linearly to zero."""
    params = [np.array(param, float) for param in initial_params]
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            params, first_moments, second_moments, grad_fn(*params)
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return params
