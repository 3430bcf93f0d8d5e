"""Utilities for running NumPy code over a DataFrame's text column in size-bounded Arrow batches.

Texts are never split, so a text that exceeds the size limit gets its own batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import lengths_to_offsets, chunk_slices

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
BATCH_BYTES = 2**18
TRANSFER_BYTES = 2**23
SUM_BLOCKS = 1024

Batches = Iterable[pa.RecordBatch]


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 byte sequences with U+FFFD."""
    return F.make_valid_utf8(text).alias("text")


def fold(text: str | None) -> str:
    """Lowercase the text and normalize its whitespace. Null is treated as empty."""
    return " ".join((text or "").lower().split())


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and per-text offsets."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(np.array([len(text) for text in texts], np.int64))


def _chunk_slices_for(values: pa.Array, batch_size: int) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return chunk_slices(
        lengths_to_offsets(length_fn(values).fill_null(0).to_numpy()), batch_size
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `TRANSFER_BYTES`, unless the session sets a limit."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, TRANSFER_BYTES)


def map_texts(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run `mapInArrow` on batches holding about `batch_bytes` of the `text` column."""

    def apply_in_chunks(batches: Batches) -> Batches:
        yield from func(
            b[chunk]
            for b in batches
            for chunk in _chunk_slices_for(b["text"], batch_bytes)
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_in_chunks, schema)


def map_column_batches(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_size: int = BATCH_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF on chunks of about `batch_size` bytes or list elements."""

    def apply_in_chunks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[chunk]) for chunk in _chunk_slices_for(batch, batch_size)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)(column)


def sum_over_texts(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    batch_bytes: int = BATCH_BYTES,
) -> np.ndarray:
    """Aggregate all batches into an integer array of fixed `shape` with `accumulate(acc, batch)`.

    Each task computes a partial sum. These are merged block by block in a shuffle, so the driver
    collects only one array. Integer arithmetic makes the result independent of task order.
    """

    def serialize_blocks(blocks: dict[int, np.ndarray]) -> Batches:
        if blocks:
            payloads = [
                zstandard.compress(block.tobytes(), 1) for block in blocks.values()
            ]
            yield pa.record_batch({"block": list(blocks), "cells": payloads})

    def deserialize_block(payload: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(payload), np.int64)

    def aggregate_partition(batches: Batches) -> Batches:
        acc = np.zeros(shape, np.int64)
        for batch in batches:
            accumulate(acc, batch)
        blocks = enumerate(np.array_split(acc.ravel(), SUM_BLOCKS))
        return serialize_blocks(
            {block_id: block for block_id, block in blocks if block.any()}
        )

    def merge_partials(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, payload in zip(*batch.to_pydict().values()):
                sums[block_id] = sums.get(block_id, 0) + deserialize_block(payload)
        return serialize_blocks(sums)

    schema = "block bigint, cells binary"
    merged_df = (
        map_texts(df, aggregate_partition, schema, batch_bytes)
        .repartition("block")
        .mapInArrow(merge_partials, schema)
    )
    total = np.zeros(shape, np.int64)
    blocks = np.array_split(total.ravel(), SUM_BLOCKS)
    for block_id, payload in merged_df.collect():
        blocks[block_id][:] = deserialize_block(payload)
    return total
