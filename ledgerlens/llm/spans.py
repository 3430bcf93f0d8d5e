"""Removal of byte spans from documents."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import Batches, map_texts

BATCH_BYTES = 2**22

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def _merge_spans(spans: Iterable[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in batches:
        texts = [text or b"" for text in batch["text"].to_pylist()]
        removed = [_merge_spans(spans or ()) for spans in batch["spans"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "removed": pa.array(removed, _SPANS_TYPE),
                "kept": pa.array(
                    map(_bytes_outside_spans, texts, removed), pa.binary()
                ),
            }
        )


def remove_spans(keyed_rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans from each row, returning `doc_id`, `n_bytes`, `removed` and `kept`.

    `removed` holds the merged spans and `kept` holds the remaining bytes.

    `spans` has `row_key`, `start` and `end`: half-open byte offsets into the original UTF-8 text.
    Spans are collected per document, so their number is bounded by the document's length.
    """
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    joined = keyed_rows.join(
        spans.groupBy("row_key").agg(sorted_spans), "row_key", "left"
    )
    binary_rows = joined.select("doc_id", F.col("text").cast("binary"), "spans")
    return map_texts(
        binary_rows, _remove_spans_from_batches, _RESULT_SCHEMA, BATCH_BYTES
    )
