"""Corpus-wide deduplication of lines, clauses and paragraphs."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import Batches, fold, map_texts
from ledgerlens.llm.rows import (
    id_sort_fields,
    select_keyed_rows,
    row_key,
    plan_group_salting,
    with_group_totals,
)
from ledgerlens.llm.spans import remove_spans
from ledgerlens.operators.joins import lookup
from ledgerlens.session import materialize

BATCH_BYTES = 2**21

_INT_FIELDS = ["row", "start", "end", "reach", "needed"]
_UNIT_STRUCT = pa.struct(
    dict.fromkeys(_INT_FIELDS, pa.int64()) | {"digest": pa.binary()}
)
# Matches any run of UTF-8 encoded Unicode whitespace. U+3000 is the highest whitespace code point.
_BLANK = re.compile(
    f"(?:{'|'.join(filter(str.isspace, map(chr, range(0x3001))))})*".encode()
)


@dataclass(frozen=True)
class DedupUnit:
    """A text segment of at least `min_chars` characters, delimited by the `separator` regex.

    Units shorter than `sure_chars` can repeat by chance, so removing them requires more evidence.
    """

    separator: bytes
    min_chars: int
    sure_chars: int = 1


PARAGRAPHS = DedupUnit(rb"\n\s*\n", 20)
LINES = DedupUnit(rb"\n", 1, sure_chars=20)
# Crawled prose has one paragraph per line, so line-level matching misses quotations within it.
CLAUSES = DedupUnit(rb"[.!?,;:]\s|\n", 40)


def _hash_units(
    text: bytes, units: Sequence[DedupUnit]
) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Yield (start, end, reach, needed, 128-bit digest) per unit. Spans include the separator.

    `reach` is the end offset extended past trailing whitespace. `needed` is the number of
    duplicates required to total `sure_chars` characters.
    """
    spans_by_digest: dict[bytes, list[tuple[int, int, int]]] = {}
    for unit in units:
        ends = [match.end() for match in re.finditer(unit.separator, text)]
        for start, end in zip([0, *ends], [*ends, len(text)]):
            if end - start >= unit.min_chars:
                normalised = fold(text[start:end].decode(errors="replace"))
                if normalised and len(normalised) >= unit.min_chars:
                    digest = xxhash.xxh3_128_digest(normalised.encode())
                    min_duplicates = math.ceil(unit.sure_chars / len(normalised))
                    spans_by_digest.setdefault(digest, []).append(
                        (start, end, min_duplicates)
                    )
    # Skip overlapping spans: a single-clause line matches both unit types but is not a duplicate.
    for digest, spans in spans_by_digest.items():
        prev_end = 0
        for start, end, min_duplicates in sorted(
            spans, key=lambda span: (span[0], -span[1])
        ):
            if start >= prev_end:
                yield start, end, _BLANK.match(text, end).end(), min_duplicates, digest
                prev_end = end


def _confirmed_duplicate_spans(duplicates: DataFrame) -> DataFrame:
    """Return duplicate spans that are adjacent to another or have at least `needed` duplicates."""
    span_cols = ["row_key", "start", "end"]
    doc_window = Window.partitionBy("row_key").orderBy("start", "end")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    adjacent_to_prev = F.max("reach").over(preceding_window) >= F.col("start")
    adjacent_to_next = F.lead("start").over(doc_window) <= F.col("reach")
    is_short = F.col("needed") > 1
    flagged = materialize(
        duplicates.select(
            *span_cols,
            "reach",
            "needed",
            F.when(is_short, F.col("digest")).alias("digest"),
        )
        .repartition("row_key")
        .distinct()
        .select(
            *span_cols,
            "needed",
            "digest",
            (adjacent_to_prev | adjacent_to_next).alias("in_run"),
        )
    )
    counted = with_group_totals(
        flagged.filter(is_short), ["digest"], span_cols, copies=(F.sum, F.lit(1))
    )
    confirmed = counted.filter(F.col("in_run") | (F.col("copies") >= F.col("needed")))
    return (
        flagged.filter(~is_short).select(span_cols).union(confirmed.select(span_cols))
    )


def remove_repeated_units(
    documents: DataFrame,
    units: Sequence[DedupUnit] = (LINES, CLAUSES),
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate units across the corpus, keeping the first occurrence of each.

    Returns `doc_id`, the remaining `text`, the original `n_bytes` and the `removed` spans for every
    row. Spans are half-open byte offsets into the original text and include the unit's separator.

    Units are compared after lowercasing and collapsing whitespace. Occurrences are ordered by the
    document's numeric `rank`, if given, then by id (both nulls last), then by position.

    A duplicate shorter than `sure_chars` is removed only if all duplicates of that unit total at
    least that many characters, or if only whitespace separates it from any other duplicate. This
    removes boilerplate and repeated lists regardless of line length, but keeps a rare short line
    surrounded by new text.

    Null text is treated as empty. Rows with the same id and text are treated as one document and
    get the same result. Only digests are grouped, with map-side aggregation, and skewed keys (such
    as a unit found in a third of all documents) are salted. Texts are shuffled once, to join them
    with their spans.
    """

    def extract_units(batches: Batches) -> Batches:
        for batch in batches:
            records = [
                (row_idx, *unit)
                for row_idx, text in enumerate(batch["text"].to_pylist())
                for unit in _hash_units(text or b"", units)
            ]
            row_indices, *unit_columns = pa.array(records, _UNIT_STRUCT).flatten()
            doc_keys = batch.drop_columns("text").take(row_indices)
            yield pa.record_batch(
                doc_keys.columns + unit_columns,
                doc_keys.schema.names + _UNIT_STRUCT.names[1:],
            )

    ranked = documents.select(
        (F.lit(0) if rank is None else rank).cast("double").alias("rank"),
        F.col("doc_id").cast("bigint"),
        row_key(),
        F.col("text").cast("binary"),
    )
    schema = (
        "rank double, doc_id bigint, row_key binary, "
        "start bigint, end bigint, reach bigint, needed bigint, digest binary"
    )
    occurrences = map_texts(ranked, extract_units, schema, BATCH_BYTES)
    sort_key = F.struct(
        F.isnull("rank").alias("has_no_rank"), "rank", *id_sort_fields(), "start"
    )
    duplicate_groups = materialize(
        occurrences.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    salting = plan_group_salting(duplicate_groups, "digest")
    matched = lookup(
        occurrences, duplicate_groups, "digest", ["row_key", "start"], "inner", salting
    )
    spans = _confirmed_duplicate_spans(matched.filter(sort_key != F.col("first")))
    return remove_spans(select_keyed_rows(documents), spans).select(
        "doc_id", F.col("kept").cast("string").alias("text"), "n_bytes", "removed"
    )
