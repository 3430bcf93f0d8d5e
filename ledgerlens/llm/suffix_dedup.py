"""Exact substring deduplication using a distributed sparse suffix array.

Anchored suffixes are range-partitioned into buckets of similar size using sampled splitters, and
each bucket is sorted independently. Identical windows can land in different buckets only if their
bytes from the anchor onward are a prefix of a splitter, so only those windows are compared across
bucket boundaries. They are emitted in blocks of adjacent windows, and a block is exploded only if
another block has the same core (the bytes shared by all of its windows).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.anchors import AnchorScheme
from ledgerlens.llm.arrays import change_mask, mix64
from ledgerlens.llm.batches import Batches, map_texts
from ledgerlens.llm.rows import select_keyed_rows, with_group_totals
from ledgerlens.llm.spans import remove_spans
from ledgerlens.llm.suffix_sort import common_prefix_lengths, sort_with_lcp
from ledgerlens.operators.ordered import number_rows
from ledgerlens.session import default_settings, materialize, get_shuffle_parallelism

SAMPLES_PER_BUCKET = 64
# Sample one in this many suffixes from each sampled document.
SAMPLE_THINNING = 16
PACKET_BYTES = 2**24
ANCHOR_BATCH_BYTES = 2**17

_PACKETS = "bucket int, shard int, packet binary"
_SPANS = "row_key binary, start bigint, end bigint, digest binary, flanks binary, windows int"
# Have Spark delete the records' shuffle files to free disk space before it shuffles the texts.
_DISCARD_SHUFFLE = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _rebatch_records(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Combine record chunks into arrays of about `size` bytes."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= size:
            yield np.frombuffer(b"".join(buffer), chunk.dtype)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield np.frombuffer(b"".join(buffer), buffer[0].dtype)


def _span_table(
    records: np.ndarray, start: np.ndarray, end: np.ndarray, **block: list
) -> pa.Table:
    row_keys = np.ascontiguousarray(records["row_key"]).view("V16").ravel().tolist()
    nulls = [None] * len(records)
    return pa.table(
        {
            "row_key": pa.array(row_keys, pa.binary()),
            "start": pa.array(start, pa.int64()),
            "end": pa.array(end, pa.int64()),
            "digest": pa.array(block.get("digest", nulls), pa.binary()),
            "flanks": pa.array(block.get("flanks", nulls), pa.binary()),
            "windows": pa.array(block.get("windows", nulls), pa.int32()),
        }
    )


@dataclass(frozen=True)
class _Buckets:
    """Range partitioning of suffix records: bucket b holds `splitters[b - 1] <= key < splitters[b]`.

    Each bucket is split into `shards` by a hash of the key's lead bytes, which identical windows
    have in common.
    """

    anchoring: AnchorScheme
    splitters: np.ndarray
    shards: int = 1

    @property
    def block(self) -> int:
        """Number of adjacent windows per block in cross-bucket comparisons."""
        return self.anchoring.lead // 2

    def deal(self, batches: Batches) -> Batches:
        """Convert texts to compressed packets of suffix records, partitioned by bucket and shard."""
        chunks = chain.from_iterable(map(self.anchoring.records, batches))
        for records in _rebatch_records(chunks, PACKET_BYTES):
            keys = (
                np.ascontiguousarray(records["key"]).view(self.splitters.dtype).ravel()
            )
            bucket = np.searchsorted(self.splitters, keys, "right").astype(np.int32)
            leads = np.ascontiguousarray(records["key"][:, : self.anchoring.lead]).view(
                "<u8"
            )
            shard = (mix64(leads).sum(axis=1) % self.shards).astype(np.int32)
            order = np.lexsort((shard, bucket))
            starts = np.flatnonzero(change_mask(bucket[order], shard[order]))
            raw = records.view(np.uint8).reshape(len(records), -1)
            packets = [
                zstandard.compress(raw[part]) for part in np.split(order, starts[1:])
            ]
            columns = [bucket[order[starts]], shard[order[starts]], packets]
            yield pa.record_batch(columns, ["bucket", "shard", "packet"])

    def find_repeats(self, packets: pa.Table) -> pa.Table:
        """Return the duplicate spans within one shard, plus its blocks of boundary windows."""
        length = self.anchoring.length
        lead = self.anchoring.lead
        decompressed = (
            zstandard.decompress(packet.as_buffer()) for packet in packets["packet"]
        )
        records = np.frombuffer(b"".join(decompressed), self.anchoring.record)
        repeats = records[records["echo_end"] > 0]
        repeat_spans = _span_table(
            repeats, repeats["anchor"] - repeats["far"], repeats["echo_end"]
        )

        suffixes = records["key"][:, :length]
        bucket_id = packets["bucket"][0].as_py()
        order, lcp = sort_with_lcp(suffixes)
        boundary_lcp = np.zeros(len(order), np.int64)
        for splitter in self.splitters[
            max(0, bucket_id - 1) : bucket_id + 1, None
        ].view(np.uint8):
            splitter_lcp = common_prefix_lengths(suffixes, splitter[:length])
            boundary_lcp = np.maximum(boundary_lcp, splitter_lcp[order])
        is_candidate = np.maximum.reduce([lcp, np.roll(lcp, -1), boundary_lcp]) >= lead
        records = records[order[is_candidate]]
        span_tables = self._compare(
            records, lcp[is_candidate], boundary_lcp[is_candidate]
        )
        return pa.concat_tables([repeat_spans, *span_tables]).combine_chunks()

    def _compare(
        self, records: np.ndarray, lcp: np.ndarray, boundary_lcp: np.ndarray
    ) -> Iterator[pa.Table]:
        """Find duplicate windows in sorted records, for each start distance before the anchor.

        Two windows are identical if their records share a long enough common prefix both in suffix
        order (right of the anchor) and in reversed order (left of the anchor). All windows of a
        record overlap, so its duplicate windows merge into a single span.
        """
        length = self.anchoring.length
        reach = self.anchoring.reach
        num_records = len(records)
        left_order, left_lcp = sort_with_lcp(records["before"][:, ::-1])
        left_rank = np.argsort(left_order)
        anchor, near, far = (records[name].copy() for name in ("anchor", "near", "far"))
        min_dist = np.full(num_records, reach)
        max_dist = np.full(num_records, -1)
        boundary_bits = np.zeros(num_records, np.int32)
        for distance in range(reach + 1):
            active = np.flatnonzero((near <= distance) & (distance <= far))
            right_group = np.cumsum(lcp < length - distance)[active]
            left_group = np.cumsum(left_lcp < distance)[left_rank[active]]
            _, first_idx, inverse, counts = np.unique_all(
                right_group * num_records + left_group
            )
            duplicates = active[counts[inverse] > 1]
            min_dist[duplicates] = np.minimum(min_dist[duplicates], distance)
            max_dist[duplicates] = distance

            distinct = active[first_idx]
            offset = (reach - distance) % self.block
            boundary_bits[distinct[boundary_lcp[distinct] >= length - distance]] |= (
                1 << offset
            )
            if offset == 0 and len(to_emit := np.flatnonzero(boundary_bits)):
                yield self._blocks(records[to_emit], distance, boundary_bits[to_emit])
                boundary_bits[to_emit] = 0
        hits = np.flatnonzero(max_dist >= 0)
        start = anchor[hits] - max_dist[hits]
        end = anchor[hits] - min_dist[hits] + length
        yield _span_table(records[hits], start, end)

    def _blocks(
        self, records: np.ndarray, distance: int, windows: np.ndarray
    ) -> pa.Table:
        """Build one row per record for the window block starting `distance` before the anchor.

        `digest` hashes the core shared by all windows in the block, and `flanks` holds the bytes on
        either side of it. `windows` is a bitmask in which bit n marks the window at `start + n` for
        comparison.
        """
        length = self.anchoring.length
        reach = self.anchoring.reach
        flank = self.block - 1
        texts = np.hstack(
            [records["before"][:, reach - distance :], records["key"][:, :length]]
        )
        digests = [
            xxhash.xxh3_128_digest(core.tobytes()) for core in texts[:, flank:length]
        ]
        flanks = list(
            map(bytes, np.hstack([texts[:, :flank], texts[:, length : length + flank]]))
        )
        start = records["anchor"] - distance
        return _span_table(
            records,
            start,
            start + length,
            digest=digests,
            flanks=flanks,
            windows=windows.tolist(),
        )

    def repeats_across(self, blocks: DataFrame) -> DataFrame:
        """Return the spans of the windows in `blocks` that occur in more than one bucket."""
        counted = with_group_totals(
            blocks, ["digest"], ["row_key", "start"], n=(F.sum, F.lit(1))
        )
        offset = F.col("offset")
        # A bucket emits each distinct boundary window once, so these partitions stay small.
        content_window = Window.partitionBy("digest", "offset", "flanks")
        return (
            counted.filter(F.col("n") > 1)
            .withColumn(
                "offset", F.explode(F.sequence(F.lit(0), F.lit(self.block - 1)))
            )
            .filter(F.getbit("windows", offset) == 1)
            .withColumn("flanks", F.substring("flanks", offset + 1, self.block - 1))
            .withColumn("buckets", F.count("*").over(content_window))
            .filter(F.col("buckets") > 1)
            .select(
                "row_key",
                *((F.col(name) + offset).alias(name) for name in ("start", "end")),
            )
        )


def _sample_splitters(
    df: DataFrame, scheme: AnchorScheme, buckets: int, suffixes: float
) -> np.ndarray:
    """Select evenly spaced keys from a sample. Spark sorts it, and only those keys are collected.

    Each splitter is truncated to less than the lead length so that it never separates identical
    windows, unless its lead fills an entire bucket. In that case the full key is kept, which
    spreads even identical suffixes across several buckets.
    """
    suffix_fraction = min(1.0, SAMPLES_PER_BUCKET * buckets / max(suffixes, 1))
    doc_fraction = min(1.0, suffix_fraction * SAMPLE_THINNING)

    def sample_keys(batches: Batches) -> Batches:
        for records in chain.from_iterable(map(scheme.records, batches)):
            sampled = records["key"][
                records["key"][:, -1] < 256 * suffix_fraction / doc_fraction
            ]
            yield pa.record_batch({"key": pa.array(map(bytes, sampled), pa.binary())})

    sample = materialize(
        map_texts(df.sample(doc_fraction, seed=0), sample_keys, "key binary")
    )
    stride = sample.count() // buckets + 1
    splitters = number_rows(sample, ["key"], "rank").filter(F.col("rank") % stride == 0)
    keys = np.array(
        sorted(bytes(row.key) for row in splitters.collect()), f"S{scheme.key_bytes}"
    )
    truncated = keys.astype(f"S{scheme.lead - 1}")
    is_run_start = np.append(change_mask(truncated), True)
    return np.where(is_run_start[:-1] & is_run_start[1:], truncated, keys)


def remove_repeated_strings(
    documents: DataFrame,
    min_length: int = 400,
    bucket_bytes: int = 2**24,
    max_buckets: int = 2**18,
) -> DataFrame:
    """Remove duplicate substrings of at least `min_length` bytes.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans and the `kept` bytes for every row.

    A byte is removed if it lies in a `min_length`-byte substring that also starts elsewhere in the
    input, including in the same document or overlapping itself. All occurrences are removed. Texts
    are read as UTF-8, null is treated as empty, and a span may split a multi-byte character.
    Matches never cross documents. Every row is processed regardless of its id, so duplicate rows
    match each other.

    Each task sorts about `bucket_bytes` of records at a time. `max_buckets` caps the number of
    splitters held by each executor; beyond that, buckets grow and are sorted one shard at a time.
    Neither affects the result. Windows are compared byte by byte within a bucket, and by 128-bit
    digest across buckets.
    """
    rows = select_keyed_rows(documents)
    scheme = AnchorScheme(min_length)
    texts = rows.select("row_key", "text")
    num_suffixes = (
        2 * (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / scheme.reach
    )
    target_buckets = math.ceil(num_suffixes * scheme.record.itemsize / bucket_bytes)
    num_buckets = min(
        max(target_buckets, get_shuffle_parallelism(rows.sparkSession)), max_buckets
    )
    splitters = _sample_splitters(texts, scheme, num_buckets, num_suffixes)
    buckets = _Buckets(
        scheme, splitters, shards=max(1, math.ceil(target_buckets / num_buckets))
    )

    with default_settings(rows.sparkSession, _DISCARD_SHUFFLE):
        spans = materialize(
            map_texts(texts, buckets.deal, _PACKETS, ANCHOR_BATCH_BYTES)
            .repartitionById(len(buckets.splitters) + 1, "bucket")
            .groupBy("bucket", "shard")
            .applyInArrow(lambda packets: buckets.find_repeats(packets), _SPANS)
        )
    local_spans = spans.filter(F.isnull("digest")).select("row_key", "start", "end")
    return remove_spans(
        rows,
        local_spans.union(buckets.repeats_across(spans.filter(F.isnotnull("digest")))),
    )
