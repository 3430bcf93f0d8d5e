"""Near-duplicate clustering with an exact Jaccard self-join of word shingles using signature trees.

A single tree over the whole corpus would have saturated bitmaps near its root. Spark therefore
groups potentially similar sets into candidate *blocks* (the `bundle` column) and splits large blocks
into *tiles*. Each tile is self-joined with its own tree. Identical sets are deduplicated first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import change_mask
from ledgerlens.llm.batches import Batches, map_texts, sum_over_texts
from ledgerlens.llm.rows import id_sort_fields, select_keyed_rows, with_group_totals
from ledgerlens.llm.shingles import (
    COUNTER_BITS,
    shingle_sets,
    shingle_weights,
    signatures,
)
from ledgerlens.llm.signature_tree import find_similar_pairs, merge_similar
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.joins import lookup
from ledgerlens.session import materialize, get_shuffle_parallelism

# Fixed overhead added to each set's shingle count, to bound the number of tiny sets in a tile.
SET_COST = 128
MIN_TILE_FRACTION = 1 / 16
# One in this many sets per tile is a bridge, replicated across its block to connect the tiles' clusters.
SETS_PER_BRIDGE = 8


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile. The input must be sorted by `tile`."""

    def iter_tile_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            tile_ids = batch["tile"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(change_mask(tile_ids)), len(tile_ids)]
            ):
                yield tile_ids[start], batch[start:end]

    for _, group in groupby(iter_tile_slices(), itemgetter(0)):
        yield pa.concat_batches([tile_slice for _, tile_slice in group])


@dataclass(frozen=True)
class _SimilarityKernel:
    """Executor-side batch functions for a given shingle size (`words`) and Jaccard `threshold`."""

    words: int
    threshold: Fraction

    def count(self, counts: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(counts, shingle_sets(batch["text"], self.words).counters, 1)

    def describe(self, batches: Batches) -> Batches:
        for batch in batches:
            sets = shingle_sets(batch["text"], self.words)
            columns = [batch["doc_id"], batch["row_key"], sets.sizes, *sets.digests().T]
            yield pa.record_batch(
                columns, ["doc_id", "row_key", "size", "set_key", "set_check"]
            )

    def sign(self, weights: np.ndarray, batches: Batches) -> Batches:
        """Emit a row per set and signature. Potentially frequent signatures keep `spread` as a salt."""
        for batch in batches:
            sets = shingle_sets(batch["text"], self.words)
            set_keys, distinct_idx = np.unique(sets.digests()[:, 0], return_index=True)
            salts = batch["spread"].to_numpy()[distinct_idx]
            for row_idx, signature, is_rare in signatures(
                sets.take(distinct_idx), weights, self.threshold
            ):
                columns = [
                    signature,
                    set_keys[row_idx],
                    pa.array(salts[row_idx], mask=is_rare),
                ]
                yield pa.record_batch(columns, ["signature", "set_key", "spread"])

    def link(self, batches: Batches) -> Batches:
        """For each tile, emit an edge from every merged cluster to the lowest label it merged with."""
        for tile in _rebatch_by_tile(batches):
            old_labels = tile["class"].to_numpy()
            new_labels = merge_similar(
                shingle_sets(tile["text"], self.words), old_labels, self.threshold
            )
            if edges := dict(
                zip(
                    old_labels[old_labels != new_labels],
                    new_labels[old_labels != new_labels],
                )
            ):
                yield pa.record_batch({"src": list(edges), "dst": list(edges.values())})

    def tally(self, batches: Batches) -> Batches:
        """Count each node's similar sets per tile, weighted by the number of rows they represent.

        To avoid double counting, a pair counts only across tile sides, in its lowest shared block.
        """
        for tile in _rebatch_by_tile(batches):
            nodes, copy_counts, *labels = (
                tile[name].to_numpy() for name in ("node", "copies", "met_in", "side")
            )
            earlier_blocks, link_counts = list(
                map(set, tile["earlier"].to_pylist())
            ), np.zeros_like(copy_counts)
            sets = shingle_sets(tile["text"], self.words)
            for left, right in find_similar_pairs(sets, self.threshold, *labels):
                pairs = zip(left.tolist(), right.tolist())
                is_new = np.fromiter(
                    (earlier_blocks[a].isdisjoint(earlier_blocks[b]) for a, b in pairs),
                    bool,
                )
                np.add.at(link_counts, left[is_new], copy_counts[right[is_new]])
                np.add.at(link_counts, right[is_new], copy_counts[left[is_new]])
            yield pa.record_batch(
                {"node": nodes[link_counts > 0], "links": link_counts[link_counts > 0]}
            )


def _build_set_catalog(df: DataFrame, kernel: _SimilarityKernel) -> DataFrame:
    """Return each row's set `size`, `set_key`, unique `number` and `node` (its set's lowest `number`)."""
    schema = (
        "doc_id bigint, row_key binary, size bigint, set_key bigint, set_check bigint"
    )
    digests_df = map_texts(df, kernel.describe, schema)
    numbered_df = materialize(
        digests_df.withColumn("number", F.monotonically_increasing_id())
    )
    digest_cols = ["set_key", "set_check"]
    return materialize(
        with_group_totals(numbered_df, digest_cols, ["number"], node=(F.min, "number"))
    )


def _build_candidate_blocks(df: DataFrame, kernel: _SimilarityKernel) -> DataFrame:
    """Return distinct (`bundle`, `set_key`) rows such that any two similar sets share a block.

    Sets that share a signature go to the block identified by their minimum key. Near duplicates
    share many signatures but few minimum keys, so each is in only a few blocks. A signature with a
    rare shingle has at most as many sets as that shingle's count; all others are salted for skew.
    """
    counts = sum_over_texts(df.select("text"), kernel.count, (2**COUNTER_BITS,))
    weights = shingle_weights(counts)
    signatures_df = map_texts(
        df.select(F.spark_partition_id().alias("spread"), "text"),
        lambda batches: kernel.sign(weights, batches),
        "signature bigint, set_key bigint, spread int",
    )
    window = Window.partitionBy("signature", "spread")
    key_bounds = {
        "bundle": F.min("set_key").over(window),
        "last": F.max("set_key").over(window),
    }
    is_shared = F.col("bundle") != F.col("last")
    is_rare = F.isnull("spread")
    signatures_df = materialize(
        signatures_df.withColumns(key_bounds).filter(is_shared | ~is_rare)
    )
    frequent_df = with_group_totals(
        signatures_df.filter(~is_rare).drop(*key_bounds),
        ["signature"],
        ["spread", "set_key"],
        bundle=(F.min, "set_key"),
        last=(F.max, "set_key"),
    )
    shared_df = signatures_df.filter(is_rare).unionByName(frequent_df.filter(is_shared))
    return shared_df.select("bundle", "set_key").distinct()


def _hash_partition_id(num_partitions: Column, seed: int = 0) -> Column:
    """Hash `node` to a partition id in [0, `num_partitions`)."""
    return F.pmod(F.xxhash64("node", F.lit(seed)), num_partitions)


def _all_partition_ids(num_partitions: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), num_partitions - 1)


def _tile_id(tile_idx: Column) -> Column:
    """Build a tile id. Ids are consecutive within a block, so its tiles go to different tasks."""
    return (F.shiftrightunsigned("bundle", 2) + tile_idx).alias("tile")


def _assign_within_tiles(members_df: DataFrame) -> DataFrame:
    """Assign each member to one tile of its block, replicating a few bridge sets to all tiles."""
    num_tiles = F.col("tiles")
    is_bridge = _hash_partition_id(num_tiles * SETS_PER_BRIDGE, seed=1) == 0
    tile_indices = F.when(is_bridge, _all_partition_ids(num_tiles)).otherwise(
        F.array(_hash_partition_id(num_tiles))
    )
    assignments_df = members_df.withColumn("column", F.explode(tile_indices))
    return assignments_df.select(
        _tile_id(F.col("column")), "node", F.col("node").alias("class")
    )


def _assign_across_tiles(
    members_df: DataFrame, clusters_df: DataFrame, tile_cost: int
) -> DataFrame:
    """Replicate the members outside a block's largest cluster to each of the block's tiles.

    Pairs within that cluster cannot change the result, so it never needs an all-pairs comparison.
    """
    members_df = members_df.join(clusters_df, "node", "left").withColumn(
        "class", F.coalesce("component", "node")
    )
    cluster_costs_df = members_df.groupBy("bundle", "tiles", "class").agg(
        F.sum("cost").alias("cost")
    )
    tile_plans_df = (
        cluster_costs_df.groupBy("bundle", "tiles")
        .agg(
            F.max(F.struct("cost", "class"))["class"].alias("largest"),
            F.ceil((F.sum("cost") - F.max("cost")) / tile_cost).alias("lines"),
        )
        .filter(F.col("lines") > 0)
        .select(
            "bundle",
            "largest",
            "lines",
            F.explode(_all_partition_ids(F.col("tiles"))).alias("column"),
        )
    )
    assignments_df = members_df.withColumn("column", _hash_partition_id(F.col("tiles")))
    assignments_df = materialize(
        assignments_df.join(tile_plans_df, ["bundle", "column"])
    )
    base_df = assignments_df.withColumn(
        "line", F.explode(_all_partition_ids(F.col("lines")))
    )
    small_clusters_df = (
        assignments_df.filter(F.col("class") != F.col("largest"))
        .withColumn(
            "column",
            F.explode(
                F.array_remove(_all_partition_ids(F.col("tiles")), F.col("column"))
            ),
        )
        .withColumn("line", _hash_partition_id(F.col("lines"), seed=2))
    )
    tile_id = _tile_id(F.col("line") * F.col("tiles") + F.col("column"))
    return base_df.unionByName(small_clusters_df).select(tile_id, "node", "class")


def _assign_partition_pairs(members_df: DataFrame) -> DataFrame:
    """Hash-partition each block and create one tile per pair of partitions, including self-pairs.

    `earlier` lists a member's lower-numbered blocks and is bounded by its number of signatures.
    Pairs that share an earlier block (`met_in`) or are on the same `side` can be skipped.
    """
    node_blocks = F.collect_list("bundle").over(Window.partitionBy("node"))
    partition_id = _hash_partition_id(F.col("tiles"))
    other_id = F.col("other")
    num_partitions = F.col("tiles")
    return (
        members_df.withColumn("earlier", node_blocks)
        .withColumn(
            "earlier", F.filter("earlier", lambda block_id: block_id < F.col("bundle"))
        )
        .withColumn("other", F.explode(_all_partition_ids(num_partitions)))
        .select(
            _tile_id(
                F.least(partition_id, other_id) * num_partitions
                + F.greatest(partition_id, other_id)
            ),
            "node",
            "copies",
            "earlier",
            F.coalesce(F.array_min("earlier"), "node").alias("met_in"),
            F.when(partition_id == other_id, F.col("node"))
            .otherwise(partition_id)
            .alias("side"),
        )
    )


class _SelfJoin:
    """Tiled self-join of distinct sets. Holds the candidate blocks, tile counts and member texts."""

    def __init__(
        self, df: DataFrame, nodes_df: DataFrame, kernel: _SimilarityKernel, limit: int
    ):
        self.similarity = kernel
        self.tasks = get_shuffle_parallelism(df.sparkSession)
        costs_df = nodes_df.select(
            "set_key", "node", "row_key", (F.col("size") + SET_COST).alias("cost")
        )
        members_df = materialize(
            _build_candidate_blocks(df, kernel).join(costs_df, "set_key")
        )
        member_keys_df = members_df.select("node", "row_key").distinct()
        self.texts = materialize(
            df.join(member_keys_df, "row_key")
            .dropDuplicates(["row_key"])
            .select("node", "text")
        )
        cost_per_task = (members_df.agg(F.sum("cost")).first()[0] or 0) / self.tasks
        self.tile_cost = min(limit, max(cost_per_task, limit * MIN_TILE_FRACTION))
        members_df = with_group_totals(
            members_df, ["bundle"], ["node"], total=(F.sum, "cost")
        )
        num_tiles = F.ceil(F.col("total") / self.tile_cost).alias("tiles")
        self.members = materialize(
            members_df.select("bundle", "node", "cost", num_tiles)
        )

    def classes(self) -> DataFrame:
        """Return the connected `component` of every `node` that is similar to another node."""
        edges_df = self._links(_assign_within_tiles(self.members))
        clusters_df = connected_components(edges_df)
        multi_tile_df = self.members.filter(F.col("tiles") > 1)
        cross_edges_df = self._links(
            _assign_across_tiles(multi_tile_df, clusters_df, self.tile_cost)
        )
        return (
            clusters_df
            if cross_edges_df.isEmpty()
            else connected_components(edges_df.union(cross_edges_df))
        )

    def link_counts(self, copy_counts_df: DataFrame) -> DataFrame:
        """Return the per-row link count (`n_links`) of each `node`, given its number of `copies`."""
        assignments_df = _assign_partition_pairs(
            self.members.join(copy_counts_df, "node")
        )
        similar_df = self._in_tiles(
            assignments_df, self.similarity.tally, "node bigint, links bigint"
        )
        identical_df = copy_counts_df.select(
            "node", (F.col("copies") - 1).alias("links")
        )
        return materialize(
            similar_df.union(identical_df)
            .groupBy("node")
            .agg(F.sum("links").alias("n_links"))
        )

    def _links(self, assignments_df: DataFrame) -> DataFrame:
        return materialize(
            self._in_tiles(
                assignments_df, self.similarity.link, "src bigint, dst bigint"
            )
        )

    def _in_tiles(
        self, assignments_df: DataFrame, func: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        """Join texts to their tile assignments, repartition, and self-join each tile with `func`."""
        partition_id = (F.col("tile") % self.tasks).cast("int")
        tiles_df = assignments_df.join(self.texts, "node").repartitionById(
            self.tasks, partition_id
        )
        return map_texts(tiles_df.sortWithinPartitions("tile"), func, schema)


def cluster_near_duplicates(
    documents_df: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 2**19,
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for every row.

    Two documents are linked if their `shingle_sets` have a Jaccard similarity of at least
    `threshold`. `component_id` is the smallest id in the connected component, nulls last, and
    `kept` flags that document. There are no false negatives; shingles are compared by 64-bit hash.
    Null and blank texts have no shingles and no links. Rows with the same id and text get the
    same result.

    `count_links` adds `n_links`, the exact number of other rows linked to each row. Pairs are
    counted within tasks and never emitted, but counting is quadratic in the size of a cluster of
    distinct near duplicates, whereas clustering alone is linear.

    Each tree holds up to about twice `tile_shingles`. This setting does not affect the result.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    keyed_df = select_keyed_rows(documents_df)
    kernel = _SimilarityKernel(words, Fraction(threshold).limit_denominator())
    catalog_df = _build_set_catalog(keyed_df, kernel)
    nodes_df = catalog_df.filter(F.col("number") == F.col("node"))
    self_join = _SelfJoin(keyed_df, nodes_df, kernel, tile_shingles)

    is_blank, extra_cols = F.col("size") == 0, []
    component = F.when(is_blank, F.col("number")).otherwise(
        F.coalesce("component", "node")
    )
    clustered_df = lookup(catalog_df, self_join.classes(), "node", ["number"])
    if count_links:
        copy_counts_df = (
            catalog_df.filter(~is_blank)
            .groupBy("node")
            .agg(F.count("*").alias("copies"))
        )
        link_counts_df = self_join.link_counts(copy_counts_df)
        extra_cols = [F.zeroifnull("n_links").alias("n_links")]
        clustered_df = lookup(
            clustered_df, link_counts_df, "node", ["number"], plan_on=catalog_df
        )
    columns = [
        "doc_id",
        "row_key",
        "size",
        "number",
        component.alias("component"),
        *extra_cols,
    ]
    clustered_df = materialize(clustered_df.select(columns))
    min_id_agg = F.min, F.struct(*id_sort_fields())
    return with_group_totals(
        clustered_df, ["component"], ["number"], first=min_id_agg
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.row_key") == F.col("row_key")).alias("kept"),
        "row_key",
        *extra_cols,
    )
