"""Joins from a large, skewed fact table to a dimension table with one row per key.

Accounts, cards and merchants grow with the bank, so none gets a broadcast hint. Spark broadcasts
them while they fit under its size threshold; above it, these joins use salting to shuffle evenly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint, get_shuffle_parallelism

# Keys below this share of the rows are never salted. Adaptive execution handles such mild skew.
MIN_HEAVY_SHARE = 0.001
PIECES_PER_TASK = 4
SHORTLIST_FACTOR = 5
# Bloom filter size in 64-bit words. At ten million keys, the false positive rate is about 5%.
SIEVE_WORDS = 2**20

SALT = "_salt"


@dataclass(frozen=True)
class Salting:
    """A salting plan. `pieces` maps each hot join key, which may be null, to its salt bucket count."""

    pieces: Mapping[object, int]

    def __or__(self, other: Salting) -> Salting:
        max_buckets = {
            value: max(n, self.pieces.get(value, 1))
            for value, n in other.pieces.items()
        }
        return Salting({**self.pieces, **max_buckets})

    def spread(self, facts: DataFrame, key: str, hash_cols: Sequence[str]) -> DataFrame:
        """Salt the rows of hot keys with a hash of `hash_cols`, so retries are deterministic."""
        return facts.withColumn(SALT, F.pmod(F.hash(*hash_cols), self._pieces_of(key)))

    def replicate(self, dimension: DataFrame, key: str) -> DataFrame:
        """Replicate the dimension row of each hot key once per salt bucket."""
        return dimension.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._pieces_of(key) - 1))
        )

    def _pieces_of(self, key: str) -> Column:
        num_buckets = F.when(F.col(key).isNull(), self.pieces.get(None, 1))
        for count in sorted(set(self.pieces.values())):
            values = [
                value
                for value, n in self.pieces.items()
                if n == count and value is not None
            ]
            num_buckets = num_buckets.when(F.col(key).isin(values), count)
        return num_buckets.otherwise(1)


NO_SALT = Salting({})


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate lets it broadcast `df`, making salting unnecessary."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def skew_threshold(spark: SparkSession) -> float:
    """Return the share of rows above which a key is salted. Only a few keys can exceed it."""
    return max(MIN_HEAVY_SHARE, 1 / (PIECES_PER_TASK * get_shuffle_parallelism(spark)))


def salting_from_counts(
    spark: SparkSession, counts: Iterable[tuple[object, int]], size: int
) -> Salting:
    """Allocate salt buckets to each hot key in proportion to its share of `size` rows.

    Replication then adds only a few dimension rows per task, regardless of table size.
    """
    threshold = size * skew_threshold(spark)
    total_buckets = PIECES_PER_TASK * get_shuffle_parallelism(spark)
    hot_keys = (
        (value, row_count / size)
        for value, row_count in counts
        if row_count > threshold
    )
    return Salting(
        {
            value: 2 ** math.ceil(math.log2(share * total_buckets))
            for value, share in hot_keys
        }
    )


def plan_saltings(facts: DataFrame, keys: Sequence[str]) -> dict[str, Salting]:
    """Build a salting plan per join key in a single scan, using a frequent-items sketch for each."""
    spark = facts.sparkSession
    max_hot_keys = math.ceil(1 / skew_threshold(spark))
    sketches = (
        F.expr(f"approx_top_k({key}, {max_hot_keys}, {10 * max_hot_keys})")
        for key in keys
    )
    size, *top_counts = (
        facts.coalesce(get_shuffle_parallelism(spark))
        .agg(F.count("*"), *sketches)
        .first()
    )
    return {
        key: salting_from_counts(spark, counts, size)
        for key, counts in zip(keys, top_counts)
    }


def plan_salting(facts: DataFrame, key: str) -> Salting:
    return plan_saltings(facts, [key])[key]


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
    salting: Salting | None = None,
    also_on: Sequence[str] = (),
    plan_on: DataFrame | None = None,
) -> DataFrame:
    """Compute `facts.join(dimension, [key, *also_on], how)`, salting hot keys, including null.

    `how` is "inner", "left", "left_semi" or "left_anti". `spread_by` names columns that distinguish
    rows with the same key. Unless `salting` is given, it is planned from `facts`, or from `plan_on`
    when a cheaper DataFrame has the same hot keys.
    """
    if salting is None:
        salting = (
            NO_SALT
            if is_broadcastable(dimension)
            else plan_salting(plan_on or facts, key)
        )
    if not salting.pieces:
        return facts.join(dimension, [key, *also_on], how)
    salted = salting.spread(facts, key, spread_by)
    return salted.join(
        salting.replicate(dimension, key), [key, *also_on, SALT], how
    ).drop(SALT)


def enrich(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    spread_by: Sequence[str],
    plan_on: DataFrame | None = None,
) -> DataFrame:
    """Left-join each dimension with `lookup`, planning salting in one scan of `plan_on` or `facts`."""
    shuffle_keys = [
        key for key, dimension in dimensions.items() if not is_broadcastable(dimension)
    ]
    saltings = plan_saltings(plan_on or facts, shuffle_keys) if shuffle_keys else {}
    for key, dimension in dimensions.items():
        facts = lookup(
            facts, dimension, key, spread_by, salting=saltings.get(key, NO_SALT)
        )
    return facts


def filter_to_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large `table` whose `key` occurs in `batch`.

    Spark broadcasts the keys when they are small enough, so for a small batch the table is
    scanned but not shuffled.
    """
    return table.join(batch.select(key).distinct(), key, "left_semi")


def find_unmatched_rows(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of `batch` whose `key` is missing from a large `table`.

    A plain anti join would have to broadcast or shuffle all of the table's keys.
    """
    existing_keys = filter_to_batch_keys(table.select(key), batch, key).distinct()
    return batch.join(existing_keys, key, "left_anti")


def split_by_candidate_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a large `table` into rows whose `keys` may occur in `batch` and all remaining rows.

    Only the candidates need to be joined, so wide unmatched rows are not shuffled even if the
    batch is too large to broadcast. The split uses a Bloom filter of bounded size, which has no
    false negatives; its false positive rate rises as it fills.
    """
    if is_broadcastable(batch):
        return table, table.limit(0)
    key_hash = F.xxhash64(
        *(F.col(key).cast(table.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = F.broadcast(
        batch.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return table.join(bloom_filter, might_match, "left_semi"), table.join(
        bloom_filter, might_match, "left_anti"
    )


def top_k_with_parent(
    df: DataFrame, parents: DataFrame, key: str, order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the top `count` rows of `df.join(parents, key)`, ordered by columns of `df`.

    Nearly every row has a parent, so only the top candidates are joined and neither table is
    shuffled. If too few candidates match, this falls back to joining the full tables.
    """
    candidates = df.orderBy(*order_by).limit(count * SHORTLIST_FACTOR)
    top_k = checkpoint(
        parents.join(F.broadcast(candidates), key).orderBy(*order_by).limit(count)
    )
    if top_k.count() == count:
        return top_k
    joined = lookup(df, parents, key, df.columns, "inner")
    return checkpoint(joined.orderBy(*order_by).limit(count))


def enrich_top_k(top_k: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join the rows of a top-k report to a large table on its key, without shuffling it.

    Spark cannot broadcast the left side of a left join, so the at most k matches are found first.
    """
    matches = table.join(F.broadcast(top_k.select(key)), key, "left_semi")
    return top_k.join(F.broadcast(matches), key, "left")
