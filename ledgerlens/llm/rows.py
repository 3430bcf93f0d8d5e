"""Document row keys and helpers for joining group-level results back to rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import Salting, skew_threshold, salting_from_counts
from ledgerlens.session import get_shuffle_parallelism

_SALT = "_piece"


def row_key() -> Column:
    """Return a 16-byte key that identifies a document even when ids are null or duplicated.

    Rows share a key only if both `doc_id` and `text` match.
    """
    composite_key = F.concat_ws(":", "doc_id", F.xxhash64("text"))
    # Make the key non-nullable, or Spark would rehash every text to null-filter a join's input.
    return F.coalesce(F.unhex(F.md5(composite_key)), F.lit(b"")).alias("row_key")


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and add `row_key`."""
    typed = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    return typed.withColumn("row_key", row_key())


def _wrap_rows(documents: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct alongside `row_key` to avoid column name collisions."""
    return documents.select(row_key(), F.struct("*").alias("row"))


def drop_rows(documents: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in `keys_to_drop`, preserving all columns."""
    return (
        _wrap_rows(documents)
        .join(keys_to_drop.select("row_key"), "row_key", "anti")
        .select("row.*")
    )


def keep_rows(documents: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of `documents` per `row_key` in `keys_to_keep`, preserving all columns.

    Among rows with the same key, keep the one whose non-text columns sort first as JSON.
    """
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return (
        _wrap_rows(documents)
        .join(keys_to_keep.select("row_key"), "row_key", "semi")
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("row_key").orderBy(tiebreaker)),
        )
        .filter(F.col("copy") == 1)
        .select("row.*")
    )


def id_sort_fields() -> list[Column]:
    """Return struct fields that sort rows by id, nulls last, with `row_key` as the tiebreaker."""
    return [
        F.col("doc_id").isNull().alias("has_no_id"),
        F.col("doc_id"),
        F.col("row_key"),
    ]


def plan_group_salting(groups: DataFrame, key: str) -> Salting:
    """Plan the salting for a join of rows to their materialized groups, based on `group_size`."""
    spark = groups.sparkSession
    total_rows = groups.agg(F.sum("group_size")).first()[0] or 0
    skewed_groups = groups.filter(
        F.col("group_size") > max(1, total_rows * skew_threshold(spark))
    )
    return salting_from_counts(
        spark, skewed_groups.select(key, "group_size").collect(), total_rows
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to every row, salting so that no task processes a whole large group.

    Each aggregation is `name=(agg_fn, value)`, where `agg_fn` must be able to merge its own partial
    results, like `sum`, `min` and `max`. Groups are salted by a hash of `salt_cols`; the partial
    aggregates are then merged and joined back on the keys and salt. Keys must be non-null.
    """
    n_salts = get_shuffle_parallelism(df.sparkSession)
    df = df.withColumn(_SALT, F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts)))
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(*keys))
        for name, (agg_fn, _) in aggregations.items()
    }
    salted_totals = (
        df.groupBy(*keys, _SALT)
        .agg(
            *(
                agg_fn(value).alias(name)
                for name, (agg_fn, value) in aggregations.items()
            )
        )
        .withColumns(final_aggs)
    )
    return df.join(salted_totals, [*keys, _SALT], "left").drop(_SALT)
