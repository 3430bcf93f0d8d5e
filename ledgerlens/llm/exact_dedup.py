"""Exact deduplication, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import id_sort_fields, select_keyed_rows, plan_group_salting
from ledgerlens.operators.joins import lookup
from ledgerlens.session import materialize

ASCII_WHITESPACE = "\t\n\v\f\r "

ColumnTransform = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """The text without its ASCII whitespace. Byte searches beat a pattern several times over."""
    return reduce(
        lambda rest, blank: F.replace(rest, F.lit(blank)), ASCII_WHITESPACE[::-1], text
    )


def _aggregate_duplicate_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each group's `keeper` and `group_size`, and whether its contents differ in any byte."""
    return rows.groupBy(*keys).agg(
        F.min("rank").alias("keeper"),
        F.count("*").alias("group_size"),
        (F.min("content") != F.max("content")).alias("is_mixed"),
    )


def find_exact_duplicates(
    documents: DataFrame,
    normalise: ColumnTransform | None = None,
    prefer: ColumnTransform | None = None,
    content_hash: ColumnTransform = F.md5,
) -> DataFrame:
    """For every row: `doc_id`, `keep_id`, `group_size`, `kept`, `content_sha256` and `row_key`.

    The content is `normalise(text)`, with null counting as empty. Of rows with equal content, the
    one with the highest number `prefer(text)` stays, then the one with the smallest id, a null id
    last. Rows that agree in id and text cannot be told apart and get the same result.

    Rows are grouped by a 128-bit hash, and each task reduces its share of a group to one row before
    the shuffle. A group is sound if its least and its greatest content are the same bytes; any
    other group is split by content. So a collision costs another pass but never loses a text.
    """
    text = F.coalesce("text", F.lit(""))
    preference = [(-prefer(text)).alias("shortfall")] if prefer else []
    rows = (
        select_keyed_rows(documents)
        .withColumn("content", normalise(text) if normalise else text)
        .withColumn("rank", F.struct(*preference, *id_sort_fields()))
        .withColumn("content_hash", content_hash(F.col("content")))
        .withColumn("content_sha256", F.sha2("content", 256))
    )
    groups = materialize(_aggregate_duplicate_groups(rows, ["content_hash"]))
    also_on = []
    salting = plan_group_salting(groups, "content_hash")

    collisions = groups.filter("is_mixed").select(
        "content_hash", F.lit(True).alias("collides")
    )
    if not collisions.isEmpty():
        variant = F.when(F.col("collides"), F.col("content")).otherwise("")
        rows = lookup(rows, collisions, "content_hash", ["row_key"], salting=salting)
        rows = rows.withColumn("variant", variant)
        also_on = ["variant"]
        groups = _aggregate_duplicate_groups(rows, ["content_hash", "variant"])

    return lookup(
        rows, groups, "content_hash", ["row_key"], "left", salting, also_on
    ).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.row_key") == F.col("row_key")).alias("kept"),
        "content_sha256",
        "row_key",
    )
