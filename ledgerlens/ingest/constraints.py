"""Enforce primary key, unique and foreign key constraints on a batch of incoming rows.

Inputs are parsed rows with a `row` struct and a `verdict` that stays null while the row is valid.
`position_cols` uniquely identify an incoming row and define its arrival order. The checks shuffle
only those columns and the checked values, then join back to the wide rows on `position_cols`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.frames import union_all
from ledgerlens.operators.joins import lookup, filter_to_batch_keys, plan_saltings
from ledgerlens.operators.ordered import number_rows
from ledgerlens.schema import TableSpec
from ledgerlens.session import materialize


def filter_valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("verdict").isNull())


def refused(parsed: DataFrame) -> DataFrame:
    """Return the rejected rows with their original columns and verdict."""
    return parsed.filter(F.col("verdict").isNotNull()).drop(
        "row", "assigned", "stored", "action"
    )


def reject_orphans(
    parsed: DataFrame,
    spec: TableSpec,
    position_cols: Sequence[str],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Mark valid rows as 'orphan' if a foreign key has no match in its parent table."""
    keys = [field.name for field in spec.foreign_keys]
    if not keys:
        return parsed
    child_rows = filter_valid(parsed).select(
        *position_cols, *(f"row.{key}" for key in keys)
    )
    salting = plan_saltings(child_rows, keys)

    def find_orphans(key: str, parent: DataFrame) -> DataFrame:
        fk_rows = child_rows.filter(F.col(key).isNotNull())
        parent_keys = filter_to_batch_keys(parent.select(key), fk_rows, key)
        return lookup(
            fk_rows, parent_keys, key, position_cols, "left_anti", salting[key]
        ).select(*position_cols)

    orphans = union_all(
        find_orphans(key.name, parents[key.parent]) for key in spec.foreign_keys
    )
    # Materialize so Spark knows the size and avoids shuffling the wide rows when orphans are few.
    orphans = materialize(orphans.distinct())
    return (
        parsed.join(
            orphans.withColumn("fault", F.lit("orphan")), list(position_cols), "left"
        )
        .withColumn("verdict", F.coalesce("verdict", "fault"))
        .drop("fault")
    )


def reject_duplicates(
    parsed: DataFrame,
    spec: TableSpec,
    position_cols: Sequence[str],
    existing: DataFrame,
) -> DataFrame:
    """Mark valid rows as 'duplicate' if they violate a primary key or unique constraint.

    A value conflicts if it appears in `existing` or in an earlier valid row, even if that row is
    itself a duplicate on another column. Nulls never conflict.
    """
    validated = parsed
    for column in (spec.key, *(field.name for field in spec.fields if field.unique)):
        value = F.col("row")[column]
        candidates = (
            filter_valid(parsed)
            .filter(value.isNotNull())
            .select(value.alias(column), *position_cols)
        )
        first_occurrences = (
            candidates.groupBy(column)
            .agg(F.min(F.struct(*position_cols)).alias("first"))
            .join(
                filter_to_batch_keys(existing.select(column), candidates, column),
                column,
                "left_anti",
            )
            .select("first.*", F.lit(True).alias("is_first"))
        )
        is_duplicate = value.isNotNull() & F.col("is_first").isNull()
        validated = (
            validated.join(first_occurrences, list(position_cols), "left")
            .withColumn(
                "verdict", F.coalesce("verdict", F.when(is_duplicate, "duplicate"))
            )
            .drop("is_first")
        )
    return validated


def get_max_id(dfs: Iterable[DataFrame], key: str) -> int:
    """Return the maximum of column `key` across `dfs`, or 0 if there is no positive value."""
    ids = union_all(df.select(key) for df in dfs)
    return ids.agg(F.greatest(F.max(key), F.lit(0))).first()[0]


def reserve_keys(
    parsed: DataFrame, key: str, position_cols: Sequence[str], max_id: int
) -> DataFrame:
    """Map the position of each valid row with a null key to a sequential `new_key` after `max_id`."""
    null_key_rows = (
        filter_valid(parsed).filter(F.col("row")[key].isNull()).select(*position_cols)
    )
    return number_rows(null_key_rows, position_cols, "new_key", max_id)


def assign_reserved_keys(
    parsed: DataFrame, key: str, position_cols: Sequence[str], new_keys: DataFrame
) -> DataFrame:
    """Fill null keys from the reserved `new_keys` and flag those rows as `assigned`."""
    return (
        parsed.join(new_keys, list(position_cols), "left")
        .withColumn(
            "row", F.col("row").withField(key, F.coalesce(F.col("row")[key], "new_key"))
        )
        .withColumn("assigned", F.col("new_key").isNotNull())
        .drop("new_key")
    )
