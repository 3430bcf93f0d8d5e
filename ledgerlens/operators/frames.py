"""Helpers for creating, unioning and counting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions.literals import literal_array


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from a query plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).select(*null_cols).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column position."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).union(union_all(dfs[mid:]))


def tally(dfs: Mapping[str, DataFrame], key_col: str, *aggregates: Column) -> DataFrame:
    """Return one row per DataFrame with its key in `key_col`, `row_count` and any `aggregates`.

    Empty DataFrames are included. All inputs share a single aggregation, so this runs one Spark
    job regardless of their number.
    """
    combined_df = union_all(
        df.select("*", F.lit(key).alias(key_col), F.lit(True).alias("_is_row"))
        for key, df in dfs.items()
    )
    keys = F.explode(literal_array(dfs, "string")).alias(key_col)
    placeholders = combined_df.sparkSession.range(1, numPartitions=1).select(keys)
    return (
        combined_df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(key_col)
        .agg(F.count("_is_row").alias("row_count"), *aggregates)
    )
