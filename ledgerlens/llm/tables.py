"""Readers for corpus tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_labels(spark: SparkSession, corpus_dir: str, column: str) -> DataFrame:
    """Read one column of the `labels` table as (`doc_id`, `label`) for classifier training."""
    return read_corpus_table(spark, corpus_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )
