"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_JOBS = 8
ROWS_PER_TASK = 100_000

_HASHED_PARTITION_BYTES = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_MIN_SCAN_TASKS = "spark.sql.files.minPartitionNum"

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. The tuning does not affect results."""
    builder = SparkSession.builder.appName("ledgerlens").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # A full run generates far more classes than the default codegen cache size of 100.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    conf_key = "spark.sql.shuffle.partitions"
    # Spark's default of 200 is meant for clusters, so ignore it in local mode.
    is_local = _is_local_mode(spark)
    num_partitions = (
        spark.conf.get(conf_key, "1") if is_local else spark.conf.get(conf_key)
    )
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def num_partitions_for(spark: SparkSession, rows: int) -> int:
    """Choose a partition count for data read in a loop, where per-task overhead adds up."""
    cores = spark.sparkContext.defaultParallelism
    return min(get_shuffle_parallelism(spark), max(cores, rows // ROWS_PER_TASK))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="ledgerlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/ledgerlens/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint in the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read the result back.

    Like a checkpoint, this truncates the lineage and survives executor loss. It also enables column
    pruning and gives the planner accurate size statistics for choosing a join strategy.
    """
    path = new_temp_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_by(rows: DataFrame, partition_col: str) -> DataFrame:
    """Like `materialize`, but partition by `partition_col` to enable partition pruning."""
    path = new_temp_path(rows.sparkSession, "step")
    rows.write.partitionBy(partition_col).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def hashed_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily let AQE use shuffled hash joins when all partitions on one side are small."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    with default_settings(spark, {_HASHED_PARTITION_BYTES: advisory_size}):
        yield


@contextmanager
def smaller_scans(spark: SparkSession, factor: int) -> Iterator[None]:
    """Temporarily split large scans into `factor` times as many tasks as a shuffle."""
    with default_settings(
        spark, {_MIN_SCAN_TASKS: str(factor * get_shuffle_parallelism(spark))}
    ):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block and unpersist on exit."""
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with default_settings(rows.sparkSession, aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to independent items in a thread pool, so small Spark jobs use idle cores."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
