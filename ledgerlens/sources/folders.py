"""Hadoop FileSystem helpers that work on any file system Spark is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def create(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {folder}")


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Fetch one "{path,path}" string: a Py4J call per entry would slow streams as commits add up.
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    parent = paths[0].getParent().toString() if paths else folder
    return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])
