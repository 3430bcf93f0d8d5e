"""Read, write and validate the tables declared in `ledgerlens.schema`."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.clock import truncate_to_day
from ledgerlens.schema import TABLES, TableSpec
from ledgerlens.session import run_concurrently, get_shuffle_parallelism
from ledgerlens.sources import folders
from ledgerlens.sources.outputs import EVENT_DATE, KeyedTable

# A job's input: a folder with a `<table>.parquet` per table, the output folder of a load job, or a
# mapping of table names to DataFrames.
Source = str | PathLike | Mapping[str, DataFrame]


class StoredTable(KeyedTable):
    """A table defined by `spec` and stored under `folder`.

    Event tables are partitioned by `event_date` for partition pruning, and sorted by actor and time
    so that Parquet statistics can skip the row groups of other accounts. Writes use range rather
    than hash partitioning to split a skewed date or account across several tasks.
    """

    def __init__(self, spark: SparkSession, folder: str | PathLike, spec: TableSpec):
        super().__init__(
            spark, f"{folder}/{spec.name}", spec.ddl, [spec.key], spec.event_time
        )
        self.spec = spec

    def _arrange(self, df: DataFrame) -> DataFrame:
        if not self.spec.event_time:
            return df
        sort_cols = (EVENT_DATE, self.spec.actor, self.spec.event_time, self.spec.key)
        return (
            df.withColumn(EVENT_DATE, truncate_to_day(self.spec.event_time))
            .repartitionByRange(get_shuffle_parallelism(self.spark), *sort_cols)
            .sortWithinPartitions(*sort_cols)
        )

    def current(self, source: Source) -> DataFrame:
        """Read the declared columns, falling back to `source` before the first commit."""
        return (
            self.rows()
            if self.exists()
            else read_table(self.spark, source, self.spec.name)
        )

    def start_from(self, source: Source) -> StoredTable:
        """Initialize the table with a copy from `source`, unless it already exists."""
        if not self.exists():
            self.replace(read_table(self.spark, source, self.spec.name))
        return self


def find_stored_table(
    spark: SparkSession, source: Source, name: str
) -> StoredTable | None:
    """Return the table that a load job wrote to `source`, or None if there is none."""
    if isinstance(source, Mapping):
        return None
    table = StoredTable(spark, source, TABLES[name])
    return table if table.exists() else None


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    if isinstance(source, Mapping):
        return name in source
    parquet_exists = folders.exists(spark, f"{source}/{name}.parquet")
    return parquet_exists or find_stored_table(spark, source, name) is not None


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with exactly its declared columns, in schema order."""
    spec = TABLES[name]
    if isinstance(source, Mapping):
        return source[name].selectExpr(*spec.columns)
    if stored_table := find_stored_table(spark, source, name):
        return stored_table.rows()
    return spark.read.schema(spec.ddl).parquet(f"{source}/{name}.parquet")


def snapshot(
    spark: SparkSession, source: Source, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """List each table's files once, so that multiple reports read the same snapshot."""
    table_names = list(table_names)
    return dict(
        zip(
            table_names,
            run_concurrently(spark, partial(read_table, spark, source), table_names),
        )
    )


def register_views(spark: SparkSession, source: Source) -> None:
    """Register the tables in `source` as temp views, with `transactions` as an alias for `txns`."""
    for view, name in {
        **{name: name for name in TABLES},
        "transactions": "txns",
    }.items():
        if has_table(spark, source, name):
            read_table(spark, source, name).createOrReplaceTempView(view)


def validate_schemas(
    spark: SparkSession, source: Source, table_names: Iterable[str]
) -> None:
    """Raise a ValueError listing any missing tables, missing columns and type mismatches."""

    def find_schema_errors(name: str) -> list[str]:
        if not has_table(spark, source, name):
            return [f"{name} is missing"]
        if isinstance(source, Mapping):
            actual_types = dict(source[name].dtypes)
        elif find_stored_table(spark, source, name):
            return []
        else:
            actual_types = dict(spark.read.parquet(f"{source}/{name}.parquet").dtypes)
        return [
            f"{name}.{field.name} should be {field.type} but is {actual_types.get(field.name, 'missing')}"
            for field in TABLES[name].fields
            if actual_types.get(field.name) != field.type
        ]

    errors = [
        msg
        for msgs in run_concurrently(spark, find_schema_errors, table_names)
        for msg in msgs
    ]
    if errors:
        raise ValueError(
            "The input differs from the declared schema: " + "; ".join(errors)
        )
