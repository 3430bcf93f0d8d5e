"""Create, write and profile the ten stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.clock import truncate_to_day
from ledgerlens.functions.literals import literal_array
from ledgerlens.functions.money import total
from ledgerlens.operators.frames import empty, union_all
from ledgerlens.schema import MONEY, STORED_TABLES, TableSpec
from ledgerlens.session import run_concurrently, materialize, new_temp_path
from ledgerlens.sources.outputs import EVENT_DATE, OutputTable
from ledgerlens.sources.tables import Source, StoredTable, read_table


def create_tables(spark: SparkSession, output: str) -> None:
    """Initialize a bank dataset by creating an empty table for each one missing from `output`."""
    empty_tables = {spec.name: empty(spark, spec.ddl) for spec in STORED_TABLES}
    for spec in STORED_TABLES:
        StoredTable(spark, output, spec).start_from(empty_tables)


def _control_totals(
    spec: TableSpec, source_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Compute the stored table's control totals and an `intact` flag, by date for event tables.

    Reads every column on both sides: if the copy matches the source, their row hashes XOR to zero.
    """
    amount = next(
        (F.col(field.name) for field in spec.fields if field.type == MONEY), F.lit(None)
    )
    row_hash = F.xxhash64(*spec.columns).alias("row_hash")
    group_cols = [EVENT_DATE] if spec.event_time else []
    if group_cols:
        source_df = source_df.withColumn(EVENT_DATE, truncate_to_day(spec.event_time))
    combined_df = stored_df.select(
        *group_cols,
        row_hash,
        F.col(spec.key).alias("key"),
        amount.cast(MONEY).alias("money"),
    ).unionByName(source_df.select(*group_cols, row_hash), allowMissingColumns=True)
    checksums_match = F.coalesce(F.bit_xor("row_hash"), F.lit(0)) == 0
    totals = combined_df.groupBy(*group_cols).agg(
        F.count("key").alias("row_count"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
        total("money").alias("total"),
        (checksums_match & (F.count("*") == 2 * F.count("key"))).alias("intact"),
    )
    date_placeholder = (
        [] if group_cols else [F.lit(None).cast("date").alias(EVENT_DATE)]
    )
    return totals.select(F.lit(spec.name).alias("table_name"), *date_placeholder, "*")


def store_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the ten tables to `output`, overwriting existing ones, and read them back to verify.

    `output` can then be the `source` of any job. Returns the row count, key range and monetary
    total of each stored table, grouped by date for transactions, logins and transfers.
    """
    output = output or new_temp_path(spark, "tables")

    def store_table(spec: TableSpec) -> DataFrame:
        source_df = read_table(spark, source, spec.name)
        stored_df = StoredTable(spark, output, spec).replace(source_df).read()
        return _control_totals(spec, source_df, stored_df)

    largest_first = sorted(STORED_TABLES, key=lambda spec: spec.event_time is None)
    totals = materialize(union_all(run_concurrently(spark, store_table, largest_first)))
    if mismatch := totals.filter("not intact").first():
        raise OSError(
            f"{output}/{mismatch.table_name} does not read back as it was written"
        )
    return totals.drop("intact")


def profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each column's schema definition and null count, computed in a single scan."""
    column_metadata = literal_array(
        (
            {
                "column_name": field.name,
                "data_type": field.type,
                "nullable": not field.required,
            }
            for field in spec.fields
        ),
        "struct<column_name: string, data_type: string, nullable: boolean>",
    )
    non_null_counts = F.array(*map(F.count, spec.columns))
    return (
        df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select("*", F.posexplode(column_metadata).alias("index", "field"))
        .select(
            F.lit(spec.name).alias("table_name"),
            "field.column_name",
            (F.col("index") + 1).alias("position"),
            "field.data_type",
            "field.nullable",
            "row_count",
            (F.col("row_count") - F.get("filled", "index")).alias("null_count"),
        )
    )


def profile_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    preview_rows: int = 10,
) -> DataFrame:
    """Profile every column of the ten tables, and write sample rows to `<output>/previews`."""
    output = output or new_temp_path(spark, "profile")

    def profile_table(spec: TableSpec) -> DataFrame:
        df = read_table(spark, source, spec.name)
        # Coalesce so a single task reads until it has enough rows. A limit alone opens every file.
        preview = df.coalesce(1).limit(preview_rows)
        OutputTable(spark, f"{output}/previews/{spec.name}").replace(preview)
        return profile_columns(df, spec)

    return union_all(run_concurrently(spark, profile_table, STORED_TABLES))
