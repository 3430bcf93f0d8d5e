"""Integrity checks that report schema violations in stored and incoming data.

Each individual check returns violations as `table_name, column_name, bad_value, row_count`, or no
rows for clean data. Redelivered feed messages are counted every time, as if appended without
validation. `check_all_tables` instead returns a summary of keys and required columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.literals import literal_array
from ledgerlens.functions.text_forms import is_invalid, parse_field
from ledgerlens.ingest.parsing import field_text, split_lines
from ledgerlens.operators.frames import union_all
from ledgerlens.schema import (
    FEEDS,
    MASTER_TABLES,
    MESSAGE_FIELDS,
    STORED_TABLES,
    TABLES,
    TXNS,
    Field,
    TableSpec,
)
from ledgerlens.session import materialize, new_temp_path
from ledgerlens.sources.csv_lines import read_lines
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import Source, read_table, snapshot

_STORED_COLUMNS = [
    (spec.name, field) for spec in STORED_TABLES for field in spec.fields
]
_FEED_COLUMNS = [("txn_feed", field) for field in MESSAGE_FIELDS]
_ALL_COLUMNS = _STORED_COLUMNS + _FEED_COLUMNS


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))


def _format_violations(
    counts: DataFrame, table: str, column: Column | str
) -> DataFrame:
    return counts.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("value").cast("string").alias("bad_value"),
        "row_count",
    )


def _count_invalid_values(
    spark: SparkSession, source: Source, columns: list[tuple[str, Field]]
) -> DataFrame:
    tables = snapshot(spark, source, {table for table, _ in columns})

    def find_invalid_values(table: str, field: Field) -> DataFrame:
        invalid_rows = tables[table].filter(is_invalid(F.col(field.name), field))
        return invalid_rows.select(F.lit(table), F.lit(field.name), field.name)

    group_cols = ["table_name", "column_name", "bad_value"]
    violations = union_all(
        find_invalid_values(table, field) for table, field in columns
    ).toDF(*group_cols)
    return violations.groupBy(group_cols).agg(F.count("*").alias("row_count"))


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report null and duplicate transaction ids across `txns` and the raw feed."""
    ids = union_all(
        read_table(spark, source, name).select(TXNS.key)
        for name in ("txns", "txn_feed")
    )
    is_violation = (F.col("row_count") > 1) | F.col("value").isNull()
    return _format_violations(
        _value_counts(ids, TXNS.key).filter(is_violation), TXNS.name, TXNS.key
    )


def check_unique_values(
    spark: SparkSession, source: Source, csv_folder: str | None = None
) -> DataFrame:
    """Report duplicate emails, account numbers and branch codes across stored and incoming data.

    Redelivered files are counted once. Ragged lines are skipped because their fields cannot be
    mapped to columns. All other lines are counted, even if invalid.
    """
    lines = split_lines(read_lines(spark, source, csv_folder)).filter(
        ~F.col("is_ragged")
    )

    def find_duplicates(table: str, field: Field) -> DataFrame:
        values = read_table(spark, source, table).select(field.name)
        if TABLES[table] in MASTER_TABLES:
            table_lines = lines.filter(F.col("target_table") == table)
            values = values.union(
                table_lines.select(F.nullif(field_text(field), F.lit("")))
            )
        counts = _value_counts(values.filter(F.col(field.name).isNotNull()), field.name)
        return _format_violations(
            counts.filter(F.col("row_count") > 1), table, field.name
        )

    return union_all(
        find_duplicates(table, field)
        for table, field in _STORED_COLUMNS
        if field.unique
    )


def check_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in each required column of the transaction feed."""
    required_cols = [field.name for field in MESSAGE_FIELDS if field.required]
    null_counts = (
        read_table(spark, source, "txn_feed")
        .agg(*(F.count_if(F.col(name).isNull()).alias(name) for name in required_cols))
        .unpivot([], required_cols, "column", "row_count")
        .filter(F.col("row_count") > 0)
    )
    return _format_violations(
        null_counts.withColumn("value", F.lit(None)), "txn_feed", F.col("column")
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report stored and incoming foreign keys with no matching row in the parent table.

    Keys are aggregated before the join, so even a hot key is looked up only once.
    """
    foreign_keys = [(table, field) for table, field in _ALL_COLUMNS if field.parent]
    tables = snapshot(
        spark,
        source,
        {name for table, key in foreign_keys for name in (table, key.parent)},
    )

    def find_orphans(table: str, key: Field) -> DataFrame:
        key_counts = _value_counts(
            tables[table].filter(F.col(key.name).isNotNull()), key.name
        )
        parent_keys = tables[key.parent].select(F.col(key.name).alias("value"))
        return _format_violations(
            key_counts.join(parent_keys, "value", "left_anti"), table, key.name
        )

    return union_all(find_orphans(table, key) for table, key in foreign_keys)


def check_enum_values(spark: SparkSession, source: Source) -> DataFrame:
    """Report invalid enum values in stored and incoming data. Only ASCII case is ignored."""
    columns = [(table, field) for table, field in _ALL_COLUMNS if field.choices]
    return _count_invalid_values(spark, source, columns)


def check_text_types(spark: SparkSession, source: Source) -> DataFrame:
    """Report feed values that are too long or are not valid amounts or timestamps."""
    columns = [(table, field) for table, field in _FEED_COLUMNS if field.is_typed_text]
    return _count_invalid_values(spark, source, columns)


def check_json_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Report stored and incoming payloads that are not exactly one valid JSON value."""
    columns = [(table, field) for table, field in _ALL_COLUMNS if field.is_json]
    return _count_invalid_values(spark, source, columns)


def _keys_with_null_mask(
    spark: SparkSession, source: Source, spec: TableSpec, lines: DataFrame | None
) -> DataFrame:
    """Return each row's parsed `key` and a `gaps` bitmask of its null required columns.

    If `lines` is provided, the table's incoming CSV lines and feed messages are included.
    """

    def select_key_and_mask(
        df: DataFrame, key: Column, values: list[Column]
    ) -> DataFrame:
        null_mask = sum(
            F.isnull(value).cast("int") * 2**bit for bit, value in enumerate(values)
        )
        return df.select(F.lit(spec.name), key, null_mask).toDF(
            "table_name", "key", "gaps"
        )

    typed_cols = [F.col(field.name) for field in spec.fields if field.required]
    dfs = [
        select_key_and_mask(
            read_table(spark, source, spec.name), typed_cols[0], typed_cols
        )
    ]
    if lines is not None:
        raw_cols = [
            F.nullif(field_text(field), F.lit(""))
            for field in spec.fields
            if field.required
        ]
        table_lines = lines.filter(F.col("target_table") == spec.name)
        dfs.append(
            select_key_and_mask(
                table_lines, parse_field(raw_cols[0], spec.fields[0]), raw_cols
            )
        )
        if feed := FEEDS.get(spec.name):
            messages = read_table(spark, source, feed.name).dropDuplicates([feed.key])
            dfs.append(select_key_and_mask(messages, typed_cols[0], typed_cols))
    return union_all(dfs)


def _required_columns(targets: Sequence[TableSpec]) -> Column:
    """Build an array of required columns with their table and bit in `gaps`. Keys use bit 0."""
    columns = (
        {
            "table": spec.name,
            "name": field.name,
            "bit": bit,
            "is_auto": spec.auto_key and bit == 0,
        }
        for spec in targets
        for bit, field in enumerate(field for field in spec.fields if field.required)
    )
    return literal_array(
        columns, "struct<table: string, name: string, bit: int, is_auto: boolean>"
    )


def check_all_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    targets: Sequence[TableSpec] = STORED_TABLES,
    stored_only: bool = False,
    csv_folder: str | None = None,
) -> DataFrame:
    """Report row, null and duplicate key counts for the required columns of `targets`.

    Unless `stored_only` is set, incoming messages and files are counted as if appended without
    validation, except that redeliveries are deduplicated and ragged lines are skipped.
    Auto-generated keys never count as null. Overwrites `<output>/repeated_keys` with the duplicate
    keys.
    """
    lines = None
    if not stored_only:
        lines = split_lines(read_lines(spark, source, csv_folder))
        lines = materialize(lines.filter(~F.col("is_ragged")))
    bits = range(max(sum(field.required for field in spec.fields) for spec in targets))
    null_counts = {f"nulls_{bit}": F.sum(F.bit_get("gaps", F.lit(bit))) for bit in bits}
    is_duplicate = F.col("key").isNotNull()
    # Aggregate to one row per duplicate key, plus one row per table for all remaining rows.
    key_stats = materialize(
        union_all(_keys_with_null_mask(spark, source, spec, lines) for spec in targets)
        .groupBy("table_name", "key")
        .agg(
            F.count("*").alias("row_count"),
            *(expr.alias(name) for name, expr in null_counts.items()),
        )
        .groupBy(
            "table_name", F.when(F.col("row_count") > 1, F.col("key")).alias("key")
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.array(*map(F.sum, null_counts)).alias("nulls"),
        )
    )
    path = f"{output or new_temp_path(spark, 'checks')}/repeated_keys"
    OutputTable(spark, path).replace(key_stats.filter(is_duplicate).drop("nulls"))

    def sum_if(count: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))

    column = F.col("column")
    row_count = F.col("row_count")
    is_key = column["bit"] == 0
    table_names = literal_array((spec.name for spec in targets), "string")
    placeholder_rows = spark.range(1, numPartitions=1).select(
        F.explode(table_names).alias("table_name")
    )
    return (
        key_stats.unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("column", F.explode(_required_columns(targets)))
        .filter(column["table"] == F.col("table_name"))
        .groupBy("table_name", "column")
        .agg(
            column["name"].alias("column_name"),
            sum_if(row_count, F.lit(True)).alias("row_count"),
            sum_if(F.col("nulls")[column["bit"]], ~column["is_auto"]).alias(
                "null_count"
            ),
            F.when(is_key, F.count("key")).alias("repeated_keys"),
            F.when(is_key, sum_if(row_count, is_duplicate)).alias("repeated_rows"),
        )
        .drop("column")
    )
