"""Read incoming CSV files as numbered lines.

Spark's CSV reader maps columns by position, uses one header for all files and does not expose line
numbers. Here each file has its own header and every rejected line must be traceable, so both the
table and folder readers return the non-empty data lines as raw text, with these columns:

    file_id, line_no, target_table, received_at, header, line
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.clock import to_utc_ntz
from ledgerlens.operators.ordered import number_rows
from ledgerlens.schema import STORED_TABLES, TIME
from ledgerlens.session import materialize, new_temp_path
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import Source, read_table

POSITION_COLUMNS = ["file_id", "line_no"]

_COLUMNS = [*POSITION_COLUMNS, "target_table", "received_at", "header", "line"]
# Offset the ids of files read from a folder to avoid collisions with ids in `import_files`.
_FOLDER_FILE_ID_OFFSET = 10**18
_FILE_REGISTRY_SCHEMA = (
    f"name string, digest string, received_at {TIME}, file_id bigint"
)


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).select(
        *_COLUMNS
    )


def read_table_lines(import_files: DataFrame) -> DataFrame:
    """Explode files stored one per row into lines, deduplicating redelivered files."""
    lines = (
        import_files.dropDuplicates(["file_id", "target_table"])
        .withColumn("header", F.substring_index("content", "\n", 1))
        .select("*", F.posexplode(F.split("content", "\n")).alias("index", "line"))
        .withColumn("line_no", F.col("index") + 1)
    )
    # Repartition before parsing to avoid skew, since one file may hold much of the input.
    return _filter_data_lines(lines).repartition(*POSITION_COLUMNS)


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `line` with its `line_no` and its file's `name`, `header` and `modified` time.

    Large files are split across tasks. Each task numbers the lines in its own `block`, and the line
    counts of the preceding blocks provide the offset to the line number within the file.
    """
    raw_lines = materialize(
        spark.read.text(folder, lineSep="\n", pathGlobFilter="*.csv").select(
            F.col("_metadata.file_name").alias("name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    file_window = Window.partitionBy("name").orderBy("block")
    block_offsets = (
        raw_lines.groupBy("name", "block")
        .agg(
            F.count("*").alias("lines"),
            F.max("serial").alias("last_serial"),
            F.min_by("line", "serial").alias("first_line"),
        )
        .select(
            "name",
            "block",
            F.first("first_line").over(file_window).alias("header"),
            (F.sum("lines").over(file_window) - F.col("last_serial")).alias("shift"),
        )
    )
    line_no = (F.col("serial") + F.col("shift")).cast("int")
    return raw_lines.join(materialize(block_offsets), ["name", "block"]).withColumn(
        "line_no", line_no
    )


def _register_files(lines: DataFrame, registry: OutputTable) -> DataFrame:
    """Register new files and return `file_id` and `received_at` for each `name` and `block`."""
    digest_parts = (
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line"))) for seed in (0, 1)
    )
    files = materialize(
        lines.groupBy("name", "modified").agg(
            F.concat_ws("-", *digest_parts).alias("digest"),
            F.collect_set("block").alias("blocks"),
        )
    )
    registered_files = registry.read(registry.live_folders())
    join_keys = ["name", "digest"]
    new_files = files.join(registered_files, join_keys, "left_anti")
    if not new_files.isEmpty():
        new_files = new_files.select(
            *join_keys, to_utc_ntz("modified").alias("received_at")
        )
        last_id = (
            registered_files.agg(F.max("file_id")).first()[0] or _FOLDER_FILE_ID_OFFSET
        )
        registry.append(
            number_rows(new_files, ["received_at", "name"], "file_id", last_id)
        )
        registered_files = registry.read()
    return files.join(registered_files, join_keys).select(
        "name", F.explode("blocks").alias("block"), "file_id", "received_at"
    )


def read_folder_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read the data lines of the `<table>.csv` and `<table>_<anything>.csv` files in `folder`.

    Files are identified by name and content hash. A new file is registered in
    `<output>/journal/files` with the next id and its UTC modification time as `received_at`.
    Touching or moving a file changes neither value; changed content is registered as a new file.
    """
    registry_path = (
        f"{output}/journal/files" if output else new_temp_path(spark, "files")
    )
    lines = _read_numbered_lines(spark, folder)
    files = _register_files(
        lines, OutputTable(spark, registry_path, _FILE_REGISTRY_SCHEMA)
    )
    table_pattern = "|".join(spec.name for spec in STORED_TABLES)
    target_table = F.regexp_extract("name", rf"^({table_pattern})(_.*)?\.csv$", 1)
    return _filter_data_lines(
        lines.join(files.withColumn("target_table", target_table), ["name", "block"])
    )


def read_lines(
    spark: SparkSession,
    source: Source,
    csv_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read data lines from `csv_folder` if given, otherwise from the `import_files` table."""
    if csv_folder:
        return read_folder_lines(spark, str(csv_folder), output)
    return read_table_lines(read_table(spark, source, "import_files"))
