"""Load the raw transaction feed into the date-partitioned transaction table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.ingest.constraints import reject_duplicates, reject_orphans
from ledgerlens.ingest.journal import Journal, UpsertJournal
from ledgerlens.ingest.parsing import parse_messages
from ledgerlens.schema import TXNS
from ledgerlens.session import run_concurrently, materialize, new_temp_path
from ledgerlens.sources.tables import Source, StoredTable, read_table, snapshot


def _validate(feed: DataFrame, source: Source) -> DataFrame:
    """Deduplicate and parse messages, then check their foreign keys against `source`."""
    parents = snapshot(
        feed.sparkSession, source, (key.parent for key in TXNS.foreign_keys)
    )
    # Cheaper than `dropDuplicates`, which would put every column through two aggregations.
    row_num = F.row_number().over(Window.partitionBy("feed_id").orderBy("feed_id"))
    messages = feed.withColumn("copy", row_num).filter(F.col("copy") == 1).drop("copy")
    parsed = materialize(parse_messages(messages))
    return materialize(reject_orphans(parsed, TXNS, ["feed_id"], parents))


def load_txn_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append new, valid feed transactions to `<output>/txns`, which is initialized from `source`.

    Returns each message's verdict, plus the main typed columns for loaded rows. The verdict is the
    first that applies of 'missing', 'bad_type', 'bad_enum', 'bad_json', 'orphan', 'duplicate' and
    'loaded'. Rejected messages are written unchanged to `<output>/quarantine/txn_feed`. Rerunning
    with the same `output` skips processed messages and appends without rewriting the table.
    """
    output = output or new_temp_path(spark, "txn-feed")
    table = StoredTable(spark, output, TXNS)
    journal = Journal(table, output, "txn_feed", ["feed_id"])
    messages = journal.unseen(read_table(spark, source, "txn_feed"))
    if messages is not None:
        tasks = (table.start_from, partial(_validate, messages))
        _, validated = run_concurrently(spark, lambda task: task(source), tasks)
        journal.record(
            reject_duplicates(validated, TXNS, ["feed_id"], journal.accepted())
        )
    journal.carry_out()
    loaded_row = F.when(F.col("verdict") == "loaded", F.col("row"))
    return journal.verdicts().select(
        "feed_id",
        "transaction_id",
        "verdict",
        *(
            loaded_row[name].alias(name)
            for name in ("transaction_type", "amount", "txn_timestamp")
        ),
    )


def merge_txn_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the feed into `<output>/txns`, which is initialized from `source`.

    For each transaction, the valid message with the highest `feed_id` across all runs is kept, so a
    stale redelivery never undoes a reversal. It overwrites every column except `created_at`. Only
    date partitions that held a changed row are rewritten. Returns the merged table with an `action`
    column for this run: 'inserted', 'updated' or 'unchanged'. Invalid messages are appended to
    `<output>/quarantine/txn_versions`.
    """
    output = output or new_temp_path(spark, "txn-merge")
    table = StoredTable(spark, output, TXNS).start_from(source)
    merged_row = F.col("row").withField(
        "created_at", F.coalesce("stored", "row")["created_at"]
    )
    return UpsertJournal(table, output, "txn_versions", ["feed_id"]).merge(
        read_table(spark, source, "txn_feed"),
        partial(_validate, source=source),
        merged_row,
    )
