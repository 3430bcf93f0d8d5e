"""Streaming results must not depend on batch boundaries, arrival order or restarts."""

import os
import random
import shutil
from collections import Counter
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from ledgerlens.catalog import JOBS
from ledgerlens.ingest.journal import get_quarantine_table
from ledgerlens.ingest.storage import store_tables
from ledgerlens.plans.kpis import kpi_total_debits
from ledgerlens.schema import TABLES, TXNS
from ledgerlens.sources.outputs import EVENT_DATE, OutputTable
from ledgerlens.sources.tables import StoredTable, read_table, snapshot
from ledgerlens.streaming import alerts, feed, runner, windows
from ledgerlens.streaming.runner import Pace
from ledgerlens.thresholds import DEFAULTS
from tests.banks import at, write_rows
from tests.comparing import (
    assert_matches_sql,
    collect_rows,
    get_reference_sql,
    collect_values,
)

SECONDS_PER_DAY = 86_400
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


class Inbox:
    """A streaming source directory where each delivery adds one Parquet file to a table."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        self.deliveries = 0

    def deliver(self, table: str, rows: list[dict]) -> None:
        self.deliveries += 1
        file = self.folder / f"{table}.parquet" / f"{self.deliveries}.parquet"
        write_rows(file, table, rows)
        os.utime(file, (1e9 + self.deliveries, 1e9 + self.deliveries))


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    (tmp_path / "inbox").mkdir()
    return Inbox(tmp_path / "inbox")


def split_into_thirds(source_dir: str, table: str) -> list[list[dict]]:
    rows = pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
    random.Random(5).shuffle(rows)
    # Split unevenly so that batch boundaries fall inside the dataset's event clusters.
    first_end = len(rows) * 4 // 10
    second_end = len(rows) * 3 // 4
    return [rows[:first_end], rows[first_end:second_end], rows[second_end:]]


@pytest.mark.parametrize(
    ("name", "table", "stop"),
    [
        ("stream_feed_upsert", "txn_feed", "txns"),
        ("stream_daily_kpis", "txns", "daily_kpis"),
        ("stream_txn_alerts", "txns", "alerts"),
        ("stream_login_failure_runs", "logins", "evidence/failure_runs"),
        ("stream_minute_velocity", "txns", "evidence/bursts"),
        ("stream_daily_outflow", "txns", "output/outflows"),
        ("stream_card_city_hop", "txns", "output/hops"),
    ],
)
def test_out_of_order_input_and_mid_batch_failure_do_not_change_result(
    spark, awkward_bank, inbox, output, stopping_at, name, table, stop
):
    for static_table in ("accounts", "merchants"):
        shutil.copy(f"{awkward_bank}/{static_table}.parquet", inbox.folder)
    batches = split_into_thirds(awkward_bank, table)
    for rows in batches:
        inbox.deliver(table, rows)

    with stopping_at(stop, after=1):
        JOBS[name](spark, inbox.path, output, Pace(files_per_batch=1))
    result_df = JOBS[name](spark, inbox.path, output, Pace(files_per_batch=1))
    assert assert_matches_sql(result_df, get_reference_sql(name), awkward_bank) > 0

    if JOBS[name].__module__ == windows.__name__:
        timestamped_rows = [
            row for rows in batches for row in rows if row["created_at"]
        ]
        late_rows = [
            row
            for row in timestamped_rows
            if row["created_at"] - row["txn_timestamp"] > timedelta(1)
        ]
        actual_late_ids = collect_values(
            OutputTable(spark, f"{output}/late").read(), "transaction_id"
        )
        assert actual_late_ids == sorted(row["transaction_id"] for row in late_rows)


def test_stream_join_matches_when_either_side_arrives_first(
    spark, awkward_bank, inbox, output
):
    for txns, logins in zip(
        split_into_thirds(awkward_bank, "txns"),
        split_into_thirds(awkward_bank, "logins"),
    ):
        inbox.deliver("txns", txns)
        inbox.deliver("logins", logins)
        joined_df = alerts.stream_spend_after_failed_login(spark, inbox.path, output)
    assert (
        assert_matches_sql(
            joined_df,
            get_reference_sql("stream_spend_after_failed_login"),
            awkward_bank,
        )
        > 0
    )


def test_late_login_failure_merges_two_failure_runs(spark, inbox, output):
    def ingest_and_collect_runs(*offsets: int) -> list[tuple]:
        inbox.deliver(
            "logins",
            [{"success": False, "login_time": at(offset)} for offset in offsets],
        )
        return collect_rows(alerts.stream_login_failure_runs(spark, inbox.path, output))

    assert ingest_and_collect_runs(*[0] * 6, *[1_800] * 6) == [
        (1, at(0), at(0), 6),
        (1, at(1800), at(1800), 6),
    ]
    assert ingest_and_collect_runs(900) == [(1, at(0), at(1800), 13)]


def test_negative_debit_retracts_open_finding(spark, inbox, output):
    def ingest_and_collect_totals(amount: int) -> list:
        inbox.deliver("txns", [{"amount": amount}])
        return collect_values(
            windows.stream_daily_outflow(spark, inbox.path, output), "total_out"
        )

    assert ingest_and_collect_totals(100_001) == [100_001]
    assert ingest_and_collect_totals(-1) == []
    assert ingest_and_collect_totals(2) == [100_002]


def test_future_event_time_does_not_close_minute_window(spark, inbox, output):
    inbox.deliver(
        "txns",
        [{}] * 6 + [{"txn_timestamp": at(90 * SECONDS_PER_DAY), "created_at": at(1)}],
    )
    inbox.deliver("txns", [{"created_at": at(SECONDS_PER_DAY)}] * 2)
    inbox.deliver("txns", [{"created_at": at(SECONDS_PER_DAY)}] * 3)
    bursts_df = windows.stream_minute_velocity(
        spark, inbox.path, output, Pace(files_per_batch=1)
    )
    assert collect_values(bursts_df, "txn_count") == [11]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (windows.stream_minute_velocity, "bursts"),
        (windows.stream_daily_outflow, "outflows"),
        (windows.stream_card_city_hop, "hops"),
    ],
)
def test_late_arriving_file_with_old_mtime_is_processed(
    spark, inbox, output, job, table
):
    card_txn = {"amount": 10_000, "card_id": 1, "merchant_city": "A"}
    for _ in range(2):
        inbox.deliver("txns", [{"txn_timestamp": at(9 * SECONDS_PER_DAY)}])
    job(spark, inbox.path, output, Pace(files_per_batch=1))
    inbox.deliver("txns", [card_txn] * 10 + [card_txn | {"merchant_city": "B"}])
    os.utime(inbox.folder / "txns.parquet/3.parquet", (1e8, 1e8))
    assert job(spark, inbox.path, output, Pace(files_per_batch=1)).count() == 1
    assert OutputTable(spark, f"{output}/{table}").read().count() == 1


@pytest.mark.parametrize(
    ("job", "table", "time", "row", "findings"),
    [
        (windows.stream_minute_velocity, "txns", "txn_timestamp", {}, "bursts"),
        (
            alerts.stream_login_failure_runs,
            *("logins", "login_time", {"success": False}, "failure_runs"),
        ),
    ],
)
def test_new_row_rewrites_only_its_date_partition(
    spark, inbox, output, job, table, time, row, findings
):
    inbox.deliver(
        table, [row | {time: at(day * SECONDS_PER_DAY)} for day in range(4)] * 11
    )
    inbox.deliver(table, [row | {time: at(SECONDS_PER_DAY + 1)}])
    assert job(spark, inbox.path, output, Pace(files_per_batch=1)).count() == 4
    for path in (f"{output}/{findings}", f"{output}/evidence/{findings}"):
        written_df = spark.read.parquet(next(OutputTable(spark, path).writes()).folder)
        assert collect_values(written_df, EVENT_DATE) == [at(SECONDS_PER_DAY).date()]


def test_join_spreads_skewed_account_across_partitions(
    spark, bank, large_dimensions, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    source = bank(
        txns=[{"amount": 60_000}] * 400, logins=[{"account_id": 1, "success": False}]
    )
    txns_df, logins_df = snapshot(spark, source, ["txns", "logins"]).values()
    joined_df = alerts.spend_after_failure(txns_df, logins_df, DEFAULTS)
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert rows_per_partition.total() == 400 and max(rows_per_partition.values()) < 250


@pytest.fixture(scope="module")
def stored_bank(spark, awkward_bank, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("stored"))
    store_tables(spark, awkward_bank, folder)
    return folder


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_JOBS if name != "stream_feed_upsert"]
)
def test_stream_reads_stored_tables(spark, awkward_bank, stored_bank, name):
    assert (
        assert_matches_sql(
            JOBS[name](spark, stored_bank), get_reference_sql(name), awkward_bank
        )
        > 0
    )


def test_stream_reads_only_committed_appends(
    spark, bank, inbox, output, stopping_at, monkeypatch
):
    table = StoredTable(spark, inbox.path, TXNS)
    txns_df = read_table(
        spark, bank(txns=[{}, {"txn_timestamp": at(SECONDS_PER_DAY)}]), "txns"
    )
    table.replace(txns_df).revise(
        txns_df.limit(1), txns_df.limit(1), "before-the-stream"
    )

    def write_between_triggers(seconds: int) -> None:
        if table.has("more"):
            daily_kpis_df = OutputTable(spark, f"{output}/daily_kpis").read()
            assert collect_values(daily_kpis_df, "total_transactions") == [2, 2]
            table.replace(txns_df)
        with stopping_at("txns"):
            table.append(txns_df)
        table.append(txns_df, "more").compact(max_folders=1)

    monkeypatch.setattr(runner, "time", SimpleNamespace(sleep=write_between_triggers))
    with pytest.raises(ValueError, match="changed rows that were streamed"):
        feed.stream_daily_kpis(spark, inbox.path, output, Pace(every_seconds=1))


def test_accepts_streaming_dataframe_as_source(spark, inbox, output):
    inbox.deliver("txns", [{"channel": "atm"}, {}])
    stream_df = spark.readStream.schema(TXNS.ddl).parquet(f"{inbox.path}/txns.parquet")
    daily_kpis_df = feed.stream_daily_kpis(
        spark, {"txns": stream_df.filter("channel = 'atm'")}, output
    )
    assert collect_values(daily_kpis_df, "total_transactions") == [1]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_starts_with_empty_source_directory(spark, inbox, output, name):
    for table in TABLES:
        (inbox.folder / f"{table}.parquet").mkdir()
    assert JOBS[name](spark, inbox.path, output).collect() == []


def test_late_card_txn_adds_and_retracts_city_hops_across_midnight(
    spark, inbox, output
):
    def ingest_and_collect_hops(*card_txns: tuple[int, str, int]) -> list[tuple]:
        arrival_time = at(max(100, *(offset for _, _, offset in card_txns)))
        columns = (
            "transaction_id",
            "merchant_city",
            "txn_timestamp",
            "card_id",
            "created_at",
        )
        inbox.deliver(
            "txns",
            [
                dict(zip(columns, (txn_id, city, at(offset), 1, arrival_time)))
                for txn_id, city, offset in card_txns
            ],
        )
        return collect_rows(windows.stream_card_city_hop(spark, inbox.path, output))

    assert ingest_and_collect_hops((1, "A", 0), (2, "B", 60)) == [(1, 2, "A", "B", 60)]
    assert ingest_and_collect_hops((3, "B", 30)) == [(1, 3, "A", "B", 30)]
    assert ingest_and_collect_hops((4, "C", SECONDS_PER_DAY // 2 + 5)) == [
        (1, 3, "A", "B", 30)
    ]
    assert ingest_and_collect_hops((5, "D", SECONDS_PER_DAY // 2 - 5))[1:] == [
        (1, 4, "D", "C", 10)
    ]
    assert ingest_and_collect_hops((6, "C", SECONDS_PER_DAY // 2))[1:] == [
        (1, 6, "D", "C", 5)
    ]


def test_upsert_ignores_stale_messages_and_quarantines_invalid_ones(
    spark, inbox, output
):
    inbox.deliver("txn_feed", [{"feed_id": 5, "status": "Reversed"}])
    inbox.deliver("txn_feed", [{"feed_id": 4}, {"feed_id": 6, "amount": "n/a"}])
    txns_df = feed.stream_feed_upsert(
        spark, inbox.path, output, Pace(files_per_batch=1)
    )
    assert collect_rows(txns_df, "feed_id", "status") == [(5, "reversed")]
    assert collect_values(
        get_quarantine_table(spark, output, "txn_feed").read(), "feed_id"
    ) == [6]


def test_all_readers_see_only_latest_transaction_version(spark, inbox, output):
    inbox.deliver("txn_feed", [{"feed_id": 1, "amount": "10"}])
    backdated_update = {
        "feed_id": 2,
        "amount": "20",
        "txn_timestamp": "2024-01-01 00:00:00",
    }
    inbox.deliver("txn_feed", [backdated_update])
    feed.stream_feed_upsert(spark, inbox.path, output, Pace(files_per_batch=1))
    assert collect_values(OutputTable(spark, f"{output}/txns").read(), "amount") == [20]
    assert collect_rows(kpi_total_debits(spark, output)) == [(20,)]
