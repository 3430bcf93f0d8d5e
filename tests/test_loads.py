"""Test load outputs and recovery from interrupted runs. All input files are synthetic."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from ledgerlens.ingest import feed, files
from ledgerlens.ingest.journal import get_quarantine_table
from ledgerlens.ingest.storage import create_tables
from ledgerlens.operators import joins
from ledgerlens.plans.alerts import raise_alerts
from ledgerlens.plans.full_run import refresh_activity_tables, run_all_reports
from ledgerlens.plans.kpis import kpi_top_spenders, publish_kpis
from ledgerlens.schema import (
    ACCOUNTS,
    CUSTOMERS,
    LOGINS,
    MERCHANTS,
    STORED_TABLES,
    TABLES,
    TXNS,
)
from ledgerlens.sources.csv_lines import read_folder_lines
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import StoredTable, read_table, snapshot
from tests.banks import NOON, at, csv
from tests.comparing import (
    assert_matches_sql,
    collect_rows,
    get_reference_sql,
    collect_values,
)

INPUT_BATCH = {
    "customers": [{"email": "taken@example.test"}],
    "logins": [{"customer_id": 70}],
    "txns": [{}],
    "accounts": [{"account_id": 1}],
    "txn_feed": [{"transaction_id": 2}, {"transaction_id": 3, "account_id": 8}],
    "import_files": [
        csv("cards", "card_hash,account_id", "t1,8", "t2,9", ",8"),
        csv(
            "accounts",
            "customer_id,account_id,currency",
            "5,8,",
            "71,9,EUR",
            "5,008,EUR",
        ),
        csv(
            "customers",
            "email,customer_id",
            ",5",
            "",
            "a@example.test,",
            "taken@example.test,6",
        ),
        csv("customers", "customer_id", "x", "1,2"),
    ],
}


@pytest.mark.parametrize("stop", [None, "journal/accounts", "quarantine/customers"])
def test_master_files_load_exactly_once_in_dependency_order(
    spark, bank, output, stopping_at, stop
):
    source = bank(**INPUT_BATCH)
    if stop:
        with stopping_at(stop):
            files.load_master_files(spark, source, output)
    verdicts_df = files.load_master_files(spark, source, output)
    assert collect_rows(verdicts_df, "file_id", "line_no", "verdict") == [
        *[(1, 2, "loaded"), (1, 3, "orphan"), (1, 4, "missing")],
        *[(2, 2, "loaded"), (2, 3, "orphan"), (2, 4, "duplicate")],
        *[(3, 2, "loaded"), (3, 4, "loaded"), (3, 5, "duplicate")],
        *[(4, 2, "bad_value"), (4, 3, "ragged")],
    ]
    table_names = ("customers", "accounts", "cards")
    customers_df, accounts_df, cards_df = snapshot(spark, output, table_names).values()
    # An existing login references customer 70, so generated keys must not reuse that ID.
    assert collect_rows(customers_df, "customer_id", "created_at") == [
        (1, None),
        (5, NOON),
        (71, NOON),
    ]
    new_account_df = accounts_df.filter("account_id = 8")
    assert collect_rows(new_account_df, "currency", "status", "balance") == [
        (None, "active", 0)
    ]
    assert collect_rows(cards_df, "card_id", "card_number_hash", "card_type") == [
        (1, "t1", "debit")
    ]
    assert collect_rows(
        get_quarantine_table(spark, output, "customers").read(),
        "line_no",
        "line",
        "verdict",
    ) == [
        (2, "x", "bad_value"),
        (3, "1,2", "ragged"),
        (5, "taken@example.test,6", "duplicate"),
    ]


def test_generated_key_can_be_referenced_in_later_run(spark, bank, output):
    input_files = [csv("customers", "first_name", "Kit")]
    files.load_master_files(
        spark, bank(import_files=input_files), output, targets=[CUSTOMERS]
    )
    input_files.append(csv("accounts", "account_id,customer_id", "7,1"))
    source = bank(import_files=input_files)
    files.load_master_files(spark, source, output, targets=[CUSTOMERS, ACCOUNTS])
    assert collect_rows(
        read_table(spark, output, "accounts"), "account_id", "customer_id"
    ) == [(7, 1)]


def test_incremental_load_ingests_only_new_files(spark, empty_bank, output, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for age, name in ((2_000, "merchants_z.csv"), (1_000, "merchants.csv")):
        (landing_dir / name).write_text(f"merchant_name\n{name}\n")
        os.utime(landing_dir / name, (1e9 - age, 1e9 - age))
        files.load_master_files(spark, empty_bank, output, str(landing_dir))
    merchants_df = read_table(spark, output, "merchants")
    assert collect_rows(merchants_df, "merchant_id", "merchant_name") == [
        (1, "merchants_z.csv"),
        (2, "merchants.csv"),
    ]


def test_directory_load_ingests_each_line_exactly_once(
    spark, empty_bank, output, tmp_path, stopping_at
):
    (landing_dir := tmp_path / "inbox").mkdir()

    def write_merchant_file(name: str, content: str, mtime: float = 1e9) -> None:
        (landing_dir / f"merchants_{name}.csv").write_text(
            f"merchant_name\n{content}\n"
        )
        os.utime(landing_dir / f"merchants_{name}.csv", (mtime, mtime))

    def load_and_collect_names() -> list[str]:
        files.load_master_files(
            spark, empty_bank, output, str(landing_dir), [MERCHANTS]
        )
        return [row[1] for row in collect_rows(read_table(spark, output, "merchants"))]

    write_merchant_file("b", "b")
    assert load_and_collect_names() == ["b"]
    write_merchant_file("a", "a")
    assert load_and_collect_names() == ["b", "a"]
    write_merchant_file("b", "b", mtime=2e9)
    write_merchant_file("d", "d")
    with stopping_at("quarantine/merchants"):
        load_and_collect_names()
    write_merchant_file("c", "c")
    write_merchant_file("a", "new a")
    assert load_and_collect_names() == ["b", "a", "d", "new a", "c"]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_received_at_is_independent_of_session_time_zone(
    spark, tmp_path, setting, zone
):
    setting("spark.sql.session.timeZone", zone)
    (tmp_path / "cards.csv").write_text("header\nline")
    os.utime(tmp_path / "cards.csv", (1e9, 1e9))
    timestamps = collect_values(read_folder_lines(spark, str(tmp_path)), "received_at")
    assert timestamps == [datetime(2001, 9, 9, 1, 46, 40)]


def test_tables_can_be_bootstrapped_from_csv_files(spark, output, tmp_path):
    csv_by_table = {
        "customers": "customer_id,first_name\n1,Kit",
        "accounts": "account_id,customer_id\n7,1",
        "txns": "transaction_id,account_id,transaction_type,amount,txn_timestamp,txn_raw_json\n"
        "1,7,DEBIT,12.5,2024-03-01 12:00:00,{}\n2,7,debit,1,2024-03-01 12:00:00,{",
        "transaction_labels": "transaction_id,is_fraud\n1,1\n2,0",
    }
    for table, content in csv_by_table.items():
        (tmp_path / f"{table}.csv").write_text(content)
    create_tables(spark, output)
    files.load_master_files(spark, output, output, str(tmp_path), targets=STORED_TABLES)
    create_tables(spark, output)
    assert collect_rows(kpi_top_spenders(spark, output)) == [(1, "Kit", None, 12.5)]
    assert collect_rows(read_table(spark, output, "transaction_labels")) == [
        (1, True, "manual", None)
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "500")
    lines = ["header", *("" if n % 7 == 0 else f"line {n}\r" for n in range(2, 600))]
    for name in ("cards_a.csv", "cards_b.csv"):
        (tmp_path / name).write_bytes("\n".join(lines).encode())
        os.utime(tmp_path / name, (1e9, 1e9))
    lines_df = read_folder_lines(spark, str(tmp_path))
    expected = [(n, line, "header") for n, line in enumerate(lines, start=1) if line][
        1:
    ]
    assert collect_rows(lines_df, "line_no", "line", "header") == sorted(expected * 2)
    assert lines_df.select("file_id").distinct().count() == 2


def test_account_load_quarantines_rejected_lines(spark, bank, output):
    source = bank(import_files=[csv("accounts", "account_id,customer_id", "1,2", "1,")])
    assert collect_values(
        files.load_account_files(spark, source, output), "line_no"
    ) == [2]
    quarantined_df = get_quarantine_table(spark, output, "account_lines").read()
    assert collect_rows(quarantined_df, "line_no", "verdict") == [(3, "missing")]


def test_customer_upsert_is_atomic_and_idempotent(spark, bank, output, stopping_at):
    change_file = csv(
        "customers", "customer_id,phone", "1,old", "2,lost", "2,", "3,new", ",x", "y,z"
    )
    source = bank(
        customers=[{"phone": "old", "first_name": "Kit"}] * 2,
        import_files=[change_file],
    )
    columns = ("customer_id", "first_name", "phone", "updated_at")
    expected = [(1, "Kit", "old", None), (2, "Kit", None, NOON), (3, None, "new", NOON)]

    merged_df = files.upsert_customers(spark, source, output)
    assert collect_rows(merged_df, *columns) == expected
    assert [row[-1] for row in collect_rows(merged_df)] == [
        "unchanged",
        "updated",
        "inserted",
    ]
    assert collect_values(
        get_quarantine_table(spark, output, "customer_changes").read(), "line"
    ) == [",x", "y,z"]

    rerun_df = files.upsert_customers(spark, source, output)
    assert collect_rows(rerun_df, *columns) == expected
    assert set(collect_values(rerun_df, "action")) == {"unchanged"}

    later_source = bank(
        import_files=[csv("customers", "customer_id,phone", "1,a", "3,b", file_id=2)]
    )
    with stopping_at("output/customers"):
        files.upsert_customers(spark, later_source, output)
    assert collect_rows(read_table(spark, output, "customers"), *columns) == expected
    resumed_df = files.upsert_customers(spark, later_source, output)
    assert collect_rows(resumed_df.filter("action = 'updated'"), "phone") == [
        ("a",),
        ("b",),
    ]


def test_customer_upsert_ignores_stale_files(spark, bank, output):
    def upsert_file(file_id: int, *lines: str) -> list[tuple]:
        metadata = {"file_id": file_id, "received_at": at(file_id)}
        change_file = csv("customers", "customer_id,phone", *lines, **metadata)
        merged_df = files.upsert_customers(
            spark, bank(import_files=[change_file]), output
        )
        return collect_rows(merged_df, "phone", "updated_at", "action")

    assert upsert_file(1, "1,first", "x,y") == [("first", at(1), "inserted")]
    assert upsert_file(3, "1,third") == [("third", at(3), "updated")]
    assert (
        upsert_file(1, "1,first", "x,y")
        == upsert_file(2, "1,second")
        == [("third", at(3), "unchanged")]
    )
    assert collect_values(
        get_quarantine_table(spark, output, "customer_changes").read(), "line"
    ) == ["x,y"]
    assert OutputTable(spark, f"{output}/customers").read().columns == CUSTOMERS.columns


@pytest.mark.parametrize(
    ("stop", "after"),
    [("txns", 0), ("journal/txn_feed", 0), ("txns", 1), ("quarantine/txn_feed", 0)],
)
def test_txn_feed_is_appended_exactly_once(
    spark, bank, output, stopping_at, stop, after
):
    existing_tables = {"accounts": [{}], "txns": [{}]}
    first_batch = [
        {"transaction_id": 2, "received_at": at(5), "channel": "ATM"},
        {"amount": " 1"},
    ]
    with stopping_at(stop, after):
        feed.load_txn_feed(spark, bank(**existing_tables, txn_feed=first_batch), output)

    second_batch = [*first_batch, {"transaction_id": 2}, {"transaction_id": 3}]
    verdicts_df = feed.load_txn_feed(
        spark, bank(**existing_tables, txn_feed=second_batch), output
    )
    assert [row[2] for row in collect_rows(verdicts_df)] == [
        "loaded",
        "bad_type",
        "duplicate",
        "loaded",
    ]
    txns_df = read_table(spark, output, "txns")
    assert collect_rows(txns_df, "transaction_id", "channel", "created_at") == [
        (1, "mobile", None),
        (2, "atm", at(5)),
        (3, "mobile", NOON),
    ]
    quarantined_df = get_quarantine_table(spark, output, "txn_feed").read()
    assert collect_rows(quarantined_df, "feed_id", "amount") == [(2, " 1"), (3, "10")]


@pytest.mark.parametrize(
    ("stop", "after"), [("txns", 0), ("txns", 1), ("quarantine/txn_versions", 0)]
)
def test_corrected_transaction_moves_to_new_date_partition(
    spark, bank, output, stopping_at, stop, after
):
    versions = [
        {"amount": "1"},
        {"txn_timestamp": "2024-02-02 08:00:00"},
        {"status": "lost"},
    ]
    source = bank(accounts=[{}], txns=[{"created_at": at(1)}, {}], txn_feed=versions)
    with stopping_at(stop, after):
        feed.merge_txn_feed(spark, source, output)
    merged_df = feed.merge_txn_feed(spark, source, output)
    assert collect_rows(
        merged_df, "transaction_id", "txn_timestamp", "created_at", "action"
    ) == [
        (1, datetime(2024, 2, 2, 8), at(1), "updated"),
        (2, NOON, None, "unchanged"),
    ]
    partitions = StoredTable(spark, output, TXNS).partitions()
    for day, expected_ids in (("2024-02-02", [1]), ("2024-03-01", [2])):
        assert (
            collect_values(spark.read.parquet(*partitions[day]), "transaction_id")
            == expected_ids
        )

    rerun_df = feed.merge_txn_feed(spark, source, output)
    assert collect_rows(rerun_df.drop("action")) == collect_rows(
        merged_df.drop("action")
    )
    assert collect_values(
        get_quarantine_table(spark, output, "txn_versions").read(), "verdict"
    ) == ["bad_enum"]


def test_stale_message_does_not_overwrite_reversal(spark, bank, output):
    def merge_messages(*messages: dict) -> list[tuple]:
        merged_df = feed.merge_txn_feed(
            spark, bank(accounts=[{}], txn_feed=messages), output
        )
        return collect_rows(merged_df, "status", "action")

    original = {"feed_id": 1}
    reversal = {"feed_id": 3, "status": "reversed"}
    assert merge_messages(original, reversal, {"feed_id": 9, "amount": "?"}) == [
        ("reversed", "inserted")
    ]
    assert (
        merge_messages(original)
        == merge_messages({"feed_id": 2})
        == [("reversed", "unchanged")]
    )
    assert merge_messages({"feed_id": 4, "status": "failed"}) == [("failed", "updated")]
    assert collect_values(
        get_quarantine_table(spark, output, "txn_versions").read(), "feed_id"
    ) == [9]
    (partition_paths,) = StoredTable(spark, output, TXNS).partitions().values()
    assert spark.read.parquet(*partition_paths).columns == TXNS.columns


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_large_batch_merge_prefilters_existing_rows_before_shuffle(
    spark, bank, output, large_dimensions, monkeypatch, capsys, words
):
    original_write = OutputTable._write

    def explain_and_write(table, df, *args):
        df.explain()
        return original_write(table, df, *args)

    monkeypatch.setattr(OutputTable, "_write", explain_and_write)
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    messages = [
        {"transaction_id": n, "amount": str(10 + n % 2)} for n in range(170, 220)
    ]
    source = bank(accounts=[{}], txns=[{}] * 200, txn_feed=messages)
    merged_df = feed.merge_txn_feed(spark, source, output)
    merged_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    plan_nodes = [
        line
        for line in plan_lines
        if "- Project" not in line and "- Filter" not in line
    ]
    scan_parents = [
        parent
        for parent, line in zip(plan_nodes, plan_nodes[1:])
        if "event_date#" in line
    ]
    assert len(scan_parents) >= 3 and all(
        "BroadcastHashJoin" in line for line in scan_parents
    )
    assert (
        assert_matches_sql(merged_df, get_reference_sql("merge_txn_feed"), source)
        == 219
    )


def test_correction_writes_only_old_and_new_date_partitions(spark, bank, output):
    txns = [{"txn_timestamp": at(86_400 * (n // 2))} for n in range(10)]
    corrections = [{"transaction_id": 3, "txn_timestamp": "2024-03-05 00:00:00"}]
    feed.merge_txn_feed(
        spark, bank(accounts=[{}], txns=txns, txn_feed=corrections), output
    )
    written_df = spark.read.parquet(
        next(StoredTable(spark, output, TXNS).writes()).folder
    )
    assert collect_rows(written_df, "transaction_id", "event_date") == [
        (3, date(2024, 3, 5)),
        (4, date(2024, 3, 2)),
    ]
    assert collect_values(read_table(spark, output, "txns"), "transaction_id") == list(
        range(1, 11)
    )


@pytest.mark.parametrize("stop", ["quarantine/login_feed", "load/logins"])
def test_refresh_appends_new_activity_once_and_preserves_existing_rows(
    spark, bank, output, stopping_at, stop
):
    invalid_logins = [
        {"login_id": 5, "customer_id": 9},
        {"login_id": 6, "ip_address": "1" * 46},
    ]
    first_source = bank(
        customers=[{}], logins=[{}], branches=[{}], login_feed=invalid_logins[:1]
    )
    refresh_activity_tables(spark, first_source, output)

    late_login = {"login_id": 7, "login_time": at(-86_400 * 90)}
    second_source = bank(
        customers=[{}],
        logins=[{"success": False}],
        transfers=[{}, {}],
        login_feed=[
            *invalid_logins,
            late_login,
            late_login,
            {"login_id": 1, "success": None},
        ],
    )
    with stopping_at(stop):
        refresh_activity_tables(spark, second_source, output)
    totals = {
        name: metrics
        for name, *metrics in collect_rows(
            refresh_activity_tables(spark, second_source, output)
        )
    }
    assert (totals["logins"], totals["transfers"], totals["branches"]) == (
        [2, 8],
        [2, 3],
        [1, 1],
    )
    assert (totals["kpi_customer_login_count"], totals["rule_many_ips"]) == (
        [1, 2],
        [0, None],
    )

    logins_table = StoredTable(spark, f"{output}/load", LOGINS)
    assert collect_rows(logins_table.rows(), "login_id", "success") == [
        (1, True),
        (7, True),
    ]
    assert [len(paths) for paths in logins_table.partitions().values()] == [1, 1]
    quarantined_df = get_quarantine_table(spark, f"{output}/load", "login_feed").read()
    assert collect_rows(quarantined_df, "login_id", "verdict") == [
        (5, "orphan"),
        (6, "bad_value"),
    ]


def test_raise_alerts_does_not_create_duplicates(spark, bank, output, stopping_at):
    source = bank(
        txns=[{"amount": 60_000, "merchant_city": "Unknown"}],
        fraud_alerts=[
            {"alert_id": 7, "transaction_id": 1, "alert_type": "geo_anomaly"}
        ],
    )
    with stopping_at("fraud_alerts", after=1):
        raise_alerts(spark, source, output)
    new_alerts_df = raise_alerts(spark, source, output, raised_at=at(9))
    assert collect_rows(new_alerts_df) == [(8, 1, 1, "suspicious_amount", "open")]
    assert collect_rows(raise_alerts(spark, source, output)) == []
    all_alerts_df = read_table(spark, output, "fraud_alerts")
    assert collect_rows(all_alerts_df, "alert_id", "created_at") == [
        (7, None),
        (8, at(9)),
    ]


def test_publish_kpis_overwrites_previous_output_even_when_empty(
    spark, bank, empty_bank, output
):
    publish_kpis(spark, bank(txns=[{}]), output)
    table = OutputTable(spark, f"{output}/kpi_count_by_type")
    assert collect_rows(table.read()) == [("debit", 1)]
    publish_kpis(spark, empty_bank, output)
    assert (table.read().columns, table.read().count()) == (
        ["transaction_type", "total_count"],
        0,
    )


def test_interrupted_full_run_resumes_without_rewriting_completed_outputs(
    spark, bank, output, stopping_at
):
    source = bank(**INPUT_BATCH)
    with stopping_at("kpis/kpi_top_spenders"):
        run_all_reports(spark, source, output)
    assert not OutputTable(spark, f"{output}/manifest").exists()

    assert_matches_sql(
        run_all_reports(spark, source, output),
        get_reference_sql("run_all_reports"),
        source,
    )
    assert len(list(Path(output, "kpis/kpi_top_spenders").iterdir())) == 2
    assert len(list(Path(output, "views/view_top_alerts").iterdir())) == 1

    paths_before_rerun = sorted(Path(output).rglob("*"))
    assert run_all_reports(spark, source, output).count() == 61
    assert sorted(Path(output).rglob("*")) == paths_before_rerun

    updated_source = bank(
        **INPUT_BATCH | {"logins": [{"customer_id": 70}] * 21, "transfers": [{}]}
    )
    row_counts = dict(
        collect_rows(
            run_all_reports(spark, updated_source, output), "output_name", "row_count"
        )
    )
    assert [
        row_counts[name] for name in ("logins", "transfers", "rule_many_logins")
    ] == [21, 1, 1]


def test_full_run_counts_report_rows_without_rereading_outputs(
    spark, bank, output, monkeypatch
):
    original_read = OutputTable.read
    stages_read = set()

    def track_read(table, *args):
        stages_read.add(Path(table.path).relative_to(output).parts[0])
        return original_read(table, *args)

    duplicate_txns = [{"transaction_id": 1, "transaction_type": "refund"}] * 2
    source = bank(
        **INPUT_BATCH
        | {"txns": [*duplicate_txns, {"transaction_id": 9, "account_id": None}]}
    )
    with monkeypatch.context() as patch:
        patch.setattr(OutputTable, "read", track_read)
        manifest = collect_rows(run_all_reports(spark, source, output))
    assert stages_read == {"load", "manifest"} and len(manifest) == 61
    for stage, name, row_count in manifest:
        if stage == "load":
            assert read_table(spark, f"{output}/load", name).count() == row_count
        else:
            assert (
                OutputTable(spark, f"{output}/{stage}/{name}").read().count()
                == row_count
            )


def test_full_run_writes_nothing_on_schema_mismatch(spark, empty_bank, output):
    tables = snapshot(spark, empty_bank, set(TABLES) - {"cards"})
    tables["txns"] = tables["txns"].withColumn(
        "amount", tables["txns"].amount.cast("double")
    )
    with pytest.raises(
        ValueError, match="cards is missing; txns.amount should be decimal"
    ):
        run_all_reports(spark, tables, output)
    assert not Path(output).exists()
