"""Tests for output tables, date-partitioned storage and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from ledgerlens import session
from ledgerlens.ingest.storage import profile_tables, store_tables
from ledgerlens.schema import STORED_TABLES, TXNS
from ledgerlens.sources import folders
from ledgerlens.sources.outputs import KeyedTable, OutputTable
from ledgerlens.sources.tables import StoredTable, read_table, register_views
from tests.comparing import collect_rows, collect_values


def test_read_returns_latest_overwrite_plus_later_appends(spark, output):
    table = OutputTable(spark, output).append(spark.range(1))
    old_snapshot = table.read()
    table.replace(spark.range(1, 3)).append(spark.range(3, 4))
    assert collect_values(OutputTable(spark, output).read(), "id") == [1, 2, 3]
    assert collect_values(old_snapshot, "id") == [0]


def test_labelled_writes_are_idempotent(spark, output):
    table = (
        OutputTable(spark, output)
        .replace(spark.range(1), "a")
        .replace(spark.range(5), "a")
    )
    for label in ("b", "c", "b"):
        table.append(spark.range(7, 8), label)
    assert collect_values(table.read(), "id") == [0, 7, 7]


def test_uncommitted_writes_are_not_visible(spark, output, stopping_at):
    table = OutputTable(spark, output)
    with stopping_at("output"):
        table.replace(spark.range(9), "a")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), "a")
    with stopping_at("output"):
        table.replace(spark.range(9))
    assert collect_values(table.read(), "id") == [0, 1]


def test_small_appends_are_read_in_one_scan_and_compacted_per_partition(
    spark, output, capsys
):
    table = KeyedTable(spark, output, "id bigint, day date", ["id"], "day")

    def make_df(day: int, *range_args: int):
        return spark.range(*range_args).selectExpr(
            "id", f"DATE '2024-03-0{day}' AS day"
        )

    table.replace(make_df(1, 0, 2).union(make_df(2, 2, 3)).union(make_df(3, 3, 4)))
    for n in range(4, 9):
        table.append(make_df(2, n, n + 1))
    table.read().explain()
    assert capsys.readouterr().out.count("FileScan") == 1

    table.revise(removed=make_df(3, 3, 4), added=make_df(3, 0), label="empties-a-date")
    original_paths = table.partitions()["2024-03-01"]
    table.compact(max_folders=5)
    assert {day: len(paths) for day, paths in table.partitions().items()} == {
        "2024-03-01": 1,
        "2024-03-02": 1,
    }
    assert table.partitions()["2024-03-01"] == original_paths
    assert collect_values(table.rows(), "id") == [0, 1, 2, 4, 5, 6, 7, 8]


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    folder = tmp_path / "with, comma"
    names = ["a b", "c,d", "é"]
    assert folders.entries(spark, str(folder)) == []
    for name in names:
        (folder / name).mkdir(parents=True)
    assert folders.entries(spark, f"{folder}/") == names
    assert folders.entries(spark, str(folder / "a b")) == []


def test_label_with_path_traversal_is_rejected(spark, output):
    with pytest.raises(ValueError, match="label"):
        OutputTable(spark, output).append(spark.range(1), "../elsewhere")


def test_stored_tables_round_trip_and_are_date_partitioned_and_sorted(
    spark, awkward_bank, empty_bank, output
):
    store_tables(spark, awkward_bank, output)
    for spec in STORED_TABLES:
        original = read_table(spark, awkward_bank, spec.name)
        assert collect_rows(read_table(spark, output, spec.name)) == collect_rows(
            original
        )

    (folder,) = StoredTable(spark, output, TXNS).live_folders()
    partitions = list(Path(folder).glob("event_date=*"))
    assert len(partitions) > 5
    for partition in partitions:
        files = sorted(partition.glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sort_keys = [(row["account_id"], row["txn_timestamp"]) for row in rows]
        assert sort_keys == sorted(sort_keys)
        assert {f"event_date={time.date()}" for _, time in sort_keys} == {
            partition.name
        }

    assert set(
        collect_values(store_tables(spark, empty_bank, output), "row_count")
    ) == {0}


def test_store_tables_raises_on_read_back_mismatch(spark, bank, output, monkeypatch):
    original_arrange = StoredTable._arrange
    monkeypatch.setattr(
        StoredTable,
        "_arrange",
        lambda *args: original_arrange(*args).replace("INR", "EUR"),
    )
    with pytest.raises(OSError, match="txns does not read back"):
        store_tables(spark, bank(txns=[{}]), output)


def test_tables_can_be_queried_in_sql(spark, bank):
    isolated_session = spark.newSession()
    register_views(isolated_session, bank(accounts=[{}], txns=[{}, {"account_id": 2}]))
    query = "SELECT transaction_id FROM transactions JOIN accounts USING (account_id)"
    assert collect_rows(isolated_session.sql(query)) == [(1,)]


def test_previews_contain_ten_rows(spark, awkward_bank, output):
    profile_tables(spark, awkward_bank, output)
    preview = OutputTable(spark, f"{output}/previews/txns").read()
    assert (preview.columns, preview.count()) == (TXNS.columns, 10)


def test_materialize_writes_to_configured_checkpoint_dir(spark, setting, tmp_path):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting("spark.checkpoint.dir", str(tmp_path))
    files = session.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
