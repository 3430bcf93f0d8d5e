"""Tests for date-range reports: totals, partition pruning and overwrite scope."""

from datetime import date, datetime
from pathlib import Path

import pytest

from ledgerlens.plans.full_run import period_reports
from ledgerlens.plans.full_run_sql import EVENT_MONTHS, REPORTS_OF_PERIOD
from ledgerlens.schema import TXNS
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.periods import Period, read_tables_for_period
from ledgerlens.sources.tables import StoredTable
from tests.comparing import connect, collect_rows, collect_values

MARCH = Period(date(2024, 3, 1), date(2024, 3, 31))
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 31, 23, 59, 59, 999_999),
    datetime(2024, 4, 1),
]


def expected_rows_from_sql(folder: str, period: Period | None = None) -> list[tuple]:
    with connect(folder) as connection:
        date_ranges = (
            [(period.first, period.last)]
            if period
            else connection.sql(EVENT_MONTHS).fetchall()
        )
        results = [
            connection.execute(REPORTS_OF_PERIOD, list(bounds)).fetchall()
            for bounds in date_ranges
        ]
    return sorted(row for result in results for row in result)


def test_arbitrary_date_range_matches_reference_sql(spark, sample_bank):
    period = Period(date(2024, 1, 20), date(2024, 5, 3))
    actual = collect_rows(period_reports(spark, sample_bank, period=period))
    assert actual == expected_rows_from_sql(sample_bank, period)
    assert len(actual) == 39 and sum(row[3] > 0 for row in actual) > 35


def test_backfill_writes_all_months_and_rerun_overwrites_only_target_month(
    spark, bank, output
):
    txns = [{"txn_timestamp": time} for time in BOUNDARY_TIMESTAMPS[1:3]]
    source = bank(txns=txns, logins=[{"login_time": BOUNDARY_TIMESTAMPS[0]}])
    assert collect_rows(
        period_reports(spark, source, output)
    ) == expected_rows_from_sql(source)

    february_paths = sorted(Path(output, "2024-02-01_2024-02-29").rglob("*"))
    period_reports(spark, bank(txns=[{"amount": 7}]), output, MARCH)
    debits = OutputTable(spark, f"{output}/2024-03-01_2024-03-31/kpi_total_debits")
    assert collect_rows(debits.read()) == [(7,)]
    assert (
        february_paths
        and sorted(Path(output, "2024-02-01_2024-02-29").rglob("*")) == february_paths
    )


def test_backfill_avoids_broadcasts_and_aggregates_each_month_separately(
    spark, bank, output, monkeypatch, capsys
):
    original_write = OutputTable._write

    def explain_and_write(table, df, *args):
        df.explain()
        return original_write(table, df, *args)

    monkeypatch.setattr(OutputTable, "_write", explain_and_write)
    txns = [
        {"txn_timestamp": time, "merchant_id": 1} for time in BOUNDARY_TIMESTAMPS[:2]
    ]
    source = bank(customers=[{}], accounts=[{}], merchants=[{}], txns=txns)
    totals = period_reports(spark, source, output)
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    totals.explain()
    assert capsys.readouterr().out.count("FileScan") == 2
    assert collect_rows(totals) == expected_rows_from_sql(source)


@pytest.mark.parametrize("is_dated", [False, True])
def test_period_includes_full_days_and_prunes_other_partitions(
    spark, bank, output, is_dated
):
    source = bank(txns=[{"txn_timestamp": time} for time in BOUNDARY_TIMESTAMPS])
    if is_dated:
        StoredTable(spark, output, TXNS).start_from(source)
    txns = read_tables_for_period(
        spark, output if is_dated else source, MARCH, ["txns"]
    )["txns"]
    assert collect_values(txns, "txn_timestamp") == BOUNDARY_TIMESTAMPS[1:3]
    if is_dated:
        scanned_partitions = {Path(file).parent.name for file in txns.inputFiles()}
        assert scanned_partitions == {"event_date=2024-03-01", "event_date=2024-03-31"}
