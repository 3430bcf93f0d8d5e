"""Reports that share stored results, against the same reports run alone, on untidy tables."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from ledgerlens.catalog import JOBS
from ledgerlens.plans import kpis, rules, views
from ledgerlens.plans.full_run import period_reports
from ledgerlens.plans.summaries import SummarisedTables
from ledgerlens.schema import TABLES
from ledgerlens.session import run_concurrently
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.periods import Period, read_tables_for_period
from ledgerlens.sources.tables import snapshot
from ledgerlens.thresholds import Thresholds
from tests.banks import at, records
from tests.comparing import collect_rows

SECONDS_PER_DAY = 86_400
LOW_LIMITS = Thresholds(velocity=1, failed_txns=-1, small_txns=-1, transfers=0)


@pytest.fixture
def untidy_bank(bank) -> str:
    """Null keys, texts and amounts, repeated ids and unknown parents, in March and April."""
    columns = "transaction_id account_id merchant_id transaction_type status amount txn_timestamp"
    return bank(
        customers=records("customer_id first_name", (1, "a"), (1, None), (None, "b")),
        accounts=records(
            "account_id customer_id", (1, 1), (1, 1), (2, None), (3, 1), (None, 1)
        ),
        merchants=records("merchant_id city", (1, "x"), (1, None), (None, "y")),
        txns=records(
            columns,
            *[(1, 1, 1, "debit", "failed", 10, at(0))] * 2,
            (2, 1, 1, "debit", None, 900, at(1)),
            (3, 1, 1, "credit", "success", 20, at(31 * SECONDS_PER_DAY)),
            (4, 2, None, None, "success", 700, at(31 * SECONDS_PER_DAY)),
            (5, 3, 9, "debit", "success", None, at(0)),
            (None, None, 1, "credit", "failed", 30, at(31 * SECONDS_PER_DAY)),
        ),
        transfers=records("transfer_id from_account", (1, 1), (1, 1), (2, None)),
        fraud_alerts=records("transaction_id account_id", (1, 1), (None, None)),
    )


def test_stored_steps_change_no_report(spark, untidy_bank):
    given = snapshot(spark, untidy_bank, TABLES)
    tables = SummarisedTables(spark, given, limits=LOW_LIMITS, steps=kpis.SHARED_STEPS)

    def compare(kpi) -> None:
        assert collect_rows(kpi(spark, tables)) == collect_rows(
            kpi(spark, untidy_bank)
        ), kpi.__name__

    run_concurrently(spark, compare, kpis.KPIS)
    for rule, count in (
        (rules.rule_failed_transactions, 2),
        (rules.rule_structuring, 3),
    ):
        for source in (tables, untidy_bank):
            assert collect_rows(rule(spark, source, LOW_LIMITS)) == [
                (1, count),
                (None, 1),
            ]


def test_a_backfill_writes_what_each_month_gives_alone(spark, untidy_bank, output):
    totals = period_reports(spark, untidy_bank, output, limits=LOW_LIMITS).collect()

    def compare(total) -> None:
        month = Period(total.period_start, total.period_end)
        limits = [LOW_LIMITS] if total.report.startswith("rule_") else []
        alone = JOBS[total.report](spark, sources[month], *limits)
        written = OutputTable(
            spark, f"{output}/{month.first}_{month.last}/{total.report}"
        ).read()
        assert (written.dtypes, collect_rows(written)) == (
            alone.dtypes,
            collect_rows(alone),
        ), total

    months = [
        Period(date(2024, n, 1), date(2024, n, last)) for n, last in ((3, 31), (4, 30))
    ]
    sources = {
        month: read_tables_for_period(spark, untidy_bank, month, TABLES)
        for month in months
    }
    assert len(totals) == 2 * 39
    run_concurrently(spark, compare, totals)


def test_more_months_need_no_more_scans_of_the_events(spark, untidy_bank, monkeypatch):
    write, read = DataFrameWriter.parquet, []

    def noted(writer, *arguments):
        read.extend(file.rpartition("/")[2] for file in writer._df.inputFiles())
        return write(writer, *arguments)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    period_reports(spark, untidy_bank)
    assert [
        read.count(f"{name}.parquet") for name in ("txns", "logins", "transfers")
    ] == [7, 1, 1]


def test_top_alerts_keep_null_and_repeated_ids(spark, untidy_bank):
    top = views.view_top_alerts(spark, untidy_bank)
    found = collect_rows(top, "alert_id", "transaction_id", "customer_id")
    assert found == [(1, 1, 1)] * 4 + [(2, None, None)]
