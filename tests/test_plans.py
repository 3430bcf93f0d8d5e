"""Tests for the physical plan properties that let reports scale to very large tables."""

import inspect
import re
from functools import partial

import pytest

from ledgerlens.catalog import JOBS
from ledgerlens.ingest.constraints import reject_duplicates, reject_orphans
from ledgerlens.ingest.parsing import parse_messages
from ledgerlens.plans import kpis, networks, rules, sweep, timed_rules, views
from ledgerlens.plans.summaries import (
    BY_ACCOUNT,
    LOGIN_COUNTS,
    SUMMARIES,
    MERCHANT_VISITS,
    SummarisedTables,
)
from ledgerlens.schema import STORED_TABLES, TXNS
from ledgerlens.session import hashed_joins, materialize
from ledgerlens.sources.tables import read_table, snapshot
from ledgerlens.thresholds import Thresholds

REPORTS = [
    name
    for name, job in JOBS.items()
    if "output" not in inspect.signature(job).parameters
    and job.__module__ != networks.__name__
]
# These reports broadcast only their top-k rows, so the broadcast size is bounded.
BOUNDED_BROADCASTS = {"view_recent_logins", "view_top_alerts"}


@pytest.fixture
def plan_of(spark, sample_bank, large_dimensions, capsys):
    def explain(job, source=sample_bank) -> str:
        job(spark, source).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udfs_cross_joins_or_forced_broadcasts(plan_of, name):
    plan = plan_of(JOBS[name])
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(
        r"windowspecdefinition\([^,]* (ASC|DESC) ", plan
    ), "unpartitioned window"
    assert "BroadcastExchange" not in plan or name in BOUNDED_BROADCASTS


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(kpis.kpi_top_spenders)
    assert "EqualTo(transaction_type,debit)" in plan
    assert (
        "struct<account_id:bigint,transaction_type:string,amount:decimal(18,2)>" in plan
    )
    assert "struct<txn_timestamp:timestamp_ntz>" in plan_of(kpis.kpi_daily_count)
    assert "GreaterThan(amount,50000.00)" in plan_of(rules.rule_large_amount)


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (kpis.kpi_top_transactions, 0),
        (views.view_top_alerts, 0),
        (rules.rule_high_velocity, 1),
        (timed_rules.card_city_hop, 1),
        (timed_rules.amount_spike, 1),
        (rules.rule_high_outflow, 2),
        (views.view_transaction_cards, 2),
        (rules.rule_card_many_cities, 4),
        (rules.rule_merchant_exposure, 4),
    ],
)
def test_number_of_shuffles(plan_of, job, most):
    assert count_shuffles(plan_of(job)) <= most


def count_scans(plan: str, table: str) -> int:
    return len(re.findall(rf"^Location: .*/{table}\.parquet", plan, re.MULTILINE))


def test_reports_that_run_together_share_scans(spark, sample_bank, plan_of):
    tables = SummarisedTables(
        spark, snapshot(spark, sample_bank, (s.name for s in STORED_TABLES))
    )
    plans = "".join(plan_of(report, tables) for report in kpis.KPIS + rules.RULES)
    summary_sources = [summary.table for summary in SUMMARIES]
    assert summary_sources.count("txns") + count_scans(plans, "txns") == 7
    assert summary_sources.count("logins") + count_scans(plans, "logins") == 1

    custom_threshold_rule = partial(
        rules.rule_structuring, limits=Thresholds(small_amount=9)
    )
    assert count_scans(plan_of(custom_threshold_rule, tables), "txns") == 1


def test_kpis_that_run_together_share_joins(spark, sample_bank, plan_of):
    tables = snapshot(spark, sample_bank, (spec.name for spec in STORED_TABLES))
    tables = SummarisedTables(spark, tables, [BY_ACCOUNT], steps=kpis.SHARED_STEPS)
    for kpi in (
        *(kpis.kpi_customer_avg_amount, kpis.kpi_customer_txn_count),
        *(kpis.kpi_account_credits, kpis.kpi_account_debits),
        *(kpis.kpi_merchant_revenue, kpis.kpi_city_revenue, kpis.kpi_top_merchants),
    ):
        assert "Join" not in plan_of(kpi, tables)
    assert count_scans(plan_of(kpis.kpi_top_spenders, tables), "accounts") == 0


def test_account_summary_is_not_grouped_by_status_or_amount(spark, bank):
    txns = read_table(
        spark, bank(txns=[{}, {"status": "failed"}, {"amount": 900}]), "txns"
    )
    assert BY_ACCOUNT.condense(txns, Thresholds()).count() == 1


def test_transaction_count_rules_push_down_filters(plan_of):
    assert "EqualTo(status,failed)" in plan_of(rules.rule_failed_transactions)
    assert "LessThan(amount,500.00)" in plan_of(rules.rule_structuring)


def test_top_alerts_resolve_owners_without_rescanning_transactions(plan_of):
    assert count_scans(plan_of(views.view_top_alerts), "txns") == 0


def test_sweep_reuses_summaries_to_limit_source_scans(spark, sample_bank, plan_of):
    tables = snapshot(spark, sample_bank, (spec.name for spec in STORED_TABLES))
    tables = SummarisedTables(spark, tables, (MERCHANT_VISITS, LOGIN_COUNTS))
    plan = plan_of(partial(sweep._all_hits, limits=tables.limits), tables)
    assert (count_scans(plan, "txns"), count_scans(plan, "logins")) == (3, 0)


def test_deduplicating_small_batch_does_not_shuffle_stored_ids(
    spark, sample_bank, bank, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "5k")
    batch = materialize(
        parse_messages(read_table(spark, bank(txn_feed=[{}]), "txn_feed"))
    )
    reject_duplicates(
        batch, TXNS, ["feed_id"], read_table(spark, sample_bank, "txns")
    ).explain()
    plan = capsys.readouterr().out.splitlines()
    (scan_index,) = (
        n for n, line in enumerate(plan) if "FileScan parquet [transaction_id" in line
    )
    assert (
        re.search("BroadcastHashJoin .*LeftSemi", plan[scan_index - 2])
        and "Filter" in plan[scan_index - 1]
    )


def test_rejecting_few_orphans_does_not_shuffle_batch(spark, bank, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "5k")
    messages = [{"account_id": n} for n in range(3_000)]
    source = bank(accounts=[{}] * 3_000, txn_feed=messages)
    batch = materialize(parse_messages(read_table(spark, source, "txn_feed")))
    parents = snapshot(spark, source, (key.parent for key in TXNS.foreign_keys))
    validated = reject_orphans(batch, TXNS, ["feed_id"], parents)
    validated.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert [row.feed_id for row in validated.collect() if row.verdict == "orphan"] == [
        1
    ]


def test_small_partitions_use_shuffled_hash_join(spark, bank, large_dimensions, capsys):
    source = bank(cards=[{}], txns=[{"card_id": 1}, {"card_id": 2}])
    with hashed_joins(spark):
        joined = views.view_transaction_cards(spark, source)
        assert {row.transaction_id: row.card_id for row in joined.collect()} == {
            1: 1,
            2: None,
        }
    joined.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
