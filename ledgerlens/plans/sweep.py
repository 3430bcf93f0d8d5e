"""All fraud rules at once: one list of hits, and a scorecard per account.

Rules that group the same table by the same subject are measured in a single aggregation, and the
others share summaries, so all twenty-five scan the transactions four times and the logins once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import signals
from ledgerlens.functions.money import MEASURE_TYPE
from ledgerlens.operators.frames import union_all
from ledgerlens.plans import rules
from ledgerlens.plans.summaries import LOGIN_COUNTS, MERCHANT_VISITS, SummarisedTables
from ledgerlens.session import new_temp_path
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import Source, read_table, snapshot
from ledgerlens.thresholds import DEFAULTS, Thresholds

Rule = Callable[..., DataFrame]
Measures = Mapping[Rule, tuple[Column, int | Decimal]]


def _transaction_predicates(limits: Thresholds) -> dict[Rule, Column]:
    return {
        rules.rule_large_amount: signals.is_large(limits),
        rules.rule_late_night: signals.is_late_night(limits),
        rules.rule_risky_locations: signals.in_risky_city(limits),
        rules.rule_refunds: signals.is_type("refund"),
    }


def _account_measures(limits: Thresholds) -> Measures:
    failed = signals.has_status("failed")
    cash = signals.is_type("cash_withdrawal")
    debited = F.when(signals.is_type("debit"), F.col("amount"))
    return {
        rules.rule_failed_transactions: (F.count_if(failed), limits.failed_txns),
        rules.rule_high_outflow: (F.sum(debited), limits.outflow),
        rules.rule_structuring: (
            F.count_if(signals.is_small_amount(limits)),
            limits.small_txns,
        ),
        rules.rule_many_countries: (
            F.count_distinct("merchant_country"),
            limits.countries,
        ),
        rules.rule_many_withdrawals: (F.count_if(cash), limits.withdrawals),
        rules.rule_high_average: (F.avg("amount"), limits.average_amount),
        rules.rule_many_refunds: (
            F.count_if(signals.is_type("refund")),
            limits.refunds,
        ),
    }


def _customer_measures(limits: Thresholds) -> Measures:
    failed = F.when(signals.is_failed_login(), F.col("events"))
    return {
        rules.rule_many_logins: (F.sum("events"), limits.logins),
        rules.rule_failed_logins: (F.sum(failed), limits.failed_logins),
        rules.rule_many_ips: (F.count_distinct("ip_address"), limits.customer_ips),
        rules.rule_many_devices: (
            F.count_distinct("device_info"),
            limits.customer_devices,
        ),
        rules.rule_many_accounts: (
            F.count_distinct("account_id"),
            limits.login_accounts,
        ),
    }


def _threshold_hits(rows: DataFrame, subject: str, measures: Measures) -> DataFrame:
    """The `subject`, `rule_name` and `measure` of every measure that is above its limit."""
    above_limit = [
        F.when(measure > limit, measure).cast(MEASURE_TYPE).alias(rule.__name__)
        for rule, (measure, limit) in measures.items()
    ]
    return (
        rows.groupBy(subject)
        .agg(*above_limit)
        .unpivot(subject, None, "rule_name", "measure")
        .filter(F.col("measure").isNotNull())
    )


def _single_rule_hits(
    rule: Rule, spark: SparkSession, source: Source, limits: Thresholds
) -> DataFrame:
    """A rule's subject, `rule_name` and `measure`, from running the rule by itself."""
    hits = rule(spark, source, limits)
    name = F.lit(rule.__name__).alias("rule_name")
    return hits.select(hits.columns[0], name, rules.measure_of(rule, hits))


def _all_hits(spark: SparkSession, source: Source, limits: Thresholds) -> DataFrame:
    txns = read_table(spark, source, "txns")
    logins = LOGIN_COUNTS.read(spark, source)
    tests = _transaction_predicates(limits)
    per_account = _account_measures(limits)
    per_customer = _customer_measures(limits)

    known = read_table(spark, source, "accounts").select(
        "account_id", F.lit(True).alias("known")
    )
    needs_known_account = F.col("rule_name") == rules.rule_high_outflow.__name__
    named_tests = {rule.__name__: test for rule, test in tests.items()}
    parts = [
        signals.explode_matches(txns, named_tests, "rule_name").select(
            "transaction_id",
            "rule_name",
            F.col("amount").cast(MEASURE_TYPE).alias("measure"),
        ),
        _threshold_hits(txns, "account_id", per_account)
        .join(known, "account_id", "left")
        .filter(F.col("known") | ~needs_known_account),
        _threshold_hits(logins, "customer_id", per_customer),
        *(
            _single_rule_hits(rule, spark, source, limits)
            for rule in rules.RULES
            if rule not in {*tests, *per_account, *per_customer}
        ),
    ]

    def listed(hits: DataFrame) -> DataFrame:
        subject = hits.columns[0]
        return hits.select(
            "rule_name",
            F.lit(subject).alias("subject_column"),
            F.col(subject).cast("string").alias("subject"),
            "measure",
        )

    return union_all(map(listed, parts))


def sweep_fraud_rules(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Run all rules and list each row that one returns: who or what it flags, by which measure.

    The list replaces the earlier one in `<output>/rule_hits`, where each rule has its own folder.
    """
    output = output or new_temp_path(spark, "sweep")
    needed = (
        "accounts",
        "cards",
        "merchants",
        "txns",
        "logins",
        "fraud_alerts",
        "transfers",
    )
    shared = (MERCHANT_VISITS, LOGIN_COUNTS)
    tables = SummarisedTables(spark, snapshot(spark, source, needed), shared, limits)
    hits = _all_hits(spark, tables, limits)
    table = OutputTable(spark, f"{output}/rule_hits", partition_by="rule_name")
    # Otherwise every scanning task would write a tiny file for each rule.
    return (
        table.replace(hits.hint("rebalance", "rule_name")).read().select(*hits.columns)
    )


def account_rule_scorecard(
    spark: SparkSession, source: Source, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Which of the ten account-level rules each known account trips, for a worklist by severity."""
    txns = read_table(spark, source, "txns")
    hits = _threshold_hits(txns, "account_id", _account_measures(limits))
    for rule in (
        rules.rule_high_velocity,
        rules.rule_many_transfers,
        rules.rule_many_alerts,
    ):
        hits = hits.union(_single_rule_hits(rule, spark, source, limits))
    names = F.sort_array(F.collect_set(F.regexp_replace("rule_name", "^rule_", "")))
    return (
        hits.groupBy("account_id")
        .agg(
            F.array_join(names, ",").alias("rules_hit"),
            F.size(names).alias("rule_count"),
        )
        .join(read_table(spark, source, "accounts"), "account_id")
        .select("account_id", "customer_id", "rules_hit", "rule_count")
    )
