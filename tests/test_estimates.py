"""Compare sketch estimates with exact results on inputs too large for the sketches to be exact."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import estimates
from ledgerlens.schema import MONEY
from ledgerlens.sources.tables import snapshot

TABLES = ("txns", "accounts", "logins")


@pytest.fixture(params=["awkward", "sample", "crowded"])
def tables(request, spark, awkward_bank, sample_bank, empty_bank, monkeypatch):
    if request.param != "crowded":
        return snapshot(
            spark, awkward_bank if request.param == "awkward" else sample_bank, TABLES
        )
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 2)
    row_id = F.col("id")
    columns_by_table = {
        "accounts": {"account_id": row_id, "customer_id": row_id % 50_000},
        "txns": {
            "account_id": row_id,
            "merchant_id": F.floor(F.log2(row_id + 1)),
            "transaction_type": F.lit("debit"),
            "amount": (F.hash(row_id) / 100).cast(MONEY),
            "txn_timestamp": F.expr("make_timestamp_ntz(2024, id % 3 + 1, 1, 0, 0, 0)"),
        },
        "logins": {
            "ip_address": F.when(row_id % 2 == 0, row_id)
            .otherwise(F.floor(-40 * F.log(F.pmod(F.hash(row_id), 100_000) + 1)))
            .cast("string")
        },
    }
    return {
        name: empty_df.unionByName(
            spark.range(150_000).withColumns(columns_by_table[name]).drop("id"), True
        )
        for name, empty_df in snapshot(spark, empty_bank, TABLES).items()
    }


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, tables):
    amounts_by_group = defaultdict(list)
    for txn_type, channel, amount in tables["txns"][
        "transaction_type", "channel", "amount"
    ].collect():
        amounts_by_group[txn_type, channel].append(amount)
    result = estimates.approx_amount_quantiles(spark, tables).collect()
    assert len(result) == len(amounts_by_group)
    for txn_type, channel, count, *quantiles in result:
        sorted_amounts = sorted(amounts_by_group[txn_type, channel])
        assert count == len(sorted_amounts) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_all_frequent_ips_are_reported_within_count_tolerance(spark, tables):
    exact_counts = Counter(
        ip for (ip,) in tables["logins"].select("ip_address").dropna().collect()
    )
    approx_counts = dict(estimates.approx_busy_ips(spark, tables).collect())
    total = exact_counts.total()
    assert (
        approx_counts.keys()
        >= {ip for ip, count in exact_counts.items() if count >= 0.005 * total}
        != set()
    )
    for ip, estimate in approx_counts.items():
        assert (
            exact_counts[ip] >= 0.004 * total
            and abs(estimate - exact_counts[ip]) <= 0.001 * total
        )


def test_merchant_reach_approximates_distinct_customer_count(spark, tables):
    joined_df = (
        tables["txns"]
        .join(tables["accounts"], "account_id")
        .dropna(subset="merchant_id")
    )
    customers_by_group = defaultdict(list)
    for merchant, timestamp, customer in joined_df[
        "merchant_id", "txn_timestamp", "customer_id"
    ].collect():
        for month in (f"{timestamp:%Y-%m}", "all"):
            customers_by_group[merchant, month].append(customer)
    num_within_tolerance = 0
    result = estimates.approx_merchant_reach(spark, tables).collect()
    for merchant, month, count, estimate in result:
        exact_count = len(set(customers_by_group[merchant, month]))
        assert count == len(customers_by_group[merchant, month])
        assert abs(estimate - exact_count) <= max(3, 0.2 * exact_count)
        num_within_tolerance += abs(estimate - exact_count) <= max(
            1, 0.05 * exact_count
        )
    assert len(result) == len(
        customers_by_group
    ) and num_within_tolerance >= 0.95 * len(result)
