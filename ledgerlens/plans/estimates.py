"""Approximate aggregates using fixed-size sketches, where exact computation is expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.clock import format_month, truncate_to_month
from ledgerlens.operators.joins import lookup
from ledgerlens.schema import MONEY
from ledgerlens.sources.tables import Source, read_table

# 2^13 HyperLogLog registers: a standard error of about 1.2%.
HLL_LOG_REGISTERS = 13
# A KLL sketch of this size has a normalised rank error below 0.04% at 99% confidence.
KLL_SIZE = 8_192
# A frequent-items sketch with this capacity overcounts by less than 0.03% of the row count.
TRACKED_ADDRESSES = 10_000

SKETCHES_PER_MERGE = 512


def _merge_group() -> Column:
    """Return the intermediate grouping key for a two-stage sketch merge.

    Every task emits one sketch per group; two stages avoid merging them all in a single task.
    """
    return F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("merge_group")


def approx_merchant_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions and approximate distinct customers per merchant and month.

    Each merchant also gets an all-time row with `month` set to 'all'.
    """
    txns = read_table(spark, source, "txns").filter(F.col("merchant_id").isNotNull())
    owners = read_table(spark, source, "accounts").select("account_id", "customer_id")
    group_cols = ["merchant_id", "month"]
    month = truncate_to_month("txn_timestamp").alias("month")
    txn_counts = txns.groupBy("account_id", "merchant_id", month).count()
    return (
        lookup(txn_counts, owners, "account_id", group_cols, "inner", plan_on=txns)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("txn_count"),
            F.hll_sketch_agg("customer_id", HLL_LOG_REGISTERS).alias("customers"),
        )
        .withColumn("month", F.explode(F.array(format_month("month"), F.lit("all"))))
        .groupBy(*group_cols)
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per transaction type and channel.

    The sketch stores integer cents, so every estimate is an amount present in the data.
    """
    group_cols = ["transaction_type", "channel"]
    cents = (F.col("amount") * 100).cast("bigint")

    def estimate_percentile(percentile: int) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
        return (
            (estimate.cast("decimal(20,0)") / 100).cast(MONEY).alias(f"p{percentile}")
        )

    return (
        read_table(spark, source, "txns")
        .groupBy(*group_cols, _merge_group())
        .agg(
            F.count("*").alias("txns"),
            F.kll_sketch_agg_bigint(cents, KLL_SIZE).alias("sketch"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("txns").alias("txn_count"),
            F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
        .select(*group_cols, "txn_count", *map(estimate_percentile, (50, 90, 99)))
    )


def approx_busy_ips(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Estimate login counts for IPs that account for at least `share` of logins with a non-null IP.

    The sketch never undercounts, so there are no false negatives, but addresses just below the
    threshold may be included.
    """
    max_tracked = F.lit(max(TRACKED_ADDRESSES, int(50 / share)))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("ip_address"), max_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_ips = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(2 / share))
    )
    return (
        read_table(spark, source, "logins")
        .filter(F.col("ip_address").isNotNull())
        .groupBy(_merge_group())
        .agg(F.count("*").alias("logins"), sketch.alias("sketch"))
        # Group by a constant so that empty input yields no rows; Spark cannot merge zero sketches.
        .groupBy(F.lit("all"))
        .agg(F.sum("logins").alias("logins"), top_ips.alias("busiest"))
        .select("logins", F.inline("busiest"))
        .filter(F.col("count") >= F.col("logins") * F.lit(share).cast("decimal(10,9)"))
        .select(
            F.col("item").alias("ip_address"), F.col("count").alias("approx_logins")
        )
    )
