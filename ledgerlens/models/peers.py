"""Unsupervised models: account segmentation and peer-group anomaly detection for transactions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.signals import has_status, is_late_night, is_type
from ledgerlens.models.features import encode_enum, normalize_text, transaction_features
from ledgerlens.operators.joins import enrich, lookup
from ledgerlens.schema import ACCOUNT_TYPES
from ledgerlens.session import materialize
from ledgerlens.sources.tables import Source, read_table
from ledgerlens.thresholds import DEFAULTS


def account_segments(
    spark: SparkSession, source: Source, segments: int = 8
) -> DataFrame:
    """Cluster accounts with transactions into peer groups, so that limits can be set per group.

    Runs k-means on five standardized features: log transaction count, log mean absolute amount,
    and the shares of night-time, failed and cash transactions. The features are returned without
    standardization.
    """

    def share_where(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    features = {
        "log_count": F.log1p(F.count("*")),
        "log_amount": F.log1p(F.sum(F.abs("amount")).cast("double") / F.count("*")),
        "night_share": share_where(is_late_night(DEFAULTS)),
        "failed_share": share_where(has_status("failed")),
        "cash_share": share_where(is_type("cash_withdrawal")),
    }
    accounts = materialize(
        read_table(spark, source, "txns")
        .groupBy("account_id")
        .agg(*(value.alias(name) for name, value in features.items()))
    )
    account_count, means, stddevs = accounts.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    if not account_count:
        return accounts.withColumn("segment", F.lit(0))
    standardized = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(features, means, stddevs)
    ]
    points = accounts.withColumn("point", array_to_vector(F.array(*standardized)))
    # The default solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=segments,
        tol=0.02,
        seed=0,
        solver="row",
    )
    return kmeans.fit(points).transform(points).drop("point")


def _anomaly_features() -> dict[str, Column]:
    """Return the discretized features for anomaly scoring, each an integer or a string."""
    features = F.col("features")
    log_avg_gap = features["since_history_start"] - F.log(features["history_rows"])
    return {
        "amount_for_account": F.floor(F.greatest(features["amount_jump"], F.lit(0))),
        "pace_for_account": F.floor(
            F.greatest(log_avg_gap - features["since_previous"], F.lit(0))
        ),
        "change_of_city": (~features["same_city"]).eqNullSafe(True).cast("int"),
        "amount": F.floor(features["log_amount"]),
        "time_of_day": F.floor(features["hour"] / 3),
        "channel": features["channel"],
        "country": features["country"],
        "entry_mode": features["entry_mode"],
        "merchant_category": normalize_text("merchant_category_code"),
    }


def _with_rarity_scores(
    df: DataFrame, peer_group: Column, features: dict[str, Column]
) -> DataFrame:
    """Return each transaction's ids and one column per feature with its peer-group rarity score."""
    bins = {
        f"{name}_bin": F.concat_ws(
            ":", F.concat_ws(",", F.lit(index), peer_group), value
        )
        for index, (name, value) in enumerate(features.items())
    }
    binned_df = materialize(
        df.withColumns(bins).select("transaction_id", "account_id", *bins)
    )
    counts = (
        binned_df.select(F.explode(F.array(*bins)).alias("bin")).groupBy("bin").count()
    )
    counts = materialize(
        counts.withColumn("histogram", F.substring_index("bin", ":", 1))
    )
    max_counts = counts.groupBy("histogram").agg(F.max("count").alias("commonest"))
    rarity = F.log(F.col("commonest") / F.col("count")).alias("rarity")
    bin_scores = materialize(
        lookup(counts, max_counts, "histogram", ["bin"]).select("bin", rarity)
    )
    lookup_tables = {
        key: bin_scores.filter(F.col("bin").startswith(f"{index},")).toDF(key, name)
        for index, (key, name) in enumerate(zip(bins, features))
    }
    return enrich(binned_df, lookup_tables, ["transaction_id"]).drop(*bins)


def txn_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each transaction's unsupervised anomaly score relative to its account and peers.

    Peers share a transaction type and account type. Uses the histogram-based outlier score (HBOS;
    Goldstein and Dengel, 2012): each feature, such as the hour or the amount relative to the
    account's recent amounts, contributes log(max bin count / bin count) within the peer group.
    A score of 0 is entirely typical, and `main_reason` names the top contributing feature.
    """
    txns = read_table(spark, source, "txns")
    dimensions = {
        "account_id": read_table(spark, source, "accounts"),
        "merchant_id": read_table(spark, source, "merchants"),
    }
    enriched_df = enrich(
        transaction_features(txns, "merchant_id"), dimensions, ["transaction_id"], txns
    )
    peer_group = F.concat_ws(
        ",", encode_enum("account_type", ACCOUNT_TYPES), "features.type"
    )

    features = _anomaly_features()
    max_rarity = F.greatest(*features)
    reason = F.coalesce(*(F.when(F.col(name) == max_rarity, name) for name in features))
    return _with_rarity_scores(enriched_df, peer_group, features).select(
        "transaction_id",
        "account_id",
        sum(map(F.col, features)).alias("anomaly_score"),
        F.when(max_rarity > 0, reason).alias("main_reason"),
    )
