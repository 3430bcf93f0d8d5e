"""Tests for model scores: accuracy on held-out rows and absence of temporal data leakage."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.models import classifiers, peers
from ledgerlens.models.features import transaction_features
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import read_table, snapshot
from tests.banks import at
from tests.comparing import collect_rows, collect_values

SECONDS_PER_DAY = 86_400
AFTER_CUTOFF = "txn_timestamp >= '2024-05-01'"


def area_under_roc(df: pd.DataFrame, score_col: str, label_col: str) -> float:
    labelled = df.dropna(subset=label_col)
    y_true = labelled[label_col].astype(bool)
    u_statistic = (
        labelled[score_col].rank()[y_true].sum() - y_true.sum() * (y_true.sum() + 1) / 2
    )
    return u_statistic / (y_true.sum() * (~y_true).sum())


def test_fraud_model_ranks_holdout_frauds_without_label_leakage(
    spark, sample_bank, output
):
    tables = snapshot(spark, sample_bank, ["txns", "transaction_labels"])
    holdout = tables["txns"].where(AFTER_CUTOFF)
    scores = classifiers.fraud_model_scores(spark, tables, output)
    assert collect_values(scores, "transaction_id") == collect_values(
        holdout, "transaction_id"
    )

    auc = area_under_roc(scores.toPandas(), "fraud_score", "is_fraud")
    metrics = OutputTable(spark, f"{output}/quality").read().first()
    assert auc > 0.88 and metrics.area_under_roc == pytest.approx(auc, abs=0.005)

    labels = tables["transaction_labels"]
    tables["transaction_labels"] = labels.join(holdout, "transaction_id", "left_anti")
    masked_scores = classifiers.fraud_model_scores(spark, tables, output)
    assert collect_rows(masked_scores.drop("is_fraud")) == collect_rows(
        scores.drop("is_fraud")
    )

    tables["transaction_labels"] = labels.limit(0)
    saved_model_scores = classifiers.fraud_model_scores(
        spark, tables, model=metrics.model
    )
    assert collect_rows(saved_model_scores.drop("is_fraud")) == collect_rows(
        scores.drop("is_fraud")
    )


def test_triage_model_ranks_holdout_alerts_without_outcome_leakage(spark, sample_bank):
    tables = snapshot(spark, sample_bank, ["txns", "fraud_alerts"])
    scores = classifiers.alert_triage_scores(spark, tables)
    assert area_under_roc(scores.toPandas(), "triage_score", "upheld") > 0.85

    masked_status = F.when(F.col("created_at") < "2024-05-01", F.col("alert_status"))
    tables["fraud_alerts"] = tables["fraud_alerts"].withColumns(
        {
            "alert_status": masked_status,
            "closed_at": F.col("created_at"),
            "notes": F.lit(""),
        }
    )
    masked_scores = classifiers.alert_triage_scores(spark, tables)
    assert collect_rows(masked_scores.drop("upheld")) == collect_rows(
        scores.drop("upheld")
    )


def test_features_ignore_later_transactions(spark, awkward_bank):
    txns = read_table(spark, awkward_bank, "txns")
    from_all_txns = transaction_features(txns).where(f"not ({AFTER_CUTOFF})")
    assert collect_rows(from_all_txns) == collect_rows(
        transaction_features(txns.where(f"not ({AFTER_CUTOFF})"))
    )


@pytest.mark.parametrize(
    ("job", "table", "scored"),
    [
        (classifiers.fraud_model_scores, "txns", AFTER_CUTOFF),
        (
            classifiers.alert_triage_scores,
            "fraud_alerts",
            "(created_at < '2024-05-01' and alert_status in ('closed', 'false_positive')) "
            "is not true",
        ),
    ],
)
def test_all_edge_case_rows_are_scored(spark, awkward_bank, job, table, scored):
    scores = collect_rows(job(spark, awkward_bank))
    expected = collect_rows(read_table(spark, awkward_bank, table).where(scored))
    assert [row[0] for row in scores] == [row[0] for row in expected]
    assert all(0 <= score <= 1 for _, score, _ in scores)


@pytest.mark.parametrize("labels", [(True, True), (True, False)])
def test_uninformative_labels_produce_constant_scores(spark, bank, labels):
    holdout = [
        {"txn_timestamp": at(90 * SECONDS_PER_DAY), "amount": amount}
        for amount in (1, 90_000)
    ]
    source = bank(
        txns=[{}, {}, *holdout], transaction_labels=[{"is_fraud": x} for x in labels]
    )
    scores = collect_values(
        classifiers.fraud_model_scores(spark, source), "fraud_score"
    )
    assert (len(scores), len(set(scores))) == (2, 1)


def test_segments_explain_most_of_the_variance(spark, sample_bank):
    accounts = (
        peers.account_segments(spark, sample_bank).toPandas().set_index("account_id")
    )
    segment = accounts.pop("segment")
    z_scores = (accounts - accounts.mean()) / accounts.std(ddof=0)
    residuals = z_scores - z_scores.groupby(segment).transform("mean")
    assert set(segment) <= set(range(8))
    assert (residuals**2).sum().sum() < 0.45 * (z_scores**2).sum().sum()


def test_identical_accounts_share_a_segment(spark, bank):
    source = bank(
        txns=[{"account_id": n, "amount": -9, "status": None} for n in range(3)]
    )
    (profile,) = set(
        collect_rows(peers.account_segments(spark, source).drop("account_id"))
    )
    assert profile == pytest.approx((0.693147, 2.302585, 0, 0, 0, 0))


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_bank):
    labels = read_table(spark, sample_bank, "transaction_labels")
    scores = peers.txn_anomaly_scores(spark, sample_bank).join(
        labels, "transaction_id", "left"
    )
    scores_pdf = scores.select("anomaly_score", "is_fraud").toPandas()
    assert len(scores_pdf) == read_table(spark, sample_bank, "txns").count()
    assert area_under_roc(scores_pdf, "anomaly_score", "is_fraud") > 0.7


def test_single_foreign_transaction_is_anomalous(spark, bank):
    txns = [
        {"txn_timestamp": at(n * SECONDS_PER_DAY), "merchant_country": "Home"}
        for n in range(60)
    ]
    txns[40]["merchant_country"] = "Away"
    scores = peers.txn_anomaly_scores(spark, bank(txns=txns))
    anomalies = scores.where("anomaly_score > 0")
    assert scores.count() == 60
    assert collect_rows(anomalies, "transaction_id", "main_reason") == [(41, "country")]


def test_rare_categories_score_equally_at_high_cardinality(
    spark, bank, large_dimensions
):
    codes = ["5411"] * 59 + [f"{code:04d}" for code in (7995, *range(2_000, 3_000))]
    merchants = [{"merchant_category_code": code} for code in codes]
    txns = [{"account_id": n + 1, "merchant_id": n + 1} for n in range(len(codes))]
    scores = peers.txn_anomaly_scores(spark, bank(txns=txns, merchants=merchants))
    assert [row[2] for row in collect_rows(scores)] == pytest.approx(
        [0] * 59 + [math.log(59)] * 1_001
    )
