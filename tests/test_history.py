"""Test the history features: transaction scan count and handling of nulls and duplicates."""

import re

from pyspark.sql import DataFrameWriter

from ledgerlens.models.history import txn_history_features
from tests.banks import at, records
from tests.comparing import assert_matches_sql, collect_rows, get_reference_sql


def test_transactions_with_and_without_merchant_are_each_scanned_once(
    spark, sample_bank, large_dimensions, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain("formatted")
        return original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    features_df = txn_history_features(spark, sample_bank)
    assert len(re.findall(r"Location: .*/txns\.parquet", capsys.readouterr().out)) == 2
    assert_matches_sql(
        features_df, get_reference_sql("txn_history_features"), sample_bank
    )


def test_rows_with_nulls_or_duplicate_ids_are_preserved(spark, bank):
    source = bank(
        txns=records(
            "transaction_id account_id merchant_id amount txn_timestamp",
            *[(1, 1, 7, 1, at(0))] * 2,
            (2, 1, None, None, at(10)),
            (3, 1, 7, 4, at(20)),
            (4, None, 7, 8, at(30)),
            (5, 2, 7, 16, None),
            (None, None, 8, 32, at(40)),
        ),
        transaction_labels=records(
            "transaction_id is_fraud labeled_at",
            *[(1, True, at(5))] * 2,
            *[(2, True, at(5)), (3, None, at(5)), (None, True, at(5))],
        ),
    )
    assert collect_rows(txn_history_features(spark, source)) == [
        *[(1, 0, 0, 0, 0, 0, None, True, 0)] * 2,
        (2, 2, 2, 2, 2, 1, 10, None, None),
        (3, 3, 2, 3, 2, 1, 10, False, 4),
        (4, 0, 0, 0, 0, 0, None, None, 4),
        (5, 0, 0, 0, 0, 0, None, None, 0),
        (None, 1, 8, 1, 8, 1, 10, None, 0),
    ]
