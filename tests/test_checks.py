"""Test the integrity checks against hand-computed cases. All invalid values are synthetic."""

from ledgerlens.ingest import checks
from ledgerlens.ingest.files import assign_card_keys
from ledgerlens.schema import ACCOUNTS, LOGINS
from ledgerlens.sources.outputs import OutputTable
from tests.banks import csv, records
from tests.comparing import collect_rows


def test_primary_key_check_reports_duplicate_and_null_ids(spark, bank):
    feed = records("feed_id transaction_id", (1, 2), (2, 7), (2, 7), (3, 8), (4, None))
    assert collect_rows(
        checks.check_primary_keys(spark, bank(txns=[{}, {}], txn_feed=feed))
    ) == [
        ("txns", "transaction_id", "2", 2),
        ("txns", "transaction_id", "7", 2),
        ("txns", "transaction_id", None, 1),
    ]


def test_uniqueness_check_counts_invalid_lines_but_skips_ragged_and_redelivered(
    spark, bank
):
    lines = ("bad,a", "1,b", "2,b,ragged", "3,", "4,")
    customer_file = csv("customers", "customer_id,email", *lines, file_id=1)
    source = bank(
        customers=[{"email": email} for email in ("a", "A", "a ", None, None)],
        branches=[{"branch_code": "X"}] * 2,
        import_files=[
            customer_file,
            customer_file,
            csv("accounts", "account_number", "7", "7", "7"),
        ],
    )
    assert collect_rows(checks.check_unique_values(spark, source)) == [
        ("accounts", "account_number", "7", 3),
        ("branches", "branch_code", "X", 2),
        ("customers", "email", "a", 2),
    ]


def test_required_value_check_reports_only_nulls(spark, bank):
    incomplete_record = {"feed_id": 1, "amount": None, "account_id": None}
    feed = [
        incomplete_record,
        incomplete_record,
        {"amount": None},
        {"transaction_type": "", "status": None},
    ]
    assert collect_rows(checks.check_required_values(spark, bank(txn_feed=feed))) == [
        ("txn_feed", "account_id", None, 2),
        ("txn_feed", "amount", None, 3),
    ]


def test_enum_check_ignores_case_but_not_whitespace(spark, bank):
    source = bank(
        cards=[
            {"status": status}
            for status in ("ACTIVE", None, "active ", "closed", "closed")
        ],
        txn_feed=[{"channel": "Atm"}, {"channel": ""}],
    )
    assert collect_rows(checks.check_enum_values(spark, source)) == [
        ("cards", "status", "active ", 1),
        ("cards", "status", "closed", 2),
        ("txn_feed", "channel", "", 1),
    ]


def test_foreign_key_check_covers_only_declared_non_null_keys(spark, bank):
    source = bank(
        customers=[{}],
        accounts=[{"branch_id": None}],
        txns=[{"related_account_id": 9}, {"card_id": 4}, {"card_id": 4}],
        txn_feed=[{"account_id": 5}],
        logins=[{"account_id": 9}],
        transfers=[{"from_account": 9}],
        transaction_labels=[{"transaction_id": 3}, {"transaction_id": 6}],
    )
    assert collect_rows(checks.check_foreign_keys(spark, source)) == [
        ("transaction_labels", "transaction_id", "6", 1),
        ("txn_feed", "account_id", "5", 1),
        ("txns", "card_id", "4", 2),
    ]


def test_text_type_check_handles_boundary_values(spark, bank):
    feed = records(
        "amount txn_timestamp currency",
        ("9" * 16 + ".99", "2024-02-29 23:59:59", "😀😀😀"),
        ("9" * 17, "2023-02-29 00:00:00", "EURO"),
        (None, None, "EURO"),
    )
    assert collect_rows(
        checks.check_text_types(spark, bank(txn_feed=feed)).drop("table_name")
    ) == [
        ("amount", "9" * 17, 1),
        ("currency", "EURO", 2),
        ("txn_timestamp", "2023-02-29 00:00:00", 1),
    ]


def test_payload_must_be_single_json_value_or_null(spark, bank):
    valid_rows = [
        {"txn_raw_json": text} for text in (None, "null", " [1] ", '{"a":1,"a":2}')
    ]
    invalid_rows = [{"txn_raw_json": text} for text in ("", "{} x", "{} x", "{'a':1}")]
    violations_df = checks.check_json_payloads(
        spark,
        bank(
            txns=valid_rows + invalid_rows[:3], txn_feed=valid_rows + invalid_rows[2:]
        ),
    )
    assert collect_rows(violations_df.drop("column_name")) == [
        *[("txn_feed", "{'a':1}", 1), ("txn_feed", "{} x", 1)],
        *[("txns", "", 1), ("txns", "{} x", 2)],
    ]


def test_generated_card_keys_start_after_max_valid_key(spark, bank):
    later_file = csv("cards", "account_id,card_hash", "3,t", "3,t", file_id=9)
    lines = ("5,1,taken", "8,1,given", "99,,faulty", ",2,keyless")
    earlier_file = csv("cards", "card_id,account_id,card_hash", *lines, file_id=4)
    source = bank(
        cards=[{"card_id": 5}], import_files=[later_file, earlier_file, later_file]
    )
    assert collect_rows(assign_card_keys(spark, source)) == [
        *[(4, 2, 5, 1, "taken", False), (4, 3, 8, 1, "given", False)],
        *[
            (4, 5, 9, 2, "keyless", True),
            (9, 2, 10, 3, "t", True),
            (9, 3, 11, 3, "t", True),
        ],
    ]


def test_check_all_tables_with_and_without_incoming_data(spark, bank, output):
    lines = ("001,1", ",1", "x,", "x,1", "1,1,ragged")
    source = bank(
        accounts=[{}],
        logins=[{}],
        login_feed=[{"login_id": 1, "customer_id": None}] * 2,
        import_files=[
            csv("accounts", "account_id,customer_id", *lines),
            csv("logins", "success", "1"),
        ],
    )
    assert collect_rows(
        checks.check_all_tables(spark, source, output, [ACCOUNTS, LOGINS])
    ) == [
        ("accounts", "account_id", 5, 1, 1, 2),
        ("accounts", "customer_id", 5, 1, None, None),
        ("logins", "customer_id", 3, 2, None, None),
        ("logins", "login_id", 3, 0, 1, 2),
        ("logins", "login_time", 3, 1, None, None),
    ]
    duplicate_keys_df = OutputTable(spark, f"{output}/repeated_keys").read()
    assert collect_rows(duplicate_keys_df) == [("accounts", 1, 2), ("logins", 1, 2)]

    stored_only_df = checks.check_all_tables(
        spark, source, targets=[ACCOUNTS], stored_only=True
    )
    assert [row[2:] for row in collect_rows(stored_only_df)] == [
        (1, 0, 0, 0),
        (1, 0, None, None),
    ]
