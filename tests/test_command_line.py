import pytest

from ledgerlens.__main__ import main
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import read_table
from tests.banks import at
from tests.comparing import collect_values


def test_output_path_uses_report_name(spark, bank, output):
    source = bank(txns=[{"merchant_city": city} for city in ("A", "B", "Unknown")])
    main(["rule_risky_locations", source, output, "--limit", "risky_cities=A,B"])
    report_df = OutputTable(spark, f"{output}/rule_risky_locations").read()
    assert collect_values(report_df, "merchant_city") == ["A", "B"]


def test_job_receives_output_path_and_limits(spark, bank, output, capsys):
    main(
        [
            "raise_alerts",
            bank(txns=[{"amount": 10}]),
            output,
            "--limit",
            "large_amount=9.99",
        ]
    )
    assert "suspicious_amount" in capsys.readouterr().out
    assert read_table(spark, output, "fraud_alerts").count() == 1


def test_report_can_be_filtered_by_date_range(spark, bank, output):
    source = bank(txns=[{"txn_timestamp": at(86_400 * day)} for day in range(4)])
    main(["kpi_total_debits", source, output, "--first-day", "2024-03-02"])
    report_df = OutputTable(spark, f"{output}/kpi_total_debits").read()
    assert collect_values(report_df, "total_revenue") == [30]


def test_single_table_can_be_checked_without_incoming_data(spark, bank, capsys):
    source = bank(logins=[{}], login_feed=[{}])
    main(["check_all_tables", source, "--table", "logins", "--stored-only"])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|logins|login_id|1|0|0|0|" in stdout and "txns" not in stdout


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["rule_many_ips", "in", "--limit", "speed=1"], "'speed' is not one of"),
        (["rule_many_ips", "in", "--limit", "outflow=much"], "'much' is no value"),
        (["kpi_daily_count", "in", "--every-seconds", "5"], "takes no pace"),
        (["load_txn_feed", "in", "--last-day", "2024-01-01"], "takes no period"),
        (
            ["rule_refunds", "in", "--first-day=2024-02-01", "--last-day=2024-01-01"],
            "ends before",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
