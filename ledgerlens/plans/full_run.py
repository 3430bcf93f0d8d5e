"""Runs that write many reports: for the whole bank, for periods, and after new activity."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.clock import truncate_to_month
from ledgerlens.functions.literals import literal_array
from ledgerlens.ingest.activity import load_activity
from ledgerlens.ingest.feed import load_txn_feed
from ledgerlens.ingest.files import load_master_files
from ledgerlens.operators.frames import empty, union_all, tally
from ledgerlens.plans import kpis, rules
from ledgerlens.plans.summaries import (
    BY_MERCHANT,
    LOGIN_COUNTS,
    SUMMARIES,
    MonthlyTables,
    SummarisedTables,
    shared,
)
from ledgerlens.plans.views import VIEWS
from ledgerlens.schema import ACTIVITY_TABLES, IMPORT_FILES, STORED_TABLES, TXN_FEED
from ledgerlens.session import (
    run_concurrently,
    hashed_joins,
    materialize,
    new_temp_path,
    smaller_scans,
)
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.periods import Period, read_tables_for_period
from ledgerlens.sources.tables import (
    Source,
    StoredTable,
    read_table,
    validate_schemas,
    snapshot,
)
from ledgerlens.thresholds import DEFAULTS, Thresholds

Report = Callable[..., DataFrame]

_STAGES = {"views": VIEWS, "kpis": kpis.KPIS, "rules": rules.RULES}
# The merchants' subtotals have a single reader, a step that is stored itself.
_SUMMARIES = tuple(summary for summary in SUMMARIES if summary is not BY_MERCHANT)
_UNDATED_REPORTS = (
    *(
        kpis.kpi_avg_balance_by_type,
        kpis.kpi_branch_balance,
        kpis.kpi_multi_card_customers,
    ),
    *(rules.rule_risky_merchants, rules.rule_many_alerts, rules.rule_shared_card),
)
_PERIOD_REPORTS = [
    report for report in kpis.KPIS + rules.RULES if report not in _UNDATED_REPORTS
]
# These would scan a table for each month, and can measure all months at once instead.
_MONTHLY_RULES = (
    rules.rule_high_velocity,
    rules.rule_many_transfers,
    rules.rule_high_outflow,
)
_ACTIVITY_REPORTS = (
    *(kpis.kpi_branch_balance, kpis.kpi_customer_login_count),
    *(rules.rule_many_transfers, *rules.LOGIN_RULES),
)
_PERIOD_TOTALS = (
    "period_start date, period_end date, report string, row_count bigint, "
    "measure_total decimal(38,6)"
)


def _run_report(
    report: Report, spark: SparkSession, tables: SummarisedTables
) -> DataFrame:
    return (
        report(spark, tables, tables.limits)
        if report in rules.RULES
        else report(spark, tables)
    )


@shared
def _result(spark: SparkSession, tables: SummarisedTables, report: Report) -> DataFrame:
    return _run_report(report, spark, tables)


def _input_fingerprint(spark: SparkSession, folder: str, limits: Thresholds) -> str:
    """A name for all that the reports depend on. It changes with any new load or limit."""
    writes = [
        next(StoredTable(spark, folder, spec).writes()).number for spec in STORED_TABLES
    ]
    return hashlib.sha256(repr((writes, limits)).encode()).hexdigest()[:16]


def run_all_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Write the stages `load`, `views`, `kpis` and `rules` to `output`, and then their manifest.

    The input's schemas are checked before anything is written. Started again with the same
    `output`, a run keeps every finished output and does only the rest; new deliveries, logins,
    transfers, branches or limits bring the reports up to date. Returns the manifest: the row count
    of each output.
    """
    inputs = [spec.name for spec in (*STORED_TABLES, TXN_FEED, IMPORT_FILES)]
    validate_schemas(spark, source, inputs)
    output = output or new_temp_path(spark, "reports")
    given = snapshot(spark, source, inputs)
    loaded = f"{output}/load"
    # The loads validate against the tables as given, so they can run side by side.
    loads = (load_txn_feed, load_master_files, load_activity)
    with hashed_joins(spark):
        run_concurrently(spark, lambda load: load(spark, given, loaded), loads)

    label = _input_fingerprint(spark, loaded, limits)
    manifest = OutputTable(spark, f"{output}/manifest")
    if manifest.label() == label:
        return manifest.read()
    stored = snapshot(spark, loaded, (spec.name for spec in STORED_TABLES))
    with hashed_joins(spark):
        tables = SummarisedTables(spark, stored, _SUMMARIES, limits, kpis.SHARED_STEPS)
    reports = {
        f"{stage}/{one.__name__}": one
        for stage, group in _STAGES.items()
        for one in group
    }
    outputs = {name: OutputTable(spark, f"{output}/{name}") for name in reports}
    finished = {
        name: table.read() for name, table in outputs.items() if table.label() == label
    }
    finished |= {f"load/{name}": rows for name, rows in tables.items()}

    def write(name: str) -> dict:
        """Rows are counted on their way out, which spares opening every file again."""
        rows = _run_report(reports[name], spark, tables)
        written = Observation()
        outputs[name].replace(
            rows.observe(written, F.count("*").alias("row_count")), label
        )
        return {"path": name, "row_count": written.get["row_count"]}

    with hashed_joins(spark):
        entries = run_concurrently(
            spark, write, [name for name in reports if name not in finished]
        )
    new = F.inline(literal_array(entries, "struct<path: string, row_count: bigint>"))
    counts = tally({name: rows.select() for name, rows in finished.items()}, "path")
    counts = counts.unionByName(spark.range(1, numPartitions=1).select(new)).select(
        F.substring_index("path", "/", 1).alias("stage"),
        F.substring_index("path", "/", -1).alias("output_name"),
        "row_count",
    )
    return manifest.replace(counts, label).read()


def _months_with_events(spark: SparkSession, source: Source) -> list[Period]:
    months = union_all(
        read_table(spark, source, spec.name).select(
            truncate_to_month(spec.event_time).alias("month")
        )
        for spec in STORED_TABLES
        if spec.event_time
    )
    ends = months.distinct().select("month", F.last_day("month"))
    return [Period(first, last) for first, last in ends.collect()]


def period_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    period: Period | None = None,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Run the 39 KPIs and rules about events for one `period`, or else for every calendar month.

    Each result replaces the earlier one in `<output>/<first date>_<last date>/<report>`, and other
    periods stay. All months share their scans of the events. Returns control totals: each result's
    rows and the sum of its measure.
    """
    output = output or new_temp_path(spark, "periods")
    periods = [period] if period else _months_with_events(spark, source)
    if not periods:
        return empty(spark, _PERIOD_TOTALS)
    # Joined by shuffle: a broadcast would collect a table anew for every report of every period.
    masters = snapshot(spark, source, ("customers", "accounts", "merchants"))
    masters = {name: rows.hint("merge") for name, rows in masters.items()}

    def within(period: Period) -> dict[str, DataFrame]:
        return masters | read_tables_for_period(
            spark, source, period, ("txns", "logins", "transfers")
        )

    def summarise() -> list[SummarisedTables]:
        if period:
            return [
                SummarisedTables(
                    spark, within(period), _SUMMARIES, limits, kpis.SHARED_STEPS
                )
            ]
        steps = [*kpis.MONTHLY_STEPS, *((_result, rule) for rule in _MONTHLY_RULES)]
        # A scanning task keeps the rows of all months, so it gets a smaller share of the files.
        with smaller_scans(spark, len(periods)):
            months = MonthlyTables(spark, within(Period()), _SUMMARIES, limits, steps)
        return [months.of_month(spark, within(month), month.first) for month in periods]

    def write(task: tuple[str, Report]) -> DataFrame:
        dates, report = task
        table = OutputTable(spark, f"{output}/{dates}/{report.__name__}")
        written = table.replace(_result(spark, tables[dates], report)).read()
        measure = rules.measure_of if report in rules.RULES else kpis.measure_of
        return written.select(measure(report, written))

    def totals(dates: str) -> DataFrame:
        """A job per period, since every task sends back metrics for all the scans in its job."""
        results = {
            report.__name__: measures[dates, report] for report in _PERIOD_REPORTS
        }
        first, last = (F.lit(day).cast("date") for day in dates.split("_"))
        counted = tally(results, "report", F.sum("measure").alias("measure_total"))
        ends = first.alias("period_start"), last.alias("period_end")
        return materialize(counted.select(*ends, "*"))

    tables = {
        f"{one.first}_{one.last}": held for one, held in zip(periods, summarise())
    }
    tasks = list(product(tables, _PERIOD_REPORTS))
    measures = dict(zip(tasks, run_concurrently(spark, write, tasks)))
    return union_all(run_concurrently(spark, totals, tables))


def refresh_activity_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Add new logins, transfers and branches to `<output>/load`, and replace their nine reports.

    This is the quick run between two of `run_all_reports`, and the one that takes `login_feed`. The
    reports go to `<output>/activity`. Returns control totals: each output's rows, and the sum of a
    table's keys or of a report's last column.
    """
    output = output or new_temp_path(spark, "activity")
    load_activity(spark, source, f"{output}/load")
    held = snapshot(spark, f"{output}/load", (spec.name for spec in ACTIVITY_TABLES))
    given = snapshot(spark, source, ("customers", "accounts"))
    tables = SummarisedTables(spark, given | held, [LOGIN_COUNTS], limits)

    def checked(rows: DataFrame, column: int) -> DataFrame:
        return rows.select(rows[column].cast("decimal(38,2)").alias("checked"))

    def write(report: Report) -> tuple[str, DataFrame]:
        table = OutputTable(spark, f"{output}/activity/{report.__name__}")
        return report.__name__, checked(
            table.replace(_run_report(report, spark, tables)).read(), -1
        )

    outputs = {name: checked(rows, 0) for name, rows in held.items()}
    outputs.update(run_concurrently(spark, write, _ACTIVITY_REPORTS))
    return tally(outputs, "output_name", F.sum("checked").alias("check_total"))
