"""Pre-aggregated summaries of the event tables, which let reports in one job share table scans.

Reports aggregate subtotals. A standalone report gets one subtotal per event, a cheap projection
that preserves predicate pushdown and column pruning. A job with many reports materializes the
summaries first, and the same reports read those instead. This also applies to downstream `shared`
steps, such as joining totals to their owners.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import signals
from ledgerlens.functions.clock import truncate_to_day, truncate_to_month
from ledgerlens.functions.money import total
from ledgerlens.schema import TABLES
from ledgerlens.session import run_concurrently, materialize, materialize_by
from ledgerlens.sources.tables import Source, read_table
from ledgerlens.thresholds import DEFAULTS, Thresholds

_MONTH_COLUMN = "event_month"

# Expressions for summary columns that do not exist in the event tables.
_DERIVED_COLUMNS = {
    "events": lambda limits: F.lit(1),
    "txn_date": lambda limits: truncate_to_day("txn_timestamp"),
    "first_txn": lambda limits: F.col("txn_timestamp"),
    "last_txn": lambda limits: F.col("txn_timestamp"),
    "failed": lambda limits: signals.has_status("failed").cast("int"),
    "small": lambda limits: signals.is_small_amount(limits).cast("int"),
}
_MERGE_FUNCTIONS = {
    **dict.fromkeys(("events", "failed", "small"), F.sum),
    "amount": total,
    "first_txn": F.min,
    "last_txn": F.max,
}


def with_month(events: DataFrame, time_col: str, source: Source) -> DataFrame:
    """Add a month column derived from `time_col` if `source` is partitioned by month."""
    is_monthly = isinstance(source, MonthlyTables)
    return (
        events.withColumn(_MONTH_COLUMN, truncate_to_month(time_col))
        if is_monthly
        else events
    )


def month_key(df: DataFrame) -> list[str]:
    """Return the month column, if present, which every grouping of `df` must include."""
    return [_MONTH_COLUMN] if _MONTH_COLUMN in df.columns else []


@dataclass(frozen=True)
class Summary:
    """An aggregation of `measures` over `table`, grouped by `keys`; `events` is the row count."""

    table: str
    keys: tuple[str, ...] = ()
    measures: tuple[str, ...] = ()

    def read(
        self, spark: SparkSession, source: Source, limits: Thresholds | None = None
    ) -> DataFrame:
        """Return partial aggregates; keys may repeat. Pass `limits` if they affect the report."""
        if isinstance(source, SummarisedTables) and limits in (None, source.limits):
            if self in source.summaries:
                return source.summaries[self]
        events = with_month(read_table(spark, source, self.table), self.time, source)
        return self._per_event(events, limits or DEFAULTS)

    @property
    def time(self) -> str:
        return TABLES[self.table].event_time

    def condense(self, events: DataFrame, limits: Thresholds) -> DataFrame:
        agg_exprs = (_MERGE_FUNCTIONS[name](name).alias(name) for name in self.measures)
        return (
            self._per_event(events, limits)
            .groupBy(*self.keys, *month_key(events))
            .agg(*agg_exprs)
        )

    def _per_event(self, events: DataFrame, limits: Thresholds) -> DataFrame:
        columns = (*self.keys, *self.measures, *month_key(events))
        return events.select(
            *(
                _DERIVED_COLUMNS[c](limits).alias(c) if c in _DERIVED_COLUMNS else c
                for c in columns
            )
        )


class _FlaggedTransactions(Summary):
    """Unaggregated transactions, filtered to those flagged by any single-transaction rule."""

    def condense(self, events: DataFrame, limits: Thresholds) -> DataFrame:
        is_suspicious = signals.is_late_night(limits) | signals.in_risky_city(limits)
        return events.filter(
            is_suspicious | signals.is_large(limits) | signals.is_type("refund")
        )

    def _per_event(self, events: DataFrame, limits: Thresholds) -> DataFrame:
        return events


_TURNOVER_MEASURES = ("events", "amount")

BY_DAY = Summary(
    "txns", ("txn_date", "transaction_type", "channel", "status"), _TURNOVER_MEASURES
)
BY_ACCOUNT = Summary(
    "txns",
    ("account_id", "transaction_type", "merchant_country"),
    (*_TURNOVER_MEASURES, "failed", "small"),
)
BY_MERCHANT = Summary("txns", ("merchant_id",), _TURNOVER_MEASURES)
MERCHANT_VISITS = Summary(
    "txns", ("account_id", "card_id", "merchant_id"), ("first_txn", "last_txn")
)
FLAGGED_TXNS = _FlaggedTransactions("txns")
LOGIN_COUNTS = Summary(
    "logins",
    ("customer_id", "account_id", "ip_address", "device_info", "success"),
    ("events",),
)

SUMMARIES = (
    BY_DAY,
    BY_ACCOUNT,
    BY_MERCHANT,
    MERCHANT_VISITS,
    FLAGGED_TXNS,
    LOGIN_COUNTS,
)


def shared(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `step(spark, source, *args)` to reuse its materialized result if `source` has it."""

    @wraps(step)
    def wrapper(spark: SparkSession, source: Source, *args: object) -> DataFrame:
        if (
            isinstance(source, SummarisedTables)
            and (wrapper, *args) in source.summaries
        ):
            return source.summaries[(wrapper, *args)]
        return step(spark, source, *args)

    return wrapper


class SummarisedTables(dict):
    """A report source that maps names to tables and materializes the given summaries once.

    Each of `steps` is a tuple of a `shared` function and its arguments, and is also materialized.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        summaries: Iterable[Summary] = SUMMARIES,
        limits: Thresholds = DEFAULTS,
        steps: Iterable[tuple] = (),
    ):
        def materialize_summary(summary: Summary) -> tuple[Summary, DataFrame]:
            events = with_month(tables[summary.table], summary.time, self)
            return summary, self._store(summary.condense(events, limits))

        def materialize_step(step: tuple) -> tuple[tuple, DataFrame]:
            func, *args = step
            return step, self._store(func(spark, self, *args))

        super().__init__(tables)
        self.limits = limits
        self.summaries = dict(run_concurrently(spark, materialize_summary, summaries))
        self.summaries.update(run_concurrently(spark, materialize_step, steps))

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df)


class MonthlyTables(SummarisedTables):
    """Summaries and steps computed for all calendar months at once and partitioned by month.

    Every step must group by `month_key`. Use `of_month` to get the source for one month's reports.
    """

    def of_month(
        self, spark: SparkSession, tables: Mapping[str, DataFrame], month_start: date
    ) -> SummarisedTables:
        """Return a source with one month's `tables` and its partition of each stored result."""
        month_source = SummarisedTables(spark, tables, (), self.limits)
        in_month = F.col(_MONTH_COLUMN) == F.lit(str(month_start)).cast("date")
        for key, df in self.summaries.items():
            month_source.summaries[key] = df.filter(in_month).drop(_MONTH_COLUMN)
        return month_source

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize_by(df, _MONTH_COLUMN)
