"""Read the bank's tables filtered to a date range."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.clock import day_number
from ledgerlens.schema import TABLES, TIME
from ledgerlens.sources.tables import Source, read_table, find_stored_table


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The period ends before it begins: {self.first} to {self.last}"
            )

    @property
    def days(self) -> range:
        return range(day_number(self.first), day_number(self.last) + 1)


def read_tables_for_period(
    spark: SparkSession, source: Source, period: Period, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Return a source for any report, with event tables filtered to `period`.

    Other tables are read in full. Date-partitioned event tables use partition pruning; for the
    rest, the filter is pushed down to the Parquet reader to skip row groups outside the range.
    """

    def read_filtered(name: str) -> DataFrame:
        time_col = TABLES[name].event_time
        if not time_col:
            return read_table(spark, source, name)
        if stored_table := find_stored_table(spark, source, name):
            return stored_table.rows(period.days)
        bounds = f"{period.first} 00:00:00", f"{period.last} 23:59:59.999999"
        in_period = F.col(time_col).between(
            *(F.lit(bound).cast(TIME) for bound in bounds)
        )
        return read_table(spark, source, name).filter(in_period)

    return {name: read_filtered(name) for name in table_names}
