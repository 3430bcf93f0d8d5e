"""Date and time arithmetic in the bank's wall-clock time.

All timestamps are `timestamp_ntz`. Spark's `date_trunc`, `timestamp_diff` and `unix_timestamp`
convert them through the session time zone, which shifts values that fall in a daylight-saving gap.
The expressions in this module are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds for timestamp arithmetic."""
    return F.expr(f"INTERVAL {count:d} SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from `start` to `end`, truncating any fraction."""
    return (end - start).cast("bigint")


def to_utc_ntz(timestamp_col: str) -> Column:
    """Convert a `timestamp`, such as a file's modification time, to `timestamp_ntz` in UTC."""
    since_epoch = F.unix_micros(timestamp_col) * F.expr("INTERVAL 1 MICROSECOND")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def time_bucket_start(timestamp_col: str, width_seconds: int) -> Column:
    """Return the start of the tumbling window that contains the timestamp."""
    return F.window(timestamp_col, f"{width_seconds} seconds")["start"]


def truncate_to_minute(timestamp_col: str) -> Column:
    return time_bucket_start(timestamp_col, 60)


def truncate_to_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def day_number(day: date) -> int:
    """Return the number of days since the Unix epoch, matching Spark's `unix_date`."""
    return (day - date(1970, 1, 1)).days


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the month, a cheaper grouping key than a formatted string."""
    return F.trunc(truncate_to_day(timestamp_col), "month")


def format_month(day: str) -> Column:
    return F.date_format(day, "yyyy-MM")
