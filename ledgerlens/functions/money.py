"""Exact decimal sums and means of monetary amounts, with no floating-point conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"
MEAN_TYPE = "decimal(22,6)"
MEASURE_TYPE = "decimal(38,6)"


def total(amount: Column | str) -> Column:
    """Sum `amount` as `TOTAL_TYPE`, so precision stays fixed across multi-level aggregations."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to `TOTAL_TYPE`."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def mean(amount_sum: Column, count: Column) -> Column:
    """Compute a mean from a sum and count, rounded half away from zero to six decimal places.

    At maximum precision the quotient has a scale of exactly six, which avoids double rounding.
    """
    return F.try_divide(amount_sum.cast("decimal(38,2)"), count).cast(MEAN_TYPE)
