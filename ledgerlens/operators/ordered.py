"""Skew-resistant window functions.

A window partitioned by account sends the busiest account's whole history to one task. These
operators sample the data to find hot keys and split their rows into ordered slices of normal
size. Each slice receives just enough preceding context to be computed independently. Sampling
affects only the slice boundaries, never the result.

`key` and `order_by` name non-null columns that together uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlens.functions.literals import literal_array
from ledgerlens.session import materialize, get_shuffle_parallelism

MAX_SAMPLE_ROWS = 1_000_000
SAMPLE_ROWS_PER_SLICE = 32
SLICES_PER_TASK = 4

_SLICE = "_slice"
_POSITION = "_position"
_OVERLAP = "_borrowed"
_MICROSECOND_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class _SliceBoundaries:
    """The start positions of all slices except each key's first, in ascending order.

    `lead_ins[i]` marks where the overlap before `starts[i]` begins, within the same key. Positions
    stay serialized as Spark JSON, so that Python's calendar and time zone cannot alter them.
    """

    columns: Sequence[str]
    position_type: str
    cut_keys: set
    starts: list[str]
    lead_ins: list[str]

    def is_cut(self) -> Column:
        return F.col(self.columns[0]).isin(self.cut_keys)

    def has_reached(self, bounds: list[str]) -> Column:
        """Return 1 for a hot-key row at or past the bound indexed by its slice number, else 0."""
        bounds_json = F.lit(f"[{','.join(bounds)}]")
        bounds_array = F.from_json(
            bounds_json, f"array<{self.position_type}>", _MICROSECOND_FORMATS
        )
        return F.when(
            F.col(_POSITION) >= F.get(bounds_array, F.col(_SLICE)), 1
        ).otherwise(0)

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign slice numbers: the count of boundaries at or before a hot-key row, otherwise 0.

        This is a binary search: each step looks at one level of the search tree and adds one bit.
        """
        position = F.when(
            self.is_cut(), F.struct(*self.columns).cast(self.position_type)
        )
        df = df.withColumns({_POSITION: position, _SLICE: F.lit(0)})
        for bit in reversed(range(len(self.starts).bit_length())):
            level_bounds = self.starts[2**bit - 1 :: 2 ** (bit + 1)]
            df = df.withColumn(
                _SLICE, 2 * F.col(_SLICE) + self.has_reached(level_bounds)
            )
        return df


def _find_slice_boundaries(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    lead_in: int = 0,
    size: int | None = None,
) -> _SliceBoundaries:
    """Pick every nth sampled row of each key as a boundary, giving at most a few per task."""
    positions = df.select(key, *order_by)
    # Widen the stride as needed to limit the duplicated overlap rows to an eighth of a slice.
    stride = max(SAMPLE_ROWS_PER_SLICE, 8 * lead_in)
    sample_size = min(
        SLICES_PER_TASK * get_shuffle_parallelism(df.sparkSession) * stride,
        MAX_SAMPLE_ROWS,
    )
    size = positions.count() if size is None else size
    position = F.struct(key, *order_by)
    key_window = Window.partitionBy(key).orderBy(*order_by)
    boundaries = sorted(
        positions.sample(sample_size / max(size, sample_size), seed=0)
        .select(
            F.col(key).alias("key"),
            F.row_number().over(key_window).alias("number"),
            F.to_json(position, _MICROSECOND_FORMATS).alias("start"),
            F.to_json(
                F.lag(position, lead_in).over(key_window), _MICROSECOND_FORMATS
            ).alias("lead_in"),
        )
        .filter(F.col("number") % stride == 0)
        .collect()
    )
    return _SliceBoundaries(
        positions.columns,
        positions.schema.simpleString(),
        {boundary.key for boundary in boundaries},
        [boundary.start for boundary in boundaries],
        [boundary.lead_in for boundary in boundaries],
    )


def _cumulative_frame(window: WindowSpec, offset: int = 0) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def with_trailing_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that read at most `lookback` preceding rows of the same key.

    `build_columns` receives the ordered window. Slices overlap, so only one shuffle is needed.
    """
    boundaries = _find_slice_boundaries(df, key, order_by, lead_in=lookback)
    return (
        boundaries.slice(df)
        .withColumn(
            _OVERLAP,
            F.explode(
                F.sequence(F.lit(0), boundaries.has_reached(boundaries.lead_ins))
            ),
        )
        .withColumn(_SLICE, F.col(_SLICE) + F.col(_OVERLAP))
        .withColumns(
            dict(build_columns(Window.partitionBy(key, _SLICE).orderBy(*order_by)))
        )
        .filter(F.col(_OVERLAP) == 0)
        .drop(_POSITION, _SLICE, _OVERLAP)
    )


def count_preceding(window: WindowSpec, lookback: int) -> Column:
    """Count the preceding rows, up to `lookback`. For use in `with_trailing_columns`."""
    return F.least(F.row_number().over(window) - 1, F.lit(lookback))


def sum_preceding(value: Column | str, window: WindowSpec, lookback: int) -> Column:
    """Sum the `lookback` preceding rows in `with_trailing_columns`; null for a key's first row.

    Spark recomputes a sliding frame for every row, so this subtracts two running sums instead.
    """
    sum_before_frame = F.sum(value).over(_cumulative_frame(window, -1 - lookback))
    return F.sum(value).over(_cumulative_frame(window, -1)) - F.coalesce(
        sum_before_frame, F.lit(0)
    )


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    size: int | None = None,
) -> DataFrame:
    """Add a running aggregate per key for each of `values`, including the current row.

    `agg_func` must be able to merge its partial results, as `sum`, `min` and `max` can. Each slice
    is seeded with a carry-in row holding the aggregate of the preceding slices. `size` is the
    approximate row count, for callers that can supply it more cheaply than a full count.
    """
    boundaries = _find_slice_boundaries(df, key, order_by, size=size)
    sliced = boundaries.slice(df).withColumns({**values, _OVERLAP: F.lit(False)})
    across_slices = _cumulative_frame(Window.partitionBy(key).orderBy(_SLICE))
    carry_in_rows = (
        sliced.filter(boundaries.is_cut())
        .groupBy(key, _SLICE)
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns({name: agg_func(name).over(across_slices) for name in values})
        .withColumns({_SLICE: F.col(_SLICE) + 1, _OVERLAP: F.lit(True)})
    )
    # Carry-in rows have nulls in the `order_by` columns, so they sort first.
    within_slice = _cumulative_frame(Window.partitionBy(key, _SLICE).orderBy(*order_by))
    return (
        sliced.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(within_slice) for name in values})
        .filter(~F.col(_OVERLAP))
        .drop(_POSITION, _SLICE, _OVERLAP)
    )


def with_running_counts(
    df: DataFrame, order_by: Sequence[Column | str], counts: Mapping[str, Column]
) -> DataFrame:
    """Add a global running total for each of `counts`, including the current row.

    Each task sums one range partition, offset by the totals of the preceding partitions. These
    are materialized first, since Spark would sample different range bounds on each evaluation.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_parallelism(df.sparkSession), *order_by
    )
    partitioned = materialize(
        partitioned.withColumns({**counts, _SLICE: F.spark_partition_id()})
    )
    totals = (
        partitioned.groupBy(_SLICE)
        .agg(*(F.sum(name).alias(name) for name in counts))
        .collect()
    )
    within_partition = _cumulative_frame(Window.partitionBy(_SLICE).orderBy(*order_by))

    def running_total(name: str) -> Column:
        partition_totals = {row[_SLICE]: row[name] for row in totals}
        offsets = accumulate(
            (
                partition_totals.get(n, 0)
                for n in range(max(partition_totals, default=0))
            ),
            initial=0,
        )
        return F.get(literal_array(offsets, "bigint"), _SLICE) + F.sum(name).over(
            within_partition
        )

    return partitioned.withColumns({name: running_total(name) for name in counts}).drop(
        _SLICE
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Set column `name` to consecutive row numbers sorted by `order_by`, starting at `after` + 1."""
    return with_running_counts(df, order_by, {name: F.lit(1)}).withColumn(
        name, F.col(name) + after
    )
