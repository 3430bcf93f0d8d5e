"""Helpers for comparing a job's result with its reference SQL."""

from __future__ import annotations

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerlens.catalog import JOBS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_reference_sql(job_name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling `_sql` module, if any."""
    module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _sort_rows(rows: list) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = (value for value in row if not isinstance(value, float))
        return [(value is None, value) for value in non_floats]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> int:
    """Assert that column names, types and rows match, ignoring row order. Return the row count."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        assert result.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        expected_rows = _sort_rows(expected.fetchall())
    actual_rows = _sort_rows(result.collect())
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, row, expected_row)), (row, expected_row)
    return len(actual_rows)


def collect_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows((result.select(*columns) if columns else result).collect())


def collect_values(result: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(result, column)]
