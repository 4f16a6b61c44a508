"""Order-insensitive DataFrame assertions. Doubles are compared with a tolerance, all other values exactly."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from townledger import schemas

_SPARK_TYPES = {"varchar": "string", "varchar[]": "array<string>", "integer": "int"}


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view over each raw table's Parquet file or directory."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    assert actual.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    assert_rows_equal(actual, expected.fetchall())


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (actual.collect(), expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _rows_approx_equal(left, right)
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) if isinstance(value, str | list | bytes) else f"{value:.2f}"
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right)
    )
