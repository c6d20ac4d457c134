"""Assertions that compare DataFrames with expected rows or DuckDB query results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from footfall.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def _flatten(value) -> list:
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        [item for part in value for item in _flatten(part)]
        if isinstance(value, tuple | list)
        else [value]
    )


def _sort_key(row: list) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows, expected_rows = (
        sorted(map(_flatten, rows), key=_sort_key)
        for rows in (actual.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    columns, rows = run_sql(statement, data_dir)
    assert (
        actual.columns == columns
    ), f"got columns {actual.columns}, expected {columns}"
    assert_rows(actual, rows)
