"""Assertion helpers that compare job output with expected rows or a reference SQL query."""

import math
from pathlib import Path

import duckdb

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "INTEGER[]": "array<int>"}


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows(df, expected) -> None:
    """Assert that ``df`` contains exactly the expected rows, ignoring order and floating-point rounding."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, query: str, data_dir: str) -> int:
    """Assert that ``df`` matches the schema and rows of a DuckDB query, and return the row count."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(query)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        expected = result.fetchall()
    assert_rows(df, expected)
    return len(expected)


def _sort_key(row: tuple) -> str:
    return repr(
        [float(f"{value:.6g}") if isinstance(value, float) else value for value in row]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
