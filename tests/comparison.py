"""Helpers for comparing DataFrames with expected rows or DuckDB results, ignoring row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fundtally.schemas import TABLE_SCHEMAS


def run_sql(query: str, store_path: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a folder store and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(store_path, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [
        tuple(
            (
                value.replace(tzinfo=None) - value.utcoffset()
                if isinstance(value, datetime)
                else value
            )
            for value in row
        )
        for row in zip(*columns)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates. Doubles are compared with a tolerance."""
    is_double = [data_type == "double" for _, data_type in df.dtypes]
    sort_indices = sorted(range(len(is_double)), key=is_double.__getitem__)

    def sort_key(row: tuple) -> list:
        return [
            (row[index] is not None, row[index] if row[index] is not None else 0)
            for index in sort_indices
        ]

    actual = sorted(collect_rows(df), key=sort_key)
    for actual_row, expected_row in zip(actual, sorted(expected, key=sort_key)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, store_path: str) -> None:
    expected_columns, expected_rows = run_sql(query, store_path)
    assert df.columns == expected_columns, f"{df.columns} is not {expected_columns}"
    assert_rows_equal(df, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output. After an action, it includes adaptive query execution changes."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
