"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb

TABLES = ("card_transactions", "transaction_feed", "transaction_csv_lines")

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir):
    """Return a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def _sort_key(row):
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        repr(exact_values),
        [f"{value:.6g}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _same_value(column, actual, expected):
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    # When a mean is rounded to two decimal places, an exact tie may round either way.
    is_rounded_mean = column.startswith("avg_") and (
        round(actual, 2),
        round(expected, 2),
    ) == (actual, expected)
    return math.isclose(
        actual, expected, rel_tol=1e-10, abs_tol=0.010001 if is_rounded_mean else 1e-9
    )


def assert_same_rows(columns, actual, expected, ordered=False):
    """Assert that both lists contain the same rows, allowing for floating-point summation error."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        differences = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _same_value(name, *pair)
        }
        assert (
            not differences
        ), f"(actual, expected) differ: {differences} in {actual_row[:4]}"


def assert_same_frames(actual_df, expected_df):
    """Assert that two DataFrames have the same columns, types and rows."""
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df.columns, actual_df.collect(), expected_df.collect())


def assert_matches_sql(df, sql, data_dir, rows=None):
    """Assert that a DataFrame matches a query's columns, types and rows, and its row order if it ends in ORDER BY."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        assert df.dtypes == list(
            zip(result.columns, types)
        ), f"{df.dtypes} != {list(zip(result.columns, types))}"
        ordered = bool(re.search(r"ORDER BY (?:[\w, ]|\(\w+\))+$", sql))
        assert_same_rows(
            df.columns,
            df.collect() if rows is None else rows,
            result.fetchall(),
            ordered,
        )
