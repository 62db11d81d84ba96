"""Shared test helpers for querying source tables in DuckDB and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        ).fetchall()
    return connection


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual, expected = Counter(actual), Counter(expected)
    extra, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    rows_match = len(extra) == len(missing) and all(map(_nearly_equal, extra, missing))
    assert (
        rows_match
    ), f"{len(extra)} surplus rows, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Check column names, types and rows against a SQL statement, and return the number of rows."""
    expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    expected = connection.execute(sql).fetchall()
    assert_same_rows(collect_row_counts(df), expected)
    return len(expected)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _nearly_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
