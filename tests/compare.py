"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_stdout_lock = Lock()


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(list(columns)) if columns else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        exact_values = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | None)
        ]
        rounded_values = [
            (value is not None, round(value or 0, 5))
            for value in row
            if isinstance(value, float | None)
        ]
        return [value is None for value in row], exact_values, rounded_values

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_duckdb_query(query, data_dir)
    assert actual.column_names == expected.column_names
    assert_rows_equal(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Capture the physical plan from ``explain``. The lock is needed because jobs write from multiple threads."""
    with _stdout_lock, redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
