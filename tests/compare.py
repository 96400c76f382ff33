"""Helpers for comparing results against Spark or DuckDB output, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps DuckDB type names to their Spark equivalents. DuckDB widens integer sums to hugeint.
SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "hugeint": "bigint",
}


def open_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the source folder."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def rows_of(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as sorted tuples, ignoring floating-point noise in the sort order."""

    def sort_key(row: tuple) -> list:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return [
            *exact_values,
            *(f"{value:.6e}" for value in row if isinstance(value, float)),
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order: doubles to nine significant digits, all other values exactly."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that schema and rows match a DuckDB query. Surrogate keys and ``page`` are unspecified and ignored."""
    with open_duckdb(source_dir) as connection:
        expected = connection.sql(sql)
        ignored_columns = (
            "customer_key",
            "key_before",
            "order_key",
            "product_key",
            "seller_key",
            "zip_code_key",
            "page",
        )
        expected_types = (
            SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        )
        assert dict(actual.drop(*ignored_columns).dtypes) == dict(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_same_rows(actual.select(expected.columns), expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
