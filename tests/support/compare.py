"""Helpers for comparing Spark results with DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyboard.schema import INPUT_TABLES


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect(config={"threads": 4})
    for table in INPUT_TABLES:
        path = Path(source_dir, f"{table.name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table.name} AS FROM '{files}'")
    return connection


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, sorted with nulls first."""
    rows = (tuple(record.values()) for record in collect_dicts(df))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> int:
    """Assert that the columns, types and rows match the SQL result, and return the row count."""
    actual = df.toArrow()
    assert_same_rows(actual, connect_duckdb(source_dir).sql(sql).to_arrow_table())
    return actual.num_rows


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that two tables are equal, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        value_pairs = zip(
            actual[name].to_pylist(), expected[name].to_pylist(), strict=True
        )
        for index, (actual_value, expected_value) in enumerate(value_pairs):
            assert _values_match(actual_value, expected_value), (
                f"{name}: {actual.slice(index, 1).to_pylist()} "
                f"instead of {expected.slice(index, 1).to_pylist()}"
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
