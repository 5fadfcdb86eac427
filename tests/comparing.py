"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
        return pa.table(conn.sql(sql).arrow())


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def index_by_key(result: DataFrame | pa.Table, *keys: str) -> dict:
    """Index the rows by the key columns, asserting that the key is unique."""
    rows = records(result)
    by_key = {
        (tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted so that small rounding errors do not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            str(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            f"{value:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted((tuple(row.values()) for row in records(result)), key=sort_key)


def close(left, right) -> bool:
    """Compare two values recursively, with a tolerance for floating-point error."""
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(close, left, right))
    return left == right


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the results have the same columns in order and the same rows in any order."""
    assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    assert [pair for pair in zip(actual_rows, expected_rows) if not close(*pair)][
        :3
    ] == []
