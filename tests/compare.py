"""Helpers for comparing a Spark result with a DuckDB query or with expected rows."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("repo_events", "incoming_events", "archive_lines", "estimate_requests")


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row.values()) for row in records(result)]


def assert_rows(result: DataFrame, expected: list[tuple]) -> None:
    """Assert that the result has exactly these rows, in any order, within float tolerance."""
    actual_rows = sorted(collect_tuples(result), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result matches the DuckDB query's column names, column types and rows."""
    expected = run_duckdb(query, data_dir)
    assert result.dtypes == [
        (field.name, _spark_type(field.type)) for field in expected.schema
    ]
    assert_rows(result, collect_tuples(expected))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _spark_type(arrow_type: pa.DataType) -> str:
    arrow_to_spark = {
        "int32": "int",
        "int64": "bigint",
        "bool": "boolean",
        "date32": "date",
    }
    type_name = str(arrow_type).partition("[")[0]
    return arrow_to_spark.get(type_name, type_name)
