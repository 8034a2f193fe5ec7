"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from eventweir.schemas import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run ``query`` in DuckDB with each feed in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for feed in SCHEMAS:
            path = Path(data_dir, f"{feed}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(feed)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert all(
                map(_approx_equal, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    type_names = (
        "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
        for data_type in table.schema.types
    )
    return list(zip(table.column_names, type_names))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).columns
    normalized = (
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in columns
    )
    return list(zip(*(column.to_pylist() for column in normalized)))


def _approx_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected
