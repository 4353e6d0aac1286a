"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from timegrid.schemas import INPUT_TABLES, STORE_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection in UTC with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for spec in (*INPUT_TABLES, *STORE_TABLES):
        path = Path(data_dir, f"{spec.name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(spec.name)
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, comparing floats with a small tolerance."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(column.type) for column in actual.columns] == [
        _normalize_type(column.type) for column in expected.columns
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        if not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{name}: {actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )
