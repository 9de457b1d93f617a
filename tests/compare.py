"""Helpers for comparing query results against reference SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    return connect(data_dir).sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats match to nine digits."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual_pdf, expected_pdf = (
        table.sort_by(sort_keys).to_pandas(integer_object_nulls=True)
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual_pdf[exact_cols], expected_pdf[exact_cols], check_exact=True
    )
    pd.testing.assert_frame_equal(
        actual_pdf.drop(columns=exact_cols),
        expected_pdf.drop(columns=exact_cols),
        rtol=1e-9,
        atol=1e-13,
    )


def _normalize_table(table: pa.Table) -> pa.Table:
    def normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_list(column.type):
            return pc.binary_join(column.cast(pa.list_(pa.string())), "|")
        return column

    return pa.table(
        [normalize_column(column) for column in table.columns], table.column_names
    )
