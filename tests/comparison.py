"""Helpers for comparing Spark results against DuckDB reference queries."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelpulse.sources.tables import TABLE_SCHEMAS, table_path


def data_folder(name: str) -> str:
    """Return the path of a test dataset, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow with timezone-naive UTC timestamps, to match DuckDB's output."""
    table = df.toArrow()
    naive_type = pa.timestamp("us")
    types = [
        naive_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_values, expected_values = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_values}, expected {expected_values}"
            )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-11, atol=1e-12, err_msg=name
        )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same rows as the result of a DuckDB statement."""
    assert_same_rows(to_arrow(df), run_sql(statement, data_dir))
