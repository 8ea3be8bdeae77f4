"""Compare Spark results with DuckDB reference results computed from the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterlake.sources.tables import SCHEMAS


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load every input table from ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = f"{data_dir}/{table}.parquet"
        connection.execute(
            f"CREATE TABLE {table} AS SELECT * FROM read_parquet(?)", [path]
        )
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point summation error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert pc.is_null(actual_col).equals(
            pc.is_null(expected_col)
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def assert_matches_sql(actual_df: DataFrame, connection, query: str) -> None:
    assert_same_table(actual_df.toArrow(), connection.sql(query).to_arrow_table())
