"""Helpers for comparing query results with their SQL definitions."""

from __future__ import annotations

from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.definitions import build_sql_definition
from tickframe.sources.tables import SCHEMAS, table_path

# Double columns that are part of the row key, so they are compared exactly and used as sort keys.
EXACT_DOUBLE_COLUMNS = ("strike",)


@cache
def _get_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'")
    return connection


def run_sql(folder: str, statement: str) -> pa.Table:
    return _get_duckdb_connection(str(folder)).sql(statement).to_arrow_table()


def run_sql_definition(folder: str, name: str) -> pd.DataFrame:
    """Run the SQL definition `name` against the tables in `folder`."""
    return run_sql(folder, build_sql_definition(name)).to_pandas()


def assert_matches_definition(actual_df: DataFrame, folder: str, name: str) -> None:
    assert_same_rows(actual_df.toArrow(), run_sql(folder, build_sql_definition(name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order, with doubles equal to about 1e-8."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(
        key=lambda f: pa.types.is_floating(f.type)
        and f.name not in EXACT_DOUBLE_COLUMNS
    )
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    np.testing.assert_array_equal(
        _to_numpy(actual.is_null()), _to_numpy(expected.is_null()), name
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(actual.value_lengths(), expected.value_lengths(), name)
        _assert_same_values(actual.flatten(), expected.flatten(), name)
        return
    actual = _to_numpy(actual.drop_null())
    expected = _to_numpy(expected.drop_null())
    if actual.dtype == float:
        np.testing.assert_allclose(
            actual, expected, 1e-8, 1e-8, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected, name)


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
