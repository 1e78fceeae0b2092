"""Helpers for running a query's reference SQL in DuckDB and comparing results."""

import importlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.plans.catalog import QUERIES


def get_reference_sql(name):
    """Return the reference SQL for a query, or None if it has none."""
    module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(module, f"{name.upper()}_SQL", None)


def run_sql(statement, folder):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert [str(dtype) for dtype in actual.schema.types] == [
        str(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in actual.column_names if name not in exact_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols + float_cols:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in float_cols:
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~matches
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\ninstead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def assert_matches_statement(spark, name, folder):
    assert_same_table(
        QUERIES[name](spark, str(folder)).toArrow(),
        run_sql(get_reference_sql(name), folder),
    )
