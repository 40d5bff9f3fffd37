"""Helpers for comparing Spark output with expected results from DuckDB or plain Python."""

from collections import Counter
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from shotspark import schemas
from shotspark.catalog import discover_jobs


def get_reference_sql(job_name):
    """Return the job's reference query from its package's ``sql`` module, or None if it has none."""
    module_name = discover_jobs()[job_name].__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(sql, input_dir):
    """Run a DuckDB query over the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sort_table(table):
    non_float_columns = [
        f.name for f in table.schema if not pa.types.is_floating(f.type)
    ]
    float_columns = [
        name for name in table.schema.names if name not in non_float_columns
    ]
    return table.sort_by(
        [(name, "ascending") for name in non_float_columns + float_columns]
    )


def assert_same_table(actual, expected):
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.schema.names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    actual_counts, expected_counts = (
        Counter(repr(tuple(row)) for row in rows) for rows in (df.collect(), expected)
    )
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        actual_counts == expected_counts
    ), f"unexpected rows: {unexpected}; absent rows: {missing}"


def get_physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
