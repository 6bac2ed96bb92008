"""Helpers for reading tables outside Spark and for comparing results."""

import hashlib
import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyarrow import csv


def read_table_rows(data_dir, name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_split_bucket(*key):
    """Return the hash bucket (0-9) that the deterministic split assigns to a key."""
    return int(hashlib.md5(":".join(map(str, key)).encode()).hexdigest()[:4], 16) % 10


def write_lines(file, *lines):
    """Write lines to a text file, creating its directory if needed, and return its path."""
    file.parent.mkdir(exist_ok=True)
    file.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(file)


def export_csv(data_dir, name, output_dir, **column_renames):
    """Export a Parquet table to CSV, optionally renaming columns, and return the file path."""
    table = pq.read_table(f"{data_dir}/{name}.parquet").rename_columns(column_renames)
    csv.write_csv(table, output_dir / f"{name}.csv")
    return str(output_dir / f"{name}.csv")


def run_sql(data_dir, query):
    """Run a DuckDB query over a directory of Parquet tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        return conn.sql(query).to_arrow_table()


def as_tuples(table):
    """Return the rows of an Arrow table as tuples."""
    return [tuple(row.values()) for row in table.to_pylist()]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0, 0) if value is None else (1, value)


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df, expected):
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = sorted((tuple(row) for row in df.collect()), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_rows(df, as_tuples(expected))


def get_physical_plan(df):
    """Return a DataFrame's executed physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
