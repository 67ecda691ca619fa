"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb

from forgepulse import schemas


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]


def assert_rows(result, expected, ordered=False):
    """Assert that ``result`` has the ``expected`` rows, within floating-point tolerance."""
    actual, expected = collect_rows(result), [tuple(row) for row in expected]
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, data_dir, sql, ordered=False):
    expected = run_sql(data_dir, sql)
    assert (
        result.columns == expected.column_names
    ), f"{result.columns} != {expected.column_names}"
    assert_rows(result, collect_rows(expected), ordered)


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted
