"""Helpers for comparing job output with independently computed expected rows."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from streetledger.schemas import TABLES


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with database(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(_normalise_value(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalise_value(item) for item in value)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return value


def collect_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as nested tuples, preserving their order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [_normalise_value(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    return tuple(f"{v + 0.0:.9g}" if isinstance(v, float) else repr(v) for v in row)


def _approx_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for a, b in zip(actual_rows, expected_rows, strict=False):
        assert a == b or (
            len(a) == len(b) and all(map(_approx_equal, a, b))
        ), f"got {a}, expected {b}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same columns and rows as a DuckDB query against `data_dir`."""
    expected = query(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output for `df`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
