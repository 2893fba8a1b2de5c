"""Shared test helpers for comparing DataFrames, inspecting query plans and querying DuckDB."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

REVISION_SCHEMA = "record_id bigint, days double, revised_at timestamp_ntz, revision_id bigint, withdrawn boolean"
WEIGHT_SCHEMA = "term string, w_days double, w_low double, w_medium double, w_high double, w_critical double"

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    got, want = (sorted(map(tuple, side), key=_sort_key) for side in (rows, expected))
    assert len(got) == len(want), f"{len(got)} rows, not {len(want)}: {got[:5]}"
    for left, right in zip(got, want, strict=True):
        matches = len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert matches, f"{left} != {right}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    relation = connection.sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in relation.types
    ]
    expected_dtypes = list(zip(relation.columns, types, strict=True))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, relation.fetchall(), tolerance=1e-7)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
