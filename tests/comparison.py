"""Helpers for running DuckDB SQL on a data directory and comparing results regardless of row order."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value + 1e-11 * math.pi, 7))
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, datetime):
        return (1, value.astimezone(timezone.utc))
    return (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def to_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of tuples to sorted tuples, comparing timestamps in UTC."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows in any order, counting duplicates and comparing doubles to nine digits."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _values_equal(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} and {len(expected)} rows differ: {mismatches[:2]}"
    assert len(actual) == len(
        expected
    ), f"Extra: {actual[len(expected) :][:2]}, missing: {expected[len(actual) :][:2]}"
