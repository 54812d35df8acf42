"""Helpers for comparing Spark results with DuckDB results on the same tables."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, with naive UTC timestamps regardless of the session or system time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_to_naive_utc, row)) for row in zip(*columns)]


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: Sequence[object]) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, float_values


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-8, abs_tol=1e-8) or repr(
            found
        ) == repr(expected)
    return found == expected


def assert_same_rows(
    found: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicate counts, within floating-point tolerance."""
    found, expected = (
        list(rows) if ordered else sorted(rows, key=_sort_key)
        for rows in (found, expected)
    )
    for index, (left, right) in enumerate(zip(found, expected)):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"row {index}: {left} != {right}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(collect_rows(df), expected.fetchall(), ordered)
