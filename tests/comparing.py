"""Compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from obsflow.queries.sql import load_statement
from obsflow.sources.dataset import TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table present in the dataset."""
    connection = duckdb.connect(
        config={"memory_limit": "6GB", "max_temp_directory_size": "0GB"}
    )
    for table_name in TABLES:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with exact-valued columns first, so floating-point error cannot reorder rows."""
    exact_key = [
        str(value) for value in row if not isinstance(value, float | list | None)
    ]
    approx_key = [
        f"{value + 0.0:.5g}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
    return exact_key, approx_key


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(load_statement(query_name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(collect_rows(df), expected.fetchall())
