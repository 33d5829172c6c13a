"""Helpers for comparing Spark results with DuckDB queries by column names, types and values."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run the query in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query).arrow())


def table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return [non_float_keys, [value for value in row if isinstance(value, float)]]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_rows(df: DataFrame, expected: list[tuple], ordered: bool = False) -> None:
    assert_same_rows([tuple(row) for row in df.collect()], expected, ordered)


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, ordered: bool = False
) -> None:
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(table_to_tuples(actual), table_to_tuples(expected), ordered)


def assert_uniform(samples: list, choices: set) -> None:
    """Assert that every choice occurs, within six standard deviations of its expected count."""
    counts = Counter(samples)
    probability = 1 / len(choices)
    tolerance = 6 * math.sqrt(len(samples) * probability * (1 - probability))
    assert counts.keys() == choices
    assert all(
        abs(count - len(samples) * probability) <= tolerance
        for count in counts.values()
    ), counts
