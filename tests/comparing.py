"""Compare Spark results with DuckDB results and plain Python values, as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lakecull import Tables
from lakecull.concurrency import for_each


def mark_slow(*cases) -> list:
    """Mark parametrized test cases as slow, so that they run only in the full suite."""
    return [pytest.param(case, marks=pytest.mark.slow) for case in cases]


def hashable(value):
    if isinstance(value, dict):
        return tuple(map(hashable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to tuples and count the occurrences of each."""
    return Counter(
        map(hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def values(df: DataFrame, column: str | None = None) -> list:
    """Collect the values of a column (the first by default), sorted with nulls last."""
    collected = [row[0] for row in df.select(column or df.columns[0]).collect()]
    return sorted(collected, key=lambda value: (value is None, value))


def run_sql(sql: str, data_dir: str):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:5]}; {len(missing)} missing: {missing[:5]}"


def assert_same_tables(
    actual: Tables, expected: Mapping[str, DataFrame | Iterable]
) -> None:
    """Assert that each actual table has the same rows as the expected table of the same name."""
    assert len(actual) > 0
    for_each(
        actual.spark,
        actual,
        lambda name: assert_same_rows(actual[name], expected[name]),
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert (
        result.schema.simpleString() == schema.simpleString()
    ), f"expected {schema.simpleString()}"
    assert_same_rows(result.toArrow().to_pylist(), expected.to_pylist())
