"""Row filters that limit the scope of a purge. All are pushed down to the scan and exclude nulls."""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame

from lakecull.functions.columns import as_column
from lakecull.functions.times import TimestampLike, in_open_window


def filter_tenant(df: DataFrame, column: str, tenant: Any) -> DataFrame:
    """Return the rows that belong to the given tenant."""
    return df.where(as_column(column) == tenant)


def filter_open_window(
    df: DataFrame, column: str, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return the rows with a timestamp strictly between ``start`` and ``end``."""
    return df.where(in_open_window(column, start, end))


def filter_flag(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the flag column is true."""
    return df.where(as_column(column))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is not null."""
    return df.where(as_column(column).isNotNull())


def filter_scope(df: DataFrame, *predicates: Column | str | None) -> DataFrame:
    """Return the rows that satisfy all predicates. ``None`` predicates are ignored."""
    return reduce(
        DataFrame.where,
        (predicate for predicate in predicates if predicate is not None),
        df,
    )
