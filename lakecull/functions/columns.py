"""Small helpers for naming and combining columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def as_names(names: str | Sequence[str]) -> tuple[str, ...]:
    """Normalize a name or a sequence of names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


def as_column(column: str | Column) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def explode_distinct(*columns: str | Column) -> Column:
    """Explode the columns into one row each, replacing values that duplicate an earlier column with null."""
    first, *rest = values = [as_column(column) for column in columns]
    deduplicated = (
        F.when(value.isin(values[:i]), None).otherwise(value)
        for i, value in enumerate(rest, start=1)
    )
    return F.explode(F.array(first, *deduplicated))


def choice_at(index: str | Column, choices: Sequence[str | int]) -> Column:
    """Return the choice at a zero-based index, to map the integer codes used in shuffles back to names."""
    return F.get(F.lit(list(choices)), as_column(index))
