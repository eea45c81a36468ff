"""Helpers for timezone-naive timestamps. All are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakecull.functions.columns import as_column

TimestampLike = str | date | datetime

UNKNOWN_MONTH = "unknown"


def parse_timestamp(moment: TimestampLike) -> datetime:
    """Parse an ISO date or timestamp. A date without a time is interpreted as the start of that day."""
    parsed = datetime.fromisoformat(str(moment))
    if parsed.tzinfo is not None:
        raise ValueError(f"{moment} has a time zone, but the tables' times have none")
    return parsed


def timestamp_sql(moment: TimestampLike) -> str:
    """Format a timestamp as a SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{parse_timestamp(moment).isoformat()}'"


def timestamp_literal(moment: TimestampLike) -> Column:
    """Return a timestamp literal that supports predicate pushdown."""
    return F.expr(timestamp_sql(moment))


def in_open_window(
    column: str | Column, after: TimestampLike, before: TimestampLike
) -> Column:
    """Return true for timestamps between ``after`` and ``before``, both exclusive."""
    ts = as_column(column)
    return (ts > timestamp_literal(after)) & (ts < timestamp_literal(before))


def truncate_to_hour(column: str | Column) -> Column:
    """Truncate to the hour. ``date_trunc`` would shift timestamps that fall in a DST gap of the session time zone."""
    ts = as_column(column)
    return F.timestamp_add("HOUR", F.hour(ts), ts.cast("date").cast("timestamp_ntz"))


def month_label(column: str | Column) -> Column:
    """Format a timestamp as year and month, e.g. ``2023-08``, or return ``unknown`` if it is null."""
    ts = as_column(column)
    return F.when(ts.isNull(), UNKNOWN_MONTH).otherwise(
        F.format_string("%04d-%02d", F.year(ts), F.month(ts))
    )
