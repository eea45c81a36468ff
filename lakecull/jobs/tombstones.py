"""Soft-delete vendors as soon as they are listed, and physically remove their rows later in a single compaction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.functions.times import TimestampLike, timestamp_literal, timestamp_sql
from lakecull.jobs.request import VENDOR_NUMBER, Request
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import anti_join
from lakecull.operators.keys import KEY
from lakecull.operators.lookup import lookup
from lakecull.plans.registry import MONITOR_CHILD, VENDOR, VENDOR_CHILD
from lakecull.sources.snapshot import write_snapshot
from lakecull.sources.tables import Tables
from lakecull.sources.versions import Append, open_version

TOMBSTONE_SCHEMA = {"vendor_id": "bigint", "hidden_from": "timestamp_ntz"}

# The vendor id column of each table that tombstones apply to.
_VENDOR_KEY_BY_TABLE = {
    VENDOR: "id",
    VENDOR_CHILD: "clientownedvendor_id",
    MONITOR_CHILD: "clientownedvendor_id",
}
_TABLE_NAME = "tombstones"


class Tombstones:
    """Timestamped soft-delete markers, stored in a separate folder, that hide rows without rewriting the tables."""

    def __init__(self, tables: Tables, folder: str):
        self._tables = tables
        self._version = open_version(tables.spark, folder)
        self._earliest: Materialized | None = None

    def add(self, request: Request) -> None:
        """Add a tombstone for each request target, effective from the earliest ``received_at`` of its vendor number."""
        first_received = request.numbers.groupBy(VENDOR_NUMBER).agg(
            F.min("received_at").alias("hidden_from")
        )
        tombstones = first_received.join(
            request.targets.as_side, VENDOR_NUMBER
        ).selectExpr("covid AS vendor_id", "hidden_from")
        self._version, self._earliest = (
            self._version.commit({_TABLE_NAME: Append(tombstones)}),
            None,
        )

    def _marks(self) -> Materialized:
        if self._earliest is None:
            tombstones = self._version.table_or_empty(
                _TABLE_NAME, TOMBSTONE_SCHEMA
            ).withColumnRenamed("vendor_id", KEY)
            self._earliest = freeze(
                tombstones.groupBy(KEY).agg(F.min("hidden_from").alias("hidden_from"))
            )
        return self._earliest

    def visible(self, as_of: TimestampLike) -> Tables:
        """Return the tables without the rows soft-deleted at or before ``as_of``."""
        hidden_keys = (
            self._marks()
            .where(F.col("hidden_from") <= timestamp_literal(as_of))
            .select(KEY)
        )
        views = {
            table: partial(anti_join, self._tables[table], column, hidden_keys)
            for table, column in _VENDOR_KEY_BY_TABLE.items()
        }
        return self._tables.updated(views)

    def compact(self, as_of: TimestampLike, destination: str) -> Tables:
        """Write the rows visible at ``as_of`` to a new snapshot of the affected tables."""
        return write_snapshot(
            self.visible(as_of).only(*_VENDOR_KEY_BY_TABLE), destination
        )

    def history(self, timestamps: Sequence[TimestampLike]) -> DataFrame:
        """Return ``rows_hidden`` and ``rows_visible`` per ``as_of`` timestamp and table, scanning each table once."""
        counts_sql = ", ".join(
            f"struct({timestamp} AS as_of, count_if(hidden_from <= {timestamp}) AS rows_hidden)"
            for timestamp in map(timestamp_sql, timestamps)
        )
        table_counts = union_all(
            lookup(df, self._marks(), {column: KEY}).selectExpr(
                f"'{table}' AS table_name",
                "count(*) AS size",
                f"array({counts_sql}) AS counts",
            )
            for (table, column), df in zip(
                _VENDOR_KEY_BY_TABLE.items(), self._tables.fetch(*_VENDOR_KEY_BY_TABLE)
            )
        )
        return table_counts.selectExpr(
            "table_name", "size", "inline(counts)"
        ).selectExpr(
            "as_of", "table_name", "rows_hidden", "size - rows_hidden AS rows_visible"
        )
