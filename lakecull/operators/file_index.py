"""A data-skipping index from keys to the store files that contain them, so that a small purge opens few files.

Parquet min/max statistics only prune files sorted by the filter column. A table is sorted by at most one column, but a
purge filters on several. The index is a regular table that stores each file's integer keys as bitmaps, sorted by key,
and is queried with a join. Even a hot key that appears in a third of the rows takes only one bit per file.

Files are immutable, so entries never become invalid. Unindexed files are always scanned, so a stale index affects
performance but never correctness.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from hashlib import md5
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakecull.concurrency import for_each
from lakecull.errors import DestinationError, SchemaError
from lakecull.functions.columns import as_column
from lakecull.operators.bitmaps import BITS, WORD, pack
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.keys import KEY
from lakecull.operators.lookup import lookup
from lakecull.plans.model import Plan
from lakecull.sources.files import plain_path, check_no_path_overlap
from lakecull.sources.tables import Tables
from lakecull.sources.versions import (
    FILE,
    Append,
    Change,
    Replace,
    Version,
    open_version,
)

# Position of a column in its table's list of indexed columns.
_POSITION_COLUMN = "_place"


class FileIndex:
    """A file index stored in a folder. It is empty until the first refresh."""

    def __init__(self, spark: SparkSession, folder: str):
        self._stored = open_version(spark, folder)
        if self._stored.number and "indexed" not in self._stored.notes:
            raise DestinationError(f"{folder} is a store, but no index")

    def refresh(
        self, version: Version, columns_by_table: Mapping[str, Iterable[str]]
    ) -> dict[str, int]:
        """Index the given integer columns of each table and return the number of files read per table.

        The refresh is incremental unless the columns have changed or most indexed files are no longer in the table, in
        which case its index is rebuilt. All tables commit atomically, so an interruption leaves the index unchanged.
        """
        check_no_path_overlap(
            version.spark, self._stored.folder, version.tables.folders()
        )
        index_columns = {
            table.lower(): sorted(set(map(str.lower, columns)))
            for table, columns in columns_by_table.items()
        }
        updates = for_each(
            version.spark,
            index_columns,
            lambda table: self._update(version, table, index_columns[table]),
        )
        if changes := {
            table: change for table, (change, _, _) in updates.items() if change
        }:
            coverage = {
                table: table_coverage
                for table, (_, table_coverage, _) in updates.items()
            }
            self._stored = self._stored.commit(
                changes, indexed=self._coverage | coverage
            )
        return {table: files_read for table, (_, _, files_read) in updates.items()}

    def candidates(
        self,
        version: Version,
        table: str,
        key_filters: Sequence[tuple[str, Materialized]],
    ) -> list[str]:
        """Return the table's files that may contain a row matching any of the ``(column, keys)`` filters.

        The result is exact for indexed files. String keys and unindexed columns disable pruning.
        """
        files = version.files(table)
        coverage = self._covered(table)
        positions = {
            column: position for position, column in enumerate(coverage["columns"])
        }
        if not all(
            column.lower() in positions and _is_integer(keys.rows, KEY)
            for column, keys in key_filters
        ):
            return files
        pruned_hashes = set(coverage["files"]) - self._holding(
            table, [(positions[column.lower()], keys) for column, keys in key_filters]
        )
        return [file for file in files if _hash_path(file) not in pruned_hashes]

    def tables(self, version: Version) -> Tables:
        """Return the version's tables, configured so that a plan's reference lookups read only candidate files."""

        def read_candidate_files(
            table: str, columns: Sequence[str], keys: Materialized
        ) -> DataFrame:
            return version.located(
                table,
                self.candidates(version, table, [(column, keys) for column in columns]),
            ).drop(FILE)

        indexed_tables = (
            table
            for table in self._coverage
            if table in version.entries and not version.holds_upserts(table)
        )
        return version.tables.with_finders(
            {table: partial(read_candidate_files, table) for table in indexed_tables}
        )

    @property
    def _coverage(self) -> dict[str, dict[str, Any]]:
        return self._stored.notes.get("indexed", {})

    def _covered(self, table: str) -> dict[str, Any]:
        """Return a table's indexed ``columns`` and the path hashes of its indexed ``files``."""
        return self._coverage.get(table, {"columns": [], "files": []})

    def _update(
        self, version: Version, table: str, columns: list[str]
    ) -> tuple[Change | None, dict[str, Any], int]:
        """Return the change to a table's index entries, the resulting coverage, and the number of files to read."""
        if not columns or not all(
            _is_integer(version.tables[table], column) for column in columns
        ):
            raise SchemaError(
                f"an index of {table} needs one or more integer columns, not {columns}"
            )
        files_by_hash = {_hash_path(file): file for file in version.files(table)}
        coverage = self._covered(table)
        indexed_hashes = set(coverage["files"])
        is_incremental = coverage["columns"] == columns and 2 * len(
            indexed_hashes & files_by_hash.keys()
        ) >= len(indexed_hashes)
        indexed_hashes = indexed_hashes if is_incremental else set()
        new_files = [
            file
            for path_hash, file in files_by_hash.items()
            if path_hash not in indexed_hashes
        ]
        if is_incremental and not new_files:
            return None, coverage, 0
        change = (Append if is_incremental else Replace)(
            _entries(version.located(table, new_files), columns)
        )
        return (
            change,
            {
                "columns": columns,
                "files": sorted(indexed_hashes | files_by_hash.keys()),
            },
            len(new_files),
        )

    def _holding(
        self, table: str, key_filters: Sequence[tuple[int, Materialized]]
    ) -> set[str]:
        """Return the path hashes of indexed files that contain any of the keys. Entries outside the key range are skipped."""
        if not (
            key_filters := [
                (position, keys) for position, keys in key_filters if keys.count
            ]
        ):
            return set()
        keys_df = union_all(
            keys.rows.selectExpr(
                f"bigint({KEY}) AS {KEY}", f"{position} AS {_POSITION_COLUMN}"
            )
            for position, keys in key_filters
        )
        bitmaps = freeze(
            pack(keys_df, KEY, _POSITION_COLUMN).withColumnRenamed(BITS, "_wanted"),
            low=F.min(WORD),
            high=F.max(WORD),
        )
        in_range = F.col(WORD).between(
            bitmaps.measures["low"], bitmaps.measures["high"]
        )
        entries_df = self._stored.tables[table].where(
            F.col(_POSITION_COLUMN).isin([position for position, _ in key_filters])
            & in_range
        )
        matched_df = lookup(
            entries_df, bitmaps, [WORD, _POSITION_COLUMN], "inner"
        ).where(f"({BITS} & _wanted) <> 0")
        return {
            _hash_path(file) for (file,) in matched_df.select(FILE).distinct().collect()
        }


def get_indexable_columns(tables: Tables, plan: Plan) -> dict[str, list[str]]:
    """Return the plan's integer join key columns by table, omitting tables that have none."""

    def get_integer_key_columns(table: str) -> list[str]:
        key_columns = (
            column
            for column in plan.key_columns(table)
            if tables.has_column(table, column)
        )
        return [column for column in key_columns if _is_integer(tables[table], column)]

    return {
        table: columns
        for table, columns in for_each(
            tables.spark, tables, get_integer_key_columns
        ).items()
        if columns
    }


def _entries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    key_array = F.array(*(as_column(column).cast("bigint") for column in columns))
    keys_df = df.select(
        FILE, F.posexplode(key_array).alias(_POSITION_COLUMN, KEY)
    ).where(f"{KEY} IS NOT NULL")
    return pack(keys_df, KEY, _POSITION_COLUMN, FILE).orderBy(_POSITION_COLUMN, WORD)


def _is_integer(df: DataFrame, column: str) -> bool:
    return isinstance(df.select(as_column(column)).schema[0].dataType, IntegralType)


def _hash_path(path: str) -> str:
    return md5(plain_path(path).encode()).hexdigest()
