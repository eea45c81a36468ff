"""Historical table snapshots from which purged rows can be permanently erased."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.concurrency import for_each
from lakecull.errors import DestinationError, UnfinishedErasureError
from lakecull.functions.times import TimestampLike, parse_timestamp, timestamp_literal
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import Materialized
from lakecull.operators.joins import anti_join, semi_join
from lakecull.operators.keys import Keys, freeze_keys
from lakecull.operators.summaries import (
    select_with_table_name,
    count_and_checksum_exprs,
)
from lakecull.sources.files import (
    FileSystem,
    OwnedFolders,
    join_path,
    check_no_path_overlap,
)
from lakecull.sources.tables import Tables
from lakecull.sources.versions import VERSIONS_FOLDER, Replace, Version, open_version

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


class SnapshotHistory:
    """A folder of snapshots, with one set of tables per timestamp. Each table's first column is its id.

    Erasure commits each snapshot's rewritten tables atomically, so an interrupted run leaves every snapshot readable
    and a rerun completes it. Superseded files are then deleted only if this instance wrote them. Pre-existing files
    are never deleted: ``erase`` raises ``UnfinishedErasureError`` listing those folders for their owner to delete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._own = OwnedFolders(self._files)

    def store(self, as_of: TimestampLike, tables: Tables) -> None:
        """Store the tables as a new snapshot at ``as_of``."""
        check_no_path_overlap(self._spark, self._folder, tables.folders())
        version = self._version(as_of)
        if version.number:
            raise DestinationError(
                f"{self._folder} already has a version as of {as_of}"
            )
        self._commit(
            version,
            dict(zip(tables, tables.fetch(*tables))),
            erased=dict.fromkeys(tables, 0),
        )

    def moments(self) -> list[datetime]:
        """Return the timestamps of the committed snapshots in chronological order."""
        return [as_of for as_of in self._begun() if self._version(as_of).number]

    def tables(self, as_of: TimestampLike) -> Tables:
        """Return the tables of the snapshot at ``as_of``."""
        return self._version(as_of).tables

    def erase(self, ids_by_table: Mapping[str, Keys]) -> DataFrame:
        """Delete the rows with the given ids from every snapshot and return ``totals``.

        Tables without matching rows are not rewritten, so erasure is idempotent. Returns only if no stored file can
        still contain an erased row. Otherwise, raises ``UnfinishedErasureError`` after all snapshots have been
        updated; a retry succeeds once the folders listed in the error have been deleted.
        """
        materialized_ids = for_each(
            self._spark, ids_by_table, lambda table: freeze_keys(ids_by_table[table])
        )
        for_each(
            self._spark, self.moments(), partial(self._erase_from, materialized_ids)
        )
        for folder in self.superseded():
            self._own.discard(folder)
        if remaining_folders := self.superseded():
            raise UnfinishedErasureError(remaining_folders)
        return self.totals()

    def totals(self) -> DataFrame:
        """Return row counts before and after all erasures, and the sum of remaining ids, per snapshot and table."""
        summary_dfs = []
        for as_of in self.moments():
            version = self._version(as_of)
            for name, df in version.tables.items():
                exprs = (
                    f"{version.notes['erased'][name]}L AS rows_deleted",
                    *count_and_checksum_exprs(version.tables, name),
                )
                summary_dfs.append(
                    select_with_table_name(name, df, *exprs).withColumn(
                        "as_of", timestamp_literal(as_of)
                    )
                )
        rows_before = F.expr("rows_after + rows_deleted AS rows_before")
        return union_all(summary_dfs).select(
            "as_of",
            "table_name",
            rows_before,
            "rows_deleted",
            "rows_after",
            "surviving_id_sum",
        )

    def superseded(self) -> list[str]:
        """List the folders that no snapshot references, left by replaced tables or interrupted writes."""
        folders = []
        for version in map(self._version, self._begun()):
            in_use = {
                folder
                for entry in version.entries.values()
                for folder in entry["folders"]
            }
            for table in set(self._files.names(version.folder)) - {VERSIONS_FOLDER}:
                table_folders = (
                    join_path(table, name)
                    for name in self._files.names(join_path(version.folder, table))
                )
                folders += [
                    join_path(version.folder, folder)
                    for folder in table_folders
                    if folder not in in_use
                ]
        return sorted(folders)

    def _begun(self) -> list[datetime]:
        """Return the timestamps of all snapshot folders, including uncommitted ones."""
        return [
            datetime.strptime(name, _TIMESTAMP_FORMAT)
            for name in self._files.names(self._folder)
        ]

    def _version(self, as_of: TimestampLike) -> Version:
        return open_version(
            self._spark,
            join_path(self._folder, parse_timestamp(as_of).strftime(_TIMESTAMP_FORMAT)),
        )

    def _erase_from(
        self, ids_by_table: Mapping[str, Materialized], as_of: datetime
    ) -> None:
        version = self._version(as_of)
        tables = version.tables
        join_args = {
            name: (tables[name], tables.id_column(name), keys)
            for name, keys in ids_by_table.items()
            if name in tables
        }
        match_counts = for_each(
            self._spark, join_args, lambda name: semi_join(*join_args[name]).count()
        )
        if any(match_counts.values()):
            erased = {
                name: count + match_counts.get(name, 0)
                for name, count in version.notes["erased"].items()
            }
            self._commit(
                version,
                {
                    name: anti_join(*join_args[name])
                    for name in join_args
                    if match_counts[name]
                },
                erased,
            )

    def _commit(
        self,
        version: Version,
        tables: Mapping[str, DataFrame],
        erased: Mapping[str, int],
    ) -> None:
        committed = version.commit(
            {name: Replace(df) for name, df in tables.items()}, erased=erased
        )
        for name in tables:
            self._own.add(
                join_path(committed.folder, *committed.entries[name]["folders"])
            )
