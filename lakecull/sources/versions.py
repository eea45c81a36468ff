"""Versioned Parquet tables with atomic multi-table commits, for incremental jobs.

A version is one metadata record that lists the Parquet folders of each table, or individual files where only part of a
folder is referenced. Unchanged data is shared between versions. A commit writes its data first and its metadata last,
so a failure at any point leaves the previous version readable.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import md5
from posixpath import basename, dirname
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecull.concurrency import for_each, run_concurrently
from lakecull.errors import DestinationError
from lakecull.functions.columns import quoted
from lakecull.operators.frames import create_staging_table, union_all
from lakecull.sources.files import FileSystem, join_path, literal_path, plain_path
from lakecull.sources.tables import Schema, Tables, input_folders

# Each append or upsert adds a folder. This many folders in one tier are compacted into one folder of the next tier, so
# both the folder count and the write amplification grow only logarithmically with the number of commits.
MERGE_WIDTH = 8

VERSIONS_FOLDER, FILE = "_versions", "_file"
_VERSION, _REPLACES = "_version", "_replaces"

TableEntry = dict[str, Any]

_EMPTY_TABLE_ENTRY: TableEntry = {"folders": [], "additions": 0, "key": []}


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, replacing existing rows with the same key. ``rows`` must be unique on ``key``."""

    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class ReplacePartitions:
    """Remove the ``dropped`` partitions and add ``rows``, partitioned into ``name=value`` folders."""

    rows: DataFrame
    name: str
    value: Column
    dropped: Collection[str] = ()


@dataclass(frozen=True)
class ReplaceFiles:
    """Replace ``files`` with ``rows``, writing each row to the replacement for its source ``_file``."""

    rows: DataFrame
    files: Collection[str]


@dataclass(frozen=True)
class MergeFiles:
    """Compact each file group in a separate job. The output is tracked as the replacement for its first file."""

    groups: Sequence[Sequence[str]]
    rows_of: Callable[[Sequence[str]], DataFrame]


@dataclass(frozen=True)
class StagedChange:
    """A change whose data files have already been written."""

    entry: TableEntry

    @classmethod
    def adopting(cls, scan_df: DataFrame) -> StagedChange:
        """Register the input files of a plain Parquet scan as the table's contents, without copying them."""
        metadata = {
            "folders": sorted(map(plain_path, scan_df.inputFiles())),
            "schema": scan_df.schema.jsonValue(),
        }
        return cls(
            {
                **_EMPTY_TABLE_ENTRY,
                **metadata,
                **{"adopted_from": folder for folder in input_folders(scan_df)},
            }
        )


Change = (
    Replace
    | Append
    | Upsert
    | ReplacePartitions
    | ReplaceFiles
    | MergeFiles
    | StagedChange
)


def _partition_value(entry: TableEntry, path: str) -> str:
    """Return the partition value of a folder or file. A replacement file inherits the value of the original."""
    folder = path if "=" in basename(path) else dirname(path)
    return entry.get("inherited", {}).get(
        folder, unquote(basename(folder).partition("=")[2])
    )


def _replacement_folder_name(file: str) -> str:
    return f"{_REPLACES}={md5(file.encode()).hexdigest()}"


def _is_external_path(path: str) -> bool:
    return ":/" in path


@dataclass(frozen=True)
class Version:
    """A committed snapshot of the tables in ``folder``. Version 0 has no tables.

    ``notes`` carry over between versions; jobs store their progress there so that it commits with their data.
    """

    spark: SparkSession
    folder: str
    number: int
    entries: Mapping[str, TableEntry]
    notes: Mapping[str, Any]

    @cached_property
    def tables(self) -> Tables:
        sources = {
            name: partial(self._read_table, entry)
            for name, entry in self.entries.items()
        }
        external_folders = (
            entry["adopted_from"]
            for entry in self.entries.values()
            if "adopted_from" in entry
        )
        return Tables(self.spark, sources, folders=[self.folder, *external_folders])

    def table_or_empty(self, name: str, schema: Schema) -> DataFrame:
        """Return the table, or an empty DataFrame if it has not been written yet."""
        return (
            self.tables[name]
            if name in self.entries
            else create_staging_table(self.spark, schema)
        )

    def partitions(self, name: str, values: Collection[str]) -> DataFrame:
        """Read the given partitions of a table without opening any other file."""
        entry = self.entries[name]
        return self._scan(
            entry,
            [
                path
                for path in entry["folders"]
                if _partition_value(entry, path) in values
            ],
        )

    def partitions_of(self, name: str, files: Sequence[str]) -> list[str]:
        """Return each file's partition value, which is an empty string if the table is unpartitioned."""
        return [
            _partition_value(self.entries[name], path)
            for path in self._as_listed(files)
        ]

    def holds_upserts(self, name: str) -> bool:
        """Return whether the table contains upserts, where rows in newer files supersede those in older ones."""
        return bool(self.entries[name]["key"])

    def files(self, name: str) -> list[str]:
        """List all data files of a table."""
        return sorted(self.tables[name].inputFiles())

    def located(
        self, name: str, files: Collection[str] | None = None, facts: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table with each row's source path in ``_file``. If ``files`` is given, only those are opened.

        ``facts`` lists additional fields of Spark's file metadata to include as underscore-prefixed columns.
        """
        entry = self.entries[name]
        if self.holds_upserts(name):
            raise DestinationError(
                f"the files of {name} hold upserts, which only make sense together"
            )
        paths = entry["folders"] if files is None else self._as_listed(files)
        metadata_cols = (
            F.col(f"_metadata.{field}").alias(f"_{field}") for field in facts
        )
        return self._scan(
            entry, paths, F.col("_metadata.file_path").alias(FILE), *metadata_cols
        )

    def lineage(self) -> Column:
        """Return a join key that matches a ``_file`` in this version to its source file in the previous version."""
        replacement_pattern = (
            f"/v{self.number}-[0-9a-f]+/{_REPLACES}=([0-9a-f]+)/[^/]+$"
        )
        return F.coalesce(
            F.nullif(F.regexp_extract(FILE, replacement_pattern, 1), F.lit("")),
            file_key(),
        )

    def commit(self, changes: Mapping[str, Change], **notes: Any) -> Version:
        """Commit the next version. Fails if a concurrent writer has already committed it."""
        new_entries = for_each(
            self.spark, changes, lambda name: self.stage(name, changes[name]).entry
        )
        metadata = {
            "entries": {**self.entries, **new_entries},
            "notes": {**self.notes, **notes},
        }
        FileSystem(self.spark, self.folder).write_record(
            _version_metadata_path(self.folder, self.number + 1), metadata
        )
        return Version(self.spark, self.folder, self.number + 1, **metadata)

    def stage(self, name: str, change: Change) -> StagedChange:
        """Write the data files for a change. They are not visible to readers until committed."""
        return (
            change
            if isinstance(change, StagedChange)
            else StagedChange(self._write(name, change))
        )

    def _write(self, name: str, change: Change) -> TableEntry:
        new_folder = join_path(name, f"v{self.number + 1}-{uuid4().hex[:12]}")
        entry = (
            _EMPTY_TABLE_ENTRY
            if isinstance(change, Replace)
            else self.entries.get(name, _EMPTY_TABLE_ENTRY)
        )
        if isinstance(change, ReplacePartitions):
            return self._write_partitions(entry, change, new_folder)
        if isinstance(change, ReplaceFiles):
            return self._write_successors(entry, change, new_folder)
        if isinstance(change, MergeFiles):
            return self._write_merged(entry, change, new_folder)
        if isinstance(change, Upsert):
            return self._add(
                entry,
                change.rows.withColumn(_VERSION, F.lit(self.number + 1)),
                list(change.key),
                new_folder,
            )
        return self._add(entry, change.rows, [], new_folder)

    def _add(
        self, entry: TableEntry, rows: DataFrame, key: list[str], new_folder: str
    ) -> TableEntry:
        additions = entry["additions"] + 1
        num_retained = len(entry["folders"]) - _folders_to_merge(additions)
        if folders_to_compact := entry["folders"][num_retained:]:
            rows = self._scan(entry, folders_to_compact).unionByName(rows)
            rows = _get_latest_records(rows, key) if key else rows
        rows.write.parquet(join_path(self.folder, new_folder))
        folders = [*entry["folders"][:num_retained], new_folder]
        return {
            **entry,
            "folders": folders,
            "additions": additions,
            "key": key,
            "schema": rows.schema.jsonValue(),
        }

    def _write_partitions(
        self, entry: TableEntry, change: ReplacePartitions, new_folder: str
    ) -> TableEntry:
        path = join_path(self.folder, new_folder)
        change.rows.withColumn(change.name, change.value).write.partitionBy(
            change.name
        ).parquet(path)
        retained = [
            folder
            for folder in entry["folders"]
            if _partition_value(entry, folder) not in change.dropped
        ]
        added = [
            join_path(new_folder, part)
            for part in FileSystem(self.spark, path).names(path)
            if "=" in part
        ]
        return {
            **entry,
            **_EMPTY_TABLE_ENTRY,
            "folders": [*retained, *added],
            "schema": change.rows.schema.jsonValue(),
        }

    def _write_successors(
        self, entry: TableEntry, change: ReplaceFiles, new_folder: str
    ) -> TableEntry:
        """Write each file's remaining rows to a separate folder, preserving file sizes and clustering."""
        path = join_path(self.folder, new_folder)
        change.rows.withColumn(_REPLACES, file_key()).drop(FILE).write.partitionBy(
            _REPLACES
        ).parquet(path)
        return self._with_successors(entry, change.files, new_folder)

    def _write_merged(
        self, entry: TableEntry, change: MergeFiles, new_folder: str
    ) -> TableEntry:
        def write_group(group: Sequence[str]) -> None:
            change.rows_of(group).write.parquet(
                join_path(self.folder, new_folder, _replacement_folder_name(group[0]))
            )

        run_concurrently(
            self.spark, *(partial(write_group, group) for group in change.groups)
        )
        return self._with_successors(
            entry, [file for group in change.groups for file in group], new_folder
        )

    def _with_successors(
        self, entry: TableEntry, files: Collection[str], new_folder: str
    ) -> TableEntry:
        path = join_path(self.folder, new_folder)
        written = set(FileSystem(self.spark, path).names(path))
        replaced_files = self._as_listed(files)
        replacements = zip(replaced_files, map(_replacement_folder_name, files))
        added = {
            join_path(new_folder, new): _partition_value(entry, old)
            for old, new in replacements
            if new in written
        }

        affected_folders = set(entry["folders"]).intersection(
            map(dirname, replaced_files)
        )
        expanded_files = (
            self._as_listed(self._scan(entry, sorted(affected_folders)).inputFiles())
            if affected_folders
            else []
        )
        retained = sorted(
            {*entry["folders"], *expanded_files}.difference(
                affected_folders, replaced_files
            )
        )
        referenced = {*retained, *map(dirname, retained)}
        inherited = {
            folder: value
            for folder, value in entry.get("inherited", {}).items()
            if folder in referenced
        }
        return {
            **entry,
            **_EMPTY_TABLE_ENTRY,
            "folders": [*retained, *added],
            "inherited": inherited | added,
        }

    def _as_listed(self, files: Collection[str]) -> list[str]:
        """Return paths as stored in the metadata: relative to the store's root folder, unless they are external."""
        root_prefix = join_path(
            FileSystem(self.spark, self.folder).qualified(self.folder), ""
        )
        return [plain_path(file).removeprefix(root_prefix) for file in files]

    def _scan(
        self, entry: TableEntry, paths: Sequence[str], *extra_cols: Column
    ) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])

        def read(input_paths: Sequence[str], **options: str) -> DataFrame:
            df = (
                self.spark.read.schema(schema)
                .options(**options)
                .parquet(*map(literal_path, input_paths))
            )
            return (
                df.select(*map(quoted, schema.names), *extra_cols)
                if options or extra_cols
                else df
            )

        managed_paths = [
            join_path(self.folder, path)
            for path in paths
            if not _is_external_path(path)
        ]
        if len(managed_paths) == len(paths):
            return read(managed_paths)
        # External files may have partition columns encoded in their folder names.
        external_df = read(
            list(filter(_is_external_path, paths)), basePath=entry["adopted_from"]
        )
        return (
            union_all([external_df, read(managed_paths)])
            if managed_paths
            else external_df
        )

    def _read_table(self, entry: TableEntry) -> DataFrame:
        df = self._scan(entry, entry["folders"])
        if not entry["key"]:
            return df
        return (
            _get_latest_records(df, entry["key"]) if len(entry["folders"]) > 1 else df
        ).drop(_VERSION)


def file_key() -> Column:
    """Return the MD5 hash of a row's ``_file`` as a compact file identifier."""
    return F.md5(FILE)


def _folders_to_merge(additions: int) -> int:
    """Return how many of the latest folders to compact: ``MERGE_WIDTH - 1`` for each tier that this write fills."""
    return (
        0
        if additions % MERGE_WIDTH
        else MERGE_WIDTH - 1 + _folders_to_merge(additions // MERGE_WIDTH)
    )


def _get_latest_records(deltas: DataFrame, key: Sequence[str]) -> DataFrame:
    latest_record = F.max_by(F.struct(*map(quoted, deltas.columns)), _VERSION)
    return deltas.groupBy(*key).agg(latest_record.alias("_row")).select("_row.*")


def _version_metadata_path(folder: str, number: int) -> str:
    return join_path(folder, VERSIONS_FOLDER, f"{number:010d}.json")


def open_version(
    spark: SparkSession, folder: str, number: int | None = None
) -> Version:
    """Load the given version of the tables in a folder, defaulting to the latest."""
    fs = FileSystem(spark, folder)
    if number is None:
        number = _find_latest_version(fs, folder)
    metadata = (
        fs.read_record(_version_metadata_path(folder, number))
        if number
        else {"entries": {}, "notes": {}}
    )
    if metadata is None:
        raise FileNotFoundError(f"{folder} has no version {number}")
    return Version(spark, folder, number, **metadata)


def _find_latest_version(files: FileSystem, folder: str) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""
    number, stride = 0, 1
    while stride:
        if files.exists(_version_metadata_path(folder, number + stride)):
            number, stride = number + stride, stride * 2
        else:
            stride //= 2
    return number
