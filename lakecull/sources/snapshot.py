"""Write multiple tables as a single, atomically published snapshot.

Nothing is ever overwritten. Each step writes to its own folder and is committed once a progress record references
that folder, so an interrupted run can be resumed::

    _parameters.json                run parameters
    _progress/<kind>/<name>.json    one record per completed step
    <kind>/<name>/<attempt>/        Parquet files; kinds are tables, changes, keys and reports
    _complete.json                  manifest of tables; written last
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakecull.concurrency import for_each
from lakecull.errors import DestinationError
from lakecull.functions.columns import quoted
from lakecull.operators.frozen import Materialized, freeze
from lakecull.sources.files import FileSystem, join_path, check_no_path_overlap
from lakecull.sources.tables import Schema, Tables

PARAMETERS_FILE = "_parameters.json"
COMPLETE_FILE = "_complete.json"

MetadataRecord = dict[str, Any]


class Snapshot:
    """A completed or in-progress snapshot folder. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = FileSystem(spark, folder)

    @classmethod
    def begin(
        cls,
        spark: SparkSession,
        folder: str,
        input_paths: Iterable[str],
        parameters: Mapping[str, Any] | None = None,
        resume: bool = False,
    ) -> Snapshot:
        """Reserve a destination for a run. With ``resume``, continue an existing run that has the same parameters."""
        check_no_path_overlap(spark, folder, input_paths)
        snapshot = cls(spark, folder)
        requested_params = json.loads(json.dumps(parameters or {}))
        saved_params = snapshot.parameters
        if saved_params is None:
            snapshot._files.write_record(
                join_path(folder, PARAMETERS_FILE), requested_params
            )
        elif not resume:
            description = (
                "a finished snapshot" if snapshot.is_complete else "a stopped run"
            )
            raise DestinationError(f"{folder} already holds {description}")
        elif saved_params != requested_params:
            raise DestinationError(
                f"{folder} was started with {saved_params}, not with {requested_params}"
            )
        return snapshot

    @property
    def parameters(self) -> MetadataRecord | None:
        return self._files.read_record(join_path(self.folder, PARAMETERS_FILE))

    @property
    def is_complete(self) -> bool:
        return self._files.exists(join_path(self.folder, COMPLETE_FILE))

    def keep(
        self, kind: str, name: str, build_df: Callable[[], DataFrame]
    ) -> Materialized:
        """Checkpoint a key set or report. If the checkpoint already exists, load it without calling ``build_df``."""

        def write(path: str) -> MetadataRecord:
            materialized = freeze(build_df(), path)
            return {
                "schema": materialized.rows.schema.jsonValue(),
                "count": materialized.count,
                "size": materialized.size,
            }

        return self._frozen(self.once(kind, name, write))

    def kept(self, kind: str) -> dict[str, Materialized]:
        """Load all checkpoints of the given kind saved by ``keep``, keyed by name."""
        folder = join_path(self.folder, "_progress", kind)
        return {
            entry.removesuffix(".json"): self._frozen(
                self._files.read_record(join_path(folder, entry))
            )
            for entry in self._files.names(folder)
            if not entry.startswith(".")
        }

    def write(self, tables: Tables) -> Tables:
        """Write tables without publishing them and read them back. A resumed run can use them as input."""
        return self._open(self._write_missing(tables), tables.schemas, folders=[])

    def write_judged(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        status_column: str,
        audit_columns: Sequence[str],
    ) -> tuple[DataFrame, DataFrame]:
        """In one pass, write rows whose integer ``status_column`` is 0 as the table and the rest as its changes.

        Return both, read back from storage. The changes are projected to ``audit_columns`` and the status column.
        """

        def write(path: str) -> MetadataRecord:
            df = build_df()
            retained_partition = f"{status_column}=0"
            changes_path = join_path("changes", name, uuid4().hex[:12])
            df.write.partitionBy(status_column).parquet(path)
            self._files.make_folders(
                join_path(path, retained_partition),
                join_path(self.folder, changes_path),
            )
            for entry in self._files.names(path):
                if (
                    entry.startswith(f"{status_column}=")
                    and entry != retained_partition
                ):
                    self._files.move(
                        join_path(path, entry),
                        join_path(self.folder, changes_path, entry),
                    )
            return {
                "schema": df.drop(status_column).schema.jsonValue(),
                "part": retained_partition,
                "changes": changes_path,
            }

        record = self.once("tables", name, write)
        reader = self.spark.read.schema(
            StructType.fromJson(record["schema"]).add(status_column, "integer")
        )
        changes_df = reader.parquet(join_path(self.folder, record["changes"]))
        return self._read(record), changes_df.select(
            *map(quoted, audit_columns), status_column
        )

    def written(self) -> list[str]:
        """Return the names of the tables that have been fully written."""
        entries = self._files.names(join_path(self.folder, "_progress", "tables"))
        return [
            entry.removesuffix(".json")
            for entry in entries
            if not entry.startswith(".")
        ]

    def _write_missing(self, tables: Tables) -> dict[str, MetadataRecord]:
        def write(df: DataFrame, path: str) -> MetadataRecord:
            df.write.parquet(path)
            return {"schema": df.schema.jsonValue()}

        # Load each table before checking its progress record, since loading may write it as a side effect.
        return for_each(
            self.spark,
            tables,
            lambda name: self.once("tables", name, partial(write, tables[name])),
        )

    def publish(self, tables: Tables) -> Tables:
        """Write any missing tables, mark the snapshot complete, and return its tables read back from storage."""
        if not self.is_complete:
            self.complete(self._write_missing(tables))
        return self.tables(tables.schemas)

    def publish_with(
        self, names: Iterable[str], write: Callable[[str, str], MetadataRecord]
    ) -> None:
        """Publish with a custom layout, calling ``write(name, path)`` to write each table to a new folder."""
        self.complete(
            for_each(
                self.spark,
                names,
                lambda name: self.once("tables", name, partial(write, name)),
            )
        )

    def complete(self, records: Mapping[str, MetadataRecord]) -> None:
        """Mark the snapshot complete by writing the given table metadata records as its manifest."""
        self._files.write_record(join_path(self.folder, COMPLETE_FILE), records)

    def records(self) -> dict[str, MetadataRecord]:
        """The record of each table of the finished snapshot."""
        records = self._files.read_record(join_path(self.folder, COMPLETE_FILE))
        if records is None:
            raise DestinationError(f"{self.folder} is not a finished snapshot")
        return records

    def tables(self, schemas: Mapping[str, Schema] | None = None) -> Tables:
        """The tables of the finished snapshot."""
        return self._open(self.records(), schemas, folders=[self.folder])

    def _open(
        self,
        records: Mapping[str, MetadataRecord],
        schemas: Mapping[str, Schema] | None,
        folders: list[str],
    ) -> Tables:
        sources = {
            name: partial(self._read, record) for name, record in records.items()
        }
        return Tables(self.spark, sources, schemas, folders)

    def once(
        self, kind: str, name: str, write: Callable[[str], MetadataRecord]
    ) -> MetadataRecord:
        """Return a step's progress record, first calling ``write`` with a new folder if the step is incomplete."""
        progress_path = join_path(self.folder, "_progress", kind, f"{name}.json")
        record = self._files.read_record(progress_path)
        if record is None:
            attempt_path = join_path(kind, name, uuid4().hex[:12])
            record = {
                "folder": attempt_path,
                **write(join_path(self.folder, attempt_path)),
            }
            self._files.write_record(progress_path, record)
        return record

    def _read(self, record: MetadataRecord) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(record["schema"]))
        folder = join_path(self.folder, record["folder"], record.get("part", ""))
        return reader.parquet(folder, recursiveFileLookup=record.get("nested", False))

    def _frozen(self, record: MetadataRecord) -> Materialized:
        return Materialized(self._read(record), record["count"], record["size"])


def write_snapshot(tables: Mapping[str, DataFrame], destination: str) -> Tables:
    """Write the tables as a new snapshot and return them read back from storage."""
    tables = Tables.of(tables)
    return Snapshot.begin(tables.spark, destination, tables.folders()).publish(tables)


def read_snapshot(
    spark: SparkSession, folder: str, schemas: Mapping[str, Schema] | None = None
) -> Tables:
    """The tables of a finished snapshot. An unfinished one is refused."""
    return Snapshot(spark, folder).tables(schemas)
