"""Open the tables of an export folder, a finished snapshot, a versioned store or a catalog database."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakecull.concurrency import for_each
from lakecull.errors import DestinationError, SchemaError
from lakecull.functions.columns import quoted
from lakecull.sources.files import FileSystem, join_path, check_no_path_overlap
from lakecull.sources.snapshot import PARAMETERS_FILE, read_snapshot
from lakecull.sources.tables import Schema, Tables
from lakecull.sources.versions import (
    VERSIONS_FOLDER,
    StagedChange,
    Version,
    open_version,
)


def open_tables(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, Schema] | None = None,
    file_format: str = "parquet",
) -> Tables:
    """Open the tables in a folder that has one ``<table>`` or ``<table>.<format>`` entry per table.

    The folder may also be a completed snapshot or a versioned store. A store is opened at its latest version.
    """
    listing = FileSystem(spark, folder).names(folder)
    if not listing:
        raise SchemaError(f"{folder} does not exist or holds no tables")
    if PARAMETERS_FILE in listing:
        return read_snapshot(spark, folder, schemas)
    if VERSIONS_FOLDER in listing:
        return Tables(spark, {}, schemas).updated(open_version(spark, folder).tables)
    entries = defaultdict(list)
    for entry in listing:
        if not entry.startswith(("_", ".")):
            entries[entry.lower().removesuffix(f".{file_format}")].append(entry)

    def read_table(name: str, candidates: Sequence[str]) -> DataFrame:
        if len(candidates) > 1:
            raise SchemaError(
                f"table {name} is ambiguous: {folder} holds {' and '.join(candidates)}"
            )
        return spark.read.load(join_path(folder, candidates[0]), format=file_format)

    return Tables(
        spark,
        {name: partial(read_table, name, paths) for name, paths in entries.items()},
        schemas,
        [folder],
    )


def adopt_tables(
    spark: SparkSession, source: str, store: str, names: Sequence[str] | None = None
) -> Version:
    """Initialize a versioned store from the Parquet files of an export or snapshot, without copying them.

    The store never modifies the source files, but depends on them for as long as any version references them. All
    tables are included unless ``names`` selects a subset.
    """
    check_no_path_overlap(spark, store, [source])
    for folder in (source, store):
        if open_version(spark, folder).number:
            raise DestinationError(f"{folder} is a store already")
    tables = open_tables(spark, source)
    staged_changes = for_each(
        spark,
        tables.only(*(names or tables)),
        lambda name: StagedChange.adopting(tables[name]),
    )
    return open_version(spark, store).commit(staged_changes)


def open_catalog(
    spark: SparkSession, database: str, schemas: Mapping[str, Schema] | None = None
) -> Tables:
    """Open the tables of a database in the session catalog."""
    names = [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]
    location = spark.catalog.getDatabase(database).locationUri
    sources = {
        name: partial(spark.table, f"{database}.{quoted(name)}") for name in names
    }
    return Tables(spark, sources, schemas, [location] if location else [])


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table from a folder by case-insensitive name."""
    return open_tables(spark, folder)[name]
