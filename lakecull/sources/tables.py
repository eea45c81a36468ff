"""A lazily loaded collection of related tables with case-insensitive lookup by name."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lakecull.concurrency import LazyCache
from lakecull.errors import SchemaError
from lakecull.operators.frozen import Materialized

# Maps column names to SQL types, in column order. The first column is the table's ID column.
Schema = Mapping[str, str]
TableSource = DataFrame | Callable[[], DataFrame]
# Takes columns and keys, and returns a pruned table with at least the rows where any of those columns matches a key.
KeyLookup = Callable[[Sequence[str], Materialized], DataFrame]

_PARTITION_SUFFIX_PATTERN = re.compile(r"(/[^/]+=[^/]*)*/[^/]+$")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{column}` {sql_type}" for column, sql_type in schema.items())


def check_schema(name: str, rows: DataFrame, expected_schema: Schema) -> None:
    """Raise if an expected column is missing or has the wrong type. Ignores case and allows extra columns."""
    actual_schema = {
        column.lower(): sql_type.lower() for column, sql_type in rows.dtypes
    }
    errors = []
    for column, expected_type in expected_schema.items():
        actual_type = actual_schema.get(column.lower())
        if actual_type is None:
            errors.append(f"column {name}.{column} is missing")
        elif actual_type != expected_type.lower():
            errors.append(
                f"column {name}.{column} is {actual_type}, not {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))


def input_folders(rows: DataFrame) -> set[str]:
    """Return the table root folders of a DataFrame's input files."""
    return {
        unquote(_PARTITION_SUFFIX_PATTERN.sub("", path)) for path in rows.inputFiles()
    }


class Tables(LazyCache[DataFrame]):
    """A lazy mapping of table names to DataFrames. Declared schemas are validated on first access.

    Each source is a DataFrame or a callable that returns one. ``folders`` lists the paths those callables read from,
    so that writers can reject a destination that overlaps them.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, TableSource],
        schemas: Mapping[str, Schema] | None = None,
        folders: Iterable[str] = (),
    ):
        super().__init__(
            spark,
            {
                name.lower(): partial(self._open, name.lower(), source)
                for name, source in sources.items()
            },
        )
        if len(self) < len(sources):
            raise SchemaError(
                f"some table names differ only in case: {sorted(sources)}"
            )
        self.schemas = dict(schemas or {})
        self._folders = set(folders)
        self._given = [
            source for source in sources.values() if isinstance(source, DataFrame)
        ]
        self._finders: dict[str, KeyLookup] = {}

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Tables:
        """Wrap a non-empty mapping of DataFrames in ``Tables``, or return an existing instance unchanged."""
        return (
            tables
            if isinstance(tables, Tables)
            else cls(next(iter(tables.values())).sparkSession, tables)
        )

    def _open(self, name: str, source: TableSource) -> DataFrame:
        df = source if isinstance(source, DataFrame) else source()
        if name in self.schemas:
            check_schema(name, df, self.schemas[name])
        return df

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise SchemaError(f"table {name} is missing")
        return super().__getitem__(name.lower())

    def __contains__(self, name: object) -> bool:
        return super().__contains__(str(name).lower())

    def id_column(self, name: str) -> str:
        """Return the first column of the declared schema, falling back to the DataFrame's first column."""
        return next(iter(self.schemas.get(name.lower()) or self[name].columns))

    def has_column(self, name: str, column: str) -> bool:
        """Return whether a table has the given column, ignoring case."""
        return column.lower() in (
            column_name.lower() for column_name in self[name].columns
        )

    def folders(self) -> set[str]:
        """Return all input folders of these tables."""
        return self._folders.union(*map(input_folders, self._given))

    def only(self, *names: str) -> Tables:
        """Return a copy containing only the named tables."""
        return self._derive(self._deferred(names))

    def updated(self, changes: Mapping[str, TableSource]) -> Tables:
        """Return a copy with the given tables added or replaced."""
        if not isinstance(changes, Tables):
            changes = Tables(self.spark, changes)
        return self._derive(
            {**self._deferred(self), **changes._deferred(changes)}, changes
        )

    def with_finders(self, lookups: Mapping[str, KeyLookup]) -> Tables:
        """Return a copy with key lookups registered for pruning. Replacing a table drops its lookup."""
        derived = self.only(*self)
        derived._finders |= {name.lower(): lookup for name, lookup in lookups.items()}
        return derived

    def narrowed(self, name: str, columns: Sequence[str], keys: Materialized) -> Tables:
        """Prune one table using its key lookup, if any. Rows where none of ``columns`` matches a key may be omitted."""
        lookup = self._finders.get(name.lower())
        return self.updated({name: partial(lookup, columns, keys)}) if lookup else self

    def _deferred(self, names: Iterable[str]) -> dict[str, TableSource]:
        return {name.lower(): partial(self.__getitem__, name) for name in names}

    def _derive(
        self, sources: Mapping[str, TableSource], *other_parents: Tables
    ) -> Tables:
        derived = Tables(self.spark, sources, self.schemas)
        for parent in (self, *other_parents):
            derived._folders |= parent._folders
            derived._given += parent._given
            retained = {
                name: lookup
                for name, lookup in derived._finders.items()
                if name not in parent
            }
            derived._finders = retained | {
                name: lookup
                for name, lookup in parent._finders.items()
                if name in derived
            }
        return derived


class ChangeSet(NamedTuple):
    """A job's report and the new state of the tables it changed. Use ``write_snapshot`` to persist that state."""

    report: DataFrame
    tables: Tables

    @classmethod
    def of(
        cls,
        report_df: DataFrame,
        base_tables: Tables,
        changed_tables: Mapping[str, TableSource],
    ) -> ChangeSet:
        return cls(report_df, base_tables.updated(changed_tables).only(*changed_tables))
