"""End-to-end purge of a versioned store, with write volume that scales with removed rows rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame

from lakecull.concurrency import for_each
from lakecull.errors import DestinationError
from lakecull.jobs.request import Request, Scope
from lakecull.jobs.vendor_purge import PurgeOptions, VendorPurge
from lakecull.operators.cascade import Purge
from lakecull.operators.file_index import FileIndex
from lakecull.operators.file_rewrites import compare_files, file_rewrite
from lakecull.operators.frames import create_literal_df, sum_by
from lakecull.plans.registry import REQUIRED_COLUMNS
from lakecull.sources.files import FileSystem
from lakecull.sources.snapshot import MetadataRecord, Snapshot
from lakecull.sources.tables import Tables
from lakecull.sources.versions import StagedChange, Version, open_version


class StorePurge(VendorPurge):
    """A purge run that publishes the next version of a store, regardless of its file layout.

    Options, gates and reports are the same as for ``VendorPurge``. The worklist, key sets and reports are written to
    ``run_folder``. Only data files containing removed rows are rewritten (copy-on-write). All tables are committed
    atomically when the version record is written; until then, readers see the old version. With ``resume``, an
    interrupted run continues with its unfinished tables. The run fails if another job commits first.

    An ``index`` enables file pruning when following references and removing rows. The orphan gate and the file report
    still scan the key columns of every file.

    Attributes:
        before: the version being purged, which is the latest version when the run first starts.
    """

    def __init__(
        self,
        store: str,
        numbers: DataFrame,
        scope: Scope,
        run_folder: str,
        options: PurgeOptions = PurgeOptions(),
        resume: bool = False,
        index: FileIndex | None = None,
    ):
        spark = numbers.sparkSession
        self._name, store_path = (
            FileSystem(spark, folder).canonical(folder)
            for folder in (run_folder, store)
        )
        self.before = open_version(
            spark, store, (Snapshot(spark, run_folder).parameters or {}).get("version")
        )
        self._index = index
        request = Request(
            _as_registry(index.tables(self.before) if index else self.before.tables),
            numbers,
            scope,
        )
        super().__init__(
            request,
            run_folder,
            options,
            resume,
            store=store_path,
            version=self.before.number,
        )

    @cached_property
    def outcome(self) -> Purge:
        """The purge result, evaluated against the old version."""
        return self._applied

    @cached_property
    def after(self) -> Version:
        """The version published by this run."""
        if not self._is_committed():
            raise DestinationError(
                f"{self.snapshot.folder} has not published a version"
            )
        return self._next_version()

    def write(self, *table_names: str) -> Tables:
        """Save all key sets and stage file rewrites for the given tables, without publishing."""
        self._save_keys_and_reports()
        self._stage(table_names)
        return self.outcome.next_state().only(*table_names)

    def tables(self) -> Tables:
        """Return the published version of each table that the purge reads or changes."""
        return _as_registry(self.after.tables).only(*self.options.tables())

    def files(self) -> DataFrame:
        """Return the counts and ``file_action`` for each file in the old version; see ``compare_files``."""
        build_report = partial(
            compare_files, self.before, self.after, self.options.tables()
        )
        return self.snapshot.keep("reports", "files", build_report).rows

    def obsolete_files(self) -> DataFrame:
        """Return the replaced and dropped files. They still contain purged rows until their owner deletes them."""
        return (
            self.files()
            .where("file_action <> 'shared'")
            .select("table_name", "file", "file_action")
        )

    def _totals(self, table_names: Sequence[str]) -> DataFrame:
        table_names_df = create_literal_df(
            self.request.spark, zip(table_names), {"table_name": "string"}
        )
        return sum_by(
            ["table_name"], table_names_df, self.files().drop("file", "file_action")
        )

    def _publish_tables(self) -> None:
        if not self._is_committed():
            self.before.commit(
                self._stage(self.outcome.plan.tables), purge_run=self._name
            )
        self.files()
        self.snapshot.complete({})

    def _stage(self, table_names: Sequence[str]) -> dict[str, StagedChange]:
        purge = self.outcome

        def rewrite(table: str, _: str) -> MetadataRecord:
            change = file_rewrite(self.before, purge, table, self._index)
            return {"entry": change and self.before.stage(table, change).entry}

        records = for_each(
            purge.spark,
            table_names,
            lambda table: self.snapshot.once("staged", table, partial(rewrite, table)),
        )
        return {
            table: StagedChange(record["entry"])
            for table, record in records.items()
            if record["entry"]
        }

    def _next_version(self) -> Version:
        return open_version(
            self.before.spark, self.before.folder, self.before.number + 1
        )

    def _is_committed(self) -> bool:
        latest = open_version(self.before.spark, self.before.folder)
        return (
            latest.number > self.before.number
            and self._next_version().notes.get("purge_run") == self._name
        )


def _as_registry(tables: Tables) -> Tables:
    return Tables(tables.spark, {}, REQUIRED_COLUMNS).updated(tables)
