"""Archive and restore vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakecull.jobs.request import VENDOR_NUMBER, Request, Scope, as_targets
from lakecull.operators.cascade import Purge, cascade_purge
from lakecull.operators.joins import semi_join
from lakecull.operators.verdicts import RULE_NO
from lakecull.plans.registry import MONITOR_CHILD, VENDOR
from lakecull.plans.vendor import TARGETS, Stage, build_stage_plan
from lakecull.sources.files import check_no_path_overlap
from lakecull.sources.tables import Tables
from lakecull.sources.versions import Append, Change, Replace, open_version

# A vendor is archived and restored together with its vendor_child rows and both of its addresses.
_ARCHIVE_PLAN = build_stage_plan(Stage.VENDORS).retaining(MONITOR_CHILD)
_LIVE, _ARCHIVED = "", "archived_"


class VendorArchive:
    """Live and archive tables in one folder. Moves commit atomically, so a row is always in exactly one of the two."""

    def __init__(self, source: Tables, folder: str):
        check_no_path_overlap(source.spark, folder, source.folders())
        self._source = source
        self._version = open_version(source.spark, folder)

    @property
    def live(self) -> Tables:
        """The current state of the live tables covered by the archive plan."""
        return self._source.updated(self._version.tables).only(*_ARCHIVE_PLAN.tables)

    @property
    def archived(self) -> Tables:
        """The archived rows, with all their columns."""
        archive_tables = {
            table: self._version.table_or_empty(
                _ARCHIVED + table, dict(self._source[table].dtypes)
            )
            for table in _ARCHIVE_PLAN.tables
        }
        return Tables(self._source.spark, archive_tables, self._source.schemas)

    def remove(self, vendor_numbers: DataFrame, scope: Scope) -> Purge:
        """Archive the in-scope vendors with these numbers. Return a purge whose removed rows are the rows archived."""
        return self._move(
            Request(self.live, vendor_numbers, scope).purge(_ARCHIVE_PLAN),
            _LIVE,
            _ARCHIVED,
        )

    def restore(self, vendor_numbers: DataFrame, tenant: int) -> Purge:
        """Restore a tenant's vendors with these numbers. Return a purge whose removed rows are the rows restored.

        An address is restored even if it is shared with a vendor that stays archived. Restoring is idempotent.
        """
        archived = self.archived
        vendors = semi_join(
            archived[VENDOR].where(f"client_id = {tenant:d}"),
            VENDOR_NUMBER,
            vendor_numbers.select(VENDOR_NUMBER),
        )
        archive_purge = cascade_purge(
            archived.updated({TARGETS: as_targets(vendors)}), _ARCHIVE_PLAN
        )
        return (
            self._move(archive_purge, _ARCHIVED, _LIVE)
            if self._version.number
            else archive_purge
        )

    def _move(self, purge: Purge, source_prefix: str, destination_prefix: str) -> Purge:
        changes: dict[str, Change] = {}
        for table, result in purge.changed().items():
            changes[source_prefix + table] = Replace(result.survivors)
            changes[destination_prefix + table] = Append(result.removed.drop(RULE_NO))
        self._version = self._version.commit(changes)
        return purge
