"""End-to-end purge: read uploaded vendor numbers and publish a snapshot without those vendors or their dependents."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lakecull.concurrency import for_each, run_concurrently
from lakecull.errors import DestinationError
from lakecull.functions.columns import as_names
from lakecull.jobs import checks
from lakecull.jobs.request import VENDOR_NUMBER, Request, Scope
from lakecull.jobs.worklist import GROUP_DELETE_FLAG, KEY_FILE_SCHEMA, resolve_targets
from lakecull.operators.cascade import Purge, group_by_set_name, cascade_purge
from lakecull.operators.dependencies import RemovalGraph, exclude_blocked_rows
from lakecull.operators.filters import filter_flag
from lakecull.operators.frames import sum_by
from lakecull.operators.joins import semi_join
from lakecull.operators.orphans import new_orphans
from lakecull.operators.summaries import (
    impact_report,
    select_with_table_name,
    summarize_purge,
)
from lakecull.plans.model import Mode, Plan, Reference
from lakecull.plans.normalized import NORMALIZED_REFERENCES, normalized_plan
from lakecull.plans.registry import FILE, OWNER, REFERENCES, open_registry
from lakecull.plans.vendor import FLAGGED_TARGETS, TARGETS, vendor_plan
from lakecull.sources.key_files import load_key_csv
from lakecull.sources.snapshot import Snapshot
from lakecull.sources.tables import Tables

log = logging.getLogger(__name__)

_KEYS, _REPORTS = "keys", "reports"
_RECORDED_COLUMNS = ("kind",)


@dataclass(frozen=True)
class PurgeOptions:
    """Options that control what a purge removes.

    Attributes:
        mode: evaluate all rules against the input snapshot, or run stages sequentially, which leaves file content behind.
        owners: also remove the flagged groups' owners and collections.
        roles: also remove the role records of the targets' representatives.
        guarded: retain any group, collection, service, address, file or content that surviving rows still reference.
        normalized: the source has one table per entity type, like the database, instead of the stacked exports.
        restricted: retain every row that a surviving row references, transitively, to preserve referential integrity.
    """

    mode: Mode = Mode.SNAPSHOT
    owners: bool = False
    roles: bool = False
    guarded: bool = False
    normalized: bool = False
    restricted: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "mode", Mode(self.mode))
        if self.guarded and self.mode is Mode.SEQUENTIAL:
            raise ValueError(
                "guards judge by the final survivors, so they need snapshot mode"
            )

    def plan(self) -> Plan:
        return (normalized_plan if self.normalized else vendor_plan)(
            self.owners, self.roles, self.guarded
        )

    def tables(self) -> list[str]:
        """Return the names of the snapshot's tables: every table that the purge reads or changes."""
        return list(dict.fromkeys([*self.plan().tables, OWNER]))

    def references(self) -> list[Reference]:
        """Return the foreign key references between the snapshot's tables."""
        all_references = NORMALIZED_REFERENCES if self.normalized else REFERENCES
        tables = self.tables()
        return [
            reference
            for reference in all_references
            if reference.table in tables and reference.parent in tables
        ]


@dataclass(frozen=True)
class Gates:
    """Validation gates that a purge must pass before publishing. A blocked run can be resumed with different gates.

    Attributes:
        expectations: expected counts that must match; see ``check_expectations``.
        allow_new_orphans: publish without checking whether the purge orphans any surviving rows.
        strict_stream_keys: raise if a removed file's content cannot be found because its stream key is unparseable.
    """

    expectations: Mapping[str, int] = field(default_factory=dict)
    allow_new_orphans: bool = False
    strict_stream_keys: bool = False


class VendorPurge:
    """A single purge run that writes to one destination.

    Each step checkpoints its result in the destination and is skipped if that checkpoint exists. With ``resume``, an
    interrupted run completes from its saved keys, even if the targets have since been removed from the source. Removed
    ids are saved with each written table, so a resumed run produces the same reports as an uninterrupted one.
    """

    def __init__(
        self,
        request: Request,
        destination: str,
        options: PurgeOptions = PurgeOptions(),
        resume: bool = False,
        other_inputs: Sequence[str] = (),
        **extra_parameters: str | int,
    ):
        self.request = request
        self.options = options
        _, key_digest = run_concurrently(
            request.spark,
            partial(request.source.fetch, *options.tables()),
            partial(_compute_key_list_digest, request.numbers),
        )
        scope = {name: str(value) for name, value in asdict(request.scope).items()}
        parameters = {
            "scope": scope,
            "numbers": key_digest,
            "options": asdict(options),
            **extra_parameters,
        }
        input_paths = [
            *request.source.folders(),
            *map(unquote, request.numbers.inputFiles()),
            *other_inputs,
        ]
        self.snapshot = Snapshot.begin(
            request.spark, destination, input_paths, parameters, resume
        )

    @cached_property
    def worklist(self) -> DataFrame:
        return self.snapshot.keep(
            _REPORTS, "worklist", partial(resolve_targets, self.request)
        ).rows

    @cached_property
    def purge(self) -> Purge:
        """The surviving and removed rows, computed from the saved worklist and key sets."""
        seed_tables = {
            TARGETS: self.worklist,
            FLAGGED_TARGETS: filter_flag(self.worklist, GROUP_DELETE_FLAG),
        }
        tables = self.request.source.updated(seed_tables)
        return cascade_purge(
            tables,
            self.options.plan(),
            self.options.mode,
            keeper=partial(self.snapshot.keep, _KEYS),
        )

    @cached_property
    def _applied(self) -> Purge:
        return _apply_restrictions(self.purge, self.options, self.snapshot)

    @cached_property
    def outcome(self) -> Purge:
        """The persisted purge result: the surviving rows, plus the id and kind of each removed row."""
        return self._applied.written_to(
            self.snapshot, self.options.tables(), _RECORDED_COLUMNS
        )

    def expectations(self, expected: Mapping[str, int]) -> DataFrame:
        """Validate the expected counts and return the result of each check."""
        report_name = (
            "expectations-"
            + hashlib.sha256(json.dumps(expected, sort_keys=True).encode()).hexdigest()[
                :12
            ]
        )
        return self.snapshot.keep(
            _REPORTS,
            report_name,
            lambda: checks.check_expectations(self.purge, expected),
        ).rows

    def new_orphans(self) -> DataFrame:
        """Return the surviving rows orphaned by the purge."""
        current_purge = self._applied.written_to(
            self.snapshot, self.snapshot.written(), _RECORDED_COLUMNS
        )
        return self.snapshot.keep(
            _REPORTS,
            "new_orphans",
            partial(new_orphans, current_purge, self.options.references()),
        ).rows

    def held_rows(self) -> DataFrame:
        """Return the ids retained by a restricted purge, each with a surviving row that references it."""
        return _holders(self.purge, self.options, self.snapshot).where(
            "hold_depth IS NOT NULL"
        )

    def rule_counts(self) -> DataFrame:
        """Return the number of rows affected by each rule in the published snapshot."""
        self.tables()
        return self.snapshot.keep(
            _REPORTS,
            "rule_counts",
            lambda: impact_report(self.outcome).orderBy("rule_no"),
        ).rows

    def held_back(self) -> DataFrame:
        """Return the keys retained by a guarded purge, each with the guard that protects it."""
        return self.snapshot.keep(_REPORTS, "held_back", self.purge.keys.held_back).rows

    def unreadable_stream_keys(self) -> DataFrame:
        """Return the removed files whose content is retained because their stream key is not numeric."""
        report = self.snapshot.keep(
            _REPORTS,
            "unreadable_stream_keys",
            lambda: checks.unreadable_stream_keys(self._applied.removed(FILE)),
        )
        if report.count:
            log.warning(
                "%d removed files have an unreadable stream key; their content stays.",
                report.count,
            )
        return report.rows

    def write(self, *table_names: str) -> Tables:
        """Save all key sets and write the given tables ahead of the rest, without publishing."""
        self._save_keys_and_reports()
        return self.snapshot.write(self.outcome.next_state().only(*table_names))

    def publish(self, gates: Gates = Gates()) -> bool:
        """Run the remaining steps. Return True if the snapshot is complete, or False if a gate blocked publishing."""
        if self.snapshot.is_complete:
            return True
        if (
            gates.expectations
            and not self.expectations(gates.expectations).where("NOT passed").isEmpty()
        ):
            log.warning("Nothing is published: some counts are not as expected.")
            return False
        self._save_keys_and_reports()
        if gates.strict_stream_keys:
            checks.raise_if_unreadable(self.unreadable_stream_keys())
        if self.options.restricted:
            # Write first: a restricted purge should pass the orphan gate, which is much cheaper on written tables.
            self.outcome.changed()
        if not gates.allow_new_orphans and not self.new_orphans().isEmpty():
            log.warning(
                "Nothing is published: some surviving rows would lose a parent."
            )
            return False
        self._publish_tables()
        return True

    def _publish_tables(self) -> None:
        self.snapshot.publish(self.outcome.next_state().only(*self.options.tables()))

    def _save_keys_and_reports(self) -> None:
        steps = [self.purge.freeze_keys, self.unreadable_stream_keys]
        steps.append(partial(checks.warn_about_vendor_subjects, self.purge))
        run_concurrently(
            self.request.spark,
            *steps,
            *([self.held_back] if self.options.guarded else []),
        )

    def tables(self) -> Tables:
        """Return the published tables."""
        return self.snapshot.tables(self.request.source.schemas)

    def totals(self) -> DataFrame:
        """Return removed and retained counts per table, read back from the output, plus ``rows_held`` if restricted."""
        tables = self.tables()
        totals = self._totals(list(tables))
        if not self.options.restricted:
            return totals
        blocked_df = self.held_rows()

        def select_blocked_rows(name: str) -> DataFrame:
            ids = blocked_df.where(blocked_df.table_name == name).select("row_id")
            return select_with_table_name(
                name,
                semi_join(tables[name], tables.id_column(name), ids),
                "1 AS rows_held",
            )

        combined_totals = sum_by(
            ["table_name"],
            totals,
            *for_each(tables.spark, tables, select_blocked_rows).values(),
        )
        return combined_totals.select(
            *totals.columns[:3], "rows_held", *totals.columns[3:]
        )

    def _totals(self, table_names: Sequence[str]) -> DataFrame:
        return summarize_purge(self.outcome, table_names)


def _holders(purge: Purge, options: PurgeOptions, snapshot: Snapshot) -> DataFrame:
    return snapshot.keep(
        _REPORTS,
        "holds",
        lambda: RemovalGraph.of(purge, options.references()).holders(),
    ).rows


def _apply_restrictions(
    purge: Purge, options: PurgeOptions, snapshot: Snapshot
) -> Purge:
    """Exclude deletes that would break a reference if the purge is restricted; otherwise return it unchanged."""
    if not options.restricted:
        return purge
    return exclude_blocked_rows(
        purge, options.references(), _holders(purge, options, snapshot)
    )


def _compute_key_list_digest(numbers: DataFrame) -> str:
    """Return a digest of the key list that is independent of row order and file layout."""
    non_null_df = numbers.where(f"{VENDOR_NUMBER} IS NOT NULL")
    count, hash_sum = non_null_df.selectExpr(
        "count(*)", f"sum(cast(xxhash64({VENDOR_NUMBER}) AS decimal(38, 0)))"
    ).first()
    return f"{count}:{hash_sum}"


def purge_vendors(
    spark: SparkSession,
    key_files: str | Sequence[str],
    source: str | Tables,
    scope: Scope,
    destination: str,
    options: PurgeOptions = PurgeOptions(),
    gates: Gates = Gates(),
    resume: bool = False,
) -> VendorPurge:
    """Purge the vendors listed in CSV files from a registry and publish the surviving rows as a new snapshot.

    Args:
        spark: the Spark session.
        key_files: single-column CSV files of vendor numbers, each with a header, or folders of such files.
        source: the registry tables, or the export folder or snapshot containing them. The source is never modified.
        scope: the tenant and time window in which to look up the vendor numbers.
        destination: the output folder. It must not overlap any input or, unless ``resume`` is set, contain an earlier run.
        options: controls what is removed.
        gates: the checks that must pass before publishing.
        resume: continue an interrupted run with the same vendor numbers, scope and options.

    Returns:
        The run and its reports. Its snapshot is complete unless a gate blocked publishing.
    """
    tables = open_registry(spark, source) if isinstance(source, str) else source
    load_keys = partial(load_key_csv, spark, key_files, KEY_FILE_SCHEMA)
    numbers, _ = run_concurrently(
        spark, load_keys, partial(tables.fetch, *options.tables())
    )
    run = VendorPurge(
        Request(tables, numbers, scope),
        destination,
        options,
        resume,
        other_inputs=as_names(key_files),
    )
    run.publish(gates)
    return run


def sweep_residuals(tables: Tables, run_folder: str, destination: str) -> Purge:
    """Apply a completed purge's saved keys to a later state of the registry and publish the result.

    Key sets selected by the request are reused as saved. Every other key set is the union of its saved and newly found
    keys, which covers new children of deleted parents as well as all children of new parents. The sweep also saves its
    own keys, so the next sweep can start from it.
    """
    previous_run = Snapshot(tables.spark, run_folder)
    if not previous_run.is_complete:
        raise DestinationError(f"{run_folder} is not a finished purge")
    options = PurgeOptions(**previous_run.parameters["options"])
    saved_keys = group_by_set_name(previous_run.kept(_KEYS))
    plan = options.plan() if options.mode is Mode.SNAPSHOT else options.plan().staged()
    tables.fetch(*options.tables())
    snapshot = Snapshot.begin(
        tables.spark,
        destination,
        [*tables.folders(), run_folder],
        previous_run.parameters,
    )
    save_keys = partial(snapshot.keep, _KEYS)
    fixed_keys = {
        name: keys for name, keys in saved_keys.items() if plan.key_sets[name].fixed
    }
    sweep = cascade_purge(
        tables, plan, keys=fixed_keys, earlier=saved_keys, keeper=save_keys
    )
    copy_tasks = [
        partial(save_keys, name, lambda keys=keys: keys.rows)
        for name, keys in fixed_keys.items()
    ]
    run_concurrently(tables.spark, sweep.freeze_keys, *copy_tasks)
    sweep = _apply_restrictions(sweep, options, snapshot)
    snapshot.publish(sweep.next_state().only(*options.tables()))
    return sweep
