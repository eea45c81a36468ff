"""Command-line interface: ``python -m lakecull <command> ...``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakecull.audit import key_list, manifest, personal_data, sharing, traces, volume
from lakecull.errors import PurgeError, SchemaError
from lakecull.jobs.bulk import offboard_tenant
from lakecull.jobs.rehearsal import run_trial_purge
from lakecull.jobs.request import Request, Scope
from lakecull.jobs.retained import master_vendor_connections
from lakecull.jobs.scope_layout import cluster_vendors
from lakecull.jobs.store_purge import StorePurge
from lakecull.jobs.vendor_purge import (
    Gates,
    PurgeOptions,
    purge_vendors,
    sweep_residuals,
)
from lakecull.jobs.worklist import KEY_FILE_SCHEMA, resolve_targets
from lakecull.operators.change_feed import extend_feed
from lakecull.operators.compaction import TARGET_BYTES, compact
from lakecull.operators.dependencies import (
    RemovalGraph,
    exclude_blocked_rows,
    plan_cycle_cuts,
)
from lakecull.operators.file_index import FileIndex, get_indexable_columns
from lakecull.operators.summaries import impact_report, summarize_by_table
from lakecull.plans.model import Mode
from lakecull.plans.registry import DATA_TABLES, REFERENCES, VENDOR, open_registry
from lakecull.scoring import key_matches
from lakecull.session import build_session
from lakecull.sources.files import check_no_path_overlap
from lakecull.sources.folders import adopt_tables
from lakecull.sources.key_files import load_key_csv
from lakecull.sources.snapshot import write_snapshot
from lakecull.sources.versions import Version, open_version
from lakecull.workspace import scratch_scope

DONE = 0
REFUSED = 1
STOPPED_BY_GATE = 3
NOT_CLEAN = 4
MAX_DISPLAY_ROWS = 60

REPORTS: dict[str, Callable[[Request], DataFrame]] = {
    "worklist": resolve_targets,
    "reconcile": key_list.reconcile_key_list,
    "missed": key_list.missed_scope_vendors,
    "formats": key_list.key_format_mismatches,
    "typos": key_list.key_typo_candidates,
    "footprint": volume.target_footprint,
    "shared": sharing.shared_candidates,
    "other-tenants": sharing.cross_tenant_exposure,
    "groups": sharing.group_outcomes,
    "clusters": sharing.purge_components,
    "master-vendors": master_vendor_connections,
    "retained": personal_data.retained_report,
    "mentions": personal_data.residual_mentions,
    "manifest": manifest.purge_manifest,
    "matches": lambda request: key_matches.score_key_matches(request).pairs,
    "doubts": key_matches.doubtful_targets,
    "cuts": lambda request: plan_cycle_cuts(request.purge(), REFERENCES),
    "surviving-content": personal_data.surviving_content,
    "anonymous-release": lambda request: personal_data.anonymize_retained_vendors(
        request
    ).release(),
}


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _scope(args: argparse.Namespace) -> Scope:
    return Scope(args.tenant, args.after, args.before)


def _build_request(spark: SparkSession, args: argparse.Namespace) -> Request:
    return Request(
        open_registry(spark, args.source),
        load_key_csv(spark, args.keys, KEY_FILE_SCHEMA),
        _scope(args),
    )


def _build_purge_options(args: argparse.Namespace) -> PurgeOptions:
    return PurgeOptions(
        args.mode,
        args.owners,
        args.roles,
        args.guarded,
        args.normalized,
        args.restricted,
    )


def _run_purge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Remove the listed vendors and publish a new snapshot, or the next version of a store."""
    gates = Gates(dict(args.expect), args.allow_new_orphans, args.strict_stream_keys)
    scope = _scope(args)
    options = _build_purge_options(args)
    if args.index and not args.versioned:
        raise ValueError("--index needs --versioned")
    if args.versioned:
        check_no_path_overlap(spark, args.destination, args.keys)
        vendor_numbers = load_key_csv(spark, args.keys, KEY_FILE_SCHEMA)
        index = FileIndex(spark, args.index) if args.index else None
        run = StorePurge(
            args.source,
            vendor_numbers,
            scope,
            args.destination,
            options,
            args.resume,
            index,
        )
        if run.publish(gates):
            _show(run.files().groupBy("file_action").count())
    else:
        run = purge_vendors(
            spark,
            args.keys,
            args.source,
            scope,
            args.destination,
            options,
            gates,
            args.resume,
        )
    if run.snapshot.is_complete:
        _show(run.totals().orderBy("table_name"))
        return DONE
    failed_checks = run.expectations(gates.expectations).where("NOT passed")
    _show(
        run.new_orphans().groupBy("table_name", "column_name").count()
        if failed_checks.isEmpty()
        else failed_checks
    )
    return STOPPED_BY_GATE


def _dry_run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count the rows that each rule would affect."""
    options = _build_purge_options(args)
    purge = _build_request(spark, args).purge(options.plan(), options.mode)
    if options.restricted:
        purge = exclude_blocked_rows(
            purge,
            options.references(),
            RemovalGraph.of(purge, options.references()).holders(),
        )
    _show(impact_report(purge).orderBy("rule_no"))
    return DONE


def _run_report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Look into a request before running it."""
    if args.output:
        check_no_path_overlap(spark, args.output, [args.source, *args.keys])
    report_df = REPORTS[args.name](_build_request(spark, args))
    if args.output:
        report_df.write.parquet(args.output)
    else:
        _show(report_df)
    return DONE


def _run_sweep(spark: SparkSession, args: argparse.Namespace) -> int:
    """Remove the rows that have appeared under a finished purge's keys."""
    sweep = sweep_residuals(
        open_registry(spark, args.source), args.finished_run, args.destination
    )
    _show(impact_report(sweep).orderBy("rule_no"))
    return DONE


def _run_offboard(spark: SparkSession, args: argparse.Namespace) -> int:
    """Remove everything that belongs to one tenant."""
    tables = open_registry(spark, args.source)
    snapshot = write_snapshot(
        offboard_tenant(tables, args.tenant).next_state().only(*DATA_TABLES),
        args.destination,
    )
    _show(summarize_by_table(tables, snapshot).orderBy("table_name"))
    return DONE


def _run_adopt(spark: SparkSession, args: argparse.Namespace) -> int:
    """Start a versioned store from the files of an export, without copying them."""
    adopt_tables(spark, args.source, args.destination)
    return DONE


def _load_store_version(spark: SparkSession, args: argparse.Namespace) -> Version:
    version = open_version(spark, args.source)
    if not version.number:
        raise SchemaError(f"{args.source} is not a versioned store")
    return version


def _index(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build or update the index that tells a purge which files of a store hold its keys."""
    version = _load_store_version(spark, args)
    plan = PurgeOptions(owners=True, roles=True, normalized=args.normalized).plan()
    files_read = FileIndex(spark, args.index).refresh(
        version, get_indexable_columns(version.tables, plan)
    )
    for table, file_count in sorted(files_read.items()):
        print(f"{table}: {file_count} of {len(version.files(table))} files read")
    return DONE


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge the small files of a store in a new version."""
    before = _load_store_version(spark, args)
    after = compact(before, target_bytes=args.target_mb * 1024**2)
    for table in sorted(before.entries):
        print(
            f"{table}: {len(before.files(table))} files, now {len(after.files(table))}"
        )
    return DONE


def _run_changes(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring the feed of a store's changed ids up to its latest version."""
    feed = extend_feed(spark, args.source, args.feed, args.since)
    totals = feed.groupBy("version", "table_name").sum("rows_deleted", "rows_inserted")
    _show(totals.orderBy(["version", "table_name"], ascending=[False, True]))
    return DONE


def _run_cluster(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the vendors in Z-order of tenant and creation time."""
    _show(
        cluster_vendors(
            open_registry(spark, args.source)[VENDOR], args.destination, args.blocks
        ).blocks
    )
    return DONE


def _run_rehearse(spark: SparkSession, args: argparse.Namespace) -> int:
    """Copy what a purge touches, without personal values, and try the purge on that copy."""
    _show(
        run_trial_purge(_build_request(spark, args), args.destination).orderBy(
            "table_name"
        )
    )
    return DONE


def _run_locate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Search folders for what the purge removes from the source."""
    report = traces.locate_purged_data(
        _build_request(spark, args),
        dict(zip(args.places, args.places)),
        args.destination,
    )
    _show(report.tables.orderBy("is_clean", "place", "table_name"))
    return DONE if report.files.isEmpty() else NOT_CLEAN


def _parse_expectation(text: str) -> tuple[str, int]:
    name, _, count = text.partition("=")
    return name, int(count)


def _build_parser() -> argparse.ArgumentParser:
    source, tenant, request, options, destination = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument(
        "--source",
        required=True,
        help="folder of exported tables, a finished snapshot or a store",
    )
    tenant.add_argument("--tenant", required=True, type=int)
    request.add_argument(
        "--keys",
        required=True,
        nargs="+",
        help="CSV files of vendor numbers, each with a header",
    )
    request.add_argument(
        "--after",
        required=True,
        help="start of the window, excluded; a date means its midnight",
    )
    request.add_argument("--before", required=True, help="end of the window, excluded")
    options.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.SNAPSHOT.value
    )
    options.add_argument(
        "--owners", action="store_true", help="also remove owners and their collections"
    )
    options.add_argument(
        "--roles", action="store_true", help="also remove the representatives' roles"
    )
    options.add_argument(
        "--guarded",
        action="store_true",
        help="keep shared records that survivors still use",
    )
    options.add_argument(
        "--restricted",
        action="store_true",
        help="keep every row that a remaining row refers to",
    )
    options.add_argument(
        "--normalized",
        action="store_true",
        help="the source has one table per kind of row",
    )
    destination.add_argument(
        "--destination", required=True, help="new folder for what is written"
    )

    parser = argparse.ArgumentParser(
        prog="lakecull", description="Scoped, cascading purges of a vendor registry."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[source, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    purge = add_command("purge", _run_purge, tenant, request, options, destination)
    purge.add_argument(
        "--expect",
        type=_parse_expectation,
        action="append",
        default=[],
        metavar="CHECK=COUNT",
    )
    purge.add_argument(
        "--allow-new-orphans",
        action="store_true",
        help="publish even if survivors lose a parent",
    )
    purge.add_argument(
        "--strict-stream-keys",
        action="store_true",
        help="fail if a removed file's key is unreadable",
    )
    purge.add_argument(
        "--resume", action="store_true", help="finish a stopped run from its saved keys"
    )
    purge.add_argument(
        "--versioned",
        action="store_true",
        help="replace files in the source store; the destination gets the reports",
    )
    purge.add_argument(
        "--index", help="folder of the store's index, with which fewer files are opened"
    )
    add_command("dry-run", _dry_run, tenant, request, options)
    report = add_command("report", _run_report, tenant, request)
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--output",
        help="write all rows to this new folder as Parquet instead of showing the first",
    )
    sweep = add_command("sweep", _run_sweep, destination)
    sweep.add_argument(
        "--finished-run",
        required=True,
        help="destination of the purge or sweep whose keys are used",
    )
    add_command("offboard", _run_offboard, tenant, destination)
    add_command("adopt", _run_adopt, destination)
    index = add_command("index", _index)
    index.add_argument("--index", required=True, help="folder of the index")
    index.add_argument(
        "--normalized",
        action="store_true",
        help="the store has one table per kind of row",
    )
    add_command("compact", _run_compact).add_argument(
        "--target-mb", type=int, default=TARGET_BYTES // 1024**2
    )
    changes = add_command("changes", _run_changes)
    changes.add_argument("--feed", required=True, help="folder of the feed")
    changes.add_argument(
        "--since", type=int, default=1, help="the version after which a new feed starts"
    )
    add_command("cluster", _run_cluster, destination).add_argument(
        "--blocks", type=int, default=64
    )
    add_command("rehearse", _run_rehearse, tenant, request, destination)
    add_command("locate", _run_locate, tenant, request, destination).add_argument(
        "--places", required=True, nargs="+"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            return args.run(spark, args)
    except (PurgeError, AnalysisException, ValueError) as error:
        print(f"lakecull: {error}", file=sys.stderr)
        return REFUSED
