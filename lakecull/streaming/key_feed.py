"""Streaming jobs that process uploaded vendor numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecull.concurrency import for_each
from lakecull.jobs.request import VENDOR_NUMBER, Request, Scope, trashed_groups
from lakecull.jobs.worklist import GROUP_DELETE_FLAG
from lakecull.operators.cascade import cascade_purge
from lakecull.operators.file_rewrites import file_rewrite
from lakecull.operators.filters import filter_not_null
from lakecull.operators.frozen import freeze
from lakecull.operators.joins import mark_members
from lakecull.operators.lookup import lookup
from lakecull.operators.mutations import first_per_key
from lakecull.plans.registry import DATA_TABLES, VENDOR
from lakecull.plans.vendor import VENDOR_PLAN
from lakecull.sources.files import check_no_path_overlap
from lakecull.sources.tables import Tables
from lakecull.sources.versions import Change, Replace, Upsert, Version
from lakecull.streaming.batches import start_job

_WORKLIST = "worklist"
_WORKLIST_SCHEMA = {
    VENDOR_NUMBER: "string",
    "times_listed": "bigint",
    "first_received": "timestamp_ntz",
    "last_received": "timestamp_ntz",
    "covid": "bigint",
    "covgid": "bigint",
    GROUP_DELETE_FLAG: "boolean",
}

_RULE_KEYS = tuple(dict.fromkeys(rule.keys for rule in VENDOR_PLAN.rules))


def start_key_resolution_stream(
    uploads: DataFrame,
    source: Tables,
    scope: Scope,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a worklist with one row per vendor number. Each micro-batch upserts only the numbers it contains."""
    vendors = filter_not_null(source[VENDOR].where(scope.contains()), VENDOR_NUMBER)
    deduplicated_vendors = first_per_key(
        vendors,
        [VENDOR_NUMBER],
        {"covid": "id", "covgid": "vendorgroup_id"},
        tie_break="id",
    )
    vendor_lookup = freeze(
        mark_members(
            deduplicated_vendors,
            "covgid",
            trashed_groups(source, scope),
            GROUP_DELETE_FLAG,
        )
    )
    upload_stats = (
        filter_not_null(uploads, VENDOR_NUMBER)
        .groupBy(VENDOR_NUMBER)
        .agg(
            F.count("*").alias("times_listed"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )

    def resolve_batch(batch_df: DataFrame, _: Version) -> Mapping[str, Change]:
        return {
            _WORKLIST: Upsert(
                lookup(freeze(batch_df).rows, vendor_lookup, VENDOR_NUMBER).fillna(
                    False, [GROUP_DELETE_FLAG]
                ),
                [VENDOR_NUMBER],
            )
        }

    return start_job(
        upload_stats, folder, resolve_batch, trigger_interval, output_mode="update"
    )


def read_resolved_keys(version: Version) -> DataFrame:
    """Read the worklist written by ``start_key_resolution_stream``."""
    return version.table_or_empty(_WORKLIST, _WORKLIST_SCHEMA)


def start_purge_stream(
    uploads: DataFrame,
    source: Tables,
    scope: Scope,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run the full purge on each micro-batch of vendor numbers, committing one version of all tables per batch.

    Keys are always resolved against the original source, so the result equals a single purge of all numbers received
    so far. The first version writes every table in full, so the output folder is self-contained. Later versions
    rewrite only the files that contain deleted rows and reuse the rest.
    """
    check_no_path_overlap(source.spark, folder, source.folders())
    source.fetch(*DATA_TABLES)

    def purge_batch(batch_df: DataFrame, version: Version) -> Mapping[str, Change]:
        keys = dict(
            zip(_RULE_KEYS, Request(source, batch_df, scope).keys.fetch(*_RULE_KEYS))
        )
        purge = cascade_purge(source.updated(version.tables), VENDOR_PLAN, keys=keys)

        def build_change(table: str) -> Change | None:
            return (
                file_rewrite(version, purge, table)
                if version.number
                else Replace(purge.survivors(table))
            )

        return {
            table: change
            for table, change in for_each(
                source.spark, DATA_TABLES, build_change
            ).items()
            if change
        }

    return start_job(uploads, folder, purge_batch, trigger_interval)
