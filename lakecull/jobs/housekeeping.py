"""Routine cleanup jobs that run across all tenants and need no key list."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from lakecull.functions.columns import explode_distinct
from lakecull.functions.times import TimestampLike, timestamp_sql
from lakecull.jobs.checks import unreadable_stream_keys
from lakecull.jobs.request import VENDOR_NUMBER
from lakecull.operators.cascade import RULE_NAME, cascade_purge
from lakecull.operators.frames import sum_by
from lakecull.operators.frozen import freeze
from lakecull.operators.joins import anti_join
from lakecull.operators.keys import KEY
from lakecull.operators.lookup import lookup
from lakecull.operators.mutations import repoint
from lakecull.operators.summaries import select_with_table_name
from lakecull.plans.model import Hop, KeySet, Plan, Rule
from lakecull.plans.registry import (
    CONTENT,
    FILE,
    GROUP,
    MONITOR_CHILD,
    OWNED_RECORD,
    ROW_ID_COLUMNS,
    SUBJECT,
    VENDOR,
    VENDOR_CHILD,
    references_from,
    references_to,
)
from lakecull.plans.vendor import Stage, build_stage_plan
from lakecull.sources.tables import ChangeSet, Tables

# Tables whose unreferenced rows can be garbage-collected: table -> (id column, SQL expression for row size in bytes).
_RECLAIMABLE = {
    OWNED_RECORD: ("id", "octet_length(detail)"),
    FILE: ("id", "0"),
    CONTENT: ("streamid", "length(chunk_bytes)"),
}

# Tables that reference a vendor: table -> (foreign key column, report column that counts the reassigned rows).
_VENDOR_REFERENCES = {
    SUBJECT: ("vendor_id", "subjects_moved"),
    MONITOR_CHILD: ("clientownedvendor_id", "monitor_rows_moved"),
    VENDOR_CHILD: ("clientownedvendor_id", "vendor_rows_moved"),
}

UNREADABLE_FILES = "files_with_unreadable_keys"


def expire_trashed_groups(tables: Tables, created_before: TimestampLike) -> ChangeSet:
    """Delete old trashed groups that have no vendors, cascading to their child rows and the related reason rows.

    The report lists each ``group_id`` with its ``client_id`` and the number of ``child_rows`` deleted with it.
    """
    old_and_trashed = Hop(
        GROUP, "id", where=f"trashed AND createtime < {timestamp_sql(created_before)}"
    )
    expired_groups = KeySet(
        old_and_trashed, guards=references_from(VENDOR, "vendorgroup_id")
    )
    purge = cascade_purge(
        tables,
        build_stage_plan(Stage.GROUPS).with_key_sets(group=expired_groups),
        retain=[SUBJECT],
    )

    own_group_sql = (
        f"CASE WHEN {RULE_NAME} = 'vendorgroup_id' THEN vendorgroup_id END AS own_group"
    )
    deleted_df = (
        purge.removed(VENDOR_CHILD)
        .groupBy("id", "compliancestatusevent_id", F.expr(own_group_sql))
        .count()
    )
    children = freeze(deleted_df)
    events = children.select("id", "own_group AS event_group")
    child_counts_df = lookup(
        children.rows, events, {"compliancestatusevent_id": "id"}
    ).select(
        explode_distinct("own_group", "event_group").alias("group_id"),
        F.col("count").alias("child_rows"),
    )
    groups_df = purge.removed(GROUP).selectExpr("id AS group_id", "client_id")
    report_df = groups_df.join(
        sum_by(["group_id"], child_counts_df), "group_id", "left"
    ).fillna(0, ["child_rows"])
    return ChangeSet(report_df, purge.changed_tables())


def collect_unreferenced(tables: Tables) -> ChangeSet:
    """Garbage-collect owned records, files and content that no remaining row references, and report the bytes freed.

    A file with an unreadable stream key does not protect its content, so any that remain are listed in an extra table.
    """
    plan = Plan(
        {
            name: KeySet(Hop(name, column), guards=references_to(name))
            for name, (column, _) in _RECLAIMABLE.items()
        },
        tuple(Rule(name, column, name) for name, (column, _) in _RECLAIMABLE.items()),
        ROW_ID_COLUMNS,
    )
    purge = cascade_purge(tables, plan)
    changes = purge.changed()
    deleted_dfs = (
        select_with_table_name(
            name,
            changes[name].removed,
            f"{column} AS row_id",
            "1 AS row_count",
            f"{size_sql} AS bytes_freed",
        )
        for name, (column, size_sql) in _RECLAIMABLE.items()
    )
    extra_tables = {
        UNREADABLE_FILES: lambda: unreadable_stream_keys(purge.survivors(FILE))
    }
    return ChangeSet(
        sum_by(["table_name", "row_id"], *deleted_dfs),
        purge.changed_tables().updated(extra_tables),
    )


def merge_duplicate_vendors(tables: Tables) -> ChangeSet:
    """Deduplicate vendors by tenant and vendor number, keeping the lowest id and reassigning child rows to it.

    The report lists each deleted ``vendor_id`` with its ``kept_id`` and the number of rows reassigned per table.
    """
    vendors_df, *_ = tables.fetch(VENDOR, *_VENDOR_REFERENCES)
    dedup_keys = [VENDOR_NUMBER, "client_id"]
    candidates_df = vendors_df.select("id", *dedup_keys).dropna(subset=dedup_keys)
    canonical_df = candidates_df.groupBy(*dedup_keys).agg(
        F.min("id").alias("moved_to"), F.count("*").alias("size")
    )
    duplicates_df = lookup(
        candidates_df,
        freeze(canonical_df.where("size > 1").drop("size")),
        dedup_keys,
        "inner",
    )
    id_mapping = freeze(
        duplicates_df.where("id <> moved_to").selectExpr(f"id AS {KEY}", "moved_to")
    )

    moved_dfs = (
        lookup(
            tables[table].selectExpr(f"{column} AS {KEY}", f"1 AS {count_column}"),
            id_mapping,
            KEY,
            "inner",
        )
        for table, (column, count_column) in _VENDOR_REFERENCES.items()
    )
    report_df = sum_by(
        [KEY, "moved_to"], id_mapping.rows, *moved_dfs
    ).withColumnsRenamed({KEY: "vendor_id", "moved_to": "kept_id"})
    updates = {
        table: partial(repoint, tables[table], column, id_mapping)
        for table, (column, _) in _VENDOR_REFERENCES.items()
    }
    return ChangeSet.of(
        report_df,
        tables,
        {
            **updates,
            VENDOR: partial(anti_join, vendors_df, "id", id_mapping.select(KEY)),
        },
    )
