"""Follow-up jobs for data that the purge intentionally keeps: PII in retained rows, and master vendors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.jobs.request import Request
from lakecull.operators.dependencies import compute_cascade_closure
from lakecull.operators.frames import sum_by
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import anti_join, mark_members, semi_join
from lakecull.operators.keys import KEY, count_surviving_references, explode_keys
from lakecull.operators.lookup import lookup
from lakecull.operators.mutations import update_set_null
from lakecull.operators.summaries import select_with_table_name
from lakecull.plans.registry import (
    GROUP,
    OWNED_RECORD,
    OWNER,
    REFERENCES,
    ROLE_COLUMNS,
    VENDOR_CHILD,
)
from lakecull.sources.tables import ChangeSet

PERSONAL_COLUMNS = {OWNER: ("full_name", "email"), OWNED_RECORD: ("detail",)}

_COLLECTION_ID_COLUMN = "vendorownercollection_id"


def redact_retained_rows(request: Request) -> ChangeSet:
    """Nullify PII for owners in the request's key set, and for name and role records referenced only by targets.

    The rows are kept, so references to them remain valid. The report has ``values_erased`` per changed table and id.
    """
    key_sets = run_concurrently(
        request.spark,
        lambda: request.keys["owner"],
        partial(_find_unshared_names_and_roles, request),
    )
    keys = dict(zip((OWNER, OWNED_RECORD), key_sets))
    count_dfs, updates = [], {}
    for table, columns in PERSONAL_COLUMNS.items():
        df = request.source[table]
        non_null_count_sql = " + ".join(
            f"int({column} IS NOT NULL)" for column in columns
        )
        count_dfs.append(
            select_with_table_name(
                table,
                semi_join(df, "id", keys[table]),
                "id AS row_id",
                f"{non_null_count_sql} AS values_erased",
            )
        )
        updates[table] = partial(update_set_null, df, columns, "id", keys[table])
    return ChangeSet.of(
        sum_by(["table_name", "row_id"], *count_dfs).where("values_erased > 0"),
        request.source,
        updates,
    )


def _find_unshared_names_and_roles(request: Request) -> Materialized:
    columns = ("name_id", *ROLE_COLUMNS)
    ref_counts_df = count_surviving_references(
        explode_keys(request.targets.rows, *columns),
        explode_keys(request.other_vendors(), *columns),
    )
    return freeze(ref_counts_df.where("holders = 0").select(KEY))


def master_vendor_connections(request: Request) -> DataFrame:
    """For each flagged group's master vendor, count the other groups, tenants and vendors sharing its owner collection.

    A master vendor represents a business shared across all tenants, so it is ``deletable`` only if no other group or
    vendor remains linked to it.
    """
    flagged_group_ids, collection_ids, _ = request.keys.fetch(
        "group", "collection", "target"
    )
    linked_groups_df = mark_members(
        semi_join(request.source[GROUP], _COLLECTION_ID_COLUMN, collection_ids),
        "id",
        flagged_group_ids,
        "flagged",
    )
    groups = freeze(
        linked_groups_df.select("id", _COLLECTION_ID_COLUMN, "client_id", "flagged")
    )
    group_counts_df = (
        groups.rows.where("NOT flagged")
        .groupBy(_COLLECTION_ID_COLUMN, "client_id")
        .count()
    )
    vendors_df = request.other_vendors().select("vendorgroup_id")
    vendors_df = lookup(
        vendors_df,
        groups.select("id", _COLLECTION_ID_COLUMN),
        {"vendorgroup_id": "id"},
        "inner",
    )
    is_other_tenant = f"int(client_id <> {request.scope.tenant:d})"
    connections_df = sum_by(
        [_COLLECTION_ID_COLUMN],
        collection_ids.rows.toDF(_COLLECTION_ID_COLUMN),
        group_counts_df.selectExpr(
            _COLLECTION_ID_COLUMN,
            "count AS other_groups",
            f"{is_other_tenant} AS other_tenants",
        ),
        vendors_df.selectExpr(_COLLECTION_ID_COLUMN, "1 AS other_vendors"),
    )
    masters_df = (
        request.source[VENDOR_CHILD]
        .where("kind = 'master_vendor'")
        .selectExpr("id AS master_id", _COLLECTION_ID_COLUMN)
    )
    report_df = lookup(
        masters_df, freeze(connections_df), _COLLECTION_ID_COLUMN, "inner"
    ).distinct()
    is_deletable = F.expr("other_groups = 0 AND other_vendors = 0")
    return report_df.withColumnRenamed(
        _COLLECTION_ID_COLUMN, "collection_id"
    ).withColumn("deletable", is_deletable)


def purge_master_vendors(request: Request) -> ChangeSet:
    """Delete the master vendors orphaned by the purge, cascading to the rows that reference them.

    The report lists each deletion by table and id with its ``row_count`` and ``depth`` (0 for a master vendor).
    """
    masters_df = (
        master_vendor_connections(request).where("deletable").select("master_id")
    )
    to_delete = freeze(
        compute_cascade_closure(request.source, REFERENCES, {VENDOR_CHILD: masters_df})
    )
    children_df = request.source[VENDOR_CHILD]
    deleted_df = lookup(
        children_df.selectExpr("id AS row_id"), to_delete, "row_id", "inner"
    )
    report_df = deleted_df.groupBy("table_name", "row_id", "depth").agg(
        F.count("*").alias("row_count")
    )
    get_retained_rows = partial(
        anti_join, children_df, "id", to_delete.select(f"row_id AS {KEY}")
    )
    return ChangeSet.of(report_df, request.source, {VENDOR_CHILD: get_retained_rows})
