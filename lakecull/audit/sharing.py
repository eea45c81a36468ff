"""Impact analysis for other vendors and tenants that reference the records a purge removes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.jobs.request import Request
from lakecull.operators.components import connected_components, build_star_edges
from lakecull.operators.frames import union_all, sum_by
from lakecull.operators.frozen import freeze
from lakecull.operators.joins import mark_members
from lakecull.operators.keys import KEY, count_surviving_references, explode_keys
from lakecull.operators.lookup import KeyProfile, lookup
from lakecull.operators.matching import MatchCondition, with_first_match
from lakecull.plans.registry import ADDRESS_COLUMNS, GROUP, VENDOR

# Record types that vendors can share: maps each key set name to the vendor table's foreign key columns.
SHARED_RECORDS = {
    "address": ADDRESS_COLUMNS,
    "group": ("vendorgroup_id",),
    "service": ("monitorservice_id",),
}


def shared_candidates(request: Request) -> DataFrame:
    """Count the retained vendors that still reference each address, group and service marked for removal."""
    request.keys.fetch("target", *SHARED_RECORDS)
    retained_vendors = request.other_vendors()
    return union_all(
        count_surviving_references(
            request.keys[record_type], explode_keys(retained_vendors, *columns)
        ).selectExpr(
            f"'{record_type}' AS candidate_type",
            f"{KEY} AS candidate_id",
            "holders AS surviving_vendors",
            "holders = 0 AS safe_to_delete",
        )
        for record_type, columns in SHARED_RECORDS.items()
    )


def cross_tenant_exposure(request: Request) -> DataFrame:
    """Report other tenants whose vendors reference an address, group or service that the purge would remove."""
    vendors = request.source[VENDOR].where(F.col("client_id") != request.scope.tenant)
    profile = KeyProfile(
        vendors, (column for columns in SHARED_RECORDS.values() for column in columns)
    )
    for (record_type, columns), keys in zip(
        SHARED_RECORDS.items(), request.keys.fetch(*SHARED_RECORDS)
    ):
        conditions = dict(enumerate(MatchCondition(column, keys) for column in columns))
        vendors = with_first_match(
            vendors, conditions, f"lost_{record_type}", profile=profile
        )
    return (
        vendors.groupBy("client_id")
        .agg(
            F.count("*").alias("vendors_total"),
            F.count(
                F.coalesce(*(f"lost_{record_type}" for record_type in SHARED_RECORDS))
            ).alias("vendors_affected"),
            *(
                F.count(f"lost_{record_type}").alias(f"losing_{record_type}")
                for record_type in SHARED_RECORDS
            ),
        )
        .where("vendors_affected > 0")
    )


def group_outcomes(request: Request) -> DataFrame:
    """Return the outcome, target count and remaining vendor count for each group that contains a target."""
    _, flagged_group_ids = request.selection()
    members = mark_members(
        request.source[VENDOR], "id", request.target_ids(), "is_target"
    ).selectExpr(
        "vendorgroup_id AS group_id",
        "int(is_target) AS target_count",
        "int(NOT is_target) AS remaining_vendors",
    )
    groups = request.source[GROUP].selectExpr("id AS group_id", "1 AS present")
    group_counts = sum_by(
        ["group_id"],
        members,
        groups,
        flagged_group_ids.rows.selectExpr(f"{KEY} AS group_id", "1 AS flagged"),
    )
    outcome_sql = """
        CASE WHEN flagged > 0 THEN if(remaining_vendors = 0, 'removed_clean', 'removed_with_members')
        ELSE if(remaining_vendors = 0, 'kept_empty', 'kept_in_use') END AS outcome
    """
    affected_groups = group_counts.where("present > 0 AND target_count > 0")
    return affected_groups.selectExpr(
        "group_id", "target_count", "remaining_vendors", outcome_sql
    )


def purge_components(request: Request) -> DataFrame:
    """Group all vendors into connected components by shared records. Target-only components are safe to purge."""
    vendors = request.source[VENDOR]
    structs_sql = ", ".join(
        f"struct({column} AS record_id, {type_index} AS record_no)"
        for type_index, columns in enumerate(SHARED_RECORDS.values())
        for column in columns
    )
    memberships = vendors.selectExpr("id", f"inline(array({structs_sql}))").where(
        "record_id IS NOT NULL"
    )
    roots, target_ids = run_concurrently(
        request.spark,
        lambda: connected_components(
            build_star_edges(memberships, "id", ["record_id", "record_no"])
        ),
        request.target_ids,
    )
    vendor_components = lookup(vendors, roots, {"id": "node"}).selectExpr(
        "id AS vendor_id", "coalesce(root, id) AS component_id"
    )
    member_counts = mark_members(
        vendor_components, "vendor_id", target_ids, "is_target"
    ).selectExpr(
        "component_id", "1 AS component_size", "int(is_target) AS component_targets"
    )
    return lookup(
        vendor_components,
        freeze(sum_by(["component_id"], member_counts)),
        "component_id",
    )
