"""The audit manifest of a purge: every deleted row, traced back to the targets that cause its deletion.

Joining rows to targets would be quadratic, because one group or service can have a large share of both. Instead, a row
is traced only to its few *causes*: a target itself, or an address, group, collection or service that targets reference.
Each cause represents a set of targets of known size, and the size of their union follows from how these sets relate:

- A target is nested in its group, collection and service, and a group in its collection. A cause nested in another
  cause of the same row contributes no additional targets.
- Of the remaining causes, only a service can overlap another one, namely a group or collection (a *block*).
"""

from __future__ import annotations

from enum import IntEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.jobs.request import Request
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import semi_join
from lakecull.operators.keys import KEY
from lakecull.operators.lookup import lookup
from lakecull.operators.tracing import PurgeLineage
from lakecull.plans.registry import GROUP
from lakecull.plans.vendor import VENDOR_PLAN


class Cause(IntEnum):
    TARGET = 0
    ADDRESS = 1
    SERVICE = 2
    GROUP = 3
    COLLECTION = 4


# The cause type of each of the plan's seed key sets. Each seed is also a column in the _get_target_seed_keys output.
_CAUSE_BY_SEED = {
    "target": Cause.TARGET,
    "mailing": Cause.ADDRESS,
    "designated": Cause.ADDRESS,
    "target_service": Cause.SERVICE,
    "group": Cause.GROUP,
    "collection": Cause.COLLECTION,
}
_BLOCK_TYPES = ("group", "collection")
_PARENT_CAUSES = {"target": ("target_service", *_BLOCK_TYPES), "group": ("collection",)}

_ROW_KEY_COLUMNS = ["row_id", "table_name"]
_CAUSE_KEY_COLUMNS = ["cause_id", "cause_type"]
_BLOCK_KEY_COLUMNS = ["block_id", "block_type"]


def purge_manifest(request: Request) -> DataFrame:
    """Return ``row_count``, ``first_target_id`` and ``target_count`` for each table and deleted row id."""
    holdings = _get_target_seed_keys(request)
    seeds = {
        name: holdings.selectExpr(
            f"`{name}` AS {KEY}", f"inline({_build_causes_sql(name)})"
        )
        for name in _CAUSE_BY_SEED
    }
    removals, cause_stats, overlaps = run_concurrently(
        request.spark,
        lambda: PurgeLineage(request.source, VENDOR_PLAN, seeds).removals(),
        partial(_compute_cause_stats, holdings),
        partial(_count_service_block_overlaps, holdings),
    )
    causes = _drop_nested_causes(
        freeze(lookup(removals, cause_stats, _CAUSE_KEY_COLUMNS)).rows
    )
    overlap_adjustments = _count_shared_targets(causes, overlaps).selectExpr(
        *_ROW_KEY_COLUMNS, "-shared AS size"
    )
    return (
        causes.rows.unionByName(overlap_adjustments, allowMissingColumns=True)
        .groupBy("table_name", "row_id")
        .agg(
            F.max("row_count").alias("row_count"),
            F.min("first_target_id").alias("first_target_id"),
            F.sum("size").alias("target_count"),
        )
    )


def _get_target_seed_keys(request: Request) -> DataFrame:
    """Return one row of seed keys per target. Group, collection and service are null unless its group is flagged."""
    targets, flagged_group_keys = request.selection()
    groups = semi_join(request.source[GROUP], "id", flagged_group_keys)
    groups = freeze(
        groups.selectExpr("id", "id AS group", "vendorownercollection_id AS collection")
    )
    return lookup(targets.rows, groups, {"covgid": "id"}).selectExpr(
        "covid AS target",
        "mailingaddress_id AS mailing",
        "nullif(designatedaddress_id, mailingaddress_id) AS designated",
        "CASE WHEN group IS NOT NULL THEN monitorservice_id END AS target_service",
        *_BLOCK_TYPES,
    )


def _build_causes_sql(*seed_columns: str) -> str:
    """Build a SQL expression for an array with one cause struct per seed column."""
    structs_sql = ", ".join(
        f"struct(`{name}` AS cause_id, {_CAUSE_BY_SEED[name]:d} AS cause_type)"
        for name in seed_columns
    )
    return f"cast(array({structs_sql}) AS array<struct<cause_id: bigint, cause_type: int>>)"


def _compute_cause_stats(holdings: DataFrame) -> Materialized:
    """Compute the target count, minimum target id and parent causes of each cause."""
    target_causes = union_all(
        holdings.selectExpr(
            "target",
            f"inline({_build_causes_sql(name)})",
            f"{_build_causes_sql(*_PARENT_CAUSES.get(name, ()))} AS inside",
        )
        for name in _CAUSE_BY_SEED
    )
    grouped = target_causes.where("cause_id IS NOT NULL").groupBy(
        *_CAUSE_KEY_COLUMNS, "inside"
    )
    return freeze(
        grouped.agg(
            F.count("*").alias("size"), F.min("target").alias("first_target_id")
        )
    )


def _count_service_block_overlaps(holdings: DataFrame) -> Materialized:
    """Count the targets shared by each service and block, omitting pairs with no overlap."""
    pairs = (
        holdings.selectExpr(
            "target_service", f"inline({_build_causes_sql(*_BLOCK_TYPES)})"
        )
        .toDF("cause_id", *_BLOCK_KEY_COLUMNS)
        .dropna()
    )
    return freeze(
        pairs.groupBy("cause_id", *_BLOCK_KEY_COLUMNS).agg(F.count("*").alias("shared"))
    )


def _drop_nested_causes(causes: DataFrame) -> Materialized:
    """Drop causes that are nested in another cause of the same row."""
    parent_causes = causes.selectExpr(
        *_ROW_KEY_COLUMNS,
        "cause_id AS inner_id",
        "cause_type AS inner_type",
        "inline(inside)",
    )
    nested_causes = (
        parent_causes.join(causes, [*_ROW_KEY_COLUMNS, *_CAUSE_KEY_COLUMNS], "semi")
        .select(*_ROW_KEY_COLUMNS, "inner_id", "inner_type")
        .toDF(*_ROW_KEY_COLUMNS, *_CAUSE_KEY_COLUMNS)
    )
    return freeze(
        causes.drop("inside").join(
            nested_causes, [*_ROW_KEY_COLUMNS, *_CAUSE_KEY_COLUMNS], "anti"
        )
    )


def _count_shared_targets(causes: Materialized, overlaps: Materialized) -> DataFrame:
    """Return the shared target count for every overlapping service and block among each row's causes.

    A service is joined first to either the row's blocks or the blocks it overlaps, whichever has the lower upper bound.
    This limits join fan-out both for a file linked to many services and for a service with many targets.
    """
    is_block = F.col("cause_type").isin(
        [int(_CAUSE_BY_SEED[name]) for name in _BLOCK_TYPES]
    )
    blocks = causes.where(is_block).select(
        *_ROW_KEY_COLUMNS, "cause_id AS block_id", "cause_type AS block_type"
    )
    block_counts = freeze(
        blocks.rows.groupBy(*_ROW_KEY_COLUMNS).agg(F.count("*").alias("blocks"))
    )
    services = causes.rows.where(f"cause_type = {Cause.SERVICE:d}").select(
        *_ROW_KEY_COLUMNS, "cause_id", "size"
    )
    services = freeze(lookup(services, block_counts, _ROW_KEY_COLUMNS, "inner")).rows

    by_row = lookup(services.where("blocks <= size"), blocks, _ROW_KEY_COLUMNS, "inner")
    by_service = lookup(services.where("blocks > size"), overlaps, "cause_id", "inner")
    return union_all(
        [
            lookup(by_row, overlaps, ["cause_id", *_BLOCK_KEY_COLUMNS], "inner"),
            lookup(
                by_service, blocks, [*_ROW_KEY_COLUMNS, *_BLOCK_KEY_COLUMNS], "semi"
            ),
        ]
    )
