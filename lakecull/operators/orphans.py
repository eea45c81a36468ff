"""Referential integrity checks: find foreign key values that have no parent row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.operators.bitmaps import BITS, WORD, pack, unpack
from lakecull.operators.cascade import Purge
from lakecull.operators.frames import create_staging_table, sum_by
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.keys import KEY, distinct_keys, explode_keys
from lakecull.operators.references import (
    NODE_COLUMNS,
    ReferenceGraph,
    join_target_nodes,
    reverse_links,
)
from lakecull.operators.verdicts import StoredRuleResults
from lakecull.plans.model import Reference
from lakecull.sources.tables import Tables


class OrphanReport(NamedTuple):
    """Summary counts per reference, and the orphaned rows with the ``missing_id`` that each one references."""

    summary: DataFrame
    rows: DataFrame


def find_dangling_links(
    tables: Tables, graph: ReferenceGraph, referenced_df: DataFrame | None = None
) -> DataFrame:
    """The links whose parent does not exist. To find those parents, only packed ids are shuffled."""
    referenced_df = (
        _pack_referenced_ids(tables, graph) if referenced_df is None else referenced_df
    )
    parent_tables = sorted({reference.parent for reference in graph.references})
    existing_df = pack(
        graph.all_nodes(tables, parent_tables), "row_id", "table_no"
    ).withColumnRenamed(BITS, "present")
    grouped = referenced_df.unionByName(existing_df, allowMissingColumns=True).groupBy(
        WORD, "table_no"
    )
    missing_df = unpack(
        grouped.agg(
            F.expr(f"bit_or({BITS}) & ~coalesce(bit_or(present), 0) AS {BITS}")
        ),
        "row_id",
    )
    return join_target_nodes(
        graph.links(tables), freeze(missing_df.select(*NODE_COLUMNS))
    )


def _pack_referenced_ids(tables: Tables, graph: ReferenceGraph) -> DataFrame:
    """Pack each reference's parent ids into a bitmap, with the count of referencing rows per bitmap word."""
    return pack(
        reverse_links(graph.links(tables)),
        "row_id",
        "table_no",
        "reference_no",
        referring_rows=F.count("*"),
    )


def find_orphans(
    tables: Mapping[str, DataFrame], references: Sequence[Reference]
) -> OrphanReport:
    """Find the rows with a non-null reference to a parent that does not exist. Repeated rows count each time."""
    tables = Tables.of(tables)
    graph = ReferenceGraph(references)
    referenced_df = freeze(_pack_referenced_ids(tables, graph)).rows
    orphans_df = freeze(find_dangling_links(tables, graph, referenced_df)).rows
    orphan_counts_df = orphans_df.groupBy("reference_no", "next_id").count()
    summary_df = sum_by(
        ["reference_no"],
        graph.every_reference(tables.spark),
        referenced_df.select("reference_no", "referring_rows"),
        orphan_counts_df.selectExpr(
            "reference_no", "count AS orphan_rows", "1 AS missing_parents"
        ),
    )
    return OrphanReport(
        summary_df.select(
            *graph.reference_names(), "referring_rows", "orphan_rows", "missing_parents"
        ),
        _format_orphan_rows(orphans_df, graph),
    )


def find_deleted_nodes(
    purge: Purge, graph: ReferenceGraph, table_names: Sequence[str]
) -> Materialized:
    """Return the ids in the given tables that have rows before the purge and none after it."""
    if not table_names:
        return freeze(
            create_staging_table(
                purge.spark, dict(zip(NODE_COLUMNS, ("bigint", "int")))
            )
        )
    deleted_ids = {}
    for table, results in zip(table_names, purge.verdicts.fetch(*table_names)):
        id_column = purge.tables.id_column(table)
        deleted_ids[table] = explode_keys(results.removed, id_column)
        if not purge.removes_whole_ids(table):
            deleted_ids[table] = (
                deleted_ids[table]
                .distinct()
                .join(distinct_keys(results.survivors, id_column), KEY, "anti")
            )
    return freeze(graph.nodes(deleted_ids).distinct())


def new_orphans(purge: Purge, references: Sequence[Reference]) -> DataFrame:
    """Return the distinct surviving rows orphaned by a purge, excluding references that were already broken."""
    graph = ReferenceGraph(references, purge.plan.tables)
    deleted_nodes = find_deleted_nodes(purge, graph, purge.plan.tables)
    if all(
        isinstance(results, StoredRuleResults) for results in purge.changed().values()
    ):
        purged_tables = purge.next_state()
        return _format_orphan_rows(
            graph.links_to(
                purged_tables,
                _find_referenced_nodes(purged_tables, graph, deleted_nodes),
            ).distinct(),
            graph,
        )
    # Where the deleted ids fully describe a table's changes, use the input's links to avoid re-evaluating the rules.
    nullified_tables = {rule.table for rule in purge.plan.rules if rule.clears}
    tables_to_recompute = [
        table
        for table in purge.plan.tables
        if table in nullified_tables or not purge.removes_whole_ids(table)
    ]
    links_df = graph.links_to(
        purge.tables.updated(purge.next_state().only(*tables_to_recompute)),
        deleted_nodes,
    )
    return _format_orphan_rows(
        links_df.distinct().join(deleted_nodes.as_side, list(NODE_COLUMNS), "anti"),
        graph,
    )


def _find_referenced_nodes(
    tables: Tables, graph: ReferenceGraph, nodes: Materialized
) -> Materialized:
    """Return the subset of ``nodes`` referenced by at least one row. Only id bitmaps are shuffled."""
    candidates_df = pack(nodes.rows, *NODE_COLUMNS).withColumnRenamed(BITS, "listed")
    combined_df = pack(reverse_links(graph.links(tables)), *NODE_COLUMNS).unionByName(
        candidates_df, allowMissingColumns=True
    )
    referenced_df = combined_df.groupBy(WORD, "table_no").agg(
        F.expr(f"bit_or({BITS}) & bit_or(listed) AS {BITS}")
    )
    return freeze(unpack(referenced_df, "row_id").select(*NODE_COLUMNS))


def _format_orphan_rows(links_df: DataFrame, graph: ReferenceGraph) -> DataFrame:
    return links_df.select(
        *graph.reference_names(), "row_id", F.col("next_id").alias("missing_id")
    )
