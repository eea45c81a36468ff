"""Dry-run a purge on a small, self-contained copy of the affected data before changing the source tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakecull.functions.columns import as_column
from lakecull.jobs.request import Request
from lakecull.operators.cascade import Purge
from lakecull.operators.frames import create_literal_df, union_all, sum_by
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import semi_join
from lakecull.operators.keys import KEY
from lakecull.operators.mutations import assign
from lakecull.operators.orphans import find_deleted_nodes
from lakecull.operators.propagation import propagate
from lakecull.operators.references import (
    NODE_COLUMNS,
    ReferenceGraph,
    join_target_nodes,
)
from lakecull.operators.summaries import (
    select_with_table_name,
    count_and_checksum_exprs,
)
from lakecull.plans.model import Reference
from lakecull.plans.registry import REFERENCES
from lakecull.sources.snapshot import MetadataRecord, Snapshot

# PII columns (names, contacts, notes and file content), matched by name in any registry table.
PERSONAL_COLUMNS = (
    "full_name",
    "email",
    "contact",
    "group_name",
    "chunk_bytes",
    "detail",
)


def extract_copy(
    purge: Purge,
    references: Sequence[Reference],
    redacted_columns: Collection[str],
    destination: str,
) -> Snapshot:
    """Publish the rows a purge deletes, the rows that reference them, and everything either set references transitively.

    Rows that share an id are copied together, so every reference that had a parent still has one. Schemas are
    preserved, with ``redacted_columns`` set to null. Each table's metadata records its ``values_blanked`` count.
    """
    graph, redacted_columns = ReferenceGraph(references, purge.plan.tables), {
        name.lower() for name in redacted_columns
    }
    snapshot = Snapshot.begin(purge.spark, destination, purge.tables.folders())
    closure = _compute_reference_closure(purge, graph)

    def write_table(table: str, folder: str) -> MetadataRecord:
        ids = closure.where(f"table_no = {graph.table_no(table)}").select(
            f"row_id AS {KEY}"
        )
        df = semi_join(purge.tables[table], purge.tables.id_column(table), ids)
        observation = Observation()
        columns_to_null = [
            name for name in df.columns if name.lower() in redacted_columns
        ]
        observed_df = df.observe(
            observation,
            sum(
                map(F.count, map(as_column, columns_to_null)), F.count(F.lit(None))
            ).alias("values"),
        )
        assign(
            observed_df, F.lit(True), dict.fromkeys(columns_to_null, F.lit(None))
        ).write.parquet(folder)
        return {
            "schema": df.schema.toNullable().jsonValue(),
            "values_blanked": observation.get["values"],
        }

    snapshot.publish_with(graph.table_names, write_table)
    return snapshot


def run_trial_purge(
    request: Request,
    destination: str,
    references: Sequence[Reference] = REFERENCES,
    redacted_columns: Collection[str] = PERSONAL_COLUMNS,
) -> DataFrame:
    """Extract a redacted copy of the data a request affects, then run the request against that copy only.

    The result has ``rows_copied``, ``copied_id_sum``, ``values_blanked`` and ``rows_deleted`` per ``table_name``.
    """
    snapshot = extract_copy(request.purge(), references, redacted_columns, destination)
    subset = snapshot.tables(request.source.schemas)
    stats_df = union_all(
        select_with_table_name(name, df, *count_and_checksum_exprs(subset, name))
        for name, df in zip(subset, subset.fetch(*subset))
    )
    redacted_counts = [
        (name, record["values_blanked"]) for name, record in snapshot.records().items()
    ]
    changes = Request(subset, request.numbers, request.scope).purge().changed()
    return sum_by(
        ["table_name"],
        stats_df.toDF("table_name", "rows_copied", "copied_id_sum"),
        create_literal_df(
            request.spark,
            redacted_counts,
            {"table_name": "string", "values_blanked": "bigint"},
        ),
        union_all(
            select_with_table_name(name, change.removed, "count(*) AS rows_deleted")
            for name, change in changes.items()
        ),
    )


def _compute_reference_closure(purge: Purge, graph: ReferenceGraph) -> Materialized:
    deleted_nodes = find_deleted_nodes(purge, graph, purge.plan.tables)
    referencing_df = join_target_nodes(graph.links(purge.tables), deleted_nodes)
    seeds_df = (
        union_all(
            df.select(*NODE_COLUMNS) for df in (deleted_nodes.rows, referencing_df)
        )
        .distinct()
        .withColumn("value", F.lit(0))
    )
    return freeze(
        propagate(
            graph,
            partial(graph.links, purge.tables),
            freeze(seeds_df),
            to_children=False,
        ).select(*NODE_COLUMNS)
    )
