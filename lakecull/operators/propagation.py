"""Propagate values along references to any depth, in a number of iterations logarithmic in that depth.

Tables are visited in topological order, so most references are followed exactly once. Only references that are part
of a table cycle need iteration. A row normally has just one such reference, so two consecutive hops can be joined
into one without adding links, doubling the distance covered by each iteration (pointer jumping).
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.operators.frozen import Materialized, freeze, union_materialized
from lakecull.operators.lookup import lookup
from lakecull.operators.references import (
    NEXT_NODE_COLUMNS,
    NODE_COLUMNS,
    ReferenceGraph,
    join_target_nodes,
    reverse_links,
)
from lakecull.plans.model import Reference

# Use ``F.min`` for shortest paths and ``F.max`` for longest paths.
Aggregator = Callable[[str], Column]
LinkSource = Callable[[Collection[Reference]], DataFrame]


def propagate(
    graph: ReferenceGraph,
    get_links: LinkSource,
    seeds: Materialized,
    to_children: bool,
    best: Aggregator = F.min,
) -> DataFrame:
    """Return each reachable node with the min or max, over all seeds, of the seed's ``value`` plus its hop count.

    Args:
        graph: the references to follow.
        get_links: returns the child-to-parent links for a subset of those references.
        seeds: one row per starting node, with its ``value``.
        to_children: follow links from parent to child if true, otherwise from child to parent.
        best: the aggregate function: ``F.min``, or ``F.max`` if the links are acyclic.
    """
    edges = {
        ref: (ref.parent, ref.table) if to_children else (ref.table, ref.parent)
        for ref in graph.references
    }

    def get_directed_links(references: Sequence[Reference]) -> DataFrame:
        links = get_links(references)
        return (reverse_links(links) if to_children else links).select(
            *NODE_COLUMNS, *NEXT_NODE_COLUMNS
        )

    def is_in_tables(tables: Collection[str]) -> Column:
        return F.col("table_no").isin([graph.table_no(table) for table in tables])

    values_by_layer: dict[frozenset[str], Materialized] = {}

    def initialize_layer(layer: frozenset[str]) -> Materialized:
        layer_seeds = seeds.where(is_in_tables(layer))
        inbound_refs = [
            ref
            for ref, (source, target) in edges.items()
            if target in layer and source not in layer
        ]
        if not inbound_refs:
            return layer_seeds
        sources = {edges[reference][0] for reference in inbound_refs}
        upstream = union_materialized(
            [values for tables, values in values_by_layer.items() if tables & sources]
        )
        return _merge_best_values(
            layer_seeds,
            _propagate_step(
                upstream.where(is_in_tables(sources)),
                get_directed_links(inbound_refs),
                1,
            ),
            best,
        )

    for layer in _topological_layers(graph.table_names, list(edges.values())):
        cyclic_refs = [
            ref for ref, endpoints in edges.items() if layer.issuperset(endpoints)
        ]
        if cyclic_refs:
            values, steps = run_concurrently(
                seeds.rows.sparkSession,
                partial(initialize_layer, layer),
                partial(freeze, get_directed_links(cyclic_refs).distinct()),
            )
            has_single_parent = len(
                {reference.table for reference in cyclic_refs}
            ) == len(cyclic_refs)
            values_by_layer[layer] = _propagate_until_converged(
                values, steps, best, jump=has_single_parent
            )
        else:
            values_by_layer[layer] = initialize_layer(layer)
    return union_materialized(list(values_by_layer.values())).rows


def _topological_layers(
    tables: Sequence[str], edges: Sequence[tuple[str, str]]
) -> list[frozenset[str]]:
    """Group tables into layers so that every edge points to a later layer or is part of a cycle within one layer."""
    upstream: Mapping[str, set[str]] = {table: {table} for table in tables}
    for _ in tables:
        for source, target in edges:
            upstream[target].update(upstream[source])

    @cache
    def get_depth(table: str) -> int:
        return max(
            (
                get_depth(other) + 1
                for other in upstream[table]
                if table not in upstream[other]
            ),
            default=0,
        )

    levels = sorted(set(map(get_depth, tables)))
    return [
        frozenset(table for table in tables if get_depth(table) == level)
        for level in levels
    ]


def _propagate_step(values: Materialized, links: DataFrame, length: int) -> DataFrame:
    return reverse_links(lookup(links, values, NODE_COLUMNS, "inner")).selectExpr(
        *NODE_COLUMNS, f"value + {length} AS value"
    )


def _merge_best_values(
    values: Materialized, offers: DataFrame, best: Aggregator
) -> Materialized:
    combined = values.rows.withColumn("before", F.col("value")).unionByName(
        offers, allowMissingColumns=True
    )
    merged = combined.groupBy(*NODE_COLUMNS).agg(
        best("value").alias("value"), F.max("before").alias("before")
    )
    return freeze(merged, improved=F.expr("count_if(NOT value <=> before)")).select(
        *NODE_COLUMNS, "value"
    )


def _propagate_until_converged(
    values: Materialized, steps: Materialized, best: Aggregator, jump: bool
) -> Materialized:
    spark, length = values.rows.sparkSession, 1
    while steps.count and values.count:
        update_values = partial(
            _merge_best_values,
            values,
            _propagate_step(values, steps.rows, length),
            best,
        )
        if jump:
            values, steps = run_concurrently(
                spark, update_values, partial(_double_links, steps)
            )
            length *= 2
        else:
            values = update_values()
        if not values.measures["improved"]:
            break
    return values


def _double_links(steps: Materialized) -> Materialized:
    next_steps = steps.select(
        *NODE_COLUMNS, "next_id AS far_id", "next_table AS far_table"
    )
    joined = join_target_nodes(steps.rows, next_steps, "inner")
    return freeze(
        joined.selectExpr(*NODE_COLUMNS, "far_id AS next_id", "far_table AS next_table")
    )


def find_cycles(links: DataFrame) -> Materialized:
    """Return the nodes that are part of a cycle, each with the lowest ``row_id`` in its cycle as ``cycle_id``.

    Each node must have at most one successor. Every iteration doubles the hop length and drops nodes with no
    predecessor or with a dangling link. The nodes that remain at convergence are on cycles.
    """
    steps = freeze(
        links.selectExpr(
            *NODE_COLUMNS, *NEXT_NODE_COLUMNS, "row_id AS cycle_id"
        ).distinct()
    )
    while steps.count:
        with_predecessor = steps.rows.join(
            reverse_links(steps.rows).select(*NODE_COLUMNS).distinct(),
            list(NODE_COLUMNS),
            "semi",
        )
        next_steps = steps.select(
            *NODE_COLUMNS,
            "next_id AS far_id",
            "next_table AS far_table",
            "cycle_id AS far_cycle",
        )
        doubled_steps = join_target_nodes(
            with_predecessor, next_steps, "inner"
        ).selectExpr(
            *NODE_COLUMNS,
            "far_id AS next_id",
            "far_table AS next_table",
            "least(cycle_id, far_cycle) AS cycle_id",
            "cycle_id <> far_cycle AS disputed",
        )
        previous_count = steps.count
        steps = freeze(doubled_steps, disputed=F.count_if("disputed"))
        if steps.count == previous_count and not steps.measures["disputed"]:
            break
    return steps.select(*NODE_COLUMNS, "cycle_id")
