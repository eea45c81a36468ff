"""Break foreign key cycles so that tables can be purged children first.

Nulling a reference costs one update per row that uses it. The cheapest set of references whose removal makes the graph
acyclic is a minimum feedback arc set. Spark computes the costs; the search here only needs one number per reference.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cache
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from lakecull.errors import PlanError
from lakecull.operators.frames import create_literal_df
from lakecull.plans.model import Reference

_REPORT_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "linked_rows": "bigint",
    "is_cut": "boolean",
    "child_step": "int",
    "parent_step": "int",
}


def find_min_cost_cut(
    costs: Mapping[Reference, int], not_null: Collection[Reference] = ()
) -> list[Reference]:
    """Return the lowest-cost set of references whose removal breaks all cycles, ignoring self-references.

    Ties are broken by fewest references, then alphabetically by table and column. References in ``not_null`` cannot
    be nulled, so a cycle consisting only of those raises ``PlanError``.

    The result is exact. In each strongly connected component, one table must be purged first, which cuts all references
    to it, and the rest splits into smaller components. Runtime is exponential only in the size of a dense component.
    """
    edges = sorted(
        (ref for ref in costs if ref.table != ref.parent),
        key=lambda ref: (ref.table, ref.column, ref.parent),
    )

    def score_cut(cut: Sequence[int]) -> tuple:
        return (
            sum(edges[i] in not_null for i in cut),
            sum(costs[edges[i]] for i in cut),
            len(cut),
            cut,
        )

    def cut_subgraph(tables: frozenset[str]) -> list[int]:
        return [
            i
            for component in _strongly_connected_components(tables, edges)
            for i in cut_component(component)
        ]

    @cache
    def cut_component(component: frozenset[str]) -> list[int]:
        def build_candidate_cut(first_table: str) -> list[int]:
            inbound = (
                i
                for i, edge in enumerate(edges)
                if edge.parent == first_table and edge.table in component
            )
            return sorted([*inbound, *cut_subgraph(component - {first_table})])

        return min(map(build_candidate_cut, component), key=score_cut)

    cut = [
        edges[i] for i in sorted(cut_subgraph(frozenset(edge.table for edge in edges)))
    ]
    if not_null_violations := [reference for reference in cut if reference in not_null]:
        raise PlanError(
            f"no reference can be cleared on the cycles through {not_null_violations}"
        )
    return cut


def compute_table_steps(
    references: Collection[Reference], cut: Collection[Reference]
) -> dict[str, int]:
    """Return each table's purge step: 1 + its highest child step (0 if none), ignoring cut and self-references."""
    children = {
        table: set()
        for reference in references
        for table in (reference.table, reference.parent)
    }
    for reference in references:
        if reference not in cut and reference.table != reference.parent:
            children[reference.parent].add(reference.table)
    steps = {}
    for table in TopologicalSorter(children).static_order():
        steps[table] = 1 + max((steps[child] for child in children[table]), default=0)
    return steps


def build_cut_report(
    spark: SparkSession,
    costs: Mapping[Reference, int],
    not_null: Collection[Reference] = (),
) -> DataFrame:
    """Return one row per reference with its cost (``linked_rows``), ``is_cut`` flag, and child and parent steps."""
    cut = find_min_cost_cut(costs, not_null)
    steps = compute_table_steps(costs, cut)
    rows = [
        (ref.table, ref.column, cost, ref in cut, steps[ref.table], steps[ref.parent])
        for ref, cost in costs.items()
    ]
    return create_literal_df(spark, rows, _REPORT_SCHEMA)


def _strongly_connected_components(
    tables: frozenset[str], edges: Sequence[Reference]
) -> Iterator[frozenset[str]]:
    """Yield the strongly connected components that contain at least two tables."""
    forward_edges = [
        (edge.table, edge.parent)
        for edge in edges
        if edge.table in tables and edge.parent in tables
    ]
    reverse_edges = [(parent, table) for table, parent in forward_edges]
    remaining = set(tables)
    while remaining:
        start = remaining.pop()
        component = _find_reachable(start, forward_edges) & _find_reachable(
            start, reverse_edges
        )
        remaining -= component
        if len(component) > 1:
            yield component


def _find_reachable(start: str, edges: Sequence[tuple[str, str]]) -> frozenset[str]:
    visited = {start}
    while (
        frontier := {target for source, target in edges if source in visited} - visited
    ):
        visited |= frontier
    return frozenset(visited)
