"""How removals depend on each other through references: cascades, restrictions and a safe order."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.operators.cascade import Purge, cascade_purge
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import anti_join
from lakecull.operators.keys import KEY
from lakecull.operators.lookup import lookup, mark_matches, needs_shuffle
from lakecull.operators.orphans import find_dangling_links, find_deleted_nodes
from lakecull.operators.propagation import find_cycles, propagate
from lakecull.operators.references import (
    NEXT_NODE_COLUMNS,
    NODE_COLUMNS,
    ReferenceGraph,
    join_target_nodes,
    reverse_links,
)
from lakecull.plans.cuts import find_min_cost_cut, build_cut_report
from lakecull.plans.model import Plan, Reference, Rule
from lakecull.sources.tables import ChangeSet, Tables

# Sentinel larger than any real wave number, with enough headroom to add path lengths without overflowing.
_INFINITE_DEPTH = 2**62


def compute_cascade_closure(
    tables: Mapping[str, DataFrame],
    references: Sequence[Reference],
    seeds: Mapping[str, DataFrame],
) -> DataFrame:
    """Return every row that a cascading delete from the seeds (ids by table) would reach, with its ``depth``."""
    tables = Tables.of(tables)
    graph = ReferenceGraph(_reachable(references, set(seeds)), seeds)
    seed_nodes = freeze(graph.nodes(seeds).distinct().withColumn("value", F.lit(0)))
    depths_df = propagate(
        graph, partial(graph.links, tables), seed_nodes, to_children=True
    )
    return depths_df.select(
        graph.table_name(), "row_id", F.col("value").cast("int").alias("depth")
    )


def _reachable(references: Sequence[Reference], tables: set[str]) -> list[Reference]:
    """Return the references reachable by a cascade from the given tables."""
    traversed_refs = [
        reference for reference in references if reference.parent in tables
    ]
    reached_tables = tables | {reference.table for reference in traversed_refs}
    return (
        traversed_refs
        if reached_tables == tables
        else _reachable(references, reached_tables)
    )


def remove_orphans(
    tables: Mapping[str, DataFrame], references: Sequence[Reference]
) -> ChangeSet:
    """Recursively remove rows whose parent is missing until no orphans remain.

    The report lists each removed ``table_name`` and ``row_id`` with its ``row_count``. ``round_no`` is 1 for the
    initial orphans and increases by one for each reference between them and the row.
    """
    tables, graph = Tables.of(tables), ReferenceGraph(references)
    child_tables = sorted({reference.table for reference in references})
    initial_orphans = freeze(
        find_dangling_links(tables, graph)
        .selectExpr(*NODE_COLUMNS, "1 AS value")
        .distinct()
    )
    orphans = freeze(
        propagate(
            graph, partial(graph.links, tables), initial_orphans, to_children=True
        )
    )

    def get_surviving_rows(table: str) -> DataFrame:
        orphan_ids = orphans.where(f"table_no = {graph.table_no(table)}").select(
            f"row_id AS {KEY}"
        )
        return anti_join(tables[table], tables.id_column(table), orphan_ids)

    counts_df = (
        lookup(graph.all_nodes(tables, child_tables), orphans, NODE_COLUMNS, "inner")
        .groupBy(*NODE_COLUMNS, "value")
        .count()
    )
    report_df = counts_df.select(
        graph.table_name(),
        "row_id",
        F.expr("count AS row_count"),
        F.expr("int(value) AS round_no"),
    )
    return ChangeSet.of(
        report_df,
        tables,
        {table: partial(get_surviving_rows, table) for table in child_tables},
    )


def is_link_table(purge: Purge, references: Sequence[Reference], table: str) -> bool:
    """Return whether the table has no inbound references and no id that identifies its rows."""
    return not purge.removes_whole_ids(table) and all(
        reference.parent != table for reference in references
    )


class RemovalGraph:
    """Graph of the ids deleted by a purge and their inbound links in the input tables."""

    def __init__(
        self, graph: ReferenceGraph, nodes: Materialized, inbound_df: DataFrame
    ):
        self.graph = graph
        self.nodes = nodes
        if needs_shuffle(inbound_df, nodes, NODE_COLUMNS):
            # Materialize the links so that sampling before the shuffle does not scan all tables a second time.
            inbound_df = freeze(inbound_df).rows
        self._inbound = freeze(
            mark_matches(inbound_df, nodes, NODE_COLUMNS, "from_removed")
        ).rows

    @classmethod
    def of(cls, purge: Purge, references: Sequence[Reference]) -> RemovalGraph:
        """Build the graph for a purge, treating deletes from link tables as already applied."""
        graph = ReferenceGraph(references, purge.plan.tables)
        entity_tables = [
            table
            for table in purge.plan.tables
            if not is_link_table(purge, references, table)
        ]
        tables = purge.next_state().updated(purge.tables.only(*entity_tables))
        nodes = find_deleted_nodes(purge, graph, entity_tables)
        return cls(graph, nodes, graph.links_to(tables, nodes))

    def links(self, references: Sequence[Reference]) -> DataFrame:
        """Return the links between deleted rows for the given references. Duplicate rows yield duplicate links."""
        return (
            self._inbound.where("from_removed")
            .where(self.graph.is_one_of(references))
            .drop("from_removed")
        )

    def holds(self) -> DataFrame:
        """Return each node's ``hold_depth``: 1 if a surviving row references it, higher if a blocked row does, else null."""
        directly_blocked_df = (
            reverse_links(self._inbound.where("NOT from_removed"))
            .selectExpr(*NODE_COLUMNS, "1 AS value")
            .distinct()
        )
        blocked_df = propagate(
            self.graph, self.links, freeze(directly_blocked_df), to_children=False
        )
        depths_df = self.nodes.rows.join(
            blocked_df.hint("merge"), list(NODE_COLUMNS), "left"
        )
        return depths_df.selectExpr(*NODE_COLUMNS, "int(value) AS hold_depth")

    def holders(self) -> DataFrame:
        """Return ``holds`` by table name, with one retained referencing row for each blocked node."""
        hold_depths = freeze(self.holds())
        blocked_nodes = hold_depths.where("hold_depth IS NOT NULL")
        inbound_df = lookup(
            join_target_nodes(self._inbound, blocked_nodes), blocked_nodes, NODE_COLUMNS
        )
        inbound_df = inbound_df.where("NOT from_removed OR hold_depth IS NOT NULL")
        # Pick the blocker closest to a row outside the purge: it is the most informative and never the blocked row itself.
        nearest_blocker = F.expr(
            "min(struct(hold_depth, reference_no, row_id)) AS holder"
        )
        blockers_df = (
            inbound_df.groupBy(*NEXT_NODE_COLUMNS)
            .agg(nearest_blocker)
            .toDF(*NODE_COLUMNS, "holder")
        )
        table, column = self.graph.reference_names()
        return (
            hold_depths.rows.join(blockers_df.hint("merge"), list(NODE_COLUMNS), "left")
            .withColumn("reference_no", F.col("holder.reference_no"))
            .select(
                self.graph.table_name(),
                "row_id",
                "hold_depth",
                table,
                column,
                "holder.row_id",
            )
            .toDF(
                "table_name",
                "row_id",
                "hold_depth",
                "holder_table",
                "holder_column",
                "holder_id",
            )
        )

    def without_held(self) -> RemovalGraph:
        """Return the subgraph that can be deleted without orphaning any surviving row."""
        deletable_nodes = freeze(
            self.holds().where("hold_depth IS NULL").select(*NODE_COLUMNS)
        )
        return RemovalGraph(
            self.graph,
            deletable_nodes,
            join_target_nodes(self._inbound.drop("from_removed"), deletable_nodes),
        )

    def linked_rows(self) -> dict[Reference, int]:
        """Count the links between deleted rows per reference, which is the cost of nullifying that reference."""
        counts = dict(
            self.links(self.graph.references).groupBy("reference_no").count().collect()
        )
        return {
            reference: counts.get(reference_no, 0)
            for reference_no, reference in enumerate(self.graph.references)
        }

    def choose_cut(self) -> list[Reference]:
        """Choose the cheapest references to nullify before ordering rows. Each table keeps its costliest self-reference."""
        costs = self.linked_rows()
        self_refs = sorted(
            (reference for reference in costs if reference.table == reference.parent),
            key=costs.get,
        )
        retained_refs = {reference.table: reference for reference in self_refs}
        return [
            *find_min_cost_cut(costs),
            *(
                reference
                for reference in self_refs
                if reference != retained_refs[reference.table]
            ),
        ]

    def cycle_links(self, cut: Sequence[Reference]) -> Materialized:
        """Return the links that form cycles among deleted rows, ignoring the ``cut`` references."""
        self_refs = _get_self_references(
            [reference for reference in self.graph.references if reference not in cut]
        )
        return freeze(
            lookup(
                self.links(self_refs),
                find_cycles(self.links(self_refs)),
                NODE_COLUMNS,
                "semi",
            ).distinct()
        )

    def waves(
        self,
        cut: Sequence[Reference],
        cycle_links: Materialized,
        cycles_cut: bool = False,
    ) -> DataFrame:
        """Return each node with its ``wave_no``: one more than the highest wave of the deleted rows that reference it.

        Unless ``cycle_links`` have been cut, rows on a cycle and all rows reachable from them get a null wave.
        """

        def get_acyclic_links(references: Sequence[Reference]) -> DataFrame:
            return lookup(
                self.links(references), cycle_links, ["row_id", "reference_no"], "anti"
            )

        initial_waves = self.nodes.select(*NODE_COLUMNS, "1L AS value")
        if cycle_links.count and not cycles_cut:
            marked_df = lookup(
                self.nodes.rows,
                cycle_links.select(*NODE_COLUMNS, f"{_INFINITE_DEPTH}L AS value"),
                NODE_COLUMNS,
            )
            initial_waves = freeze(marked_df.fillna(1, ["value"]))
        pruned_graph = ReferenceGraph(
            (ref for ref in self.graph.references if ref not in cut),
            self.graph.table_names,
        )
        waves_df = propagate(
            pruned_graph,
            get_acyclic_links if cycle_links.count else self.links,
            initial_waves,
            to_children=False,
            best=F.max,
        )
        return waves_df.selectExpr(
            *NODE_COLUMNS,
            f"int(CASE WHEN value < {_INFINITE_DEPTH}L THEN value END) AS wave_no",
        )


def _get_self_references(references: Sequence[Reference]) -> list[Reference]:
    """Return the self-references. Raise if a table has more than one or if a cycle between tables remains."""
    self_refs = [
        reference for reference in references if reference.table == reference.parent
    ]
    cross_table_refs = [
        reference for reference in references if reference.table != reference.parent
    ]
    cyclic_refs = [
        ref
        for ref in cross_table_refs
        if ref in _reachable(cross_table_refs, {ref.table})
    ]
    if cyclic_refs or len({reference.table for reference in self_refs}) < len(
        self_refs
    ):
        raise ValueError(
            f"cut one of these references to order the rows: {cyclic_refs or self_refs}"
        )
    return self_refs


def evaluate_restricted_purge(
    purge: Purge, references: Sequence[Reference]
) -> DataFrame:
    """Report whether each id in a purge is deletable under enforced foreign keys, and its ``hold_depth`` if not."""
    removal_graph = RemovalGraph.of(purge, references)
    deletable = F.col("hold_depth").isNull().alias("deletable")
    return removal_graph.holds().select(
        removal_graph.graph.table_name(), "row_id", deletable, "hold_depth"
    )


def exclude_blocked_rows(
    purge: Purge, references: Sequence[Reference], blockers_df: DataFrame
) -> Purge:
    """Limit a purge to deletes that preserve referential integrity, given ``RemovalGraph.holders``. Nothing is nullified."""
    rules, keys = [], {}
    for table in purge.plan.tables:
        if is_link_table(purge, references, table):
            delete_rules = {
                rule_no: rule
                for rule_no, rule in purge.rules.items()
                if rule.table == table and not rule.clears
            }
            rules += delete_rules.values()
            keys |= {
                rule.keys: purge.keys_of(rule_no)
                for rule_no, rule in delete_rules.items()
            }
        else:
            rules.append(Rule(table, purge.tables.id_column(table), f"free-{table}"))
            deletable_df = blockers_df.where(
                (F.col("table_name") == table) & F.col("hold_depth").isNull()
            )
            keys[f"free-{table}"] = deletable_df.select("row_id")
    return cascade_purge(
        purge.tables, Plan({}, tuple(rules), purge.plan.row_ids), keys=keys
    )


def plan_cycle_cuts(
    purge: Purge,
    references: Sequence[Reference],
    non_nullable_refs: Collection[Reference] = (),
) -> DataFrame:
    """Count a purge's links and report the references to nullify and the table order (see ``build_cut_report``)."""
    return build_cut_report(
        purge.spark, RemovalGraph.of(purge, references).linked_rows(), non_nullable_refs
    )


def plan_delete_batches(
    purge: Purge,
    references: Sequence[Reference],
    cut: Sequence[Reference] | None = None,
) -> DataFrame:
    """Group the ids deleted by a purge into ordered batches (waves), children first.

    The ``cut`` references are nullified beforehand and default to those that require the fewest updates.
    """
    removal_graph = RemovalGraph.of(purge, references)
    cut = removal_graph.choose_cut() if cut is None else cut
    return removal_graph.waves(cut, removal_graph.cycle_links(cut)).select(
        removal_graph.graph.table_name(), "row_id", "wave_no"
    )
