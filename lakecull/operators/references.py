"""Model related tables as a graph, with a node per row and a link (edge) per foreign key value."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.concurrency import for_each
from lakecull.functions.columns import choice_at, quoted
from lakecull.operators.frames import create_literal_df, union_all
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.lookup import lookup, needs_shuffle
from lakecull.plans.model import Reference
from lakecull.sources.tables import Tables

# A node is identified by its row id and table number. A link also identifies its target node.
NODE_COLUMNS = ("row_id", "table_no")
NEXT_NODE_COLUMNS = ("next_id", "next_table")


class ReferenceGraph:
    """Encodes tables and references as integers so that rows from all tables fit in one narrow DataFrame."""

    def __init__(
        self, references: Iterable[Reference], other_tables: Iterable[str] = ()
    ):
        self.references = tuple(references)
        linked_tables = (
            name
            for reference in self.references
            for name in (reference.table, reference.parent)
        )
        self.table_names = sorted({*linked_tables, *other_tables})

    def table_no(self, table: str) -> int:
        return self.table_names.index(table)

    def table_name(self, column: str = "table_no") -> Column:
        return choice_at(column, self.table_names).alias("table_name")

    def reference_names(self) -> tuple[Column, Column]:
        """Return columns that decode ``reference_no`` into ``table_name`` and ``column_name``."""
        return (
            choice_at(
                "reference_no", [reference.table for reference in self.references]
            ).alias("table_name"),
            choice_at(
                "reference_no", [reference.column for reference in self.references]
            ).alias("column_name"),
        )

    def every_reference(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``reference_no``."""
        return create_literal_df(
            spark,
            [(ref_no,) for ref_no in range(len(self.references))],
            {"reference_no": "int"},
        )

    def is_one_of(self, references: Iterable[Reference]) -> Column:
        """Return a predicate that matches links belonging to any of the given references."""
        return F.col("reference_no").isin(
            [self.references.index(reference) for reference in references]
        )

    def nodes(self, ids_by_table: Mapping[str, DataFrame]) -> DataFrame:
        """Convert single-column id DataFrames, keyed by table name, to nodes. Duplicates are kept."""
        return union_all(
            df.selectExpr(
                f"bigint({quoted(df.columns[0])}) AS row_id",
                f"{self.table_no(table)} AS table_no",
            )
            for table, df in ids_by_table.items()
        )

    def all_nodes(self, tables: Tables, names: Sequence[str]) -> DataFrame:
        """Return a node for every row of the named tables."""
        dfs_by_table = dict(zip(names, tables.fetch(*names)))
        return self.nodes(
            {
                name: df.select(quoted(tables.id_column(name)))
                for name, df in dfs_by_table.items()
            }
        )

    def links(
        self, tables: Tables, subset: Collection[Reference] | None = None
    ) -> DataFrame:
        """Return a link from each row to every parent it references, even a missing one. Scans each table once."""
        selected_refs = [
            reference
            for reference in self.references
            if subset is None or reference in subset
        ]
        names = list(dict.fromkeys(reference.table for reference in selected_refs))
        return union_all(
            self._links_of(
                df,
                tables.id_column(name),
                [ref for ref in selected_refs if ref.table == name],
            )
            for name, df in zip(names, tables.fetch(*names))
        )

    def links_to(self, tables: Tables, nodes: Materialized) -> DataFrame:
        """Return the links that point to the given nodes, which must be distinct.

        If the nodes are too large to broadcast together, they are joined per parent table, so that a link is shuffled
        only if the ids of its own parent table are too large to broadcast.
        """
        links = self.links(tables)
        if not needs_shuffle(links, nodes, dict(zip(NEXT_NODE_COLUMNS, NODE_COLUMNS))):
            return join_target_nodes(links, nodes)

        def get_inbound_links(parent: str) -> DataFrame:
            parent_ids = freeze(
                nodes.rows.where(F.col("table_no") == self.table_no(parent)).select(
                    "row_id"
                )
            )
            inbound = self.links(
                tables,
                [
                    reference
                    for reference in self.references
                    if reference.parent == parent
                ],
            )
            return lookup(inbound, parent_ids, {"next_id": "row_id"}, "semi")

        return union_all(
            for_each(
                tables.spark, (ref.parent for ref in self.references), get_inbound_links
            ).values()
        )

    def _links_of(
        self, df: DataFrame, id_column: str, references: Sequence[Reference]
    ) -> DataFrame:
        ref_numbers = [self.references.index(reference) for reference in references]
        keys_df = df.select(
            quoted(id_column), *(reference.value() for reference in references)
        )
        link_structs = ", ".join(
            f"struct(bigint(value_{ref_no}) AS next_id, {self.table_no(reference.parent)} AS next_table,"
            f" {ref_no} AS reference_no)"
            for ref_no, reference in zip(ref_numbers, references)
        )
        table_no = self.table_no(references[0].table)
        return (
            keys_df.toDF("row_id", *(f"value_{ref_no}" for ref_no in ref_numbers))
            .selectExpr(
                "bigint(row_id) AS row_id",
                f"{table_no} AS table_no",
                f"inline(array({link_structs}))",
            )
            .where("next_id IS NOT NULL")
        )


def reverse_links(links: DataFrame) -> DataFrame:
    """Swap the source and target of each link."""
    rename_map = {
        **dict(zip(NODE_COLUMNS, NEXT_NODE_COLUMNS)),
        **dict(zip(NEXT_NODE_COLUMNS, NODE_COLUMNS)),
    }
    return links.toDF(*(rename_map.get(name, name) for name in links.columns))


def join_target_nodes(
    links: DataFrame, nodes: Materialized, how: str = "semi"
) -> DataFrame:
    """Join links to their target nodes."""
    return lookup(links, nodes, dict(zip(NEXT_NODE_COLUMNS, NODE_COLUMNS)), how)
