"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.operators.frozen import Materialized, freeze, union_materialized
from lakecull.operators.lookup import lookup


def build_star_edges(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Build an edge from each member to the minimum member of its ``group_cols`` group, avoiding pairwise edges."""
    hubs = memberships.groupBy(*group_cols).agg(
        F.min(member_col).alias("_hub"), F.max(member_col).alias("_last")
    )
    joined = lookup(
        memberships,
        freeze(hubs.where("_hub < _last").drop("_last")),
        group_cols,
        "inner",
    )
    return joined.select(member_col, "_hub")


def connected_components(edges: DataFrame) -> Materialized:
    """Return each ``node`` with the minimum node of its component as ``root``. Root nodes themselves are omitted.

    Each iteration links every node to its minimum neighbour and contracts the resulting trees to their roots. Edges
    between different trees form the next, smaller graph. Two iterations at least halve the number of nodes with edges.
    """
    edges = _normalize_edges(edges.toDF("one", "other"))
    forests = []
    while True:
        forest = _compress_paths(
            freeze(
                edges.rows.groupBy(F.col("one").alias("node")).agg(
                    F.min("other").alias("root")
                )
            )
        )
        forests.append(forest)
        contracted = edges.rows
        for endpoint in ("one", "other"):
            contracted = (
                lookup(contracted, forest, {endpoint: "node"})
                .withColumn(endpoint, F.coalesce("root", endpoint))
                .drop("root")
            )
        edges = _normalize_edges(contracted)
        if not edges.count:
            return (
                _compress_paths(union_materialized(forests))
                if len(forests) > 1
                else forest
            )


def _normalize_edges(edges: DataFrame) -> Materialized:
    oriented = edges.where("one <> other").selectExpr(
        "greatest(one, other) AS one", "least(one, other) AS other"
    )
    return freeze(oriented.distinct())


def _compress_paths(forest: Materialized) -> Materialized:
    """Point every node at the root of its tree using pointer jumping. Each pass reduces the height to a third."""
    while forest.count:
        parents = forest.select("node", "root AS higher")
        compressed = forest.rows
        for _ in range(2):
            compressed = lookup(compressed.drop("higher"), parents, {"root": "node"})
            compressed = compressed.withColumn("root", F.coalesce("higher", "root"))
        forest = freeze(compressed, climbing=F.count("higher")).select("node", "root")
        if not forest.measures["climbing"]:
            break
    return forest
