"""k-anonymity by strict Mondrian partitioning (LeFevre et al., 2006).

The space of quasi-identifiers (traits) is split recursively at the median of the trait with the widest range, as long
as both sides have at least k rows. Values are rank-encoded, so any orderable type is supported, and the width of a
range is the fraction of the trait's distinct values that it covers.

Rows with identical traits are first aggregated into one weighted point to avoid skew. While a region has too many
points for one task, several levels of splits are computed at once from a sample. This is safe because a split that
leaves k sampled points on each side also leaves at least k rows. A single task then finishes each region.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecull.concurrency import run_concurrently
from lakecull.functions.columns import as_column, quoted
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.keys import number_rows
from lakecull.operators.lookup import lookup
from lakecull.shipping import ship_library

POINTS_PER_TASK = 256 * 1024

# Levels of splits applied per pass over the points, and the approximate sample size per region used to choose them.
_LEVELS, _SAMPLED = 6, 8192
_NO_SPLIT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class AnonymizationResult:
    """Per-row ``row_id``, ``look_alikes``, ``at_risk``, ``class_id``, ``class_size`` and equivalence class ranges."""

    rows: DataFrame
    k: int

    def release(self) -> DataFrame:
        """Return the publishable data: the size and ranges of each class with at least k rows, without ids."""
        classes = self.rows.where(F.col("class_size") >= self.k).drop(
            "row_id", "look_alikes", "at_risk", "class_id"
        )
        return classes.distinct()


def anonymize(
    rows: DataFrame,
    row_id: str,
    traits: Mapping[str, str | Column],
    k: int,
    points_per_task: int = POINTS_PER_TASK,
) -> AnonymizationResult:
    """Partition rows into minimal equivalence classes of at least ``k`` rows, or one class if there are fewer rows.

    ``look_alikes`` counts the rows with identical traits, and a row is ``at_risk`` if that count is below ``k``.
    A class is identified by its minimum row id and has ``<trait>_low`` and ``<trait>_high`` bounds for each trait. Any
    two classes have disjoint ranges in at least one trait. Nulls sort first, and duplicate rows are counted separately.
    """
    if k < 1 or not traits:
        raise ValueError("name at least one trait, and a class size of at least 1")
    values, ranks = (
        [f"{prefix}_{i}" for i in range(len(traits))] for prefix in ("value", "rank")
    )
    ranked = rows.select(*map(as_column, [row_id, *traits.values()])).toDF(
        "row_id", *values
    )
    rank_tables = run_concurrently(
        rows.sparkSession,
        *(
            partial(_rank_distinct_values, ranked, *names)
            for names in zip(values, ranks)
        ),
    )
    for value, table in zip(values, rank_tables):
        ranked = lookup(ranked, table, value)
    ranked = freeze(ranked.fillna(0, ranks)).rows

    points = ranked.groupBy(*ranks, *values).agg(
        F.expr("count(*) AS look_alikes"), F.expr("min(row_id) AS lowest")
    )
    classified = _MondrianPartitioner(
        ranks, np.array([table.count + 1 for table in rank_tables]), k
    ).classify(points, points_per_task)
    # Window partitions stay small: a class that cannot be split has fewer than 2k points per trait.
    class_window = "OVER (PARTITION BY region, class_no)"
    bounds = (
        f"{agg}_by({value}, {rank}) {class_window} AS {quoted(f'{name}_{suffix}')}"
        for name, value, rank in zip(traits, values, ranks)
        for agg, suffix in (("min", "low"), ("max", "high"))
    )
    class_aggs = (
        f"min(lowest) {class_window} AS class_id",
        f"sum(look_alikes) {class_window} AS class_size",
    )
    generalized = classified.selectExpr(
        *ranks, "look_alikes", f"look_alikes < {k:d} AS at_risk", *class_aggs, *bounds
    )
    return AnonymizationResult(
        lookup(ranked.drop(*values), freeze(generalized), ranks).drop(*ranks), k
    )


def _rank_distinct_values(rows: DataFrame, value: str, rank: str) -> Materialized:
    """Rank the distinct non-null values of a trait, starting at 1."""
    return freeze(
        number_rows(
            rows.select(value).where(f"{value} IS NOT NULL").distinct(),
            [F.col(value)],
            rank,
        )
    )


@dataclass(frozen=True)
class _MondrianPartitioner:
    """Partitions points on the ``ranks`` columns. ``distinct`` holds the cardinality of each trait."""

    ranks: Sequence[str]
    distinct: np.ndarray
    k: int

    def classify(self, points: DataFrame, points_per_task: int) -> DataFrame:
        """Assign each point a ``region`` and a ``class_no`` within that region."""
        ship_library(points.sparkSession)
        # A sample of this size almost always contains a valid split.
        sample_size = max(min(_SAMPLED, points_per_task), 8 * self.k * len(self.ranks))
        is_oversized = F.col("count") > max(points_per_task, sample_size)
        points = freeze(points.withColumn("region", F.lit(""))).rows
        while (
            oversized_regions := freeze(
                points.groupBy("region").count().where(is_oversized)
            )
        ).count:
            is_sampled = (
                F.pmod(F.xxhash64("region", *self.ranks), "count") < sample_size
            )
            sample = lookup(
                points.select("region", *self.ranks),
                oversized_regions,
                "region",
                "inner",
            ).where(is_sampled)
            schema = "region string, traits array<bigint>, thresholds array<bigint>"
            trees = freeze(
                sample.groupBy("region").applyInArrow(
                    lambda table: self._tree(table), schema
                )
            )
            points = freeze(self._descend(lookup(points, trees, "region"))).rows
        schema = StructType([*points.schema]).add("class_no", "long")
        return points.groupBy("region").applyInArrow(
            lambda table: self._classes(table), schema
        )

    def _descend(self, points: DataFrame) -> DataFrame:
        """Route each point to a leaf of its region's split tree, if any. Node n has children 2n and 2n + 1."""
        child_expr = f"2 * node + int(array({', '.join(self.ranks)})[traits[node]] >= thresholds[node])"
        leaf = F.expr(
            f"string(aggregate(sequence(1, {_LEVELS}), 1, (node, level) -> {child_expr}))"
        )
        return points.withColumn("region", F.concat_ws("/", "region", leaf)).drop(
            "traits", "thresholds"
        )

    def _tree(self, sample: pa.Table) -> pa.Table:
        traits = np.zeros(2**_LEVELS, np.int64)
        thresholds = np.full(2**_LEVELS, _NO_SPLIT)
        for node, _, split in self._divide(
            sample, np.ones(len(sample), np.int64), 2**_LEVELS
        ):
            if split:
                traits[node], thresholds[node] = split
        return pa.table(
            {
                "region": sample["region"][:1],
                "traits": [traits],
                "thresholds": [thresholds],
            }
        )

    def _classes(self, points: pa.Table) -> pa.Table:
        labels = np.zeros(len(points), np.int64)
        for class_no, (_, members, split) in enumerate(
            self._divide(points, points["look_alikes"].to_numpy(), np.inf)
        ):
            if not split:
                labels[members] = class_no
        return points.append_column("class_no", [labels])

    def _divide(
        self, points: pa.Table, weights: np.ndarray, first_leaf: float
    ) -> Iterator[tuple[int, np.ndarray, tuple[int, int] | None]]:
        """Yield each tree node with its point indices and split. Nodes from ``first_leaf`` onward are not split."""
        ranks = np.column_stack([points[name].to_numpy() for name in self.ranks])
        stack = [(1, np.arange(len(points)))]
        while stack:
            node, members = stack.pop()
            split = (
                self._best_cut(ranks[members], weights[members])
                if node < first_leaf
                else None
            )
            yield node, members, split
            if split:
                is_right = ranks[members, split[0]] >= split[1]
                stack += (2 * node, members[~is_right]), (
                    2 * node + 1,
                    members[is_right],
                )

    def _best_cut(
        self, ranks: np.ndarray, weights: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the most balanced split of the widest splittable trait as (trait, right side's min rank), or None."""
        if (total := weights.sum()) < 2 * self.k or len(ranks) < 2:
            return None
        for trait in np.argsort(-np.ptp(ranks, axis=0) / self.distinct, kind="stable"):
            order = np.argsort(ranks[:, trait])
            sorted_ranks = ranks[order, trait]
            left_sizes = np.cumsum(weights[order[:-1]])
            min_child_sizes = np.minimum(left_sizes, total - left_sizes) * (
                sorted_ranks[1:] != sorted_ranks[:-1]
            )
            if min_child_sizes.max() >= self.k:
                return trait, sorted_ranks[min_child_sizes.argmax() + 1]
        return None
