"""Z-ordered tables that support data skipping for filters on any of the clustering columns.

The table is a regular snapshot, so any reader can skip row groups using Parquet statistics. A min/max index of its
blocks is stored alongside it, which lets a filtered read prune blocks without even listing their files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecull.errors import SchemaError
from lakecull.functions.columns import as_column
from lakecull.operators.z_order import BLOCK, POSITION, with_blocks
from lakecull.sources.files import join_path
from lakecull.sources.snapshot import MetadataRecord, Snapshot
from lakecull.sources.tables import input_folders


@dataclass(frozen=True)
class ValueRange:
    """An interval from ``low`` to ``high`` (literals or columns). A parenthesis in ``ends`` excludes that bound."""

    low: Any
    high: Any
    ends: str = "[]"

    @classmethod
    def only(cls, value: Any) -> ValueRange:
        return cls(value, value)

    def meets(self, min_value: Column, max_value: Column) -> Column:
        """Return whether this range overlaps ``[min_value, max_value]``. Nulls never match."""
        satisfies_lower_bound = (
            max_value >= self.low if self.ends[0] == "[" else max_value > self.low
        )
        return satisfies_lower_bound & (
            min_value <= self.high if self.ends[1] == "]" else min_value < self.high
        )


class ClusteredTable:
    """A Z-ordered table written to a folder by ``cluster_table``.

    Attributes:
        rows: the full table.
        blocks: one row per ``block``, with its ``row_count`` and each clustering column's ``low`` and ``high`` value.
    """

    def __init__(self, spark: SparkSession, folder: str):
        snapshot = Snapshot(spark, folder)
        ((name, record),) = snapshot.records().items()
        self.rows = snapshot.tables()[name]
        self.blocks = snapshot.kept("reports")["blocks"].rows
        self._columns = record["columns"]
        self._folder = join_path(folder, record["folder"])

    def read(self, filters: Mapping[str, ValueRange]) -> DataFrame:
        """Return the rows matching all range filters, pruning blocks by their min/max statistics."""
        candidate_blocks = (
            self.blocks.where(self._may_hold(F.struct("low", "high"), filters))
            .select("block")
            .collect()
        )
        folders = (
            join_path(self._folder, f"{BLOCK}={block_id}")
            for (block_id,) in candidate_blocks
        )
        df = (
            self.rows.sparkSession.read.schema(self.rows.schema).parquet(*folders)
            if candidate_blocks
            else self.rows.limit(0)
        )
        return df.where(
            _all_of(
                value_range.meets(as_column(name), as_column(name))
                for name, value_range in filters.items()
            )
        )

    def with_rows_read(
        self, scopes_df: DataFrame, filters: Mapping[str, ValueRange]
    ) -> DataFrame:
        """Add ``rows_read``, the number of rows scanned for each row's filter values. The index size is bounded."""

        def add_block_rows(acc: Column, block: Column) -> Column:
            return F.when(
                self._may_hold(block, filters), acc + block["row_count"]
            ).otherwise(acc)

        indexed_df = scopes_df.withColumn(
            "_index", self.blocks.agg(F.collect_list(F.struct("*"))).scalar()
        )
        return indexed_df.withColumn(
            "rows_read", F.aggregate("_index", F.lit(0).cast("bigint"), add_block_rows)
        ).drop("_index")

    def _may_hold(self, block: Column, filters: Mapping[str, ValueRange]) -> Column:
        if unknown := {name.lower() for name in filters} - {
            name.lower() for name in self._columns
        }:
            raise SchemaError(f"the table is not clustered by {sorted(unknown)}")
        return _all_of(
            value_range.meets(block["low"][name], block["high"][name])
            for name, value_range in filters.items()
        )


def cluster_table(
    name: str, df: DataFrame, columns: Sequence[str], num_blocks: int, destination: str
) -> ClusteredTable:
    """Write each row once, unchanged, to a new folder in at most ``num_blocks`` Z-ordered blocks, using one shuffle.

    Each block is written by one task, so choose ``num_blocks`` to keep blocks within a few GB. Rows are also Z-ordered
    within each block, which keeps the row groups' min/max ranges narrow.
    """
    spark = df.sparkSession
    clustered_df = with_blocks(df, columns, num_blocks)
    snapshot = Snapshot.begin(spark, destination, input_folders(df))

    def write_table(_: str, folder: str) -> MetadataRecord:
        sorted_df = clustered_df.repartitionById(
            num_blocks, BLOCK
        ).sortWithinPartitions(BLOCK, POSITION)
        sorted_df.drop(POSITION).write.partitionBy(BLOCK).parquet(folder)
        stored_df = spark.read.schema(
            StructType([*df.schema]).add(BLOCK, "integer")
        ).parquet(folder)
        snapshot.keep(
            "reports", "blocks", lambda: _compute_block_stats(stored_df, columns)
        )
        return {
            "schema": df.schema.jsonValue(),
            "columns": list(columns),
            "nested": True,
        }

    snapshot.publish_with([name.lower()], write_table)
    return ClusteredTable(spark, destination)


def _compute_block_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    min_values, max_values = (
        F.struct(*(agg_func(as_column(name)).alias(name) for name in columns))
        for agg_func in (F.min, F.max)
    )
    per_block = df.groupBy(F.col(BLOCK).alias("block"))
    return per_block.agg(
        F.count("*").alias("row_count"),
        min_values.alias("low"),
        max_values.alias("high"),
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))
