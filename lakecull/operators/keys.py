"""Key sets: single-column DataFrames of ids. They stay distributed and are never collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.functions.columns import as_column, explode_distinct
from lakecull.operators.frames import create_literal_df, union_all, sum_by
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.lookup import lookup, needs_shuffle

KEY = "key"

# Any single-column DataFrame, or a materialized set of distinct values in a column named ``key``.
Keys = DataFrame | Materialized

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def distinct_keys(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the distinct non-null values across the given columns."""
    return explode_keys(df, *columns).distinct()


def explode_keys(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode each row into one ``key`` row per distinct non-null value in the given columns."""
    value = explode_distinct(*columns) if len(columns) > 1 else as_column(columns[0])
    return df.select(value.alias(KEY)).where(f"{KEY} IS NOT NULL")


def union_keys(*key_sets: DataFrame) -> DataFrame:
    """Union and deduplicate single-column DataFrames. Null is kept once if present."""
    return union_all(keys.toDF(KEY) for keys in key_sets).distinct()


def freeze_keys(keys: Keys) -> Materialized:
    """Materialize the distinct non-null keys unless already materialized. Call this first to reuse a key set."""
    return (
        keys
        if isinstance(keys, Materialized)
        else freeze(distinct_keys(keys.toDF(KEY), KEY))
    )


def sort_keys(keys: DataFrame, column: str, descending: bool = False) -> DataFrame:
    """Sort by a key column, treating null as the highest value."""
    key = as_column(column)
    return keys.orderBy(key.desc_nulls_first() if descending else key.asc_nulls_last())


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a global 1-based row number without shuffling to a single partition. ``order_by`` must have no ties.

    Each range partition is numbered locally and then offset by the row count of the preceding partitions. There is
    one range per shuffle partition, which bounds the size of both the collect and the broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = freeze(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    ).rows
    indexed_df = indexed_df.withColumn("_range", F.shiftright("_place", _ROW_BITS))
    offsets, cumulative_count = [], 0
    for partition_id, row_count in sorted(
        indexed_df.groupBy("_range").count().collect()
    ):
        offsets.append(
            (partition_id, cumulative_count + 1 - (partition_id << _ROW_BITS))
        )
        cumulative_count += row_count
    offsets_df = create_literal_df(
        df.sparkSession, offsets, {"_range": "bigint", "_shift": "bigint"}
    )
    numbered_df = indexed_df.join(F.broadcast(offsets_df), "_range").withColumn(
        output_column, F.expr("_place + _shift")
    )
    return numbered_df.drop("_place", "_range", "_shift")


def count_surviving_references(
    candidates: Keys, surviving_refs_df: DataFrame
) -> DataFrame:
    """Return each candidate ``key`` with its reference count (``holders``). Keys with a count of 0 are safe to delete.

    ``surviving_refs_df`` has a single column, with one row for each key that a surviving row references.
    """
    candidates = freeze_keys(candidates)
    refs_df = surviving_refs_df.toDF(KEY)
    if not needs_shuffle(refs_df, candidates, KEY):
        refs_df = lookup(refs_df, candidates, KEY, "semi")
    counts_df = sum_by(
        [KEY],
        candidates.rows.selectExpr(KEY, "1 AS listed"),
        refs_df.selectExpr(KEY, "1 AS holders"),
    )
    return counts_df.where("listed > 0").drop("listed")
