"""Z-order rows by several columns and split them into blocks with narrow value ranges in every column.

Each column is bucketed by quantile, so skewed values are spread evenly along the curve. The largest block is always
split next, and only at a bit boundary, so each block is a hyperrectangle. Equal-sized blocks would often span a jump
in the curve, and their min/max bounds would prune little. Quantiles and boundaries are sampled and only affect layout.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from lakecull.functions.columns import as_column
from lakecull.operators.frozen import freeze

BLOCK, POSITION = "_block", "_position"

MAX_COLUMNS, MAX_BLOCKS = 5, 65_536
# Approximate sample size per block, and a cap that limits the driver to collecting about a million values.
SAMPLED_PER_BLOCK, MAX_SAMPLED = 1024, 1024**2

_QUANTILE_BITS = 10
# The low bits of a Z-value break ties by input partition, so rows with identical values can span several blocks.
_TIE_BITS = 12


def with_blocks(df: DataFrame, columns: Sequence[str], num_blocks: int) -> DataFrame:
    """Add each row's Z-value as ``_position`` and its zero-based ``_block``. Nulls sort with the lowest values."""
    if not (1 <= len(columns) <= MAX_COLUMNS and 1 <= num_blocks <= MAX_BLOCKS):
        raise ValueError(
            f"a Z-order takes 1 to {MAX_COLUMNS} columns and 1 to {MAX_BLOCKS} blocks"
        )
    df = df.withColumn(
        "_tie", F.shiftrightunsigned(F.xxhash64(F.spark_partition_id()), 64 - _TIE_BITS)
    )
    fraction = min(SAMPLED_PER_BLOCK * num_blocks, MAX_SAMPLED) / max(df.count(), 1)
    sample_df = freeze(
        df.select(*map(as_column, columns), "_tie").sample(min(fraction, 1.0), seed=0)
    ).rows
    buckets = _quantile_buckets(sample_df, columns)
    positions = (
        _with_z_position(sample_df, buckets).select(POSITION).toArrow()[0].to_pylist()
    )
    boundaries = _array_literal(
        compute_block_boundaries(sorted(positions), num_blocks), LongType()
    )
    return _with_z_position(df, buckets).withColumn(
        BLOCK, _binary_search_rank(F.col(POSITION), boundaries, num_blocks.bit_length())
    )


def compute_block_boundaries(positions: Sequence[int], num_blocks: int) -> list[int]:
    """Return the start position of every block except the first, given sampled positions in ascending order."""
    boundaries = []
    block_heap = [(-len(positions), 0, len(positions))] if positions else []
    while block_heap and len(boundaries) < num_blocks - 1:
        _, start, stop = heapq.heappop(block_heap)
        if differing_bits := positions[start] ^ positions[stop - 1]:
            split_bit = differing_bits.bit_length() - 1
            boundaries.append(positions[stop - 1] >> split_bit << split_bit)
            split_index = bisect_left(positions, boundaries[-1], start, stop)
            heapq.heappush(block_heap, (start - split_index, start, split_index))
            heapq.heappush(block_heap, (split_index - stop, split_index, stop))
    return sorted(boundaries)


def _quantile_buckets(sample_df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return one expression per column that maps a value to its quantile bucket index."""
    num_buckets = 2**_QUANTILE_BITS
    names = [f"sorted_{index}" for index in range(len(columns))]
    sorted_df = sample_df.agg(
        *(F.sort_array(F.collect_list(as_column(column))) for column in columns)
    ).toDF(*names)
    boundary_exprs = (
        f"transform(sequence(1L, {num_buckets - 1}), step -> string(get({name}, int(step * size({name}) / {num_buckets}))))"
        for name in names
    )
    return [
        _binary_search_rank(
            as_column(field.name),
            _array_literal(boundaries, field.dataType),
            _QUANTILE_BITS,
        )
        for field, boundaries in zip(
            sample_df.schema, sorted_df.selectExpr(*boundary_exprs).first()
        )
    ]


def _array_literal(
    values: Sequence[str | int | None], element_type: DataType
) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<string>").try_cast(
        ArrayType(element_type)
    )


def _binary_search_rank(value: Column, sorted_array: Column, num_bits: int) -> Column:
    """Count the elements <= ``value`` by binary search. The array must have fewer than ``2 ** num_bits`` elements."""

    def advance(rank: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, rank + step - 1) <= value, rank + step
        ).otherwise(rank)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(num_bits))]), F.lit(0), advance
    )


def _with_z_position(df: DataFrame, buckets: Sequence[Column]) -> DataFrame:
    bucket_columns = {
        f"_quantile_{index}": bucket for index, bucket in enumerate(reversed(buckets))
    }
    bit_exprs = (
        f"shiftleft(bigint(getbit({name}, {bit})), {_TIE_BITS + bit * len(bucket_columns) + offset})"
        for offset, name in enumerate(bucket_columns)
        for bit in range(_QUANTILE_BITS)
    )
    return (
        df.withColumns(bucket_columns)
        .withColumn(POSITION, F.expr(" | ".join(["_tie", *bit_exprs])))
        .drop("_tie", *bucket_columns)
    )
