"""Bitmap encoding of integer keys, with 64 keys per word.

Ids are assigned sequentially and a purge covers a time range, so its keys tend to be clustered and compress well.
The encoding is still exact for sparse ids, which take one word each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.functions.columns import quoted

KEYS_PER_WORD = 64
WORD, BITS = "_word", "_bits"


def word_index(column: str) -> Column:
    """Return the index of the bitmap word that holds the column's value."""
    return F.expr(f"shiftright(bigint({quoted(column)}), 6)")


def is_bit_set(column: str) -> Column:
    """Return whether the bit for the column's value is set in ``_bits``. The result is never null."""
    return F.expr(f"getbit({BITS}, {_bit_index_expr(column)}) <=> 1")


def pack(
    df: DataFrame, column: str, *group_cols: str, **aggregates: Column
) -> DataFrame:
    """Encode an integer column's distinct values as one ``_bits`` mask per ``_word`` and ``group_cols`` group."""
    grouped = df.groupBy(word_index(column).alias(WORD), *group_cols)
    extra_aggs = (agg.alias(name) for name, agg in aggregates.items())
    return grouped.agg(
        F.expr(f"bit_or(shiftleft(1L, {_bit_index_expr(column)})) AS {BITS}"),
        *extra_aggs,
    )


def unpack(bitmap_df: DataFrame, column: str) -> DataFrame:
    """Explode a bitmap into one row per set bit. This is the inverse of ``pack``."""
    offsets = f"filter(sequence(0, 63), bit -> getbit({BITS}, bit) = 1)"
    values = F.expr(f"explode(transform({offsets}, bit -> shiftleft({WORD}, 6) + bit))")
    return bitmap_df.where(f"{BITS} <> 0").withColumn(column, values).drop(WORD, BITS)


def _bit_index_expr(column: str) -> str:
    return f"int({quoted(column)} & 63)"
