"""The join implementation shared by all operators.

The right side is broadcast if its measured size allows; for a membership test it only needs to fit as a bitmap.
Otherwise both sides are shuffled in a salted join: the rows of each hot key are distributed across all tasks, and the
other side's rows for that key are replicated for every salt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakecull.concurrency import LazyCache
from lakecull.functions.columns import as_column, as_names, quoted
from lakecull.operators import bitmaps
from lakecull.operators.frozen import Materialized, get_broadcast_threshold, freeze

# Salting this many keys covers every key with at least 1% of the rows. Milder skew is left to adaptive query execution.
MAX_HOT_KEYS = 100
# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the result.
SAMPLE_FRACTION = 0.01
# Maximum right-side bytes per task for a shuffle hash join, which avoids sorting the much wider probe-side rows.
MAX_HASH_JOIN_BYTES = 32 * 1024**2

# Column names shared by both sides, or a mapping from left columns to right columns. Put the id column first.
JoinKeys = str | Sequence[str] | Mapping[str, str]
# Returns the hot values of the left side's first join key. Called only if the join requires a shuffle.
HotKeyProvider = Callable[[], list[Any]]


class KeyProfile:
    """Hot keys for selected columns of a table, computed in one pass over a sample when a join first needs them.

    The profile also applies to DataFrames derived from the table, which avoids evaluating them twice.
    """

    def __init__(self, rows: DataFrame, columns: Iterable[str]):
        names = sorted({column.lower() for column in columns})
        self._found = LazyCache(
            rows.sparkSession, {"keys": partial(_find_hot_keys_by_column, rows, names)}
        )

    def of(self, *columns: str) -> HotKeyProvider:
        """Return a provider of the keys that are hot in any of the given columns."""
        return lambda: list(
            dict.fromkeys(
                key for name in columns for key in self._found["keys"][name.lower()]
            )
        )


def lookup(
    rows: DataFrame,
    right: Materialized,
    on: JoinKeys,
    how: str = "left",
    hot: HotKeyProvider | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to a materialized right side. Null keys never match.

    ``how`` is ``inner``, or also ``left``, ``semi`` or ``anti`` if the right side has one row per key. The result has
    the columns of ``rows`` in order, followed by the right side's non-key columns. If a shuffle is required and
    ``hot`` is not provided, ``rows`` is first sampled for hot keys.
    """
    join_keys = _normalize_join_keys(on)
    if how in ("semi", "anti") and _try_pack_bitmap(rows, right, join_keys):
        return (
            mark_matches(rows, right, join_keys, "_member")
            .where(f"_member = {how == 'semi'}")
            .drop("_member")
        )
    key_aliases = {left_key: f"_side_key_{i}" for i, left_key in enumerate(join_keys)}
    right_df = right.rows.withColumnsRenamed(
        {right_key: key_aliases[left_key] for left_key, right_key in join_keys.items()}
    )
    if right.broadcastable:
        return _equi_join(rows, F.broadcast(right_df), key_aliases, how)
    return _salted_join(rows, right_df, right.size, key_aliases, how, hot)


def mark_matches(
    rows: DataFrame,
    right: Materialized,
    on: JoinKeys,
    output_column: str,
    hot: HotKeyProvider | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in ``right``, which must have one row per key."""
    join_keys = _normalize_join_keys(on)
    if bitmap := _try_pack_bitmap(rows, right, join_keys):
        (id_column, _), *other_keys = join_keys.items()
        indexed_df = rows.withColumn(bitmaps.WORD, bitmaps.word_index(id_column))
        joined_df = lookup(
            indexed_df, bitmap, {bitmaps.WORD: bitmaps.WORD, **dict(other_keys)}
        )
        return joined_df.withColumn(output_column, bitmaps.is_bit_set(id_column)).drop(
            bitmaps.WORD, bitmaps.BITS
        )
    marked_df = lookup(
        rows,
        right.select(*map(quoted, join_keys.values()), f"true AS {output_column}"),
        join_keys,
        hot=hot,
    )
    return marked_df.withColumn(output_column, F.expr(f"{output_column} IS NOT NULL"))


def needs_shuffle(rows: DataFrame, right: Materialized, on: JoinKeys) -> bool:
    """Return whether the right side of a membership test is too large to broadcast, even as a bitmap."""
    return (
        not right.broadcastable
        and _try_pack_bitmap(rows, right, _normalize_join_keys(on)) is None
    )


def _normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    return (
        dict(on) if isinstance(on, Mapping) else {name: name for name in as_names(on)}
    )


def _try_pack_bitmap(
    rows: DataFrame, right: Materialized, join_keys: Mapping[str, str]
) -> Materialized | None:
    """Return the right side's keys as a bitmap if they fit the broadcast threshold only when packed, otherwise None."""
    threshold = get_broadcast_threshold(right.rows.sparkSession)
    if not threshold < right.size <= threshold * bitmaps.KEYS_PER_WORD:
        return None
    id_dfs = [
        df.select(quoted(column))
        for df, column in zip((rows, right.rows), next(iter(join_keys.items())))
    ]
    if not all(isinstance(id_df.schema[0].dataType, IntegralType) for id_df in id_dfs):
        return None
    columns = tuple(join_keys.values())
    if columns not in right.packed:
        right.packed[columns] = freeze(bitmaps.pack(right.rows, *columns))
    return right.packed[columns] if right.packed[columns].broadcastable else None


def _equi_join(
    rows: DataFrame, right_df: DataFrame, join_keys: Mapping[str, str], how: str
) -> DataFrame:
    condition = " AND ".join(
        f"{quoted(left_key)} = {right_key}" for left_key, right_key in join_keys.items()
    )
    return rows.join(right_df, F.expr(condition), how).drop(*join_keys.values())


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    right_size: int,
    join_keys: Mapping[str, str],
    how: str,
    hot: HotKeyProvider | None,
) -> DataFrame:
    num_partitions = _get_shuffle_partitions(rows)
    left_key, right_key = _composite_keys(
        rows, dict([next(iter(join_keys.items()))]) if hot else join_keys
    )
    left_hot_keys = hot() if hot else find_hot_keys(rows, left_key, num_partitions)
    # Only an inner join can replicate left-side rows without changing the result.
    right_hot_keys = (
        [
            key
            for key in find_hot_keys(right_df, right_key, num_partitions)
            if key not in left_hot_keys
        ]
        if how == "inner"
        else []
    )
    salted_left_df = _with_salt(
        rows,
        "_salt",
        left_key,
        num_partitions,
        spread=left_hot_keys,
        copied=right_hot_keys,
    )
    salted_right_df = _with_salt(
        right_df,
        "_side_salt",
        right_key,
        num_partitions,
        spread=right_hot_keys,
        copied=left_hot_keys,
    )
    # Without a hint, Spark would use the compressed size on disk and might still broadcast the right side.
    strategy = (
        "shuffle_hash"
        if how != "inner" and right_size <= num_partitions * MAX_HASH_JOIN_BYTES
        else "merge"
    )
    return _equi_join(
        salted_left_df,
        salted_right_df.hint(strategy),
        {**join_keys, "_salt": "_side_salt"},
        how,
    ).drop("_salt")


def _composite_keys(
    rows: DataFrame, join_keys: Mapping[str, str]
) -> tuple[Column, Column]:
    """Return one expression per side that combines all join keys and is null if any of them is null."""
    left_keys = [as_column(name) for name in join_keys]
    right_keys = [as_column(name) for name in join_keys.values()]
    if len(join_keys) == 1:
        return left_keys[0], right_keys[0]

    def hash_columns(columns: Sequence[Column]) -> Column:
        return F.when(
            F.least(*(column.isNotNull() for column in columns)), F.xxhash64(*columns)
        )

    cast_right_keys = [
        column.try_cast(field.dataType)
        for column, field in zip(right_keys, rows.select(*left_keys).schema)
    ]
    return hash_columns(left_keys), hash_columns(cast_right_keys)


def _with_salt(
    rows: DataFrame,
    salt_column: str,
    key: Column,
    num_salts: int,
    spread: list[Any],
    copied: list[Any],
) -> DataFrame:
    """Add a salt column, replicating rows with a key in ``copied`` for every salt value.

    Rows with a null or ``spread`` key are salted by input partition id, and the rest get salt 0. Unlike a row hash, the
    partition id also splits duplicate rows; unlike a random number, it stays the same when a failed task is retried.
    """
    salt = F.when(
        key.isNull() | key.isin(spread), F.spark_partition_id() % num_salts
    ).otherwise(0)
    salted_df = rows.withColumn(salt_column, salt)
    if not copied:
        return salted_df
    all_salts = F.sequence(F.lit(0), F.lit(num_salts - 1))
    return salted_df.withColumn(
        salt_column,
        F.explode(F.when(key.isin(copied), all_salts).otherwise(F.array(salt_column))),
    )


def find_hot_keys(rows: DataFrame, key: Column, min_rows: int) -> list[Any]:
    """Return the most frequent non-null keys that are estimated from a sample to have at least ``min_rows`` rows."""
    return _find_hot_keys_by_column(rows.select(key.alias("key")), ["key"], min_rows)[
        "key"
    ]


def _find_hot_keys_by_column(
    rows: DataFrame, names: Sequence[str], min_rows: int | None = None
) -> dict[str, list[Any]]:
    columns = [f"key_{i}" for i in range(len(names))]
    sample_df = (
        rows.select(*map(quoted, names)).toDF(*columns).sample(SAMPLE_FRACTION, seed=0)
    )
    counts_df = (
        sample_df.groupingSets([[column] for column in columns], *columns)
        .count()
        .dropna("all", subset=columns)
    )
    frequent_df = counts_df.where(
        F.col("count")
        > max(2.0, (min_rows or _get_shuffle_partitions(rows)) * SAMPLE_FRACTION)
    )
    top_rows = (
        frequent_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS * len(names)).collect()
    )
    return {
        name: [row[i] for row in top_rows if row[i] is not None]
        for i, name in enumerate(names)
    }
