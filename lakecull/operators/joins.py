"""Semi joins and anti joins against key sets. Null keys never match, and duplicate keys never duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from lakecull.errors import UnreadableKeyError
from lakecull.functions.text import cast_key, is_unreadable_key
from lakecull.operators.filters import filter_flag, filter_scope
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.keys import KEY, Keys, freeze_keys, explode_keys
from lakecull.operators.lookup import lookup, mark_matches

# (table name, column joined to the current keys, column that provides the next keys)
PathStep = tuple[str, str, str]


def semi_join(rows: DataFrame, column: str, keys: Keys) -> DataFrame:
    """Return the rows where ``column`` is in ``keys``."""
    return lookup(rows, freeze_keys(keys), {column: KEY}, "semi")


def anti_join(rows: DataFrame, column: str, keys: Keys) -> DataFrame:
    """Return the rows where ``column`` is null or not in ``keys``."""
    return lookup(rows, freeze_keys(keys), {column: KEY}, "anti")


def mark_members(
    rows: DataFrame, column: str, keys: Keys, output_column: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether ``column`` is in ``keys``."""
    return mark_matches(rows, freeze_keys(keys), {column: KEY}, output_column)


def semi_join_flagged(
    rows: DataFrame,
    column: str,
    worklist_df: DataFrame,
    key_column: str,
    flag_column: str,
) -> DataFrame:
    """Return the rows where ``column`` matches the key of a flagged worklist entry."""
    return semi_join(
        rows, column, explode_keys(filter_flag(worklist_df, flag_column), key_column)
    )


def cast_numeric_keys(
    text_keys_df: DataFrame, dtype: str = "bigint", strict: bool = False
) -> DataFrame:
    """Cast a single column of string keys to a numeric type. Drop invalid keys, or raise an error if ``strict``.

    Strict validation runs separately because the optimizer could push a failing cast down to rows that were never selected.
    """
    text_keys_df = text_keys_df.toDF(KEY)
    if strict and (
        invalid_row := text_keys_df.where(is_unreadable_key(KEY, dtype)).first()
    ):
        raise UnreadableKeyError(f"not a {dtype} key: {invalid_row[KEY]!r}")
    return explode_keys(text_keys_df, cast_key(KEY, dtype))


def semi_join_cast(
    rows: DataFrame,
    column: str,
    text_keys_df: DataFrame,
    dtype: str = "bigint",
    strict: bool = False,
) -> DataFrame:
    """Semi join a numeric column against string keys after casting them to ``dtype``."""
    return semi_join(rows, column, cast_numeric_keys(text_keys_df, dtype, strict))


def lookup_join(
    keys: DataFrame, source_df: DataFrame, on: str, scope: Column | None = None
) -> DataFrame:
    """Inner join ``keys`` to the source rows that satisfy ``scope``, using ``on`` as the join key."""
    return lookup(filter_scope(source_df, scope), freeze(keys), on, "inner")


def follow_join_path(
    tables: Mapping[str, DataFrame], seed_keys: Keys, path: Sequence[PathStep]
) -> Materialized:
    """Propagate keys through a chain of joins, reading only key columns and deduplicating at each step."""
    keys = freeze_keys(seed_keys)
    for table, join_column, next_key_column in path:
        keys = freeze_keys(
            explode_keys(semi_join(tables[table], join_column, keys), next_key_column)
        )
    return keys
