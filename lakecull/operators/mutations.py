"""Updates and deletes on immutable tables. Each returns the table's new state, preserving its columns and types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.functions.columns import as_column, as_names, quoted
from lakecull.operators.filters import filter_flag, filter_not_null, filter_scope
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import (
    PathStep,
    follow_join_path,
    mark_members,
    cast_numeric_keys,
    semi_join,
)
from lakecull.operators.keys import KEY, Keys, distinct_keys, freeze_keys, explode_keys
from lakecull.operators.lookup import lookup
from lakecull.operators.matching import MatchCondition, with_first_match

_MATCHED = "_matched"


class DeleteResult(NamedTuple):
    """The surviving and removed rows of a delete. Together they contain every input row, including duplicates."""

    survivors: DataFrame
    removed: DataFrame


def assign(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update existing columns where ``condition`` is true, preserving each column's name casing and data type."""
    fields = {field.name.lower(): field for field in rows.schema}
    updates = {}
    for name, value in values.items():
        field = fields[name.lower()]
        updates[field.name] = F.when(condition, value.cast(field.dataType)).otherwise(
            as_column(field.name)
        )
    return rows.withColumns(updates)


def first_per_key(
    rows: DataFrame,
    key_columns: Sequence[str],
    values: Mapping[str, str],
    tie_break: str,
) -> DataFrame:
    """For each key, select ``values`` (alias to source column) from the row with the lowest ``tie_break``."""
    rank = as_column(tie_break)
    fields = [as_column(column).alias(name) for name, column in values.items()]
    first_row = F.min(
        F.struct(rank.isNull().alias("_unranked"), rank.alias("_rank"), *fields)
    ).alias("_first")
    key_columns = [quoted(name) for name in key_columns]
    return (
        rows.groupBy(*key_columns)
        .agg(first_row)
        .select(*key_columns, *(f"_first.{quoted(name)}" for name in values))
    )


def find_best_matches(
    target_df: DataFrame,
    source_df: DataFrame,
    on: str,
    values: Mapping[str, str],
    tie_break: str,
) -> Materialized:
    """For each join key present in both tables, select ``values`` from the source row with the lowest ``tie_break``.

    Both sides are deduplicated by key before the join, so hot keys do not cause skew.
    """
    deduplicated_df = first_per_key(
        filter_not_null(source_df, on), [on], values, tie_break
    )
    return freeze(
        deduplicated_df.join(distinct_keys(target_df, on).toDF(on), on, "semi")
    )


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    on: str,
    assignments: Mapping[str, str],
    tie_break: str,
    scope: Column | None = None,
) -> DataFrame:
    """Copy columns (target name to source name) from the matching in-scope source row with the lowest ``tie_break``.

    Multiple matches never duplicate rows, null source values overwrite the target, and unmatched rows are unchanged.
    """
    return apply_matches(
        target_df,
        find_best_matches(
            target_df, filter_scope(source_df, scope), on, assignments, tie_break
        ),
        on,
    )


def apply_matches(target_df: DataFrame, matches: Materialized, on: str) -> DataFrame:
    """Overwrite target columns with the same-named columns of the matching row in ``matches``, if there is one."""
    aliases = {
        name: f"_new_{i}" for i, name in enumerate(matches.rows.drop(on).columns)
    }
    alias_exprs = (f"{quoted(name)} AS {alias}" for name, alias in aliases.items())
    joined_df = lookup(
        target_df, matches.select(quoted(on), f"true AS {_MATCHED}", *alias_exprs), on
    )
    updated_df = assign(
        joined_df,
        F.col(_MATCHED),
        {name: F.col(alias) for name, alias in aliases.items()},
    )
    return updated_df.drop(_MATCHED, *aliases.values())


def update_where_in(
    rows: DataFrame, match_column: str, keys: Keys, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns on the rows where ``match_column`` is in ``keys``."""
    return assign(
        mark_members(rows, match_column, keys, _MATCHED), F.col(_MATCHED), values
    ).drop(_MATCHED)


def update_flag(
    rows: DataFrame, flag_column: str, match_column: str, keys: Keys
) -> DataFrame:
    """Set ``flag_column`` to true on the rows where ``match_column`` is in ``keys``. The flag is never reset."""
    return update_where_in(rows, match_column, keys, {flag_column: F.lit(True)})


def update_set_null(
    rows: DataFrame, columns: str | Sequence[str], match_column: str, keys: Keys
) -> DataFrame:
    """Set ``columns`` to null on the rows where ``match_column`` is in ``keys``."""
    return update_where_in(
        rows, match_column, keys, {name: F.lit(None) for name in as_names(columns)}
    )


def repoint(rows: DataFrame, column: str, moves: Materialized) -> DataFrame:
    """Remap ``column`` using the ``key`` to ``moved_to`` mapping in ``moves``. Unmapped values are unchanged."""
    joined_df = lookup(rows, moves.select(KEY, "moved_to AS _moved_to"), {column: KEY})
    return assign(
        joined_df, F.col("_moved_to").isNotNull(), {column: F.col("_moved_to")}
    ).drop("_moved_to")


def delete_any_of(
    rows: DataFrame, conditions: Sequence[tuple[str, Keys]], row_id: str | None = None
) -> DeleteResult:
    """Delete rows matching any (column, keys) condition, e.g. in junction tables or tables with several foreign keys."""
    matches = {
        match_id: MatchCondition(column, freeze_keys(keys))
        for match_id, (column, keys) in enumerate(conditions)
    }
    marked_df = with_first_match(rows, matches, _MATCHED, row_id)
    return DeleteResult(
        *(
            marked_df.where(f"{_MATCHED} {predicate}").drop(_MATCHED)
            for predicate in ("IS NULL", "IS NOT NULL")
        )
    )


def delete_by_keys(rows: DataFrame, column: str, keys: Keys) -> DeleteResult:
    """Delete the rows where ``column`` is in ``keys``."""
    return delete_any_of(rows, [(column, keys)])


def delete_flagged(
    rows: DataFrame,
    column: str,
    worklist_df: DataFrame,
    key_column: str,
    flag_column: str,
) -> DeleteResult:
    """Delete the rows where ``column`` matches the key of a flagged worklist entry."""
    return delete_by_keys(
        rows, column, explode_keys(filter_flag(worklist_df, flag_column), key_column)
    )


def delete_via_path(
    rows: DataFrame,
    column: str,
    tables: Mapping[str, DataFrame],
    seed_keys: Keys,
    path: Sequence[PathStep],
) -> DeleteResult:
    """Delete the indirect descendants found by following a join path from the seed keys."""
    return delete_by_keys(rows, column, follow_join_path(tables, seed_keys, path))


def delete_owned(
    tables: Mapping[str, DataFrame],
    owners_df: DataFrame,
    columns: Sequence[str],
    targets: Mapping[str, str],
) -> dict[str, DeleteResult]:
    """Delete the records referenced by any of ``columns`` in ``owners_df`` from ``targets`` (table name to id column)."""
    keys = freeze_keys(explode_keys(owners_df, *columns))
    return {
        table: delete_by_keys(tables[table], id_column, keys)
        for table, id_column in targets.items()
    }


def delete_attachments(
    tables: Mapping[str, DataFrame],
    file_keys: Keys,
    targets: Mapping[str, str],
    text_key: tuple[str, str],
    content: tuple[str, str],
    strict: bool = False,
) -> dict[str, DeleteResult]:
    """Delete file records from every table keyed by the file id, along with their content.

    ``targets`` maps those tables to their id column. ``text_key`` is the (table, column) that stores a file's
    content key as a string, and ``content`` is the (table, column) that stores the same key as a number.
    """
    file_keys = freeze_keys(file_keys)
    (file_table, text_column), (content_table, content_column) = text_key, content
    files_df = semi_join(tables[file_table], targets[file_table], file_keys)
    content_keys = cast_numeric_keys(explode_keys(files_df, text_column), strict=strict)
    deletions = {
        table: delete_by_keys(tables[table], id_column, file_keys)
        for table, id_column in targets.items()
    }
    return {
        **deletions,
        content_table: delete_by_keys(
            tables[content_table], content_column, content_keys
        ),
    }
