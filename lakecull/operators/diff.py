"""Compare two snapshots of the same tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.errors import SchemaError
from lakecull.functions.columns import as_column
from lakecull.functions.fingerprints import fingerprint_columns
from lakecull.operators.frames import union_all
from lakecull.sources.tables import Tables


def diff_table(old_df: DataFrame, new_df: DataFrame, key_column: str) -> DataFrame:
    """Return one row per ``inserted``, ``deleted`` or ``updated`` ``row_id``, with ``changed_columns`` for updates.

    Rows that share a key must be exact duplicates. All columns are compared using null-safe equality.
    """
    old_fingerprints = fingerprint_columns(old_df, key_column)
    new_fingerprints = fingerprint_columns(new_df, key_column)
    if old_fingerprints.keys() != new_fingerprints.keys():
        raise SchemaError(
            f"columns {sorted(old_fingerprints.keys() ^ new_fingerprints.keys())} are in only one of the states"
        )
    columns = sorted(old_fingerprints)

    def prepare_join_side(
        df: DataFrame, fingerprints: Mapping, prefix: str
    ) -> DataFrame:
        value_columns = (
            fingerprints[name].alias(f"{prefix}_{i}") for i, name in enumerate(columns)
        )
        projected_df = df.select(
            as_column(key_column).alias("row_id"),
            F.lit(True).alias(prefix),
            *value_columns,
        )
        return projected_df.dropDuplicates(["row_id"])

    joined_df = prepare_join_side(old_df, old_fingerprints, "old").join(
        prepare_join_side(new_df, new_fingerprints, "new"), "row_id", "full"
    )
    diff_exprs = [
        F.when(F.expr(f"NOT old_{i} <=> new_{i}"), name)
        for i, name in enumerate(columns)
    ]
    changed_columns = F.when(F.expr("old AND new"), F.concat_ws(",", *diff_exprs))
    change_type = F.expr(
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END"
    )
    changes_df = joined_df.select(
        "row_id",
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
    )
    return changes_df.where("NOT changed_columns <=> ''")


def diff_snapshots(
    old_tables: Mapping[str, DataFrame], new_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run ``diff_table`` by id column on every table in the new snapshot, adding a leading ``table_name`` column."""
    old_tables, new_tables = Tables.of(old_tables), Tables.of(new_tables)
    return union_all(
        diff_table(old_tables[table], df, new_tables.id_column(table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, df in new_tables.items()
    )
