"""Copy-on-write: purge a versioned store by rewriting only the files that contain affected rows.

The first pass reads only the key columns, skipping row groups outside the key ranges, to find the affected files. The
second pass reads those files in full and writes their surviving rows. Only file names are collected to the driver.
With a ``FileIndex``, the first pass opens only the files that remain after index pruning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakecull.concurrency import for_each
from lakecull.functions.columns import as_column
from lakecull.operators.cascade import Purge, cascade_purge
from lakecull.operators.file_index import FileIndex
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import Materialized
from lakecull.operators.keys import KEY, Keys
from lakecull.operators.lookup import needs_shuffle
from lakecull.operators.summaries import (
    select_with_table_name,
    count_and_checksum_exprs,
)
from lakecull.plans.model import Plan, Rule
from lakecull.sources.versions import FILE, ReplaceFiles, Version, file_key


def file_rewrite(
    version: Version, purge: Purge, table: str, index: FileIndex | None = None
) -> ReplaceFiles | None:
    """Return the file replacement that applies a purge to one table of a version, or None if no file is affected."""
    if not (rules := list(purge.rules_of(table).values())):
        return None
    key_filters = [(rule.column, keys) for rule, keys in rules]
    candidates_df = version.located(
        table, index.candidates(version, table, key_filters) if index else None
    )
    affected_df = purge.judge(
        table, candidates_df.where(_key_range_filter(candidates_df, rules))
    ).affected
    if not (
        affected_files := sorted(
            file for (file,) in affected_df.select(FILE).distinct().collect()
        )
    ):
        return None
    surviving_df = purge.judge(table, version.located(table, affected_files)).survivors
    if any(
        needs_shuffle(candidates_df, keys, {rule.column: KEY}) for rule, keys in rules
    ):
        # Shuffle joins spread each file's rows across all tasks. Rebalance by source file to avoid many small files.
        surviving_df = surviving_df.hint("rebalance", FILE)
    return ReplaceFiles(surviving_df, affected_files)


def purge_files(
    version: Version, purge: Purge, index: FileIndex | None = None
) -> Version:
    """Commit a purge of a version's tables. The new version reuses all unaffected files."""
    rewrites = for_each(
        version.spark,
        purge.plan.tables,
        partial(file_rewrite, version, purge, index=index),
    )
    return version.commit(
        {table: change for table, change in rewrites.items() if change}
    )


def delete_from_store(
    version: Version,
    table: str,
    column: str,
    keys: Keys,
    index: FileIndex | None = None,
) -> Version:
    """Delete the table's rows whose ``column`` value is in ``keys`` and commit a new version."""
    plan = Plan({}, (Rule(table, column, "listed"),))
    return purge_files(
        version, cascade_purge(version.tables, plan, keys={"listed": keys}), index
    )


def compare_files(before: Version, after: Version, names: Sequence[str]) -> DataFrame:
    """Compare two versions and report the outcome for each ``file`` that had rows in the named tables before a purge.

    ``file_action`` is ``shared``, ``dropped`` or ``rewritten``. Files that are not shared still contain purged rows
    and are referenced only by older versions.
    """

    def aggregate_by_file(version: Version, join_key: Column, table: str) -> DataFrame:
        totals_df = (
            version.located(table)
            .groupBy(FILE)
            .agg(*map(F.expr, count_and_checksum_exprs(version.tables, table)))
        )
        return select_with_table_name(table, totals_df, "*").withColumn("key", join_key)

    old_df, new_df = (
        union_all(
            for_each(
                before.spark, names, partial(aggregate_by_file, *version_and_key)
            ).values()
        )
        for version_and_key in ((before, file_key()), (after, after.lineage()))
    )
    old_df = old_df.selectExpr(
        "table_name", "key", f"{FILE} AS file", "rows_after AS rows_before"
    )
    sum_exprs = (
        F.sum(column).alias(column) for column in ("rows_after", "surviving_id_sum")
    )
    new_df = new_df.groupBy("table_name", "key").agg(
        F.min(FILE).alias("successor"), *sum_exprs
    )
    return old_df.join(new_df.hint("merge"), ["table_name", "key"], "left").selectExpr(
        "table_name",
        "file",
        "rows_before",
        "rows_before - coalesce(rows_after, 0) AS rows_deleted",
        "coalesce(rows_after, 0) AS rows_after",
        "coalesce(surviving_id_sum, 0) AS surviving_id_sum",
        "CASE WHEN successor = file THEN 'shared' WHEN successor IS NULL THEN 'dropped' ELSE 'rewritten' END"
        " AS file_action",
    )


def _key_range_filter(
    df: DataFrame, rules: Sequence[tuple[Rule, Materialized]]
) -> Column:
    """Build a Parquet pushdown range filter covering all affected rows. It helps because ids are clustered by time."""
    key_dfs = (
        key_df
        for rule, keys in rules
        for key_df in (df.select(as_column(rule.column)), keys.rows.select(KEY))
    )
    if not all(
        isinstance(key_df.schema[0].dataType, IntegralType) for key_df in key_dfs
    ):
        return F.lit(True)
    bound_exprs = f"bigint(min({KEY})) AS low", f"bigint(max({KEY})) AS high"
    ranges_df = union_all(
        keys.rows.selectExpr(f"{i} AS place", *bound_exprs)
        for i, (_, keys) in enumerate(rules)
    )
    return reduce(
        or_,
        (
            as_column(rules[i][0].column).between(low, high)
            for i, low, high in ranges_df.collect()
        ),
    )
