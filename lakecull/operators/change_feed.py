"""Change data feed between two versions of a store, used to propagate deletes to downstream copies.

Files shared by both versions cannot contain changes and are skipped, so the cost scales with the size of the change
rather than the table. Old rows have weight -1 and new rows +1; a nonzero sum marks a change. Rows are compared as
multisets on all columns, so ids may be duplicated or null. Duplicate rows are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.concurrency import for_each
from lakecull.errors import DestinationError, SchemaError
from lakecull.functions.columns import as_column
from lakecull.functions.fingerprints import fingerprint
from lakecull.operators.compaction import is_compaction
from lakecull.operators.frames import union_all
from lakecull.operators.keys import KEY, freeze_keys
from lakecull.operators.lookup import mark_matches
from lakecull.operators.summaries import select_with_table_name
from lakecull.sources.files import FileSystem, plain_path, check_no_path_overlap
from lakecull.sources.versions import FILE, Append, Version, open_version

CHANGES = "changes"
FEED_SCHEMA = {
    "table_name": "string",
    "row_id": "string",
    "rows_deleted": "bigint",
    "rows_inserted": "bigint",
    "version": "bigint",
}


def get_changed_ids(
    old: Version, new: Version, table: str, key: str | None = None
) -> DataFrame:
    """Return each changed ``row_id`` with its ``rows_deleted`` and ``rows_inserted``. An update counts as both.

    ``key`` is the id column and defaults to the first column. A table missing from one version is treated as empty.
    """
    agg_exprs = (
        "sum(greatest(-copies, 0)) AS rows_deleted",
        "sum(greatest(copies, 0)) AS rows_inserted",
    )
    return (
        _compute_net_changes(_get_signed_rows(old, new, table.lower(), key))
        .groupBy("row_id")
        .agg(*map(F.expr, agg_exprs))
    )


def get_changed_rows(
    old: Version, new: Version, table: str, key: str | None = None
) -> DataFrame:
    """Return each distinct changed ``row`` with its net ``copies``: positive for inserts, negative for deletes.

    The changed ids are computed first, so long strings and blobs are shuffled only for those ids.
    """
    signed_df = _get_signed_rows(old, new, table.lower(), key)
    marked_df = mark_matches(
        signed_df,
        freeze_keys(_compute_net_changes(signed_df).select("row_id")),
        {"row_id": KEY},
        "changed",
    )
    return _compute_net_changes(
        marked_df.where("changed OR row_id IS NULL"), F.any_value("row").alias("row")
    ).select("row", "copies")


def extend_feed(
    spark: SparkSession, store_path: str, feed_path: str, since_version: int = 1
) -> DataFrame:
    """Append the changed ids of every unprocessed version to a feed, and return the full feed.

    A new feed starts after ``since_version``. It stores only ids (as strings) and counts, so purged values are not
    copied. Each version's changes are committed atomically with the feed's offset, so a restart neither loses nor
    duplicates changes.
    """
    latest = open_version(spark, store_path)
    feed = open_version(spark, feed_path)
    if not latest.number:
        raise SchemaError(f"{store_path} is not a versioned store")
    check_no_path_overlap(spark, feed_path, latest.tables.folders())
    source = FileSystem(spark, store_path).canonical(store_path)
    if feed.number and feed.notes.get("follows") != source:
        raise DestinationError(f"{feed_path} is not a feed of {store_path}")
    for version_no in range(feed.notes.get("reached", since_version), latest.number):
        changes = _build_feed_rows(
            open_version(spark, store_path, version_no),
            open_version(spark, store_path, version_no + 1),
        )
        appends = {CHANGES: Append(union_all(changes))} if changes else {}
        feed = feed.commit(appends, follows=source, reached=version_no + 1)
    return feed.table_or_empty(CHANGES, FEED_SCHEMA)


def _build_feed_rows(old: Version, new: Version) -> list[DataFrame]:
    def get_table_changes(table: str) -> DataFrame:
        columns = (
            "string(row_id) AS row_id",
            "rows_deleted",
            "rows_inserted",
            f"{new.number}L AS version",
        )
        return select_with_table_name(table, get_changed_ids(old, new, table), *columns)

    changed_tables = [
        table for table, entry in new.entries.items() if entry != old.entries.get(table)
    ]
    return (
        []
        if is_compaction(new)
        else list(for_each(new.spark, changed_tables, get_table_changes).values())
    )


def _get_signed_rows(
    old: Version, new: Version, table: str, key: str | None
) -> DataFrame:
    """Return ``row_id``, the ``row`` struct and ``copies`` (-1 old, +1 new), skipping shared files where possible."""
    versions = {
        sign: version
        for sign, version in ((-1, old), (1, new))
        if table in version.entries
    }
    if len({tuple(version.tables[table].dtypes) for version in versions.values()}) != 1:
        raise SchemaError(
            f"table {table} is in neither version, or has other columns in each"
        )
    if (
        len(versions) == 2
        and not old.holds_upserts(table)
        and not new.holds_upserts(table)
    ):
        dfs_by_sign = {
            sign: _read_unshared_files(version, versions[-sign], table)
            for sign, version in versions.items()
        }
    else:
        dfs_by_sign = {
            sign: version.tables[table] for sign, version in versions.items()
        }
    return union_all(
        df.select(as_column(key or df.columns[0]), F.struct("*"), F.lit(sign)).toDF(
            "row_id", "row", "copies"
        )
        for sign, df in dfs_by_sign.items()
    )


def _read_unshared_files(version: Version, other: Version, table: str) -> DataFrame:
    other_files = set(map(plain_path, other.files(table)))
    return version.located(
        table,
        [file for file in version.files(table) if plain_path(file) not in other_files],
    ).drop(FILE)


def _compute_net_changes(signed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum ``copies`` per distinct row and return the rows with a nonzero total."""
    fields = enumerate(signed_df.schema["row"].dataType)
    fingerprints = (
        fingerprint(F.col("row")[field.name], field.dataType).alias(f"value_{i}")
        for i, field in fields
    )
    return (
        signed_df.groupBy("row_id", *fingerprints)
        .agg(F.sum("copies").alias("copies"), *extra_aggs)
        .where("copies <> 0")
    )
