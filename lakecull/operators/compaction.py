"""Compact the small files that purges and appends leave in a versioned store.

A purge shrinks the files it rewrites without reducing the file count. Small files that are adjacent by key are merged
within their partition, preserving row order to keep row group min/max ranges narrow. Large files are never opened, and
only a few statistics per small file are collected to the driver. There is no shuffle, so each task reads at most the
target size, regardless of the compression ratio.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import functions as F

from lakecull.concurrency import for_each
from lakecull.functions.columns import as_column, quoted
from lakecull.operators.frames import create_literal_df
from lakecull.sources.versions import FILE, MergeFiles, Version

TARGET_BYTES = 256 * 1024**2


def compact(
    version: Version,
    table_names: Sequence[str] | None = None,
    target_bytes: int = TARGET_BYTES,
    by: Mapping[str, str] | None = None,
) -> Version:
    """Merge files under half of ``target_bytes`` up to about that size, and commit a version with the same rows.

    Files are ordered by their minimum value of the table's column in ``by``, which defaults to its id column. By
    default, all tables are compacted except those with upserts, which merge their own files. Empty files are skipped,
    and the version is returned unchanged if there is nothing to merge. Replaced files stay on disk for older versions.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    tables = (
        [name for name in version.entries if not version.holds_upserts(name)]
        if table_names is None
        else table_names
    )
    sort_cols = {table.lower(): column for table, column in (by or {}).items()}

    def plan_merge(table: str) -> MergeFiles | None:
        groups = plan_file_groups(
            version,
            table,
            sort_cols.get(table) or version.tables.id_column(table),
            target_bytes,
        )
        return (
            MergeFiles(groups, partial(_read_file_group, version, table))
            if groups
            else None
        )

    merges = {
        table: merge
        for table, merge in for_each(
            version.spark, map(str.lower, tables), plan_merge
        ).items()
        if merge
    }
    return version.commit(merges, compacted=version.number + 1) if merges else version


def is_compaction(version: Version) -> bool:
    """Return whether a version was committed by ``compact`` and therefore has the same rows as the previous one."""
    return version.notes.get("compacted") == version.number


def plan_file_groups(
    version: Version, table: str, sort_col: str, target_bytes: int
) -> list[list[str]]:
    """Return groups of two or more small files, in ascending ``sort_col`` order, to merge into one file each."""
    small_files_df = version.located(table, facts=["file_size"]).where(
        F.col("_file_size") < target_bytes // 2
    )
    aggs = F.max("_file_size").alias("size"), F.min(as_column(sort_col)).alias("lowest")
    file_stats = (
        small_files_df.groupBy(FILE)
        .agg(*aggs)
        .orderBy("lowest", FILE)
        .select(FILE, "size")
        .collect()
    )
    by_partition = defaultdict(list)
    for partition, stats in zip(
        version.partitions_of(table, [file for file, _ in file_stats]), file_stats
    ):
        by_partition[partition].append(stats)
    return [
        group
        for files in by_partition.values()
        for group in _group_adjacent_files(files, target_bytes)
        if len(group) > 1
    ]


def _group_adjacent_files(
    files: Iterable[tuple[str, int]], target_bytes: int
) -> Iterator[list[str]]:
    group, group_bytes = [], 0
    for file, size in files:
        if group_bytes + size > target_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(file)
        group_bytes += size
    yield group


def _read_file_group(version: Version, table: str, files: Sequence[str]) -> DataFrame:
    """Read a file group into a single partition without a shuffle, preserving file and row order."""
    file_order_df = create_literal_df(
        version.spark, enumerate(files), {"_turn": "int", FILE: "string"}
    )
    df = version.located(table, files, facts=["row_index"]).join(
        F.broadcast(file_order_df), FILE
    )
    sorted_df = df.coalesce(1).sortWithinPartitions("_turn", "_row_index")
    return sorted_df.select(*map(quoted, version.tables[table].columns))
