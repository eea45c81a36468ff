"""Discover tables in a folder with any layout, including files that Spark's readers would skip."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from lakecull.sources.files import FileSystem, join_path, literal_path
from lakecull.sources.tables import Schema

# Files with any other extension are assumed to be Parquet.
_FORMATS_BY_EXTENSION = {
    "json": "json",
    "jsonl": "json",
    "orc": "orc",
    "csv": "csv",
    "txt": "text",
}
_COMPRESSION_SUFFIX_PATTERN = re.compile(r"\.(gz|bz2|deflate|lz4|snappy|zst)$")
# Matches checksum files and snapshot or store progress metadata, which contain no table data.
_METADATA_FILE_PATTERN = re.compile(
    r"/(\.[^/]+\.crc|(_parameters|_complete|_versions/\d+|_progress/[^/]+/[^/]+)\.json)$"
)
# Matches the folder of a single table write attempt in a snapshot or store.
_ATTEMPT_FOLDER_PATTERN = re.compile(r"(v\d+-)?[0-9a-f]{12}")


def discover_table_files(
    spark: SparkSession, folder: str, known_tables: Collection[str] = ()
) -> dict[str, list[str]]:
    """List all non-empty data files under a folder, including hidden files, grouped by table name.

    A file's table is the innermost name in its path that is in ``known_tables``. Failing that, it is the enclosing
    snapshot or store table at any depth, or else the top-level entry that contains the file.
    """
    fs, files_by_table = FileSystem(spark, folder), {}
    if not fs.exists(folder):
        raise FileNotFoundError(f"{folder} does not exist")
    parent = join_path(fs.qualified(folder).rpartition("/")[0], "")
    for file, size in sorted(fs.sizes(folder)):
        if not _METADATA_FILE_PATTERN.search(file):
            files = files_by_table.setdefault(
                _infer_table_name(
                    file.removeprefix(parent).lower().split("/"), known_tables
                ),
                [],
            )
            files += [file] if size else []
    return files_by_table


def infer_file_format(file: str) -> str:
    """Infer a file's format from its extension, ignoring any compression suffix."""
    return _FORMATS_BY_EXTENSION.get(
        _COMPRESSION_SUFFIX_PATTERN.sub("", file.lower()).rpartition(".")[2], "parquet"
    )


def read_files(spark: SparkSession, files: Sequence[str], header: bool) -> DataFrame:
    """Read files of the same format with schema merging. Fails instead of skipping any file, record or field."""
    if hidden_files := [
        file for file in files if file.rpartition("/")[2].startswith(("_", "."))
    ]:
        raise OSError(f"Spark does not read files with names like {hidden_files[0]}")
    options = {
        "mergeSchema": True,
        "mode": "FAILFAST",
        "ignoreCorruptFiles": False,
        "ignoreMissingFiles": False,
    }
    if (file_format := infer_file_format(files[0])) == "csv":
        options |= {
            "header": header,
            "enforceSchema": False,
            "multiLine": True,
            "escape": '"',
        }
    return spark.read.load(list(map(literal_path, files)), file_format, **options)


def match_table_by_columns(df: DataFrame, schemas: Mapping[str, Schema]) -> str | None:
    """Return the name of the widest table whose columns are all present in ``df``, or None if there is no match."""
    columns = set(map(str.lower, df.columns))
    return max(
        (name for name in schemas if columns.issuperset(schemas[name])),
        key=lambda name: len(schemas[name]),
        default=None,
    )


def _infer_table_name(path: Sequence[str], known_tables: Collection[str]) -> str:
    """Infer a file's table name from its ``path`` segments, which start with the name of the scanned folder."""
    known_matches = [
        stem
        for segment in path
        if (stem := segment.lstrip("._").partition(".")[0]) in known_tables
    ]
    attempt_parents = [
        table
        for table, segment in pairwise(path)
        if _ATTEMPT_FOLDER_PATTERN.fullmatch(segment)
    ]
    root_is_table = (
        len(path) == 1 or path[1].startswith(("part-", "_success")) or "=" in path[1]
    )
    return (
        known_matches
        or attempt_parents
        or [path[0 if root_is_table else 1].removesuffix(".parquet")]
    )[-1]
