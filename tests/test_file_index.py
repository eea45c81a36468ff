"""Tests for the store's file index, checked against the actual file contents."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakecull import (
    DestinationError,
    Hop,
    KeySet,
    Plan,
    Rule,
    SchemaError,
    cascade_purge,
)
from lakecull.operators.file_index import FileIndex, get_indexable_columns
from lakecull.operators.file_rewrites import delete_from_store, purge_files
from lakecull.operators.frames import create_literal_df
from lakecull.operators.keys import freeze_keys
from lakecull.sources.files import plain_path
from lakecull.sources.versions import Append, Replace, open_version
from tests.comparing import values


def to_local_path(file_uri: str) -> Path:
    return Path(plain_path(file_uri).removeprefix("file:"))


def read_distinct_values(file_uri: str, column: str) -> set:
    return set(
        pq.ParquetFile(to_local_path(file_uri)).read([column])[0].to_pylist()
    ) - {None}


def keys_of(spark, *keys, key_type="bigint"):
    return freeze_keys(create_literal_df(spark, zip(keys), {"key": key_type}))


@pytest.fixture
def tens(spark, tmp_path):
    """Return a store version with IDs 0-39 in four files of ten rows each, and its file index."""
    df = spark.range(0, 40, numPartitions=4).selectExpr(
        "id", "int(id % 4) AS rest", "string(id) AS name"
    )
    version = open_version(spark, str(tmp_path / "a store")).commit({"t": Append(df)})
    index = FileIndex(spark, str(tmp_path / "index"))
    assert index.refresh(version, {"T": ["ID"]}) == {"t": 4}
    return version, index


def test_candidates_are_exactly_the_files_containing_a_key(either_spark, tmp_path):
    rng = random.Random(0)
    key_pool = [None, -(2**63), -65, -1, 0, 63, 64, 2**63 - 1, *range(100, 400)]
    rows = [
        (7 if i % 3 == 0 else rng.choice(key_pool), rng.choice(key_pool))
        for i in range(150)
    ]
    df = create_literal_df(
        either_spark,
        [*rows, *zip(key_pool[:8], key_pool[:8])],
        {"key": "bigint", "a.b": "bigint"},
    )
    version = open_version(either_spark, str(tmp_path / "store")).commit(
        {"t": Append(df.repartition(12))}
    )
    FileIndex(either_spark, str(tmp_path / "index")).refresh(
        version, {"t": ["key", "a.b"]}
    )

    reopened_index = FileIndex(either_spark, str(tmp_path / "index"))
    for lookup in (
        {"key": key_pool[:4]},
        {"key": [6, 8, 63], "a.b": key_pool[7:12]},
        {"key": [7]},
        {"a.b": [7], "key": []},
    ):
        expected = [
            file
            for file in version.files("t")
            if any(
                read_distinct_values(file, column) & {*lookup[column]}
                for column in lookup
            )
        ]
        key_filters = [
            (column, keys_of(either_spark, *keys)) for column, keys in lookup.items()
        ]
        assert reopened_index.candidates(version, "t", key_filters) == expected


def test_cascade_purge_does_not_open_pruned_files(spark, tmp_path):
    # Every file spans nearly the full owner range, so Parquet min/max statistics alone cannot prune any.
    orders_df = spark.range(0, 64, numPartitions=8).selectExpr(
        "id", "id % 8 * 8 + id div 8 AS owner"
    )
    lines_df = spark.range(0, 128, numPartitions=8).selectExpr(
        "id", "id % 64 AS order_id"
    )
    version = open_version(spark, str(tmp_path / "store")).commit(
        {"orders": Append(orders_df), "lines": Append(lines_df)}
    )
    rules = Rule("lines", "order_id", "order"), Rule("orders", "owner", "owner")
    plan = Plan(
        {"order": KeySet(Hop("orders", "id", via="owner", among="owner"))}, rules
    )
    index = FileIndex(spark, str(tmp_path / "index"))
    index.refresh(version, get_indexable_columns(version.tables, plan))

    lookups = ("orders", "owner", 26), ("lines", "order_id", 19)
    pruned_paths = [
        to_local_path(file)
        for table, column, key in lookups
        for file in version.files(table)
        if key not in read_distinct_values(file, column)
    ]
    original_contents = {path: path.read_bytes() for path in pruned_paths}
    assert len(pruned_paths) == 13
    for path, content in original_contents.items():
        # Deliberately corrupt the pruned files so that opening any of them fails.
        path.write_bytes(bytes(len(content)))
    purged = purge_files(
        version,
        cascade_purge(index.tables(version), plan, keys={"owner": keys_of(spark, 26)}),
        index,
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert values(purged.tables["orders"]) == [i for i in range(64) if i != 19]
    assert values(purged.tables["lines"]) == [i for i in range(128) if i % 64 != 19]


def test_stale_index_misses_no_rows_and_refreshes_incrementally(spark, tens):
    version, index = tens
    late_df = spark.sql(
        "SELECT * FROM VALUES (5L, 1, 'late'), (50L, 2, 'later') AS t(id, rest, name)"
    ).coalesce(1)
    version = version.commit({"t": Append(late_df)})
    for key in (5, 6):
        version = delete_from_store(version, "t", "id", keys_of(spark, key), index)
    assert values(version.tables["t"]) == [*range(5), *range(7, 40), 50]
    assert [index.refresh(version, {"t": ["id"]})["t"] for _ in range(2)] == [2, 0]
    assert [
        len(index.candidates(version, "t", [("id", keys_of(spark, key))]))
        for key in (5, 7)
    ] == [0, 1]


def test_index_is_rebuilt_when_columns_or_most_files_change(spark, tens):
    version, index = tens
    for key_filter in (
        ("rest", keys_of(spark, 9)),
        ("id", keys_of(spark, "99", key_type="string")),
    ):
        assert index.candidates(version, "t", [key_filter]) == version.files("t")
    assert index.refresh(version, {"t": ["id", "rest"]}) == {"t": 4}
    assert index.candidates(version, "t", [("rest", keys_of(spark, 9))]) == []

    truncated = version.commit({"t": Replace(version.tables["t"].limit(0))})
    index.refresh(truncated, {"t": ["id", "rest"]})
    assert index.candidates(truncated, "t", [("id", keys_of(spark, 1))]) == []
    assert index.candidates(version, "t", [("id", keys_of(spark, 1))]) == version.files(
        "t"
    )


def test_replaced_table_bypasses_index(spark, tens):
    version, index = tens
    tables = index.tables(version)
    keys = keys_of(spark, 12)
    assert values(
        tables.updated({"other": spark.range(1)}).narrowed("t", ["id"], keys)["t"]
    ) == list(range(10, 20))
    assert values(
        tables.updated({"t": spark.range(2)}).narrowed("t", ["id"], keys)["t"]
    ) == [0, 1]


def test_rejects_string_columns_and_directories_in_use(spark, tens):
    version, index = tens
    with pytest.raises(SchemaError, match="integer"):
        index.refresh(version, {"t": ["name"]})
    with pytest.raises(DestinationError, match="no index"):
        FileIndex(spark, version.folder)
    with pytest.raises(DestinationError, match="overlaps"):
        FileIndex(spark, f"{version.folder}/index").refresh(version, {"t": ["id"]})
