"""Tests for snapshots, versioned storage and scratch space."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from lakecull import (
    DestinationError,
    PurgeError,
    open_tables,
    read_snapshot,
    scratch_scope,
    write_snapshot,
)
from lakecull.concurrency import LazyCache, run_concurrently
from lakecull.operators.frozen import freeze
from lakecull.sources import versions
from lakecull.sources.snapshot import Snapshot
from lakecull.sources.versions import Append, Replace, Upsert, open_version
from lakecull.workspace import new_scratch_path
from tests.comparing import assert_same_rows, values


@pytest.fixture
def source(spark, tmp_path) -> Path:
    users = spark.range(4).selectExpr("id", "id % 2 AS side")
    users.write.partitionBy("side").parquet(str(tmp_path / "my in" / "users"))
    (tmp_path / "link").symlink_to(tmp_path / "my in")
    return tmp_path / "my in"


@pytest.mark.parametrize(
    "place",
    [
        "my in/users",
        "my in/users/new",
        "my in",
        ".",
        "link/users",
        "out/../my in/users",
    ],
)
def test_rejects_destination_overlapping_input(spark, source, place):
    for tables in (
        open_tables(spark, str(source)),
        {"users": spark.read.parquet(str(source / "users"))},
    ):
        with pytest.raises(DestinationError, match="overlaps"):
            write_snapshot(tables, f"file:{source.parent}/{place}")
    assert spark.read.parquet(str(source / "users")).count() == 4


def test_completed_snapshot_is_readable_but_cannot_be_overwritten(spark, source):
    destination = f"{source}-purged"
    write_snapshot(open_tables(spark, str(source)), destination)
    assert values(open_tables(spark, destination)["users"]) == [0, 1, 2, 3]
    with pytest.raises(DestinationError, match="finished snapshot"):
        write_snapshot(open_tables(spark, str(source)), destination)


def test_failed_write_leaves_no_readable_snapshot(spark, tmp_path):
    tables = {
        "good": spark.range(3),
        "bad": spark.range(3).selectExpr("raise_error('disk on fire')::int AS id"),
    }
    with pytest.raises(Exception, match="disk on fire"):
        write_snapshot(tables, str(tmp_path))
    assert not Snapshot(spark, str(tmp_path)).is_complete
    for reader in (read_snapshot, open_tables):
        with pytest.raises(DestinationError, match="not a finished snapshot"):
            reader(spark, str(tmp_path))


def test_old_versions_stay_readable_and_stale_commit_is_rejected(spark, tmp_path):
    empty = open_version(spark, str(tmp_path))
    first = empty.commit(
        {"a": Replace(spark.range(1)), "b": Append(spark.range(1))}, step=1
    )
    first.commit({"a": Replace(spark.range(5, 6)), "b": Append(spark.range(5, 6))})
    with pytest.raises(DestinationError, match="another run"):
        first.commit({"a": Replace(spark.range(9))})
    old = open_version(spark, str(tmp_path), 1)
    latest = open_version(spark, str(tmp_path))
    assert [
        values(version.tables[name]) for version in (old, latest) for name in "ab"
    ] == [[0], [0], [5], [0, 5]]
    assert (latest.number, latest.notes) == (2, {"step": 1})


def test_compaction_preserves_appended_and_upserted_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MERGE_WIDTH", 3)
    folder_counts = []
    for i in range(11):
        df = spark.sql(f"VALUES (-1, {i}), ({i}, 0) AS t(key, value)")
        latest = open_version(spark, str(tmp_path)).commit(
            {"log": Append(df), "state": Upsert(df, ["key"])}
        )
        folder_counts.append(len(latest.entries["log"]["folders"]))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    unique_key_rows = [(i, 0) for i in range(11)]
    assert_same_rows(latest.tables["state"], [*unique_key_rows, (-1, 10)])
    assert_same_rows(
        latest.tables["log"], [*unique_key_rows, *((-1, i) for i in range(11))]
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(freeze(spark.range(1)).rows.inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = run_concurrently(spark, write_scratch_file, write_scratch_file)
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = (
        session.sparkContext.getLocalProperty.return_value
    ) = None
    with pytest.raises(PurgeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "keys")
    session.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_path(session, "keys").startswith("hdfs:///shared/lakecull-")


def test_lazy_cache_computes_once_and_retries_only_after_failure(spark):
    factory = Mock(side_effect=[OSError("lost"), 42])
    cache = LazyCache(spark, {"answer": factory})
    with pytest.raises(OSError, match="lost"):
        cache["answer"]
    assert run_concurrently(spark, *[lambda: cache["answer"]] * 5) == [42] * 5
    assert factory.call_count == 2
