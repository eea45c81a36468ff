"""Tests that the changes between versions match the multiset difference of their rows."""

import random
from collections import Counter

import pytest

from lakecull import DestinationError, SchemaError
from lakecull.operators.change_feed import (
    get_changed_ids,
    get_changed_rows,
    extend_feed,
)
from lakecull.operators.compaction import compact
from lakecull.operators.file_rewrites import delete_from_store
from lakecull.operators.frames import create_literal_df
from lakecull.sources.versions import Append, Replace, Upsert, Version, open_version
from tests.comparing import assert_same_rows, to_multiset

SCHEMA = {"row_id": "bigint", "copies": "string", "row": "map<string, int>"}


@pytest.fixture
def tens(spark, tmp_path):
    """Commit a table with IDs 0 to 39, stored as ten rows per file."""
    return open_version(spark, str(tmp_path / "a store")).commit(
        {"t": Append(spark.range(0, 40, numPartitions=4))}
    )


def test_changes_match_multiset_difference(either_spark, tmp_path):
    rng = random.Random(0)
    texts = [None, "", "x" * 500 + "a", "x" * 500 + "b"]

    def make_random_df(num_rows: int):
        column_values = [None, *range(8)], texts, [None, {"n": 1}, {"n": None}]
        return create_literal_df(
            either_spark,
            [[*map(rng.choice, column_values)] for _ in range(num_rows)],
            SCHEMA,
        ).repartition(3)

    first = open_version(either_spark, str(tmp_path)).commit(
        {"t": Append(make_random_df(120))}
    )
    second = delete_from_store(first, "t", "row_id", either_spark.range(2)).commit(
        {"t": Append(make_random_df(20))}
    )
    for old, new in (
        (first, second),
        (second.commit({"t": Replace(make_random_df(120))}), first),
    ):
        net_changes = to_multiset(new.tables["t"])
        net_changes.subtract(to_multiset(old.tables["t"]))
        assert_same_rows(
            get_changed_rows(old, new, "t"),
            [(row, delta) for row, delta in net_changes.items() if delta],
        )
        deleted, inserted = (
            Counter(row[0] for row in changes.elements())
            for changes in (-net_changes, +net_changes)
        )
        assert_same_rows(
            get_changed_ids(old, new, "T"),
            [(key, deleted[key], inserted[key]) for key in deleted | inserted],
        )


def test_skips_files_shared_between_versions(tens):
    after_delete = delete_from_store(tens, "t", "id", tens.spark.range(12, 14))
    changes = get_changed_ids(tens, after_delete, "t")
    assert_same_rows(changes, [(12, 1, 0), (13, 1, 0)])
    assert len(changes.inputFiles()) == 2
    assert (
        get_changed_rows(after_delete, after_delete, "t").isEmpty()
        and get_changed_ids(after_delete, compact(after_delete), "t").isEmpty()
    )


def test_tracks_upserts_and_new_tables_but_rejects_schema_changes(spark, tens):
    first = tens.commit(
        {"u": Upsert(spark.range(3).selectExpr("'old' AS state", "id"), ["id"])}
    )
    second = first.commit(
        {"u": Upsert(spark.range(2, 4).selectExpr("'new' AS state", "id"), ["id"])}
    )
    assert_same_rows(get_changed_ids(tens, first, "u"), [("old", 0, 3)])
    assert_same_rows(
        get_changed_ids(first, second, "u", key="id"), [(2, 1, 1), (3, 0, 1)]
    )
    for table in ("u", "unknown"):
        with pytest.raises(SchemaError):
            get_changed_ids(
                second,
                open_version(spark, tens.folder).commit({"u": Replace(spark.range(1))}),
                table,
            )


def test_interrupted_feed_records_changes_exactly_once(spark, tens, tmp_path):
    feed_dir = str(tmp_path / "feed")
    original_commit = Version.commit
    assert extend_feed(spark, tens.folder, feed_dir).isEmpty()
    version = compact(delete_from_store(tens, "t", "id", spark.range(1)))
    version.commit(
        {"t": Append(spark.range(2)), "names": Append(spark.sql("SELECT 'a' AS name"))}
    )

    def commit_then_crash(version, changes, **kwargs):
        original_commit(version, changes, **kwargs)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Version, "commit", commit_then_crash)
        extend_feed(spark, tens.folder, feed_dir)
    expected = [
        ("t", "0", 1, 0, 2),
        ("t", "0", 0, 1, 4),
        ("t", "1", 0, 1, 4),
        ("names", "a", 0, 1, 4),
    ]
    for _ in range(2):
        assert_same_rows(extend_feed(spark, tens.folder, feed_dir), expected)

    other_store = open_version(spark, str(tmp_path / "other")).commit({})
    for conflicting_dir in (feed_dir, tens.folder):
        with pytest.raises(DestinationError, match="not a feed"):
            extend_feed(spark, other_store.folder, conflicting_dir)
