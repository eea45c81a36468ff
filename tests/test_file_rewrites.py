"""Tests for copy-on-write purges, which rewrite only the affected files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakecull import (
    DestinationError,
    Gates,
    Plan,
    Rule,
    StorePurge,
    adopt_tables,
    cascade_purge,
    open_registry,
)
from lakecull.operators.file_rewrites import (
    compare_files,
    delete_from_store,
    purge_files,
)
from lakecull.plans.registry import DATA_TABLES, SCHEMAS, VENDOR
from lakecull.sources.files import plain_path
from lakecull.sources.versions import (
    Append,
    ReplacePartitions,
    Upsert,
    Version,
    open_version,
)
from tests import brute_force
from tests.comparing import assert_same_rows, assert_same_tables, values
from tests.registries import write_table

ALLOW_ORPHANS = Gates(allow_new_orphans=True)


def data_file_paths(version: Version, *tables: str) -> set[Path]:
    return {
        Path(plain_path(file).removeprefix("file:"))
        for name in tables
        for file in version.tables[name].inputFiles()
    }


def parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.fixture
def tens(either_spark, tmp_path):
    """Return a store version with IDs 0-39 in one directory, in four files of ten rows each."""
    df = either_spark.range(0, 40, numPartitions=4).selectExpr(
        "id", "map('n', id) AS payload", "string(id) AS name"
    )
    return open_version(either_spark, str(tmp_path / "a store")).commit(
        {"t": Append(df)}
    )


def test_delete_reuses_rewrites_or_drops_files_and_preserves_old_versions(tens):
    keys_df = tens.spark.range(10, 22).union(tens.spark.sql("VALUES (NULL), (21)"))
    v2 = delete_from_store(tens, "t", "id", keys_df)
    expected = [
        (10, 0, 10, 45, "shared"),
        (10, 10, 0, 0, "dropped"),
        (10, 2, 8, 204, "rewritten"),
    ]
    expected.append((10, 0, 10, 345, "shared"))
    assert_same_rows(
        compare_files(tens, v2, ["t"]).drop("table_name", "file"), expected
    )
    (rewritten_path,) = parquet_mtimes(Path(tens.folder)).keys() - data_file_paths(
        tens, "t"
    )
    assert data_file_paths(v2, "t") - data_file_paths(tens, "t") == {rewritten_path}
    assert pq.ParquetFile(rewritten_path).schema_arrow.names == [
        "id",
        "payload",
        "name",
    ]

    v3 = delete_from_store(v2, "t", "name", tens.spark.sql("VALUES ('9'), ('100')"))
    assert values(compare_files(v2, v3, ["t"]), "file_action") == [
        "rewritten",
        "shared",
        "shared",
    ]
    assert_same_rows(
        v3.tables["t"], [(n, {"n": n}, str(n)) for n in [*range(9), *range(22, 40)]]
    )
    assert values(tens.tables["t"]) == list(range(40))


def test_deleting_no_keys_is_noop_and_deleting_all_keys_empties_table(tens):
    unchanged = delete_from_store(tens, "t", "id", tens.spark.range(0))
    assert unchanged.entries == tens.entries
    emptied = delete_from_store(unchanged, "t", "id", tens.spark.range(40))
    assert (
        emptied.tables["t"].isEmpty()
        and emptied.tables["t"].dtypes == tens.tables["t"].dtypes
    )


def test_rewritten_files_stay_in_original_partitions(spark, tmp_path):
    change = ReplacePartitions(
        spark.range(0, 12, numPartitions=2), "rest", F.expr("'a/b ' || id % 3")
    )
    version = open_version(spark, str(tmp_path)).commit({"t": change})
    for key in (1, 2, 4):
        version = delete_from_store(version, "t", "id", spark.range(key, key + 1))
    ids_by_partition = [
        values(version.partitions("t", {f"a/b {remainder}"})) for remainder in range(3)
    ]
    assert ids_by_partition == [[0, 3, 6, 9], [7, 10], [5, 8, 11]]


def test_partitioned_export_is_adopted_and_purged_without_modifying_source_files(
    spark, tmp_path
):
    export_dir = tmp_path / "export"
    store_dir = str(tmp_path / "store")
    df = spark.range(0, 6, numPartitions=1).selectExpr(
        "id", "id AS boss", "int(id div 2) AS year"
    )
    df.write.partitionBy("year").parquet(str(export_dir / "People"))
    mtimes_before = parquet_mtimes(export_dir)
    v1 = adopt_tables(spark, str(export_dir), store_dir)
    assert not parquet_mtimes(Path(store_dir))

    plan = Plan(
        {}, (Rule("people", "id", "gone"), Rule("people", "id", "freed", clears="boss"))
    )
    purge = cascade_purge(
        v1.tables, plan, keys={"gone": spark.range(1), "freed": spark.range(2, 3)}
    )
    v2 = purge_files(v1, purge)
    assert_same_rows(
        v2.tables["people"], [(1, 1, 0), (2, None, 1), (3, 3, 1), (4, 4, 2), (5, 5, 2)]
    )
    assert (
        parquet_mtimes(export_dir) == mtimes_before
        and len(data_file_paths(v2, "people") & mtimes_before.keys()) == 1
    )
    with pytest.raises(DestinationError, match="already"):
        adopt_tables(spark, str(export_dir), store_dir)


def test_delete_rejects_upserted_tables(spark, tmp_path):
    version = open_version(spark, str(tmp_path)).commit(
        {"t": Upsert(spark.range(3), ["id"])}
    )
    with pytest.raises(DestinationError, match="upserts"):
        delete_from_store(version, "t", "id", spark.range(1))


def test_purge_interrupted_twice_publishes_one_version_without_duplicate_writes(
    tangled, tangled_rows, tmp_path
):
    spark = tangled.spark
    store_dir = tmp_path / "store"
    for table in DATA_TABLES:
        (tmp_path / "export" / table).mkdir(parents=True)
        for i, row_slice in enumerate(
            [slice(0, 1), slice(1, 2), slice(2, 2), slice(2, None)]
        ):
            write_table(
                tmp_path / "export" / table / f"{i}.parquet",
                SCHEMAS[table],
                tangled_rows[table][row_slice],
            )
    v1 = adopt_tables(spark, str(tmp_path / "export"), str(store_dir))
    original_commit = Version.commit

    def start_purge():
        return StorePurge(
            str(store_dir),
            tangled.numbers,
            tangled.scope,
            str(tmp_path / "run"),
            resume=True,
        )

    def commit_then_crash(version, changes, **metadata):
        original_commit(version, changes, **metadata)
        raise OSError("power cut")

    start_purge().write(VENDOR)
    staged_mtimes = parquet_mtimes(store_dir)
    assert staged_mtimes and open_version(spark, str(store_dir)).number == 1
    assert_same_rows(open_registry(spark, str(store_dir))[VENDOR], tangled_rows[VENDOR])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Version, "commit", commit_then_crash)
        start_purge().publish(ALLOW_ORPHANS)

    run = start_purge()
    assert (
        run.publish(ALLOW_ORPHANS) and open_version(spark, str(store_dir)).number == 2
    )
    assert_same_tables(
        open_registry(spark, str(store_dir)), brute_force.survivors(tangled_rows)
    )
    old_paths = data_file_paths(v1, *DATA_TABLES)
    new_paths = data_file_paths(run.after, *DATA_TABLES)
    assert (
        staged_mtimes.items() <= parquet_mtimes(store_dir).items()
        and parquet_mtimes(store_dir).keys() == new_paths - old_paths
    )
    assert {
        Path(plain_path(file).removeprefix("file:"))
        for file in values(run.obsolete_files(), "file")
    } == old_paths - new_paths
    assert set(values(run.files(), "file_action")) == {"shared", "rewritten", "dropped"}


def test_purge_fails_on_concurrent_commit(request_over, tmp_path):
    request = request_over()
    store_dir = str(tmp_path / "store")
    v1 = adopt_tables(request.spark, *request.source.folders(), store_dir, DATA_TABLES)
    run = StorePurge(store_dir, request.numbers, request.scope, str(tmp_path / "run"))
    v1.commit({})
    with pytest.raises(DestinationError, match="another run"):
        run.publish(ALLOW_ORPHANS)
    assert not run.snapshot.is_complete
