"""Tests that small-file compaction changes the file layout without changing the data."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakecull import adopt_tables
from lakecull.operators.compaction import compact, is_compaction
from lakecull.operators.file_rewrites import delete_from_store
from lakecull.sources.files import plain_path
from lakecull.sources.versions import (
    Append,
    ReplacePartitions,
    Upsert,
    Version,
    open_version,
)
from tests.comparing import assert_same_rows, values
from tests.test_physical_plans import capture_plans


def data_file_paths(version: Version, table: str = "t") -> set[Path]:
    return {
        Path(plain_path(file).removeprefix("file:")) for file in version.files(table)
    }


def ids_by_file(paths: set[Path]) -> list[list[int]]:
    return sorted(pq.ParquetFile(path).read(["id"])[0].to_pylist() for path in paths)


def test_merges_adjacent_files_in_order_up_to_target_size_and_reuses_large_files(
    either_spark, tmp_path
):
    columns = "id", "map('n', sha2(string(id), 256)) AS payload"
    version = open_version(either_spark, str(tmp_path / "a store"))
    version = version.commit(
        {"t": Append(either_spark.range(0, 70, numPartitions=7).selectExpr(*columns))}
    )
    target_bytes = 3 * max(path.stat().st_size for path in data_file_paths(version))
    version = version.commit(
        {
            "t": Append(
                either_spark.range(100, 1100, numPartitions=1).selectExpr(*columns)
            )
        }
    )

    compacted = compact(version, target_bytes=target_bytes)
    assert ids_by_file(data_file_paths(compacted) - data_file_paths(version)) == [
        list(range(30)),
        list(range(30, 60)),
    ]
    assert ids_by_file(data_file_paths(compacted) & data_file_paths(version)) == [
        list(range(60, 70)),
        list(range(100, 1100)),
    ]
    assert_same_rows(compacted.tables["t"], version.tables["t"])
    assert compacted.tables["t"].dtypes == version.tables["t"].dtypes
    assert is_compaction(compacted) and not is_compaction(compacted.commit({}))


def test_does_not_merge_files_across_partitions(spark, tmp_path):
    change = ReplacePartitions(
        spark.range(0, 12, numPartitions=3), "rest", F.expr("'a/b ' || id % 3")
    )
    version = delete_from_store(
        open_version(spark, str(tmp_path)).commit({"t": change}),
        "t",
        "id",
        spark.range(1),
    )
    compacted = compact(version)
    assert len(compacted.files("t")) == 3 and compact(compacted) is compacted
    purged = delete_from_store(compacted, "t", "id", spark.range(4, 6))
    ids_by_partition = [
        values(purged.partitions("t", {f"a/b {remainder}"})) for remainder in range(3)
    ]
    assert ids_by_partition == [[3, 6, 9], [1, 7, 10], [2, 8, 11]]


def test_compacting_adopted_table_preserves_nulls_duplicates_and_source_files(
    spark, tmp_path
):
    df = spark.range(0, 24, numPartitions=4).selectExpr(
        "nullif(id % 3, 0) AS id", "int(id % 2) AS year"
    )
    df.write.partitionBy("year").parquet(str(tmp_path / "export" / "t"))
    version = adopt_tables(spark, str(tmp_path / "export"), str(tmp_path / "store"))
    compacted = compact(version, ["T"], by={"T": "year"})
    assert (len(data_file_paths(version)), len(data_file_paths(compacted))) == (
        8,
        2,
    ) and all(path.exists() for path in data_file_paths(version))
    assert_same_rows(compacted.tables["t"], df)


def test_compaction_is_noop_for_empty_and_upserted_tables(spark, tmp_path):
    changes = {
        "empty": Append(spark.range(0)),
        "keyed": Upsert(spark.range(0, 8, numPartitions=4), ["id"]),
    }
    version = open_version(spark, str(tmp_path)).commit(changes)
    assert compact(version) is version


def test_compacts_each_file_group_separately_without_shuffle(spark, tmp_path):
    df = spark.range(0, 40, numPartitions=4).selectExpr(
        "id", "repeat('x', 10000) AS padding"
    )
    version = open_version(spark, str(tmp_path)).commit({"t": Append(df)})
    target_bytes = (
        5 * max(path.stat().st_size for path in data_file_paths(version)) // 2
    )

    plans = capture_plans(
        spark,
        "-1",
        lambda session: compact(
            open_version(session, str(tmp_path)), target_bytes=target_bytes
        ).tables["t"],
    )
    write_plans = [
        plan for path, plan in plans.items() if path.startswith(str(tmp_path))
    ]
    assert len(write_plans) == 2 and not any(
        " Exchange " in plan for plan in write_plans
    )
    assert ids_by_file(data_file_paths(open_version(spark, str(tmp_path)))) == [
        list(range(20)),
        list(range(20, 40)),
    ]
