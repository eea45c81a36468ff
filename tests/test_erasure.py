"""Tests for erasing purged rows from older versions and locating residual data. Names and addresses are synthetic."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from lakecull import Tables
from lakecull.audit.traces import locate_purged_data
from lakecull.errors import UnfinishedErasureError
from lakecull.jobs.history import SnapshotHistory
from lakecull.plans.registry import GROUP, OWNED_RECORD, VENDOR
from lakecull.queries.defaults import default_request
from lakecull.sources.versions import Version
from tests.comparing import assert_same_rows, values
from tests.registries import (
    trashed_group,
    make_upload_rows,
    vendor,
    write_key_file,
    write_registry,
)
from tests.test_physical_plans import capture_plans

OLD = datetime(2023, 1, 1)
NEW = datetime(2023, 2, 1, 12)


@pytest.fixture
def history(spark, tmp_path):
    snapshots = SnapshotHistory(spark, str(tmp_path))
    for as_of, num_rows in ((OLD, 3), (NEW, 6)):
        snapshots.store(
            as_of,
            Tables.of(
                {
                    name: spark.range(num_rows).selectExpr("id", "-id AS note")
                    for name in "ab"
                }
            ),
        )
    return snapshots


def files(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_erase_removes_rows_from_all_files_without_rewriting_other_tables(
    spark, history, tmp_path
):
    unaffected_mtimes = {
        path: mtime
        for path, mtime in files(tmp_path).items()
        if path.parent.parent.name == "b"
    }
    ids = {
        "a": spark.range(2, 5),
        "b": spark.range(100, 101),
        "unknown": spark.range(1),
    }
    expected = [
        (OLD, "a", 3, 1, 2, 1),
        (OLD, "b", 3, 0, 3, 3),
        (NEW, "a", 6, 3, 3, 6),
        (NEW, "b", 6, 0, 6, 15),
    ]
    assert_same_rows(history.erase(ids), expected)
    assert_same_rows(history.tables(NEW)["a"], [(0, 0), (1, -1), (5, -5)])

    mtimes_after = files(tmp_path)
    assert (
        unaffected_mtimes.items() <= mtimes_after.items() and not history.superseded()
    )
    assert {
        row_id
        for path in mtimes_after.keys() - unaffected_mtimes
        for row_id in pq.read_table(path)["id"].to_pylist()
    } == {0, 1, 5}
    assert_same_rows(history.erase(ids), expected)
    assert files(tmp_path) == mtimes_after


def test_restarted_erasure_is_unfinished_until_superseded_files_are_deleted(
    spark, history, tmp_path
):
    original_commit = Version.commit
    ids = {"a": spark.range(1)}
    mtimes_before = files(tmp_path)

    def fail_on_newer_snapshot(version, changes, **metadata):
        if "202302" in version.folder:
            raise OSError("power cut")
        return original_commit(version, changes, **metadata)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Version, "commit", fail_on_newer_snapshot)
        history.erase(ids)
    restarted = SnapshotHistory(spark, str(tmp_path))
    assert [values(restarted.tables(as_of)["a"]) for as_of in restarted.moments()] == [
        [1, 2],
        list(range(6)),
    ]
    with pytest.raises(UnfinishedErasureError) as exc_info:
        restarted.erase(ids)
    assert values(restarted.totals(), "rows_deleted") == [0, 0, 1, 1]
    assert (
        len(exc_info.value.folders) == 2
        and mtimes_before.items() <= files(tmp_path).items()
    )
    for directory in exc_info.value.folders:
        shutil.rmtree(directory)
    assert values(restarted.erase(ids), "rows_deleted") == [0, 0, 1, 1]


@pytest.fixture
def one_target(request_over):
    return request_over(
        key_list=make_upload_rows("V-1"),
        clientownedvendor=[
            vendor(1, "V-1", name_id=4, mailingaddress_id=5, vendorgroup_id=3),
            vendor(2, "V-10"),
        ],
        clientownedvendorgroup=[trashed_group(3), trashed_group(1509)],
        owned_record=[
            {"id": 4, "kind": "name", "detail": 'Example, "Ann"'},
            {"id": 5, "kind": "address_line", "detail": "1 Sample Road\nFlat 2"},
            {"id": 6, "kind": "name", "detail": "Bo"},
        ],
    )


def test_reopened_history_has_residual_data_until_erasure_completes(
    spark, one_target, tmp_path
):
    history_dir = str(tmp_path / "history")

    def scan_history(output_name):
        return locate_purged_data(
            one_target, {"history": history_dir}, str(tmp_path / output_name)
        ).tables.drop("place")

    SnapshotHistory(spark, history_dir).store(OLD, one_target.source.only(GROUP))
    with pytest.raises(UnfinishedErasureError) as exc_info:
        SnapshotHistory(spark, history_dir).erase({GROUP: one_target.keys["group"]})
    assert_same_rows(scan_history("first"), [(GROUP, 3, 1, 0, 0, False)])
    shutil.rmtree(*exc_info.value.folders)
    assert_same_rows(scan_history("second"), [(GROUP, 1, 0, 0, 0, True)])


def test_locate_flags_hidden_paths_non_parquet_formats_and_renamed_tables(
    spark, one_target, tmp_path
):
    groups_df, vendors_df, records_df = (
        df.coalesce(1) for df in one_target.source.fetch(GROUP, VENDOR, OWNED_RECORD)
    )
    groups_df.write.parquet(
        str(tmp_path / "stopped" / GROUP / "_temporary" / "0" / "attempt")
    )
    vendors_df.write.parquet(str(tmp_path / "renamed" / "_backup"))
    records_df.write.csv(
        str(tmp_path / "csv" / OWNED_RECORD),
        header=True,
        escape='"',
        compression="gzip",
    )
    records_df.where("id = 6").write.csv(str(tmp_path / "headless" / OWNED_RECORD))
    groups_df.write.json(str(tmp_path / "json" / f"{GROUP}.json"))
    (tmp_path / "dotted").mkdir()
    pq.write_table(groups_df.toArrow(), tmp_path / "dotted" / ".old[1].parquet")

    locations = {directory.name: str(directory) for directory in tmp_path.iterdir()}
    assert_same_rows(
        locate_purged_data(one_target, locations, str(tmp_path / "findings")).tables,
        [
            ("stopped", GROUP, 2, 1, 0, 0, False),
            ("renamed", "_backup", 2, 1, 1, 0, False),
            ("csv", OWNED_RECORD, 3, 1, 0, 2, False),
            ("headless", OWNED_RECORD, 1, 0, 0, 0, False),
            ("json", GROUP, 2, 1, 0, 0, False),
            ("dotted", ".old[1]", 0, 0, 0, 0, False),
        ],
    )


def test_locate_searches_nested_values_and_flags_unreadable_files(
    spark, request_over, tmp_path
):
    request = request_over(
        key_list=make_upload_rows("V-1"),
        clientownedvendor=[vendor(1, "V-1", name_id=4), vendor(2, "V-10")],
        owned_record=[{"id": 4, "kind": "name", "detail": "Ann Example"}],
    )
    archive_dir = tmp_path / "an archive"
    sql_by_table = {
        "clientownedvendor": "VALUES (1L), (1L), (2L) AS t(id)",
        "notes": "VALUES (map('to', array(struct('see V-1.', 'Ann Example')))), (map('V-10', NULL)), (NULL) AS t(note)",
        "harmless": "SELECT 1L AS id, binary('V-1') AS bytes, 'ann example' AS name",
        "damaged": "SELECT 7 AS id",
    }
    for name, sql in sql_by_table.items():
        spark.sql(sql).coalesce(1).write.parquet(str(archive_dir / name))
    # A deliberately corrupted file.
    (archive_dir / "damaged" / "broken.parquet").write_text("not Parquet")
    write_key_file(archive_dir / "keys.csv", "V-1")

    findings = locate_purged_data(
        request, {"archive": str(archive_dir)}, str(tmp_path / "findings")
    )
    assert {row.table_name: row[2:] for row in findings.tables.collect()} == {
        "clientownedvendor": (3, 2, 0, 0, False),
        "notes": (3, 0, 1, 1, False),
        "harmless": (1, 0, 0, 0, True),
        "damaged": (1, 0, 0, 0, False),
        "keys.csv": (2, 0, 1, 0, False),
    }
    assert values(findings.files, "table_name") == [
        "clientownedvendor",
        "damaged",
        "keys.csv",
        "notes",
    ]
    assert (
        findings.files.where("unreadable = 1").first().file.endswith("/broken.parquet")
    )


@pytest.mark.parametrize("threshold", ["1k", "10m"])
def test_locate_filters_strings_without_shuffling_them_regardless_of_broadcast_threshold(
    spark, tmp_path, threshold
):
    # The names and notes are synthetic test data.
    tables = {
        "key_list": make_upload_rows(*(f"V-{i}" for i in range(100, 160))),
        VENDOR: [vendor(i, f"V-{i}", name_id=i) for i in range(100, 160)],
        OWNED_RECORD: [
            {"id": i, "kind": "name", "detail": f"Person{i}"} for i in range(100, 160)
        ],
    }
    (tmp_path / "registry").mkdir()
    registry_dir = write_registry(tmp_path / "registry", tables)
    scan_dir = tmp_path / "place"
    notes = [
        "V-100",
        "V-101, V-102",
        "V-1000",
        "xV-100",
        "Person100",
        "not Person100",
        "é V-159",
        "",
        None,
    ]
    df = spark.createDataFrame(
        list(enumerate(notes, start=157)), "id long, note string"
    )
    df.coalesce(1).write.parquet(str(scan_dir / VENDOR))

    def run_scan(session):
        findings = locate_purged_data(
            default_request(session, registry_dir),
            {"old": str(scan_dir)},
            str(tmp_path / "findings"),
        )
        assert_same_rows(findings.tables, [("old", VENDOR, 9, 3, 3, 1, False)])
        return findings.tables

    scan_plans = [
        plan
        for plan in capture_plans(spark, threshold, run_scan).values()
        if f"{scan_dir}/" in plan
    ]
    (explode_plan,) = (plan for plan in scan_plans if "Generate explode(" in plan)
    assert (
        "hashpartitioning(value" not in explode_plan
        and "lambdafunction" not in explode_plan
    )
