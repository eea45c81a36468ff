"""Test the output tables and idempotency of the stage and maintenance jobs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakecull import write_snapshot
from lakecull.jobs import bulk, housekeeping, monthly, retained, stages
from lakecull.jobs.archive import VendorArchive
from lakecull.jobs.ledger import PurgeLedger
from lakecull.jobs.tombstones import Tombstones
from lakecull.jobs.worklist import StoredWorklist, resolve_targets
from lakecull.operators.dependencies import remove_orphans
from lakecull.plans.registry import (
    DATA_TABLES,
    DEPENDENT_REFERENCES,
    OWNED_RECORD,
    OWNER,
    SUBJECT,
    VENDOR,
    VENDOR_CHILD,
)
from lakecull.plans.vendor import Stage
from lakecull.sources.versions import open_version
from tests import brute_force
from tests.comparing import assert_same_rows, assert_same_tables, values
from tests.registries import trashed_group, make_upload_rows, vendor

DETACHED_COLUMNS = {
    VENDOR: "monitorservice_id",
    VENDOR_CHILD: "vendorownercollection_id",
}


def nodes(report):
    return {(row.table_name, row.row_id) for row in report.collect()}


@pytest.mark.parametrize("stage", Stage)
def test_stage_changes_match_report(tangled, tangled_rows, stage, tmp_path):
    report, tables = stages.run_stage(tangled, stage, str(tmp_path))
    deleted, detached = (
        nodes(report.where(F.col("change_type") == change))
        for change in ("deleted", "detached")
    )
    expected = {
        table: [
            (
                row | {DETACHED_COLUMNS[table]: None}
                if (table, row.get("id")) in detached
                else row
            )
            for row in rows
        ]
        for table, rows in brute_force.exclude_nodes(tangled_rows, deleted).items()
    }
    assert deleted
    assert_same_tables(tables, expected)


@pytest.mark.parametrize(
    ("subject", "warnings"), [({"vendor_id": 1}, 1), ({"vendorgroup_id": 2}, 0)]
)
def test_deleting_subject_by_vendor_id_logs_warning(
    request_over, caplog, subject, warnings, tmp_path
):
    request = request_over(
        key_list=make_upload_rows("A"),
        clientownedvendor=[vendor(1, "A", vendorgroup_id=2)],
        clientownedvendorgroup=[trashed_group(2)],
        monitoredsubject2=[{"id": 3, **subject}],
    )
    assert (
        stages.run_stage(request, Stage.SUBJECTS, str(tmp_path))
        .tables[SUBJECT]
        .isEmpty()
    )
    assert caplog.text.count("through vendor_id") == warnings


@pytest.mark.parametrize(
    "job",
    [
        housekeeping.collect_unreferenced,
        lambda tables: remove_orphans(tables, DEPENDENT_REFERENCES),
    ],
    ids=["unreferenced", "orphans"],
)
def test_cleanup_deletes_reported_rows_and_is_idempotent(
    tangled, tangled_rows, tmp_path, job
):
    report, tables = job(tangled.source)
    written_tables = write_snapshot(
        tables.only(*set(tables) & set(DATA_TABLES)), str(tmp_path)
    )
    assert_same_tables(
        written_tables, brute_force.exclude_nodes(tangled_rows, nodes(report))
    )
    assert job(tangled.source.updated(written_tables)).report.isEmpty()


def test_duplicate_request_deletes_no_additional_rows(tangled, tangled_rows):
    report, tables = bulk.purge_requests(
        tangled.source, tangled.numbers, [tangled.scope] * 2
    )
    assert_same_tables(tables, brute_force.survivors(tangled_rows))
    assert set(values(report.where("request_no = 2"), "rows_deleted")) == {0}


def test_merging_duplicate_vendors_reassigns_children_without_data_loss(request_over):
    unrelated_vendors = [
        vendor(3, "A", client_id=7),
        vendor(4, "a"),
        vendor(6),
        vendor(7),
    ]
    parent_ids = [5, 5, 2, 3, None]
    tables = request_over(
        clientownedvendor=[vendor(5, "A"), vendor(2, "A"), *unrelated_vendors],
        vendor_child=[
            {"id": n, "kind": "sync", "clientownedvendor_id": parent_id}
            for n, parent_id in enumerate(parent_ids)
        ],
    ).source
    report, merged = housekeeping.merge_duplicate_vendors(tables)
    assert_same_rows(report, [(5, 2, 0, 0, 2)])
    assert values(merged[VENDOR]) == [2, 3, 4, 6, 7]
    assert values(merged[VENDOR_CHILD], "clientownedvendor_id") == [2, 2, 2, 3, None]
    assert housekeeping.merge_duplicate_vendors(tables.updated(merged)).report.isEmpty()


def test_redaction_retains_all_rows_and_skips_shared_records(request_over):
    request = request_over(
        key_list=make_upload_rows("A"),
        clientownedvendor=[
            vendor(1, "A", name_id=1, primaryrepresentative_id=2, vendorgroup_id=1),
            vendor(2, name_id=2),
        ],
        clientownedvendorgroup=[trashed_group(1, vendorownercollection_id=9)],
        # Synthetic personal data.
        vendorowner=[
            {
                "id": n,
                "vendorownercollection_id": 8 + n,
                "full_name": "Doe, Jo",
                "email": "",
            }
            for n in (1, 2)
        ],
        owned_record=[{"id": n, "kind": "name", "detail": "Doe, Jo"} for n in (1, 2)],
    )
    redacted = retained.redact_retained_rows(request).tables
    assert_same_rows(
        redacted[OWNER], [(1, 9, None, None, None), (2, 10, None, "Doe, Jo", "")]
    )
    assert_same_rows(
        redacted[OWNED_RECORD], [(1, "name", None), (2, "name", "Doe, Jo")]
    )


def test_ledger_purges_next_vendor_on_new_day_but_not_on_replay(request_over, tmp_path):
    request = request_over(
        key_list=make_upload_rows("A", "A"),
        clientownedvendor=[vendor(n, "A") for n in (3, 1, 2)],
    )
    for day in (16, 16, 17, 16, 17):
        ledger = PurgeLedger(request.source, request.scope, str(tmp_path))
        ledger.apply_batch(date(2023, 8, day), request.numbers)
    assert_same_rows(
        ledger.entries, [("A", date(2023, 8, 16), date(2023, 8, 17), 2, 2, 2)]
    )
    assert values(ledger.vendors) == [3]


def test_same_day_upload_adds_new_vendor_numbers_and_replay_is_noop(
    spark, request_over, tmp_path
):
    request = request_over(
        key_list=make_upload_rows("A", "B"),
        clientownedvendor=list(map(vendor, (1, 2, 3), "AAB")),
    )
    ledger = PurgeLedger(request.source, request.scope, str(tmp_path))
    day = date(2023, 8, 16)
    for batch_df in (
        request.numbers.where("vendornumber = 'A'"),
        request.numbers,
        request.numbers,
    ):
        ledger.apply_batch(day, batch_df)
    assert_same_rows(
        ledger.entries, [("A", day, day, 1, 1, 1), ("B", day, day, 1, 1, 3)]
    )
    assert (
        values(ledger.vendors) == [2] and open_version(spark, str(tmp_path)).number == 2
    )


def test_only_month_partitions_with_deletes_are_rewritten(
    spark, request_over, tmp_path
):
    child_specs = [
        (parent_id, datetime(2023, month, 1))
        for parent_id, month in ((1, 6), (2, 7), (1, 8), (2, 8))
    ]
    children = [
        {
            "id": child_id,
            "kind": "sync",
            "clientownedvendor_id": parent_id,
            "createtime": created_at,
        }
        for child_id, (parent_id, created_at) in enumerate([*child_specs, (2, None)])
    ]
    request = request_over(
        key_list=make_upload_rows("A"),
        clientownedvendor=[vendor(1, "A")],
        vendor_child=children,
    )
    before_df = monthly.append_by_month(
        request.source[VENDOR_CHILD], str(tmp_path)
    ).tables[VENDOR_CHILD]
    report = monthly.purge_months(request, str(tmp_path))
    after_df = open_version(spark, str(tmp_path)).tables[VENDOR_CHILD]

    assert values(report.where("rewritten")) == ["2023-06", "2023-08"]
    assert_same_rows(before_df, request.source[VENDOR_CHILD])
    assert_same_rows(after_df, before_df.where("clientownedvendor_id = 2"))
    shared_files = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert {path.split("/")[-2] for path in shared_files} == {
        "created_month=2023-07",
        "created_month=unknown",
    }


def test_tombstones_hide_rows_from_effective_time_and_compaction_keeps_visible_rows(
    request_over, tmp_path
):
    request = request_over(
        key_list=make_upload_rows("A")
        + make_upload_rows("A", "B", received_at=datetime(2023, 8, 17)),
        clientownedvendor=[vendor(1, "A"), vendor(2, "B"), vendor(3, "C")],
    )
    for _ in range(2):
        Tombstones(request.source, str(tmp_path / "marks")).add(request)
    tombstones = Tombstones(request.source, str(tmp_path / "marks"))
    visible_ids = [
        values(tombstones.visible(day)[VENDOR])
        for day in ("2023-08-15", "2023-08-16", "2023-08-17")
    ]
    assert visible_ids == [[1, 2, 3], [2, 3], [3]]
    assert_same_tables(
        tombstones.compact("2023-08-16", str(tmp_path / "out")),
        tombstones.visible("2023-08-16"),
    )


def test_full_restore_recovers_input_and_is_idempotent(tangled, tangled_rows, tmp_path):
    archive = VendorArchive(tangled.source, str(tmp_path))
    archive.restore(tangled.numbers, tangled.scope.tenant)
    archive.remove(tangled.numbers, tangled.scope)
    assert_same_rows(archive.archived[VENDOR], brute_force.targets(tangled_rows))

    empty_source = tangled.source.updated(
        {name: tangled.source[name].limit(0) for name in archive.live}
    )
    for _ in range(2):
        archive = VendorArchive(empty_source, str(tmp_path))
        archive.restore(tangled.numbers, tangled.scope.tenant)
        assert_same_tables(archive.live, tangled_rows)


def test_worklist_refresh_is_idempotent(spark, tangled, tmp_path):
    worklist = StoredWorklist(spark, str(tmp_path))
    worklist.save(resolve_targets(tangled))
    first_df, second_df = (
        worklist.resolve(tangled.source, tangled.scope.widened(24)) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    assert_same_rows(
        open_version(spark, str(tmp_path), 1).tables["worklist"],
        resolve_targets(tangled),
    )
