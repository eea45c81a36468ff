"""End-to-end tests for the vendor purge job, from key files to a published snapshot."""

from datetime import datetime
from pathlib import Path

import pytest

from lakecull import (
    DestinationError,
    Gates,
    Mode,
    PurgeOptions,
    Request,
    SchemaError,
    UnreadableKeyError,
    UploadError,
    VendorPurge,
    impact_report,
    open_registry,
    purge_vendors,
    sweep_residuals,
)
from lakecull.jobs.checks import UNUSED_IMPORT_EXPECTATIONS
from lakecull.operators.summaries import summarize_removed_ids, summarize_by_stage
from lakecull.plans.registry import (
    DATA_TABLES,
    GROUP,
    MONITOR_CHILD,
    OWNED_RECORD,
    OWNER,
    VENDOR,
    VENDOR_CHILD,
)
from lakecull.queries.defaults import ERRONEOUS_IMPORT_SCOPE
from tests import brute_force
from tests.comparing import assert_same_rows, assert_same_tables, mark_slow, values
from tests.registries import (
    trashed_group,
    make_upload_rows,
    vendor,
    write_key_file,
    write_registry,
)

ALLOW_ORPHANS = Gates(allow_new_orphans=True)


def make_single_vendor_registry(**overrides):
    """Build rows for one listed vendor with a flagged group, an owner, a role, and a service with a response file."""
    return {
        "key_list": make_upload_rows("A"),
        VENDOR: [
            vendor(
                1,
                "A",
                vendorgroup_id=2,
                monitorservice_id=3,
                mailingaddress_id=4,
                primaryrepresentative_id=5,
            )
        ],
        GROUP: [trashed_group(2, vendorownercollection_id=6)],
        OWNER: [{"id": 1, "vendorownercollection_id": 6}],
        OWNED_RECORD: [
            {"id": 4, "kind": "address"},
            {"id": 5, "kind": "role"},
            {"id": 6, "kind": "collection"},
        ],
        VENDOR_CHILD: [
            {"id": 1, "kind": "master_vendor", "vendorownercollection_id": 6}
        ],
        "monitorservice2": [{"id": 3}],
        MONITOR_CHILD: [{"id": 7, "kind": "request", "monitorservice_id": 3}],
        "monitor_detail": [
            {"id": 8, "kind": "request_log", "servicerequest_id": 7, "response_id": 5}
        ],
        "fileentity": [{"id": 5, "streamid": "9"}],
        "stream_content": [{"streamid": 9}, {"streamid": 10}],
        **overrides,
    }


def test_snapshot_matches_expected_retained_rows(
    spark, data_dirs, tangled_rows, tangled_key_file, tmp_path
):
    run = purge_vendors(
        spark,
        tangled_key_file,
        data_dirs["tangled"],
        ERRONEOUS_IMPORT_SCOPE,
        str(tmp_path),
        gates=ALLOW_ORPHANS,
    )
    published = open_registry(spark, str(tmp_path), all_columns=True)
    assert sorted(published) == sorted(DATA_TABLES)
    assert_same_tables(published, brute_force.survivors(tangled_rows))

    removed = brute_force.removed_nodes(tangled_rows)
    files = [
        (row["id"], row["streamid"])
        for row in tangled_rows["fileentity"]
        if ("fileentity", row["id"]) in removed
    ]
    unreadable = [
        (file_id, key)
        for file_id, key in files
        if key is not None and brute_force.parse_stream_key(key) is None
    ]
    assert unreadable
    assert_same_rows(run.unreadable_stream_keys(), unreadable)


def test_interrupted_run_resumes_from_saved_keys(
    spark, tangled, tangled_rows, tangled_key_file, tmp_path
):
    destination = tmp_path / "out"
    expected = brute_force.survivors(tangled_rows)
    VendorPurge(tangled, str(destination)).write(VENDOR, GROUP)
    partial_output_path = destination / "tables" / MONITOR_CHILD / "stopped"
    tangled.source[MONITOR_CHILD].limit(3).write.parquet(str(partial_output_path))
    source = write_registry(
        tmp_path / "in",
        {**tangled_rows, VENDOR: expected[VENDOR], GROUP: expected[GROUP]},
    )

    def run_purge(keys=tangled_key_file, scope=ERRONEOUS_IMPORT_SCOPE, resume=True):
        return purge_vendors(
            spark,
            keys,
            source,
            scope,
            str(destination),
            gates=ALLOW_ORPHANS,
            resume=resume,
        )

    def get_file_mtimes(directory: Path):
        return {
            path: path.stat().st_mtime_ns
            for path in directory.rglob("*")
            if path.is_file()
        }

    with pytest.raises(DestinationError, match="not a finished snapshot"):
        open_registry(spark, str(destination))
    with pytest.raises(DestinationError, match="stopped run"):
        run_purge(resume=False)
    for overrides in (
        {"scope": ERRONEOUS_IMPORT_SCOPE.widened(1)},
        {"keys": write_key_file(tmp_path / "other.csv", "1")},
    ):
        with pytest.raises(DestinationError, match="was started with"):
            run_purge(**overrides)

    vendor_mtimes = get_file_mtimes(destination / "tables" / VENDOR)
    assert_same_tables(run_purge().tables(), expected)
    assert get_file_mtimes(destination / "tables" / VENDOR) == vendor_mtimes
    snapshot_mtimes = get_file_mtimes(destination)
    assert (
        run_purge().snapshot.is_complete
        and get_file_mtimes(destination) == snapshot_mtimes
    )


def test_resumed_run_reports_match_uninterrupted_run(tangled, tmp_path):
    uninterrupted = VendorPurge(tangled, str(tmp_path / "unbroken"))
    resume_path = str(tmp_path / "stopped")
    partly_purged = tangled.source.updated(
        VendorPurge(tangled, resume_path).write(VENDOR, GROUP)
    )
    resumed = VendorPurge(
        Request(partly_purged, tangled.numbers, tangled.scope), resume_path, resume=True
    )
    assert not resumed.publish() and not uninterrupted.publish()
    assert_same_rows(resumed.new_orphans(), uninterrupted.new_orphans())
    assert resumed.publish(ALLOW_ORPHANS) and uninterrupted.publish(ALLOW_ORPHANS)
    assert_same_rows(resumed.totals(), uninterrupted.totals())
    assert_same_rows(resumed.rule_counts(), impact_report(uninterrupted.purge))


def test_restricted_purge_passes_orphan_gate_and_reports_referencing_rows(
    tangled, tangled_rows, tmp_path
):
    run = VendorPurge(tangled, str(tmp_path), PurgeOptions(restricted=True))
    assert run.publish()
    depths = {
        (table, row_id): depth
        for table, row_id, _, depth in brute_force.restricted_purge(tangled_rows)
    }
    assert_same_tables(
        run.tables(),
        brute_force.exclude_nodes(
            tangled_rows, {node for node in depths if not depths[node]}
        ),
    )

    held_rows = run.held_rows().collect()
    links = brute_force.links(tangled_rows)
    assert {row[:2]: row.hold_depth for row in held_rows} == {
        node: depth for node, depth in depths.items() if depth
    }
    for row in held_rows:
        referencing_node = row.holder_table, row.holder_id
        assert (referencing_node, row[:2]) in links and depths.get(
            referencing_node, 0
        ) == row.hold_depth - 1


def test_missing_table_or_overlapping_destination_fails_before_writing(
    spark, tangled, tmp_path
):
    key_file = write_key_file(tmp_path / "keys.csv", "1")
    with pytest.raises(SchemaError, match="stream_content"):
        purge_vendors(
            spark,
            key_file,
            tangled.source.only(*DATA_TABLES[:-1]),
            ERRONEOUS_IMPORT_SCOPE,
            str(tmp_path / "out"),
        )
    with pytest.raises(DestinationError, match="overlaps"):
        purge_vendors(
            spark, key_file, tangled.source, ERRONEOUS_IMPORT_SCOPE, str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["keys.csv"]


def test_unclosed_quote_in_key_file_fails_before_writing(spark, tangled, tmp_path):
    # A deliberately corrupted upload.
    (tmp_path / "keys.csv").write_text('Vendor Number\n1\n"junk\n2\n3\n')
    with pytest.raises(UploadError, match="keys.csv"):
        purge_vendors(
            spark,
            str(tmp_path / "keys.csv"),
            tangled.source,
            ERRONEOUS_IMPORT_SCOPE,
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_sequential_mode_retains_stream_content(request_over, tmp_path):
    run = VendorPurge(
        request_over(**make_single_vendor_registry()),
        str(tmp_path),
        PurgeOptions(Mode.SEQUENTIAL),
    )
    assert run.publish()
    assert values(run.tables()["stream_content"]) == [9, 10]
    expected = [
        (2, MONITOR_CHILD, "request"),
        (2, "monitor_detail", "request_log"),
        (2, "fileentity", "none"),
    ]
    expected += [
        (2, "monitorservice2", "none"),
        (4, VENDOR, "none"),
        (4, OWNED_RECORD, "address"),
        (5, GROUP, "none"),
    ]
    assert_same_rows(summarize_by_stage(run.purge), [(*row, 1) for row in expected])


@pytest.mark.parametrize(
    ("asked", "records", "owners", "collection"),
    [(False, [5, 6], [1], 6), (True, [], [], None)],
)
def test_owners_and_roles_are_deleted_only_when_enabled(
    request_over, tmp_path, asked, records, owners, collection
):
    run = VendorPurge(
        request_over(**make_single_vendor_registry()),
        str(tmp_path),
        PurgeOptions(owners=asked, roles=asked),
    )
    assert run.publish()
    published = run.tables()
    assert (
        values(published[OWNED_RECORD]),
        values(published[OWNER]),
        values(published["stream_content"]),
    ) == (records, owners, [10])
    assert values(published[VENDOR_CHILD], "vendorownercollection_id") == [collection]


def test_each_gate_blocks_publish_until_passed_or_disabled(request_over, tmp_path):
    tables = make_single_vendor_registry(fileentity=[{"id": 5, "streamid": "blob:9"}])
    tables[VENDOR].append(vendor(2, "B", mailingaddress_id=4))
    run = VendorPurge(request_over(**tables), str(tmp_path))

    failing_expectations = {**UNUSED_IMPORT_EXPECTATIONS, "no.such_rule": 0}
    assert not run.publish(Gates(failing_expectations, allow_new_orphans=True))
    failed_checks_df = (
        run.expectations(failing_expectations)
        .where("NOT passed")
        .select("check_name", "actual")
    )
    assert_same_rows(
        failed_checks_df, [("owner_collections", 1), ("no.such_rule", None)]
    )

    with pytest.raises(UnreadableKeyError, match="blob:9"):
        run.publish(Gates(allow_new_orphans=True, strict_stream_keys=True))

    assert not run.publish()
    assert_same_rows(run.new_orphans(), [(VENDOR, "mailingaddress_id", 2, 4)])
    assert not (tmp_path / "tables").exists()

    passing_expectations = {
        "keys.collection": 1,
        "owned_record.mailing": 1,
        "owned_record.designated": 0,
    }
    assert (
        run.publish(Gates(passing_expectations, allow_new_orphans=True))
        and run.snapshot.is_complete
    )


def test_guarded_purge_reports_guard_for_each_retained_key(request_over, tmp_path):
    tables = make_single_vendor_registry(
        fileentity=[{"id": 5, "streamid": "9"}, {"id": 6, "streamid": "+09"}]
    )
    tables[VENDOR].append(vendor(2, "B", designatedaddress_id=4, client_id=3))
    run = VendorPurge(request_over(**tables), str(tmp_path), PurgeOptions(guarded=True))
    assert run.publish()
    address_guard = (
        "clientownedvendor.mailingaddress_id, clientownedvendor.designatedaddress_id"
    )
    assert_same_rows(
        run.held_back(),
        [("mailing", 4, address_guard), ("content", 9, "fileentity.streamid")],
    )


@pytest.mark.parametrize("mode", [Mode.SNAPSHOT, *mark_slow(Mode.SEQUENTIAL)])
def test_sweep_removes_late_arriving_rows_and_is_idempotent(
    spark, request_over, tmp_path, mode
):
    purge_path, first_sweep_path, second_sweep_path = (
        str(tmp_path / name) for name in ("first", "second", "third")
    )
    assert VendorPurge(
        request_over(**make_single_vendor_registry()), purge_path, PurgeOptions(mode)
    ).publish()
    late_data_request = request_over(
        clientownedvendor=[vendor(20, "A", createtime=datetime(2023, 8, 15))],
        vendor_child=[
            {"id": 21, "kind": "signup_code", "vendorgroup_id": 2},
            {"id": 22, "kind": "signup_code"},
        ],
        monitor_child=[{"id": 23, "kind": "item", "monitorservice_id": 3}],
        monitor_detail=[
            {"id": 24, "kind": "request_log", "servicerequest_id": 7},
            {"id": 25, "kind": "item_period", "monitoritem_id": 23},
        ],
    )
    removed_ids_df = summarize_removed_ids(
        sweep_residuals(late_data_request.source, purge_path, first_sweep_path)
    )
    assert values(removed_ids_df, "row_id") == [21, 23, 24, 25]
    assert summarize_removed_ids(
        sweep_residuals(
            open_registry(spark, first_sweep_path), first_sweep_path, second_sweep_path
        )
    ).isEmpty()
