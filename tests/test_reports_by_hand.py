"""Test reports against hand-computed results on small registries. All names are fictitious."""

from datetime import date, datetime, timedelta

import pytest

from lakecull.audit import personal_data
from lakecull.queries import maintenance, request_audits
from lakecull.queries.defaults import default_request
from tests.comparing import assert_same_rows
from tests.registries import (
    IN_WINDOW,
    trashed_group,
    make_upload_rows,
    vendor,
    write_registry,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Registry with targets 2-5; 2 and 3 share a service. Vendor 1 shares 2's number but predates the window by 2h."""
    log = {"kind": "request_log", "servicerequest_id": 30}
    tables = {
        "key_list": make_upload_rows("A", "A", "B", "C", "D"),
        "clientownedvendor": [
            vendor(1, "A", createtime=datetime(2023, 8, 13, 22), vendorgroup_id=13),
            vendor(2, "A", vendorgroup_id=10, monitorservice_id=20),
            vendor(3, "B", vendorgroup_id=11, monitorservice_id=20),
            vendor(4, "C", vendorgroup_id=12, createtime=datetime(2023, 8, 15)),
            vendor(5, "D", vendorgroup_id=13),
            vendor(6, "A", vendorgroup_id=11, client_id=7),
        ],
        "clientownedvendorgroup": [
            *map(trashed_group, (10, 11)),
            trashed_group(12, trashed=None),
            {"id": 13},
        ],
        "vendor_child": [{"id": 1, "kind": "sync", "clientownedvendor_id": 2}] * 2,
        "monitor_child": [
            {"id": row_id, "kind": "request", "monitorservice_id": 20}
            for row_id in (30, 31)
        ],
        "monitor_detail": [
            {"id": i, "response_id": file_id, **log}
            for i, file_id in enumerate((40, 40, 41, 99))
        ],
        "fileentity": [{"id": 40, "streamid": "50"}, {"id": 41, "streamid": " +050"}],
        "stream_content": [
            {"streamid": 50, "chunk_bytes": chunk} for chunk in (b"abc", b"de", None)
        ],
    }
    return write_registry(tmp_path_factory.mktemp("by-hand"), tables)


EXPECTED = {
    request_audits.target_footprint: [
        (2, 1, 2, 4, 2, 5),
        (3, 0, 2, 4, 2, 5),
        (4, 0, 0, 0, 0, 0),
        (5, 0, 0, 0, 0, 0),
    ],
    request_audits.window_sensitivity: [
        (-12, 1, 0, 0, 3),
        *((margin, 4, 2, 0, 0) for margin in (0, 1)),
        *((margin, 4, 1, 1, 1) for margin in (6, 24, 168)),
    ],
    request_audits.group_outcomes: [
        (10, 1, 0, "removed_clean"),
        (11, 1, 1, "removed_with_members"),
        (12, 1, 0, "kept_empty"),
        (13, 1, 1, "kept_in_use"),
    ],
    request_audits.cross_tenant_exposure: [(7, 1, 1, 0, 1, 0)],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


@pytest.fixture(scope="module")
def untidy_folder(tmp_path_factory):
    """Dirty registry with targets 1 and 3 in flagged groups 10 and 11. Only group 10's owner collection is unshared."""
    record_refs = {
        "name_id": 40,
        "primaryrepresentative_id": 41,
        "secondaryrepresentative_id": 41,
    }
    baseline_days = [datetime(2022, 1, 1), datetime(2022, 1, 2)]
    master = {"kind": "master_vendor"}
    event = {"kind": "vendor_event"}
    tables = {
        "key_list": make_upload_rows(
            "A-1", "A-1", "B", " 7", "old", "theirs", "", None
        ),
        "clientownedvendor": [
            vendor(1, "A-1", vendorgroup_id=10, **record_refs),
            vendor(2, "A-1", vendorgroup_id=11),
            vendor(
                3,
                "B",
                vendorgroup_id=11,
                name_id=40,
                primaryrepresentative_id=42,
                secondaryrepresentative_id=43,
            ),
            vendor(4, "007", name_id=44),
            vendor(5, "07"),
            vendor(6, None),
            vendor(7, "old", createtime=None),
            vendor(8, "old", client_id=None, vendorgroup_id=12),
            *(
                vendor(20 + n, "theirs", client_id=2, createtime=day)
                for n, day in enumerate(baseline_days)
            ),
            *(
                vendor(30 + hour, client_id=2, createtime=datetime(2022, 1, 3, hour))
                for hour in range(10)
            ),
        ],
        "clientownedvendorgroup": [
            trashed_group(10, vendorownercollection_id=50),
            trashed_group(11, vendorownercollection_id=51),
            trashed_group(12, vendorownercollection_id=51, client_id=2),
        ],
        "vendorowner": [
            {
                "id": 1,
                "vendorownercollection_id": 50,
                "full_name": "Ann Example",
                "email": "",
            },
            {"id": 2, "vendorownercollection_id": 51, "full_name": "  "},
            {"id": 3, "vendorownercollection_id": 51},
            {
                "id": 4,
                "vendorownercollection_id": 52,
                "full_name": "Bo Example",
                "email": "bo@example.org",
            },
        ],
        "owned_record": [
            {"id": row_id, "kind": "role", "detail": detail}
            for row_id, detail in [
                (40, "Ann"),
                (40, "Ann"),
                (41, "\t"),
                (42, " "),
                (43, None),
                (44, "Bo"),
            ]
        ],
        "vendor_child": [
            *[{"id": 1, "vendorownercollection_id": 50, **master}] * 2,
            {"id": 2, "vendorownercollection_id": 51, **master},
            {"id": 3, "compliancestatusevent_id": 1, **event},
            {"id": 4, "compliancestatusevent_id": 3, **event},
            *[{"id": 5, "detail": "A-1, A-1 and B; not A-12, a-1 or 007", **event}] * 2,
            {"id": 6, "clientownedvendor_id": 1, "detail": "A-1", **event},
        ],
        "monitor_detail": [{"id": 5, "kind": "record_note", "detail": "(B)"}],
    }
    return write_registry(tmp_path_factory.mktemp("untidy"), tables)


EXPECTED_WITH_DIRTY_DATA = {
    request_audits.retained_report: [
        ("owner_name", 3, 2, 1),
        ("owner_email", 3, 1, 0),
        ("role_detail", 3, 2, 1),
        ("name_detail", 2, 2, 2),
    ],
    request_audits.residual_mentions: [
        ("vendor_child", 5, 1, 2),
        ("vendor_child", 5, 3, 1),
        ("monitor_detail", 5, 3, 1),
    ],
    request_audits.reconcile_key_list: [
        ("A-1", 2, 2, 0, 0, "ambiguous"),
        ("B", 1, 1, 0, 0, "resolved"),
        ("old", 1, 0, 1, 1, "outside_window"),
        ("theirs", 1, 0, 0, 2, "other_tenant"),
        *((vendor_number, 1, 0, 0, 0, "unknown") for vendor_number in (" 7", "")),
    ],
    request_audits.missed_scope_vendors: [
        (2, "A-1", "lost_tie", 1, True),
        (4, "007", "unlisted", None, False),
        (5, "07", "unlisted", None, False),
        (6, None, "no_number", None, False),
    ],
    request_audits.key_format_mismatches: [(" 7", 4, "007", 2), (" 7", 5, "07", 2)],
    request_audits.import_bursts: [
        (2, date(2022, 1, 3), 10, 1.0, datetime(2022, 1, 3), datetime(2022, 1, 3, 9))
    ],
    request_audits.master_vendor_connections: [
        (1, 50, 0, 0, 0, True),
        (2, 51, 1, 1, 2, False),
    ],
    maintenance.purge_master_vendors: [
        ("vendor_child", *row) for row in [(1, 0, 2), (3, 1, 1), (4, 2, 1)]
    ],
}


@pytest.mark.parametrize(
    "query", EXPECTED_WITH_DIRTY_DATA, ids=lambda query: query.__name__
)
def test_report_matches_expected_rows_with_dirty_data(spark, untidy_folder, query):
    assert_same_rows(query(spark, untidy_folder), EXPECTED_WITH_DIRTY_DATA[query])


def test_skewed_vendor_events_are_sorted_in_chunks_and_fully_reassembled(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    times = [IN_WINDOW + timedelta(hours=1), IN_WINDOW, None, IN_WINDOW]
    events = [
        {
            "id": n,
            "kind": "vendor_event",
            "clientownedvendor_id": n % 3 and n % 40 + 1,
            "createtime": times[n % 4],
        }
        for n in range(30_000)
    ]
    vendors = [vendor(vendor_id, str(vendor_id)) for vendor_id in range(41)]
    tables = {
        "key_list": make_upload_rows(*map(str, range(41))),
        "clientownedvendor": vendors,
        "vendor_child": events,
    }
    request = default_request(session, write_registry(tmp_path, tables))

    expected = sorted(
        range(0, 30_000, 3), key=lambda n: (times[n % 4] or datetime.max, n)
    )
    assert (
        personal_data.build_target_profiles(request)
        .where("vendor_id = 0")
        .first()
        .event_ids
        == expected
    )
    assert (
        max(
            len(row.piece.ids)
            for row in personal_data._chunk_event_ids(request).collect()
        )
        < 7000
    )
