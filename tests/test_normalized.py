"""Test snapshot and in-place purges of the source database's normalized schema."""

import random
import sqlite3
from contextlib import closing
from functools import partial

import pytest

from lakecull import Gates, Mode, PurgeOptions, Request, VendorPurge, impact_report
from lakecull.jobs.live_database import apply_purge_to_database
from lakecull.operators.frames import create_literal_df
from lakecull.plans.normalized import NORMALIZED_REFERENCES
from lakecull.plans.registry import SCHEMAS, VENDOR_SERVICE_REFERENCE
from tests import brute_force
from tests.brute_force import column, filter_matching_any
from tests.comparing import assert_same_rows, assert_same_tables, values
from tests.registries import trashed_group, make_upload_rows, vendor

OPTIONS = PurgeOptions(normalized=True)
SHARED_TABLES = (
    "clientownedvendor",
    "clientownedvendorgroup",
    "vendorowner",
    "monitoredsubject2",
    "monitorservice2",
)


@pytest.fixture(scope="module")
def narrow_rows():
    """Generate synthetic normalized tables whose ids collide across tables. Only referenced tables have an id column."""
    rng = random.Random(0)
    columns = {"stream": {"streamid"}}
    for reference in NORMALIZED_REFERENCES:
        columns.setdefault(reference.table, set()).add(reference.column)
        columns.setdefault(reference.parent, set()).add(
            "streamid" if reference.text_key else "id"
        )

    def make_row(column_names, row_id):
        ordered_columns = sorted(column_names, key=lambda name: (name != "id", name))
        return {
            name: (
                row_id
                if name in ("id", "streamid")
                else rng.choice([None, *range(130)])
            )
            for name in ordered_columns
        }

    normalized_tables = (table for table in columns if table not in SCHEMAS)
    return {
        table: [make_row(columns[table], row_id) for row_id in range(120)]
        for table in normalized_tables
    }


@pytest.fixture(scope="module")
def narrow(spark, tangled, narrow_rows):
    tables = {
        name: create_literal_df(
            spark,
            [list(row.values()) for row in rows],
            dict.fromkeys(rows[0], "bigint"),
        )
        for name, rows in narrow_rows.items()
    }
    return Request(tangled.source.updated(tables), tangled.numbers, tangled.scope)


@pytest.fixture(scope="module")
def published(narrow, tmp_path_factory):
    run = VendorPurge(narrow, str(tmp_path_factory.mktemp("normalized")), OPTIONS)
    assert run.publish(Gates(allow_new_orphans=True))
    return run


def test_shared_tables_have_same_output_in_both_schemas(published, tangled_rows):
    assert len(published.tables()) == 38
    assert_same_tables(
        published.tables().only(*SHARED_TABLES), brute_force.survivors(tangled_rows)
    )


def test_link_and_file_deletes_cascade_from_correct_parent_table(
    published, narrow_rows, tangled_rows
):
    service_ids = {row.key for row in published.purge.keys["service"].rows.collect()}
    item_ids = column(
        filter_matching_any(narrow_rows["monitoritem"], monitorservice_id=service_ids),
        "id",
    )
    request_ids = column(
        filter_matching_any(
            narrow_rows["monitorservicerequest2"], monitorservice_id=service_ids
        ),
        "id",
    )
    file_ids = column(
        filter_matching_any(
            narrow_rows["monitorservicerequestlog"], servicerequest_id=request_ids
        ),
        "response_id",
    )
    stream_ids = {
        brute_force.parse_stream_key(row["streamid"])
        for row in filter_matching_any(tangled_rows["fileentity"], id=file_ids)
    }
    filters_by_table = {
        "monitorservicerequest2_monitoritem": {
            "monitoritems_id": item_ids,
            "monitorservicerequest2_id": request_ids,
        },
        "filesystementity": {"id": file_ids},
        "stream": {"streamid": stream_ids},
    }
    for table, filters in filters_by_table.items():
        removed = filter_matching_any(narrow_rows[table], **filters)
        assert removed
        assert_same_rows(
            published.tables()[table],
            [row for row in narrow_rows[table] if row not in removed],
        )


def test_all_rule_counts_match_equivalent_statement_row_counts(
    published, narrow_rows, tangled_rows
):
    tables = {**tangled_rows, **narrow_rows}
    plan = OPTIONS.plan()
    key_set_names = ("target", "group", "owner", "service", "mailing", "designated")
    keys = {
        name: set(values(published.purge.keys[name].rows)) for name in key_set_names
    }

    def select_ids(table, **filters):
        return column(
            filter_matching_any(
                tables[table],
                **{name: keys[key_set] for name, key_set in filters.items()},
            ),
            "id",
        )

    keys["item"] = select_ids("monitoritem", monitorservice_id="service")
    keys["record"] = select_ids("monitorrecord", monitorservice_id="service")
    keys["request"] = select_ids("monitorservicerequest2", monitorservice_id="service")
    keys["status_log"] = select_ids("monitorservicestatuslog2", service_id="service")
    keys["intermediate"] = select_ids(
        "intermediatemonitorrecord", monitoritem_id="item"
    )
    keys["group_subject"] = select_ids("monitoredsubject2", vendorgroup_id="group")
    keys["vendor_subject"] = select_ids("monitoredsubject2", vendor_id="target")
    keys["compliance_event"] = select_ids(
        "compliancestatusevent", vendorgroup_id="group"
    )
    keys["file"] = column(
        filter_matching_any(
            tables["monitorservicerequestlog"], servicerequest_id=keys["request"]
        ),
        "response_id",
    )
    keys["content"] = {
        brute_force.parse_stream_key(row["streamid"])
        for row in filter_matching_any(tables["fileentity"], id=keys["file"])
    }

    expected = []
    for rule_no, rule in enumerate(plan.rules, start=1):
        matched = filter_matching_any(
            tables[rule.table], **{rule.column: keys[rule.keys]}
        )
        expected.append((rule_no, rule.table, rule.name, len(matched)))
        if not rule.clears:
            tables[rule.table] = [
                row for row in tables[rule.table] if row not in matched
            ]
    assert_same_rows(published.rule_counts(), expected)
    counts = {name: count for _, _, name, count in expected}
    assert (
        len(counts) == 50
        and counts["request_item/item_again"] == counts["subject/group_again"] == 0
    )


def test_subject_with_both_parents_is_deleted_by_vendor_rule_and_its_objects_by_group_rule(
    spark, request_over
):
    request = request_over(
        key_list=make_upload_rows("A"),
        clientownedvendor=[vendor(1, "A", vendorgroup_id=2)],
        clientownedvendorgroup=[trashed_group(2)],
        monitoredsubject2=[{"id": 3, "vendor_id": 1, "vendorgroup_id": 2}],
    )
    source = request.source.updated(
        {"monitorobject": spark.range(3, 4).toDF("monitorsubject_id")}
    )
    plan = OPTIONS.plan().with_rules(OPTIONS.plan().rules[21:25])
    report = impact_report(Request(source, request.numbers, request.scope).purge(plan))
    expected = {
        "object/group_subject": 1,
        "object/vendor_subject": 0,
        "subject/target": 1,
        "subject/group": 0,
    }
    assert dict(report.select("rule_name", "rows_affected").collect()) == expected


def test_sequential_mode_differs_only_in_stream_table(narrow, published):
    sequential_tables = narrow.purge(OPTIONS.plan(), Mode.SEQUENTIAL).changed_tables()
    assert_same_tables(
        sequential_tables,
        published.tables().updated({"stream": narrow.source["stream"]}),
    )


def test_in_place_purge_with_link_tables_matches_snapshot(narrow, published, tmp_path):
    connect = partial(sqlite3.connect, tmp_path / "registry.db", timeout=60)
    id_columns = {
        table: [
            name
            for name, sql_type in narrow.source[table].dtypes
            if sql_type == "bigint"
        ]
        for table in OPTIONS.tables()
    }
    with closing(connect()) as conn, conn:
        for table, columns in id_columns.items():
            conn.execute(f"CREATE TABLE {table} ({', '.join(columns)})")
            placeholders = ", ".join("?" * len(columns))
            conn.executemany(
                f"INSERT INTO {table} VALUES ({placeholders})",
                narrow.source[table].select(*columns).collect(),
            )
    apply_purge_to_database(
        published.purge,
        OPTIONS.references(),
        [VENDOR_SERVICE_REFERENCE],
        connect,
        str(tmp_path / "run"),
    )
    with closing(connect()) as conn:
        for table, columns in id_columns.items():
            assert_same_rows(
                conn.execute(f"SELECT * FROM {table}"),
                published.tables()[table].select(*columns),
            )
