"""Test the in-place purge against an SQLite database."""

import sqlite3
from contextlib import closing
from functools import partial

import pytest

from lakecull import DestinationError, Request
from lakecull.jobs.live_database import apply_purge_to_database
from lakecull.plans.registry import (
    DATA_TABLES,
    ID_REFERENCES,
    REFERENCES,
    SCHEMAS,
    VENDOR_SERVICE_REFERENCE,
)
from lakecull.sources.snapshot import Snapshot
from tests import brute_force
from tests.comparing import assert_same_rows

COLUMNS = {
    table: [name for name, sql_type in SCHEMAS[table].items() if sql_type == "bigint"]
    for table in DATA_TABLES
}


@pytest.fixture
def connect(tangled_rows, tmp_path):
    connection_factory = partial(sqlite3.connect, tmp_path / "registry.db", timeout=60)
    with closing(connection_factory()) as conn, conn:
        for table, columns in COLUMNS.items():
            conn.execute(f"CREATE TABLE {table} ({', '.join(columns)})")
            placeholders = ", ".join(f":{name}" for name in columns)
            conn.executemany(
                f"INSERT INTO {table} VALUES ({placeholders})", tangled_rows[table]
            )
    return connection_factory


@pytest.fixture(scope="module")
def purge(tangled):
    return tangled.purge()


def execute(connect, script):
    with closing(connect()) as conn:
        conn.executescript(script)


def assert_database_holds(connect, expected_tables):
    with closing(connect()) as conn:
        for table, columns in COLUMNS.items():
            expected = [
                [row[name] for name in columns] for row in expected_tables[table]
            ]
            assert_same_rows(conn.execute(f"SELECT * FROM {table}"), expected)


def test_resume_completes_partially_failed_run(
    spark, tangled, purge, connect, tangled_rows, tmp_path
):
    run_dir = str(tmp_path / "run")
    apply_purge = partial(
        apply_purge_to_database,
        purge,
        REFERENCES,
        [VENDOR_SERVICE_REFERENCE],
        connect,
        run_dir,
        batch_size=25,
    )
    execute(
        connect,
        "CREATE TRIGGER outage BEFORE DELETE ON owned_record BEGIN SELECT RAISE(ABORT, 'outage'); END",
    )
    with pytest.raises(Exception, match="outage"):
        apply_purge()
    execute(connect, "DROP TRIGGER outage")
    with pytest.raises(DestinationError, match="stopped run"):
        apply_purge()
    other_purge = Request(
        tangled.source, tangled.numbers.where("record_no < 9"), tangled.scope
    ).purge()
    with pytest.raises(DestinationError, match="was started with"):
        apply_purge_to_database(
            other_purge, *apply_purge.args[1:], batch_size=25, resume=True
        )

    expected = brute_force.survivors(tangled_rows)
    deleted_counts = [
        (table, len(tangled_rows[table]) - len(expected[table]))
        for table in purge.plan.tables
    ]
    for _ in range(2):
        assert_same_rows(
            apply_purge(resume=True).select("table_name", "rows_deleted"),
            deleted_counts,
        )
        assert_database_holds(connect, expected)
    statements = Snapshot(spark, run_dir).kept("reports")["statements"].rows.collect()
    assert max(row.statement.count(",") + 1 for row in statements) == 25


def test_hold_referenced_avoids_foreign_key_violations(
    purge, connect, tangled_rows, tmp_path
):
    for i, reference in enumerate(ID_REFERENCES):
        execute(
            connect,
            f"""CREATE TRIGGER restrict_{i} BEFORE DELETE ON {reference.parent}
            WHEN EXISTS (SELECT 1 FROM {reference.table} WHERE {reference.column} = OLD.id)
            BEGIN SELECT RAISE(ABORT, 'still used by {reference.table}.{reference.column}'); END""",
        )
    apply_purge_to_database(
        purge,
        REFERENCES,
        [VENDOR_SERVICE_REFERENCE],
        connect,
        str(tmp_path / "run"),
        hold_referenced=True,
    )
    deletable = {
        (table, row_id)
        for table, row_id, can_delete, _ in brute_force.restricted_purge(tangled_rows)
        if can_delete
    }
    assert_database_holds(connect, brute_force.exclude_nodes(tangled_rows, deletable))
