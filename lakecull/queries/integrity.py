"""Integrity checks and data profiling for tables and their foreign key references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecull.audit import integrity
from lakecull.operators import dependencies, orphans, profiles
from lakecull.plans.registry import (
    DATA_TABLES,
    DEPENDENT_REFERENCES,
    GROUP,
    ID_REFERENCES,
    REFERENCES,
    SCHEMAS,
    VENDOR,
    VENDOR_SERVICE_REFERENCE,
    open_registry,
)
from lakecull.queries import shared_sql as sql
from lakecull.queries.defaults import default_request, publish_changes, publish
from lakecull.queries.shared_sql import among
from lakecull.sources.tables import Tables


def validate_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each table against its declared schema and count null keys, duplicates and conflicting rows."""
    tables = open_registry(spark, data_dir, all_columns=True)
    return profiles.profile_tables(tables, [name.upper() for name in SCHEMAS])


TABLE_PROFILES_SQL = sql.union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_keys,
    count(DISTINCT {key}) AS distinct_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS surplus_copies,
    (SELECT count({key}) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key} HAVING count(*) > 1))
        AS keys_with_variants
    FROM {table}"""
    for table, key in ((table, sql.id_column(table)) for table in SCHEMAS)
)


def cast_stream_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each file's stream key to a number and report whether it is null, unparseable or has no content."""
    return integrity.get_stream_key_status(open_registry(spark, data_dir))


STREAM_KEY_STATUS_SQL = f"""
SELECT id AS file_id, stream_key,
    CASE WHEN streamid IS NULL THEN 'missing' WHEN stream_key IS NULL THEN 'unreadable'
    WHEN {among("stream_key", "stream_content", "streamid")} THEN 'ok' ELSE 'no_content' END AS status
FROM (SELECT *, {sql.STREAM_KEY} AS stream_key FROM fileentity)
"""


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orphan rows to a snapshot and return their counts per reference."""
    orphan_report = orphans.find_orphans(open_registry(spark, data_dir), REFERENCES)
    publish(Tables.of({"orphans": orphan_report.rows}))
    return orphan_report.summary


ORPHAN_COUNTS_SQL = f"""
WITH {sql.LINKS},
checked AS (
    SELECT l.*, i.parent_id IS NULL AS orphan
    FROM links l LEFT JOIN ids i ON i.parent_table = l.parent_table AND i.parent_id = l.parent_id)
SELECT table_name, column_name, count(parent_id) AS referring_rows, count(*) FILTER (orphan) AS orphan_rows,
    count(DISTINCT parent_id) FILTER (orphan) AS missing_parents
FROM declared LEFT JOIN checked USING (table_name, column_name) GROUP BY table_name, column_name
"""


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible undeclared foreign keys by measuring each id column's containment in each table's ids."""
    return profiles.containment(
        open_registry(spark, data_dir), ID_REFERENCES, DATA_TABLES
    )


CONTAINMENT_SQL = f"""
WITH {sql.LINKS},
column_values AS (SELECT DISTINCT table_name, column_name, parent_id FROM links),
sizes AS (SELECT table_name, column_name, count(*) AS size FROM column_values GROUP BY ALL),
hits AS (
    SELECT table_name, column_name, parent_table, count(*) AS found FROM column_values JOIN ids USING (parent_id)
    GROUP BY ALL)
SELECT table_name, column_name, parent_table, coalesce(size, 0) AS distinct_values,
    coalesce(found, 0) AS contained_values,
    coalesce(found, 0) / size AS containment,
    coalesce(found = max(found) OVER (PARTITION BY table_name, column_name), false) AS is_best
FROM (SELECT table_name, column_name, unnest({list(DATA_TABLES)}) AS parent_table FROM declared WHERE NOT text_key)
LEFT JOIN sizes USING (table_name, column_name) LEFT JOIN hits USING (table_name, column_name, parent_table)
"""


def approx_reference_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct parent count and the typical and upper-tail fan-out of each id reference."""
    return profiles.profile_references(open_registry(spark, data_dir), ID_REFERENCES)


def hot_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent keys that account for at least 1% of an id reference's rows."""
    return profiles.find_hot_parent_keys(
        open_registry(spark, data_dir), ID_REFERENCES, share=0.01
    )


def reference_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all vendor-service-subject cycles, which must be broken before deleting in dependency order."""
    return integrity.find_reference_cycles(open_registry(spark, data_dir))


def cascade_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a full cascade delete of the targets and flagged groups would remove, with their depth."""
    request = default_request(spark, data_dir)
    target_keys, group_keys = request.keys.fetch("target", "group")
    return dependencies.compute_cascade_closure(
        request.source, REFERENCES, {VENDOR: target_keys.rows, GROUP: group_keys.rows}
    )


def restricted_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which deletes enforced foreign keys would allow and which a retained row would block."""
    return dependencies.evaluate_restricted_purge(
        default_request(spark, data_dir).purge(), REFERENCES
    )


def delete_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan delete batches, children before parents, after detaching the targets from their services."""
    return dependencies.plan_delete_batches(
        default_request(spark, data_dir).purge(),
        REFERENCES,
        cut=[VENDOR_SERVICE_REFERENCE],
    )


def min_cost_delete_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan delete batches, breaking cycles by nulling the references that require the fewest updates."""
    return dependencies.plan_delete_batches(
        default_request(spark, data_dir).purge(), REFERENCES
    )


def sweep_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair incomplete purges without their original keys by deleting orphan rows until none remain."""
    return publish_changes(
        dependencies.remove_orphans(
            open_registry(spark, data_dir), DEPENDENT_REFERENCES
        )
    )
