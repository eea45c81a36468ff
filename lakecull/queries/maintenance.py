"""Alternative vendor deletion strategies and related cleanup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.functions.times import timestamp_literal
from lakecull.jobs import housekeeping, retained
from lakecull.jobs.archive import VendorArchive
from lakecull.jobs.ledger import PurgeLedger
from lakecull.jobs.request import VENDOR_NUMBER
from lakecull.jobs.tombstones import Tombstones
from lakecull.operators.frames import sum_by
from lakecull.operators.key_filter import KeyFilter
from lakecull.operators.summaries import select_with_table_name, summarize_by_table
from lakecull.plans.registry import KEY_LIST, VENDOR, open_registry
from lakecull.queries import shared_sql as sql
from lakecull.queries.defaults import (
    ERRONEOUS_IMPORT_SCOPE,
    default_request,
    publish_changes,
)
from lakecull.queries.request_audits import MASTER_CONNECTIONS_SQL
from lakecull.queries.shared_sql import among
from lakecull.workspace import new_scratch_path

RETENTION_CUTOFF = "2023-01-01"
TOMBSTONE_DAYS = ("2023-08-16", "2023-08-17", "2023-08-18")
WITHDRAWN_FROM = "2023-08-17"


def incremental_purge_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge vendors in daily batches as key files arrive and return the ledger of deletions per vendor number."""
    tables = open_registry(spark, data_dir)
    return PurgeLedger(
        tables, ERRONEOUS_IMPORT_SCOPE, new_scratch_path(spark, "ledger")
    ).apply_uploads(tables[KEY_LIST])


LEDGER_SQL = f"""
WITH listed AS (
    SELECT vendornumber, min(received_at::DATE) AS first_day, max(received_at::DATE) AS last_day,
        count(DISTINCT received_at::DATE) AS batch_count
    FROM key_list WHERE vendornumber IS NOT NULL GROUP BY vendornumber),
queue AS (
    SELECT vendornumber, id, row_number() OVER (PARTITION BY vendornumber ORDER BY id) AS place
    FROM clientownedvendor WHERE {sql.IN_SCOPE})
SELECT l.*, count(id) AS vendors_removed, max(id) AS last_vendor_id
FROM listed l LEFT JOIN queue q ON q.vendornumber = l.vendornumber AND place <= batch_count GROUP BY ALL
"""


def tombstone_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete the targets as of their upload time, compact once, and return the daily soft-delete history."""
    request = default_request(spark, data_dir)
    tombstones = Tombstones(request.source, new_scratch_path(spark, "tombstones"))
    tombstones.add(request)
    tombstones.compact(TOMBSTONE_DAYS[-1], new_scratch_path(spark, "snapshot"))
    return tombstones.history(TOMBSTONE_DAYS)


_SOFT_DELETED_ROWS = sql.union_all(
    f"""SELECT TIMESTAMP '{day}' AS as_of, '{table}' AS table_name, count(m.vendor_id) AS rows_hidden,
    count(*) - count(m.vendor_id) AS rows_visible
    FROM {table} LEFT JOIN marks m ON m.vendor_id = {column} AND hidden_from <= TIMESTAMP '{day}'"""
    for day in TOMBSTONE_DAYS
    for table, column in (
        ("clientownedvendor", "id"),
        ("vendor_child", "clientownedvendor_id"),
        ("monitor_child", "clientownedvendor_id"),
    )
)

SOFT_DELETED_ROWS_SQL = f"""
WITH {sql.SELECTION},
marks AS (
    SELECT id AS vendor_id, min(received_at) AS hidden_from FROM targets JOIN key_list USING (vendornumber) GROUP BY id)
{_SOFT_DELETED_ROWS}
"""


def restore_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the targets, restore those from withdrawn uploads, and return per-table totals."""
    tables = open_registry(spark, data_dir)
    first_uploads = (
        tables[KEY_LIST]
        .groupBy(VENDOR_NUMBER)
        .agg(F.min("received_at").alias("first_listed"))
    )
    withdrawn_numbers = first_uploads.where(
        F.col("first_listed") >= timestamp_literal(WITHDRAWN_FROM)
    )

    archive = VendorArchive(tables, new_scratch_path(spark, "archive"))
    results_by_metric = {
        "rows_archived": archive.remove(tables[KEY_LIST], ERRONEOUS_IMPORT_SCOPE),
        "rows_restored": archive.restore(
            withdrawn_numbers, ERRONEOUS_IMPORT_SCOPE.tenant
        ),
    }
    metric_dfs = (
        select_with_table_name(table, table_changes.removed, f"1 AS {metric}")
        for metric, result in results_by_metric.items()
        for table, table_changes in result.changed().items()
    )
    return sum_by(
        ["table_name"],
        *metric_dfs,
        summarize_by_table(tables, archive.live).drop("rows_before", "rows_deleted"),
    )


_ADDRESSES = "unnest([mailingaddress_id, designatedaddress_id])"
_ARCHIVE_TOTALS = sql.union_all(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (archived) AS rows_archived,
    count(*) FILTER (back) AS rows_restored, count(*) FILTER (back OR NOT archived) AS rows_after,
    coalesce(sum(id) FILTER (back OR NOT archived), 0)::DECIMAL(38, 0) AS surviving_id_sum
    FROM (SELECT id, {among(column, "targets", key)} AS archived, {among(column, "restored", key)} AS back
        FROM {table})"""
    for table, column, key in (
        ("clientownedvendor", "id", "id"),
        ("vendor_child", "clientownedvendor_id", "id"),
        ("owned_record", "id", _ADDRESSES),
    )
)

ARCHIVE_TOTALS_SQL = f"""
WITH {sql.SELECTION},
restored AS (
    SELECT * FROM targets
    ANTI JOIN (SELECT * FROM key_list WHERE received_at < TIMESTAMP '{WITHDRAWN_FROM}') USING (vendornumber))
{_ARCHIVE_TOTALS}
"""


def trashed_group_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired trashed groups that have no vendors and return the deleted child row count per group."""
    return publish_changes(
        housekeeping.expire_trashed_groups(
            open_registry(spark, data_dir), RETENTION_CUTOFF
        )
    )


EXPIRED_GROUPS_SQL = f"""
WITH expired AS (
    SELECT id AS group_id, client_id FROM clientownedvendorgroup
    WHERE trashed AND createtime < TIMESTAMP '{RETENTION_CUTOFF}'
        AND NOT {among("id", "clientownedvendor", "vendorgroup_id")}),
charges AS (
    SELECT vendorgroup_id AS group_id, id FROM vendor_child
    UNION SELECT e.vendorgroup_id, r.id FROM vendor_child r JOIN vendor_child e ON e.id = r.compliancestatusevent_id)
SELECT group_id, client_id, count(kind) AS child_rows
FROM expired LEFT JOIN charges USING (group_id) LEFT JOIN vendor_child USING (id) GROUP BY group_id, client_id
"""


def collect_unreferenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unreferenced names, roles, addresses, collections, files and content."""
    return publish_changes(
        housekeeping.collect_unreferenced(open_registry(spark, data_dir))
    )


UNREFERENCED_ROWS_SQL = f"""
WITH {sql.LINKS},
held AS (SELECT parent_id AS id FROM links WHERE parent_table = 'owned_record'),
kept_files AS (
    SELECT id, {sql.STREAM_KEY} AS stream_key FROM fileentity WHERE {among("id", "monitor_detail", "response_id")})
SELECT 'owned_record' AS table_name, id AS row_id, count(*) AS row_count,
    coalesce(sum(strlen(detail)), 0)::BIGINT AS bytes_freed
FROM owned_record ANTI JOIN held USING (id) GROUP BY id
UNION ALL SELECT 'fileentity', id, 1, 0 FROM fileentity ANTI JOIN kept_files USING (id)
UNION ALL SELECT 'stream_content', streamid, count(*), coalesce(sum(octet_length(chunk_bytes)), 0)::BIGINT
FROM stream_content ANTI JOIN kept_files ON stream_key = streamid GROUP BY streamid
"""


def merge_duplicate_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-imported vendors by tenant and vendor number, reassigning child rows to the retained vendor."""
    return publish_changes(
        housekeeping.merge_duplicate_vendors(open_registry(spark, data_dir))
    )


MERGED_VENDORS_SQL = """
WITH moves AS (
    SELECT id, min(id) OVER (PARTITION BY client_id, vendornumber) AS kept_id FROM clientownedvendor
    WHERE client_id IS NOT NULL AND vendornumber IS NOT NULL QUALIFY id <> kept_id)
SELECT m.id AS vendor_id, kept_id,
    (SELECT count(*) FROM monitoredsubject2 s WHERE s.vendor_id = m.id) AS subjects_moved,
    (SELECT count(*) FROM monitor_child WHERE clientownedvendor_id = m.id) AS monitor_rows_moved,
    (SELECT count(*) FROM vendor_child WHERE clientownedvendor_id = m.id) AS vendor_rows_moved
FROM moves m
"""


def redact_retained_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact personal data from the owners, names and roles that the purge retains."""
    return publish_changes(
        retained.redact_retained_rows(default_request(spark, data_dir))
    )


ERASED_VALUES_SQL = f"""
WITH {sql.SERVICES},
unshared AS (
    SELECT unnest([name_id, primaryrepresentative_id, secondaryrepresentative_id]) AS id FROM targets
    EXCEPT SELECT unnest([name_id, primaryrepresentative_id, secondaryrepresentative_id])
    FROM clientownedvendor ANTI JOIN targets USING (id))
SELECT * FROM (
    SELECT 'vendorowner' AS table_name, id AS row_id, count(full_name) + count(email) AS values_erased
    FROM reached_owners GROUP BY id
    UNION ALL SELECT 'owned_record', id, count(detail) FROM owned_record SEMI JOIN unshared USING (id) GROUP BY id)
WHERE values_erased > 0
"""


def purge_master_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete master vendors left with no connections after the purge, cascading to all dependent rows."""
    return publish_changes(
        retained.purge_master_vendors(default_request(spark, data_dir))
    )


REMOVED_MASTER_VENDORS_SQL = f"""
WITH RECURSIVE unconnected AS (SELECT master_id AS id FROM ({MASTER_CONNECTIONS_SQL}) WHERE deletable),
doomed AS (
    SELECT id, 0 AS depth FROM unconnected
    UNION SELECT c.id, depth + 1 FROM vendor_child c JOIN doomed ON doomed.id = c.compliancestatusevent_id
    WHERE NOT {among("c.id", "unconnected")})
SELECT 'vendor_child' AS table_name, id AS row_id, depth, count(*) AS row_count
FROM doomed JOIN vendor_child USING (id) GROUP BY id, depth
"""


def build_purged_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a membership filter of purged vendor numbers, without the raw values, and check all vendors against it."""
    request = default_request(spark, data_dir)
    filter_path = new_scratch_path(spark, "suppression")
    KeyFilter.build(request.targets.select(f"{VENDOR_NUMBER} AS key")).save(filter_path)
    screened_vendors = KeyFilter.load(spark, filter_path).screen(
        request.source[VENDOR], VENDOR_NUMBER, "maybe_purged"
    )
    return screened_vendors.selectExpr("id AS vendor_id", "maybe_purged")
