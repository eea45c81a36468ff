"""Queries for end-to-end purges and pre-purge impact analysis."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.audit import manifest
from lakecull.audit.overlap import RequestSketches
from lakecull.concurrency import for_each
from lakecull.jobs import bulk, rehearsal
from lakecull.jobs.checks import UNUSED_IMPORT_EXPECTATIONS
from lakecull.jobs.request import Scope
from lakecull.jobs.vendor_purge import Gates, PurgeOptions, VendorPurge
from lakecull.operators import cascade, estimation, summaries
from lakecull.operators.frames import union_all
from lakecull.plans.model import Mode
from lakecull.plans.orders import build_low_balance_plan, build_order_window_plan
from lakecull.plans.registry import DATA_TABLES, KEY_LIST, SCHEMAS, open_registry
from lakecull.plans.vendor import VENDOR_PLAN
from lakecull.queries import shared_sql as sql
from lakecull.queries.defaults import (
    ERRONEOUS_IMPORT_SCOPE,
    default_request,
    publish_changes,
    new_snapshot_path,
    publish,
)
from lakecull.queries.shared_sql import among
from lakecull.sources.folders import open_tables
from lakecull.workspace import new_scratch_path

OFFBOARDING_TENANT = 1510
OVERLAPPING_REQUESTS = (
    ERRONEOUS_IMPORT_SCOPE,
    Scope(1509, "2021-01-01", "2023-08-15"),
    Scope(1510, "2021-01-01", "2023-10-01"),
)


def impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the vendor purge and return the affected row count per rule, including zero counts."""
    return summaries.impact_report(default_request(spark, data_dir).purge()).drop(
        "rule_no"
    )


ROWS_PER_RULE_SQL = f"""
WITH {sql.PURGE},
rules(table_name, names) AS (VALUES
    ('monitor_detail',
        ['monitorrecord_id', 'intermediatemonitorrecord_id', 'statuslog_id', 'monitoritem_id', 'servicerequest_id']),
    ('monitor_child', ['monitorservice_id', 'monitorsubject_id', 'clientownedvendor_id', 'vendorowner_id']),
    ('monitoredsubject2', ['vendor_id', 'vendorgroup_id', 'vendorowner_id']),
    ('vendor_child', ['clientownedvendor_id', 'vendorgroup_id', 'compliancestatusevent_id']),
    ('owned_record', ['mailing', 'designated']), ('stream_content', ['streamid']), ('fileentity', ['id']),
    ('monitorservice2', ['id']), ('clientownedvendor', ['id']), ('clientownedvendorgroup', ['id']))
SELECT table_name, rule_name, count(row_id) AS rows_affected
FROM (SELECT table_name, unnest(names) AS rule_name FROM rules) LEFT JOIN judged USING (table_name, rule_name)
GROUP BY table_name, rule_name
UNION ALL SELECT 'clientownedvendor', 'detach', count(*) FROM targets
"""


def estimate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of rows to delete per table, scanning each table once."""
    return estimation.estimate_impact(
        default_request(spark, data_dir).tables, VENDOR_PLAN, DATA_TABLES
    )


def purge_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of deleted ids, each with the minimum id and count of the targets that cause its deletion."""
    request = default_request(spark, data_dir)
    return publish(
        request.source.only().updated(
            {"manifest": lambda: manifest.purge_manifest(request)}
        )
    )["manifest"]


def check_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the purge only if the unused-import expectations pass, and return the check results."""
    gates = Gates(expectations={**UNUSED_IMPORT_EXPECTATIONS, "unknown_rule": 0})
    job = VendorPurge(default_request(spark, data_dir), new_snapshot_path(spark))
    job.publish(gates)
    return job.expectations(gates.expectations)


EXPECTATION_RESULTS_SQL = f"""
WITH {sql.SERVICES},
remaining_subjects AS (SELECT * FROM monitoredsubject2 WHERE NOT {among("vendorgroup_id", "flagged_groups")}),
counts(check_name, actual) AS (
    SELECT 'owner_collections', count(DISTINCT vendorownercollection_id) FROM flagged_groups
    UNION ALL SELECT 'owner_links', count(*) FROM monitor_child
        WHERE kind = 'owner_link' AND {among("monitorservice_id", "purged_services")}
    UNION ALL SELECT 'vendor_subjects', count(*) FROM monitoredsubject2 WHERE {among("vendor_id", "targets")}
    UNION ALL SELECT 'group_subjects_again', count(*) FROM remaining_subjects
        WHERE {among("vendorgroup_id", "flagged_groups")}
    UNION ALL SELECT 'unknown_rule', NULL)
SELECT check_name, 0::BIGINT AS expected, actual, coalesce(actual = 0, false) AS passed FROM counts
"""


def new_orphans_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the purge only if it creates no orphans, and return any rows that would be orphaned."""
    job = VendorPurge(default_request(spark, data_dir), new_snapshot_path(spark))
    job.publish()
    return job.new_orphans()


NEW_ORPHANS_SQL = f"""
WITH {sql.PURGE}, {sql.LINKS},
removed AS (SELECT DISTINCT table_name, row_id FROM judged WHERE rule_name IS NOT NULL)
SELECT DISTINCT l.table_name, l.column_name, l.row_id, l.parent_id AS missing_id
FROM links l
SEMI JOIN removed parent ON parent.table_name = l.parent_table AND parent.row_id = l.parent_id
ANTI JOIN removed child ON child.table_name = l.table_name AND child.row_id = l.row_id
"""


def guarded_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the purge, retaining shared records that surviving rows still use, and return per-table totals."""
    job = VendorPurge(
        default_request(spark, data_dir),
        new_snapshot_path(spark),
        PurgeOptions(guarded=True),
    )
    job.publish(Gates(allow_new_orphans=True))
    return job.totals()


GUARDED_TOTALS_SQL = f"""
WITH {sql.SELECTION.replace("flagged_groups", "candidate_groups")},
others AS (SELECT * FROM clientownedvendor ANTI JOIN targets USING (id)),
flagged_groups AS (SELECT * FROM candidate_groups WHERE NOT {among("id", "others", "vendorgroup_id")}),
unflagged_groups AS (SELECT * FROM clientownedvendorgroup ANTI JOIN flagged_groups USING (id)),
reached_owners AS (
    SELECT * FROM vendorowner SEMI JOIN flagged_groups USING (vendorownercollection_id)
    ANTI JOIN unflagged_groups USING (vendorownercollection_id)),
purged_services AS (
    SELECT monitorservice_id AS id FROM targets WHERE {among("vendorgroup_id", "flagged_groups")}
    UNION SELECT s.id FROM monitorservice2 s JOIN monitoredsubject2 u ON u.id = s.monitorsubject_id
        WHERE {among("u.vendorowner_id", "reached_owners")}
    EXCEPT SELECT monitorservice_id FROM others),
{sql.dependents_sql()},
doomed_addresses AS (
    SELECT mailing, mailing AS designated FROM (
        SELECT unnest([mailingaddress_id, designatedaddress_id]) AS mailing FROM targets
        EXCEPT SELECT unnest([mailingaddress_id, designatedaddress_id]) FROM others)),
doomed_files AS (
    SELECT response_id AS id FROM doomed_details
    EXCEPT SELECT response_id FROM monitor_detail
        WHERE NOT {among("id", "doomed_details")} AND NOT {among("intermediatemonitorrecord_id", "doomed_details")}),
file_keys AS (SELECT {sql.STREAM_KEY} AS stream_key, {among("id", "doomed_files")} AS doomed FROM fileentity),
doomed_contents AS (
    SELECT stream_key AS id FROM file_keys WHERE doomed EXCEPT SELECT stream_key FROM file_keys WHERE NOT doomed),
{sql.RULE_MATCHES}
{sql.TABLE_TOTALS}
"""


def reference_safe_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the purge with the orphan check, retaining rows that are still referenced, and return the totals."""
    job = VendorPurge(
        default_request(spark, data_dir),
        new_snapshot_path(spark),
        PurgeOptions(restricted=True),
    )
    job.publish()
    return job.totals()


RESTRICTED_TOTALS_SQL = f"""
WITH RECURSIVE {sql.PURGE}, {sql.LINKS},
candidates AS (SELECT DISTINCT table_name, row_id FROM judged WHERE rule_name IS NOT NULL),
inbound AS (SELECT l.* FROM links l SEMI JOIN candidates c ON c.table_name = parent_table AND c.row_id = parent_id),
held(table_name, row_id) AS (
    SELECT parent_table, parent_id FROM inbound ANTI JOIN candidates USING (table_name, row_id)
    UNION SELECT parent_table, parent_id FROM inbound JOIN held USING (table_name, row_id)),
fates AS (
    SELECT table_name, judged.row_id, held.row_id IS NOT NULL AS is_held, rule_name IS NULL OR is_held AS stays
    FROM judged LEFT JOIN held USING (table_name, row_id))
SELECT table_name, count(row_id) AS rows_before, count(*) FILTER (NOT stays) AS rows_deleted,
    count(*) FILTER (is_held) AS rows_held, count(*) FILTER (stays) AS rows_after,
    coalesce(sum(row_id) FILTER (stays), 0)::DECIMAL(38, 0) AS surviving_id_sum
FROM {sql.ALL_TABLE_NAMES} LEFT JOIN fates USING (table_name) GROUP BY table_name
"""


def multi_request_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one snapshot for three overlapping requests and return their matched and deleted row counts.

    Each deletion is attributed to the first request that matches the row.
    """
    tables = open_registry(spark, data_dir)
    return publish_changes(
        bulk.purge_requests(tables, tables[KEY_LIST], OVERLAPPING_REQUESTS)
    )


_MATCHES_PER_REQUEST = sql.union_all(
    f"""(WITH {sql.purge_sql(sql.selection_sql(sql.scope_sql(scope.tenant, scope.after, scope.before)))}
    SELECT {request_no} AS request_no, table_name, row_id FROM judged WHERE rule_name IS NOT NULL)"""
    for request_no, scope in enumerate(OVERLAPPING_REQUESTS, start=1)
)

ROWS_PER_REQUEST_SQL = f"""
WITH matches AS (
    SELECT *, request_no = min(request_no) OVER (PARTITION BY table_name, row_id) AS is_first
    FROM ({_MATCHES_PER_REQUEST}))
SELECT request_no, table_name, count(row_id) AS rows_matched, count(*) FILTER (is_first) AS rows_deleted
FROM (SELECT unnest([1, 2, 3]) AS request_no, table_name FROM {sql.ALL_TABLE_NAMES})
LEFT JOIN matches USING (request_no, table_name) GROUP BY request_no, table_name
"""


def estimate_request_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save sketches of the three requests and estimate each combination's overlap using only those sketches."""
    tables = open_registry(spark, data_dir)
    sketch_dir = new_scratch_path(spark, "sketches")
    scopes = {
        str(request_no): scope
        for request_no, scope in enumerate(OVERLAPPING_REQUESTS, start=1)
    }
    RequestSketches(spark, sketch_dir).add_scopes(tables, tables[KEY_LIST], scopes)
    return RequestSketches(spark, sketch_dir).overlap(
        ids for size in (1, 2, 3) for ids in combinations(scopes, size)
    )


# Exact counts. The estimates match these as long as a request set deletes at most 16,384 ids from a table.
EXACT_OVERLAP_SQL = f"""
WITH matches AS (SELECT DISTINCT * FROM ({_MATCHES_PER_REQUEST})),
sets AS (
    SELECT unnest(['1', '2', '3', '1+2', '1+3', '2+3', '1+2+3']) AS request_set, table_name FROM {sql.ALL_TABLE_NAMES}),
ids AS (
    SELECT table_name, request_set, row_id, count(*) = len(string_split(request_set, '+')) AS in_all
    FROM sets JOIN matches USING (table_name) WHERE contains(request_set, request_no::VARCHAR)
    GROUP BY table_name, request_set, row_id)
SELECT table_name, request_set, count(row_id) AS approx_any, count(*) FILTER (in_all) AS approx_all
FROM sets LEFT JOIN ids USING (table_name, request_set) GROUP BY table_name, request_set
"""


def extract_rehearsal_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a PII-redacted copy of all data affected by the purge and return the totals of a trial purge on it."""
    return rehearsal.run_trial_purge(
        default_request(spark, data_dir), new_snapshot_path(spark)
    )


def _copy_totals_sql(table: str) -> str:
    pii_count_sql = " + ".join(
        f"count({column})"
        for column in SCHEMAS[table]
        if column in rehearsal.PERSONAL_COLUMNS
    )
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows_copied,
    coalesce(sum({sql.id_column(table)}), 0)::DECIMAL(38, 0) AS copied_id_sum, ({pii_count_sql or 0})::BIGINT AS values_blanked,
    count(rule_name) AS rows_deleted
FROM judged_{table} WHERE {sql.id_column(table)} IN (SELECT row_id FROM taken WHERE table_name = '{table}')"""


REHEARSAL_TOTALS_SQL = f"""
WITH RECURSIVE {sql.PURGE}, {sql.LINKS},
removed AS (SELECT DISTINCT table_name AS parent_table, row_id AS parent_id FROM judged WHERE rule_name IS NOT NULL),
touched AS (
    FROM (FROM removed UNION SELECT table_name, row_id FROM links SEMI JOIN removed USING (parent_table, parent_id))),
taken(table_name, row_id) AS (
    FROM touched UNION SELECT parent_table, parent_id FROM links JOIN taken USING (table_name, row_id))
{sql.union_all(map(_copy_totals_sql, DATA_TABLES))}
"""


def tenant_offboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the registry with the offboarded tenant removed and return per-table totals."""
    tables = open_registry(spark, data_dir)
    purged_tables = (
        bulk.offboard_tenant(tables, OFFBOARDING_TENANT).next_state().only(*DATA_TABLES)
    )
    return summaries.summarize_by_table(tables, publish(purged_tables))


_TENANT_SELECTION = f"""
targets AS (SELECT * FROM clientownedvendor WHERE client_id = {OFFBOARDING_TENANT}),
flagged_groups AS (SELECT * FROM clientownedvendorgroup WHERE client_id = {OFFBOARDING_TENANT})"""

OFFBOARDING_TOTALS_SQL = f"WITH {sql.purge_sql(_TENANT_SELECTION)} {sql.TABLE_TOTALS}"


def cascade_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge negative-balance customers and low-balance suppliers in both modes; return row counts after each rule.

    Each mode publishes the surviving rows, plus the deleted rows tagged with their rule number.
    """
    tables = open_tables(spark, data_dir)
    plan = build_low_balance_plan(customer_below=0, supplier_below=1000)

    def run_purge(mode: Mode) -> DataFrame:
        published = cascade.cascade_purge(tables, plan, mode).publish(
            new_snapshot_path(spark), recorded=None
        )
        return summaries.summarize_by_rule(published)

    summaries_by_mode = for_each(spark, Mode, run_purge)
    return union_all(
        df.select(F.lit(mode.value).alias("run_mode"), "*")
        for mode, df in summaries_by_mode.items()
    )


LOW_BALANCE_COUNTS_SQL = f"""
WITH debtors AS (SELECT c_custkey AS id FROM customer WHERE c_acctbal < 0),
small_suppliers AS (SELECT s_suppkey AS id FROM supplier WHERE s_acctbal < 1000),
debtor_orders AS (SELECT o_orderkey AS id FROM orders WHERE {among("o_custkey", "debtors")}),
items AS (
    SELECT {among("l_orderkey", "debtor_orders")} AS by_order, {among("l_suppkey", "small_suppliers")} AS by_supplier
    FROM lineitem),
simple(rule_no, table_name, rows_deleted, size) AS (
    SELECT 1, 'events', count(*) FILTER ({among("user_id", "debtors")}), count(*) FROM events
    UNION ALL SELECT 2, 'orders', count(*) FILTER ({among("o_custkey", "debtors")}), count(*) FROM orders
    UNION ALL SELECT 5, 'customer', count(*) FILTER ({among("c_custkey", "debtors")}), count(*) FROM customer
    UNION ALL SELECT 6, 'supplier', count(*) FILTER ({among("s_suppkey", "small_suppliers")}), count(*) FROM supplier)
SELECT unnest(['snapshot', 'sequential']) AS run_mode, * EXCLUDE (size), size - rows_deleted AS rows_left FROM simple
UNION ALL SELECT 'snapshot', 3, 'lineitem', count(*) FILTER (by_order), count(*) FILTER (NOT by_order) FROM items
UNION ALL SELECT 'snapshot', 4, 'lineitem', count(*) FILTER (by_supplier AND NOT by_order),
    count(*) FILTER (NOT by_supplier AND NOT by_order) FROM items
UNION ALL SELECT 'sequential', 3, 'lineitem', 0, count(*) FROM items
UNION ALL SELECT 'sequential', 4, 'lineitem', count(*) FILTER (by_supplier),
    count(*) FILTER (NOT by_supplier) FROM items
"""


def purge_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge nation 7's 1996-1997 orders and their line items, then publish both tables and return their totals."""
    tables = open_tables(spark, data_dir)
    purge = cascade.cascade_purge(
        tables, build_order_window_plan(7, "1996-01-01", "1998-01-01")
    )
    return summaries.summarize_by_table(tables, publish(purge.changed_tables())).drop(
        "surviving_id_sum"
    )


ORDER_WINDOW_TOTALS_SQL = f"""
WITH selected AS (
    SELECT o_orderkey AS id FROM orders JOIN customer ON c_custkey = o_custkey
    WHERE c_nationkey = 7 AND o_orderdate > TIMESTAMP '1996-01-01' AND o_orderdate < TIMESTAMP '1998-01-01'),
counts(table_name, rows_before, rows_deleted) AS (
    SELECT 'orders', count(*), count(*) FILTER ({among("o_orderkey", "selected")}) FROM orders
    UNION ALL SELECT 'lineitem', count(*), count(*) FILTER ({among("l_orderkey", "selected")}) FROM lineitem)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
"""
