"""Audit reports for manually reviewing a purge request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecull.audit import key_list, personal_data, scope, sharing, volume
from lakecull.jobs import retained
from lakecull.plans.registry import VENDOR, open_registry
from lakecull.queries import shared_sql as sql
from lakecull.queries.defaults import ERRONEOUS_IMPORT_SCOPE, default_request
from lakecull.queries.shared_sql import among
from lakecull.workspace import new_scratch_path

MARGIN_HOURS = (-12, 0, 1, 6, 24, 168)


def reconcile_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed vendor number matches exactly one vendor, with the reason if it does not."""
    return key_list.reconcile_key_list(default_request(spark, data_dir))


LOOKUP_OUTCOMES_SQL = f"""
WITH listed AS (SELECT vendornumber, count(*) AS times_listed FROM key_list WHERE vendornumber IS NOT NULL GROUP BY 1),
counts AS (
    SELECT vendornumber, times_listed, count(id) FILTER ({sql.IN_SCOPE}) AS in_scope_vendors,
        count(id) FILTER (client_id = 1509) - count(id) FILTER ({sql.IN_SCOPE}) AS outside_window_vendors,
        count(id) FILTER (client_id IS DISTINCT FROM 1509) AS other_tenant_vendors
    FROM listed LEFT JOIN clientownedvendor USING (vendornumber) GROUP BY vendornumber, times_listed)
SELECT *, CASE WHEN in_scope_vendors = 1 THEN 'resolved' WHEN in_scope_vendors > 1 THEN 'ambiguous'
    WHEN outside_window_vendors > 0 THEN 'outside_window' WHEN other_tenant_vendors > 0 THEN 'other_tenant'
    ELSE 'unknown' END AS outcome
FROM counts
"""


def missed_scope_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendors from the erroneous import that the purge would miss, with the reason for each."""
    return key_list.missed_scope_vendors(default_request(spark, data_dir))


MISSED_VENDORS_SQL = f"""
WITH {sql.SELECTION}
SELECT v.id AS vendor_id, v.vendornumber,
    CASE WHEN v.vendornumber IS NULL THEN 'no_number' WHEN t.id IS NOT NULL THEN 'lost_tie'
        ELSE 'unlisted' END AS reason,
    t.id AS target_id, {among("v.vendorgroup_id", "flagged_groups")} AS loses_group
FROM (SELECT * FROM clientownedvendor ANTI JOIN targets USING (id) WHERE {sql.IN_SCOPE}) v
LEFT JOIN targets t USING (vendornumber)
"""

_UNMATCHED = f"""
candidates AS (SELECT id AS vendor_id, vendornumber FROM clientownedvendor WHERE {sql.IN_SCOPE}),
unmatched AS (
    SELECT DISTINCT vendornumber AS listed_number FROM key_list ANTI JOIN candidates USING (vendornumber)
    WHERE vendornumber IS NOT NULL)"""


def key_format_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors the key list misses only due to spreadsheet formatting (padding, quotes, case, leading zeros)."""
    return key_list.key_format_mismatches(default_request(spark, data_dir))


FORMAT_MISMATCHES_SQL = f"""
WITH {_UNMATCHED}
SELECT listed_number, vendor_id, vendornumber, count(*) OVER (PARTITION BY listed_number) AS candidate_count
FROM unmatched
JOIN candidates ON {sql.normalized_key_sql("listed_number")} = nullif({sql.normalized_key_sql("vendornumber")}, '')
"""


def key_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors whose number differs from an unmatched listed number by a single typo."""
    return key_list.key_typo_candidates(default_request(spark, data_dir))


def import_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a tenant created at least ten times its median daily number of vendors."""
    return scope.detect_import_bursts(open_registry(spark, data_dir)[VENDOR], factor=10)


BURST_DAYS_SQL = """
SELECT client_id, createtime::DATE AS created_day, count(*) AS vendors_created,
    median(count(*)) OVER (PARTITION BY client_id) AS median_per_day,
    min(createtime) AS first_created, max(createtime) AS last_created
FROM clientownedvendor WHERE client_id IS NOT NULL AND createtime IS NOT NULL
GROUP BY client_id, created_day QUALIFY vendors_created >= 10 * median_per_day
"""


def window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how targets and flagged groups change when the time window is narrowed or widened."""
    return scope.compute_window_sensitivity(
        default_request(spark, data_dir), MARGIN_HOURS
    )


def _margin_sql(hours: int) -> str:
    adjusted_scope = ERRONEOUS_IMPORT_SCOPE.widened(hours)
    return f"""(
    WITH {sql.selection_sql(sql.scope_sql(adjusted_scope.tenant, adjusted_scope.after, adjusted_scope.before))}
    SELECT {hours} AS margin_hours, count(t.id) AS target_count,
        (SELECT count(*) FROM flagged_groups) AS flagged_groups,
        count(*) FILTER (u.id IS NULL) AS targets_gained, count(*) FILTER (t.id IS NULL) AS targets_lost
    FROM targets t FULL JOIN usual u ON u.id = t.id)"""


TARGETS_PER_MARGIN_SQL = f"""
WITH usual AS (WITH {sql.SELECTION} SELECT id FROM targets)
{sql.union_all(map(_margin_sql, MARGIN_HOURS))}
"""


def target_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each target's dependent data volume to identify heavily used vendors before deletion."""
    return volume.target_footprint(default_request(spark, data_dir))


TARGET_FOOTPRINTS_SQL = f"""
WITH {sql.SELECTION},
children AS (SELECT DISTINCT t.id AS vendor_id, c.id FROM targets t JOIN monitor_child c USING (monitorservice_id)),
parents AS (
    SELECT id, response_id, unnest([monitorrecord_id, statuslog_id, monitoritem_id, servicerequest_id]) AS parent
    FROM monitor_detail),
details AS (SELECT DISTINCT vendor_id, p.id, response_id FROM children c JOIN parents p ON p.parent = c.id),
files AS (
    SELECT DISTINCT vendor_id, f.id, {sql.STREAM_KEY} AS stream_key
    FROM details JOIN fileentity f ON f.id = response_id),
chunks AS (
    SELECT vendor_id, chunk_bytes
    FROM (SELECT DISTINCT vendor_id, stream_key FROM files) JOIN stream_content ON streamid = stream_key)
SELECT t.id AS vendor_id,
    (SELECT count(DISTINCT id) FROM vendor_child WHERE clientownedvendor_id = t.id) AS vendor_children,
    (SELECT count(*) FROM children WHERE children.vendor_id = t.id) AS service_children,
    (SELECT count(*) FROM details WHERE details.vendor_id = t.id) AS service_details,
    (SELECT count(*) FROM files WHERE files.vendor_id = t.id) AS file_count,
    (SELECT coalesce(sum(octet_length(chunk_bytes)), 0)::BIGINT FROM chunks WHERE chunks.vendor_id = t.id)
        AS content_bytes
FROM targets t
"""


def order_delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the purge's intermediate-record keys to delete batches of 1,000, in descending key order."""
    return volume.plan_delete_batches(default_request(spark, data_dir), batch_size=1000)


DELETE_BATCHES_SQL = f"""
WITH {sql.SERVICE_CHILDREN}
SELECT *, (key_position - 1) // 1000 + 1 AS batch_no
FROM (SELECT id AS imrid, row_number() OVER (ORDER BY id DESC) AS key_position FROM intermediates GROUP BY id)
"""


def guard_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each address, group and service marked for deletion is safe to delete or still referenced."""
    return sharing.shared_candidates(default_request(spark, data_dir))


SHARED_CANDIDATES_SQL = f"""
WITH {sql.SERVICES},
candidates(candidate_type, candidate_id) AS (
    SELECT 'address', unnest([mailingaddress_id, designatedaddress_id]) FROM targets
    UNION SELECT 'group', id FROM flagged_groups UNION SELECT 'service', id FROM purged_services),
holdings AS (
    SELECT id, unnest(['address', 'address', 'group', 'service']) AS candidate_type,
        unnest([mailingaddress_id, designatedaddress_id, vendorgroup_id, monitorservice_id]) AS candidate_id
    FROM clientownedvendor ANTI JOIN targets USING (id))
SELECT candidate_type, candidate_id, count(DISTINCT id) AS surviving_vendors, count(id) = 0 AS safe_to_delete
FROM candidates LEFT JOIN holdings USING (candidate_type, candidate_id)
WHERE candidate_id IS NOT NULL GROUP BY candidate_type, candidate_id
"""


def cross_tenant_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find other tenants that reference an address, group or service the purge would delete."""
    return sharing.cross_tenant_exposure(default_request(spark, data_dir))


EXPOSED_TENANTS_SQL = f"""
WITH {sql.SERVICES},
addresses AS (SELECT unnest([mailingaddress_id, designatedaddress_id]) AS id FROM targets),
losses AS (
    SELECT client_id, {among("mailingaddress_id", "addresses")} OR {among("designatedaddress_id", "addresses")} AS a,
        {among("vendorgroup_id", "flagged_groups")} AS g, {among("monitorservice_id", "purged_services")} AS s
    FROM clientownedvendor WHERE client_id <> 1509)
SELECT client_id, count(*) AS vendors_total, count(*) FILTER (a OR g OR s) AS vendors_affected,
    count(*) FILTER (a) AS losing_address, count(*) FILTER (g) AS losing_group, count(*) FILTER (s) AS losing_service
FROM losses GROUP BY client_id HAVING vendors_affected > 0
"""


def group_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each group containing targets by whether it is deleted and whether any of its vendors remain."""
    return sharing.group_outcomes(default_request(spark, data_dir))


GROUP_OUTCOMES_SQL = f"""
WITH {sql.SELECTION},
counts AS (
    SELECT g.id AS group_id, count(t.id) AS target_count, count(*) - count(t.id) AS remaining_vendors
    FROM clientownedvendorgroup g JOIN clientownedvendor v ON v.vendorgroup_id = g.id LEFT JOIN targets t ON t.id = v.id
    GROUP BY g.id HAVING target_count > 0)
SELECT *, CASE WHEN {among("group_id", "flagged_groups")}
    THEN if(remaining_vendors = 0, 'removed_clean', 'removed_with_members')
    ELSE if(remaining_vendors = 0, 'kept_empty', 'kept_in_use') END AS outcome
FROM counts
"""


def purge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of vendors linked by shared groups, services or addresses, with their targets."""
    return sharing.purge_components(default_request(spark, data_dir))


def master_vendor_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the master vendors of flagged groups are linked to any other groups or vendors."""
    return retained.master_vendor_connections(default_request(spark, data_dir))


MASTER_CONNECTIONS_SQL = f"""
WITH {sql.SELECTION},
masters AS (
    SELECT DISTINCT id AS master_id, vendorownercollection_id AS collection_id
    FROM vendor_child SEMI JOIN flagged_groups USING (vendorownercollection_id) WHERE kind = 'master_vendor'),
unflagged AS (SELECT * FROM clientownedvendorgroup ANTI JOIN flagged_groups USING (id)),
members AS (
    SELECT g.vendorownercollection_id FROM clientownedvendor v JOIN clientownedvendorgroup g ON g.id = v.vendorgroup_id
    WHERE NOT {among("v.id", "targets")}),
counts AS (
    SELECT *, (SELECT count(*) FROM unflagged WHERE vendorownercollection_id = collection_id) AS other_groups,
        (SELECT count(DISTINCT client_id) FROM unflagged
            WHERE vendorownercollection_id = collection_id AND client_id <> 1509) AS other_tenants,
        (SELECT count(*) FROM members WHERE vendorownercollection_id = collection_id) AS other_vendors
    FROM masters)
SELECT *, other_groups = 0 AND other_vendors = 0 AS deletable FROM counts
"""


def retained_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the PII values remaining in the owner, role and name records that the purge retains."""
    return personal_data.retained_report(default_request(spark, data_dir))


def _populated_counts_sql(label: str, column: str, relation: str) -> str:
    return f"""SELECT '{label}' AS personal_field, count(*) AS rows_kept, count({column}) AS non_null_values,
    count(*) FILTER (replace({column}, ' ', '') <> '') AS non_blank_values FROM {relation}"""


RETAINED_VALUES_SQL = f"""
WITH {sql.SERVICES},
roles AS (
    SELECT * FROM owned_record
    WHERE {among("id", "targets", "unnest([primaryrepresentative_id, secondaryrepresentative_id])")}),
names AS (SELECT * FROM owned_record WHERE {among("id", "targets", "name_id")})
{_populated_counts_sql("owner_name", "full_name", "reached_owners")}
UNION ALL {_populated_counts_sql("owner_email", "email", "reached_owners")}
UNION ALL {_populated_counts_sql("role_detail", "detail", "roles")}
UNION ALL {_populated_counts_sql("name_detail", "detail", "names")}
"""


def residual_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surviving free-text notes that still contain a deleted vendor's number."""
    return personal_data.residual_mentions(default_request(spark, data_dir))


MENTIONS_SQL = f"""
WITH {sql.PURGE},
notes AS (
    SELECT 'monitor_detail' AS table_name, id AS row_id, detail FROM judged_monitor_detail WHERE rule_name IS NULL
    UNION SELECT 'vendor_child', id, detail FROM judged_vendor_child WHERE rule_name IS NULL),
words AS (SELECT table_name, row_id, unnest(regexp_split_to_array(detail, '[^A-Za-z0-9-]+')) AS vendornumber FROM notes)
SELECT table_name, row_id, id AS vendor_id, count(*) AS mention_count
FROM words JOIN targets USING (vendornumber) WHERE vendornumber <> '' GROUP BY table_name, row_id, id
"""


def export_target_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON profile per deleted vendor as an erasure record for the tenant, and read the profiles back."""
    return personal_data.export_target_profiles(
        default_request(spark, data_dir), new_scratch_path(spark, "dossiers")
    )


VENDOR_EXPORTS_SQL = f"""
WITH {sql.SELECTION},
texts AS (SELECT * FROM owned_record WHERE detail IS NOT NULL),
lines AS (
    SELECT vendor_id, detail
    FROM (SELECT id AS vendor_id, unnest([mailingaddress_id, designatedaddress_id]) AS address FROM targets)
    JOIN texts ON id = address WHERE kind = 'address_line'),
history AS (SELECT DISTINCT clientownedvendor_id, id, createtime FROM vendor_child WHERE kind = 'vendor_event')
SELECT t.id AS vendor_id, vendornumber,
    coalesce((SELECT list_sort(list(DISTINCT detail)) FROM texts WHERE id = t.name_id), []) AS vendor_names,
    coalesce((SELECT list_sort(list(DISTINCT detail)) FROM lines WHERE lines.vendor_id = t.id), []) AS address_lines,
    coalesce((SELECT list(h.id ORDER BY h.createtime NULLS LAST, h.id)
        FROM history h WHERE clientownedvendor_id = t.id), [])
        AS event_ids
FROM targets t
"""
