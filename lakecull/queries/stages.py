"""Queries that run the vendor purge's preparation steps and each of its stages in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.audit import volume
from lakecull.jobs import stages, worklist
from lakecull.jobs.request import Scope
from lakecull.operators.frames import union_all
from lakecull.plans.registry import KEY_LIST, open_registry
from lakecull.plans.vendor import Stage
from lakecull.queries import shared_sql as sql
from lakecull.queries.defaults import (
    default_request,
    publish_changes,
    new_snapshot_path,
    publish,
)
from lakecull.queries.shared_sql import affected_ids_sql, among
from lakecull.workspace import new_scratch_path

EARLIER_VENDORS_SCOPE = Scope(1509, "2021-01-01", "2023-08-15")


def _run_stage_report(stage: Stage, spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.run_stage(
        default_request(spark, data_dir), stage, new_snapshot_path(spark)
    ).report.drop("change_type")


def validate_key_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded values as raw CSV records, write valid keys, quarantine the rest, and return each status."""
    return publish_changes(
        worklist.quarantine_malformed_records(open_registry(spark, data_dir)[KEY_LIST])
    )


def resolve_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the worklist: each uploaded row with its target's ids and a group deletion flag."""
    stored_worklist = worklist.StoredWorklist(
        spark, new_scratch_path(spark, "worklist")
    )
    return stored_worklist.save(
        worklist.resolve_targets(default_request(spark, data_dir))
    ).drop("received_at")


_WORKLIST_COLUMNS = """k.file_name, k.record_no, k.vendornumber, t.id AS covid, t.name_id, t.secondaryrepresentative_id,
    t.primaryrepresentative_id, t.mailingaddress_id, t.designatedaddress_id, t.vendorgroup_id AS covgid"""

WORKLIST_SQL = f"""
WITH {sql.SELECTION}
SELECT {_WORKLIST_COLUMNS}, {among("t.vendorgroup_id", "flagged_groups")} AS covgtodelete, t.monitorservice_id
FROM key_list k LEFT JOIN targets t USING (vendornumber)
"""


def refresh_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the worklist, then resolve it against the tenant's earlier vendors and save a new version."""
    request = default_request(spark, data_dir)
    stored_worklist = worklist.StoredWorklist(
        spark, new_scratch_path(spark, "worklist")
    )
    stored_worklist.save(worklist.resolve_targets(request))
    return stored_worklist.resolve(request.source, EARLIER_VENDORS_SCOPE).drop(
        "received_at"
    )


_IN_EARLIER_SCOPE = sql.scope_sql(
    EARLIER_VENDORS_SCOPE.tenant,
    EARLIER_VENDORS_SCOPE.after,
    EARLIER_VENDORS_SCOPE.before,
)

REFRESHED_WORKLIST_SQL = f"""
WITH second_matches AS (
    SELECT vendornumber, min(id) AS id FROM clientownedvendor WHERE {_IN_EARLIER_SCOPE} GROUP BY vendornumber),
second_groups AS (SELECT id FROM clientownedvendorgroup WHERE {_IN_EARLIER_SCOPE} AND trashed)
SELECT {_WORKLIST_COLUMNS}, k.covgtodelete OR {among("t.vendorgroup_id", "second_groups")} AS covgtodelete,
    t.monitorservice_id
FROM ({WORKLIST_SQL}) k LEFT JOIN second_matches m USING (vendornumber)
LEFT JOIN clientownedvendor t ON t.id = coalesce(m.id, k.covid)
"""


def collect_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save owner collection, service and intermediate record ids as separate tables, and return their union."""
    key_sets = publish(volume.collect_key_sets(default_request(spark, data_dir)))
    return union_all(
        keys_df.select(F.lit(name).alias("set_name"), "key_id")
        for name, keys_df in key_sets.items()
    )


KEY_SETS_SQL = f"""
WITH {sql.SERVICE_CHILDREN}
SELECT 'collection' AS set_name, vendorownercollection_id AS key_id FROM flagged_groups WHERE key_id IS NOT NULL
UNION SELECT 'service', id FROM purged_services
UNION SELECT 'service', monitorservice_id FROM targets WHERE {among("vendorgroup_id", "flagged_groups")}
UNION SELECT 'intermediate', id FROM intermediates
"""


def purge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: delete the purged services' monitor records and notes, and intermediate records and labels."""
    return _run_stage_report(Stage.RECORDS, spark, data_dir)


_RECORD_DETAILS = f"""{among("monitorrecord_id", "records")} OR {among("id", "intermediates")}
    OR {among("intermediatemonitorrecord_id", "intermediates")}"""

REMOVED_RECORDS_SQL = f"""
WITH {sql.SERVICE_CHILDREN},
records AS (SELECT id FROM service_children WHERE kind = 'record')
{affected_ids_sql("monitor_child", among("id", "records"))}
UNION ALL {affected_ids_sql("monitor_detail", _RECORD_DETAILS)}
"""


def purge_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: detach the targets, then delete the services with their remaining child rows, files and content."""
    return stages.run_stage(
        default_request(spark, data_dir), Stage.SERVICES, new_snapshot_path(spark)
    ).report


SERVICE_CHANGES_SQL = f"""
WITH {sql.SERVICE_CHILDREN},
parts AS (SELECT id FROM service_children WHERE kind <> 'record'),
details AS (SELECT id, response_id FROM monitor_detail WHERE kind <> 'intermediate' AND {sql.detail_filter_sql("parts")}),
files AS (SELECT id, {sql.STREAM_KEY} AS stream_key FROM fileentity WHERE {among("id", "details", "response_id")})
{affected_ids_sql("clientownedvendor", among("id", "targets"), "detached")}
UNION ALL {affected_ids_sql("monitorservice2", among("id", "purged_services"), "deleted")}
UNION ALL {affected_ids_sql("monitor_child", among("id", "parts"), "deleted")}
UNION ALL {affected_ids_sql("monitor_detail", among("id", "details"), "deleted")}
UNION ALL {affected_ids_sql("fileentity", among("id", "files"), "deleted")}
UNION ALL {affected_ids_sql("stream_content", among("streamid", "files", "stream_key"), "deleted")}
"""


def purge_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete only the purged services' response files and their content; return the bytes freed per file."""
    return stages.purge_attachments(
        default_request(spark, data_dir), new_snapshot_path(spark)
    ).report


REMOVED_FILES_SQL = f"""
WITH {sql.SERVICE_CHILDREN},
logs AS (SELECT response_id FROM monitor_detail WHERE {among("servicerequest_id", "service_children")}),
files AS (SELECT id, {sql.STREAM_KEY} AS stream_key, {among("id", "logs", "response_id")} AS goes FROM fileentity),
kept_files AS (SELECT * FROM files WHERE NOT goes),
sizes AS (
    SELECT id AS file_id, stream_key, count(streamid) AS chunk_count,
        coalesce(sum(octet_length(chunk_bytes)), 0)::BIGINT AS content_bytes
    FROM files LEFT JOIN stream_content ON streamid = stream_key WHERE goes GROUP BY id, stream_key)
SELECT *, {among("sizes.stream_key", "kept_files", "stream_key")} AS still_used FROM sizes
"""


def purge_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: delete the monitored subjects of targets and flagged groups, along with their objects."""
    return _run_stage_report(Stage.SUBJECTS, spark, data_dir)


REMOVED_SUBJECTS_SQL = f"""
WITH {sql.SELECTION},
subjects AS (
    SELECT id FROM monitoredsubject2
    WHERE {among("vendor_id", "targets")} OR {among("vendorgroup_id", "flagged_groups")})
{affected_ids_sql("monitoredsubject2", among("id", "subjects"))}
UNION ALL {affected_ids_sql("monitor_child", among("monitorsubject_id", "subjects"))}
"""


def purge_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4: delete the target vendors, their child rows and both of their addresses."""
    return _run_stage_report(Stage.VENDORS, spark, data_dir)


REMOVED_VENDORS_SQL = f"""
WITH {sql.SELECTION}
{affected_ids_sql("clientownedvendor", among("id", "targets"))}
UNION ALL {affected_ids_sql("vendor_child", among("clientownedvendor_id", "targets"))}
UNION ALL {affected_ids_sql("monitor_child", among("clientownedvendor_id", "targets"))}
UNION ALL {affected_ids_sql("owned_record", among("id", "targets", "unnest([mailingaddress_id, designatedaddress_id])"))}
"""


def purge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5: delete the flagged groups with their subjects, child rows and associated reason records."""
    return _run_stage_report(Stage.GROUPS, spark, data_dir)


_GROUP_ROWS_AND_REASONS = (
    f"{among('id', 'group_rows')} OR {among('compliancestatusevent_id', 'group_rows')}"
)

REMOVED_GROUPS_SQL = f"""
WITH {sql.SELECTION},
group_rows AS (SELECT id FROM vendor_child WHERE {among("vendorgroup_id", "flagged_groups")})
{affected_ids_sql("clientownedvendorgroup", among("id", "flagged_groups"))}
UNION ALL {affected_ids_sql("monitoredsubject2", among("vendorgroup_id", "flagged_groups"))}
UNION ALL {affected_ids_sql("vendor_child", _GROUP_ROWS_AND_REASONS)}
"""


def purge_owner_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 6: delete the subjects and service links of the flagged groups' owners, but retain the owners."""
    return _run_stage_report(Stage.OWNER_LINKS, spark, data_dir)


REMOVED_OWNER_LINKS_SQL = f"""
WITH {sql.SERVICES}
{affected_ids_sql("monitoredsubject2", among("vendorowner_id", "reached_owners"))}
UNION ALL {affected_ids_sql("monitor_child", among("vendorowner_id", "reached_owners"))}
"""


def purge_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional stage: delete the flagged groups' owners and collections, and detach referencing master vendors."""
    return stages.run_stage(
        default_request(spark, data_dir), Stage.OWNERS, new_snapshot_path(spark)
    ).report


OWNER_CHANGES_SQL = f"""
WITH {sql.SELECTION},
collections AS (SELECT vendorownercollection_id AS id FROM flagged_groups)
{affected_ids_sql("vendorowner", among("vendorownercollection_id", "collections"), "deleted")}
UNION ALL {affected_ids_sql("owned_record", among("id", "collections"), "deleted")}
UNION ALL {affected_ids_sql("vendor_child", among("vendorownercollection_id", "collections"), "detached")}
"""


def purge_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional stage: delete the role records of each target's primary and secondary representatives."""
    return stages.purge_roles(
        default_request(spark, data_dir), new_snapshot_path(spark)
    ).report


REMOVED_ROLES_SQL = f"""
WITH {sql.SELECTION},
roles AS (
    SELECT id AS role_id, count(*) AS row_count FROM owned_record
    WHERE {among("id", "targets", "unnest([primaryrepresentative_id, secondaryrepresentative_id])")} GROUP BY id),
holders AS (
    SELECT id, unnest([primaryrepresentative_id, secondaryrepresentative_id]) AS role_id
    FROM clientownedvendor ANTI JOIN targets USING (id))
SELECT role_id, if({among("role_id", "targets", "primaryrepresentative_id")}, 'primary', 'secondary') AS rule_name,
    row_count, (SELECT count(DISTINCT id) FROM holders WHERE holders.role_id = roles.role_id) AS other_vendors
FROM roles
"""
