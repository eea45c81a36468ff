"""Example queries that run each basic operator on the registry, as building blocks for custom purges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.functions import text, times
from lakecull.jobs.request import (
    CAPTURED_IDS,
    VENDOR_NUMBER,
    Request,
    as_targets,
    trashed_groups,
)
from lakecull.jobs.worklist import (
    GROUP_DELETE_FLAG,
    WORKLIST_DEFAULTS,
    WORKLIST_SCHEMA,
    resolve_targets,
)
from lakecull.operators import filters, frames, joins, keys, mutations
from lakecull.operators.summaries import select_with_table_name
from lakecull.plans.registry import (
    ADDRESS_COLUMNS,
    CONTENT,
    FILE,
    GROUP,
    KEY_LIST,
    MONITOR_CHILD,
    MONITOR_DETAIL,
    OWNED_RECORD,
    OWNER,
    SERVICE,
    SUBJECT,
    VENDOR,
    VENDOR_CHILD,
    open_registry,
)
from lakecull.queries import shared_sql as sql
from lakecull.queries.defaults import ERRONEOUS_IMPORT_SCOPE, default_request, publish
from lakecull.queries.shared_sql import among
from lakecull.queries.stages import WORKLIST_SQL
from lakecull.sources import folders

_RESPONSE_FILES_JOIN_PATH = [(MONITOR_DETAIL, "servicerequest_id", "response_id")]

_RESPONSE_FILES_CTE = f"""{sql.SERVICE_CHILDREN},
logs AS (SELECT response_id FROM monitor_detail WHERE {among("servicerequest_id", "service_children")}),
files AS (SELECT id, {sql.STREAM_KEY} AS stream_key FROM fileentity WHERE {among("id", "logs", "response_id")})"""


def _create_blank_worklist(request: Request) -> DataFrame:
    return frames.fill_defaults(
        request.numbers.select(VENDOR_NUMBER), WORKLIST_SCHEMA, WORKLIST_DEFAULTS
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vendor groups using a mixed-case table name."""
    return folders.scan_table(spark, data_dir, "ClientOwnedVendorGroup")


ALL_GROUPS_SQL = "SELECT * FROM clientownedvendorgroup"


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's id and flag with a default status and a null note. Null flags are preserved."""
    schema = {
        "id": "bigint",
        "status": "string",
        "trashed": "boolean",
        "note": "string",
    }
    groups = open_registry(spark, data_dir)[GROUP].select("trashed", "id")
    return frames.fill_defaults(
        groups, schema, {"status": "unchecked", "trashed": False}
    )


WIDENED_GROUPS_SQL = "SELECT id, 'unchecked' AS status, trashed, NULL::VARCHAR AS note FROM clientownedvendorgroup"


def create_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty worklist staging table and insert the uploaded vendor numbers."""
    vendor_numbers = open_registry(spark, data_dir)[KEY_LIST].select(VENDOR_NUMBER)
    return frames.insert_select(
        frames.create_staging_table(spark, WORKLIST_SCHEMA),
        vendor_numbers,
        [VENDOR_NUMBER],
        WORKLIST_DEFAULTS,
    )


BLANK_WORKLIST_SQL = """
SELECT vendornumber, none AS covid, none AS name_id, none AS secondaryrepresentative_id,
    none AS primaryrepresentative_id, none AS mailingaddress_id, none AS designatedaddress_id, none AS covgid,
    false AS covgtodelete, none AS monitorservice_id
FROM (SELECT vendornumber, NULL::BIGINT AS none FROM key_list)
"""


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the targets' mailing and then designated address ids into a staging table, keeping duplicates."""
    targets = default_request(spark, data_dir).targets.rows
    staging_df = frames.create_staging_table(spark, {"address_id": "bigint"})
    for column in ADDRESS_COLUMNS:
        staging_df = frames.insert_select(
            staging_df, targets.select(column), ["address_id"]
        )
    return staging_df


STAGED_ADDRESSES_SQL = f"""
WITH {sql.SELECTION} SELECT unnest([mailingaddress_id, designatedaddress_id]) AS address_id FROM targets
"""


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unflagged groups to a new snapshot and read them back."""
    request = default_request(spark, data_dir)
    unflagged_groups = joins.anti_join(
        request.source[GROUP], "id", request.keys["group"]
    )
    return publish(request.source.updated({GROUP: unflagged_groups}).only(GROUP))[GROUP]


UNFLAGGED_GROUPS_SQL = f"WITH {sql.SELECTION} SELECT * FROM clientownedvendorgroup ANTI JOIN flagged_groups USING (id)"


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each vendor's id columns and rename them to match the worklist schema."""
    return as_targets(open_registry(spark, data_dir)[VENDOR])


CAPTURED_IDS_SQL = """
SELECT id AS covid, name_id, secondaryrepresentative_id, primaryrepresentative_id, mailingaddress_id,
    designatedaddress_id, vendorgroup_id AS covgid, monitorservice_id
FROM clientownedvendor
"""


def filter_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of the tenant that ran the erroneous import."""
    return filters.filter_tenant(
        open_registry(spark, data_dir)[GROUP],
        "client_id",
        ERRONEOUS_IMPORT_SCOPE.tenant,
    )


TENANT_GROUPS_SQL = f"{ALL_GROUPS_SQL} WHERE client_id = 1509"


def filter_open_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups created in the import window. Both midnight bounds are exclusive."""
    groups = open_registry(spark, data_dir)[GROUP]
    return filters.filter_open_window(
        groups,
        "createtime",
        ERRONEOUS_IMPORT_SCOPE.after,
        ERRONEOUS_IMPORT_SCOPE.before,
    )


WINDOW_GROUPS_SQL = f"""
{ALL_GROUPS_SQL} WHERE createtime > TIMESTAMP '2023-08-14' AND createtime < TIMESTAMP '2023-08-16'
"""


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups where ``trashed`` is true, excluding null flags."""
    return filters.filter_flag(open_registry(spark, data_dir)[GROUP], "trashed")


TRASHED_GROUPS_SQL = f"{ALL_GROUPS_SQL} WHERE trashed"


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups with a non-null owner collection id."""
    return filters.filter_not_null(
        open_registry(spark, data_dir)[GROUP], "vendorownercollection_id"
    )


OWNED_GROUPS_SQL = f"{ALL_GROUPS_SQL} WHERE vendorownercollection_id IS NOT NULL"


def filter_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups that match the combined tenant, time window and flag filters."""
    return filters.filter_scope(
        open_registry(spark, data_dir)[GROUP],
        ERRONEOUS_IMPORT_SCOPE.contains(),
        F.col("trashed"),
    )


TRASHED_GROUPS_IN_SCOPE_SQL = f"{ALL_GROUPS_SQL} WHERE {sql.IN_SCOPE} AND trashed"


def timestamp_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vendor's creation time relative to a window defined by two dates."""
    created_at = F.col("createtime")
    start = times.timestamp_literal("2023-08-14")
    end = times.timestamp_literal("2023-08-16")
    position = (
        F.when(created_at < start, "before")
        .when(created_at > end, "after")
        .when(created_at.isin(start, end), "on_bound")
        .when(created_at.isNotNull(), "inside")
    )
    return open_registry(spark, data_dir)[VENDOR].select(
        "id", position.alias("window_position")
    )


WINDOW_POSITIONS_SQL = """
SELECT id, CASE WHEN createtime IN (TIMESTAMP '2023-08-14 00:00:00', TIMESTAMP '2023-08-16 00:00:00') THEN 'on_bound'
    WHEN createtime::DATE < DATE '2023-08-14' THEN 'before' WHEN createtime::DATE < DATE '2023-08-16' THEN 'inside'
    WHEN createtime IS NOT NULL THEN 'after' END AS window_position
FROM clientownedvendor
"""


def cast_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's stream key as both a string and a number."""
    return open_registry(spark, data_dir)[FILE].select(
        "id", "streamid", text.cast_key("streamid").alias("stream_key")
    )


STREAM_KEYS_SQL = f"SELECT id, streamid, {sql.STREAM_KEY} AS stream_key FROM fileentity"


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct requested vendor number to all matching in-scope vendors."""
    request = default_request(spark, data_dir)
    vendor_numbers = request.numbers.select(VENDOR_NUMBER).distinct()
    return joins.lookup_join(
        vendor_numbers, request.source[VENDOR], VENDOR_NUMBER, request.scope.contains()
    ).select(VENDOR_NUMBER, "id")


LISTED_VENDORS_SQL = f"""
SELECT vendornumber, id FROM clientownedvendor SEMI JOIN key_list USING (vendornumber) WHERE {sql.IN_SCOPE}
"""


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects that reference a target vendor."""
    request = default_request(spark, data_dir)
    return joins.semi_join(request.source[SUBJECT], "vendor_id", request.target_ids())


TARGET_SUBJECTS_SQL = f"WITH {sql.SELECTION} SELECT * FROM monitoredsubject2 WHERE {among('vendor_id', 'targets')}"


def anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects that do not reference a target vendor, including those with a null vendor id."""
    request = default_request(spark, data_dir)
    return joins.anti_join(request.source[SUBJECT], "vendor_id", request.target_ids())


OTHER_SUBJECTS_SQL = f"WITH {sql.SELECTION} SELECT * FROM monitoredsubject2 WHERE NOT {among('vendor_id', 'targets')}"


def semi_join_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups referenced by flagged worklist entries."""
    request = default_request(spark, data_dir)
    return joins.semi_join_flagged(
        request.source[GROUP],
        "id",
        resolve_targets(request),
        "covgid",
        GROUP_DELETE_FLAG,
    )


FLAGGED_GROUPS_SQL = f"WITH {sql.SELECTION} SELECT * FROM flagged_groups"


def follow_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service ids found by joining the flagged groups through collections, owners and subjects."""
    request = default_request(spark, data_dir)
    join_path = [
        (GROUP, "id", "vendorownercollection_id"),
        (OWNER, "vendorownercollection_id", "id"),
        (SUBJECT, "vendorowner_id", "id"),
        (SERVICE, "monitorsubject_id", "id"),
    ]
    return joins.follow_join_path(
        request.source, request.keys["group"], join_path
    ).rows.toDF("service_id")


OWNER_SERVICES_SQL = f"""
WITH {sql.SERVICES}
SELECT s.id AS service_id FROM monitorservice2 s
JOIN monitoredsubject2 u ON u.id = s.monitorsubject_id JOIN reached_owners o ON o.id = u.vendorowner_id
"""


def semi_join_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content chunks of the purged services' response files, casting the string join keys."""
    request = default_request(spark, data_dir)
    join_path = [*_RESPONSE_FILES_JOIN_PATH, (FILE, "id", "streamid")]
    text_keys = joins.follow_join_path(
        request.source, request.keys["service_child"], join_path
    ).rows
    chunks = joins.semi_join_cast(request.source[CONTENT], "streamid", text_keys)
    return chunks.selectExpr(
        "streamid", "chunk_no", "bigint(length(chunk_bytes)) AS chunk_size"
    )


RESPONSE_CHUNKS_SQL = f"""
WITH {_RESPONSE_FILES_CTE}
SELECT streamid, chunk_no, octet_length(chunk_bytes) AS chunk_size
FROM stream_content SEMI JOIN files ON stream_key = streamid
"""


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct owner collection ids referenced by groups."""
    return keys.distinct_keys(
        open_registry(spark, data_dir)[GROUP], "vendorownercollection_id"
    ).toDF("collection_id")


USED_COLLECTIONS_SQL = f"SELECT vendorownercollection_id AS collection_id FROM ({OWNED_GROUPS_SQL}) GROUP BY ALL"


def union_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct service ids across vendors and monitoring rows, including null if present."""
    referencing_dfs = open_registry(spark, data_dir).fetch(VENDOR, MONITOR_CHILD)
    return keys.union_keys(
        *(df.select("monitorservice_id") for df in referencing_dfs)
    ).toDF("service_id")


HELD_SERVICES_SQL = """
SELECT monitorservice_id AS service_id FROM clientownedvendor UNION SELECT monitorservice_id FROM monitor_child
"""


def order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the intermediate records to delete, in descending order."""
    return keys.sort_keys(
        default_request(spark, data_dir).keys["intermediate"].rows.toDF("id"),
        "id",
        descending=True,
    )


ORDERED_INTERMEDIATES_SQL = f"WITH {sql.SERVICE_CHILDREN} SELECT DISTINCT id FROM intermediates ORDER BY id DESC"


def update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the worklist's ids from the vendor table without flagging any groups."""
    request = default_request(spark, data_dir)
    vendors = request.source[VENDOR]
    in_scope = request.scope.contains()
    worklist = _create_blank_worklist(request)
    return mutations.update_from(
        worklist, vendors, VENDOR_NUMBER, CAPTURED_IDS, tie_break="id", scope=in_scope
    )


UNFLAGGED_WORKLIST_SQL = f"""
SELECT * EXCLUDE (file_name, record_no) REPLACE (false AS covgtodelete) FROM ({WORKLIST_SQL})
"""


def update_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vendors, flagging those in a trashed group from the erroneous import."""
    tables = open_registry(spark, data_dir)
    entries = as_targets(tables[VENDOR]).select(
        "covid", "covgid", F.lit(False).alias(GROUP_DELETE_FLAG)
    )
    return mutations.update_flag(
        entries,
        GROUP_DELETE_FLAG,
        "covgid",
        trashed_groups(tables, ERRONEOUS_IMPORT_SCOPE),
    )


VENDOR_FLAGS_SQL = f"""
SELECT id AS covid, vendorgroup_id AS covgid,
    {among("vendorgroup_id", f"({TRASHED_GROUPS_IN_SCOPE_SQL})")} AS covgtodelete
FROM clientownedvendor
"""


def detach_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vendors with the targets' service id set to null, breaking the vendor-service-subject cycle."""
    request = default_request(spark, data_dir)
    return mutations.update_set_null(
        request.source[VENDOR], "monitorservice_id", "id", request.target_ids()
    )


DETACHED_VENDORS_SQL = f"""
WITH {sql.SELECTION}
SELECT * REPLACE (if({among("id", "targets")}, NULL, monitorservice_id) AS monitorservice_id) FROM clientownedvendor
"""


def update_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all groups with the flagged groups' owner collection id set to null."""
    request = default_request(spark, data_dir)
    return mutations.update_set_null(
        request.source[GROUP], "vendorownercollection_id", "id", request.keys["group"]
    )


DETACHED_GROUPS_SQL = f"""
WITH {sql.SELECTION}
SELECT * REPLACE (if({among("id", "flagged_groups")}, NULL, vendorownercollection_id) AS vendorownercollection_id)
FROM clientownedvendorgroup
"""


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the services selected for purging and return the remaining rows."""
    request = default_request(spark, data_dir)
    return mutations.delete_by_keys(
        request.source[SERVICE], "id", request.keys["service"]
    ).survivors


REMAINING_SERVICES_SQL = f"WITH {sql.SERVICES} SELECT * FROM monitorservice2 ANTI JOIN purged_services USING (id)"


def delete_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the subjects of groups flagged in the worklist and return the remaining rows."""
    request = default_request(spark, data_dir)
    worklist = resolve_targets(request)
    return mutations.delete_flagged(
        request.source[SUBJECT], "vendorgroup_id", worklist, "covgid", GROUP_DELETE_FLAG
    ).survivors


REMAINING_SUBJECTS_SQL = f"""
WITH {sql.SELECTION} SELECT * FROM monitoredsubject2 WHERE NOT {among("vendorgroup_id", "flagged_groups")}
"""


def delete_via_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the reason records of the flagged groups' events and return the remaining ``vendor_child`` rows."""
    request = default_request(spark, data_dir)
    child_rows = request.source[VENDOR_CHILD].select(
        "id", "kind", "compliancestatusevent_id"
    )
    event_join_path = [(VENDOR_CHILD, "vendorgroup_id", "id")]
    group_keys = request.keys["group"]
    deletion = mutations.delete_via_path(
        child_rows,
        "compliancestatusevent_id",
        request.source,
        group_keys,
        event_join_path,
    )
    return deletion.survivors


REMAINING_REASONS_SQL = f"""
WITH {sql.SELECTION}, group_rows AS (SELECT id FROM vendor_child WHERE {among("vendorgroup_id", "flagged_groups")})
SELECT id, kind, compliancestatusevent_id FROM vendor_child WHERE NOT {among("compliancestatusevent_id", "group_rows")}
"""


def delete_any_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete request-item links where either side belongs to a purged service and return the remaining links."""
    request = default_request(spark, data_dir)
    key_columns = ("servicerequest_id", "monitoritem_id")
    links = (
        request.source[MONITOR_DETAIL]
        .where("kind = 'request_item'")
        .select("id", *key_columns)
    )
    return mutations.delete_any_of(
        links, [(column, request.keys["service_child"]) for column in key_columns]
    ).survivors


REMAINING_LINKS_SQL = f"""
WITH {sql.SERVICE_CHILDREN}
SELECT id, servicerequest_id, monitoritem_id FROM monitor_detail
WHERE kind = 'request_item' AND NOT {among("servicerequest_id", "service_children")}
    AND NOT {among("monitoritem_id", "service_children")}
"""


def delete_owned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete both addresses of each target, with their lines and regions, and return the remaining owned records."""
    request = default_request(spark, data_dir)
    deletions = mutations.delete_owned(
        request.source, request.targets.rows, ADDRESS_COLUMNS, {OWNED_RECORD: "id"}
    )
    return deletions[OWNED_RECORD].survivors


REMAINING_RECORDS_SQL = f"""
WITH {sql.SELECTION}
SELECT * FROM owned_record WHERE NOT {among("id", "targets", "unnest([mailingaddress_id, designatedaddress_id])")}
"""


def delete_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the purged services' response files and return the ids of the remaining files and content chunks."""
    request = default_request(spark, data_dir)
    tables = request.source
    file_keys = joins.follow_join_path(
        tables, request.keys["service_child"], _RESPONSE_FILES_JOIN_PATH
    )
    deletions = mutations.delete_attachments(
        tables, file_keys, {FILE: "id"}, (FILE, "streamid"), (CONTENT, "streamid")
    )
    return frames.union_all(
        select_with_table_name(
            table, deletion.survivors, f"{tables.id_column(table)} AS row_id"
        )
        for table, deletion in deletions.items()
    )


REMAINING_ATTACHMENTS_SQL = f"""
WITH {_RESPONSE_FILES_CTE}
SELECT 'fileentity' AS table_name, id AS row_id FROM fileentity ANTI JOIN files USING (id)
UNION ALL SELECT 'stream_content', streamid FROM stream_content ANTI JOIN files ON stream_key = streamid
"""
