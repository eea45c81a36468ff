"""Common table expressions shared by the queries' reference SQL (DuckDB dialect)."""

from __future__ import annotations

from lakecull.plans.registry import DATA_TABLES, REFERENCES, SCHEMAS


def scope_sql(
    tenant: int = 1509, after: str = "2023-08-14", before: str = "2023-08-16"
) -> str:
    return f"client_id = {tenant} AND createtime > TIMESTAMP '{after}' AND createtime < TIMESTAMP '{before}'"


IN_SCOPE = scope_sql()

STREAM_KEY = "CASE WHEN regexp_full_match(streamid, ' *[+-]?[0-9]+ *') THEN try_cast(trim(streamid) AS BIGINT) END"


def normalized_key_sql(column: str) -> str:
    stripped = rf"""regexp_replace({column}, '[ \t\r\n\xA0"]', '', 'g')"""
    return f"ltrim(translate({stripped}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0')"


def selection_sql(scope_condition: str = IN_SCOPE) -> str:
    """Build the ``targets`` and ``flagged_groups`` CTEs."""
    return f"""
targets AS (
    SELECT * FROM clientownedvendor SEMI JOIN key_list USING (vendornumber) WHERE {scope_condition}
    QUALIFY id = min(id) OVER (PARTITION BY vendornumber)),
flagged_groups AS (
    SELECT * FROM clientownedvendorgroup g SEMI JOIN targets t ON g.id = t.vendorgroup_id
    WHERE {scope_condition} AND trashed)"""


SELECTION = selection_sql()

_OWNERS_AND_SERVICES = """
reached_owners AS (SELECT * FROM vendorowner SEMI JOIN flagged_groups USING (vendorownercollection_id)),
purged_services AS (
    SELECT t.monitorservice_id AS id FROM targets t JOIN flagged_groups g ON g.id = t.vendorgroup_id
    WHERE t.monitorservice_id IS NOT NULL
    UNION
    SELECT s.id FROM monitorservice2 s
    JOIN monitoredsubject2 u ON u.id = s.monitorsubject_id JOIN reached_owners o ON o.id = u.vendorowner_id)"""

SERVICES = f"{SELECTION},{_OWNERS_AND_SERVICES}"

SERVICE_CHILDREN = f"""{SERVICES},
service_children AS (SELECT c.* FROM monitor_child c JOIN purged_services s ON s.id = c.monitorservice_id),
intermediates AS (
    SELECT * FROM monitor_detail d SEMI JOIN service_children c ON c.id = d.monitoritem_id
    WHERE d.kind = 'intermediate')"""


def among(column: str, relation: str, key: str = "id") -> str:
    """Build an ``IN`` predicate that returns false instead of null when either side contains nulls."""
    return f"coalesce({column} IN (SELECT {key} FROM {relation}), false)"


def detail_filter_sql(child_relation: str) -> str:
    """Build a predicate matching ``monitor_detail`` rows that reference the given ``monitor_child`` rows."""
    columns = (
        "monitorrecord_id",
        "statuslog_id",
        "monitoritem_id",
        "servicerequest_id",
    )
    return "(" + " OR ".join(among(column, child_relation) for column in columns) + ")"


def dependents_sql(prefix: str = "") -> str:
    """Build CTEs for deleted rows that have their own dependents, reading child tables prefixed with ``prefix``."""
    return f"""
{prefix}doomed_subjects AS (
    SELECT id FROM monitoredsubject2
    WHERE {among("vendor_id", "targets")} OR {among("vendorgroup_id", "flagged_groups")}),
{prefix}doomed_vendor_rows AS (
    SELECT id FROM {prefix}vendor_child
    WHERE {among("clientownedvendor_id", "targets")} OR {among("vendorgroup_id", "flagged_groups")}),
{prefix}doomed_children AS (SELECT id FROM {prefix}monitor_child WHERE {among("monitorservice_id", "purged_services")}),
{prefix}doomed_details AS (
    SELECT id, response_id FROM {prefix}monitor_detail WHERE {detail_filter_sql(f"{prefix}doomed_children")})"""


UNGUARDED_DELETES = f"""
doomed_addresses AS (SELECT mailingaddress_id AS mailing, designatedaddress_id AS designated FROM targets),
doomed_files AS (SELECT response_id AS id FROM doomed_details),
doomed_contents AS (SELECT {STREAM_KEY} AS id FROM fileentity WHERE {among("fileentity.id", "doomed_files")})"""

# Delete rules per table, as rule name -> predicate, in evaluation order.
_RULES = {
    "clientownedvendor": {"id": among("id", "targets")},
    "clientownedvendorgroup": {"id": among("id", "flagged_groups")},
    "vendorowner": {"none": "false"},
    "monitoredsubject2": {
        "vendor_id": among("vendor_id", "targets"),
        "vendorgroup_id": among("vendorgroup_id", "flagged_groups"),
        "vendorowner_id": among("vendorowner_id", "reached_owners"),
    },
    "monitorservice2": {"id": among("id", "purged_services")},
    "monitor_child": {
        "monitorservice_id": among("monitorservice_id", "purged_services"),
        "monitorsubject_id": among("monitorsubject_id", "doomed_subjects"),
        "clientownedvendor_id": among("clientownedvendor_id", "targets"),
        "vendorowner_id": among("vendorowner_id", "reached_owners"),
    },
    "monitor_detail": {
        "monitorrecord_id": among("monitorrecord_id", "doomed_children"),
        "intermediatemonitorrecord_id": among(
            "intermediatemonitorrecord_id", "doomed_details"
        ),
        "statuslog_id": among("statuslog_id", "doomed_children"),
        "monitoritem_id": among("monitoritem_id", "doomed_children"),
        "servicerequest_id": among("servicerequest_id", "doomed_children"),
    },
    "vendor_child": {
        "clientownedvendor_id": among("clientownedvendor_id", "targets"),
        "vendorgroup_id": among("vendorgroup_id", "flagged_groups"),
        "compliancestatusevent_id": among(
            "compliancestatusevent_id", "doomed_vendor_rows"
        ),
    },
    "owned_record": {
        "mailing": among("id", "doomed_addresses", "mailing"),
        "designated": among("id", "doomed_addresses", "designated"),
    },
    "fileentity": {"id": among("id", "doomed_files")},
    "stream_content": {"streamid": among("streamid", "doomed_contents")},
}


def id_column(table: str) -> str:
    return next(iter(SCHEMAS[table]))


def union_all(queries) -> str:
    return "\nUNION ALL ".join(queries)


def _rule_match_cte(table: str) -> str:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{rule_name}'"
        for rule_name, condition in _RULES[table].items()
    )
    return f"judged_{table} AS (SELECT *, CASE {when_clauses} END AS rule_name FROM {table})"


def _rule_match_ids_sql(table: str) -> str:
    kind = "kind" if "kind" in SCHEMAS[table] else "'none'"
    return f"SELECT '{table}' AS table_name, {id_column(table)} AS row_id, {kind} AS kind, rule_name FROM judged_{table}"


# ``judged_<table>`` tags each row with its first matching delete rule, or null; ``judged`` unions all tables' ids.
RULE_MATCHES = f"""
{", ".join(map(_rule_match_cte, DATA_TABLES))},
judged AS ({union_all(map(_rule_match_ids_sql, DATA_TABLES))})"""


def purge_sql(selection: str = SELECTION) -> str:
    """Build all CTEs for the vendor purge, from ``targets`` and ``flagged_groups`` through ``judged``."""
    return f"{selection},{_OWNERS_AND_SERVICES},{dependents_sql()},{UNGUARDED_DELETES},{RULE_MATCHES}"


PURGE = purge_sql()

ALL_TABLE_NAMES = f"(SELECT unnest({list(DATA_TABLES)}) AS table_name)"

TABLE_TOTALS = f"""
SELECT table_name, count(row_id) AS rows_before, count(rule_name) AS rows_deleted,
    count(row_id) - count(rule_name) AS rows_after,
    coalesce(sum(row_id) FILTER (rule_name IS NULL), 0)::DECIMAL(38, 0) AS surviving_id_sum
FROM {ALL_TABLE_NAMES} LEFT JOIN judged USING (table_name) GROUP BY table_name"""

_DECLARED_REFERENCES = ", ".join(
    str((ref.table, ref.column, ref.parent, ref.text_key)) for ref in REFERENCES
)
_LINKS = union_all(
    f"SELECT '{ref.table}' AS table_name, '{ref.column}' AS column_name, id AS row_id, '{ref.parent}' AS parent_table,"
    f" {STREAM_KEY if ref.text_key else ref.column} AS parent_id FROM {ref.table}"
    for ref in REFERENCES
)
_IDS = union_all(
    f"SELECT DISTINCT '{table}' AS parent_table, {id_column(table)} AS parent_id FROM {table}"
    for table in DATA_TABLES
)

# ``declared`` lists the foreign keys, ``links`` holds their non-null values, and ``ids`` holds every table's ids.
LINKS = f"""
declared(table_name, column_name, parent_table, text_key) AS (VALUES {_DECLARED_REFERENCES}),
links AS (SELECT * FROM ({_LINKS}) WHERE parent_id IS NOT NULL),
ids AS ({_IDS})"""


def affected_ids_sql(table: str, condition: str, change_type: str | None = None) -> str:
    """Build a query that counts the rows of ``table`` matching ``condition``, grouped by id."""
    change_type_sql = f"'{change_type}' AS change_type, " if change_type else ""
    return (
        f"SELECT '{table}' AS table_name, {id_column(table)} AS row_id, {change_type_sql}count(*) AS row_count"
        f" FROM {table} WHERE {condition} GROUP BY {id_column(table)}"
    )
