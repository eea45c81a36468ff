"""Table names, schemas and foreign keys of the vendor registry."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lakecull.plans.model import Reference
from lakecull.sources.folders import open_tables
from lakecull.sources.tables import Schema, Tables

KEY_LIST = "key_list"
VENDOR = "clientownedvendor"
GROUP = "clientownedvendorgroup"
OWNER = "vendorowner"
SUBJECT = "monitoredsubject2"
SERVICE = "monitorservice2"
MONITOR_CHILD = "monitor_child"
MONITOR_DETAIL = "monitor_detail"
VENDOR_CHILD = "vendor_child"
OWNED_RECORD = "owned_record"
FILE = "fileentity"
CONTENT = "stream_content"

# Foreign key columns from a vendor to the records it owns, and from a detail row to its monitor_child parent.
ADDRESS_COLUMNS = ("mailingaddress_id", "designatedaddress_id")
ROLE_COLUMNS = ("primaryrepresentative_id", "secondaryrepresentative_id")
DETAIL_PARENT_COLUMNS = (
    "monitorrecord_id",
    "statuslog_id",
    "monitoritem_id",
    "servicerequest_id",
)

SCHEMAS: dict[str, Schema] = {
    KEY_LIST: {
        "vendornumber": "string",
        "file_name": "string",
        "record_no": "bigint",
        "received_at": "timestamp_ntz",
    },
    VENDOR: {
        "id": "bigint",
        "vendornumber": "string",
        "client_id": "bigint",
        "createtime": "timestamp_ntz",
        "name_id": "bigint",
        "primaryrepresentative_id": "bigint",
        "secondaryrepresentative_id": "bigint",
        "mailingaddress_id": "bigint",
        "designatedaddress_id": "bigint",
        "vendorgroup_id": "bigint",
        "monitorservice_id": "bigint",
        "annual_spend": "decimal(16,2)",
        "tag_list": "array<string>",
        "contact": "struct<email:string,phone:string>",
    },
    GROUP: {
        "id": "bigint",
        "client_id": "bigint",
        "createtime": "timestamp_ntz",
        "trashed": "boolean",
        "vendorownercollection_id": "bigint",
        "group_name": "string",
    },
    OWNER: {
        "id": "bigint",
        "vendorownercollection_id": "bigint",
        "createtime": "timestamp_ntz",
        "full_name": "string",
        "email": "string",
    },
    SUBJECT: {
        "id": "bigint",
        "vendor_id": "bigint",
        "vendorgroup_id": "bigint",
        "vendorowner_id": "bigint",
        "createtime": "timestamp_ntz",
    },
    SERVICE: {
        "id": "bigint",
        "monitorsubject_id": "bigint",
        "createtime": "timestamp_ntz",
        "service_status": "string",
    },
    MONITOR_CHILD: {
        "id": "bigint",
        "kind": "string",
        "monitorservice_id": "bigint",
        "monitorsubject_id": "bigint",
        "clientownedvendor_id": "bigint",
        "vendorowner_id": "bigint",
        "createtime": "timestamp_ntz",
        "detail": "string",
    },
    MONITOR_DETAIL: {
        "id": "bigint",
        "kind": "string",
        "monitorrecord_id": "bigint",
        "intermediatemonitorrecord_id": "bigint",
        "statuslog_id": "bigint",
        "monitoritem_id": "bigint",
        "servicerequest_id": "bigint",
        "response_id": "bigint",
        "createtime": "timestamp_ntz",
        "detail": "string",
    },
    VENDOR_CHILD: {
        "id": "bigint",
        "kind": "string",
        "clientownedvendor_id": "bigint",
        "vendorgroup_id": "bigint",
        "compliancestatusevent_id": "bigint",
        "vendorownercollection_id": "bigint",
        "createtime": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
        "detail": "string",
    },
    OWNED_RECORD: {"id": "bigint", "kind": "string", "detail": "string"},
    FILE: {
        "id": "bigint",
        "streamid": "string",
        "createtime": "timestamp_ntz",
        "file_name": "string",
    },
    CONTENT: {"streamid": "bigint", "chunk_no": "int", "chunk_bytes": "binary"},
}

# Pass-through columns that a purge never reads, so an export may omit them or use different types.
_PAYLOAD_COLUMNS = {
    "annual_spend",
    "tag_list",
    "contact",
    "group_name",
    "full_name",
    "email",
    "service_status",
    "file_name",
}
_PAYLOAD_COLUMNS |= {"detail", "chunk_no", "chunk_bytes"}

REQUIRED_COLUMNS: dict[str, Schema] = {
    name: {
        column: sql_type
        for column, sql_type in schema.items()
        if column not in _PAYLOAD_COLUMNS
    }
    for name, schema in SCHEMAS.items()
}

# Tables included in a snapshot: all except the uploaded key list.
DATA_TABLES = tuple(name for name in SCHEMAS if name != KEY_LIST)

# Rows with the same id are duplicates, except for address parts and content chunks.
ROW_ID_COLUMNS = {
    name: "id" for name in DATA_TABLES if name not in (OWNED_RECORD, CONTENT)
}

# This foreign key forms the cycle vendor -> service -> subject -> vendor.
VENDOR_SERVICE_REFERENCE = Reference(VENDOR, "monitorservice_id", SERVICE)

REFERENCES = (
    *(
        Reference(VENDOR, column, OWNED_RECORD)
        for column in ("name_id", *ROLE_COLUMNS, *ADDRESS_COLUMNS)
    ),
    Reference(VENDOR, "vendorgroup_id", GROUP),
    VENDOR_SERVICE_REFERENCE,
    Reference(GROUP, "vendorownercollection_id", OWNED_RECORD),
    Reference(OWNER, "vendorownercollection_id", OWNED_RECORD),
    Reference(SUBJECT, "vendor_id", VENDOR),
    Reference(SUBJECT, "vendorgroup_id", GROUP),
    Reference(SUBJECT, "vendorowner_id", OWNER),
    Reference(SERVICE, "monitorsubject_id", SUBJECT),
    Reference(MONITOR_CHILD, "monitorservice_id", SERVICE),
    Reference(MONITOR_CHILD, "monitorsubject_id", SUBJECT),
    Reference(MONITOR_CHILD, "clientownedvendor_id", VENDOR),
    Reference(MONITOR_CHILD, "vendorowner_id", OWNER),
    *(
        Reference(MONITOR_DETAIL, column, MONITOR_CHILD)
        for column in DETAIL_PARENT_COLUMNS
    ),
    Reference(MONITOR_DETAIL, "intermediatemonitorrecord_id", MONITOR_DETAIL),
    Reference(MONITOR_DETAIL, "response_id", FILE),
    Reference(VENDOR_CHILD, "clientownedvendor_id", VENDOR),
    Reference(VENDOR_CHILD, "vendorgroup_id", GROUP),
    Reference(VENDOR_CHILD, "compliancestatusevent_id", VENDOR_CHILD),
    Reference(VENDOR_CHILD, "vendorownercollection_id", OWNED_RECORD),
    Reference(FILE, "streamid", CONTENT, text_key=True),
)

ID_REFERENCES = tuple(reference for reference in REFERENCES if not reference.text_key)

# Foreign keys whose child rows require their parent. A row remains valid without its response file or collection.
DEPENDENT_REFERENCES = tuple(
    reference
    for reference in REFERENCES
    if reference.table
    in (SUBJECT, SERVICE, MONITOR_CHILD, MONITOR_DETAIL, VENDOR_CHILD)
    and reference.parent not in (FILE, OWNED_RECORD)
)


def references_from(table: str, *columns: str) -> tuple[Reference, ...]:
    """Return the foreign keys defined on the given columns of ``table``."""
    return tuple(
        reference
        for reference in REFERENCES
        if reference.table == table and reference.column in columns
    )


def references_to(parent: str) -> tuple[Reference, ...]:
    """Return the foreign keys that reference the ``parent`` table."""
    return tuple(reference for reference in REFERENCES if reference.parent == parent)


def open_registry(spark: SparkSession, path: str, all_columns: bool = False) -> Tables:
    """Open the registry tables in an export directory or snapshot.

    On first use, each table is checked for the columns a purge requires, or all declared columns with ``all_columns``.
    """
    return open_tables(spark, path, SCHEMAS if all_columns else REQUIRED_COLUMNS)
