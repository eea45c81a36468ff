"""Vendor purge plan for the registry's normalized database schema, which has one table per kind of row.

Ids of different kinds may collide and link tables have no id column, so each rule follows a single foreign key.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

from lakecull.plans.model import Hop, KeySet, Plan, Reference, Rule, Turn
from lakecull.plans.registry import (
    ADDRESS_COLUMNS,
    FILE,
    GROUP,
    OWNER,
    ROLE_COLUMNS,
    SERVICE,
    SUBJECT,
    VENDOR,
    VENDOR_SERVICE_REFERENCE,
)
from lakecull.plans.vendor import GUARDS, ROLE_GUARDS, FIXED_KEY_SETS, Stage

OWNER_LINK = "vendorowner_monitorservice2"

_REQUEST = "monitorservicerequest2"
_REQUEST_LOG = "monitorservicerequestlog"
_COLLECTION = "vendorownercollection"
_COLLECTION_ID = "vendorownercollection_id"
_MASTER_VENDOR_TABLE = "vendor"

# An address or file is split across these tables and has the same id in each.
_ADDRESS_TABLES = ("address_line", "address_region", "address")
_FILE_TABLES = (FILE, "filesystementity")

# Foreign keys that cascade on delete, as {parent table: {child table: foreign key column}}.
_CHILD_FOREIGN_KEYS = {
    SERVICE: {
        "monitorrecord": "monitorservice_id",
        "monitoritem": "monitorservice_id",
        _REQUEST: "monitorservice_id",
        "monitorservicestatuslog2": "service_id",
        "monitorserviceactiveperiod": "monitorservice_id",
        "monitoredcovactiveperiod": "monitorservice_id",
        OWNER_LINK: "monitorservice_id",
    },
    "monitorrecord": {"monitorrecordnote": "monitorrecord_id"},
    "monitoritem": {
        "intermediatemonitorrecord": "monitoritem_id",
        "monitoritemactiveperiod": "monitoritem_id",
        "monitorservicerequest2_monitoritem": "monitoritems_id",
    },
    "intermediatemonitorrecord": {
        "intermediatemonitorrecordlabel_assignments": "intermediatemonitorrecord_id"
    },
    _REQUEST: {
        "monitorservicerequest2_monitoritem": "monitorservicerequest2_id",
        _REQUEST_LOG: "servicerequest_id",
    },
    "monitorservicestatuslog2": {
        "monitorservicestatuslog2_users": "monitorservicestatuslog2_id"
    },
    SUBJECT: {"monitorobject": "monitorsubject_id"},
    VENDOR: {
        SUBJECT: "vendor_id",
        "clientownedvendorevent": "clientownedvendor_id",
        "enrollmentmetadata": "clientownedvendor_id",
        "clientownedvendorlabel_assignments": "clientownedvendor_id",
        "lawsonvendor": "clientownedvendor_id",
        "covmovedgroupsauditevent": "movedcov",
        "monitoredcovactiveperiod": "clientownedvendor_id",
        "ptidsyncdata": "clientownedvendor_id",
    },
    GROUP: {
        SUBJECT: "vendorgroup_id",
        "enrollmentmetadata": "clientownedvendorgroup_id",
        "clientownedvendorgroup_w9": "clientownedvendorgroup_id",
        "compliancestatusevent": "vendorgroup_id",
        "noncompliancereasons": "clientownedvendorgroup_id",
        "signupcode": "vendorgroup_id",
    },
    "compliancestatusevent": {
        "compliancestatusevent_newnoncompliancereasons": "compliancestatusevent_id",
        "compliancestatusevent_oldnoncompliancereasons": "compliancestatusevent_id",
    },
}

_CASCADE_REFERENCES = tuple(
    Reference(table, column, parent)
    for parent, children in _CHILD_FOREIGN_KEYS.items()
    for table, column in children.items()
)
_RESPONSE_FILE_REFERENCE = Reference(_REQUEST_LOG, "response_id", FILE)

NORMALIZED_REFERENCES = (
    *_CASCADE_REFERENCES,
    VENDOR_SERVICE_REFERENCE,
    Reference(VENDOR, "vendorgroup_id", GROUP),
    *(Reference(VENDOR, column, "address") for column in ADDRESS_COLUMNS),
    *(Reference(VENDOR, column, "role") for column in ROLE_COLUMNS),
    *(
        Reference(table, _COLLECTION_ID, _COLLECTION)
        for table in (GROUP, OWNER, _MASTER_VENDOR_TABLE)
    ),
    *(Reference(table, "vendorowner_id", OWNER) for table in (SUBJECT, OWNER_LINK)),
    Reference(SERVICE, "monitorsubject_id", SUBJECT),
    _RESPONSE_FILE_REFERENCE,
    Reference(FILE, "streamid", "stream", text_key=True),
    *(
        Reference(child, "id", tables[-1])
        for tables in (_ADDRESS_TABLES, _FILE_TABLES)
        for child in tables[:-1]
    ),
)

# The table that holds each kind of row. Rules are named after the kind they delete.
TABLE_BY_KIND = {
    "vendor": VENDOR,
    "group": GROUP,
    "subject": SUBJECT,
    "service": SERVICE,
    "item": "monitoritem",
    "record": "monitorrecord",
    "status_log": "monitorservicestatuslog2",
    "request": _REQUEST,
    "service_period": "monitorserviceactiveperiod",
    "vendor_period": "monitoredcovactiveperiod",
    "owner_link": OWNER_LINK,
    "object": "monitorobject",
    "intermediate": "intermediatemonitorrecord",
    "item_period": "monitoritemactiveperiod",
    "intermediate_label": "intermediatemonitorrecordlabel_assignments",
    "record_note": "monitorrecordnote",
    "status_log_user": "monitorservicestatuslog2_users",
    "request_item": "monitorservicerequest2_monitoritem",
    "request_log": _REQUEST_LOG,
    "vendor_event": "clientownedvendorevent",
    "vendor_label": "clientownedvendorlabel_assignments",
    "accounting": "lawsonvendor",
    "group_move": "covmovedgroupsauditevent",
    "sync": "ptidsyncdata",
    "enrollment": "enrollmentmetadata",
    "tax_form": "clientownedvendorgroup_w9",
    "compliance_event": "compliancestatusevent",
    "noncompliance_reason": "noncompliancereasons",
    "signup_code": "signupcode",
    "new_reason": "compliancestatusevent_newnoncompliancereasons",
    "old_reason": "compliancestatusevent_oldnoncompliancereasons",
    **{table: table for table in _ADDRESS_TABLES},
    "file": FILE,
    "file_entry": "filesystementity",
    "content": "stream",
}

# Key sets for rows that have children of their own, as {key set: (row kind, parent key set)}.
_PARENT_SETS = {
    **{kind: (kind, "service") for kind in ("item", "record", "status_log", "request")},
    "intermediate": ("intermediate", "item"),
    "group_subject": ("subject", "group"),
    "vendor_subject": ("subject", "target"),
    "compliance_event": ("compliance_event", "group"),
}
_TABLE_BY_KEY_SET = {
    "target": VENDOR,
    "group": GROUP,
    "service": SERVICE,
    "owner": OWNER,
} | {name: TABLE_BY_KIND[kind] for name, (kind, _) in _PARENT_SETS.items()}

# Delete order within each stage, children first. Each entry is a key set followed by the row kinds it deletes.
_DELETE_ORDER = {
    Stage.RECORDS: (
        ("record", "record_note"),
        ("service", "record"),
        ("intermediate", "intermediate_label", "intermediate"),
    ),
    Stage.SERVICES: (
        ("target", "detach"),
        ("service", "owner_link"),
        ("status_log", "status_log_user"),
        ("service", "status_log"),
        ("item", "request_item", "item_period"),
        ("service", "service_period", "item"),
        ("request", "request_item"),
        ("file", "file", "file_entry"),
        ("content", "content"),
        ("request", "request_log"),
        ("service", "request", "vendor_period", "service"),
    ),
    Stage.SUBJECTS: (
        ("item", "request_item"),
        ("group_subject", "object"),
        ("vendor_subject", "object"),
        ("target", "subject"),
        ("group", "subject"),
    ),
    Stage.VENDORS: (
        (
            "target",
            "vendor_event",
            "enrollment",
            "vendor_label",
            "accounting",
            "group_move",
            "vendor_period",
            "sync",
        ),
        ("target", "vendor"),
        ("mailing", *_ADDRESS_TABLES),
        ("designated", *_ADDRESS_TABLES),
    ),
    Stage.GROUPS: (
        ("group", "enrollment", "subject", "tax_form"),
        ("compliance_event", "new_reason", "old_reason"),
        ("group", "compliance_event", "noncompliance_reason", "signup_code", "group"),
    ),
    Stage.OWNER_LINKS: (("owner", "subject", "owner_link"),),
}


def _get_key_column(table: str, set_name: str) -> str:
    """Return the column that joins ``table`` to a key set: its foreign key to the set's table, or else its own id."""
    fk_columns = (
        ref.column
        for ref in NORMALIZED_REFERENCES
        if (ref.table, ref.parent) == (table, _TABLE_BY_KEY_SET.get(set_name))
    )
    return next(fk_columns, "streamid" if set_name == "content" else "id")


def _build_ordered_rules() -> list[Rule]:
    """Build the rules in order, named by kind (plus key set if a kind has several). Second passes end in ``_again``."""
    steps = [
        (stage, set_name, kind)
        for stage, order in _DELETE_ORDER.items()
        for set_name, *kinds in order
        for kind in kinds
    ]
    rules = {}
    rules_per_kind = Counter(kind for _, _, kind in steps)
    for stage, set_name, kind in steps:
        turn = Turn(stage, late=set_name == "content")
        if kind == "detach":
            rules[kind] = Rule(
                VENDOR, "id", set_name, turn, clears=VENDOR_SERVICE_REFERENCE.column
            )
            continue
        name, table = (
            f"{kind}/{set_name}" if rules_per_kind[kind] > 1 else kind
        ), TABLE_BY_KIND[kind]
        rules[f"{name}_again" if name in rules else name] = Rule(
            table, _get_key_column(table, set_name), set_name, turn
        )
    return [replace(rule, name=name) for name, rule in rules.items()]


_KEY_SETS = {
    **FIXED_KEY_SETS,
    **{
        name: KeySet(
            Hop(
                TABLE_BY_KIND[kind],
                "id",
                via=_get_key_column(TABLE_BY_KIND[kind], parent),
                among=parent,
            )
        )
        for name, (kind, parent) in _PARENT_SETS.items()
    },
    "file": KeySet(
        Hop(_REQUEST_LOG, "response_id", via="servicerequest_id", among="request")
    ),
    "content": KeySet(Hop(FILE, "streamid", via="id", among="file", text_key=True)),
}


def normalized_plan(
    owners: bool = False, roles: bool = False, guarded: bool = False
) -> Plan:
    """Build the 50-rule normalized equivalent of ``vendor_plan``. In sequential mode it also orphans file content.

    Two of the rules are second passes, which match nothing unless rows were inserted during the purge.
    """
    rules = _build_ordered_rules()
    if owners:
        rules += [
            Rule(OWNER, _COLLECTION_ID, "collection"),
            Rule(
                _MASTER_VENDOR_TABLE,
                _COLLECTION_ID,
                "collection",
                name="detach",
                clears=_COLLECTION_ID,
            ),
            Rule(_COLLECTION, "id", "collection"),
        ]
    if roles:
        rules += [
            Rule("role", "id", f"{role_type}_role", name=role_type)
            for role_type in ("primary", "secondary")
        ]
    plan = Plan(
        _KEY_SETS,
        tuple(rules),
        row_ids=dict.fromkeys([*_CHILD_FOREIGN_KEYS, OWNER], "id"),
    )
    guards = {
        **GUARDS,
        "file": (_RESPONSE_FILE_REFERENCE,),
        **(ROLE_GUARDS if roles else {}),
    }
    return plan.with_guards(**guards) if guarded else plan
