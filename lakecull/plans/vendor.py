"""Vendor purge plan.

It starts from two tables that a job derives from its request: ``targets``, the vendors to delete with their foreign
keys, and ``flagged_targets``, the subset whose group is also deleted.
"""

from __future__ import annotations

from dataclasses import replace
from enum import IntEnum

from lakecull.plans.model import Hop, KeySet, Plan, Rule, Turn
from lakecull.plans.registry import (
    ADDRESS_COLUMNS,
    CONTENT,
    DETAIL_PARENT_COLUMNS,
    FILE,
    GROUP,
    MONITOR_CHILD,
    MONITOR_DETAIL,
    OWNED_RECORD,
    OWNER,
    ROLE_COLUMNS,
    ROW_ID_COLUMNS,
    SERVICE,
    SUBJECT,
    VENDOR,
    VENDOR_CHILD,
    references_from,
    references_to,
)

TARGETS = "targets"
FLAGGED_TARGETS = "flagged_targets"


class Stage(IntEnum):
    """Purge stages in execution order. The last two are opt-in."""

    RECORDS = 1
    SERVICES = 2
    SUBJECTS = 3
    VENDORS = 4
    GROUPS = 5
    OWNER_LINKS = 6
    OWNERS = 7
    ROLES = 8


_RECORD = "kind = 'record'"
_NOT_RECORD = "kind <> 'record'"
_INTERMEDIATE = "kind = 'intermediate'"
_NOT_INTERMEDIATE = "kind <> 'intermediate'"

# Key sets selected by the request. They are resolved before any rows are deleted and never grow afterwards.
_SELECTED_KEY_SETS = {
    "target": KeySet(Hop(TARGETS, "covid")),
    "mailing": KeySet(Hop(TARGETS, "mailingaddress_id")),
    "designated": KeySet(Hop(TARGETS, "designatedaddress_id")),
    "address": KeySet(tuple(Hop(TARGETS, column) for column in ADDRESS_COLUMNS)),
    "primary_role": KeySet(Hop(TARGETS, "primaryrepresentative_id")),
    "secondary_role": KeySet(Hop(TARGETS, "secondaryrepresentative_id")),
    "role": KeySet(tuple(Hop(TARGETS, column) for column in ROLE_COLUMNS)),
    "name": KeySet(Hop(TARGETS, "name_id")),
    "group": KeySet(Hop(FLAGGED_TARGETS, "covgid")),
    "collection": KeySet(
        Hop(GROUP, "vendorownercollection_id", via="id", among="group")
    ),
    "owner": KeySet(
        Hop(OWNER, "id", via="vendorownercollection_id", among="collection")
    ),
    "owner_subject": KeySet(Hop(SUBJECT, "id", via="vendorowner_id", among="owner")),
    "target_service": KeySet(
        Hop(TARGETS, "monitorservice_id", via="covgid", among="group")
    ),
    "service": KeySet(
        Hop(SERVICE, "id", via="monitorsubject_id", among="owner_subject"),
        ("target_service",),
    ),
}

# Key sets for child rows that have children of their own.
_DEPENDENT_KEY_SETS = {
    "subject": KeySet(
        (
            Hop(SUBJECT, "id", via="vendor_id", among="target"),
            Hop(SUBJECT, "id", via="vendorgroup_id", among="group"),
        )
    ),
    "vendor_row": KeySet(
        (
            Hop(VENDOR_CHILD, "id", via="clientownedvendor_id", among="target"),
            Hop(VENDOR_CHILD, "id", via="vendorgroup_id", among="group"),
        )
    ),
    "service_child": KeySet(
        Hop(MONITOR_CHILD, "id", via="monitorservice_id", among="service")
    ),
    "service_detail": KeySet(
        Hop(MONITOR_DETAIL, "id", via=DETAIL_PARENT_COLUMNS, among="service_child")
    ),
    "file": KeySet(
        Hop(
            MONITOR_DETAIL,
            "response_id",
            via=DETAIL_PARENT_COLUMNS,
            among="service_child",
        )
    ),
    "content": KeySet(Hop(FILE, "streamid", via="id", among="file", text_key=True)),
}

# Narrower key sets used by individual stages.
_PER_STAGE_KEY_SETS = {
    "record": KeySet(
        Hop(
            MONITOR_CHILD, "id", via="monitorservice_id", among="service", where=_RECORD
        )
    ),
    "intermediate": KeySet(
        Hop(
            MONITOR_DETAIL,
            "id",
            via="monitoritem_id",
            among="service_child",
            where=_INTERMEDIATE,
        )
    ),
    "service_part": KeySet(
        Hop(
            MONITOR_CHILD,
            "id",
            via="monitorservice_id",
            among="service",
            where=_NOT_RECORD,
        )
    ),
    "part_file": KeySet(
        Hop(
            MONITOR_DETAIL,
            "response_id",
            via=DETAIL_PARENT_COLUMNS,
            among="service_part",
            where=_NOT_INTERMEDIATE,
        )
    ),
    "part_content": KeySet(
        Hop(FILE, "streamid", via="id", among="part_file", text_key=True)
    ),
    "group_row": KeySet(Hop(VENDOR_CHILD, "id", via="vendorgroup_id", among="group")),
}

_SERVICE_PARTS_STEP = Turn(Stage.SERVICES, "service_part", _NOT_INTERMEDIATE)

_RULES = (
    Rule(
        MONITOR_DETAIL,
        "monitorrecord_id",
        "service_child",
        (Turn(Stage.RECORDS, "record"), _SERVICE_PARTS_STEP),
    ),
    Rule(
        MONITOR_DETAIL,
        "intermediatemonitorrecord_id",
        "service_detail",
        Turn(Stage.RECORDS, "intermediate"),
    ),
    Rule(MONITOR_DETAIL, "statuslog_id", "service_child", _SERVICE_PARTS_STEP),
    Rule(
        MONITOR_DETAIL,
        "monitoritem_id",
        "service_child",
        (Turn(Stage.RECORDS, where=_INTERMEDIATE), _SERVICE_PARTS_STEP),
    ),
    Rule(MONITOR_DETAIL, "servicerequest_id", "service_child", _SERVICE_PARTS_STEP),
    Rule(FILE, "id", "file", Turn(Stage.SERVICES, "part_file")),
    # In sequential mode the files are deleted before their content keys are resolved, so the content is orphaned.
    Rule(
        CONTENT, "streamid", "content", Turn(Stage.SERVICES, "part_content", late=True)
    ),
    Rule(
        MONITOR_CHILD,
        "monitorservice_id",
        "service",
        (Turn(Stage.RECORDS, where=_RECORD), Turn(Stage.SERVICES, where=_NOT_RECORD)),
    ),
    Rule(MONITOR_CHILD, "monitorsubject_id", "subject", Turn(Stage.SUBJECTS)),
    Rule(MONITOR_CHILD, "clientownedvendor_id", "target", Turn(Stage.VENDORS)),
    Rule(MONITOR_CHILD, "vendorowner_id", "owner", Turn(Stage.OWNER_LINKS)),
    Rule(
        VENDOR,
        "id",
        "target",
        Turn(Stage.SERVICES),
        name="detach",
        clears="monitorservice_id",
    ),
    Rule(SERVICE, "id", "service", Turn(Stage.SERVICES)),
    Rule(SUBJECT, "vendor_id", "target", Turn(Stage.SUBJECTS)),
    Rule(
        SUBJECT, "vendorgroup_id", "group", (Turn(Stage.SUBJECTS), Turn(Stage.GROUPS))
    ),
    Rule(SUBJECT, "vendorowner_id", "owner", Turn(Stage.OWNER_LINKS)),
    Rule(VENDOR_CHILD, "clientownedvendor_id", "target", Turn(Stage.VENDORS)),
    Rule(VENDOR_CHILD, "vendorgroup_id", "group", Turn(Stage.GROUPS)),
    Rule(
        VENDOR_CHILD,
        "compliancestatusevent_id",
        "vendor_row",
        Turn(Stage.GROUPS, "group_row"),
    ),
    Rule(VENDOR, "id", "target", Turn(Stage.VENDORS)),
    Rule(OWNED_RECORD, "id", "mailing", Turn(Stage.VENDORS), name="mailing"),
    Rule(OWNED_RECORD, "id", "designated", Turn(Stage.VENDORS), name="designated"),
    Rule(GROUP, "id", "group", Turn(Stage.GROUPS)),
)

_OWNER_RULES = (
    Rule(OWNER, "vendorownercollection_id", "collection", Turn(Stage.OWNERS)),
    Rule(
        VENDOR_CHILD,
        "vendorownercollection_id",
        "collection",
        Turn(Stage.OWNERS),
        name="detach",
        clears="vendorownercollection_id",
    ),
    Rule(OWNED_RECORD, "id", "collection", Turn(Stage.OWNERS), name="collection"),
)

_ROLE_RULES = (
    Rule(OWNED_RECORD, "id", "primary_role", Turn(Stage.ROLES), name="primary"),
    Rule(OWNED_RECORD, "id", "secondary_role", Turn(Stage.ROLES), name="secondary"),
)

# For each key set of shareable records, the foreign keys through which a surviving row prevents a record's deletion.
GUARDS = {
    "group": references_from(VENDOR, "vendorgroup_id"),
    "collection": references_from(GROUP, "vendorownercollection_id"),
    "service": references_from(VENDOR, "monitorservice_id"),
    "mailing": references_from(VENDOR, *ADDRESS_COLUMNS),
    "designated": references_from(VENDOR, *ADDRESS_COLUMNS),
    "file": references_to(FILE),
    "content": references_to(CONTENT),
}
ROLE_GUARDS = dict.fromkeys(
    ("primary_role", "secondary_role"), references_from(VENDOR, *ROLE_COLUMNS)
)

FIXED_KEY_SETS = {
    name: replace(key_set, fixed=True) for name, key_set in _SELECTED_KEY_SETS.items()
}

VENDOR_PLAN = Plan(
    {**FIXED_KEY_SETS, **_DEPENDENT_KEY_SETS, **_PER_STAGE_KEY_SETS},
    _RULES,
    ROW_ID_COLUMNS,
)

# Deletes only the response files of the purged services' requests, along with their content.
ATTACHMENT_PLAN = VENDOR_PLAN.with_key_sets(
    file=KeySet(
        Hop(
            MONITOR_DETAIL,
            "response_id",
            via="servicerequest_id",
            among="service_child",
        )
    )
).with_rules(rule for rule in _RULES if rule.table in (FILE, CONTENT))


def vendor_plan(
    owners: bool = False, roles: bool = False, guarded: bool = False
) -> Plan:
    """Build the vendor purge plan, with optional owner and role stages and optional guards for shared records."""
    plan = VENDOR_PLAN.with_rules(
        [*_RULES, *(_OWNER_RULES if owners else ()), *(_ROLE_RULES if roles else ())]
    )
    return (
        plan.with_guards(**GUARDS, **(ROLE_GUARDS if roles else {}))
        if guarded
        else plan
    )


def build_stage_plan(stage: Stage) -> Plan:
    """Build a plan that runs a single stage of the vendor purge."""
    return vendor_plan(owners=True, roles=True).staged(stage)
