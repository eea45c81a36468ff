"""Brute-force, pure-Python reference implementations of the purge and the graph reports."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from lakecull.plans.registry import DATA_TABLES, REFERENCES, SCHEMAS
from lakecull.queries.defaults import ERRONEOUS_IMPORT_SCOPE
from tests.registries import RowsByTable

Node = tuple[str, int]


def to_node(table: str, row: dict) -> Node:
    return table, row[next(iter(SCHEMAS[table]))]


def row_counts(tables: RowsByTable) -> Counter:
    return Counter(
        to_node(table, row) for table in DATA_TABLES for row in tables[table]
    )


def parse_stream_key(text: str | None) -> int | None:
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def in_scope(row: dict) -> bool:
    scope = ERRONEOUS_IMPORT_SCOPE
    created_at = row["createtime"]
    return (
        row["client_id"] == scope.tenant
        and created_at is not None
        and scope.after < created_at < scope.before
    )


def column(rows, *names: str) -> set:
    return {row[name] for row in rows for name in names} - {None}


def filter_matching_any(rows, **wanted: set) -> list[dict]:
    """Return the rows where any column in ``wanted`` matches one of its given values."""
    return [
        row
        for row in rows
        if any(row[name] in values for name, values in wanted.items())
    ]


def targets(tables: RowsByTable) -> list[dict]:
    matched_vendors = filter_matching_any(
        tables["clientownedvendor"],
        vendornumber=column(tables["key_list"], "vendornumber"),
    )
    vendors_by_id_desc = sorted(
        filter(in_scope, matched_vendors), key=lambda row: -row["id"]
    )
    return list({row["vendornumber"]: row for row in vendors_by_id_desc}.values())


def removed_nodes(tables: RowsByTable, vendors: list[dict] | None = None) -> set[Node]:
    """Return the nodes deleted by purging ``vendors``, which defaults to all targets."""
    vendors = targets(tables) if vendors is None else vendors
    groups = filter_matching_any(
        tables["clientownedvendorgroup"], id=column(vendors, "vendorgroup_id")
    )
    groups = [group for group in groups if group["trashed"] and in_scope(group)]
    vendor_ids = column(vendors, "id")
    group_ids = column(groups, "id")
    collection_ids = column(groups, "vendorownercollection_id")
    owner_ids = column(
        filter_matching_any(
            tables["vendorowner"], vendorownercollection_id=collection_ids
        ),
        "id",
    )
    owner_subjects = filter_matching_any(
        tables["monitoredsubject2"], vendorowner_id=owner_ids
    )
    subjects = filter_matching_any(
        tables["monitoredsubject2"], vendor_id=vendor_ids, vendorgroup_id=group_ids
    )
    service_ids = column(
        filter_matching_any(vendors, vendorgroup_id=group_ids), "monitorservice_id"
    )
    service_ids |= column(
        filter_matching_any(
            tables["monitorservice2"], monitorsubject_id=column(owner_subjects, "id")
        ),
        "id",
    )
    child_ids = column(
        filter_matching_any(tables["monitor_child"], monitorservice_id=service_ids),
        "id",
    )
    parent_columns = (
        "monitorrecord_id",
        "statuslog_id",
        "monitoritem_id",
        "servicerequest_id",
    )
    details = filter_matching_any(
        tables["monitor_detail"], **dict.fromkeys(parent_columns, child_ids)
    )
    files = filter_matching_any(tables["fileentity"], id=column(details, "response_id"))
    vendor_children = filter_matching_any(
        tables["vendor_child"],
        clientownedvendor_id=vendor_ids,
        vendorgroup_id=group_ids,
    )
    labels = filter_matching_any(
        tables["monitor_detail"], intermediatemonitorrecord_id=column(details, "id")
    )
    reasons = filter_matching_any(
        tables["vendor_child"], compliancestatusevent_id=column(vendor_children, "id")
    )
    removed = {
        "clientownedvendor": vendors,
        "clientownedvendorgroup": groups,
        "monitoredsubject2": subjects + owner_subjects,
        "monitorservice2": filter_matching_any(
            tables["monitorservice2"], id=service_ids
        ),
        "monitor_child": filter_matching_any(
            tables["monitor_child"],
            monitorservice_id=service_ids,
            monitorsubject_id=column(subjects, "id"),
            clientownedvendor_id=vendor_ids,
            vendorowner_id=owner_ids,
        ),
        "monitor_detail": details + labels,
        "vendor_child": vendor_children + reasons,
        "owned_record": filter_matching_any(
            tables["owned_record"],
            id=column(vendors, "mailingaddress_id", "designatedaddress_id"),
        ),
        "fileentity": files,
        "stream_content": filter_matching_any(
            tables["stream_content"],
            streamid={parse_stream_key(row["streamid"]) for row in files},
        ),
    }
    return {to_node(table, row) for table, rows in removed.items() for row in rows}


def exclude_nodes(tables: RowsByTable, nodes: set[Node]) -> RowsByTable:
    return {
        table: [row for row in tables[table] if to_node(table, row) not in nodes]
        for table in DATA_TABLES
    }


def survivors(tables: RowsByTable) -> RowsByTable:
    return exclude_nodes(tables, removed_nodes(tables))


def manifest(tables: RowsByTable) -> list[tuple]:
    target_ids_by_node = defaultdict(list)
    counts = row_counts(tables)
    for target in targets(tables):
        for node in removed_nodes(tables, [target]):
            target_ids_by_node[node].append(target["id"])
    return [
        (*node, counts[node], min(ids), len(ids))
        for node, ids in target_ids_by_node.items()
    ]


def links(tables: RowsByTable, references=REFERENCES) -> set[tuple[Node, Node]]:
    """Return every (child, parent) edge, including those whose parent does not exist."""
    edges = set()
    for reference in references:
        for row in tables[reference.table]:
            parent_id = (
                parse_stream_key(row[reference.column])
                if reference.text_key
                else row[reference.column]
            )
            if parent_id is not None:
                edges.add(
                    (to_node(reference.table, row), (reference.parent, parent_id))
                )
    return edges


def levels(
    roots: set[Node], edges: set[tuple[Node, Node]], start_depth: int
) -> dict[Node, int]:
    """Return the depth of each node reachable from ``roots``, using breadth-first search."""
    depths, frontier, depth = {}, set(roots), start_depth
    while frontier:
        depths.update(dict.fromkeys(frontier, depth))
        frontier, depth = {
            dst for src, dst in edges if src in frontier and dst not in depths
        }, depth + 1
    return depths


def cascade_closure(tables: RowsByTable) -> list[tuple]:
    roots = {
        node
        for node in removed_nodes(tables)
        if node[0] in ("clientownedvendor", "clientownedvendorgroup")
    }
    reversed_edges = {(parent, child) for child, parent in links(tables)}
    return [(*node, depth) for node, depth in levels(roots, reversed_edges, 0).items()]


def restricted_purge(tables: RowsByTable) -> list[tuple]:
    candidates = removed_nodes(tables)
    inbound_edges = {
        (child, parent) for child, parent in links(tables) if parent in candidates
    }
    blocked_depths = levels(
        {parent for child, parent in inbound_edges if child not in candidates},
        inbound_edges,
        1,
    )
    return [
        (*node, node not in blocked_depths, blocked_depths.get(node))
        for node in candidates
    ]


def delete_waves(tables: RowsByTable) -> list[tuple]:
    remaining = removed_nodes(tables)
    enforced_refs = [
        ref
        for ref in REFERENCES
        if (ref.table, ref.column) != ("clientownedvendor", "monitorservice_id")
    ]
    edges, rows, batch_number = links(tables, enforced_refs), [], 1
    while unreferenced := remaining - {
        parent for child, parent in edges if child in remaining
    }:
        rows += [(*node, batch_number) for node in unreferenced]
        remaining, batch_number = remaining - unreferenced, batch_number + 1
    return rows + [(*node, None) for node in remaining]


def sweep_orphans(tables: RowsByTable) -> list[tuple]:
    child_tables = (
        "monitoredsubject2",
        "monitorservice2",
        "monitor_child",
        "monitor_detail",
        "vendor_child",
    )
    optional_columns = ("response_id", "vendorownercollection_id")
    edges = links(
        tables,
        [
            ref
            for ref in REFERENCES
            if ref.table in child_tables and ref.column not in optional_columns
        ],
    )
    remaining, rows, iteration = row_counts(tables), [], 1
    while orphans := {
        child
        for child, parent in edges
        if child in remaining and parent not in remaining
    }:
        rows += [(*node, remaining.pop(node), iteration) for node in orphans]
        iteration += 1
    return rows


def reference_cycles(tables: RowsByTable) -> list[tuple]:
    service_by_vendor = {
        row["id"]: row["monitorservice_id"] for row in tables["clientownedvendor"]
    }
    subject_by_service = {
        row["id"]: row["monitorsubject_id"] for row in tables["monitorservice2"]
    }
    vendor_by_subject = {
        row["id"]: row["vendor_id"] for row in tables["monitoredsubject2"]
    }
    rows = []
    for start in service_by_vendor:
        visited, current = set(), start
        while current is not None and current not in visited:
            visited.add(current)
            current = vendor_by_subject.get(
                subject_by_service.get(service_by_vendor.get(current))
            )
        if current == start:
            rows.append((start, min(visited), len(visited)))
    return rows


def purge_components(tables: RowsByTable) -> list[tuple]:
    entity_by_column = {"vendorgroup_id": "group", "monitorservice_id": "service"}
    entity_by_column |= dict.fromkeys(
        ("mailingaddress_id", "designatedaddress_id"), "address"
    )
    components = {row["id"]: {row["id"]} for row in tables["clientownedvendor"]}
    first_vendor_by_entity = {}
    for row in tables["clientownedvendor"]:
        for name, entity in entity_by_column.items():
            if row[name] is not None:
                merged = (
                    components[row["id"]]
                    | components[
                        first_vendor_by_entity.setdefault(
                            (entity, row[name]), row["id"]
                        )
                    ]
                )
                components.update(dict.fromkeys(merged, merged))
    target_ids = column(targets(tables), "id")
    return [
        (vendor_id, min(component), len(component), len(component & target_ids))
        for vendor_id, component in components.items()
    ]


def classify_edit(requested: str, actual: str) -> str | None:
    def generate_deletions(text: str) -> set[str]:
        return {text[:i] + text[i + 1 :] for i in range(len(text))}

    if len(requested) == len(actual):
        return (
            "replaced" if sum(a != b for a, b in zip(requested, actual)) == 1 else None
        )
    if len(requested) == len(actual) + 1 and actual in generate_deletions(requested):
        return "extra"
    return (
        "missing"
        if len(actual) == len(requested) + 1 and requested in generate_deletions(actual)
        else None
    )


def typo_candidates(tables: RowsByTable) -> list[tuple]:
    vendors = [
        row
        for row in tables["clientownedvendor"]
        if in_scope(row) and row["vendornumber"] is not None
    ]
    return [
        (unmatched_number, row["id"], row["vendornumber"], edit)
        for unmatched_number in column(tables["key_list"], "vendornumber")
        - column(vendors, "vendornumber")
        for row in vendors
        if (edit := classify_edit(unmatched_number, row["vendornumber"]))
    ]


def read_record(text: str | None) -> tuple[str, str | None]:
    """Parse a single-field CSV record and return its status and value."""
    if not text:
        return "blank", None
    value = ""
    unquoted_text = ""
    in_quotes = False
    position = 0
    while position < len(text):
        if in_quotes and text.startswith('""', position):
            value, position = value + '"', position + 1
        elif text[position] == '"':
            in_quotes = not in_quotes
        else:
            value += text[position]
            unquoted_text += "" if in_quotes else text[position]
        position += 1
    errors = {
        "open_quote": in_quotes,
        "line_break": "\r" in unquoted_text or "\n" in unquoted_text,
        "extra_field": "," in unquoted_text,
    }
    return next(
        ((status, None) for status, found in errors.items() if found), ("ok", value)
    )


def record_statuses(tables: RowsByTable) -> list[tuple]:
    return [
        (row["file_name"], row["record_no"], *read_record(row["vendornumber"]))
        for row in tables["key_list"]
    ]


def read_upload(content: str) -> list[tuple[str, str | None]]:
    """Parse a single-column CSV file and return the status and value of each record after the header."""
    header, _, body = content.partition("\n")
    line_end, records, record = "\r\n" if header.endswith("\r") else "\n", [], ""
    for character in body:
        record += character
        if record.endswith(line_end) and record.count('"') % 2 == 0:
            records.append(record.removesuffix(line_end))
            record = ""
    return [read_record(text) for text in records + [record] * bool(record)]


def upload_report(content: str) -> tuple:
    """Return validation statistics for an upload.

    The tuple holds the record count, the invalid record count, the first invalid record number, whether a quote is
    unclosed, and the count and total bytes of the accepted values.
    """
    records = read_upload(content)
    invalid_positions = [
        position
        for position, (status, _) in enumerate(records, start=1)
        if status not in ("ok", "blank")
    ]
    accepted = [
        value.encode()
        for status, value in records
        if status == "ok" and not invalid_positions
    ]
    has_unclosed_quote = content.count('"') % 2 == 1
    return (
        len(records),
        len(invalid_positions),
        min(invalid_positions, default=None),
        has_unclosed_quote,
        len(accepted),
        sum(map(len, accepted)),
    )
