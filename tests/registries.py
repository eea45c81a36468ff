"""Builders for small test registries. All data is synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakecull.plans.registry import REFERENCES, SCHEMAS

RowsByTable = Mapping[str, Sequence[dict]]

IN_WINDOW = datetime(2023, 8, 14, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(16,2)": pa.decimal128(16, 2),
    "array<string>": pa.list_(pa.string()),
    "struct<email:string,phone:string>": pa.struct(
        [("email", pa.string()), ("phone", pa.string())]
    ),
}

# The subset of the order-management schema used by its purge plans.
_ORDER_SCHEMAS = {
    "customer": {"c_custkey": "bigint", "c_nationkey": "int", "c_acctbal": "double"},
    "supplier": {"s_suppkey": "bigint", "s_acctbal": "double"},
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
    },
    "lineitem": {"l_orderkey": "bigint", "l_suppkey": "bigint"},
    "events": {"event_id": "bigint", "user_id": "bigint"},
}

_KINDS = {
    "monitor_child": ["item", "record", "Record", "request", "owner_link", "object"],
    "monitor_detail": [
        "intermediate",
        "intermediate_label",
        "record_note",
        "request_item",
        "request_log",
    ],
    "vendor_child": [
        "vendor_event",
        "compliance_event",
        "new_reason",
        "signup_code",
        "master_vendor",
    ],
    "owned_record": ["name", "role", "collection", "address", "address_line"],
}
_ROW_COUNTS = {
    "clientownedvendor": 260,
    "clientownedvendorgroup": 150,
    "vendorowner": 120,
    "monitoredsubject2": 260,
    "monitorservice2": 260,
    "monitor_child": 700,
    "monitor_detail": 1500,
    "vendor_child": 900,
    "owned_record": 700,
    "fileentity": 200,
    "stream_content": 160,
}
_TIMESTAMPS = [
    *[IN_WINDOW, datetime(2023, 8, 15, 9, 30), datetime(2023, 8, 14, 0, 0, 0, 1)] * 4,
    *(datetime(2023, 8, day) for day in (14, 15, 16)),
    datetime(2023, 8, 13, 23, 30),
    datetime(2023, 8, 17, 18),
    datetime(2023, 9, 1),
    datetime(2022, 12, 31, 23, 59),
    datetime(2024, 3, 10, 2, 30),
    None,
]
# Deliberately malformed vendor numbers.
EDGE_CASE_VENDOR_NUMBERS = ["", " ", "0", "000", "Vendor Number"]
EDGE_CASE_VENDOR_NUMBERS += [
    '"',
    '""',
    'a"b',
    '"a""b"',
    "a,b",
    '"a,b"',
    "a\nb",
    '"a\r\nb"',
    "\r",
]
EDGE_CASE_VENDOR_NUMBERS += [
    "é1",
    "É1",
    "è1",
    "😀1",
    "😁1",
    " 007\t",
    "v\N{NO-BREAK SPACE}12",
    "a\\",
    "x" * 700,
    "x" * 699 + "y",
]


def write_table(path: Path, columns: Mapping[str, str], rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file. Omitted columns are null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns.items()]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_registry(data_dir: Path, tables: RowsByTable) -> str:
    """Write every table to Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in (SCHEMAS | _ORDER_SCHEMAS).items():
        write_table(data_dir / f"{name}.parquet", columns, tables.get(name, ()))
    return str(data_dir)


def write_key_file(path: Path, *numbers: str | None, line_end: str = "\n") -> str:
    """Write vendor numbers to a CSV file with a header. Nulls become blank lines."""

    def to_csv_field(number: str | None) -> str:
        needs_quotes = number == "" or any(
            character in (number or "") for character in ',"\r\n'
        )
        return '"' + number.replace('"', '""') + '"' if needs_quotes else number or ""

    path.write_bytes(
        "".join(
            line + line_end for line in ["Vendor Number", *map(to_csv_field, numbers)]
        ).encode()
    )
    return str(path)


def read_registry(data_dir: str) -> RowsByTable:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def vendor(vendor_id: int, number: str | None = None, **columns) -> dict:
    """Build a vendor row that belongs to the erroneous import."""
    return {
        "id": vendor_id,
        "vendornumber": number,
        "client_id": 1509,
        "createtime": IN_WINDOW,
        **columns,
    }


def trashed_group(group_id: int, **columns) -> dict:
    return {
        "id": group_id,
        "client_id": 1509,
        "createtime": IN_WINDOW,
        "trashed": True,
        **columns,
    }


def make_upload_rows(
    *numbers: str | None, received_at: datetime = datetime(2023, 8, 16)
) -> list[dict]:
    """Build the ``key_list`` rows for one uploaded key file."""
    file_name = f"{received_at:%d}.csv"
    return [
        {
            "vendornumber": number,
            "file_name": file_name,
            "record_no": record_no,
            "received_at": received_at,
        }
        for record_no, number in enumerate(numbers, start=1)
    ]


def make_random_registry(seed: int) -> RowsByTable:
    """Generate a registry with random foreign keys, assigned regardless of row kind.

    Includes cycles, dangling and null references, hot parent keys, duplicates, and negative or very large IDs.
    """
    rng = random.Random(seed)
    ids = {
        name: [0, -5, 2**63 - 1, 2**63 - 2, *range(1, size - 3)]
        for name, size in _ROW_COUNTS.items()
    }
    numbers = [
        *EDGE_CASE_VENDOR_NUMBERS,
        *(
            f"{prefix}{value}"
            for prefix in ("", "00", "V", "v")
            for value in range(1, 40)
        ),
        None,
    ]

    def make_foreign_key(table: str, column: str, parent: str) -> int | None:
        fill_rate = (
            0.85
            if table in ("clientownedvendor", "monitorservice2", "vendorowner")
            else 0.4
        )
        if rng.random() > fill_rate:
            return None
        parent_ids = (
            ids[parent][:70] if column == "vendorownercollection_id" else ids[parent]
        )
        return rng.choices(
            [rng.choice(parent_ids), 7, 99_990 + rng.randrange(3)], [91, 7, 2]
        )[0]

    def make_payload(table: str) -> dict:
        created_at = rng.choice(_TIMESTAMPS)
        stream_id = rng.choice(ids["stream_content"])
        padded_id = f" {stream_id:+05} "
        return {
            "createtime": created_at,
            "arrived_at": (created_at or IN_WINDOW)
            + timedelta(minutes=rng.choice([0, 5, 60, 61, 9000])),
            "kind": rng.choice(_KINDS.get(table, [None])),
            "client_id": rng.choice([1509] * 7 + [1510, 1510, 3, None]),
            "vendornumber": rng.choice(numbers),
            "trashed": rng.choice([True, True, True, False, None]),
            "detail": rng.choice(
                [
                    None,
                    "",
                    "  ",
                    "é",
                    "{} or {}x, {}.{}".format(*rng.choices(numbers, k=4)),
                ]
            ),
            "full_name": rng.choice([None, " ", "Doe, Jo"]),
            "email": rng.choice([None, "", "jo@example.org"]),
            "group_name": rng.choice([None, "Doe, Jo", "Acme Inc."]),
            "annual_spend": rng.choice([None, Decimal("-3.50"), Decimal("1200.00")]),
            "tag_list": rng.choice([None, [], [None], ["b", "a"]]),
            "contact": rng.choice(
                [
                    None,
                    {"email": None, "phone": None},
                    {"email": "", "phone": "555-0100"},
                ]
            ),
            "streamid": rng.choice(
                [
                    None,
                    "",
                    "1e2",
                    "9" * 19,
                    f"{stream_id}\n",
                    padded_id,
                    *[str(stream_id)] * 8,
                ]
            ),
            "chunk_no": rng.choice([None, 0, 1]),
            "chunk_bytes": rng.choice([None, b"", b"\xff\x00", b"z" * 40]),
        }

    tables = {}
    for name, table_ids in ids.items():
        has_non_unique_ids = name in ("owned_record", "stream_content")
        rows = []
        for row_id in [
            *table_ids,
            *(rng.choices(table_ids, k=len(table_ids)) if has_non_unique_ids else ()),
        ]:
            foreign_keys = {
                ref.column: make_foreign_key(name, ref.column, ref.parent)
                for ref in REFERENCES
                if ref.table == name
            }
            rows.append(
                {
                    **foreign_keys,
                    **make_payload(name),
                    next(iter(SCHEMAS[name])): row_id,
                }
            )
        duplicates = (
            rng.choices(rows, k=len(rows) // 8)
            if name in _KINDS or has_non_unique_ids
            else []
        )
        tables[name] = rng.sample(rows + duplicates, len(rows) + len(duplicates))
    days = (
        datetime(2023, 8, 15, 23),
        datetime(2023, 8, 16),
        datetime(2023, 8, 17),
        datetime(2023, 8, 19),
    )
    tables["key_list"] = [
        row
        for day in days
        for row in make_upload_rows(*rng.choices(numbers, k=60), received_at=day)
    ]
    return tables | _make_random_orders(rng)


def _make_random_orders(rng: random.Random) -> RowsByTable:
    def make_foreign_key(num_parents: int) -> int | None:
        return rng.choice([None, 3, *rng.choices(range(num_parents + 2), k=6)])

    dates = [
        None,
        datetime(1996, 1, 1),
        datetime(1996, 1, 1, 0, 0, 1),
        datetime(1997, 6, 1),
        datetime(1998, 1, 1),
    ]
    rows = {
        "customer": [
            (n, rng.choice([7, 7, 8, None]), rng.choice([-1.0, 0.0, None]))
            for n in range(40)
        ],
        "supplier": [(n, rng.choice([999.9, 1000.0, 5000.0, None])) for n in range(20)],
        "orders": [(n, make_foreign_key(40), rng.choice(dates)) for n in range(200)],
        "lineitem": [(rng.randrange(210), make_foreign_key(20)) for _ in range(900)],
        "events": [(n // 2, make_foreign_key(40)) for n in range(200)],
    }
    return {
        name: [dict(zip(columns, row)) for row in rows[name]]
        for name, columns in _ORDER_SCHEMAS.items()
    }


def make_skewed_registry(seed: int) -> RowsByTable:
    """Generate a random registry with foreign keys heavily skewed to a few groups, collections, services and files."""
    tables = make_random_registry(seed)
    rng = random.Random(seed)
    for row in tables["clientownedvendor"]:
        row.update(
            vendorgroup_id=rng.randrange(25),
            monitorservice_id=rng.choice([7, 7, rng.randrange(40)]),
        )
    for row in [*tables["clientownedvendorgroup"], *tables["vendorowner"]]:
        row["vendorownercollection_id"] = rng.choice([None, *range(12)])
    for row in tables["monitor_detail"]:
        row["response_id"] = row["response_id"] and row["response_id"] % 9
    return tables


def make_chained_registry(length: int) -> RowsByTable:
    """Build long reference chains and cycles of vendors (via services and subjects), details and ``vendor_child`` rows."""
    chain = range(1, length + 1)
    cycle = range(length + 1, 2 * length + 1)
    successor = {
        **{node: node - 1 for node in chain},
        **{node: node - 1 for node in cycle},
        cycle[0]: cycle[-1],
    }
    vendors = [
        vendor(node, f"n{node}", monitorservice_id=node, vendorgroup_id=node)
        | {"mailingaddress_id": node, "designatedaddress_id": next_node}
        for node, next_node in successor.items()
    ]
    return {
        "key_list": make_upload_rows(*(f"n{node}" for node in [*chain[:-1], cycle[3]])),
        "clientownedvendor": vendors,
        "clientownedvendorgroup": [trashed_group(node) for node in successor],
        "monitorservice2": [
            {"id": node, "monitorsubject_id": node} for node in successor
        ],
        "monitoredsubject2": [
            {"id": node, "vendor_id": next_node}
            for node, next_node in successor.items()
        ],
        "monitor_child": [{"id": 1, "kind": "item", "monitorservice_id": 1}],
        "monitor_detail": [
            {
                "id": node,
                "kind": "intermediate",
                "monitoritem_id": 1,
                "intermediatemonitorrecord_id": next_node,
            }
            for node, next_node in successor.items()
        ],
        "vendor_child": [
            {
                "id": node,
                "kind": "new_reason",
                "compliancestatusevent_id": next_node,
                "arrived_at": IN_WINDOW,
            }
            for node, next_node in successor.items()
        ],
    }
