"""Small synthetic input tables that cover many edge cases, including malformed records."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from changequay.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from changequay.model import RECORD_SCHEMA
from tests.helpers import (
    make_arrow_table,
    make_change,
    ms_to_datetime,
    noon_ms,
    make_record,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r",
    "null",
    "\\N",
    "Ünï😀",
    "Gold",
]

_STRING = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_COLUMNS = {
    "landed_lines": {"file_path": _STRING, "line_no": _LONG, "line_text": _STRING},
    "account_extract": {
        "id": _LONG,
        "parent_id": _LONG,
        **dict.fromkeys(("name", "email", "fax", "tier"), _STRING),
        "balance": _DOUBLE,
        "active": pa.bool_(),
    },
    "shipment_extract": {
        "id": _LONG,
        "account_id": _LONG,
        "status": _STRING,
        "weight": _DOUBLE,
        "depot": _STRING,
        "postcode": _LONG,
        "booked_at": _INSTANT,
        "note": _STRING,
    },
    "device_extract": {
        "id": _LONG,
        "depot": _STRING,
        "battery": _LONG,
        "spot": pa.struct({"x": _DOUBLE, "y": _DOUBLE}),
        "tags": pa.list_(_STRING),
    },
    "table_registry": {"table_name": _STRING, "retention_days": pa.int32()},
    "declared_columns": {
        **dict.fromkeys(("table_name", "column_name", "data_type"), _STRING),
        "is_required": pa.bool_(),
    },
    "job_runs": {
        "job_id": _STRING,
        "topic": _STRING,
        "started_at": _INSTANT,
        "outcome": _STRING,
    },
}
_SCHEMAS = {"change_log": to_arrow_schema(RECORD_SCHEMA)} | {
    name: pa.schema(types) for name, types in _COLUMNS.items()
}

_REGISTRY = [
    ("accounts", None),
    ("shipments", 6),
    ("payments", 0),
    ("devices", 3),
    ("refunds", 30),
    ("007", 5),
]
_DECLARED = {
    "accounts": "active:boolean balance:double email fax id:long name parent_id:long tier",
    "shipments": "account_id:long id:long note postcode:long status",
    "payments": "account_id:long amount_cents:long currency id:long shipment_id:long stage",
    "refunds": "id:long",
    "007": "Zone gate.no:long id:long",
}
_MALFORMED_MESSAGES = [
    "",
    " \n",
    "null",
    "[]",
    '[{"__table":"accounts","__source_ts_ms":1}]',
    '{"__table":"accounts","__source_ts_ms":1,"id":1',
    '{"__table":"accounts","__source_ts_ms":1} and more',
    '{"__table":"accounts","__source_ts_ms":1}],"x":[1',
    '{"__table":"accounts","__source_ts_ms":1}],"closed":true} junk',
    "{'__table':'accounts','__source_ts_ms':1}",
    '{"beat":1}',
    '{"__table":null,"id":7}',
    "{}",
    b"\xff\xfe",
    b'{"__table":"accounts","__source_ts_ms":5,"__lsn":1,"id":3,"name":"a\xffb"}',
    '{ "__t\\u0061ble" : "\\u0061ccounts", "__source_ts_ms" : -1, "__lsn" : 2, "id" : 4 }',
    '{"__table":"accounts","__source_ts_ms":7,"__lsn":1,"id":21,"extra":{"a":1,"a":2},"name":" x"}',
    '{"__table":"accounts","__source_ts_ms":"8","__lsn":1,"id":22,"extra":{"a":1,"a":2}}',
    '{"__table":"accounts","__source_ts_ms":9,"__lsn":1,"id":23,"twice":"first","twice":2}',
    '{"__table":"accounts","__source_ts_ms":9,"__lsn":1,"id":24,"Name":"N","name":"n","o":{"a":1,"A":2}}',
]
_INVALID_TIMESTAMPS = [
    None,
    str(noon_ms(13)),
    noon_ms(13) + 0.5,
    noon_ms(13) * 10**3,
    noon_ms(13) * 10**6,
    "soon",
    -2.5,
    True,
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    choice = rng.choice
    shipments = [
        (
            n,
            choice([None, 1, 1, 3, 99]),
            "booked",
            n / 2,
            "east",
            1000 + n,
            ms_to_datetime(noon_ms(1) + 999),
            choice(EDGE_CASE_STRINGS),
        )
        for n in range(1, 9)
    ]
    tables = {
        "change_log": _generate_change_log(rng),
        "landed_lines": _generate_landed_lines(rng),
        "account_extract": [
            (
                n,
                choice([None, n - 1, n - 1, n, 99]),
                choice(EDGE_CASE_STRINGS),
                None,
                None,
                choice(EDGE_CASE_STRINGS),
                n - 2.5,
                choice([True, None]),
            )
            for n in range(1, 20)
        ],
        "shipment_extract": shipments + shipments[:3],
        "device_extract": [
            (1, None, None, None, None),
            (2, "", 0, {"x": None, "y": 1.0}, []),
            (3, " west ", 55, {"x": -0.5, "y": 1e21}, ["a,b", None, ""]),
        ],
        "table_registry": _REGISTRY,
        "declared_columns": _declared_columns(),
        "job_runs": [
            (f"job_{day}", topic, ms_to_datetime(noon_ms(day)), outcome)
            for topic in ("north", "idle")
            for day, outcome in [
                (3, "ok"),
                (11, "failed"),
                (13, "ok"),
                (13, "ok"),
                (14, None),
                (23, "ok"),
            ]
        ],
    }
    return _write_tables(folder, tables)


def write_empty_tables(folder: Path) -> str:
    """Write populated configuration tables and leave all other tables empty."""
    return _write_tables(
        folder, {"table_registry": _REGISTRY, "declared_columns": _declared_columns()}
    )


def _write_tables(folder: Path, tables: dict[str, list]) -> str:
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _declared_columns() -> list[tuple]:
    rows = []
    for table, columns in _DECLARED.items():
        for spec in ["__op", "__source_ts_ms:long", *columns.split()]:
            name, _, data_type = spec.partition(":")
            rows.append(
                (table, name, data_type or "text", name in ("id", "name", "__op"))
            )
    return rows


def _payload(table: str, rng: random.Random) -> dict:
    """Generate a payload with skewed ids (a third are 1). Any value may be null, missing or of the wrong type."""
    choice = rng.choice
    ids = [1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, None, "3", 2.0]
    candidates = {
        "accounts": {
            "parent_id": ids,
            "name": EDGE_CASE_STRINGS,
            "tier": ["gold", "gold", "Gold", "", None],
            "balance": [None, 3, -0.5, 0.125, 1e7, "3"],
            "active": [True, True, False, None, "true"],
        },
        "shipments": {
            "account_id": ids,
            "status": ["booked", "", None],
            "weight": [7, 0.25],
            "postcode": [1200, "Z-1"],
            "note": [*EDGE_CASE_STRINGS, *["__unchanged__"] * 6],
        },
        "payments": {
            "account_id": ids,
            "shipment_id": ids,
            "amount_cents": [100, -5, None, 1.5],
            "currency": ["KRN", "krn", None],
            "stage": ["open", "settled", None],
            "bank_ref": [None, 12, 10**23 + 1],
        },
        "devices": {
            "battery": [5, "low", None],
            "spot": [None, {"x": 1, "y": None}, {"x": "far", "y": 2.5}, {}],
            "tags": [None, [], ["a,b", None, " é"]],
        },
        "007": {"Zone": ["A"], "gate.no": [1, "two"]},
        "audit_trail": {"about": [{"__table": "accounts"}]},
        "tariffs": {
            "DT": [1],
            "dt": [None],
            "tableName": ["x"],
            "rate": [1],
            "Rate": [2],
        },
    }
    return {
        key: choice(values)
        for key, values in {"id": ids, **candidates.get(table, {})}.items()
        if rng.random() > 0.05
    }


def _generate_change_log(rng: random.Random) -> list[tuple]:
    """Generate change log records with frequent timestamp ties, on day, burst and window boundaries of a few days."""
    choice = rng.choice
    tables = [
        *["accounts", "shipments", "payments"] * 5,
        "devices",
        "007",
        "audit_trail",
        "tariffs",
        "Accounts",
    ]
    messages = [(noon_ms(11), None, value) for value in _MALFORMED_MESSAGES]
    messages += [
        (noon_ms(14), "accounts:2", make_change("accounts", {"id": 2}, ms=ms))
        for ms in _INVALID_TIMESTAMPS
    ]
    for _ in range(400):
        table = choice(tables)
        payload = _payload(table, rng)
        op = choice(["c", "c", "u", "u", "d", "d", "r", None, "D"])
        ms = noon_ms(choice([3, 13, 14, 24])) + choice(
            [0, 1, 30 * MINUTE_MS, 60 * MINUTE_MS + 1, -12 * HOUR_MS]
        )
        lsn = choice([None, *range(12)])
        key = choice([f"{table}:{payload.get('id')}"] * 9 + [None])
        value = make_change(
            table,
            payload,
            op,
            ms,
            lsn,
            tx=choice([None, *range(300)]),
            source=choice(["db"] * 9 + [""]),
        )
        arrival_ms = ms + choice([0, 5, -5, 9 * DAY_MS])
        messages.append((arrival_ms, key, value))
        if op == "d" and rng.random() < 0.8 or rng.random() < 0.02:
            messages.append((arrival_ms, key, None))
        if rng.random() < 0.2:
            messages.append(
                (
                    ms + choice([1, 12 * DAY_MS]),
                    key,
                    json.dumps({**json.loads(value), "__ts_ms": ms + 7}),
                )
            )

    rows, next_offset = [], {}
    for arrival_ms, key, value in sorted(messages, key=lambda message: message[0]):
        topic_partition = choice([("north", 0)] * 6 + [("north", 1), ("south", 0)])
        next_offset[topic_partition] = next_offset.get(
            topic_partition, 2**33
        ) + choice([1] * 9 + [4])
        rows.append(
            make_record(
                value, next_offset[topic_partition], *topic_partition, key, arrival_ms
            )
        )
    return rng.sample(rows, len(rows))


def _generate_landed_lines(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    numbers = [
        "1",
        "1",
        "1",
        "2",
        "3",
        "4",
        "5",
        "6",
        "7",
        "8",
        "-1",
        "",
        '"9"',
        "x",
        "1.0",
    ]
    csv_values = {
        "__op": ["c", "u", "u", "d", ""],
        "active": ["true", "false", "true", "", "TRUE"],
        "balance": ["1.5", "-0.0", "0", "1e3", "", "1d"],
        **dict.fromkeys(
            ("name", "tier", "note", "status", "currency"),
            ["a", " b ", '""', '"c,d"', r'"e\"f"', "é"],
        ),
    }
    files = {
        "job_20250224/_temporary/0/tableName=accounts/dt=2025-02-24/part-0.csv": [
            "id",
            "1",
        ],
        "notes.txt": ["x"],
    }
    for table in ("accounts", "shipments", "payments", "007", "coupons"):
        columns = [
            "__op",
            "__source_ts_ms",
            *(spec.split(":")[0] for spec in _DECLARED.get(table, "id").split()),
        ]
        for job in ("job_20250224", "job_20250226"):
            for day in (
                "2025-02-24",
                "2025-02-25",
                choice(["__HIVE_DEFAULT_PARTITION__", "2025-02-30"]),
            ):
                header = sorted(
                    choice([columns, columns, columns[:-1], [*columns, "channel"]])
                )
                rows = [
                    ",".join(choice(csv_values.get(name, numbers)) for name in header)
                    for _ in range(choice([0, 9, 9]))
                ]
                malformed_rows = (
                    ["", " ", 'u,1,"open', ",".join(header), f"{rows[0]},extra"]
                    if rows
                    else []
                )
                lines = [
                    ",".join(header),
                    *rng.sample(rows + malformed_rows, len(rows + malformed_rows)),
                ]
                for name in ["part-0", "_copy" if job.endswith("4") else ".copy"][
                    : choice([1, 1, 2])
                ]:
                    files[f"{job}/tableName={table}/dt={day}/{name}.csv"] = lines
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
