"""Generate small edge-case feeds with frequent ties, nulls, duplicates, inconsistent formatting and unparseable values.

All names, emails, phone numbers and corrupted texts here are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tillhouse.functions.readers import ColumnKind
from tillhouse.sources.entities import ENTITIES, Entity

_ID_COUNTS = {
    "customers": 40,
    "products": 14,
    "stores": 5,
    "employees": 12,
    "orders": 90,
    "order_items": 700,
}
_RUN_DATES = [
    date(2024, 1, 1),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 1, 10),
]

# Period boundaries, the daylight saving gap in New York, and timestamps outside the calendar's date range.
_EDGE_CASE_TIMESTAMPS = [datetime.fromisoformat(text) for text in """
        1969-12-31T23:59:59.5 2022-11-30T10:00:00 2024-01-01T00:00:00 2024-03-10T02:30:00 2024-03-31T23:59:59.999999
        2024-04-01T00:00:00 2024-11-03T01:30:00.25 2024-12-25T12:00:00 2025-07-01T00:00:00 2025-12-31T23:30:00
        2026-01-10T23:59:59 2026-01-11T00:00:00
    """.split()]
_INVALID_TIMESTAMPS = [
    "2024",
    "2024-02-30",
    "2024-02-30T00:00:00Z",
    "2024-01-01T24:00:00",
]
_INVALID_VALUES = ["", " ", "N/A", *_INVALID_TIMESTAMPS, "1,250.00", "1e3", "7\n"]
_VALID_VALUES = {
    ColumnKind.DATE: ["2020-02-29", " 2021-01-01 ", "1999-12-31"],
    ColumnKind.MONEY: [
        "0",
        "0.004",
        "-0.004",
        "0.005",
        "-12.345",
        "+10",
        " 10.00 ",
        "20",
        "19.99",
        "60000",
        "9999999999.99",
    ],
    ColumnKind.PERCENT: ["0", "10", "12.505", "100", "-5", "999.99", "999.995"],
    ColumnKind.COUNT: [
        "0",
        "1",
        "1",
        "2",
        " 3 ",
        "+4",
        "-1",
        "-7",
        "007",
        "2147483648",
        "-2147483648",
    ],
    ColumnKind.FLAG: [
        "true",
        "T",
        " yes",
        "Y",
        "1",
        "FALSE",
        "f",
        "No",
        "n",
        "0",
        "on",
    ],
}
_LABELS = ["Ada", "ada", " Ada", "", "é", "é", "\U0001d4d0b", "Ａ", "two\nlines"]
_TEXT_VALUES = {
    "status": [
        "pending",
        "paid",
        "shipped",
        "delivered",
        "delivered",
        "cancelled",
        "Paid",
        "shipped ",
        "",
    ],
    "payment_type": [
        "payment",
        "payment",
        "refund",
        "Partial REFUND",
        "",
        "adjustment",
    ],
    "payment_method_id": ["card", "Card", " cash", ""],
}
_SCHEMA_DRIFT_FIELDS = [
    {},
    {},
    {"Status": "x"},
    {"points": 3, "tags": {"a": [1, None]}},
    {"id": None},
    {"id": 7},
    {"note": None},
]
_MALFORMED_RECORDS = [None, 5, [], {}, "{}"]


def _id(rng: Random, entity_name: str, dangling: int = 0) -> str:
    number = (
        0
        if rng.random() < 0.2
        else rng.randrange(_ID_COUNTS.get(entity_name, 200) + dangling)
    )
    return {1: "", 2: " k0", 3: "K0", 4: "\U0001d4d0", 5: "Ａ"}.get(
        number, f"k{number}"
    )


def _random_timestamp(rng: Random, timestamp: datetime | None = None) -> str:
    if timestamp is None:
        regular_timestamp = datetime(2024, 1, 1) + timedelta(
            hours=7 * rng.randrange(2500)
        )
        timestamp = (
            rng.choice(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.3
            else regular_timestamp
        )
    offset_minutes, tz_suffix = rng.choice(
        [(0, "Z"), (0, "Z"), (0, ""), (60, "+01:00"), (-330, "-05:30"), (-30, "-00:30")]
    )
    text = (timestamp + timedelta(minutes=offset_minutes)).isoformat(
        rng.choice("TT ")
    ) + tz_suffix
    return f" {text}  " if rng.random() < 0.1 else text


def _random_value(rng: Random, entity: Entity, column: str) -> str | None:
    kind = entity.kinds[column]
    if rng.random() < 0.08:
        return None
    if column in entity.parents:
        return _id(rng, entity.parents[column], dangling=2)
    if column == "email":
        number = rng.randrange(40)
        return rng.choice(
            [
                f"u{number}@mail.example",
                f" U{number}@Mail.Example ",
                "none",
                f"a@{number}@b",
                "",
            ]
        )
    if column == "phone":
        number = rng.randrange(40)
        return rng.choice([f"+999 {number}", f"(999)-{number}", "n/a", "٣"])
    if kind is ColumnKind.TEXT:
        return rng.choice(_TEXT_VALUES.get(column, _LABELS))
    if rng.random() < 0.08:
        return rng.choice(_INVALID_VALUES)
    return (
        _random_timestamp(rng)
        if kind is ColumnKind.TIME
        else rng.choice(_VALID_VALUES[kind])
    )


def _random_record(rng: Random, entity: Entity, dangling: int = 0) -> dict:
    values = {column: _random_value(rng, entity, column) for column in entity.columns}
    return {**values, "id": _id(rng, entity.name, dangling)}


def _random_feed(rng: Random, entity: Entity) -> list[dict]:
    rows = []
    for _ in range(
        max(2 * _ID_COUNTS.get(entity.name, 200), 160 if entity.incremental else 40)
    ):
        row = {**_random_record(rng, entity), "run_date": rng.choice(_RUN_DATES)}
        if entity.incremental and rng.random() < 0.7:
            updated_at = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(17_500))
            row |= {
                "updated_at": _random_timestamp(rng, updated_at),
                "run_date": updated_at.date() + timedelta(1),
            }
        rows.append(row)
        if rng.random() < 0.2:
            tied_fields = {column: row[column] for column in ("id", "updated_at")}
            rows.append(
                {
                    **_random_record(rng, entity),
                    **tied_fields,
                    "run_date": rng.choice([row["run_date"], *_RUN_DATES]),
                }
            )
        if rng.random() < 0.1:
            rows.append({**row, "run_date": rng.choice(_RUN_DATES)})
    rows.append(
        {
            **_random_record(rng, entity),
            "id": f"k{_ID_COUNTS.get(entity.name, 200)}",
            "run_date": _RUN_DATES[-1],
        }
    )
    rng.shuffle(rows)
    numbered_rows = [
        {**row, "record_no": record_no} for record_no, row in enumerate(rows)
    ]
    return numbered_rows + rng.choices(numbered_rows, k=len(numbered_rows) // 10)


def _random_page(rng: Random, page_id: int) -> dict:
    entity = rng.choice(list(ENTITIES.values()))
    records = []
    for _ in range(rng.randrange(6)):
        record = {
            name: value
            for name, value in _random_record(rng, entity, dangling=9).items()
            if rng.random() < 0.93
        }
        records.append(
            record | rng.choice(_SCHEMA_DRIFT_FIELDS)
            if rng.random() < 0.93
            else rng.choice(_MALFORMED_RECORDS)
        )
    envelope = {
        "data": records if rng.random() < 0.9 else rng.choice([None, 3, {"id": "k1"}]),
        "has_more": rng.choice([True] * 6 + [False, None]),
        "next_cursor": rng.choice([*"abcdef", "", None]),
    }
    body = json.dumps(
        {name: value for name, value in envelope.items() if rng.random() < 0.95}
    )
    malformed_bodies = [body[:-9], body + "}", f"[{body}]", "null", "", None]
    return {
        "page_id": page_id,
        "entity": (
            entity.name
            if rng.random() < 0.92
            else rng.choice(["Orders", "", "gift cards/é"])
        ),
        "request_cursor": rng.choice([*"abcdef", "", None, None]),
        "http_status": rng.choice([200] * 12 + [500, None]),
        "body": body if rng.random() < 0.88 else rng.choice(malformed_bodies),
    }


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all ten source tables, keyed by table name."""
    rng = Random(seed)
    pages = [_random_page(rng, page_id) for page_id in range(140)]
    watermarks = {
        "customers": _EDGE_CASE_TIMESTAMPS[3],
        "products": None,
        "stores": _EDGE_CASE_TIMESTAMPS[-1],
        "orders": _EDGE_CASE_TIMESTAMPS[8],
        "Orders": _EDGE_CASE_TIMESTAMPS[0],
    }
    return {
        **{name: _random_feed(rng, entity) for name, entity in ENTITIES.items()},
        "api_pages": pages + rng.choices(pages, k=15),
        "watermarks": [
            {"entity_name": name, "last_updated_at": ts, "last_run_at": ts}
            for name, ts in watermarks.items()
        ],
    }
