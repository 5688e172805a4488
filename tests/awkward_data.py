"""Generators for a small synthetic test dataset dominated by edge cases.

Values are drawn from short lists, so ties, boundary values, duplicate keys and nulls are frequent.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tests.rows import at, make_change_event, day
from tidemart.schemas import SESSION_FIELDS

_LABELS = {
    "traffic_source": ["direct", "paid", "email", "Paid", "", None, "～", "\U0001f600"],
    "device": ["desktop", "desktop ", "mobil", "", None],
    "name_link": ["ДОМ", "ДОМ", "ОСАГО", "ОСАГО", "KACKO", "", None, 'a":1.50,"b\\\n'],
    "action_type": ["view", "calculation", "add to cart"] * 3 + ["View", None],
}
_AMOUNTS = [
    None,
    None,
    "0",
    "-0.75",
    "1500",
    "1499.99",
    "30000",
    "30000.01",
    "99999999.99",
]
_AMOUNT_STRINGS = [
    *_AMOUNTS,
    " 1.005 ",
    "-2.345",
    "NAN",
    "",
    "7 420,50",
    "1e3",
    "1" * 17,
]
_TIMESTAMP_STRINGS = [
    "2025-03-09T00:00:00.000000Z",
    "2025-03-09T03:00:00+03:00",
    "2025-03-09T02:30:00.1234567Z",
    "2025-03-10T23:59:59.999999-01:00",
    "2025-02-30T00:00:00Z",
    "2025-03-09 00:00:00",
    "infinity",
    None,
]
# Deliberately corrupted message values.
_MALFORMED_PAYLOADS = [
    None,
    None,
    b"",
    b"ping",
    b"[1]",
    b"{}",
    b"\xff\xfe",
    b'{"payload":{"op":"c"',
    b"null",
]
_SESSION_IDS = ["a", "a ", "b", "", "～", "\U0001f600"]
_DAY_OFFSETS = [0, 0, 0, 0, 1, 2, 6, 7, 8, 14, 23, 29, 30, 31, 37, 38, 62, 70]
_DURATIONS_SECONDS = [-60, 0, 15.999999, 16, 60, 900, 1800, 3600, 200_000]


def _deduplicate_by_key(rows: list[dict]) -> list[dict]:
    return list({(row["user_id"], row["session_id"]): row for row in rows}.values())


def _random_labels(rng: random.Random) -> dict:
    return {name: rng.choice(choices) for name, choices in _LABELS.items()}


def _random_timestamp(rng: random.Random, days: list[int]) -> datetime:
    jitter = rng.choice([0, 0, 0, 1, -1])
    return at(days=rng.choice(days), minutes=30 * rng.randrange(8), microseconds=jitter)


def _random_session(rng: random.Random) -> dict:
    start = _random_timestamp(rng, _DAY_OFFSETS)
    amount = rng.choice(_AMOUNTS)
    return {
        "user_id": rng.choice([1, rng.randrange(-2, 8), rng.randrange(90)]),
        "session_id": rng.choice([rng.choice(_SESSION_IDS), str(rng.randrange(999))]),
        "session_start": start,
        "session_end": start + timedelta(seconds=rng.choice(_DURATIONS_SECONDS)),
        "purchase_amount": amount and Decimal(amount),
        **_random_labels(rng),
        **rng.choice(
            [{}] * 40 + [{"device": "\U0001f600" * length} for length in (100, 101)]
        ),
    }


def _generate_batch_rows(rng: random.Random) -> list[dict]:
    edge_cases = [{name: None} for name in SESSION_FIELDS] + [
        {"session_id": "x" * 255},
        {"session_id": "x" * 256},
        {"action_type": " " * 51, "traffic_source": "я" * 101},
    ]
    rows = [
        {
            "row_no": row_no,
            "batch_date": day(rng.choice([20, 21, 24])),
            **_random_session(rng),
            **rng.choice([{}] * 30 + edge_cases),
        }
        for row_no in range(300)
    ]
    return rows + rng.choices(rows, k=80)


def _random_row_image(rng: random.Random) -> dict:
    return {
        "user_id": rng.choice([1, 1, 1, 2, 3, rng.randrange(40), None]),
        "session_id": rng.choice(["a", "a", "a", *_SESSION_IDS, None]),
        "session_start": rng.choice(_TIMESTAMP_STRINGS),
        "session_end": rng.choice(_TIMESTAMP_STRINGS),
        "purchase_amount": rng.choice(_AMOUNT_STRINGS),
        **_random_labels(rng),
    }


def _generate_lake_rows(rng: random.Random, sessions: list[dict]) -> list[dict]:
    serialized_sessions = [
        row
        | {name: row[name].isoformat() for name in ("session_start", "session_end")}
        | {
            "purchase_amount": row["purchase_amount"]
            and str(row["purchase_amount"])
            or None
        }
        for row in rng.sample(sessions, 100)
    ]
    versions = (
        serialized_sessions + [_random_row_image(rng) for _ in range(200)] + [{}] * 20
    )
    return [
        {**rng.choice(versions), "event_date": day(rng.choice([-9, 0, 1, 3, 23]))}
        for _ in range(800)
    ]


def _random_message_value(rng: random.Random, latest_by_key: dict) -> bytes | None:
    if rng.random() < 0.12:
        return rng.choice(_MALFORMED_PAYLOADS)
    schema_drift = [
        {"in_app": True},
        {"in_app": "yes", "promo_code": "X"},
        {"purchase_amount": 1.5},
    ]
    after = _random_row_image(rng) | rng.choice(
        [{}] * 9 + schema_drift + [{"user_id": "1", "tags": [{}]}]
    )
    key = (after["user_id"], after["session_id"])
    before = rng.choice(
        [
            None,
            latest_by_key.get(key),
            latest_by_key.get(key),
            after | _random_labels(rng),
        ]
    )
    latest_by_key[key] = after
    op = rng.choice([*"ccruuuuddm", None])
    lsn = rng.choice([None, *range(-2, 30)])
    committed_at = rng.choice([None] + [_random_timestamp(rng, [0, 1, 2, 5])] * 9)
    value = make_change_event(
        op, lsn, None if op == "d" else after, before, committed_at
    )
    bare_payload = value.removeprefix(b'{"payload": ').removesuffix(b"}")
    return bare_payload if rng.random() < 0.03 else value


def _generate_messages(rng: random.Random) -> list[dict]:
    offsets = {0: 5, 3: 0, 70: 2**40}
    latest_by_key = {}
    rows = []
    for i in range(700):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 9 + [2, 64, 200])
        base_day = [0, 1, 2, 9, 10][i // 140]
        rows.append(
            {
                "msg_partition": partition,
                "msg_offset": offsets[partition],
                "msg_time": _random_timestamp(rng, [base_day] * 30 + [base_day - 1]),
                "msg_key": rng.choice([None, b"", bytes([rng.randrange(256)])]),
                "msg_value": _random_message_value(rng, latest_by_key),
            }
        )
    return rows


def _generate_events(rng: random.Random) -> list[dict]:
    columns = {
        "event_id": [1, 2, -(2**63), 2**63 - 1],
        "ts": [
            None,
            datetime(2025, 3, 9, 2, 30, 0, 1),
            datetime(1969, 12, 31, 23, 59, 59, 999999),
        ],
        "user_id": [None, 0],
        "event_type": [None, "", "0", "1.50"],
        "value": [None, 0.1 + 0.2, 5e-324, 1.7e308, float("nan"), float("-inf")],
        "props": [None, '{"props": 1.50}', "\x00\\u0041"],
    }
    return [
        {name: rng.choice(choices) for name, choices in columns.items()}
        for _ in range(60)
    ]


def _generate_mart_rows(rng: random.Random, mart) -> list[dict]:
    rows = [
        (day(offset), "a", 2, 0.5) for offset in range(-14, 2) if rng.random() < 0.9
    ]
    rows += [(day(rng.randrange(-14, 2)), label, 1, 0.0) for label in ("a", "")]
    return [dict(zip(mart.schema.fieldNames(), row)) for row in rows]


def _generate_erasure_requests() -> list[dict]:
    users = enumerate([2, 2, None, 7, 12345])
    return [
        {"request_id": n, "requested_at": at(), "user_id": user} for n, user in users
    ] * 2
