"""Tests for CDC message encoding and decoding. Malformed messages are synthetic and deliberately corrupted."""

import json
import math
import random
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.rows import at, make_change_event, make_row_image, make_log_df, table, values
from tidemart.operators.changes import classify_messages, get_latest_state
from tidemart.operators.envelope import extract_after_images, encode_changes
from tidemart.operators.history import get_field_changes
from tidemart.reports.schema_drift import detect_schema_drift
from tidemart.schemas import SESSION_FIELDS

CREATE_EVENT = make_change_event("c", 1, make_row_image())


def make_after_payload(fields_json: str) -> bytes:
    return ('{"payload":{"after":{' + fields_json + "}}}").encode()


def collect_lake_column(spark, messages: list, column: str) -> list:
    after_images_df = extract_after_images(
        make_log_df(spark, messages), keep=["msg_offset"]
    )
    return [value for _, value in values(after_images_df, "msg_offset", column)]


def test_preserves_numeric_literals_in_string_fields(spark):
    numbers = [
        "1200.50",
        "99999999.99",
        "1E+2",
        "-0",
        "0.10000000000000000001",
        "1e999",
        "12",
    ]
    for name in ("purchase_amount", "device"):
        messages = [make_after_payload(f'"{name}" :\n {number}') for number in numbers]
        assert collect_lake_column(spark, messages, name) == numbers
    assert collect_lake_column(
        spark, [make_after_payload('"d\\u0065vice":1.50')], "device"
    ) == ["1.50"]


def test_preserves_strings_that_resemble_json_fields(spark):
    json_fragment = '"purchase_amount":1.50,'
    message = make_change_event(
        "c", 1, make_row_image(name_link=json_fragment, purchase_amount=2.5)
    )
    assert collect_lake_column(spark, [message], "name_link") == [json_fragment]


def test_user_id_parses_as_int64_or_null_without_affecting_other_fields(spark):
    ids = [
        "-9223372036854775808",
        "9223372036854775808",
        '"7"',
        "7.0",
        "true",
        '{"a":1}',
        "[7]",
    ]
    messages = [
        make_after_payload(f'"user_id":{user_id},"device":"d"') for user_id in ids
    ]
    assert collect_lake_column(spark, messages, "user_id") == [-(2**63)] + [None] * 6
    assert collect_lake_column(spark, messages, "device") == ["d"] * 7


def test_classifies_messages_and_returns_nulls_for_missing_after_image(spark):
    without_image = {
        None: "tombstone",
        b"": "broken",
        b"[" + CREATE_EVENT + b"]": "broken",
        CREATE_EVENT[:-1]: "broken",
        CREATE_EVENT + b"}": "broken",
        CREATE_EVENT + CREATE_EVENT: "broken",
        CREATE_EVENT + b'],"x":[1': "broken",
        CREATE_EVENT + b'],"closed":true}': "broken",
        CREATE_EVENT + b',{}],"closed":true}': "broken",
        CREATE_EVENT + b"," + CREATE_EVENT: "broken",
        CREATE_EVENT + b',"more":1': "broken",
        CREATE_EVENT.replace(b'"', b"'"): "broken",
        CREATE_EVENT.replace(b"desktop", b"desk\xfftop"): "broken",
        CREATE_EVENT.replace(b"null", b"NaN"): "broken",
        CREATE_EVENT.replace(b"payload", b"Payload"): "no_payload",
        b'{"payload":[]}': "no_payload",
        make_change_event("c", 1, [make_row_image()]): "no_key",
        make_change_event("d", 1, before=make_row_image()): "ok",
    }
    with_image = {
        make_change_event("C", 1, make_row_image()): "bad_op",
        make_change_event(None, 1, make_row_image()): "bad_op",
        make_change_event("d", 1, make_row_image()): "no_key",
        make_change_event("c", "1", make_row_image()): "no_position",
        make_change_event("c", 1.0, make_row_image()): "no_position",
        b" \n" + CREATE_EVENT + b"\n": "ok",
    }
    cases = without_image | with_image
    statuses = values(
        classify_messages(make_log_df(spark, list(cases))), "msg_offset", "status"
    )
    assert dict(zip(cases, [status for _, status in statuses])) == cases
    expected = [None] * len(without_image) + ["a"] * len(with_image)
    assert collect_lake_column(spark, list(cases), "session_id") == expected


def test_decoding_corrupted_messages_matches_strict_json_parser(spark):
    rng = random.Random(0)
    valid_message = make_change_event("c", 1, make_row_image(purchase_amount=10.25))
    corrupted = []
    for _ in range(3000):
        position = rng.randrange(len(valid_message))
        replacement = bytes(rng.choices(b'{}[]",:\\ 0.e-\n\xd0', k=rng.randrange(3)))
        corrupted.append(
            valid_message[:position]
            + replacement
            + valid_message[position + rng.randrange(3) :]
        )

    def extract_amount(message: bytes) -> str | None:
        try:
            document = json.loads(message.decode(), parse_float=str, parse_int=str)
            return document["payload"]["after"]["purchase_amount"]
        except (ValueError, KeyError):
            return None

    assert collect_lake_column(spark, corrupted, "purchase_amount") == [
        extract_amount(message) for message in corrupted
    ]


def test_encode_decode_round_trip_with_arbitrary_schema(spark):
    schema = StructType.fromDDL(
        "id bigint, `unit price` decimal(38, 10), ratio double, seen timestamp, day date,"
        " wall timestamp_ntz, raw binary, ok boolean, parts array<struct<weight: double>>, t string"
    )
    populated_row = {
        "id": 1,
        "unit price": Decimal("1234567890123456789012345678.0000000001"),
        "ratio": -0.0,
        "seen": at(hours=7, microseconds=1),
        "day": date(1999, 12, 31),
        "wall": datetime(2025, 3, 9, 2, 30, 0, 999999),
        "raw": b"\x00\xff",
        "ok": False,
        "parts": [{"weight": 0.1}],
        "t": "\u0001 é \U0001f600",
    }
    rows = [populated_row, dict.fromkeys(populated_row) | {"id": 2, "t": ""}]
    messages_df = encode_changes(
        table(spark, rows, schema),
        schema,
        table="things",
        key=["id"],
        op="r",
        lsn=lit(0),
        time=lit(at()),
    )
    assert values(messages_df, "msg_key") == [
        b'{"payload":{"id":1}}',
        b'{"payload":{"id":2}}',
    ]
    decoded = (
        extract_after_images(messages_df, schema).orderBy("id").toArrow().to_pylist()
    )
    assert decoded == rows
    assert math.copysign(1, decoded[0]["ratio"]) == -1


def test_field_changes_include_numeric_formatting_differences(spark):
    update = make_change_event(
        "u",
        1,
        make_row_image(purchase_amount="NEW"),
        make_row_image(purchase_amount="1.5"),
    )
    changes_df = get_field_changes(
        make_log_df(spark, [update.replace(b'"NEW"', b"1.50")])
    )
    assert values(changes_df, "old_value", "new_value") == [("1.5", "1.50")]


def test_latest_state_ignores_stale_duplicates_and_allows_recreated_keys(spark):
    recreated = make_row_image(device="mobil")
    log = [
        CREATE_EVENT,
        make_change_event("d", 2, before=make_row_image()),
        make_change_event("c", 3, recreated),
        CREATE_EVENT,
    ]
    expected = (*[recreated[name] for name in SESSION_FIELDS], 3, 3)
    assert values(get_latest_state(make_log_df(spark, log))) == [expected]


def test_schema_drift_reports_top_level_fields_by_json_type(spark):
    fields_json = '"user_id":"7","device":1,"device":"x","a.b":{"x":1,"x":2},"\\u00e9":[1e999],"":null'
    drift_df = detect_schema_drift(
        make_log_df(spark, [make_after_payload(fields_json)])
    )
    assert values(drift_df, "field_name", "json_type", "messages", "status") == [
        ("", "null", 1, "new_field"),
        ("a.b", "object", 1, "new_field"),
        ("device", "string", 1, "ok"),
        ("user_id", "string", 1, "wrong_type"),
        ("é", "array", 1, "new_field"),
    ]
