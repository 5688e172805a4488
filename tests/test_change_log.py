"""Tests for change log range reads, message decoding and the Kafka source."""

import json
from datetime import datetime

import pytest

from tests.rows import at, make_log_df, session, table, values
from tidemart.operators.log_ranges import (
    EARLIEST,
    LATEST,
    decode_messages,
    filter_message_range,
)
from tidemart.operators.log_upkeep import find_offset_gaps
from tidemart.schemas import MESSAGE_SCHEMA
from tidemart.sources.change_log import KafkaChangeLog, convert_kafka_records

# (partition, offset, hour). Offset 12 has an earlier timestamp than the preceding offset.
LOG_POSITIONS = [(0, 10, 1), (0, 11, 5), (0, 12, 2), (0, 14, 7), (1, 20, 1), (1, 21, 3)]


@pytest.fixture
def messages(spark):
    rows = [
        {"msg_partition": p, "msg_offset": o, "msg_time": at(hours=h)}
        for p, o, h in LOG_POSITIONS
    ]
    return make_log_df(spark, rows)


@pytest.mark.parametrize(
    ("start", "end", "offsets"),
    [
        (EARLIEST, LATEST, [10, 11, 12, 14, 20, 21]),
        (at(hours=5), LATEST, [11, 12, 14]),
        (at(hours=3), at(hours=7), [11, 12, 21]),
        ({0: 13}, LATEST, [14, 20, 21]),
        ({0: 15, 1: 22, 7: 0}, LATEST, []),
        ({0: 11, 1: 20}, {0: 14, 1: 20}, [11, 12]),
        (LATEST, LATEST, []),
        (EARLIEST, EARLIEST, []),
    ],
)
def test_filters_messages_by_range(messages, start, end, offsets):
    assert values(filter_message_range(messages, start, end), "msg_offset") == offsets


@pytest.mark.parametrize(
    ("start", "end"),
    [
        (LATEST, EARLIEST),
        (at(hours=9), at(hours=8)),
        ({0: 12}, {0: 11}),
        ({0: 10, 1: 23}, LATEST),
        (at(hours=7), {0: 11}),
        (LATEST, at(hours=3)),
        ("yesterday", LATEST),
        (datetime(2025, 3, 9), LATEST),
    ],
)
def test_rejects_reversed_and_malformed_ranges(messages, start, end):
    with pytest.raises(ValueError):
        filter_message_range(messages, start, end)


def test_decodes_only_valid_utf8(spark):
    decoded_df = decode_messages(
        make_log_df(spark, [None, b"", b"\xd0", "ДОМ".encode()])
    )
    assert values(decoded_df, "msg_offset", "value_text") == [
        (0, None),
        (1, ""),
        (2, None),
        (3, "ДОМ"),
    ]


def test_converts_bounds_to_kafka_connector_options(spark):
    log = KafkaChangeLog(
        spark, "broker.invalid:9092", "sessions", 2, {"minPartitions": "99"}
    )
    options = log.read_options({1: 7}, at(seconds=1.5))
    assert json.loads(options["startingOffsets"]) == {"sessions": {"0": -2, "1": 7}}
    assert options["endingTimestamp"] == "1741478401500"
    assert (options["subscribe"], options["minPartitions"]) == ("sessions", "99")
    assert log.read_options({}, LATEST)["startingOffsets"] == EARLIEST
    with pytest.raises(ValueError, match="after the end"):
        log.read_options({0: 2}, {0: 1})


def test_converts_kafka_records_to_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    record = {
        "key": b"k",
        "value": b"v",
        "partition": 3,
        "offset": 9,
        "timestamp": at(),
    }
    converted_df = convert_kafka_records(table(spark, [record], kafka_schema))
    assert converted_df.schema == MESSAGE_SCHEMA
    assert values(converted_df) == [(3, 9, at(), b"k", b"v")]
