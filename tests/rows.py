"""Builders for small test DataFrames. All sessions and messages in the tests are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemart.schemas import MESSAGE_SCHEMA
from tidemart.sources.files import Location

# Daylight saving time starts in New York on this date.
DAY = date(2025, 3, 9)
MIDNIGHT = datetime(2025, 3, 9, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    return MIDNIGHT + timedelta(**offset)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, rows: list[dict], schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or scalars if one column is given, sorted with nulls first."""
    arrow_table = df.select(*columns or df.columns).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def session(user_id=1, session_id="a", start=MIDNIGHT, amount=None, **fields) -> dict:
    """Build a typed row for a one-minute session, defaulting to a home insurance page view."""
    return {
        "user_id": user_id,
        "session_id": session_id,
        "traffic_source": "direct",
        "session_start": start,
        "session_end": start + timedelta(minutes=1),
        "device": "desktop",
        "name_link": "ДОМ",
        "action_type": "view" if amount is None else "calculation",
        "purchase_amount": None if amount is None else Decimal(amount),
        **fields,
    }


def make_row_image(user_id=1, session_id="a", **fields) -> dict:
    """Build a session row image in the format used by CDC messages and the data lake."""
    return {
        "user_id": user_id,
        "session_id": session_id,
        "traffic_source": "direct",
        "session_start": "2025-03-09T00:00:00.000000Z",
        "session_end": "2025-03-09T00:01:00.000000Z",
        "device": "desktop",
        "name_link": "ДОМ",
        "action_type": "view",
        "purchase_amount": None,
        **fields,
    }


def make_change_event(op, lsn, after=None, before=None, committed=MIDNIGHT) -> bytes:
    """Build the JSON-encoded value of a CDC message."""
    source = {"lsn": lsn, "ts_ms": committed and int(committed.timestamp() * 1000)}
    payload = {"before": before, "after": after, "source": source, "op": op}
    return json.dumps({"payload": payload}, ensure_ascii=False).encode()


def make_message_rows(messages: list) -> list[dict]:
    """Build rows from message values or column dicts, defaulting to consecutive offsets in partition 0."""
    partial_rows = [
        message if isinstance(message, dict) else {"msg_value": message}
        for message in messages
    ]
    return [
        {"msg_partition": 0, "msg_offset": offset, "msg_time": MIDNIGHT, **overrides}
        for offset, overrides in enumerate(partial_rows)
    ]


def make_log_df(spark: SparkSession, messages: list) -> DataFrame:
    return table(spark, make_message_rows(messages), MESSAGE_SCHEMA)


def get_data_file_mtimes(location: Location) -> dict[str, int]:
    """Map each Parquet file under a local directory to its modification time in nanoseconds."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(location.uri).rglob("*.parquet")
    }
