"""Parse change data capture (CDC) events from the session table's log.

A message is a valid change if it has a known operation, a session key and a log sequence number
(`lsn`) giving the source's commit order. Delivery is at-least-once and may be out of order, so
changes are ordered by `lsn` and deduplicated on key and `lsn`, keeping the first delivery.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    count,
    expr,
    lit,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.types import StructType

from tidemart.functions.times import timestamp_from_millis
from tidemart.operators.envelope import build_payload_schema, decode
from tidemart.schemas import (
    MESSAGE_SCHEMA,
    POSITION_FIELDS,
    SESSION_KEY,
    RAW_SESSION_SCHEMA,
    SESSION_VALUE_FIELDS,
)

# Key-only row image schema for jobs that do not read the value columns.
SESSION_KEY_SCHEMA = StructType([RAW_SESSION_SCHEMA[name] for name in SESSION_KEY])

VALID_STATUSES = ("ok", "tombstone")

_STATUS_EXPR = """
    CASE WHEN envelope IS NULL THEN 'broken'
         WHEN envelope.payload IS NULL THEN 'no_payload'
         WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
         WHEN user_id IS NULL OR session_id IS NULL THEN 'no_key'
         WHEN lsn IS NULL THEN 'no_position'
         ELSE 'ok' END
"""


def _with_cdc_fields(messages: DataFrame, row_schema: StructType) -> DataFrame:
    decoded = decode(messages, build_payload_schema(row_schema)).selectExpr(
        "*", "envelope.payload.*"
    )
    return (
        decoded.selectExpr(
            "*",
            *[
                f"if(op = 'd', before.{name}, after.{name}) AS {name}"
                for name in SESSION_KEY
            ],
            "source.lsn AS lsn",
            "source.ts_ms AS committed_ms",
        )
        .withColumn("status", expr(_STATUS_EXPR))
        .drop("envelope", "source")
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add a `status` column: 'ok' for a valid change, 'tombstone', or the first failed check."""
    status_expr = "if(msg_value IS NULL, 'tombstone', status) AS status"
    return _with_cdc_fields(messages, SESSION_KEY_SCHEMA).selectExpr(
        *messages.columns, status_expr
    )


def parse_changes(
    messages: DataFrame, row_schema: StructType = RAW_SESSION_SCHEMA
) -> DataFrame:
    """Parse messages and return the valid changes, including duplicate deliveries.

    Adds the session key, `op`, `lsn`, `committed_ms`, and the `before` and `after` images.
    """
    return _with_cdc_fields(messages, row_schema).filter("status = 'ok'").drop("status")


def repair_missing_envelopes(quarantined: DataFrame) -> DataFrame:
    """Wrap quarantined bare payloads in an envelope and return those that are valid changes.

    A connector emits bare payloads when it is configured to omit schemas.
    """
    wrapped_value = concat(lit(b'{"payload":'), "msg_value", lit(b"}"))
    bare_messages = quarantined.filter("status = 'no_payload'").select(
        *MESSAGE_SCHEMA.fieldNames()
    )
    return (
        classify_messages(bare_messages.withColumn("msg_value", wrapped_value))
        .filter("status = 'ok'")
        .drop("status")
    )


def deduplicate_changes(
    messages: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return one row per session key and `lsn`, with `columns` from its first delivery."""
    first_delivery = min_by(struct(*columns), struct(*POSITION_FIELDS)).alias("first")
    deliveries = parse_changes(messages).groupBy(*SESSION_KEY, "lsn")
    return deliveries.agg(first_delivery).select(*SESSION_KEY, "lsn", "first.*")


def precedence() -> Column:
    """Return a sort key that ranks the first delivery of a session's latest change highest."""
    return struct("lsn", *[bitwise_not(name) for name in POSITION_FIELDS])


def after_image_value_columns() -> list[str]:
    """Return the seven non-key columns of the after-image."""
    return [f"after.{name}" for name in SESSION_VALUE_FIELDS]


def get_latest_changes(
    messages: DataFrame, committed_before: datetime | None = None
) -> DataFrame:
    """Return the latest change per key, with its values, `lsn`, `is_deleted` and log position.

    If `committed_before` is set, only changes with a known, earlier commit time are considered.
    """
    changes = parse_changes(messages)
    if committed_before:
        changes = changes.filter(
            timestamp_from_millis(col("committed_ms")) < committed_before
        )
    deliveries = changes.selectExpr(
        *SESSION_KEY,
        *[
            f"if(op = 'd', NULL, after.{name}) AS {name}"
            for name in SESSION_VALUE_FIELDS
        ],
        "lsn",
        "op = 'd' AS is_deleted",
        *POSITION_FIELDS,
    )
    state = struct(*SESSION_VALUE_FIELDS, "lsn", "is_deleted", *POSITION_FIELDS)
    latest = deliveries.groupBy(*SESSION_KEY).agg(
        max_by(state, precedence()).alias("last")
    )
    return latest.select(*SESSION_KEY, "last.*")


def get_latest_state(messages: DataFrame) -> DataFrame:
    """Return the current row of each non-deleted session, with its number of `changes`."""
    latest_change = max_by(struct("op", *SESSION_VALUE_FIELDS, "lsn"), "lsn")
    return (
        deduplicate_changes(messages, ["op", *after_image_value_columns()])
        .groupBy(*SESSION_KEY)
        .agg(latest_change.alias("last"), count("*").alias("changes"))
        .filter("last.op != 'd'")
        .select(*SESSION_KEY, "last.*", "changes")
        .drop("op")
    )


def get_deleted_keys(messages: DataFrame) -> DataFrame:
    """Return the keys whose latest change is a delete."""
    changes_by_key = parse_changes(messages, SESSION_KEY_SCHEMA).groupBy(*SESSION_KEY)
    return (
        changes_by_key.agg(max_by("op", precedence()).alias("op"))
        .filter("op = 'd'")
        .drop("op")
    )
