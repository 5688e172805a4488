"""Log monitoring and maintenance: offset gaps, delivery lag, duplicates and compaction."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    max_by,
    min_by,
    row_number,
    struct,
    try_subtract,
    unix_millis,
)

from tidemart.functions.times import DAY, to_micros, micros_between, utc_date
from tidemart.operators.changes import SESSION_KEY_SCHEMA, parse_changes
from tidemart.operators.ordered import OrderedGroups, nearest_non_null
from tidemart.operators.percentiles import exact_percentiles
from tidemart.schemas import MESSAGE_SCHEMA, POSITION_FIELDS, SESSION_KEY
from tidemart.sources.workspace import materialize


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive messages in each partition."""
    positions = messages.select(*POSITION_FIELDS, "msg_time")
    return (
        OrderedGroups.of(positions, ["msg_partition"], ["msg_offset"])
        .looking_back(previous=nearest_non_null(struct("msg_offset", "msg_time")))
        .rows.filter("msg_offset > previous.msg_offset + 1")
        .selectExpr(
            "msg_partition",
            "previous.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - 1 - previous.msg_offset AS missing",
            "previous.msg_time AS time_before",
            "msg_time AS time_after",
        )
    )


def compute_delivery_health(messages: DataFrame) -> DataFrame:
    """Compute first-delivery counts, duplicate counts and commit-to-log lag per partition and day."""
    group_columns = ["msg_partition", "msg_date"]
    lag = try_subtract(unix_millis("msg_time"), col("committed_ms"))
    # Duplicates are pre-aggregated by partition and day, so the window sees few rows per change.
    change_window = Window.partitionBy(*SESSION_KEY, "lsn").orderBy(*POSITION_FIELDS)
    deliveries = (
        parse_changes(messages, SESSION_KEY_SCHEMA)
        .withColumn("msg_date", utc_date("msg_time"))
        .groupBy(*SESSION_KEY, "lsn", *group_columns)
        .agg(
            count("*").alias("copies"),
            F.min("msg_offset").alias("msg_offset"),
            min_by(lag, "msg_offset").alias("lag_ms"),
        )
        .withColumn("is_first", row_number().over(change_window) == 1)
        .selectExpr(
            *group_columns,
            "int(is_first) AS first_deliveries",
            "copies - int(is_first) AS repeats",
            "if(is_first, lag_ms, NULL) AS lag_ms",
        )
    )
    return exact_percentiles(
        materialize(deliveries, "deliveries"),
        groups=group_columns,
        value="lag_ms",
        percents={"lag_p50_ms": 50, "lag_p99_ms": 99, "lag_max_ms": 100},
        sums=["first_deliveries", "repeats"],
    )


def compact_messages(
    messages: DataFrame, tombstone_retention: timedelta = DAY
) -> DataFrame:
    """Return the latest message for each partition and key, with its bytes unchanged.

    Messages without a key are dropped. Tombstones are kept for `tombstone_retention`, measured
    back from the log's latest message, so that slow consumers still see the delete.
    """
    latest_message = max_by(struct("msg_offset", "msg_time", "msg_value"), "msg_offset")
    age = micros_between("msg_time", messages.agg(F.max("msg_time")).scalar())
    return (
        messages.filter("msg_key IS NOT NULL")
        .groupBy("msg_partition", "msg_key")
        .agg(latest_message.alias("newest"))
        .select("msg_partition", "msg_key", "newest.*")
        .filter(isnotnull("msg_value") | (age <= to_micros(tombstone_retention)))
        .select(*MESSAGE_SCHEMA.fieldNames())
    )
