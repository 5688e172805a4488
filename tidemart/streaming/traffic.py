"""Streaming counts of new sessions, using the session start as event time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from tidemart.domain import CALCULATION
from tidemart.functions.sessions import has_action, is_cart
from tidemart.functions.times import (
    DAY,
    to_micros,
    micros_between,
    parse_instant,
    utc_date,
    utc_midnight,
)
from tidemart.operators.changes import SESSION_KEY_SCHEMA
from tidemart.operators.envelope import decode
from tidemart.schemas import POSITION_SCHEMA, POSITION_FIELDS, build_schema
from tidemart.sources.files import Location
from tidemart.sources.partitioned import PartitionedTable
from tidemart.sources.workspace import cached
from tidemart.streaming.runner import StreamRunner
from tidemart.streaming.upserts import UpsertTable

_COUNTED_FIELDS = ["session_start", "traffic_source", "device", "action_type"]
_DEVICE_DAY_SCHEMA = build_schema(session_date=DateType(), device=StringType())


def extract_created_sessions(messages: DataFrame) -> DataFrame:
    """Extract sessions from create messages with a parseable start time, without deduplicating."""
    after_schema = build_schema(
        SESSION_KEY_SCHEMA, **dict.fromkeys(_COUNTED_FIELDS, StringType())
    )
    return (
        decode(messages, build_schema(op=StringType(), after=after_schema))
        .filter("envelope.payload.op = 'c'")
        .select(*POSITION_FIELDS, "msg_time", "envelope.payload.after.*")
        .withColumn("session_start", parse_instant(col("session_start")))
        .filter("session_start IS NOT NULL")
    )


def get_window_counts_table(root: Location) -> UpsertTable:
    """Return the table of session, calculation and cart counts per sliding window and channel."""
    count_fields = dict.fromkeys(["sessions", "calculations", "carts"], LongType())
    schema = build_schema(
        window_start=TimestampType(), traffic_source=StringType(), **count_fields
    )
    return UpsertTable(root, schema, ["window_start", "traffic_source"])


def publish_windows(
    messages: DataFrame,
    root: Location,
    runner: StreamRunner,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Upsert the sliding-window counts updated by each batch.

    There is no watermark, so late messages are always counted. State grows by one entry per
    channel and slide interval, regardless of traffic volume.
    """
    window_counts_df = (
        extract_created_sessions(messages)
        .groupBy(window("session_start", length, slide), "traffic_source")
        .agg(
            count("*").alias("sessions"),
            count_if(has_action(CALCULATION)).alias("calculations"),
            count_if(is_cart()).alias("carts"),
        )
        .withColumn("window_start", col("window.start"))
    )
    writer = window_counts_df.writeStream.outputMode("update")
    return runner.start(
        writer.foreachBatch(get_window_counts_table(root).upsert), runner.small_state
    )


class DailyCountFinalizer:
    """Maintains daily session counts per device that are final once the day closes.

    A day closes `grace` after it ends, based on message time rather than processing time. Late
    messages are written to `corrections`, one row per message.
    """

    def __init__(self, root: Location, grace: timedelta = timedelta(hours=2)):
        self.grace = grace
        self.daily = UpsertTable(
            root / "daily",
            build_schema(_DEVICE_DAY_SCHEMA, on_time=LongType()),
            _DEVICE_DAY_SCHEMA.fieldNames(),
        )
        corrections_schema = build_schema(
            POSITION_SCHEMA,
            SESSION_KEY_SCHEMA,
            _DEVICE_DAY_SCHEMA,
            msg_time=TimestampType(),
            batch_id=LongType(),
        )
        self.corrections = PartitionedTable(
            root / "corrections", corrections_schema, "batch_id"
        )

    def start(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start the query on a stream of CDC messages."""
        session_date = utc_date("session_start")
        is_late = micros_between(utc_midnight(session_date), "msg_time") >= to_micros(
            DAY + self.grace
        )
        flagged_df = extract_created_sessions(messages).withColumns(
            {"session_date": session_date, "is_late": is_late}
        )
        projected_df = flagged_df.drop("session_start", "traffic_source", "action_type")
        return runner.start(projected_df.writeStream.foreachBatch(self._store))

    def summary(self) -> DataFrame:
        """Return the `on_time` and `late` message counts per day and device."""
        group_key = _DEVICE_DAY_SCHEMA.fieldNames()
        late_df = self.corrections.read_or_empty().selectExpr(
            *group_key, "0L AS on_time", "1L AS late"
        )
        return (
            late_df.union(self.daily.read().selectExpr("*", "0L"))
            .groupBy(*group_key)
            .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        group_key = _DEVICE_DAY_SCHEMA.fieldNames()
        with cached(batch_df):
            on_time_df = batch_df.filter("NOT is_late").selectExpr(
                *group_key, "1L AS on_time", "true AS is_new"
            )
            counts_df = (
                on_time_df.union(
                    self.daily.read(before=batch_id).selectExpr("*", "false")
                )
                .groupBy(*group_key)
                .agg(
                    F.sum("on_time").alias("on_time"),
                    bool_or("is_new").alias("changed"),
                )
            )
            self.daily.upsert(counts_df.filter("changed"), batch_id)
            self.corrections.replace(
                batch_df.filter("is_late").withColumn("batch_id", lit(batch_id))
            )
