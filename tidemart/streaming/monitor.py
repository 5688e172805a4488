"""External monitoring of a landing stream, based on comparing the lake with the change log.

The monitor inspects the data rather than the query's own metrics, so it also detects a failed
stream and can run in a separate application.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, least, lit, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, LongType, TimestampType

from tidemart.functions.times import HOUR, micros_between, utc_date
from tidemart.operators.days import span, utc_now
from tidemart.operators.log_ranges import filter_offset_range, get_next_offsets
from tidemart.schemas import build_schema
from tidemart.sources.change_log import ChangeLog
from tidemart.sources.files import Location
from tidemart.sources.lake import Lake
from tidemart.sources.partitioned import PartitionedTable
from tidemart.sources.workspace import materialize, temporary_folders

logger = logging.getLogger(__name__)

BACKLOG_METRICS_SCHEMA = build_schema(
    reading_no=LongType(),
    msg_partition=LongType(),
    taken_at=TimestampType(),
    landed_offset=LongType(),
    landed_rows=LongType(),
    rows_per_second=DoubleType(),
    backlog=LongType(),
    oldest_waiting=TimestampType(),
    lag_seconds=DoubleType(),
    alarm=BooleanType(),
)


@dataclass(frozen=True)
class BacklogMonitor:
    """Records ingestion metrics for each log partition and stores them under `root`.

    - Throughput: `landed_rows` since the previous reading, and `rows_per_second`.
    - Backlog: the number of messages after `landed_offset`.
    - Freshness: `lag_seconds`, the age of the oldest pending message according to `clock`.

    If backlog or lag exceeds its threshold, `alarm` is set and a warning is logged.
    """

    log: ChangeLog
    lake: Lake
    root: Location
    max_backlog: int = 100_000
    max_lag: timedelta = HOUR
    clock: Callable[[], datetime] = utc_now

    def __post_init__(self):
        if not self.lake.keep_positions:
            raise ValueError("monitoring needs a lake that keeps log positions")

    @property
    def readings(self) -> PartitionedTable:
        """The metrics table, with one row per reading and log partition."""
        return PartitionedTable(self.root, BACKLOG_METRICS_SCHEMA, "reading_no")

    def watch(
        self, query: StreamingQuery, poll_interval: timedelta = timedelta(minutes=1)
    ) -> None:
        """Record metrics periodically while `query` runs, and once more when it stops or fails."""
        try:
            while not query.awaitTermination(poll_interval.total_seconds()):
                self.take_reading()
        finally:
            self.take_reading()

    def take_reading(self) -> bool:
        """Record the current metrics and return whether any partition exceeds a threshold."""
        reading_no = 1 + max(map(int, self.readings.partitions()), default=0)
        with temporary_folders():
            self.readings.replace(self._measure(reading_no))
        alarm_count = (
            self.readings.read_partitions([reading_no]).filter("alarm").count()
        )
        if alarm_count:
            logger.warning(
                "landing is behind in %d log partitions (reading %d)",
                alarm_count,
                reading_no,
            )
        return alarm_count > 0

    def _measure(self, reading_no: int) -> DataFrame:
        previous_df = self.readings.read_partitions([reading_no - 1]).selectExpr(
            "msg_partition",
            "landed_offset AS previous_offset",
            "taken_at AS previous_time",
        )
        landed_df = materialize(self._landed_since(previous_df), "landed-offsets")
        now = lit(self.clock())
        backlog_df = (
            self.log.read(get_next_offsets(landed_df, "landed_offset"))
            .groupBy("msg_partition")
            .agg(count("*").alias("backlog"), F.min("msg_time").alias("oldest_waiting"))
            .withColumn(
                "lag_seconds", micros_between(least("oldest_waiting", now), now) / 1e6
            )
        )
        elapsed_seconds = micros_between("previous_time", now) / 1e6
        alarm_condition = f"backlog > {self.max_backlog} OR lag_seconds > {self.max_lag.total_seconds()}"
        return (
            landed_df.join(backlog_df, "msg_partition", "full")
            .fillna(0, subset=["landed_rows", "backlog", "lag_seconds"])
            .withColumns(
                {
                    "reading_no": lit(reading_no),
                    "taken_at": now,
                    "rows_per_second": try_divide("landed_rows", elapsed_seconds),
                    "alarm": expr(alarm_condition),
                }
            )
        )

    def _landed_since(self, previous_df: DataFrame) -> DataFrame:
        """Summarize ingestion since the previous reading, scanning only the relevant lake dates."""
        start_offsets = get_next_offsets(previous_df, "previous_offset")
        first_day = (
            span(self.log.read(start_offsets), utc_date("msg_time")).first().first_day
        )
        return (
            filter_offset_range(
                self.lake.read_since(first_day or date.max), start_offsets
            )
            .groupBy("msg_partition")
            .agg(
                F.max("msg_offset").alias("newest_offset"),
                count("*").alias("landed_rows"),
            )
            .join(previous_df, "msg_partition", "full")
            .withColumn("landed_offset", coalesce("newest_offset", "previous_offset"))
        )
